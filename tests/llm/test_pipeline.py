"""The corpus pipeline on small built tables."""

import random

import pytest
from pyspark.sql import functions as F

pytest.importorskip("limnos.llm")
corpus_pipeline = pytest.importorskip("corpus_pipeline")

ITEM = "A farmer sells 12 baskets of ripe plums at the market and keeps 5 baskets for the winter"
SCHEMA = "doc_id long, text string, n_chars long, log_weight string, Removed_Lines string"


@pytest.fixture
def tables(spark, tmp_path):
    r = random.Random(3)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(400)]
    page = lambda: "\n".join(" ".join(r.choices(words, k=12)) for _ in range(8))
    texts = {i: page() for i in range(60)}
    passage = "\n".join(" ".join(r.choices(words, k=12)) for _ in range(3))
    texts |= {60: texts[0], 61: f"{texts[1]}\n{ITEM}", 62: f"{page()}\n{passage}", 63: f"{page()}\n{passage}"}
    rows = [(i, t, len(t), f"w{i}", f"r{i}") for i, t in texts.items()]
    rows += [(None, page(), None, None, None), (70, None, None, None, None), (71, "", 0, None, None), (5, texts[5], len(texts[5]), "w5", "r5")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_filtering_stages_take_effect_and_keep_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        kept[name] = out.collect()
        for row in kept[name]:
            assert (row.log_weight, row.Removed_Lines) == (before[row.doc_id].log_weight, before[row.doc_id].Removed_Lines)
    texts = {r.doc_id: r.text for r in kept["line dedup"]}
    assert len(kept["line dedup"]) == docs.count() and len(texts[63]) < len(before[63].text) and texts[62] == before[62].text
    unique = [r.doc_id for r in kept["near-duplicates"]]
    # Repeated rows of one doc_id are one document, and stay together.
    assert len({0, 60} & set(unique)) == 1 and unique.count(5) == 2 and set(range(2, 60)) <= set(unique)
    assert {r.doc_id for r in kept["benchmark decontamination"]} == set(before) - {61}


def test_pipeline_packs_what_is_left_and_takes_empty_tables(spark, tables, tmp_path):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() and packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
