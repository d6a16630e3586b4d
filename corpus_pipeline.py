"""From raw documents to packed training sequences, in stages that each read the last one's written result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.contamination import without_leaks
from limnos.llm.lines import remove_repeated_lines
from limnos.llm.packing import pack_documents
from limnos.llm.quality import importance_sample
from limnos.llm.simhash import one_per_group
from limnos.llm.tokens import tokenizer_path
from limnos.session import materialize


def _beside(docs: DataFrame, added: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that adds the columns `added`; columns of `docs` with these names keep their values."""
    aside = {c: f"{c} of the input" for c in docs.columns if c.lower() in added}
    return step(docs.withColumnsRenamed(aside)).drop(*added).withColumnsRenamed({new: old for old, new in aside.items()}).select(docs.columns)


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _beside(docs, {"log_weight", "sample_key"}, lambda d: importance_sample(d, labels))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated three-line passages and bring the character counts up to date."""

    def shorten(d: DataFrame) -> DataFrame:
        shortened = remove_repeated_lines(d)
        if "n_chars" not in d.columns:
            return shortened
        n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return shortened.withColumn("n_chars", n_chars.cast("long"))

    return _beside(docs, {"removed_lines"}, shorten)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_per_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", remove_repeated_passages),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each stage's result before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
