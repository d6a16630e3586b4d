"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs are counted: one from texts
known to be good, one from all texts. A document's log weight is the log ratio of
its probabilities under the two. Gumbel noise on the log weights turns a plain top-k
into a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.words import blocks, hash_words, mix, split_words
from limnos.session import materialize

BUCKETS = 10_000


def _features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and of every pair of neighbouring words."""
    data, starts, ends, text = split_words(texts)
    words = hash_words(data, starts, ends)
    inside = text[1:] == text[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[inside]
    hashed = np.concatenate([words, pairs]) % np.uint64(buckets)
    return np.concatenate([text, text[1:][inside]]), hashed.astype(np.int64)


def count_features(docs: DataFrame, is_target: Column, buckets: int = BUCKETS) -> np.ndarray:
    """Feature counts (target texts, all texts) as an array of shape (2, buckets).

    Each partition adds its texts into one fixed-size table, so what is shuffled
    depends on the number of partitions and buckets and not on the words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            texts, target = batch.column("text").to_pylist(), np.asarray(batch.column("target").to_pylist(), bool)
            for a, b in blocks(texts):
                text, bucket = _features(texts[a:b], buckets)
                counts[0] += np.bincount(bucket[target[a:b][text]], minlength=buckets)
                counts[1] += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(counts[1])
        yield pa.record_batch([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["bucket", "target", "raw"])

    rows = (
        docs.select(_bytes("text").alias("text"), F.coalesce(is_target, F.lit(False)).alias("target"))
        .mapInArrow(count, "bucket long, target long, raw long")
        .groupBy("bucket")
        .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
        .collect()  # one row per bucket at most
    )
    counts = np.zeros((2, buckets), np.int64)
    for bucket, target, raw in rows:
        counts[:, bucket] = target, raw
    return counts


def log_ratios(counts: np.ndarray, prior: float = 60.0) -> np.ndarray:
    """Per bucket, log of the target probability over the overall probability.

    The prior acts like that many expected occurrences at ratio 1, so buckets that
    were hardly seen say little.
    """
    expected = counts[1] * (counts[0].sum() / max(1, counts[1].sum()))
    return np.log((counts[0] + prior) / (expected + prior))


def log_weight(ratios: np.ndarray, text: Column) -> Column:
    """A text's summed log ratio; 0 for a text without words or NULL."""
    buckets = len(ratios)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        out = np.zeros(len(texts))
        for a, b in blocks(texts):
            number, bucket = _features(texts[a:b], buckets)
            out[a:b] = np.bincount(number, ratios[bucket], minlength=b - a)
        return pa.array(out)

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and the seed only, so retried tasks draw the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a column, found by counting ever finer bins; no rows are sorted."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        found = (
            df.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
            .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        )  # at most `bins` rows
        for row in sorted(found, reverse=True):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
    return low


def importance_sample(
    docs: DataFrame, labels: DataFrame, k: int | None = None, min_posterior: float = 0.05,
    max_examples: int = 20_000, buckets: int = BUCKETS, seed: int = 42,
) -> DataFrame:
    """Draw documents in proportion to how much likelier good texts make them than the whole corpus.

    The target model is fitted on at most `max_examples` documents labelled good
    (quality 1), taken in the order of a hash of their id; the raw model counts all
    documents. Without `k`, as many are drawn as have a posterior probability of at
    least `min_posterior` of coming from the target, with the labelled share of good
    documents as prior.

    Returns the drawn rows of `docs` with columns `log_weight` and `sample_key` (log
    weight plus noise) in place of any of these names. Rows tied at the smallest drawn
    key are all drawn. NULL and empty texts have log weight 0. Repeated rows share one
    fate. Without good labels every weight is 0 and every document is drawn.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and quality is not null")
    good = known.where("quality = 1").select("doc_id").distinct()
    examples = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).withColumn("_good", F.lit(True))
    marked = docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id", "left")
    ratios = log_ratios(count_features(marked, F.col("_good"), buckets))

    scored = docs.withColumn("log_weight", log_weight(ratios, F.col("text")))
    scored = scored.withColumn("sample_key", F.col("log_weight") + gumbel(F.col("doc_id"), seed))
    keys = materialize(scored.select("log_weight", "sample_key"), "sample-keys")
    if k is None:
        share = known.agg(F.avg(F.expr("double(quality = 1)"))).first()[0] or 1.0
        k = keys.where(F.col("log_weight") >= math.log(min_posterior / share)).count()
    if k <= 0 or keys.isEmpty():
        return scored.limit(0)
    if k >= keys.count():
        return scored
    return scored.where(F.col("sample_key") >= kth_largest(keys, "sample_key", k))


def _bytes(name: str) -> Column:
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that importance resampling keeps, with their weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return importance_sample(docs, labels).select("doc_id", "log_weight", "sample_key", F.lit(True).alias("kept"))
