"""Quality rules: counts over a text's words and lines, and bands of its compression ratio.

Repetitive text compresses far better than prose of its length, and random or encoded
text far worse. What is usual depends on the length, so the limits are read off the
corpus for each class of lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.words import blocks, hash_words, mix, split_words
from limnos.session import materialize

CHUNK = 4096
SYMBOLS = b"#*$%&|<>"
#: Ratios accepted in classes with fewer than MIN_CLASS texts.
WIDE_BAND = (0.5, 6.0)
MIN_CLASS = 100
#: The least spread of a band, as a share of its median: texts of one template hardly differ in their ratios.
MIN_SPREAD = 0.015

_FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
    "n_bytes": pa.int64(), "ratio": pa.float64(), "chunk_ratios": pa.list_(pa.float64()),
}


def _word_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words and those that lie in a 3-word window found twice or more in it."""
    data, starts, ends, text = split_words(texts)
    total = np.bincount(text, minlength=len(texts))
    if len(text) < 3:
        return total, np.zeros(len(texts), np.int64)
    h = hash_words(data, starts, ends)
    window = mix(mix(h[:-2] + text[:-2].astype(np.uint64)) + np.uint64(3) * mix(h[1:-1]) + np.uint64(7) * h[2:])
    inside = np.flatnonzero(text[:-2] == text[2:])
    _, which, times = np.unique(window[inside], return_inverse=True, return_counts=True)
    first = inside[times[which] > 1]
    covered = np.zeros(len(text), bool)
    for i in range(3):
        covered[first + i] = True
    return total, np.bincount(text[covered], minlength=len(texts))


def _measure(column: pa.Array) -> pa.Array:
    texts, compress, rows = column.to_pylist(), zstandard.ZstdCompressor(level=3).compress, []
    for a, b in blocks(texts):
        for data, words, repeated in zip(texts[a:b], *map(np.ndarray.tolist, _word_counts(texts[a:b]))):
            lines = [line for line in data.split(b"\n") if line.strip()]
            chunks = [data[i : i + CHUNK] for i in range(0, len(data) - CHUNK + 1, CHUNK)]
            rows.append((
                words,
                len(data.translate(None, b" \t\n\v\f\r").decode(errors="replace")),
                len(data) - len(data.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated,
                len(data),
                len(data) / len(compress(data)),
                [CHUNK / len(compress(c)) for c in chunks],
            ))
    columns = list(zip(*rows)) or [()] * len(_FIELDS)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _FIELDS.values())], list(_FIELDS))


def measures(text: Column) -> Column:
    """A struct of word, line and compression measures of a whole text; NULL counts as empty."""
    kind = (
        "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
        "n_bytes: long, ratio: double, chunk_ratios: array<double>>"
    )
    return F.arrow_udf(_measure, kind)(F.coalesce(text.cast("binary"), F.lit(b"")))


def _band(ratio: str) -> list[Column]:
    """Lower and upper limit from the median and the distance of the 5th percentile below it.

    The lower tail sets the width, because junk of the repetitive kind fattens the upper one.
    """
    q = F.percentile_approx(ratio, [0.05, 0.5], 1000)
    enough = F.count(ratio) >= MIN_CLASS
    spread = F.greatest(q[1] - q[0], MIN_SPREAD * q[1])
    return [
        F.when(enough, q[1] - 4 * spread).otherwise(WIDE_BAND[0]).alias("low"),
        F.when(enough, q[1] + 3 * spread).otherwise(WIDE_BAND[1]).alias("high"),
    ]


def judge(docs: DataFrame, max_odd_chunks: float = 0.25) -> DataFrame:
    """Measures and verdict of every document, one row each.

    `base_failed`: fewer than 50 words, or more than half of the words in repeated 3-word
    windows. `kept`: not failed, a compression ratio within the band of the text's length
    class (half octaves of bytes), and at most `max_odd_chunks` of its full CHUNK-byte
    pieces outside the band of all such pieces. Copies of a text count once in the bands,
    so that no text sets what is usual by its number. Empty and NULL texts fail.
    """
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_hash")
    measured = docs.select("doc_id", text_hash, measures(F.col("text")).alias("m")).select("doc_id", "text_hash", "m.*")
    measured = materialize(measured, "text-measures")
    size = F.floor(2 * F.log2(F.greatest("n_bytes", F.lit(1)))).cast("int")
    distinct = materialize(measured.select("text_hash", "n_bytes", "ratio", "chunk_ratios").dropDuplicates(["text_hash"]), "distinct-measures")
    bands = distinct.groupBy(size.alias("size")).agg(*_band("ratio"))  # a row per half octave
    chunk_band = F.broadcast(distinct.select(F.explode("chunk_ratios").alias("r")).agg(*_band("r")).toDF("chunk_low", "chunk_high"))
    odd = F.size(F.filter("chunk_ratios", lambda r: ~r.between(F.col("chunk_low"), F.col("chunk_high"))))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fits = F.col("ratio").between(F.col("low"), F.col("high")) & (odd <= max_odd_chunks * F.size("chunk_ratios"))
    return (
        measured.withColumn("size", size).join(F.broadcast(bands), "size").join(chunk_band)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            base_failed.alias("base_failed"), (~base_failed & fits).alias("kept"), "ratio", "low", "high", odd.alias("odd_chunks"),
        )
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' verdict on every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
