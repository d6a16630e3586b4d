"""Removal of passages that repeat across a corpus, found by windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.session import materialize


def _windows(docs: DataFrame) -> DataFrame:
    """One row per three consecutive non-blank lines: its two hashes, first and last line number."""
    lines = F.transform(
        F.split("text", "\n", -1),
        lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line")),
    )
    written = F.transform(
        F.filter(lines, lambda x: x["line"] != ""),
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("h"), F.xxhash64(F.lit(1), x["line"]).alias("g")),
    )
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), written.alias("a"))
    n = F.greatest(F.size("a"), F.lit(0))
    zipped = F.arrays_zip("a", F.slice("a", 2, n).alias("b"), F.slice("a", 3, n).alias("c"))
    return (
        hashed.select("doc_id", "text_key", F.inline(zipped).alias("a", "b", "c"))
        .where("c is not null")
        .select(
            "doc_id", "text_key", F.col("a.at").alias("first"), F.col("c.at").alias("last"),
            F.xxhash64("a.h", "b.h", "c.h").alias("h"), F.xxhash64("a.g", "b.g", "c.g").alias("g"),
        )
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop the lines of every three-line passage that stands earlier in the corpus.

    A window is three consecutive non-blank lines, compared without outer spaces. Its
    first occurrence by (doc_id, text, line) stays; the lines covered by any later one
    go, with the blank lines between them. Every removed line therefore still stands
    somewhere earlier.

    Returns all rows and columns of `docs` with the shortened `text`, and
    `removed_lines` (long) last. NULL texts stay NULL, texts of fewer than three lines
    stay whole, and a text that is a later copy as a whole becomes empty. A NULL doc_id
    sorts first. Rows equal in doc_id and text are one document and get one result.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    windows = materialize(_windows(docs), "line-windows")
    place = F.struct("doc_id", "text_key", "first")
    repeated = materialize(
        windows.groupBy("h", "g").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
        .where("kept < latest").select("h", "g", "kept"),
        "repeated-windows",
    )
    removed = (
        windows.join(repeated, ["h", "g"]).where(place > F.col("kept"))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("gone"))
    )
    rows = docs.select(
        F.struct(*[c for c in columns if c != "text"]).alias("row"),
        F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_key"), F.split("text", "\n", -1).alias("lines"),
    )
    # The lines are split below the join, so the expressions above it only look them up.
    joined = rows.join(removed, F.col("doc").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(stays, lambda i: F.get("lines", i)), "\n")
    )
    return joined.select(
        *[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in columns],
        F.coalesce(F.size(F.array_distinct("gone")), F.lit(0)).cast("long").alias("removed_lines"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
