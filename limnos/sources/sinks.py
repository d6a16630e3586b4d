"""Sinks: summary CSV logs, Parquet exports and text reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_summary_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None) -> None:
    """Write a small summary as one CSV file with a header; NULL is written as NA.

    Summaries have one row per group, so a single output file is bounded by the
    number of groups, not by the data. Empty text is written quoted, so it reads
    back as empty text and not as NULL.
    """
    out = df.coalesce(1)
    if order_by:
        out = df.orderBy(*order_by).coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a table of any size as CSV part files whose concatenation is sorted.

    The global sort range-partitions the rows, so each part file holds one key
    range and no task holds the whole table; NULL is written as NA.
    """
    (
        df.orderBy(*order_by)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_text_file(spark: SparkSession, path: str, lines: Sequence[str]) -> None:
    """Write a short report as one UTF-8 text file on any file system that Spark reaches."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    out.write(bytearray("".join(f"{line}\n" for line in lines), "utf-8"))
    out.close()


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write (or overwrite) an exported dataset as Parquet.

    Rows of one partition folder are brought together first and large ones split again, so
    the number of files follows the size of the data.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return
    df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
