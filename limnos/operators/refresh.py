"""Incremental refresh: which inventory groups changed between two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_COLUMNS = ("site_id", "grid_id", "characteristic", "result_count")


def changed_partitions(current: DataFrame, previous: DataFrame) -> DataFrame:
    """(grid_id, characteristic) groups whose rows differ as multisets between two inventories.

    Rows are compared on site, cell, name and count, NULL equal to NULL: each
    distinct row's copies are counted +1 in the current and -1 in the previous
    inventory in one aggregation, and groups with a non-zero balance changed. A
    changed value with the same count goes unseen. in_current tells whether the
    group still has rows now.
    """
    tagged = current.select(*CHANGE_COLUMNS, F.lit(1).alias("_d")).unionByName(
        previous.select(*CHANGE_COLUMNS, F.lit(-1).alias("_d"))
    )
    balance = tagged.groupBy(*CHANGE_COLUMNS).agg(F.sum("_d").alias("_b"))
    changed = balance.where(F.col("_b") != 0).select("grid_id", "characteristic").distinct()
    present = current.select("grid_id", "characteristic").distinct().withColumn("in_current", F.lit(True))
    return changed.join(present, ["grid_id", "characteristic"], "left").select(
        "grid_id", "characteristic", F.coalesce("in_current", F.lit(False)).alias("in_current")
    )
