"""Download batches: malformed ids, capacity bins and batch labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnos import settings
from limnos.functions.text import is_malformed_id
from limnos.operators.inventory import SITE_COUNT_KEY
from limnos.session import materialize


def malformed_ids(sites: DataFrame) -> DataFrame:
    """Distinct site ids that cannot be requested by id (leading non-word character, trailing space)."""
    return sites.select("site_id").where(is_malformed_id(F.col("site_id"))).distinct()


def well_formed_sites(counts: DataFrame) -> DataFrame:
    """Site counts whose id passes the well-formed test; the test is per id, so no join is needed."""
    return counts.where(~is_malformed_id(F.col("site_id")))


_GROUP = ["grid_id", "characteristic"]
_BIN_COLUMNS = ["site_id", "lon", "lat", "datum", *_GROUP, "results_count"]


def _placed(counts: DataFrame) -> DataFrame:
    """Each row's place in its group and the records before it, without a task per group.

    Rows are range-partitioned and sorted; running sums within a partition are raised by
    the sums of the group's earlier partitions.
    """
    order = [
        *_GROUP, F.col("results_count").desc(),
        *[F.col(c).asc_nulls_last() for c in ("site_id", "lon", "lat", "datum")],
    ]
    parted = counts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    parted = materialize(parted, "ordered-counts").withColumn("_part", F.shiftright("_at", 33))
    sizes = parted.groupBy(*_GROUP, "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum("results_count").alias("_sum"))
    earlier = Window.partitionBy(*_GROUP).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *_GROUP, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_sum")]
    )
    within = Window.partitionBy(*_GROUP, "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    running = parted.withColumns({"_place": F.count(F.lit(1)).over(within), "_total": F.sum("results_count").over(within)})
    return running.join(offsets, [*_GROUP, "_part"]).select(
        *_BIN_COLUMNS,
        (F.col("_place") + F.col("_n_before")).alias("place"),
        (F.col("_total") - F.col("results_count") + F.col("_sum_before")).alias("before"),
    )


def _next_bins(placed: DataFrame, max_results: int, max_sites: int) -> DataFrame:
    """For each row, where the next bin would begin if a bin began at this row: (group, place, next).

    The next bin lies at most max_sites rows ahead, so groups are searched in
    overlapping stretches of that many rows.
    """
    end = placed.groupBy(*_GROUP).agg((F.max("place") + 1).alias("place"), F.max(F.col("before") + F.col("results_count")).alias("before"))
    rows = placed.select(*_GROUP, "place", "before", F.lit(False).alias("is_end")).union(end.select("*", F.lit(True)))
    own = F.expr(f"place div {max_sites}")
    rows = rows.withColumn("_stretch", F.explode(F.array_distinct(F.array(own, F.greatest(own - 1, F.lit(0))))))
    fits = Window.partitionBy(*_GROUP, "_stretch").orderBy("before").rangeBetween(0, max_results)
    reached = F.greatest(F.max("place").over(fits), F.col("place") + 1)
    return (
        rows.withColumn("next", F.least(reached, F.col("place") + max_sites))
        .where((F.col("_stretch") == own) & ~F.col("is_end")).select(*_GROUP, "place", "next")
    )


def _bin_starts(following: DataFrame) -> DataFrame:
    """The rows at which bins begin, with their numbers: (group, place, bin).

    Bins follow from row to row, so each round jumps twice as far as the last: it finds
    as many further bins as are known, and joins the jumps with themselves.
    """
    starts = following.where("place = 1").select(*_GROUP, "place", F.lit(1).alias("bin"))
    jumps, known = following, 1
    while True:
        found = starts.join(jumps, [*_GROUP, "place"]).select(*_GROUP, F.col("next").alias("place"), (F.col("bin") + known).alias("bin"))
        found = materialize(found.join(following.select(*_GROUP, "place"), [*_GROUP, "place"], "left_semi"), "further-bins")
        if found.isEmpty():
            return starts
        starts = starts.union(found)
        onward = jumps.select(*_GROUP, F.col("place").alias("next"), F.col("next").alias("_onward"))
        jumps = materialize(jumps.join(onward, [*_GROUP, "next"]).select(*_GROUP, "place", F.col("_onward").alias("next")), "bin-jumps")
        known *= 2


def capacity_bins(
    counts: DataFrame, max_results: int = settings.MAX_RESULTS, max_sites: int = settings.MAX_SITES
) -> DataFrame:
    """Split each (cell, name) group's site counts into bins bounded by record and site limits.

    Rows are taken by count descending, then site_id, lon, lat and datum. The first
    row opens bin 1; a row opens the next bin when adding it would push the bin's
    sum above max_results or its rows above max_sites (a sum equal to the limit
    stays). Most groups fit one bin as a whole. The others are binned by jumps from
    bin to bin, so a group of any size is spread over tasks.
    """
    counts = counts.select(*_BIN_COLUMNS)
    sizes = counts.groupBy(*_GROUP).agg(F.sum("results_count").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    large = materialize(sizes.where((F.col("_sum") > max_results) | (F.col("_n") > max_sites)).select(*_GROUP), "large-groups")
    if large.isEmpty():
        return counts.withColumn("bin", F.lit(1))
    placed = materialize(_placed(counts.join(large, _GROUP, "left_semi")), "placed-counts")
    following = materialize(_next_bins(placed, max_results, max_sites), "next-bins")
    members = _bin_starts(following).join(following, [*_GROUP, "place"]).select(
        *_GROUP, "bin", F.explode(F.sequence("place", F.col("next") - 1)).alias("place")
    )
    binned = placed.join(members, [*_GROUP, "place"]).select(*_BIN_COLUMNS, "bin")
    return counts.join(large, _GROUP, "left_anti").select(*_BIN_COLUMNS, F.lit(1).alias("bin")).union(binned)


def rank_in_order(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """1-based rank of each distinct value of a column in binary order, computed without one task.

    Values are range-partitioned and sorted; each row's rank is its position in its
    partition plus the row counts of all earlier partitions. The partitioned data
    is written once so both uses see the same partitioning.
    """
    values = df.select(column).distinct()
    parted = materialize(
        values.repartitionByRange(F.col(column).asc_nulls_last())
        .sortWithinPartitions(F.col(column).asc_nulls_last())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ranked",
    )
    parted = parted.withColumns({"_pid": F.shiftright("_mid", 33), "_pos": F.col("_mid").bitwiseAND((1 << 33) - 1)})
    sizes = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so the running offset is computed on a tiny table.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return parted.join(F.broadcast(offsets), "_pid").select(
        column, (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(name)
    )


def number_batches(binned: DataFrame, counts: DataFrame) -> DataFrame:
    """Number and label every site count's batch.

    Within a cell, the (name, bin) pairs of the well-formed rows are numbered 1, 2,
    ... in binary order of name then bin. Each distinct malformed id, in binary
    order, is numbered after the largest well-formed number (0 if none), for all of
    its rows. The label is the cell id, '_' and the number zero-padded to the
    digits of the largest number. Malformed ids are fetched by box, not by id.
    """
    pairs = binned.select("grid_id", "characteristic", "bin").distinct()
    numbered = pairs.withColumn(
        "_number",
        F.dense_rank().over(Window.partitionBy("grid_id").orderBy("characteristic", "bin")).cast("long"),
    )
    good = binned.join(numbered, ["grid_id", "characteristic", "bin"]).select(
        *SITE_COUNT_KEY, "results_count", "_number", F.lit(True).alias("pull_by_id")
    )
    top_good = numbered.agg(F.coalesce(F.max("_number"), F.lit(0)).alias("m"))
    bad = counts.where(is_malformed_id(F.col("site_id")))
    ranks = rank_in_order(bad, "site_id", "_rank")
    bad = bad.join(ranks, "site_id").select(
        *SITE_COUNT_KEY,
        "results_count",
        (F.col("_rank") + top_good.scalar()).alias("_number"),
        F.lit(False).alias("pull_by_id"),
    )
    plan = good.unionByName(bad)
    width = plan.agg(F.length(F.max("_number").cast("string")).alias("w"))
    return plan.select(
        "site_id",
        "lat",
        "lon",
        "datum",
        "grid_id",
        "characteristic",
        "results_count",
        F.concat(F.col("grid_id"), F.lit("_"), F.lpad(F.col("_number").cast("string"), width.scalar(), "0")).alias(
            "download_grp"
        ),
        "pull_by_id",
    )


def download_plan(
    counts: DataFrame, max_sites: int = settings.MAX_SITES, max_results: int = settings.MAX_RESULTS
) -> DataFrame:
    """Every site count assigned to a size-limited, labelled download batch."""
    binned = capacity_bins(well_formed_sites(counts), max_results, max_sites)
    return number_batches(binned, counts)
