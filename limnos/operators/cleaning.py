"""Cleaning of formatted results: parameters, missing flags and duplicates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from limnos import settings
from limnos.functions.text import contains_any_ignore_case

log = logging.getLogger("limnos")

MISSING_FLAG = "flag_missing_result"
DUPLICATE_FLAG = "flag_duplicated_row"


def attach_parameter(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add the parameter of each result's characteristic.

    A left join on the exact name: a name under two parameters (or listed twice)
    gives a row per crosswalk row, an unmapped or NULL name keeps one row with a
    NULL parameter. The crosswalk is configuration-sized, so the planner
    broadcasts it.
    """
    mapping = names.select("characteristic", "parameter").where(F.col("characteristic").isNotNull())
    joined = df.join(mapping, "characteristic", "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], "parameter")


def flag_missing(
    df: DataFrame,
    comment_patterns: Sequence[str] = settings.MISSING_COMMENT_PATTERNS,
    condition_pattern: str = settings.MISSING_CONDITION_PATTERN,
) -> DataFrame:
    """Flag results without a usable value.

    Missing means no value and no detection limit, or a detection condition saying
    the result was not reported, or a comment with one of the listed phrases (case
    ignored). A non-detect that carries a limit is not missing.
    """
    flag = (
        (F.col("value").isNull() & F.col("limit_value").isNull())
        | contains_any_ignore_case(F.col("detection_condition"), [condition_pattern])
        | contains_any_ignore_case(F.col("result_comment"), comment_patterns)
    )
    return df.withColumn(MISSING_FLAG, flag)


def _null_safe_on(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in key])


def flag_duplicates(df: DataFrame, key: Sequence[str] = settings.DUPLICATE_KEY) -> DataFrame:
    """Flag every row whose key (NULLs equal) occurs on two or more rows; no row is removed.

    The per-key counts are a partially aggregated group-by, joined back on the
    key, so a key holding a large share of all rows is split by adaptive skew
    handling (or the repeated keys are broadcast) rather than buffered in one task.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
    # Only keys with copies are joined back: a few percent of all keys, which adaptive
    # execution can broadcast when small enough.
    repeated = counts.where(F.col("_copies") > 1)
    k = repeated.select(*[F.col(c).alias(f"_k_{c}") for c in key], F.lit(True).alias("_repeated"))
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in key])
    joined = df.join(k, cond, "left")
    return joined.select(
        *[df[f"`{c}`"] for c in df.columns], F.coalesce(F.col("_repeated"), F.lit(False)).alias(DUPLICATE_FLAG)
    )


def _survivor_struct(columns: Sequence[str], key: Sequence[str]) -> tuple[Column, list[str]]:
    """Struct ordering rows by every non-key column ascending, NULLs last."""
    payload = [c for c in columns if c not in key]
    fields: list[Column] = []
    for i, c in enumerate(payload):
        fields.append(F.col(f"`{c}`").isNull().alias(f"n{i}"))
        fields.append(F.col(f"`{c}`").alias(f"v{i}"))
    return F.struct(*fields), payload


def remove_duplicates(
    df: DataFrame, key: Sequence[str] = settings.DUPLICATE_KEY, removed: Observation | None = None
) -> DataFrame:
    """Keep one deterministic survivor per key and flag keys that had copies.

    The survivor is the first row when sorted ascending on every column in column
    order, NULLs last, text in binary order. It is computed as the minimum of a
    struct of (is-NULL, value) pairs. Spark sorts rows by key for that, so they are
    shuffled first: a task then sorts one shuffle partition, and not all that it read
    from large files. The survivor's duplicate flag is true when its key had two or more
    rows. An observation given as `removed` gets the number of rows removed, as `rows`,
    when the result is first computed.
    """
    columns = [c for c in df.columns if c != DUPLICATE_FLAG]
    ordering, payload = _survivor_struct(columns, key)
    grouped = df.repartition(*key).groupBy(*key).agg(F.min(ordering).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    if removed is not None:
        grouped = grouped.observe(removed, F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("rows"))
    restored = {c: F.col("_first").getField(f"v{i}").alias(c) for i, c in enumerate(payload)}
    out = [restored.get(c, F.col(f"`{c}`")) for c in columns]
    return grouped.select(*out, (F.col("_copies") > 1).alias(DUPLICATE_FLAG))


def clean_results(
    df: DataFrame,
    names: DataFrame,
    comment_patterns: Sequence[str] = settings.MISSING_COMMENT_PATTERNS,
    key: Sequence[str] = settings.DUPLICATE_KEY,
    remove_duplicated_rows: bool = True,
) -> DataFrame:
    """Attach parameters, flag missing results, flag duplicates and keep one row per key."""
    flagged = flag_missing(attach_parameter(df, names), comment_patterns)
    if remove_duplicated_rows:
        return remove_duplicates(flagged, key)
    return flag_duplicates(flagged, key)


def log_removed(removed: Observation) -> int:
    """Log and return the number of duplicated rows that an already computed de-duplication removed."""
    n = removed.get["rows"]
    log.info("removed %d duplicated rows", n)
    return n


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows not flagged as missing. De-duplication comes first, so a missing survivor drops its key."""
    return df.where(~F.col(MISSING_FLAG))
