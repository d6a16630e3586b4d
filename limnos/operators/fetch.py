"""Fetching planned results from the landed records, and reconciling counts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos import settings
from limnos.operators.inventory import request_filter
from limnos.operators.spatial import site_bbox
from limnos.session import materialize

log = logging.getLogger("limnos")

def keep_requested(requested: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Results whose (site_id, characteristic) is among the keys, each record once.

    The keys are written first, so Spark knows their size: it broadcasts a small set,
    and joins a large one by two plain shuffles, which adaptive execution can split
    at a busy site.
    """
    keys = materialize(keys.select("site_id", "characteristic"), "requested-keys")
    return requested.join(keys, ["site_id", "characteristic"], "left_semi").select(*columns)


def request_filter_results(
    results: DataFrame,
    media: Sequence[str] = settings.SAMPLE_MEDIA,
    start_date: str = settings.START_DATE,
    end_date: str = settings.END_DATE,
) -> DataFrame:
    """Results under the request's media and date range (site types come from the plan)."""
    return request_filter(results, None, media, None, start_date, end_date)


_requested = request_filter_results


def id_batch_keys(plan: DataFrame) -> DataFrame:
    """(site_id, characteristic) pairs of the batches requested by id."""
    return plan.where(F.col("pull_by_id")).select("site_id", "characteristic").distinct()


def bbox_batch_keys(plan: DataFrame, sites: DataFrame, pad_deg: float = settings.BBOX_PAD_DEG) -> DataFrame:
    """(site_id, characteristic) pairs of box batches whose site lies in its batch's box.

    A box request returns every site inside the box; keeping only the batch's own
    (id, name) pairs filters the neighbours back out.
    """
    boxes = plan.where(~F.col("pull_by_id")).select("download_grp", "site_id", "characteristic", "lon", "lat")
    bounds = site_bbox(boxes, pad_deg)
    wanted = boxes.select("download_grp", "site_id", "characteristic").join(bounds, "download_grp")
    located = sites.select("site_id", F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
    inside = wanted.join(located, "site_id").where(
        F.col("_lon").between(F.col("xmin"), F.col("xmax")) & F.col("_lat").between(F.col("ymin"), F.col("ymax"))
    )
    return inside.select("site_id", "characteristic").distinct()


def fetch_by_id(
    results: DataFrame,
    plan: DataFrame,
    media: Sequence[str] = settings.SAMPLE_MEDIA,
    start_date: str = settings.START_DATE,
    end_date: str = settings.END_DATE,
) -> DataFrame:
    """Requested results of the by-id batches; each record once."""
    return keep_requested(_requested(results, media, start_date, end_date), id_batch_keys(plan), results.columns)


def fetch_by_bbox(
    results: DataFrame,
    plan: DataFrame,
    sites: DataFrame,
    media: Sequence[str] = settings.SAMPLE_MEDIA,
    start_date: str = settings.START_DATE,
    end_date: str = settings.END_DATE,
    pad_deg: float = settings.BBOX_PAD_DEG,
) -> DataFrame:
    """Requested results of the box batches, filtered back to each batch's own ids and names."""
    return keep_requested(
        _requested(results, media, start_date, end_date), bbox_batch_keys(plan, sites, pad_deg), results.columns
    )


def fetch_results(
    results: DataFrame,
    plan: DataFrame,
    sites: DataFrame,
    media: Sequence[str] = settings.SAMPLE_MEDIA,
    start_date: str = settings.START_DATE,
    end_date: str = settings.END_DATE,
    pad_deg: float = settings.BBOX_PAD_DEG,
) -> DataFrame:
    """All records the plan requests, in one scan of the results.

    The keys of both batch kinds are combined first, so the large table passes a
    single semi join and a record matching several plan rows appears once.
    """
    keys = id_batch_keys(plan).unionByName(bbox_batch_keys(plan, sites, pad_deg)).distinct()
    return keep_requested(_requested(results, media, start_date, end_date), keys, results.columns)


def download_summary(fetched: DataFrame) -> DataFrame:
    """Per name: distinct sites and all rows actually fetched."""
    return fetched.groupBy("characteristic").agg(
        F.count_distinct("site_id").alias("n_sites"), F.count(F.lit(1)).alias("n_records")
    )


def reconcile_counts(expected: DataFrame, actual: DataFrame, how: str = "left") -> DataFrame:
    """Expected against fetched records and sites per name, with a status.

    By default only fetched names are reported; ``how='full'`` also reports names
    expected but never fetched (their fetched counts are 0). Status is
    'unexpected' without an expected record count, else 'shortfall', 'surplus' or
    'match' by the sign of expected minus fetched records.
    """
    exp = expected.select(
        "characteristic", F.col("n_sites").alias("expected_sites"), F.col("n_records").alias("expected_records")
    )
    if how == "left":
        joined = actual.join(exp, "characteristic", "left")
    elif how == "full":
        joined = actual.join(exp, "characteristic", "full").withColumns(
            {"n_sites": F.coalesce("n_sites", F.lit(0)), "n_records": F.coalesce("n_records", F.lit(0))}
        )
    else:
        raise ValueError("how must be 'left' or 'full'")
    diff = F.col("expected_records") - F.col("n_records")
    return joined.select(
        "characteristic",
        F.col("n_sites").cast("long").alias("n_sites"),
        F.col("n_records").cast("long").alias("n_records"),
        F.col("expected_sites").cast("long").alias("expected_sites"),
        F.col("expected_records").cast("long").alias("expected_records"),
        (F.col("expected_sites") - F.col("n_sites")).cast("long").alias("diff_sites"),
        diff.cast("long").alias("diff_records"),
        F.when(F.col("expected_records").isNull(), F.lit("unexpected"))
        .when(diff > 0, F.lit("shortfall"))
        .when(diff < 0, F.lit("surplus"))
        .otherwise(F.lit("match"))
        .alias("status"),
    )


def warn_differences(reconciled: DataFrame) -> int:
    """Log a warning per name whose record counts differ; returns how many differ."""
    rows = reconciled.where(F.col("status") != "match").orderBy("characteristic").collect()  # one row per name
    for r in rows:
        log.warning(
            "%s: expected %s records, fetched %s (%s)", r.characteristic, r.expected_records, r.n_records, r.status
        )
    return len(rows)
