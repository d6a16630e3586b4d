"""Site inventory: request filters, datums, the area of interest and site dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos import settings
from limnos.functions import grid as G
from limnos.functions.datum import nad27_to_wgs84
from limnos.operators import spatial

# Datums kept as they are and relabelled to the target (NAD83 and WGS84 lie within a metre or two of each other).
WGS84_LIKE_DATUMS = ("NAD83", "WGS84", "UNKWN", "OTHER")
TARGET_DATUMS = ("WGS84", "NAD83")


def request_filter(
    results: DataFrame,
    sites: DataFrame | None = None,
    media: Sequence[str] = settings.SAMPLE_MEDIA,
    site_types: Sequence[str] | None = settings.SITE_TYPES,
    start_date: str = settings.START_DATE,
    end_date: str = settings.END_DATE,
) -> DataFrame:
    """Results matching the request: media list, inclusive ISO start-date range and site types.

    Dates compare as ISO text, so the predicate reaches the Parquet scan; an empty
    bound leaves that side open. Site types are tested through a semi join to the
    sites, keeping every result row once.
    """
    cond = F.col("media").isin(*media)
    if start_date:
        cond = cond & (F.col("start_date") >= F.lit(start_date))
    if end_date:
        cond = cond & (F.col("start_date") <= F.lit(end_date))
    out = results.where(cond)
    if sites is not None and site_types is not None:
        typed = sites.where(F.col("site_type").isin(*site_types)).select("site_id")
        out = out.join(typed, "site_id", "left_semi").select(*results.columns)
    return out


def attach_datum(inventory: DataFrame, sites: DataFrame) -> DataFrame:
    """Each inventory row with the datum of every site row of the same id (NULL if none)."""
    datums = sites.select("site_id", "datum")
    return inventory.join(datums, "site_id", "left").select(*inventory.columns, "datum")


def harmonize_datum(df: DataFrame, keep_null_datum: bool = False, target: str = "WGS84") -> DataFrame:
    """Move site coordinates to WGS84 or NAD83 in one projection, without a shuffle.

    NAD83, WGS84, UNKWN and OTHER keep their coordinates and take the target's label;
    NAD27 is shifted; other labels pass unchanged. Rows without a datum drop, unless
    ``keep_null_datum`` keeps them as they are with the datum left NULL.
    """
    if target not in TARGET_DATUMS:
        raise ValueError(f"target datum must be one of {', '.join(TARGET_DATUMS)}, not {target!r}")
    datum = F.col("datum")
    out = df if keep_null_datum else df.where(datum.isNotNull())
    lon27, lat27 = nad27_to_wgs84(F.col("lon"), F.col("lat"))
    is27 = datum == "NAD27"
    return out.withColumns(
        {
            "lon": F.when(is27, lon27).otherwise(F.col("lon")),
            "lat": F.when(is27, lat27).otherwise(F.col("lat")),
            "datum": F.when(datum.isin(*WGS84_LIKE_DATUMS) | is27, F.lit(target)).otherwise(datum),
        }
    )


def sites_in_area(df: DataFrame, area_vertices: DataFrame, buffer_m: float = 0.0) -> DataFrame:
    """Rows whose WGS84 point lies in, on, or within buffer_m of an area polygon; NULL points drop."""
    return spatial.keep_points_in_area(df, area_vertices, buffer_m)


def area_inventory(
    inventory: DataFrame,
    sites: DataFrame,
    selected: DataFrame,
    area_vertices: DataFrame,
    site_types: Sequence[str] = settings.SITE_TYPES,
    keep_null_datum: bool = False,
    buffer_m: float = 0.0,
) -> DataFrame:
    """Inventory rows of the selected names and site types whose WGS84 point lies in the area.

    Each row takes the datum of every matching site row; rows without a site
    match drop, and so do rows without a datum unless ``keep_null_datum``.
    Repeated rows and border sites listed under two cells all stay.
    """
    rows = inventory.where(F.col("site_type").isin(*site_types)).join(
        selected.select("characteristic"), "characteristic", "left_semi"
    ).select(*inventory.columns)
    with_datum = rows.join(sites.select("site_id", "datum"), "site_id", "inner").select(*inventory.columns, "datum")
    return sites_in_area(harmonize_datum(with_datum, keep_null_datum), area_vertices, buffer_m)


def cell_name_pairs(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Every area cell with every selected name: the inventory requests to make.

    The product is the request list itself; both sides are bounded by the grid and
    the vocabulary.
    """
    return cells.select("grid_id").distinct().crossJoin(F.broadcast(names.select("characteristic").distinct()))


def build_inventory(
    results: DataFrame,
    sites: DataFrame,
    pairs: DataFrame,
    media: Sequence[str] = settings.SAMPLE_MEDIA,
    site_types: Sequence[str] = settings.SITE_TYPES,
    start_date: str = settings.START_DATE,
    end_date: str = settings.END_DATE,
    min_results: int = settings.MIN_RESULTS,
    cell: tuple[float, float] = settings.GRID_CELL,
) -> DataFrame:
    """The site inventory computed from landed results: records per site, name and cell.

    Results under the request are counted per (site, name) first, which combines
    map-side and so absorbs busy sites, and only those counts are joined to the
    site table. A site's cell comes from its stored coordinates; only requested
    (cell, name) pairs are kept.
    """
    filtered = request_filter(results, None, media, None, start_date, end_date)
    counts = filtered.groupBy("site_id", "characteristic").agg(F.count(F.lit(1)).alias("result_count"))
    typed = sites.where(F.col("site_type").isin(*site_types) & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    joined = counts.join(typed.select("site_id", "org_id", "org_name", "provider", "site_type", "lon", "lat"), "site_id")
    joined = joined.withColumn("grid_id", G.cell_id(F.col("lon"), F.col("lat"), *cell))
    joined = joined.join(pairs.select("grid_id", "characteristic"), ["grid_id", "characteristic"], "left_semi")
    keys = ["site_id", "org_id", "org_name", "provider", "site_type", "characteristic", "lon", "lat", "grid_id"]
    return (
        joined.groupBy(*keys)
        .agg(F.sum("result_count").cast("long").alias("result_count"))
        .where(F.col("result_count") >= min_results)
    )


def buffered_inventory(
    results: DataFrame,
    sites: DataFrame,
    selected: DataFrame,
    area_vertices: DataFrame,
    buffer_m: float = 5000.0,
    media: Sequence[str] = settings.SAMPLE_MEDIA,
    site_types: Sequence[str] = settings.SITE_TYPES,
    start_date: str = settings.START_DATE,
    end_date: str = settings.END_DATE,
    cell: tuple[float, float] = settings.GRID_CELL,
) -> DataFrame:
    """Landed records per site, provider and name for sites in the area or within buffer_m of it.

    The cell is that of the stored coordinates; the point returned and tested is the
    WGS84 one. Sites without a datum or coordinates drop. Records are counted before
    the join, so a busy site arrives there as one row per name.
    """
    filtered = request_filter(results, None, media, None, start_date, end_date)
    filtered = filtered.join(selected.select("characteristic").distinct(), "characteristic", "left_semi")
    counts = filtered.groupBy("site_id", "characteristic").agg(F.count(F.lit(1)).alias("result_count"))
    typed = sites.where(F.col("site_type").isin(*site_types) & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    typed = typed.dropDuplicates(["site_id", "provider"]).withColumn("grid_id", G.cell_id(F.col("lon"), F.col("lat"), *cell))
    located = sites_in_area(harmonize_datum(typed), area_vertices, buffer_m)
    return located.join(counts, "site_id").select(
        "site_id", "org_id", "org_name", "provider", "site_type", "characteristic", "lon", "lat", "grid_id", "result_count", "datum"
    )


def sites_in_box(sites: DataFrame, box: tuple[float, float, float, float] = (-122.0, 35.0, -108.0, 45.0)) -> DataFrame:
    """Site rows whose stored coordinates lie in the box (bounds inclusive)."""
    xmin, ymin, xmax, ymax = box
    return sites.where(F.col("lon").between(xmin, xmax) & F.col("lat").between(ymin, ymax)).select(
        "site_id", "provider", "datum", "lon", "lat"
    )


SITE_COUNT_KEY = ("site_id", "lon", "lat", "datum", "grid_id", "characteristic")


def site_counts(area_inv: DataFrame) -> DataFrame:
    """Expected records per site location, cell and name: the sum of known counts, 0 when none is known."""
    return area_inv.groupBy(*SITE_COUNT_KEY).agg(
        F.coalesce(F.sum("result_count"), F.lit(0)).cast("long").alias("results_count")
    )


def oversized_sites(counts: DataFrame, max_results: int = settings.MAX_RESULTS) -> DataFrame:
    """Site counts larger than one batch may hold; each becomes a batch of its own."""
    return counts.where(F.col("results_count") > max_results)


def inventory_summary(area_inv: DataFrame) -> DataFrame:
    """Per name: inventory rows and their summed counts (NULL if any count is unknown)."""
    return area_inv.groupBy("characteristic").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.when(F.count("result_count") == F.count(F.lit(1)), F.sum("result_count")).cast("long").alias("n_records"),
    )


def inventory_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Sites and expected records per name in two tables of site counts, and what changed.

    Both are reduced to one row per name and site before they meet.
    """
    def reduced(counts: DataFrame, suffix: str) -> DataFrame:
        records = F.coalesce(F.sum("results_count"), F.lit(0)).alias(f"records_{suffix}")
        return counts.groupBy("characteristic", "site_id").agg(records, F.lit(True).alias(f"in_{suffix}"))

    sites = reduced(before, "before").join(reduced(now, "now"), ["characteristic", "site_id"], "full")
    return (
        sites.groupBy("characteristic")
        .agg(
            F.count("in_before").alias("sites_before"), F.count("in_now").alias("sites_now"),
            F.count_if(F.col("in_before").isNull()).alias("sites_added"), F.count_if(F.col("in_now").isNull()).alias("sites_gone"),
            F.coalesce(F.sum("records_before"), F.lit(0)).cast("long").alias("records_before"),
            F.coalesce(F.sum("records_now"), F.lit(0)).cast("long").alias("records_now"),
        )
        .withColumn("records_diff", F.col("records_now") - F.col("records_before"))
    )


def site_dictionary(area_inv: DataFrame) -> DataFrame:
    """Distinct (site_id, site_type, lon, lat) of the area inventory."""
    return area_inv.select("site_id", "site_type", "lon", "lat").distinct()


def site_watersheds(dictionary: DataFrame, watershed_vertices: DataFrame, name: str = "lake_w_state") -> DataFrame:
    """Each dictionary row once per watershed feature containing its point; NULL if none.

    Boundaries count as inside, holes as outside. Features of equal name stay apart.
    """
    hits = spatial.points_in_or_near_polygons(dictionary.select("lon", "lat"), watershed_vertices, 0.0)
    names = watershed_vertices.select("feature_id", name).distinct()
    located = hits.select("lon", "lat", "feature_id").distinct().join(names, "feature_id").select("lon", "lat", name)
    return dictionary.join(located, ["lon", "lat"], "left").select("site_id", "site_type", "lon", "lat", name)


def sites_near_streams(
    area_inv: DataFrame, flowline_vertices: DataFrame, radius_m: float = settings.WATERBODY_DISTANCE_M
) -> DataFrame:
    """Distinct area site ids with a point within radius_m of any stream line."""
    pts = area_inv.select("lon", "lat").distinct()
    near = spatial.points_near_lines(pts, flowline_vertices, radius_m).select("lon", "lat").distinct()
    return area_inv.join(near, ["lon", "lat"], "left_semi").select("site_id").distinct()


def sites_near_lakes(
    area_inv: DataFrame, lake_vertices: DataFrame, radius_m: float = settings.WATERBODY_DISTANCE_M
) -> DataFrame:
    """Distinct area site ids inside a lake (islands excluded) or within radius_m of its shore."""
    pts = area_inv.select("lon", "lat").distinct()
    hits = spatial.points_in_or_near_polygons(pts, lake_vertices, radius_m).select("lon", "lat").distinct()
    return area_inv.join(hits, ["lon", "lat"], "left_semi").select("site_id").distinct()


def waterbody_category(area_inv: DataFrame, near_streams: DataFrame, near_lakes: DataFrame) -> DataFrame:
    """Each area site labelled along a stream, else along a lake, else neither."""
    ids = area_inv.select("site_id").distinct()
    s = near_streams.select("site_id", F.lit(True).alias("_stream"))
    lk = near_lakes.select("site_id", F.lit(True).alias("_lake"))
    out = ids.join(s, "site_id", "left").join(lk, "site_id", "left")
    return out.select(
        "site_id",
        F.when(F.col("_stream"), F.lit(settings.CATEGORY_STREAM))
        .when(F.col("_lake"), F.lit(settings.CATEGORY_LAKE))
        .otherwise(F.lit(settings.CATEGORY_NEITHER))
        .alias("stream_order_category"),
    )


def enrich_inventory(area_inv: DataFrame, category: DataFrame) -> DataFrame:
    """Area inventory rows with their site's waterbody category."""
    return area_inv.join(category, "site_id", "left").select(*area_inv.columns, "stream_order_category")
