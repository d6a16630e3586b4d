"""Reports over the area inventory and the enriched results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnos import settings
from limnos.session import materialize

_DAY_MICROS = 86_400_000_000


def provider_row_share(area_inv: DataFrame) -> DataFrame:
    """Each provider's percentage of inventory rows."""
    per = area_inv.groupBy("provider").agg(F.count(F.lit(1)).alias("_n"))
    total = area_inv.agg(F.count(F.lit(1)).alias("t"))
    return per.select("provider", (F.col("_n") * 100.0 / total.scalar()).alias("percent_rows"))


def provider_site_share(area_inv: DataFrame) -> DataFrame:
    """Each provider's percentage of distinct sites; a site served by two providers counts for both."""
    per = area_inv.groupBy("provider").agg(F.count_distinct("site_id").alias("_n"))
    total = area_inv.agg(F.count_distinct("site_id").alias("t"))
    return per.select("provider", (F.col("_n") * 100.0 / total.scalar()).alias("percent_sites"))


def characteristics_per_site(area_inv: DataFrame) -> DataFrame:
    """Inventory rows per (site, provider, organization) and per (site, provider), in one grouping-sets pass."""
    grouped = area_inv.groupingSets(
        [["site_id", "provider", "org_name"], ["site_id", "provider"]], "site_id", "provider", "org_name"
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.grouping("org_name").alias("_g"))
    return grouped.select("site_id", "provider", "org_name", (F.col("_g") == 0).alias("by_org"), "n_rows")


def rich_site_characteristics(area_inv: DataFrame, n: int = settings.RICH_SITE_ROWS) -> DataFrame:
    """Distinct names measured at sites whose (site, provider, organization) group has exactly n rows."""
    sites = (
        area_inv.groupBy("site_id", "provider", "org_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == n)
        .select("site_id")
        .distinct()
    )
    return area_inv.join(sites, "site_id", "left_semi").select("characteristic").distinct()


def top_sites(per_site: DataFrame, k: int = settings.TOP_SITES) -> DataFrame:
    """The k organization groups with the most rows, ranked 1..k (ties by id, provider, organization)."""
    order = [
        F.col("n_rows").desc(),
        F.col("site_id").asc_nulls_last(),
        F.col("provider").asc_nulls_last(),
        F.col("org_name").asc_nulls_last(),
    ]
    top = per_site.where(F.col("by_org")).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "site_id", "provider", "org_name", "n_rows"
    )


def top_site_detail(area_inv: DataFrame, ranked: DataFrame) -> DataFrame:
    """All inventory rows of the site ranked first."""
    first = ranked.where(F.col("rank") == 1).select("site_id")
    return area_inv.join(first, "site_id", "left_semi")


def observation_class(count: Column, breaks: Sequence[int] = settings.OBSERVATION_CLASS_BREAKS,
                      labels: Sequence[str] = settings.OBSERVATION_CLASS_LABELS) -> Column:
    """Label a count by the first class whose upper bound it does not exceed."""
    expr = None
    for bound, label in zip(breaks, labels):
        expr = F.when(count <= bound, F.lit(label)) if expr is None else expr.when(count <= bound, F.lit(label))
    return expr.otherwise(F.lit(labels[len(breaks)]))


def _repeats(repeats: DataFrame) -> tuple[DataFrame, Column]:
    """The repeats table under names of its own, and a site's repeats (1 if it is not listed)."""
    return repeats.select("site_id", F.col("repeats").alias("_repeats")), F.coalesce("_repeats", F.lit(1))


def coverage(results: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per site and name: date range, observations, years and months covered, mean value.

    The enriched dataset repeats a site's results for every watershed, type and location
    of the site. `repeats` (site_id, repeats) says how often, so the results themselves
    are reduced before they meet it, and a busy site is never joined whole. Results are first reduced per (site, name, year, month), which combines
    map-side; the second aggregation sees at most one row per month. Years and
    months are listed in order of the first date they appear; the mean is NULL
    when any value is NULL.
    """
    base = results.select(
        "site_id", "characteristic", F.try_to_date(F.col("start_date"), "yyyy-MM-dd").alias("_d"), "value"
    )
    months = base.groupBy("site_id", "characteristic", F.year("_d").alias("_y"), F.month("_d").alias("_m")).agg(
        F.min("_d").alias("_first"),
        F.max("_d").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("value").alias("_values"),
        F.sum("value").alias("_sum"),
    )
    dated = F.col("_first").isNotNull()
    summary = months.groupBy("site_id", "characteristic").agg(
        F.min("_first").alias("min_date"),
        F.max("_last").alias("max_date"),
        F.sum("_rows").alias("_rows"),
        F.sum("_values").alias("_values"),
        F.sum("_sum").alias("_sum"),
        F.array_sort(F.collect_list(F.when(dated, F.struct("_first", "_y")))).alias("_years"),
        F.array_sort(F.collect_list(F.when(dated, F.struct("_first", "_m")))).alias("_months"),
    )

    table, times = _repeats(repeats)
    summary = summary.join(table, "site_id", "left").withColumn("nbr_observations", (F.col("_rows") * times).cast("long"))

    def listing(arr: str, field: str) -> Column:
        values = F.array_distinct(F.transform(F.col(arr), lambda s: s[field].cast("string")))
        return F.array_join(values, ", ")

    return summary.select(
        "site_id",
        "characteristic",
        "min_date",
        "max_date",
        "nbr_observations",
        listing("_years", "_y").alias("years_coverage"),
        listing("_months", "_m").alias("months_coverage"),
        F.when(F.col("_values") == F.col("_rows"), F.col("_sum") / F.col("_values")).alias("mean_value"),
        observation_class(F.col("nbr_observations")).alias("nbr_obs_classes"),
    )


def site_year_counts(results: DataFrame, repeats: DataFrame) -> DataFrame:
    """Enriched rows per site, parameter and calendar year; an invalid date counts under a NULL year.

    Results are counted before they meet their site's number of enriched rows.
    """
    year = F.year(F.try_to_date(F.col("start_date"), "yyyy-MM-dd"))
    counts = results.groupBy("site_id", "parameter", year.alias("year")).agg(F.count(F.lit(1)).alias("_n"))
    table, times = _repeats(repeats)
    return counts.join(table, "site_id", "left").select("site_id", "parameter", "year", (F.col("_n") * times).alias("n_records"))


def ordered_coverage(cov: DataFrame) -> DataFrame:
    """Coverage sorted by observations, largest first (ties by site and name)."""
    return cov.orderBy(F.col("nbr_observations").desc(), F.col("site_id").asc_nulls_last(), F.col("characteristic").asc_nulls_last())


def observation_classes(cov: DataFrame, keep: Sequence[str] = (settings.OBSERVATION_CLASS_LABELS[-1],)) -> DataFrame:
    """Coverage rows of the given classes (by default the top class only)."""
    return cov.where(F.col("nbr_obs_classes").isin(*keep))


def locate_coverage(cov: DataFrame, area_inv: DataFrame) -> DataFrame:
    """Coverage rows with every distinct location of their site; NULL location if none."""
    points = area_inv.select("site_id", "lon", "lat").distinct()
    return cov.join(points, "site_id", "left").select(*cov.columns, "lon", "lat")


def match_characteristic(df: DataFrame, pattern: str = "[tT]emp") -> DataFrame:
    """Rows whose characteristic matches the pattern (by default temperature names)."""
    return df.where(F.col("characteristic").rlike(pattern))


def records_summary(df: DataFrame, columns: Sequence[str] = ("parameter", "characteristic", "unit")) -> DataFrame:
    """Row counts by the given columns, ignoring absent ones; NULLs form their own groups."""
    present = [c for c in columns if c in df.columns]
    return df.groupBy(*present).agg(F.count(F.lit(1)).alias("n_records"))


def category_summary(enriched: DataFrame) -> DataFrame:
    """Per parameter and waterbody category: distinct sites, records and the first and last date.

    Shows how much data each parameter has at sites along larger streams, along
    saline lakes, or neither. NULL parameters and categories form their own
    groups; text that is not a valid date is ignored by the date range. The
    distinct-site count is a two-level aggregation that combines map-side, so a
    busy site is reduced before it is shuffled.
    """
    day = F.try_to_date(F.col("start_date"), "yyyy-MM-dd")
    return enriched.groupBy("parameter", "stream_order_category").agg(
        F.count_distinct("site_id").alias("n_sites"),
        F.count(F.lit(1)).alias("n_records"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
    )


def landing_lag(results: DataFrame) -> DataFrame:
    """Per organization, how late its records land: the greatest lag and the one that 99% do not exceed.

    A record's lag runs from the first landing of its site and characteristic, in days
    with fractions. Rows equal in `result_id` are one record. The 99% value is exact:
    it is looked for in days, then in the seconds of the day found, then in
    microseconds, so an organization's records are only ever counted per bin.
    """
    series = ["site_id", "characteristic"]
    records = results.select("result_id", "org_id", *series, F.unix_micros("landed_at").alias("landed")).dropDuplicates(["result_id"])
    records = materialize(records, "landed-records")
    first = materialize(records.groupBy(*series).agg(F.min("landed").alias("first")), "first-landings")
    lags = materialize(records.join(first, series).select("org_id", (F.col("landed") - F.col("first")).alias("lag")), "landing-lags")

    total = lags.groupBy("org_id").agg(F.count(F.lit(1)).alias("n_records"), F.max("lag").alias("longest"))
    # `left` more records, counted from the bin that starts at `low`, reach the share asked for.
    total = total.select("*", F.expr("(99 * n_records + 99) div 100").alias("left"), F.lit(0).cast("long").alias("low"))
    found, width = total, None
    for finer in (_DAY_MICROS, 1_000_000, 1):
        inside = lags.join(found.select("org_id", "low"), "org_id")
        if width:
            inside = inside.where((F.col("lag") >= F.col("low")) & (F.col("lag") < F.col("low") + width))
        start = F.col("lag") - F.col("lag") % finer
        bins = inside.groupBy("org_id", start.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.partitionBy("org_id").orderBy("bin"))
        reached = bins.select("org_id", "bin", "n", upto.alias("upto")).join(found, "org_id").where("upto >= left and upto - n < left")
        found = reached.select("org_id", "n_records", "longest", F.expr("left - upto + n").alias("left"), F.col("bin").alias("low"))
        found, width = materialize(found, "settled-lags"), finer
    return found.select(
        "org_id", "n_records", (F.col("low") / _DAY_MICROS).alias("settled_lag_days"), (F.col("longest") / _DAY_MICROS).alias("max_lag_days")
    )
