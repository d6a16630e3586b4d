"""Runnable jobs, each a function of (spark, data_dir) returning a DataFrame.

data_dir is a folder of landed tables (see limnos.sources.tables). Jobs that
produce a dataset or a log write it under a fresh folder of the session's shared
checkpoint location (or ``output_dir``) and return the data read back from it,
so the returned DataFrame no longer carries the job's lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from limnos import settings
from limnos.operators import (
    batching,
    cleaning,
    fetch,
    formatting,
    inventory,
    refresh,
    reports,
    spatial,
    units,
    vocabulary,
)
from limnos.plans.datapull import DataPull, PullSettings, enrich_results, dataset_profile as _profile
from limnos.session import materialize, work_dir
from limnos.sources import sinks
from limnos.sources.tables import Tables, scan_summary_csv
from limnos.sources.tables import vocabulary_from_xml as xml_names


def _out(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else work_dir(spark, name)


def _written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a dataset and read it back with its schema and column order."""
    sinks.write_dataset(df, path, partition_by)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*[F.col(f"`{c}`") for c in df.columns])


def _logged(summary: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Compute a summary once, write it as a CSV log and return the computed rows.

    The rows are written once as Parquet, so the log and the returned DataFrame
    do not each recompute the pipeline behind the summary.
    """
    done = materialize(summary, "summary")
    sinks.write_summary_csv(done, path, order_by)
    return done


# ---------------------------------------------------------------- names


def crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter configuration flattened to (characteristic, parameter) rows."""
    return vocabulary.crosswalk(Tables(spark, data_dir).param_groups)


def vocabulary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct valid characteristic names."""
    return vocabulary.vocabulary(Tables(spark, data_dir).char_vocab)


def select_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the chosen parameters that are valid."""
    return DataPull(spark, data_dir).selected


def validate_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured name marked valid or not; invalid names are logged."""
    pull = DataPull(spark, data_dir)
    vocabulary.invalid_characteristics(pull.names, pull.vocab, warn=True)
    return vocabulary.validate_characteristics(pull.names, pull.vocab)


def similar_characteristics(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Vocabulary names similar to each chosen parameter, with a text report per parameter."""
    pull = DataPull(spark, data_dir)
    similar = pull.similar
    vocabulary.write_names_report(vocabulary.names_report(similar), _out(spark, "similar-names", output_dir), pull.cfg.parameters)
    return similar


def names_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows of the similar-name report, written as one text file per parameter."""
    pull = DataPull(spark, data_dir)
    report = vocabulary.names_report(pull.similar)
    vocabulary.write_names_report(report, _out(spark, "names-report", output_dir), pull.cfg.parameters)
    return report


def names_report_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The similar-name report's text files read back: parameter, line_number and line."""
    pull = DataPull(spark, data_dir)
    report = vocabulary.names_report(pull.similar)
    files = vocabulary.write_names_report(report, _out(spark, "names-report", output_dir), pull.cfg.parameters)
    parts = [
        spark.read.text(path, wholetext=True).select(F.lit(parameter).alias("parameter"), F.posexplode(F.split(F.expr("trim(trailing '\n' from value)"), "\n")))
        for parameter, path in files.items()
    ]
    return reduce(DataFrame.union, parts).select("parameter", (F.col("pos") + 1).alias("line_number"), F.col("col").alias("line"))


def vocabulary_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct valid characteristic names of the landed code-list files."""
    return xml_names(Tables(spark, data_dir).char_vocab_xml)


# ---------------------------------------------------------------- geometry


def area_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watershed vertices assembled into one polygon per feature part."""
    return spatial.area_polygons(Tables(spark, data_dir).watersheds)


def dissolve_flowlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines merged per comid and stream order."""
    return spatial.dissolve_flowlines(Tables(spark, data_dir).flowlines)


def global_grid(spark: SparkSession, data_dir: str, cell: tuple[float, float] = settings.GRID_CELL) -> DataFrame:
    """The cells by which portal requests are split, with the number of known sites in each."""
    return spatial.sites_per_cell(spatial.global_grid(spark, cell), Tables(spark, data_dir).wq_sites, cell)


def nearest_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area site's nearest stream line, with its order and distance."""
    pull = DataPull(spark, data_dir)
    sites = pull.area_inventory.select("site_id", "lon", "lat").distinct()
    near = spatial.nearest_lines(sites, pull.t.flowlines)
    return sites.join(near, ["lon", "lat"]).select("site_id", "lon", "lat", "comid", "stream_order", "distance_m")


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding boxes of the geometry layers and their features."""
    t = Tables(spark, data_dir)
    return spatial.layer_extent({"watersheds": t.watersheds, "lakes": t.lakes, "flowlines": t.flowlines})


def cells_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global grid cells touching the watershed area."""
    return DataPull(spark, data_dir).cells


def cell_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area cell with every selected name."""
    return DataPull(spark, data_dir).requests


# ---------------------------------------------------------------- inventory


def sites_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites inside the project's longitude/latitude box."""
    return inventory.sites_in_box(Tables(spark, data_dir).wq_sites)


def attach_datum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows with each matching site's datum."""
    t = Tables(spark, data_dir)
    return inventory.attach_datum(t.wq_inventory, t.wq_sites)


def harmonize_datum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory coordinates moved to WGS84; rows without a datum drop."""
    t = Tables(spark, data_dir)
    return inventory.harmonize_datum(inventory.attach_datum(t.wq_inventory, t.wq_sites))


def sites_in_area(spark: SparkSession, data_dir: str, buffer_m: float = 0.0) -> DataFrame:
    """WGS84 inventory rows in, on or within buffer_m of a watershed polygon."""
    t = Tables(spark, data_dir)
    rows = inventory.harmonize_datum(inventory.attach_datum(t.wq_inventory, t.wq_sites))
    return inventory.sites_in_area(rows, t.watersheds, buffer_m)


def area_inventory(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The area inventory, written as a table together with its per-name summary CSV."""
    out = _out(spark, "area-inventory", output_dir)
    area = _written(DataPull(spark, data_dir).area_inventory, f"{out}/area_inventory")
    sinks.write_summary_csv(inventory.inventory_summary(area), f"{out}/inventory_summary_csv", ["characteristic"])
    return area


def keep_null_datum_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area inventory keeping sites without a datum (treated as WGS84)."""
    return DataPull(spark, data_dir, PullSettings(keep_null_datum=True)).area_inventory


def build_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site inventory computed from landed results and sites."""
    pull = DataPull(spark, data_dir)
    return inventory.build_inventory(pull.t.wq_results, pull.t.wq_sites, pull.requests)


def buffered_inventory(spark: SparkSession, data_dir: str, buffer_m: float = 5000.0, output_dir: str | None = None) -> DataFrame:
    """Landed records of sites in the area or within buffer_m of it; the cells to request are written beside them."""
    pull, out = DataPull(spark, data_dir), _out(spark, "buffered-inventory", output_dir)
    _written(spatial.cells_in_area(pull.area, buffer_m=buffer_m), f"{out}/cells")
    found = inventory.buffered_inventory(pull.t.wq_results, pull.t.wq_sites, pull.selected, pull.area, buffer_m)
    return _written(found, f"{out}/inventory")


def appended_chunks(chunks: Sequence[DataFrame], output_dir: str) -> DataFrame:
    """Separately delivered result chunks as one written raw table of text fields."""
    return _written(formatting.append_results(chunks), output_dir)


def inventory_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows and summed counts per name of the area inventory, also written as CSV."""
    summary = inventory.inventory_summary(DataPull(spark, data_dir).area_inventory)
    return _logged(summary, _out(spark, "inventory-summary", output_dir), ["characteristic"])


def summary_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The inventory summary written as CSV and read back as the counts a later download should reach."""
    path = _out(spark, "inventory-summary", output_dir)
    sinks.write_summary_csv(inventory.inventory_summary(DataPull(spark, data_dir).area_inventory), path, ["characteristic"])
    return scan_summary_csv(spark, path).withColumnsRenamed({"n_sites": "expected_sites", "n_records": "expected_records"})


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, how the area's sites and expected records changed since the previous inventory."""
    now = DataPull(spark, data_dir).site_counts
    before = DataPull(spark, data_dir, inventory_table="wq_inventory_prev").site_counts
    return inventory.inventory_changes(before, now)


def sites_in_nad83(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site table moved to the NAD83 datum."""
    return inventory.harmonize_datum(Tables(spark, data_dir).wq_sites, target="NAD83")


def site_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sites of the area inventory with type and location."""
    return inventory.site_dictionary(DataPull(spark, data_dir).area_inventory)


def site_watersheds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site dictionary with each containing watershed's name."""
    return DataPull(spark, data_dir).dictionary


def sites_near_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area sites within 250 m of a stream line."""
    return DataPull(spark, data_dir).near_streams


def sites_near_lakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area sites inside or within 250 m of a lake."""
    return DataPull(spark, data_dir).near_lakes


def waterbody_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area site's waterbody category."""
    return DataPull(spark, data_dir).category


def enriched_inventory(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The area inventory with waterbody categories, written as a dataset."""
    return _written(DataPull(spark, data_dir).enriched_inventory, _out(spark, "enriched-inventory", output_dir))


def changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell and name groups whose inventory changed since the previous run."""
    t = Tables(spark, data_dir)
    return refresh.changed_partitions(t.wq_inventory, t.wq_inventory_prev)


# ---------------------------------------------------------------- batches


def site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected records per site location, cell and name."""
    return DataPull(spark, data_dir).site_counts


def oversized_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site counts too large for one batch."""
    return inventory.oversized_sites(DataPull(spark, data_dir).site_counts)


def malformed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site ids that cannot be requested by id."""
    return batching.malformed_ids(Tables(spark, data_dir).wq_sites)


def well_formed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site counts without the malformed ids."""
    return batching.well_formed_sites(DataPull(spark, data_dir).site_counts)


def capacity_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed site counts split into bins by record and site limits."""
    pull = DataPull(spark, data_dir)
    return batching.capacity_bins(batching.well_formed_sites(pull.site_counts), pull.cfg.max_results, pull.cfg.max_sites)


def number_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins numbered and labelled per cell, malformed ids last."""
    return DataPull(spark, data_dir).plan


def download_plan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The download plan, written as CSV ordered by batch label."""
    plan = DataPull(spark, data_dir).plan
    sinks.write_table_csv(plan, _out(spark, "download-plan", output_dir), ["download_grp", "site_id", "characteristic"])
    return plan


def site_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded box of every download batch."""
    return spatial.site_bbox(DataPull(spark, data_dir).plan)


# ---------------------------------------------------------------- fetch and reconcile


def request_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results meeting the request's media, site types and dates."""
    t = Tables(spark, data_dir)
    return inventory.request_filter(t.wq_results, t.wq_sites)


def fetch_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of the batches requested by id."""
    pull = DataPull(spark, data_dir)
    return fetch.fetch_by_id(pull.t.wq_results, pull.plan)


def fetch_by_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of the batches requested by box."""
    pull = DataPull(spark, data_dir)
    return fetch.fetch_by_bbox(pull.t.wq_results, pull.plan, pull.t.wq_sites)


def download_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct sites and rows fetched per name, also written as CSV."""
    summary = fetch.download_summary(DataPull(spark, data_dir).fetched)
    return _logged(summary, _out(spark, "download-summary", output_dir), ["characteristic"])


def download_reconciliation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Expected against fetched counts per fetched name; differences are logged, fetched counts written."""
    pull = DataPull(spark, data_dir)
    actual = _logged(fetch.download_summary(pull.fetched), _out(spark, "download-summary", output_dir), ["characteristic"])
    reconciled = materialize(
        fetch.reconcile_counts(inventory.inventory_summary(pull.area_inventory), actual), "reconciliation"
    )
    fetch.warn_differences(reconciled)
    return reconciled


def reconcile_counts_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation that also reports names expected but never fetched."""
    pull = DataPull(spark, data_dir)
    return fetch.reconcile_counts(
        inventory.inventory_summary(pull.area_inventory), fetch.download_summary(pull.fetched), how="full"
    )


# ---------------------------------------------------------------- formatting (over all landed results)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result and limit values typed as numbers beside their original text."""
    return formatting.coerce_numeric(Tables(spark, data_dir).wq_results)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed results with blank markers turned to NULL."""
    return formatting.format_results(Tables(spark, data_dir).wq_results)


def arrange_columns(spark: SparkSession, data_dir: str, drop: Sequence[str] = ()) -> DataFrame:
    """Formatted results in fixed column order, with optional droppable columns removed."""
    return formatting.arrange_columns(formatting.format_results(Tables(spark, data_dir).wq_results), drop=drop)


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result texts that failed to parse, with their counts."""
    return formatting.unparsed_values(formatting.format_results(Tables(spark, data_dir).wq_results))


def attach_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted results with the parameter of their characteristic."""
    t = Tables(spark, data_dir)
    return cleaning.attach_parameter(formatting.format_results(t.wq_results), vocabulary.crosswalk(t.param_groups))


# ---------------------------------------------------------------- cleaning (over fetched results)


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched, formatted results flagged when they carry no usable value."""
    return cleaning.flag_missing(DataPull(spark, data_dir).formatted)


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged results with duplicate keys marked; nothing removed."""
    return cleaning.flag_duplicates(DataPull(spark, data_dir).flagged)


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deterministic survivor per duplicate key."""
    return DataPull(spark, data_dir).cleaned


def clean_results(spark: SparkSession, data_dir: str, remove_duplicated_rows: bool = True) -> DataFrame:
    """Parameters attached, missing and duplicated results flagged, one row per key; removals are logged."""
    pull = DataPull(spark, data_dir, PullSettings(remove_duplicated_rows=remove_duplicated_rows))
    if not remove_duplicated_rows:
        return pull.cleaned
    pull.removed = Observation("duplicates")
    cleaned = materialize(pull.cleaned, "cleaned-results")
    cleaning.log_removed(pull.removed)
    return cleaned


def _parameter_rows(df: DataFrame, parameter: str) -> DataFrame:
    return df.where(F.col("parameter") == parameter)


def harmonize_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature rows of the cleaned results, Fahrenheit converted to Celsius."""
    return units.harmonize_temperature(_parameter_rows(DataPull(spark, data_dir).cleaned, "temperature"))


def harmonize_conductivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conductivity rows of the cleaned results in uS/cm."""
    return units.harmonize_conductivity(_parameter_rows(DataPull(spark, data_dir).cleaned, "conductivity"))


def conductivity_borrow_limit_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conductivity rows harmonized after filling a missing unit from the detection limit."""
    rows = _parameter_rows(DataPull(spark, data_dir).cleaned, "conductivity")
    return units.harmonize_conductivity(rows, borrow_limit_unit=True)


def harmonize_nitrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nitrate rows of the cleaned results with ug/l converted to mg/L."""
    return units.harmonize_nitrate(_parameter_rows(DataPull(spark, data_dir).cleaned, "nitrate"))


def clean_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned results with each parameter's cleaner applied."""
    return DataPull(spark, data_dir).harmonized


def custom_parameter_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonization with a user table cleaner registered for nitrate beside the shipped ones."""
    cleaners = {**units.default_cleaners(), "nitrate": units.harmonize_nitrate}
    return DataPull(spark, data_dir, PullSettings(cleaners=cleaners)).harmonized


def harmonized_results(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Harmonized results, written partitioned by parameter; duplicates removed are logged."""
    pull = DataPull(spark, data_dir)
    pull.removed = Observation("duplicates")
    written = _written(pull.harmonized, _out(spark, "harmonized-results", output_dir), ["parameter"])
    cleaning.log_removed(pull.removed)
    return written


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonized results without those flagged missing."""
    return cleaning.drop_missing(DataPull(spark, data_dir).harmonized)


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization, how late its records land, to tell when older data can be taken as complete."""
    return reports.landing_lag(Tables(spark, data_dir).wq_results)


def site_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records per site, parameter and year, the table behind yearly coverage plots."""
    pull = DataPull(spark, data_dir)
    return reports.site_year_counts(cleaning.drop_missing(pull.harmonized), pull.site_repeats)


def records_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Harmonized record counts by parameter, name and unit, written as CSV (NULL as NA)."""
    summary = reports.records_summary(DataPull(spark, data_dir).harmonized)
    return _logged(summary, _out(spark, "records-summary", output_dir), ["parameter", "characteristic", "unit"])


def enriched_results(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Harmonized, non-missing results with waterbody, site type and watershed, written as a dataset."""
    return _written(DataPull(spark, data_dir).enriched, _out(spark, "enriched-results", output_dir))


# ---------------------------------------------------------------- reports


def provider_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's share of area inventory rows."""
    return reports.provider_row_share(DataPull(spark, data_dir).area_inventory)


def provider_site_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's share of distinct area sites."""
    return reports.provider_site_share(DataPull(spark, data_dir).area_inventory)


def characteristics_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows per site and provider, with and without the organization."""
    return reports.characteristics_per_site(DataPull(spark, data_dir).area_inventory)


def rich_site_characteristics(spark: SparkSession, data_dir: str, n: int = 13) -> DataFrame:
    """Distinct names at sites with exactly n inventory rows."""
    return reports.rich_site_characteristics(DataPull(spark, data_dir).area_inventory, n)


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six sites with the most inventory rows."""
    return reports.top_sites(reports.characteristics_per_site(DataPull(spark, data_dir).area_inventory))


def top_site_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """All area inventory rows of the top site."""
    area = DataPull(spark, data_dir).area_inventory
    return reports.top_site_detail(area, reports.top_sites(reports.characteristics_per_site(area)))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per site and name, largest observation counts first."""
    return reports.ordered_coverage(DataPull(spark, data_dir).coverage)


def observation_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage rows with more than a thousand observations."""
    return reports.observation_classes(DataPull(spark, data_dir).coverage)


def locate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage rows with their sites' locations."""
    pull = DataPull(spark, data_dir)
    return reports.locate_coverage(pull.coverage, pull.area_inventory)


def temperature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located coverage of temperature names."""
    pull = DataPull(spark, data_dir)
    return reports.match_characteristic(reports.locate_coverage(pull.coverage, pull.area_inventory))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites, records and date range per parameter and waterbody category of the enriched results."""
    return reports.category_summary(DataPull(spark, data_dir).enriched)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-run figures of the harmonized data pull."""
    return _profile(DataPull(spark, data_dir, write_harmonized=True))


def export_datasets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the three final datasets (overwriting earlier exports) and report their row counts.

    The enriched results are built from the written harmonized results, so the
    harmonization runs once.
    """
    out = _out(spark, "export", output_dir)
    pull = DataPull(spark, data_dir)
    harmonized = _written(pull.harmonized, f"{out}/harmonized_results", ["parameter"])
    enriched = _written(enrich_results(harmonized, pull.category, pull.dictionary), f"{out}/enriched_results")
    inventory_rows = _written(pull.enriched_inventory, f"{out}/enriched_inventory")
    counts = [
        ("harmonized_results", harmonized.count()),
        ("enriched_results", enriched.count()),
        ("enriched_inventory", inventory_rows.count()),
    ]
    return spark.createDataFrame(counts, "dataset string, n_rows bigint")
