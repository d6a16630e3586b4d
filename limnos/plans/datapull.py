"""A water-quality data pull as one lazy plan.

DataPull wires the operators together over one folder of landed tables:
inventory the area, plan batches, fetch, format, clean, harmonize and enrich.
Each stage is a property returning a lazy DataFrame, so a caller asking for the
coverage report gets one plan from the Parquet scans to the report, which Catalyst
prunes and pushes down as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos import settings
from limnos.operators import batching, cleaning, fetch, formatting, inventory, reports, spatial, units, vocabulary
from limnos.session import materialize
from limnos.sources.tables import Tables


@dataclass
class PullSettings:
    """Arguments of a data pull; the defaults are the project's request."""

    parameters: Sequence[str] = settings.SELECTED_PARAMETERS
    media: Sequence[str] = settings.SAMPLE_MEDIA
    site_types: Sequence[str] = settings.SITE_TYPES
    start_date: str = settings.START_DATE
    end_date: str = settings.END_DATE
    max_sites: int = settings.MAX_SITES
    max_results: int = settings.MAX_RESULTS
    keep_null_datum: bool = False
    area_buffer_m: float = 0.0
    waterbody_distance_m: float = settings.WATERBODY_DISTANCE_M
    remove_duplicated_rows: bool = True
    cleaners: Mapping[str, object] | None = None
    comment_patterns: Sequence[str] = settings.MISSING_COMMENT_PATTERNS
    duplicate_key: Sequence[str] = settings.DUPLICATE_KEY


class DataPull:
    """The stages of a data pull over one folder of landed tables."""

    def __init__(self, spark: SparkSession, data_dir: str, config: PullSettings | None = None,
                 inventory_table: str = "wq_inventory", materialize: bool = True, write_harmonized: bool = False):
        self.spark = spark
        self.materialize = materialize
        # A job reading the harmonized results several times writes them once.
        self.write_harmonized = write_harmonized
        self.t = Tables(spark, data_dir)
        self.cfg = config or PullSettings()
        self.inventory_table = inventory_table
        # Set to learn how many duplicated rows were removed, once `cleaned` has been computed.
        self.removed: Observation | None = None

    def narrowed(self, names: DataFrame) -> DataPull:
        """The same pull for some of the selected names only."""
        out = DataPull(self.spark, self.t.data_dir, self.cfg, self.inventory_table, self.materialize, self.write_harmonized)
        out.selected = names
        return out

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Inventory-sized stages used several times are written once when materialize is on."""
        return materialize(df, name) if self.materialize else df

    # ------------------------------------------------------------ names
    @cached_property
    def names(self) -> DataFrame:
        return vocabulary.crosswalk(self.t.param_groups)

    @cached_property
    def vocab(self) -> DataFrame:
        return vocabulary.vocabulary(self.t.char_vocab)

    @cached_property
    def selected(self) -> DataFrame:
        return vocabulary.select_characteristics(self.names, self.vocab, self.cfg.parameters)

    @cached_property
    def similar(self) -> DataFrame:
        return vocabulary.similar_characteristics(self.t.param_groups, self.names, self.vocab, self.cfg.parameters)

    # ------------------------------------------------------------ area and inventory
    @cached_property
    def area(self) -> DataFrame:
        return self.t.watersheds

    @cached_property
    def cells(self) -> DataFrame:
        return spatial.cells_in_area(self.area)

    @cached_property
    def requests(self) -> DataFrame:
        return inventory.cell_name_pairs(self.cells, self.selected)

    @cached_property
    def raw_inventory(self) -> DataFrame:
        return getattr(self.t, self.inventory_table)

    @cached_property
    def area_inventory(self) -> DataFrame:
        return self._stage("area-inventory", self._area_inventory)

    @property
    def _area_inventory(self) -> DataFrame:
        return inventory.area_inventory(
            self.raw_inventory,
            self.t.wq_sites,
            self.selected,
            self.area,
            self.cfg.site_types,
            self.cfg.keep_null_datum,
            self.cfg.area_buffer_m,
        )

    @cached_property
    def site_counts(self) -> DataFrame:
        return inventory.site_counts(self.area_inventory)

    @cached_property
    def near_streams(self) -> DataFrame:
        return inventory.sites_near_streams(self.area_inventory, self.t.flowlines, self.cfg.waterbody_distance_m)

    @cached_property
    def near_lakes(self) -> DataFrame:
        return inventory.sites_near_lakes(self.area_inventory, self.t.lakes, self.cfg.waterbody_distance_m)

    @cached_property
    def category(self) -> DataFrame:
        return inventory.waterbody_category(self.area_inventory, self.near_streams, self.near_lakes)

    @cached_property
    def dictionary(self) -> DataFrame:
        return inventory.site_watersheds(inventory.site_dictionary(self.area_inventory), self.area)

    @cached_property
    def enriched_inventory(self) -> DataFrame:
        return inventory.enrich_inventory(self.area_inventory, self.category)

    # ------------------------------------------------------------ batches and fetch
    @cached_property
    def plan(self) -> DataFrame:
        return self._stage(
            "download-plan", batching.download_plan(self.site_counts, self.cfg.max_sites, self.cfg.max_results)
        )

    @cached_property
    def fetched(self) -> DataFrame:
        return fetch.fetch_results(
            self.t.wq_results, self.plan, self.t.wq_sites, self.cfg.media, self.cfg.start_date, self.cfg.end_date
        )

    # ------------------------------------------------------------ harmonize
    @cached_property
    def formatted(self) -> DataFrame:
        return formatting.format_results(self.fetched)

    @cached_property
    def with_parameter(self) -> DataFrame:
        return cleaning.attach_parameter(self.formatted, self.names)

    @cached_property
    def flagged(self) -> DataFrame:
        return cleaning.flag_missing(self.with_parameter, self.cfg.comment_patterns)

    @cached_property
    def cleaned(self) -> DataFrame:
        if self.cfg.remove_duplicated_rows:
            return cleaning.remove_duplicates(self.flagged, self.cfg.duplicate_key, self.removed)
        return cleaning.flag_duplicates(self.flagged, self.cfg.duplicate_key)

    @cached_property
    def harmonized(self) -> DataFrame:
        out = units.clean_by_parameter(self.cleaned, self.cfg.cleaners)
        return materialize(out, "harmonized") if self.write_harmonized else out

    @cached_property
    def harmonized_schema(self) -> T.StructType:
        """The columns of harmonized results, without planning the pull."""
        rows = cleaning.clean_results(formatting.format_results(self.t.wq_results), self.names)
        return units.clean_by_parameter(rows, self.cfg.cleaners).schema

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_results(self.harmonized, self.category, self.dictionary)

    @cached_property
    def site_repeats(self) -> DataFrame:
        """How many enriched rows each result of a site gives; every site has one waterbody category."""
        return self.dictionary.groupBy("site_id").agg(F.count(F.lit(1)).alias("repeats"))

    @cached_property
    def coverage(self) -> DataFrame:
        return reports.coverage(cleaning.drop_missing(self.harmonized), self.site_repeats)


def enrich_results(harmonized: DataFrame, category: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Results not flagged missing, with waterbody category, site type and watershed name.

    A result repeats once per dictionary row of its site (two watersheds or two
    site types double it); a site outside the dictionary keeps one row of NULLs.
    """
    kept = cleaning.drop_missing(harmonized)
    # Both site tables are joined first and written, so the results pass one plain join
    # that adaptive execution can split at a busy site.
    entries = dictionary.select("site_id", "site_type", "lake_w_state")
    sites = materialize(category.join(entries, "site_id", "full"), "site-details")
    out = kept.join(sites, "site_id", "left")
    return out.select(*harmonized.columns, "stream_order_category", "site_type", "lake_w_state")


def dataset_profile(pull: DataPull) -> DataFrame:
    """Whole-run figures in one row, each a scalar subquery over its stage."""
    plan_boxes = pull.plan.where(~F.col("pull_by_id"))
    figures = {
        "n_raw": pull.fetched.agg(F.count(F.lit(1))),
        "n_harmonized": pull.harmonized.agg(F.count(F.lit(1))),
        "n_removed_duplicates": pull.flagged.agg(F.count(F.lit(1))),
        "n_malformed_sites": plan_boxes.agg(F.count_distinct("site_id")),
        "n_malformed_records": plan_boxes.agg(F.coalesce(F.sum("results_count"), F.lit(0)).cast("long")),
        "n_area_sites": pull.area_inventory.agg(F.count_distinct("site_id")),
        "latest_date": pull.coverage.agg(F.max("max_date")),
        "categories": pull.enriched.agg(F.array_sort(F.collect_set("stream_order_category"))),
    }
    one = pull.spark.range(1)
    cols = {k: v.scalar() for k, v in figures.items()}
    out = one.select(*[c.alias(k) for k, c in cols.items()])
    return out.select(
        F.col("n_raw").cast("long"),
        F.col("n_harmonized").cast("long"),
        (F.col("n_removed_duplicates") - F.col("n_harmonized")).cast("long").alias("n_removed_duplicates"),
        F.col("n_malformed_sites").cast("long"),
        F.col("n_malformed_records").cast("long"),
        F.col("n_area_sites").cast("long"),
        F.col("latest_date"),
        F.col("categories"),
    )
