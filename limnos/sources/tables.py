"""Landed tables of a water-quality data pull.

A data folder holds one Parquet table per name. Results arrive with every portal
field as text (plus the landing timestamp); sites and the inventory carry typed
coordinates and counts; geometry layers are vertex tables in WGS84 degrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Raw result columns in delivery order; the order breaks de-duplication ties.
RESULT_COLUMNS = (
    "org_id",
    "site_id",
    "start_date",
    "start_time",
    "time_zone",
    "characteristic",
    "value",
    "limit_value",
    "fraction",
    "unit",
    "limit_unit",
    "detection_condition",
    "result_comment",
    "temperature_basis",
    "media",
    "result_id",
    "activity_id",
    "result_status",
    "value_type",
    "method_id",
    "landed_at",
)

RESULTS_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "landed_at" else T.StringType()) for c in RESULT_COLUMNS]
)

INVENTORY_COLUMNS = (
    "site_id",
    "org_id",
    "org_name",
    "provider",
    "site_type",
    "characteristic",
    "lon",
    "lat",
    "grid_id",
    "result_count",
)

TABLE_NAMES = (
    "wq_results",
    "wq_sites",
    "wq_inventory",
    "wq_inventory_prev",
    "param_groups",
    "char_vocab",
    "char_vocab_xml",
    "watersheds",
    "lakes",
    "flowlines",
)


# Portal column names of result records and the library's names for them, in delivery order.
PORTAL_RESULT_NAMES = {
    "OrganizationIdentifier": "org_id",
    "MonitoringLocationIdentifier": "site_id",
    "ActivityStartDate": "start_date",
    "ActivityStartTime.Time": "start_time",
    "ActivityStartTime.TimeZoneCode": "time_zone",
    "CharacteristicName": "characteristic",
    "ResultMeasureValue": "value",
    "DetectionQuantitationLimitMeasure.MeasureValue": "limit_value",
    "ResultSampleFractionText": "fraction",
    "ResultMeasure.MeasureUnitCode": "unit",
    "DetectionQuantitationLimitMeasure.MeasureUnitCode": "limit_unit",
    "ResultDetectionConditionText": "detection_condition",
    "ResultCommentText": "result_comment",
    "ResultTemperatureBasisText": "temperature_basis",
}

# Portal column names of site and inventory records and the library's names for them.
PORTAL_SITE_NAMES = {
    "MonitoringLocationIdentifier": "site_id",
    "OrganizationIdentifier": "org_id",
    "OrganizationFormalName": "org_name",
    "ProviderName": "provider",
    "ResolvedMonitoringLocationTypeName": "site_type",
    "HorizontalCoordinateReferenceSystemDatumName": "datum",
    "CharacteristicName": "characteristic",
    "resultCount": "result_count",
}


def rename_columns(df: DataFrame, mapping: dict[str, str], strict: bool = True) -> DataFrame:
    """Rename columns by a mapping; columns not in the mapping pass through unchanged.

    With ``strict`` every mapped source column must be present; otherwise absent
    ones are ignored. Names are matched exactly, so dotted portal names such as
    'ActivityStartTime.Time' need no quoting.
    """
    missing = [c for c in mapping if c not in df.columns]
    if strict and missing:
        raise ValueError(f"columns missing from the input: {missing}")
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def read_portal_results(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Result records as the portal delivers them, every field as text, renamed to library names.

    CSV is read with a header and without type inference, so values keep their
    delivered text; extra portal columns are carried along.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    df = reader.load(path)
    return rename_columns(df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]), PORTAL_RESULT_NAMES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the landed tables of one data folder.

    Every access returns a fresh DataFrame, so a table can appear on both sides
    of a join. A table's schema is read from its files once and given to later
    reads, which then skip schema discovery; columns beyond the known ones are
    carried along.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._schemas: dict[str, T.StructType] = {}

    def _read(self, name: str) -> DataFrame:
        path = table_path(self.data_dir, name)
        if name in self._schemas:
            return self.spark.read.schema(self._schemas[name]).parquet(path)
        df = self.spark.read.parquet(path)
        self._schemas[name] = df.schema
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self._read(name)
        raise AttributeError(name)


def scan_vocabulary_xml(spark: SparkSession, path: str, row_tag: str = "Code", attribute: str = "value") -> DataFrame:
    """Valid characteristic names from a landed code-list XML file.

    Each child element carries the name in an attribute; elements without it are dropped.
    """
    df = spark.read.format("xml").option("rowTag", row_tag).load(path)
    col = f"_{attribute}"
    return df.select(F.col(col).cast("string").alias("characteristic")).dropna()


def vocabulary_from_xml(files: DataFrame, attribute: str = "value") -> DataFrame:
    """Distinct names held in an attribute of the root's child elements, over all landed files' `content`."""
    return files.select(F.explode(F.xpath("content", F.lit(f"/*/*/@{attribute}"))).alias("characteristic")).distinct()


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("characteristic", T.StringType()),
        T.StructField("n_sites", T.LongType()),
        T.StructField("n_records", T.LongType()),
    ]
)


def scan_summary_csv(spark: SparkSession, path: str, schema: T.StructType = SUMMARY_SCHEMA) -> DataFrame:
    """A saved summary CSV (NA is NULL), read back as expected counts."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
