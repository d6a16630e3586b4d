"""A Parquet table whose partitions are replaced whole, by versions.

Every write is a new version folder holding complete partitions, followed by a
manifest listing the partitions that version replaces (an emptied partition is
listed without data). The table is, per partition, the data of its latest listed
version. A version whose manifest is missing (a run that stopped mid-write) is
invisible, so each partition is either complete or absent, and nothing is ever
deleted.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class PartitionedStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        fields = {f.name: f for f in schema.fields}
        self._key_schema = T.StructType([fields[c] for c in self.partition_by])

    @property
    def data_root(self) -> str:
        return f"{self.root}/data"

    @property
    def manifest_root(self) -> str:
        return f"{self.root}/manifest"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def manifest(self) -> DataFrame:
        """(partition keys, version) of every complete write."""
        schema = T.StructType([*self._key_schema.fields, T.StructField("version", T.LongType())])
        if not self._exists(self.manifest_root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.manifest_root).parquet(self.manifest_root)

    def partitions(self) -> DataFrame:
        """Latest complete version of every stored partition."""
        return self.manifest().groupBy(*self.partition_by).agg(F.max("version").alias("version"))

    def read(self) -> DataFrame:
        """The table: each partition's rows from its latest complete version, columns in schema order."""
        cols = [f.name for f in self.schema.fields]
        if not self._exists(self.data_root):
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
        data = self.spark.read.schema(full).option("basePath", self.data_root).parquet(self.data_root)
        current = self.partitions()
        cond = data["version"] == current["version"]
        for c in self.partition_by:
            cond = cond & data[c].eqNullSafe(current[c])
        return data.join(current, cond, "left_semi").select(*cols)

    def write_data(self, rows: DataFrame, version: int) -> None:
        """Write the data of a version, which stays invisible until a manifest lists its partitions.

        Rows of one partition are brought together first, so the number of files follows the
        number of partitions and not that of partitions times tasks.
        """
        ordered = rows.select(*[f.name for f in self.schema.fields]).hint("rebalance", *self.partition_by)
        ordered.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(f"{self.data_root}/version={version}")

    def write_version(self, rows: DataFrame, partitions: DataFrame | None = None) -> int:
        """Replace the given partitions (default: those present in rows) with rows, as one new version.

        The data is written first and the manifest last, so a stopped write leaves
        nothing visible. Partitions present in rows are read from the written folders, so
        rows are computed once.
        """
        version = time.time_ns()
        self.write_data(rows, version)
        if partitions is None:
            partitions = self.spark.read.schema(self.schema).parquet(f"{self.data_root}/version={version}")
        keys = partitions.select(*self.partition_by).distinct()
        keys.write.mode("errorifexists").parquet(f"{self.manifest_root}/version={version}")
        return version
