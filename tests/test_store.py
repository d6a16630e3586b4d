"""The versioned partition store and the inventory change detector, as exact round trips."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limnos.operators.refresh import changed_partitions
from limnos.session import work_dir
from limnos.sources.store import PartitionedStore

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_store_replaces_partitions_and_hides_unfinished_writes(spark):
    store = PartitionedStore(spark, work_dir(spark, f"store-test-{uuid.uuid4().hex[:6]}"), SCHEMA, ["k"])
    assert store.read().count() == 0
    store.write_version(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], SCHEMA))
    store.write_version(spark.createDataFrame([("a", 9)], SCHEMA))
    assert sorted(tuple(r) for r in store.read().collect()) == [("a", 9), ("b", 3)]
    # Emptying a partition: listed in the version's partitions but without rows.
    store.write_version(spark.createDataFrame([], SCHEMA), spark.createDataFrame([("b", 0)], SCHEMA))
    assert sorted(tuple(r) for r in store.read().collect()) == [("a", 9)]
    # Data written without a manifest (a stopped run) stays invisible.
    spark.createDataFrame([("a", 100)], SCHEMA).write.partitionBy("k").parquet(f"{store.data_root}/version=99999999999999999")
    assert sorted(tuple(r) for r in store.read().collect()) == [("a", 9)]


def test_a_stored_partition_is_one_file_however_many_tasks_hold_its_rows(spark):
    store = PartitionedStore(spark, work_dir(spark, "store-test"), SCHEMA, ["k"])
    rows = spark.range(0, 600, 1, 12).select(F.format_string("k%d", F.col("id") % 5).alias("k"), F.col("id").alias("v"))
    store.write_data(rows, version=1)
    assert store.read().count() == 0  # no manifest lists it
    written = spark.read.parquet(store.data_root)
    assert written.count() == 600 and len(written.inputFiles()) == 5


def test_rows_are_computed_once_for_a_version(spark):
    store = PartitionedStore(spark, work_dir(spark, "store-test"), SCHEMA, ["k"])
    # Every computation of these rows gives other partitions.
    key = F.udf(lambda: uuid.uuid4().hex, "string").asNondeterministic()
    store.write_version(spark.range(5).select(key().alias("k"), F.col("id").alias("v")))
    assert sorted(r.v for r in store.read().collect()) == [0, 1, 2, 3, 4]
    before = store.partitions().count()
    store.write_version(spark.createDataFrame([], SCHEMA))
    assert store.partitions().count() == before == 5


INV = "site_id string, grid_id string, characteristic string, result_count long"


def test_changed_partitions_against_multiset_difference(spark):
    cur = [("s1", "1", "pH", 5), ("s1", "1", "pH", 5), ("s2", "1", "DO", None), ("s3", "2", "pH", 7), ("s4", "3", "pH", 1)]
    prev = [("s1", "1", "pH", 5), ("s2", "1", "DO", None), ("s3", "2", "pH", 6), ("s5", "4", "DO", 2), ("s4", "3", "pH", 1)]
    got = {(r.grid_id, r.characteristic, r.in_current)
           for r in changed_partitions(spark.createDataFrame(cur, INV), spark.createDataFrame(prev, INV)).collect()}
    from collections import Counter

    diff = (Counter(cur) - Counter(prev)) + (Counter(prev) - Counter(cur))
    groups = {(g, c) for _, g, c, _ in diff}
    present = {(g, c) for _, g, c, _ in cur}
    assert got == {(g, c, (g, c) in present) for g, c in groups}
    assert got == {("1", "pH", True), ("2", "pH", True), ("4", "DO", False)}


PLAN = "site_id string, lat double, lon double, datum string, grid_id string, characteristic string, results_count long, download_grp string, pull_by_id boolean"
