"""Scale properties of the physical plans, and a key holding a third of all rows."""

from pyspark.sql import functions as F

from limnos.operators import cleaning, formatting
from limnos.operators.cleaning import DUPLICATE_FLAG
from limnos.plans.datapull import DataPull
from limnos.sources.tables import RESULTS_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fetch_reads_results_once_with_pushed_filters(spark, data_root):
    pull = DataPull(spark, f"{data_root}/sf0.001")
    plan = _plan(pull.fetched)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "wq_results" in line]
    assert len(scans) == 1
    assert "PushedFilters" in scans[0] and "media" in scans[0] and "start_date" in scans[0]
    # The planned keys are small here, so the semi join is a broadcast and the results are not shuffled for it.
    assert "LeftSemi, BuildRight" in plan and "BroadcastHashJoin" in plan


def test_harmonized_shuffles_results_once_and_combines_map_side(spark, data_root):
    pull = DataPull(spark, f"{data_root}/sf0.001")
    plan = _plan(pull.harmonized)
    assert "partial_min" in plan
    hashed = [line for line in plan.splitlines() if "Exchange hashpartitioning(org_id" in line]
    assert len(hashed) == 1


def test_scan_prunes_columns_for_counts(spark, data_root):
    pull = DataPull(spark, f"{data_root}/sf0.001")
    plan = _plan(pull.fetched.groupBy("characteristic").count())
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "wq_results" in line)
    read_schema = scan[scan.index("ReadSchema"):]
    assert "result_comment" not in read_schema and "value" not in read_schema


def test_hot_key_is_deduplicated_whole(spark):
    hot = [("O", "HOT", "2001-01-01", "10:00:00", "MST", "pH", str(7 + i % 50 / 100), None, "Total", "std", None, None,
            None, None, "Water", f"H{i:05d}", "A", None, None, None, None) for i in range(2000)]
    cold = [("O", f"S{i}", "2001-01-01", "10:00:00", "MST", "pH", "6.5", None, "Total", "std", None, None,
             None, None, "Water", f"C{i:05d}", "A", None, None, None, None) for i in range(4000)]
    df = formatting.format_results(spark.createDataFrame(hot + cold, RESULTS_SCHEMA).repartition(12))
    kept = cleaning.remove_duplicates(df)
    assert kept.count() == 4001
    survivor = kept.where(F.col("site_id") == "HOT").first()
    # The survivor is the first row ordered by every column: the smallest value, then the smallest id.
    assert survivor.value == 7.0 and survivor.result_id == "H00000" and survivor[DUPLICATE_FLAG]
    flagged = cleaning.flag_duplicates(df)
    assert flagged.where(F.col(DUPLICATE_FLAG)).count() == 2000
