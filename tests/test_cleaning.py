"""Formatting, cleaning and unit harmonization on built rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from limnos.operators import cleaning, formatting, units
from limnos.operators.cleaning import DUPLICATE_FLAG, MISSING_FLAG
from limnos.sources.tables import RESULTS_SCHEMA

KEY = ["org_id", "site_id", "start_date", "start_time", "characteristic", "fraction"]


def _results(spark, rows):
    """Raw results from (org, site, date, time, name, value, unit, fraction, condition, comment, result_id)."""
    full = []
    for org, site, date, tm, name, value, unit, frac, cond, comment, rid in rows:
        full.append((org, site, date, tm, "MST", name, value, None, frac, unit, None, cond, comment, None,
                     "Water", rid, "A-" + rid, None, None, None, None))
    return spark.createDataFrame(full, RESULTS_SCHEMA)


def test_format_keeps_originals_and_nulls_blanks(spark):
    df = _results(spark, [
        ("O", "S", "2001-01-01", None, "pH", " 7.1 ", "None", "<Blank>", None, None, "1"),
        ("O", "S", "2001-01-02", None, "pH", "<0.5", " ", "Total", None, None, "2"),
    ])
    out = formatting.format_results(df)
    assert out.columns[:8] == ["org_id", "site_id", "start_date", "start_time", "time_zone", "characteristic",
                               "value_original", "limit_value_original"]
    rows = out.orderBy("result_id").collect()
    assert rows[0].value == 7.1 and rows[0].value_original == " 7.1 " and rows[0].fraction is None
    assert rows[0].unit == "None"
    assert rows[1].value is None and rows[1].unit is None
    assert [(r.value_original, r.n_rows) for r in formatting.unparsed_values(out).collect()] == [("<0.5", 1)]
    with pytest.raises(ValueError):
        formatting.arrange_columns(out, drop=["value"])


def test_remove_duplicates_is_deterministic_and_null_safe(spark):
    rows = [
        ("O", "S", "2001-01-01", None, "pH", "7.2", None, None, None, None, "2"),
        ("O", "S", "2001-01-01", None, "pH", "7.1", None, None, None, None, "3"),
        ("O", "S", "2001-01-01", None, "pH", "7.1", None, None, None, None, "3"),
        ("O", "S", "2001-01-01", "10:00:00", "pH", "7.0", None, None, None, None, "4"),
        ("O", "T", "2001-01-01", None, "pH", None, None, None, None, None, "5"),
    ]
    df = formatting.format_results(_results(spark, rows))
    flagged = cleaning.flag_duplicates(df).orderBy("result_id").collect()
    assert [r[DUPLICATE_FLAG] for r in flagged] == [True, True, True, False, False]
    for parts in (1, 3):
        kept = cleaning.remove_duplicates(df.repartition(parts)).orderBy("site_id", "start_time").collect()
        assert [(r.result_id, r[DUPLICATE_FLAG]) for r in kept] == [("3", True), ("4", False), ("5", False)]
        assert kept[0].value == 7.1


def test_remove_duplicates_shuffles_rows_before_sorting_them(spark):
    df = _results(spark, [("O", "S", "2001-01-01", None, "pH", "7", None, None, None, None, "1")])
    plan = cleaning.remove_duplicates(df)._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange hashpartitioning") :]


def test_flag_missing_rules(spark):
    rows = [
        ("O", "S", "2001-01-01", None, "pH", None, None, None, None, None, "1"),
        ("O", "S", "2001-01-02", None, "pH", "1", None, None, "NOT REPORTED", None, "2"),
        ("O", "S", "2001-01-03", None, "pH", "1", None, None, None, "sample Analysis Lost in lab", "3"),
        ("O", "S", "2001-01-04", None, "pH", "1", None, None, "Not Detected", "fine", "4"),
    ]
    out = cleaning.flag_missing(formatting.format_results(_results(spark, rows))).orderBy("result_id").collect()
    assert [r[MISSING_FLAG] for r in out] == [True, True, True, False]


def test_unit_cleaners(spark):
    rows = [
        ("O", "S", "2001-01-01", None, "Temperature, water", "212", "DEG F", None, None, None, "1"),
        ("O", "S", "2001-01-02", None, "Specific conductance", "1.5", "mS/cm", None, None, None, "2"),
        ("O", "S", "2001-01-03", None, "Specific conductance", "150", "umho/cm", None, None, None, "3"),
        ("O", "S", "2001-01-04", None, "Specific conductance", "150", None, None, None, None, "4"),
        ("O", "S", "2001-01-05", None, "Specific conductance", "1.5", "ms/cm", None, None, None, "5"),
        ("O", "S", "2001-01-06", None, "Nitrate", "500", "ug/l", None, None, None, "6"),
        ("O", "S", "2001-01-07", None, "Turbidity", "5", "NTU", None, None, None, "7"),
    ]
    names = spark.createDataFrame(
        [("temperature", "Temperature, water"), ("conductivity", "Specific conductance"), ("nitrate", "Nitrate")],
        "parameter string, characteristic string",
    )
    df = cleaning.attach_parameter(formatting.format_results(_results(spark, rows)), names)
    out = units.clean_by_parameter(df).orderBy("result_id").collect()
    got = [(r.value, r.unit) for r in out]
    assert got[0] == (100.0, "deg C")
    assert got[1] == (1500.0, "uS/cm") and got[2] == (150.0, "uS/cm")
    assert got[3] == (None, None)
    assert got[4] == (1.5, "ms/cm")
    assert got[5] == (500.0, "ug/l") and got[6] == (5.0, "NTU")
    nitrate = {**units.default_cleaners(), "nitrate": units.ColumnCleaner(units.nitrate_rules)}
    assert units.clean_by_parameter(df, nitrate).where(F.col("result_id") == "6").first().value == pytest.approx(0.5)
    borrowed = units.clean_by_parameter(df, units.default_cleaners(borrow_limit_unit=True))
    assert borrowed.where(F.col("result_id") == "4").first().value == 150.0


def test_table_cleaner_runs_on_its_rows_only(spark):
    rows = [("O", "S", "2001-01-0%d" % i, None, n, "2", "x", None, None, None, str(i))
            for i, n in enumerate(["pH", "pH", "Nitrate"], start=1)]
    names = spark.createDataFrame([("pH", "pH"), ("nitrate", "Nitrate")], "parameter string, characteristic string")
    df = cleaning.attach_parameter(formatting.format_results(_results(spark, rows)), names)

    def double_ph(part):
        return part.withColumn("value", F.col("value") * 2)

    out = units.clean_by_parameter(df, {"pH": double_ph}).orderBy("result_id").collect()
    assert [r.value for r in out] == [4.0, 4.0, 2.0]


def test_chunks_of_other_columns_and_types_append_as_text(spark):
    one = spark.sql("select '7.50' as ResultMeasureValue, 'S1' as MonitoringLocationIdentifier, date'2020-01-02' as ActivityStartDate")
    two = spark.sql("select '' as value, '1 Jan' as start_date, timestamp'2024-07-01 00:00:01' as landed_at, 'x' as `ActivityStartTime.Time`")
    rows = {r.start_date: r for r in formatting.append_results([one, one, two]).collect()}
    assert (rows["2020-01-02"].value, rows["2020-01-02"].site_id, rows["2020-01-02"].landed_at) == ("7.50", "S1", None)
    assert (rows["1 Jan"].value, rows["1 Jan"].site_id, rows["1 Jan"].start_time) == ("", None, "x")
    assert formatting.append_results([one, one, two]).count() == 3
