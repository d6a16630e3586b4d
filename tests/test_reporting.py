"""Reports name everything, files are written as described, and removals are counted."""

import logging

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from limnos.operators import cleaning, fetch, inventory, reports, vocabulary
from limnos.plans import queries as Q
from limnos.sources.tables import vocabulary_from_xml


def test_every_difference_and_invalid_name_is_reported(spark, caplog):
    rows = spark.range(70).select(
        F.format_string("name %02d", "id").alias("characteristic"), F.lit(5).alias("expected_records"), F.lit(4).alias("n_records"),
        F.when(F.col("id") < 60, "shortfall").otherwise("match").alias("status"),
    )
    with caplog.at_level(logging.WARNING, "limnos"):
        assert fetch.warn_differences(rows) == 60
        vocabulary.invalid_characteristics(rows, rows.limit(0))
    assert sum("expected 5" in r.getMessage() for r in caplog.records) == 60
    assert all(f"name {i:02d}" in caplog.records[-1].getMessage() for i in range(70))


def test_removed_duplicates_are_counted(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 1), (None, 1), (None, 3)], "k string, v int")
    removed = Observation("removed")
    assert cleaning.remove_duplicates(df, ["k"], removed).count() == 3
    assert cleaning.log_removed(removed) == 3


def test_features_of_equal_name_stay_apart(spark):
    square = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    vertices = spark.createDataFrame(
        [(f, "Lake_UT", 0, 0, i, x, y) for f in (1, 2) for i, (x, y) in enumerate(square)],
        "feature_id long, lake_w_state string, part int, ring int, seq int, lon double, lat double",
    )
    sites = spark.createDataFrame([("s", "Stream", 0.5, 0.5), ("out", "Stream", 5.0, 5.0)], "site_id string, site_type string, lon double, lat double")
    rows = inventory.site_watersheds(sites, vertices).collect()
    assert sorted((r.site_id, r.lake_w_state) for r in rows if r.lake_w_state) == [("s", "Lake_UT")] * 2 and len(rows) == 3


def test_names_report_is_one_file_per_parameter(spark, data_root, tmp_path):
    out = Q.names_report_files(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    files = {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in tmp_path.glob("*.txt")}
    assert files and {r.parameter for r in out} == files.keys()
    for parameter, text in files.items():
        lines = [r.line for r in sorted(out, key=lambda r: r.line_number) if r.parameter == parameter]
        assert "".join(f"{line}\n" for line in lines) == text
        assert lines[0] == "selected" and "not selected" in lines


def test_vocabulary_from_xml_resolves_references(spark):
    files = spark.createDataFrame([('<L><Code value="a &amp; b" x="1"/><Code x="2"/><Code value=""/>\n<Code value="pH"/></L>',), ('<L><Code value="pH"/></L>',)], "content string")
    assert {r.characteristic for r in vocabulary_from_xml(files).collect()} == {"a & b", "", "pH"}


def test_summary_round_trip_and_landed_vocabulary(spark, data_root):
    folder = f"{data_root}/sf0.001"
    written = {tuple(r) for r in Q.inventory_summary(spark, folder).collect()}
    assert {tuple(r) for r in Q.summary_round_trip(spark, folder).collect()} == written
    names = {r[0] for r in Q.vocabulary_names(spark, folder).collect()}
    assert {r[0] for r in Q.vocabulary_from_xml(spark, folder).collect()} == names


def test_inventory_changes_count_sites_and_records(spark):
    schema = "characteristic string, site_id string, results_count long"
    before = spark.createDataFrame([("pH", "a", 5), ("pH", "b", None), ("old", "a", 1)], schema)
    now = spark.createDataFrame([("pH", "a", 6), ("pH", "a", 6), ("pH", "c", 1), ("new", "z", 2)], schema)
    rows = {r[0]: tuple(r)[1:] for r in inventory.inventory_changes(before, now).collect()}
    assert rows == {"pH": (2, 2, 1, 1, 5, 13, 8), "old": (1, 0, 0, 1, 1, 0, -1), "new": (0, 1, 1, 0, 0, 2, 2)}


def test_site_year_counts_keep_invalid_dates(spark):
    df = spark.createDataFrame([("s", "pH", "2001-02-03"), ("s", "pH", "2001-12-31"), ("s", "pH", "2001-02-30"), ("s", None, None)], "site_id string, parameter string, start_date string")
    repeats = spark.createDataFrame([("s", 3)], "site_id string, repeats long")
    counted = lambda table: {tuple(r) for r in reports.site_year_counts(df, table).collect()}
    assert counted(repeats.limit(0)) == {("s", "pH", 2001, 2), ("s", "pH", None, 1), ("s", None, None, 1)}
    assert counted(repeats) == {("s", "pH", 2001, 6), ("s", "pH", None, 3), ("s", None, None, 3)}


def test_coverage_lists_years_and_months_by_first_date(spark):
    rows = [("s", "pH", "2002-02-01", 7.0), ("s", "pH", "2001-11-03", 8.0), ("t", "pH", "bad", None), ("t", "pH", "2003-05-01", 1.0)]
    df = spark.createDataFrame(rows, "site_id string, characteristic string, start_date string, value double")
    repeats = spark.createDataFrame([("s", 6)], "site_id string, repeats long")
    got = {r.site_id: r for r in reports.coverage(df, repeats).collect()}
    assert got["s"][4:] == (12, "2001, 2002", "11, 2", 7.5, "10-100") and str(got["s"].min_date) == "2001-11-03"
    assert got["t"][4:] == (2, "2003", "5", None, "<10") and str(got["t"].max_date) == "2003-05-01"


def test_landing_lag_finds_the_lag_that_99_percent_do_not_exceed(spark):
    late = {98: 30, 99: 60}
    rows = spark.createDataFrame([(str(i), "org", "site", "pH", late.get(i, 0)) for i in range(100)], "result_id string, org_id string, site_id string, characteristic string, days int")
    rows = rows.withColumn("landed_at", F.timestamp_seconds(F.col("days") * 86400 + 5))
    assert [tuple(r) for r in reports.landing_lag(rows.union(rows)).collect()] == [("org", 100, 30.0, 60.0)]
    assert reports.landing_lag(rows.limit(0)).count() == 0


def test_other_target_datums_are_refused(spark):
    sites = spark.createDataFrame([("a", 1.0, 2.0, "NAD83")], "site_id string, lon double, lat double, datum string")
    with pytest.raises(ValueError, match="NAD27"):
        inventory.harmonize_datum(sites, target="NAD27")


def test_similar_names_match_every_substring(spark):
    """Against edit distances of all substrings, by dynamic programming."""
    parameters = ["pH", "nitrate", "total dissolved solids", "p"]
    names = [
        "Nitrate as N", "Nitrite", "Nitrogen", "Temperature, water", "", "x", "Total disolved solid", "dissolved solids, total",
        "TOTAL  DISSOLVED SOLIDS", "itrat", "nitr ate", "hp", "solids",
    ]

    def distance_within(pattern, text):
        row = [0] * (len(text) + 1)  # a match may begin anywhere
        for i, p in enumerate(pattern, 1):
            new = [i]
            for j, c in enumerate(text, 1):
                new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (p != c)))
            row = new
        return min(row)  # and end anywhere

    want = {(p, v) for p in parameters for v in names if distance_within(p.lower(), v.lower()) <= -(-len(p) // 10)}
    groups = spark.createDataFrame([(p, [p]) for p in parameters], "parameter string, char_names array<string>")
    vocab = spark.createDataFrame([(v,) for v in names], "characteristic string")
    got = vocabulary.similar_characteristics(groups, vocabulary.crosswalk(groups), vocab, parameters).collect()
    assert {(r.parameter, r.characteristic) for r in got} == want and len(got) == len(want)
