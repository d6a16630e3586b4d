"""Sources, sinks and the streaming harmonizer as exact round trips on built rows."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from limnos.operators import formatting, units
from limnos.session import work_dir
from limnos.sources import sinks
from limnos.sources.tables import scan_summary_csv, scan_vocabulary_xml


def _folder(spark, name):
    """A fresh local folder under the test session's checkpoint folder, as a plain path."""
    path = work_dir(spark, f"{name}-{uuid.uuid4().hex[:6]}")
    return path[len("file:"):] if path.startswith("file:") else path


def test_summary_csv_round_trip_keeps_nulls_and_spaces(spark):
    rows = [("pH", 3, 120), ("Temperature, water", 5, None), (" padded ", 1, 0), ("", 2, 7)]
    df = spark.createDataFrame(rows, "characteristic string, n_sites long, n_records long")
    path = _folder(spark, "summary-csv")
    sinks.write_summary_csv(df, path, ["characteristic"])
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = scan_summary_csv(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_table_csv_parts_concatenate_in_order(spark):
    df = spark.range(2000).select(F.format_string("g%05d", (F.lit(1999) - F.col("id"))).alias("download_grp"), F.col("id"))
    path = _folder(spark, "table-csv")
    sinks.write_table_csv(df.repartition(5), path, ["download_grp"])
    lines = []
    for part in sorted(f for f in os.listdir(path) if f.endswith(".csv")):
        with open(os.path.join(path, part)) as fh:
            lines += [line.split(",")[0] for line in fh.read().splitlines()[1:]]
    assert lines == sorted(lines) and len(lines) == 2000


def test_vocabulary_xml(spark):
    # A made-up code list in the shape a portal delivers.
    xml = "<Codes><Code value=\"pH\"/><Code value=\"Temperature, water\"/><Code/><Code value=\"Nitrate\"/></Codes>"
    path = _folder(spark, "vocab-xml")
    os.makedirs(path)
    with open(f"{path}/codes.xml", "w") as fh:
        fh.write(xml)
    got = sorted(r.characteristic for r in scan_vocabulary_xml(spark, f"{path}/codes.xml").collect())
    assert got == ["Nitrate", "Temperature, water", "pH"]


def test_union_chunks_and_stringify(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("2", 3.5)], "n string, v double")
    out = formatting.union_chunks([formatting.stringify_columns(a), formatting.stringify_columns(b)])
    assert sorted(tuple(r) for r in out.collect()) == [("1", "x", None), ("2", None, "3.5")]


def _raw(i, site, date, value, landed_day, comment=None):
    return ("ORG", site, date, "10:00:00", "MST", "Temperature, water", value, None, "Total", "deg F", None, None,
            comment, None, "Water", f"R-{i}", f"A-{i}", None, None, None,
            __import__("datetime").datetime(2024, 7, landed_day))


def test_portal_names_are_renamed(spark):
    from limnos.sources.tables import PORTAL_RESULT_NAMES, read_portal_results, rename_columns

    header = list(PORTAL_RESULT_NAMES) + ["ActivityMediaName"]
    path = _folder(spark, "portal-csv")
    os.makedirs(path)
    # Two made-up portal records; the second keeps a padded number and an empty limit.
    with open(f"{path}/part.csv", "w") as fh:
        fh.write(",".join(header) + "\n")
        fh.write("ORG,ORG-1,2001-05-01,10:00:00,MST,pH,7.1,,Total,std units,,,,,Water\n")
        fh.write('ORG,ORG-2,2001-05-02,,,\"Temperature, water\", 12 ,,,deg C,,,,,Water\n')
    df = read_portal_results(spark, path)
    assert df.columns == list(PORTAL_RESULT_NAMES.values()) + ["ActivityMediaName"]
    rows = df.orderBy("site_id").collect()
    assert rows[0].start_time == "10:00:00" and rows[1].characteristic == "Temperature, water" and rows[1].value == " 12 "
    assert dict(df.dtypes)["value"] == "string"
    partial = spark.createDataFrame([("X", "1")], "`CharacteristicName` string, `ActivityStartTime.Time` string")
    assert rename_columns(partial, PORTAL_RESULT_NAMES, strict=False).columns == ["characteristic", "start_time"]
    with pytest.raises(ValueError):
        rename_columns(partial, PORTAL_RESULT_NAMES)
