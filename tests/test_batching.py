"""Batch planning against a brute-force greedy binning and ranking on built rows."""

import random

from limnos.operators import batching


def _brute_bins(rows, max_results, max_sites):
    """Greedy binning per (cell, name), rows taken by count descending then site, lon, lat, datum."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[4], r[5]), []).append(r)
    for g, members in groups.items():
        members.sort(key=lambda r: (-r[6], r[0], r[1], r[2], r[3]))
        b, total, n = 1, 0, 0
        for i, r in enumerate(members):
            if i == 0:
                total, n = r[6], 1
            elif total + r[6] > max_results or n + 1 > max_sites:
                b, total, n = b + 1, r[6], 1
            else:
                total, n = total + r[6], n + 1
            out[r] = b
    return out


def _counts(spark, rows):
    return spark.createDataFrame(rows, T_COUNTS)


T_COUNTS = "site_id string, lon double, lat double, datum string, grid_id string, characteristic string, results_count long"


def test_capacity_bins_match_greedy(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        cell = rng.choice(["1", "2", "3"])
        name = rng.choice(["pH", "Temperature, water"])
        # One busy cell/name holds most rows, as a hot group would.
        if i % 3:
            cell, name = "1", "pH"
        rows.append((f"S-{i:04d}", -120.0 + i * 1e-3, 40.0, "WGS84", cell, name, rng.choice([0, 1, 5, 40, 90, 100])))
    # A count at exactly the record limit, and one above it (a bin of its own).
    rows.append(("S-big", -121.0, 41.0, "WGS84", "2", "pH", 100))
    rows.append(("S-huge", -121.0, 41.0, "WGS84", "2", "pH", 250))
    got = batching.capacity_bins(_counts(spark, rows), max_results=100, max_sites=7).collect()
    want = _brute_bins(rows, 100, 7)
    assert len(got) == len(rows)
    for r in got:
        key = (r.site_id, r.lon, r.lat, r.datum, r.grid_id, r.characteristic, r.results_count)
        assert r.bin == want[key], key
    for g in {(r.grid_id, r.characteristic, r.bin) for r in got}:
        members = [r for r in got if (r.grid_id, r.characteristic, r.bin) == g]
        assert len(members) <= 7
        assert len(members) == 1 or sum(m.results_count for m in members) <= 100


def test_capacity_bins_fill_in_order_of_count(spark):
    rows = [(f"S-{i}", -120.0, 40.0, "WGS84", "1", "pH", n) for i, n in enumerate([150, 60, 40, 30, 10, 10, 10])]
    got = batching.capacity_bins(_counts(spark, rows), max_results=100, max_sites=3).orderBy("site_id").collect()
    assert [r.bin for r in got] == [1, 2, 2, 3, 3, 3, 4]


def test_a_large_group_is_binned_in_several_tasks(spark):
    rows = [(f"S-{i:04d}", -120.0, 40.0, "WGS84", "1", "pH", i % 9) for i in range(3000)]
    placed = batching._placed(_counts(spark, rows).repartition(8))
    assert sorted(r.place for r in placed.select("place").collect()) == list(range(1, 3001))
    got = {r.site_id: r.bin for r in batching.capacity_bins(_counts(spark, rows), max_results=40, max_sites=11).collect()}
    want = _brute_bins(rows, 40, 11)
    assert got == {row[0]: bin_no for row, bin_no in want.items()}


def test_rank_in_order_is_dense_binary_rank(spark):
    vals = ["b", "a", " c", "-x", "a", "Z", "é", "b"]
    df = spark.createDataFrame([(v,) for v in vals], "v string").repartition(3)
    got = {r.v: r.rank for r in batching.rank_in_order(df, "v").collect()}
    ordered = sorted(set(vals), key=lambda s: s.encode("utf-8"))
    assert got == {v: i + 1 for i, v in enumerate(ordered)}


def test_download_plan_labels(spark):
    rows = [
        ("A-1", -120.0, 40.0, "WGS84", "7", "pH", 60),
        ("A-2", -120.1, 40.0, "WGS84", "7", "pH", 60),
        ("A-3", -120.2, 40.0, "WGS84", "7", "Nitrate", 10),
        (" B-4", -120.3, 40.0, "WGS84", "7", "pH", 5),
        ("-B-5", -120.4, 40.0, "WGS84", "8", "pH", 5),
        ("-B-5", -120.4, 40.0, "WGS84", "8", "Nitrate", 3),
    ]
    plan = batching.download_plan(_counts(spark, rows), max_sites=500, max_results=100).collect()
    by = {(r.site_id, r.characteristic): (r.download_grp, r.pull_by_id) for r in plan}
    # Cell 7: (Nitrate, 1) is 1, (pH, 1) is 2 and (pH, 2) is 3 in binary order.
    assert by[("A-3", "Nitrate")] == ("7_1", True)
    assert {by[("A-1", "pH")][0], by[("A-2", "pH")][0]} == {"7_2", "7_3"}
    # Malformed ids come after the largest well-formed number, one batch per id, in binary order.
    assert by[(" B-4", "pH")] == ("7_4", False)
    assert by[("-B-5", "pH")] == ("8_5", False) and by[("-B-5", "Nitrate")] == ("8_5", False)
    assert len(plan) == len(rows)


def test_malformed_ids_distinct(spark):
    ids = [" XY-1", " XY-1", "Y", "ZZ-2 ", "-AB", "--", "ÉA-1", "LAB/UNI-4"]
    sites = spark.createDataFrame([(i,) for i in ids], "site_id string")
    assert sorted(r.site_id for r in batching.malformed_ids(sites).collect()) == [" XY-1", "-AB", "ZZ-2 "]
