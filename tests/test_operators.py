"""Generic operators: latest rows, stable keys, Type 1 and mixed Type 1 / Type 2 dimensions."""

from datetime import datetime

from pyspark.sql import functions as F

from starmart.operators import assign_keys, latest_per_key, lookup_key, scd_classify, scd_mixed_apply, type1_upsert
from starmart.operators.keys import spread

T1 = datetime(2024, 1, 1, 1, 0)
T2 = datetime(2024, 4, 1, 1, 0)
T3 = datetime(2024, 7, 1, 1, 0)


def test_latest_per_key_orders_then_breaks_ties_with_null_lowest(spark):
    rows = [
        (1, T1, "a", None),
        (1, T2, "b", None),
        (1, T2, "b", "x"),
        (2, T1, None, None),
        (2, T1, "z", None),
        (3, T1, "q", "q"),
        (3, T1, "q", "q"),
    ]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, a string, b string")
    got = {r.k: (r.t, r.a, r.b) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {1: (T2, "b", "x"), 2: (T1, "z", None), 3: (T1, "q", "q")}


def test_assign_keys_is_dense_ordered_and_partition_independent(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("trip_id"))
    a = assign_keys(ids, "trip_id", "k", 10, ordered=True, rows_per_bucket=300)
    b = assign_keys(ids.repartition(13), "trip_id", "k", 10, ordered=True, rows_per_bucket=300)
    ra = sorted((r.trip_id, r.k) for r in a.collect())
    rb = sorted((r.trip_id, r.k) for r in b.collect())
    assert ra == rb
    assert [k for _, k in ra] == list(range(11, 5011))


def test_assign_keys_hashed_is_unique_and_stable(spark):
    names = spark.range(0, 2000).select(F.concat(F.lit("S"), F.col("id").cast("string")).alias("station_id"))
    a = assign_keys(names, "station_id", "k", 0, rows_per_bucket=128)
    b = assign_keys(names.repartition(7), "station_id", "k", 0, rows_per_bucket=128)
    ra = dict((r.station_id, r.k) for r in a.collect())
    rb = dict((r.station_id, r.k) for r in b.collect())
    assert ra == rb
    assert sorted(ra.values()) == list(range(1, 2001))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id string, line_name string")


def test_type1_upsert_keeps_keys_and_insert_dates(spark):
    first = type1_upsert(None, _lines(spark, [("A", "a"), ("B", "b")]), "line_id", ["line_name"], "line_key", T1)
    second = type1_upsert(first, _lines(spark, [("B", "b2"), ("C", "c")]), "line_id", ["line_name"], "line_key", T2)
    got = {r.line_id: r for r in second.collect()}
    keys_before = {r.line_id: r.line_key for r in first.collect()}
    assert got["A"].line_key == keys_before["A"] and got["A"].modified_date == T1
    assert got["B"].line_key == keys_before["B"] and got["B"].line_name == "b2"
    assert got["B"].insert_date == T1 and got["B"].modified_date == T2
    assert got["C"].line_key == 3 and got["C"].insert_date == T2
    replay = type1_upsert(second, _lines(spark, [("B", "b2")]), "line_id", ["line_name"], "line_key", T3)
    changed = {r.line_id: r for r in replay.collect()}
    assert changed["B"].modified_date == T3
    assert {k: (v.line_key, v.line_name, v.insert_date) for k, v in changed.items()} == {
        k: (v.line_key, v.line_name, v.insert_date) for k, v in got.items()
    }


STATION = "station_id string, station_name string, location_category string, is_major_hub boolean"


def _apply(current, batch, ts):
    return scd_mixed_apply(current, batch, "station_id", ["station_name", "location_category"], ["is_major_hub"],
                           "station_key", ts)


def test_type2_change_closes_and_opens_a_version(spark):
    ten = [(f"S{i}", f"Name {i}", "suburb", False) for i in range(1, 11)]
    dim = _apply(None, spark.createDataFrame(ten, STATION), T1)
    moved = spark.createDataFrame([("S6", "Name 6", "airport", False)], STATION)
    nxt = _apply(dim, moved, T2).collect()
    assert len(nxt) == 11
    assert sum(r.is_current for r in nxt) == 10
    s6 = sorted([r for r in nxt if r.station_id == "S6"], key=lambda r: r.effective_start_date)
    assert s6[0].effective_end_date == T2 and not s6[0].is_current and s6[0].location_category == "suburb"
    assert s6[1].station_key == 11 and s6[1].effective_start_date == T2 and s6[1].effective_end_date is None


def test_hub_flag_changes_in_place_and_both_changes_keep_old_flag(spark):
    dim = _apply(None, spark.createDataFrame([("S1", "A", "suburb", False), ("S2", "B", "suburb", False)], STATION), T1)
    batch = spark.createDataFrame([("S1", "A", "suburb", True), ("S2", "B2", "suburb", True)], STATION)
    classes = {r.station_id: r.change_type for r in scd_classify(dim.filter("is_current"), batch, "station_id",
                                                                   ["station_name", "location_category"],
                                                                   ["is_major_hub"]).collect()}
    assert classes == {"S1": "in_place", "S2": "historical"}
    nxt = _apply(dim, batch, T2).collect()
    s1 = [r for r in nxt if r.station_id == "S1"]
    assert len(s1) == 1 and s1[0].is_major_hub and s1[0].effective_start_date == T1
    s2 = sorted([r for r in nxt if r.station_id == "S2"], key=lambda r: r.effective_start_date)
    assert [(r.station_name, r.is_major_hub, r.is_current) for r in s2] == [("B", False, False), ("B2", True, True)]
    replay = _apply(spark.createDataFrame(nxt, dim.schema), batch, T3).collect()
    assert len(replay) == len(nxt)


def test_lookup_never_changes_row_count(spark):
    facts = spark.createDataFrame([(1, "L1"), (2, "L2"), (3, None), (4, "L9")], "trip_id int, line_id string")
    dim = spark.createDataFrame([(10, "L1"), (20, "L2")], "line_key long, line_id string")
    out = lookup_key(facts, dim, [("line_id", "line_id")], "line_key", "line_key")
    got = {r.trip_id: r.line_key for r in out.collect()}
    assert got == {1: 10, 2: 20, 3: None, 4: None}


def test_ordered_keys_with_clustered_ids(spark):
    # Made-up ids: two dense clusters far apart, so equal-width buckets would be badly skewed.
    low = spark.range(0, 1500).select(F.col("id").alias("trip_id"))
    high = spark.range(0, 1500).select((F.col("id") + F.lit(10**12)).alias("trip_id"))
    ids = low.unionByName(high)
    keyed = assign_keys(ids.repartition(5), "trip_id", "k", 0, ordered=True, rows_per_bucket=200)
    got = sorted((r.trip_id, r.k) for r in keyed.collect())
    assert [k for _, k in got] == list(range(1, 3001))


def test_large_tables_are_spread_over_more_tasks(spark):
    ids = spark.range(10)
    assert spread(ids, "id", 5_000_000).rdd.getNumPartitions() == 10
    assert spread(ids, "id", 1000).rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_history_change_older_than_open_version_is_refused(spark):
    import pytest

    dim = _apply(None, spark.createDataFrame([("S1", "A", "suburb", False)], STATION), T2)
    older = spark.createDataFrame([("S1", "A", "airport", False)], STATION)
    with pytest.raises(ValueError):
        _apply(dim, older, T1).collect()
