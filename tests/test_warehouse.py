"""Whole-warehouse properties: reruns, restarts, keys, history and completions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import completions as comp
from starmart.plans import dimensions as dims
from starmart.plans.fact import FACT_TABLE, PARTITION_COLUMN, placed_trips, read_fact, resolve_trips
from starmart.plans.trips import ID_RANGE, prepare_trips
from starmart.plans.warehouse import Warehouse, _apply_batches, load_warehouse, table_row_counts
from starmart.sources.raw import read_source
from starmart.sources.staging import stage_sources
from starmart.sources.store import TableStore

LOAD_TS = datetime(2024, 1, 15, 12, 30)


def _snapshot(wh):
    tables = {}
    for name in ["dim_date", "dim_line", "dim_station", "dim_weather", "dim_incident", "fact_trip_quarantine"]:
        tables[name] = sorted(tuple(r) for r in wh.table(name).collect())
    tables["fact"] = sorted(tuple(r) for r in wh.fact().collect())
    return tables


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    import tempfile

    root = tempfile.mkdtemp(prefix="wh-", dir=spark.conf.get("spark.checkpoint.dir"))
    store = TableStore(spark, root)
    source = f"{data_root}/sf0.001"
    load_warehouse(spark, source, store, LOAD_TS)
    return source, store


def test_rerun_leaves_every_table_unchanged(spark, loaded):
    source, store = loaded
    wh = Warehouse(store)
    before = _snapshot(wh)
    counts = sorted(tuple(r) for r in table_row_counts(wh).collect())
    load_warehouse(spark, source, store, LOAD_TS)
    assert _snapshot(wh) == before
    assert sorted(tuple(r) for r in table_row_counts(wh).collect()) == counts


def test_first_load_makes_no_copy_of_new_trips(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    load_warehouse(spark, f"{data_root}/sf0.001", store, LOAD_TS)
    assert not store.has("_new_trips") and Warehouse(store).fact().count() > 0


def test_trips_are_sorted_only_after_their_shuffle(spark, data_root):
    prepared = prepare_trips(read_source(spark, f"{data_root}/sf0.001", "trip_feed"))
    plan = prepared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")


def test_trips_are_shuffled_once_for_a_load(spark, loaded):
    source, store = loaded
    wh = Warehouse(store)
    prepared = prepare_trips(read_source(spark, source, "trip_feed"), keep=[ID_RANGE])
    placed = placed_trips(resolve_trips(prepared, wh.dim_line, wh.dim_station, wh.dim_date, wh.dim_weather))
    assert placed._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(") == 1
    keys = [r.trip_key for r in wh.fact().orderBy("trip_id").select("trip_key").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_partitions_are_written_without_sorting_all_rows(spark, scratch):
    store, setting = TableStore(spark, scratch), "spark.sql.maxConcurrentOutputFileWriters"
    seen = []
    note = lambda real: lambda *args: seen.append(spark.conf.get(setting)) or real(*args)
    store.folder = note(store.folder)
    before = spark.conf.get(setting)
    rows = spark.range(0, 600, 1, 1).selectExpr("id", "CAST(id % 60 AS int) AS part")
    store.write_partitions("t", rows, "part")
    assert int(seen[0]) > 0 and spark.conf.get(setting) == before
    assert sorted(map(tuple, store.read_partitions("t", "part").collect())) == sorted(map(tuple, rows.collect()))


def test_trip_keys_number_stored_ids(spark, data_root):
    keyed = jobs.assign_trip_keys(spark, f"{data_root}/sf0.001")
    assert "received_at" not in keyed._jdf.queryExecution().executedPlan().toString()


def test_completed_fact_is_written_in_one_pass(spark, loaded, scratch, monkeypatch):
    source, store = loaded
    reads = []
    monkeypatch.setattr(comp, "read_fact", lambda *args: reads.append(args) or read_fact(*args))
    feed = read_source(spark, source, "completion_feed")
    months = comp.apply_completions(store, feed, LOAD_TS, into=TableStore(spark, scratch))
    done = Warehouse(TableStore(spark, scratch)).fact().where("accm_txn_complete_time IS NOT NULL")
    assert months == sorted(r[0] for r in done.select(PARTITION_COLUMN).distinct().collect()) and len(reads) == 1


def test_completed_fact_in_another_store(spark, loaded, scratch):
    source, store = loaded
    fact, other = Warehouse(store).fact(), TableStore(spark, scratch)
    before = sorted(map(tuple, fact.collect()))
    month = fact.agg(F.min(PARTITION_COLUMN)).first()[0]
    trip = fact.filter(F.col(PARTITION_COLUMN) == month).agg(F.min("trip_id")).first()[0]
    # A made-up notice for one trip: its month is rewritten, the others are taken as they are.
    notice = spark.createDataFrame([(trip, "2024-01-15 14:10:00")], "txn_id long, accm_txn_complete_time string")
    assert comp.apply_completions(store, notice, LOAD_TS, into=other) == [month]
    assert sorted(map(tuple, Warehouse(store).fact().collect())) == before
    completed = Warehouse(other).fact()
    assert [(r.trip_id, r.txn_process_time_hours) for r in completed.where("accm_txn_complete_time IS NOT NULL").collect()] == [(trip, 2)]
    lifecycle = ["accm_txn_complete_time", "txn_process_time_hours"]
    assert completed.drop(*lifecycle).exceptAll(fact.drop(*lifecycle)).isEmpty() and completed.count() == len(before)


def test_restart_after_partial_run_reaches_same_state(spark, loaded, scratch):
    source, store = loaded
    partial = TableStore(spark, scratch)
    stage_sources(spark, source, partial)
    feed = partial.read("stg_line_feed")
    _apply_batches(partial, "dim_line", feed.filter(F.col("batch_id") == 1), dims.reduce_line_batch, dims.upsert_lines)
    load_warehouse(spark, source, partial, LOAD_TS)
    assert _snapshot(Warehouse(partial)) == _snapshot(Warehouse(store))


def test_keys_unique_and_one_open_version_per_station(loaded):
    _, store = loaded
    wh = Warehouse(store)
    fact = wh.fact()
    assert fact.count() == fact.select("trip_key").distinct().count() == fact.select("trip_id").distinct().count()
    stations = wh.dim_station
    assert stations.count() == stations.select("station_key").distinct().count()
    per_station = stations.groupBy("station_id").agg(F.count_if("is_current").alias("open")).collect()
    assert all(r.open == 1 for r in per_station)
    # Versions of one station are gapless and do not overlap.
    rows = sorted(stations.collect(), key=lambda r: (r.station_id, r.effective_start_date))
    for a, b in zip(rows, rows[1:]):
        if a.station_id == b.station_id:
            assert a.effective_end_date == b.effective_start_date


def test_lookups_keep_one_fact_row_per_trip_with_current_station(loaded):
    _, store = loaded
    wh = Warehouse(store)
    current = wh.dim_station.filter("is_current").select(F.col("station_key").alias("start_station_key"))
    fact = wh.fact()
    stale = fact.join(current, "start_station_key", "left_anti")
    assert stale.count() == 0


def test_completions_scenario(spark, scratch):
    store = TableStore(spark, scratch)
    fact_rows = spark.createDataFrame(
        [
            (1, 101, datetime(2024, 1, 3, 8, 0), None, 202401),
            (2, 102, datetime(2024, 2, 3, 8, 0), LOAD_TS, 202402),
            (3, 103, datetime(2024, 3, 3, 8, 0), LOAD_TS, 202403),
        ],
        "trip_key long, trip_id long, scheduled_departure timestamp_ntz, accm_txn_create_time timestamp_ntz, departure_month int",
    )
    full = fact_rows.select(
        "trip_key", "trip_id", "scheduled_departure", "accm_txn_create_time",
        F.lit(None).cast("timestamp_ntz").alias("accm_txn_complete_time"),
        F.lit(None).cast("int").alias("txn_process_time_hours"),
        F.lit(LOAD_TS).cast("timestamp_ntz").alias("modified_date"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("line_key", "bigint"), ("start_station_key", "bigint"), ("end_station_key", "bigint"), ("date_key", "int"),
            ("weather_key", "bigint"), ("incident_key", "bigint"), ("delay_minutes", "int"), ("is_delayed", "boolean"),
            ("is_cancelled", "boolean"), ("is_peak_hour", "boolean"), ("delay_category", "string"),
            ("time_of_day", "string"), ("trip_duration_cat", "string"), ("performance_score", "int"),
            ("insert_date", "timestamp_ntz")]],
        PARTITION_COLUMN,
    )
    store.write_partitions(FACT_TABLE, full, PARTITION_COLUMN)
    # Made-up notices: a known id twice, an unknown id, a time before creation and a bad time.
    feed = spark.createDataFrame(
        [(101, "2024-01-15 10:59:00"), (101, "2024-01-15 13:05:00"), (999, "2024-01-20 00:00:00"),
         (102, "2024-01-14 23:00:00"), (103, "31.05.2024 08:15")],
        "txn_id long, accm_txn_complete_time string",
    )
    months = comp.apply_completions(store, feed, LOAD_TS)
    assert months == [202401, 202402]
    got = {r.trip_id: r for r in store.read_partitions(FACT_TABLE, PARTITION_COLUMN).collect()}
    assert got[101].accm_txn_create_time == LOAD_TS
    assert got[101].accm_txn_complete_time == datetime(2024, 1, 15, 13, 5) and got[101].txn_process_time_hours == 1
    assert got[102].txn_process_time_hours == -13
    assert got[103].accm_txn_complete_time is None and got[103].txn_process_time_hours is None
    assert all(r.modified_date == LOAD_TS for r in got.values())
    assert len(got) == 3
    checks = comp.verify_completions(store.read_partitions(FACT_TABLE, PARTITION_COLUMN)).collect()
    assert {r.status for r in checks} == {"CORRECT"}
    assert comp.completion_quarantine(feed).count() == 1


def test_payload_rejections(spark, data_root):
    from starmart.sources.payloads import flatten_payloads, rejected_payloads

    payloads = read_source(spark, f"{data_root}/sf0.001", "weather_payloads")
    rejected = {r.reason for r in rejected_payloads(payloads).collect()}
    assert rejected <= {"hourly_missing", "list_length_mismatch"} and "hourly_missing" in rejected
    rows = flatten_payloads(payloads)
    kept = payloads.count() - rejected_payloads(payloads).count()
    assert rows.select("payload_id").distinct().count() == kept


def test_csv_round_trip(spark, scratch, data_root):
    from starmart.sources.payloads import export_csv, flatten_payloads
    from starmart.sources.raw import read_csv_extract

    rows = flatten_payloads(read_source(spark, f"{data_root}/sf0.001", "weather_payloads")).limit(200)
    path = f"{scratch}/weather_csv"
    export_csv(rows, path)
    back = read_csv_extract(spark, path, rows.schema, strict=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
