"""Sources and sinks: JSON payloads, SQL views over the warehouse, schema conforming, staging."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import jobs
from starmart.operators.conform import conform
from starmart.plans.warehouse import Warehouse, register_views
from starmart.sources.payloads import flatten_payloads, read_payloads_json
from starmart.sources.raw import read_source
from starmart.sources.staging import stage_sources
from starmart.sources.store import TableStore


def test_json_payloads_round_trip(spark, data_root, scratch):
    payloads = read_source(spark, f"{data_root}/sf0.001", "weather_payloads")
    path = f"{scratch}/payloads_json"
    payloads.write.json(path)
    back = read_payloads_json(spark, path)
    a = flatten_payloads(payloads)
    b = flatten_payloads(back)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_warehouse_views_answer_sql(spark, data_root):
    source = f"{data_root}/sf0.001"
    wh = jobs.warehouse(spark, source)
    register_views(spark, wh, prefix="t_")
    by_sql = {
        r.delay_category: r.n
        for r in spark.sql("SELECT delay_category, count(*) AS n FROM t_fact_trip GROUP BY delay_category").collect()
    }
    by_job = {r.delay_category: r.trip_count for r in jobs.delay_share(spark, source).collect()}
    assert by_sql == by_job


def test_conform_casts_keeps_nulls_and_fills_defaults(spark):
    schema = T.StructType(
        [
            T.StructField("trip_id", T.LongType()),
            T.StructField("delay_minutes", T.IntegerType()),
            T.StructField("is_current", T.BooleanType()),
            T.StructField("modified_date", T.TimestampNTZType()),
        ]
    )
    df = spark.createDataFrame([("1", None), ("2", "7")], "trip_id string, delay_minutes string")
    out = conform(df, schema, {"is_current": True, "modified_date": datetime(2024, 1, 15, 12, 30)})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schema]
    rows = sorted(out.collect())
    assert rows[0].delay_minutes is None and rows[1].delay_minutes == 7
    assert all(r.is_current and r.modified_date == datetime(2024, 1, 15, 12, 30) for r in rows)


def test_conform_rejects_unconvertible_text(spark):
    schema = T.StructType([T.StructField("delay_minutes", T.IntegerType())])
    df = spark.createDataFrame([("n/a",)], "delay_minutes string")
    with pytest.raises(Exception):
        conform(df, schema).collect()


def test_staging_copies_rows_unchanged_and_reruns_replace(spark, data_root, scratch):
    source = f"{data_root}/odd"
    store = TableStore(spark, scratch)
    first = {r.staging_table: r.row_count for r in stage_sources(spark, source, store).collect()}
    second = {r.staging_table: r.row_count for r in stage_sources(spark, source, store).collect()}
    assert first == second
    raw = read_source(spark, source, "trip_feed")
    staged = store.read("stg_trip_feed")
    assert staged.count() == raw.count() == first["trip_feed"]
    assert staged.exceptAll(raw).count() == 0 and raw.exceptAll(staged).count() == 0
    assert staged.schema == raw.schema
    assert staged.filter(F.col("is_delayed") == "True ").count() == raw.filter(F.col("is_delayed") == "True ").count()


def test_csv_extract_with_bom_and_crlf(spark, scratch):
    from starmart.plans.completions import latest_completions
    from starmart.sources.raw import COMPLETION_FEED, read_csv_extract

    # A made-up completion file written the way the line-of-business system does: BOM and CRLF.
    path = f"{scratch}/completions.csv"
    with open(path, "wb") as f:
        f.write("\ufefftxn_id,accm_txn_complete_time\r\n101,2024-01-15 13:05:00\r\n102,\r\n101,2024-01-15 10:00:00\r\n".encode("utf-8"))
    feed = read_csv_extract(spark, path, COMPLETION_FEED)
    assert feed.count() == 3
    got = {r.txn_id: r.completed_at for r in latest_completions(feed).collect()}
    assert got == {101: datetime(2024, 1, 15, 13, 5)}


def test_strict_csv_load_fails_on_malformed_rows(spark, scratch):
    from starmart.sources.raw import WEATHER_FILE, read_csv_extract

    path = f"{scratch}/weather.csv"
    with open(path, "w") as f:
        f.write("timestamp,temperature_c,precipitation_mm,wind_speed_kmh,weather_condition\n")
        f.write("2024-01-01 00:00:00,1.5,0.0,3.0,Clear\n")
        f.write("2024-01-01 01:00:00,warm,0.0,3.0,Clear\n")  # made-up malformed temperature
    assert read_csv_extract(spark, path, WEATHER_FILE).count() == 2
    with pytest.raises(Exception):
        read_csv_extract(spark, path, WEATHER_FILE, strict=True).collect()
