"""CSV extracts keep every value, and facts in older layouts take new trips and completions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.completions import upgrade_and_load
from starmart.plans.fact import FACT_TABLE, LIFECYCLE_FIELDS, PARTITION_COLUMN, upgrade_fact
from starmart.plans.warehouse import Warehouse, load_warehouse
from starmart.sources.csv_extracts import read_exact_csv
from starmart.sources.raw import SOURCE_SCHEMAS, STATION_FEED, read_source
from starmart.sources.staging import STAGED_SOURCES
from starmart.sources.store import TableStore

LOAD_TS = datetime(2024, 1, 15, 12, 30)

# Made-up station rows with everything that CSV readers tend to change.
STATIONS_CSV = '''location_category,station_id,name,is_major_hub,batch_id,extracted_at,extra
suburb,A," Alpha, ""old""
Süd ",,1,2024-01-01 01:02:03.000456,x
"",b,"","True ",1,,
,"""  """,\\N," x ",2,2024-02-30T00:00:00,y
'''


def test_csv_values_survive(spark, tmp_path):
    text = STATIONS_CSV.replace("2024-02-30", "2024-02-28")
    for ends, mark in (("\n", ""), ("\r\n", "\ufeff")):
        path = tmp_path / f"{len(mark)}.csv"
        quoted = text.replace("\n", ends).replace(f'""old""{ends}', '""old""\n')  # the quoted line break stays as it is
        path.write_bytes((mark + quoted).encode())
        rows = read_exact_csv(spark, str(path), STATION_FEED)
        assert rows.schema == STATION_FEED
        assert [tuple(r) for r in rows.collect()] == [
            ("A", ' Alpha, "old"\nSüd ', None, "suburb", 1, datetime(2024, 1, 1, 1, 2, 3, 456)),
            ("b", "", "True ", "", 1, None),
            ('"  "', "\\N", " x ", None, 2, datetime(2024, 2, 28)),
        ]


def test_csv_faults_stop_the_load(spark, tmp_path):
    (tmp_path / "short.csv").write_text("station_id,name\nA,Alpha\n")
    with pytest.raises(ValueError, match="is_major_hub, location_category, batch_id, extracted_at"):
        read_exact_csv(spark, str(tmp_path / "short.csv"), STATION_FEED)
    (tmp_path / "bad.csv").write_text(STATIONS_CSV)
    with pytest.raises(Exception, match="2024-02-30"):
        read_exact_csv(spark, str(tmp_path / "bad.csv"), STATION_FEED).collect()


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/odd"


def test_warehouse_loads_from_csv(spark, source, tmp_path):
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name in STAGED_SOURCES:
        rows = read_source(spark, source, name)
        rows.select(*[F.col(c).cast("string") for c in rows.columns]).write.options(**exact).csv(f"{tmp_path}/csv/{name}.csv")
    totals = {(r.staging_table, r.column_name): r for r in jobs.load_csv_extracts(spark, f"{tmp_path}/csv").collect()}
    from_csv = lambda name: read_exact_csv(spark, f"{tmp_path}/csv/{name}.csv", SOURCE_SCHEMAS[name])
    for name in STAGED_SOURCES:
        given, read = read_source(spark, source, name), from_csv(name)
        assert read.exceptAll(given).count() == given.exceptAll(read).count() == 0
        text = given.columns[1]
        wanted = given.agg(F.count(F.lit(1)), F.count_if(F.col(text).isNull())).first()
        assert tuple(totals[name, text])[2:4] == tuple(wanted)
    read = lambda name: from_csv(name) if name in STAGED_SOURCES else read_source(spark, source, name)
    loaded = load_warehouse(spark, source, TableStore(spark, f"{tmp_path}/tables"), LOAD_TS, read=read)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, jobs.load_warehouse_job(spark, source).collect()))


def test_old_fact_takes_new_trips_and_completions(spark, source, tmp_path):
    wh, store = jobs.warehouse(spark, source), TableStore(spark, str(tmp_path))
    old = wh.fact().where("trip_id % 3 > 0")
    half = F.col(PARTITION_COLUMN) < 202407
    halves = old.where(half).withColumn("txn_process_time_hours", F.lit(7.0)), old.where(~half).drop(*[f.name for f in LIFECYCLE_FIELDS])
    for rows in halves:
        rows.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(store.folder(FACT_TABLE))
    feed = read_source(spark, source, "completion_feed")
    fact = upgrade_and_load(store, wh.store.read("_trips_resolved"), feed, LOAD_TS)
    wanted = {r.trip_id: tuple(r)[1:] for r in jobs.apply_trip_completions(spark, source).collect()}
    columns = ["trip_id", "accm_txn_create_time", "accm_txn_complete_time", "txn_process_time_hours", "modified_date"]
    got = {r.trip_id: tuple(r)[1:] for r in fact.select(*columns).collect()}
    kept = {r.trip_id for r in halves[0].select("trip_id").collect()}
    seven = {i for i, row in got.items() if row[2] == 7 and row[1] is None}
    assert seven and seven <= kept  # stored hours stay where no notice comes
    assert {i: row for i, row in got.items() if i not in seven} == {i: row for i, row in wanted.items() if i not in seven}
    assert got.keys() == wanted.keys()
    keys = {r.trip_id: r.trip_key for r in fact.select("trip_id", "trip_key").collect()}
    assert all(keys[r.trip_id] == r.trip_key for r in old.select("trip_id", "trip_key").collect())
    assert len(set(keys.values())) == len(keys)
    assert upgrade_fact(store, LOAD_TS) == []
    assert Warehouse(store).fact().columns == fact.columns
