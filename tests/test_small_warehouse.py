"""End to end on a handful of made-up extract rows whose expected results are worked out by hand."""

import re
from datetime import date, datetime

import pytest

from starmart import jobs
from starmart.plans.checks import RowChecks
from starmart.plans.warehouse import Warehouse, apply_batches, load_warehouse, retry_quarantined
from starmart.session import shared_dir
from starmart.sources.raw import SOURCE_SCHEMAS, read_source
from starmart.sources.store import TableStore

# All rows below are made up for the test.
LINES = [
    ("L1", "Line one", "False", 0.7, 1, datetime(2024, 1, 1, 1, 0)),
    ("L2", "Ring two", "True ", 0.8, 1, datetime(2024, 1, 1, 1, 1)),
    ("L1", "Line one", "False", 0.7, 1, datetime(2024, 1, 1, 1, 0)),      # exact repeat
    ("L1", "Line 1 new", "false", None, 2, datetime(2024, 4, 1, 1, 0)),   # rename, NULL propensity
    ("L1", "Line 1 older", "false", 0.5, 2, datetime(2024, 3, 1, 1, 0)),  # earlier in the same batch
]
STATIONS = [
    ("A", "Alpha", "True", "city_center", 1, datetime(2024, 1, 1, 2, 0)),
    ("B", "Bravo", "False", "suburb", 1, datetime(2024, 1, 1, 2, 1)),
    ("C", "Charlie", "yes", "suburb", 1, datetime(2024, 1, 1, 2, 2)),
    ("B", "Bravo", "False", "airport", 2, datetime(2024, 5, 1, 2, 0)),     # relocation: new version
    ("C", "Charlie", "TRUE", "suburb", 2, datetime(2024, 5, 1, 2, 1)),     # hub flip: in place
    ("D", "Delta", "False", "suburb", 2, datetime(2024, 5, 1, 2, 2)),      # new station
    ("A", "Alpha", "True", "city_center", 2, datetime(2024, 5, 1, 2, 3)),  # unchanged
]
RECEIVED = datetime(2024, 6, 30, 0, 0)
TRIPS = [
    (1, "L1", "A", "B", "2024-06-10 07:15:00", "True", "True", "3", "False", datetime(2024, 6, 10, 8, 0)),
    (1, "L1", "A", "B", "2024-06-10 07:15:00", "True", "True", " 12", "False", datetime(2024, 6, 12, 8, 0)),  # correction
    (2, "L2", "B", "C", "2024-06-10 09:00:00", "False", "False", "0", "False", datetime(2024, 6, 10, 9, 30)),
    (2, "L2", "B", "C", "2024-06-10 09:00:00", "False", "False", "n/a", "False", datetime(2024, 6, 11, 9, 30)),  # invalid latest
    (3, "S99", "A", "C", "2024-06-10 10:00:00", "False", "True", "20", "False", datetime(2024, 6, 10, 11, 0)),  # unknown line
    (4, "L2", "C", "A", "2024-03-31 02:30:00", "False", "False", "0", "False", datetime(2024, 3, 31, 3, 0)),  # clock-change gap
    (5, "L1", "D", "A", "2024-06-10 18:30:00", "True", "TRUE", "45", "True ", datetime(2024, 6, 10, 19, 0)),  # cancelled
    (6, "L1", "A", "C", "2024-06-11 23:10:00", "False", "False", "-3", "False", datetime(2024, 6, 11, 23, 30)),
    (7, "L2", None, "A", "2024-06-11 12:00:00", "False", "False", "1", "False", datetime(2024, 6, 11, 12, 5)),  # no start
    (8, "L1", "A", "B", "31.05.2024 08:15", "False", "False", "1", "False", datetime(2024, 5, 31, 9, 0)),  # bad time
]
INCIDENTS = [
    ("I1", "2024-06-10 06:30:00", "Signal Failure", 1.5, "L1", datetime(2024, 6, 10, 7, 0)),
    ("I2", "2024-06-10 17:00:00", "Power Outage", 9.0, "L1", datetime(2024, 6, 10, 17, 30)),
    ("I2", "2024-06-10 17:00:00", "Power Outage", 8.0, "L1", datetime(2024, 6, 10, 17, 10)),   # older report
    ("I3", "2024-06-11 11:00:00", "power outage ", None, "L9", datetime(2024, 6, 11, 11, 5)),  # unknown line
]
WEATHER_FILE = [
    ("2024-06-10 07:00:00", 18.0, 0.0, 10.0, "Clear"),
    ("2024-06-10 07:00:00", 19.0, 0.0, 10.0, "Clear"),   # repeated hour: greater values win
    ("2024-06-10 09:00:00", None, 1.0, 20.0, "Rainy"),
]
PAYLOADS = [
    (1, datetime(2024, 6, 11, 6, 0), 52.4, 13.0, "local",
     (["2024-06-10T07:00", "2024-06-10T18:00", "2024-03-31T02:00"], [30.0, 25.0, 4.0], [0.0, 0.0, 0.0],
      [5.0, 5.0, 5.0], [0, 95, 45])),
    (2, datetime(2024, 6, 12, 6, 0), 52.4, 13.0, "local", None),                                 # rejected
    (3, datetime(2024, 6, 12, 7, 0), 52.4, 13.0, "local",
     (["2024-06-11T23:00"], [10.0, 11.0], [0.0], [1.0], [3])),                                     # unequal lists
]
COMPLETIONS = [
    (1, "2024-01-15 13:05:00"),
    (1, "2024-01-15 10:00:00"),
    (6, "2024-01-14 23:00:00"),
    (99, "2024-07-01 00:00:00"),
    (5, "31.05.2024 08:15"),
]
HOLIDAYS = [(date(2024, 6, 10), "Made-up Day"), (date(2025, 1, 1), "Next Year")]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extracts")
    data = {
        "line_feed": LINES, "station_feed": STATIONS, "trip_feed": TRIPS, "incident_log": INCIDENTS,
        "weather_file": WEATHER_FILE, "weather_payloads": PAYLOADS,
        "completion_feed": COMPLETIONS, "holiday_dates": HOLIDAYS,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_lines(spark, source):
    rows = {r.line_id: r for r in jobs.upsert_line_dimension(spark, source).collect()}
    assert set(rows) == {"L1", "L2"}
    assert rows["L1"].line_name == "Line 1 new" and rows["L1"].delay_propensity is None
    assert rows["L1"].insert_date == datetime(2024, 1, 1, 1, 1) and rows["L1"].modified_date == datetime(2024, 4, 1, 1, 0)
    assert rows["L2"].is_ring_line and rows["L2"].line_category == "Ring"
    actions = {r.line_id: r.action for r in jobs.classify_line_batch(spark, source).collect()}
    assert actions == {"L1": "update"}


def test_stations(spark, source):
    rows = jobs.upsert_station_dimension(spark, source).collect()
    b = sorted((r for r in rows if r.station_id == "B"), key=lambda r: r.effective_start_date)
    assert [(r.location_category, r.is_current) for r in b] == [("suburb", False), ("airport", True)]
    assert b[0].effective_end_date == b[1].effective_start_date == datetime(2024, 5, 1, 2, 3)
    c = [r for r in rows if r.station_id == "C"]
    assert len(c) == 1 and c[0].is_major_hub
    assert len(rows) == 5
    routed = {(r.batch_id, r.station_id): r.change_type for r in jobs.classify_station_changes(spark, source).collect()}
    assert routed == {(2, "A"): "unchanged", (2, "B"): "historical", (2, "C"): "in_place", (2, "D"): "new"}


def test_weather(spark, source):
    rows = {r.ts: r for r in jobs.merge_weather_dimension(spark, source).collect()}
    assert rows[datetime(2024, 6, 10, 7)].temperature_c == 19.0 and rows[datetime(2024, 6, 10, 7)].data_source == "Kaggle"
    assert rows[datetime(2024, 6, 10, 9)].temp_category == "Hot"  # NULL temperature
    assert rows[datetime(2024, 6, 10, 18)].weather_condition == "Stormy"
    assert rows[datetime(2024, 3, 31, 2)].weather_condition == "Cloudy"
    assert len(rows) == 4
    rejected = {r.payload_id: r.reason for r in jobs.rejected_weather_payloads(spark, source).collect()}
    assert rejected == {2: "hourly_missing", 3: "list_length_mismatch"}


def test_fact_and_quarantine(spark, source):
    fact = {r.trip_id: r for r in jobs.load_trip_fact(spark, source).collect()}
    assert set(fact) == {1, 4, 5, 6}
    assert fact[1].delay_minutes == 12 and fact[1].delay_category == "Moderate" and fact[1].performance_score == 50
    assert fact[4].scheduled_departure == datetime(2024, 3, 31, 2, 30) and fact[4].weather_key is not None
    assert fact[5].delay_category == "Cancelled" and fact[5].is_delayed
    assert fact[6].delay_category == "Minor" and fact[6].time_of_day == "Night"
    quarantined = {r.trip_id: r.reason for r in jobs.fact_quarantine(spark, source).collect()}
    assert quarantined == {3: "missing_line", 7: "missing_start_station"}
    invalid = sorted((r.trip_id, r.reason) for r in jobs.invalid_trip_rows(spark, source).collect())
    assert invalid == [(2, "bad_delay"), (7, "missing_station"), (8, "bad_departure")]


def test_reports(spark, source):
    share = {r.delay_category: (r.trip_count, str(r.share_pct)) for r in jobs.delay_share(spark, source).collect()}
    assert share == {"Moderate": (1, "25.00"), "None": (1, "25.00"), "Cancelled": (1, "25.00"), "Minor": (1, "25.00")}
    impact = {r.incident_severity: r.trip_count for r in jobs.incident_impact(spark, source).collect()}
    assert impact == {"High": 2, "None": 2}  # two incidents on L1 that day, each trip counted once
    window = {r.incident_id: (r.trips_in_window, r.delayed_in_window) for r in jobs.incident_window_trips(spark, source).collect()}
    assert window == {"I1": (1, 1), "I2": (1, 1)}
    holidays = {r.day_type: r.trip_count for r in jobs.holiday_punctuality(spark, source).collect()}
    assert holidays == {"holiday": 2, "weekday": 1, "weekend": 1}


def test_dimension_jobs_load_no_trips(spark, source, scratch):
    for name in SOURCE_SCHEMAS:
        if name not in ("trip_feed", "completion_feed"):
            read_source(spark, source, name).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.upsert_station_dimension, jobs.upsert_incident_dimension, jobs.station_version_history, jobs.weather_by_source):
        assert sorted(map(str, job(spark, scratch).collect())) == sorted(map(str, job(spark, source).collect()))


def test_incidents_meet_trips_summed_by_departure(spark, source):
    # Trips of a line that depart together reach the join as one row.
    plan = jobs.incident_window_trips(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(line_key#\d+L?, _(dep_s|groupingexpression)#", plan)


def test_routes_are_grouped_once(spark, source):
    plan = jobs.approx_distinct_routes_by_line(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(line_\w+#\d+L?, ", plan)) == 2, plan


def test_completions(spark, source):
    rows = {r.trip_id: r for r in jobs.apply_trip_completions(spark, source).collect()}
    assert rows[1].accm_txn_complete_time == datetime(2024, 1, 15, 13, 5) and rows[1].txn_process_time_hours == 1
    assert rows[6].txn_process_time_hours == -13
    assert rows[5].accm_txn_complete_time is None and rows[4].accm_txn_complete_time is None
    assert {r.txn_id: r.notices for r in jobs.unmatched_completions(spark, source).collect()} == {99: 1}
    assert {r.status for r in jobs.verify_trip_completions(spark, source).collect()} == {"CORRECT"}


def test_station_versions(spark, source):
    rows = {(r.station_id, r.effective_start_date): r for r in jobs.punctuality_by_station_version(spark, source).collect()}
    assert len(rows) == 5
    first, second = datetime(2024, 1, 1, 2, 2), datetime(2024, 5, 1, 2, 3)
    assert {k: r.trip_count for k, r in rows.items()} == {
        ("A", first): 2, ("B", first): 0, ("B", second): 0, ("C", first): 1, ("D", second): 1
    }
    a = rows["A", first]
    assert (a.delayed_count, a.delay_rate, a.cancelled_count, a.avg_delay) == (1, 0.5, 0, 4.5)
    assert rows["B", first].delay_rate is None and rows["B", first].avg_delay is None


def test_recovery(spark, source):
    rows = {r.incident_id: tuple(r)[1:] for r in jobs.incident_recovery_time(spark, source).collect()}
    # L1 has delayed trips in the hours 7 and 18 of 10 June and one on time at 23 on 11 June.
    calm = datetime(2024, 6, 11, 23)
    assert rows == {"I1": ("L1", 2 / 3, calm, 41), "I2": ("L1", 2 / 3, calm, 30)}


def test_every_delivery_has_one_outcome(spark, source):
    rows = {r.received_date: tuple(r)[1:] for r in jobs.reconcile_trip_deliveries(spark, source).collect()}
    # delivered, loaded, quarantined, invalid, superseded
    assert rows == {
        date(2024, 3, 31): (1, 1, 0, 0, 0),
        date(2024, 5, 31): (1, 0, 0, 1, 0),
        date(2024, 6, 10): (4, 1, 1, 0, 2),
        date(2024, 6, 11): (3, 1, 1, 1, 0),
        date(2024, 6, 12): (1, 1, 0, 0, 0),
    }


def test_late_corrections(spark, source):
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.late_correction_impact(spark, source).collect()}
    # Trip 1 had 3 minutes of delay before its correction two days later.  Trip 2 became invalid within a day.
    assert rows["peak_comparison", "true", None, "avg_delay"] == (24.0, 28.5, 4.5)
    assert rows["line_punctuality", "L1", None, "max_delay"] == (45.0, 45.0, 0.0)
    assert rows["monthly_trend", "2024", "6", "trip_count"] == (3.0, 3.0, 0.0)
    assert rows["station_performance", "A", "start", "avg_delay"] == (0.0, 4.5, 4.5)
    assert rows["status_share", "Cancelled", None, "share_pct"] == (25.0, 25.0, 0.0)
    assert {k[0] for k in rows} == {
        "line_punctuality", "station_performance", "weather_impact", "incident_impact", "peak_comparison", "monthly_trend", "status_share"
    }


def test_published_views_are_replaced(spark, source):
    for _ in range(2):
        rows = {r.trip_id: r for r in jobs.publish_trip_view(spark, source).collect()}
    assert set(rows) == {1, 4, 5, 6}
    assert rows[1].holiday_name == "Made-up Day" and rows[1].end_location == "airport" and rows[1].line_name == "Line 1 new"
    assert spark.sql("SELECT count(*) FROM prepared_trips WHERE trip_id = 3").first()[0] == 1


def test_checked_load_quarantines_rows_with_their_rules(spark, source):
    for _ in range(2):  # a rerun changes nothing
        rows = {r.table_name: (r.row_count, r.rejected_rows) for r in jobs.load_checked_warehouse(spark, source).collect()}
        # The rename of L1 has no propensity, so its older row of the same batch counts.  One hour has no temperature.
        # The report of I3 breaks two rules.
        assert rows == {
            "dim_date": (366, 0), "dim_line": (2, 1), "dim_station": (5, 0), "dim_weather": (3, 1), "dim_incident": (2, 1), "fact_trip": (4, 2)
        }
    checked = TableStore(spark, f"{shared_dir(spark)}/checked-load-{jobs._fingerprint(spark, source)}")
    assert RowChecks(checked).rejected("incident_log").first().broken_rules == ["delay_impact_factor not_null", "line_key not_null"]
    assert {r.line_id: r.line_name for r in checked.read("dim_line").collect()}["L1"] == "Line 1 older"


def test_checked_load_without_trips_and_with_omitted_columns(spark, source, tmp_path):
    for name in SOURCE_SCHEMAS:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "trip_feed":
            rows = rows.limit(0)
        rows.drop("is_ring_line", "is_major_hub").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = {r.table_name: (r.row_count, r.rejected_rows) for r in jobs.load_checked_warehouse(spark, str(tmp_path)).collect()}
    assert rows["dim_line"] == (2, 1) and rows["fact_trip"] == (0, 0)


def test_quarantined_trips_load_once_their_station_is_known(spark, source):
    rows = {r.trip_id: tuple(r)[1:] for r in jobs.reload_quarantined_trips(spark, source).collect()}
    # Station D comes with the second batch; trips 3 and 7 name an unknown line and no start station.
    assert rows == {
        3: (True, False, False, False, False), 5: (False, True, False, False, True), 7: (False, True, False, False, False)
    }


def test_retry_survives_a_stop_between_its_writes(spark, source, scratch):
    store = TableStore(spark, scratch)
    first = lambda name: (lambda r: r.where("batch_id = 1") if "batch_id" in r.columns else r)(read_source(spark, source, name))
    load_warehouse(spark, source, store, read=first)
    keys = {r.trip_id: r.trip_key for r in Warehouse(store).fact().collect()}
    apply_batches(store, read_source(spark, source, "line_feed"), read_source(spark, source, "station_feed"))
    write = store.write
    store.write = lambda name, *args, **more: 1 / 0 if name == "fact_trip_quarantine" else write(name, *args, **more)
    with pytest.raises(ZeroDivisionError):
        retry_quarantined(store, datetime(2024, 1, 15, 12, 30))
    store.write = write
    for _ in range(2):
        wh = Warehouse(store)
        fact = {r.trip_id: r.trip_key for r in wh.fact().collect()}
        assert set(fact) == {1, 4, 5, 6} and keys.items() <= fact.items()
        assert {r.trip_id for r in wh.quarantine.collect()} == {3, 7}
        retry_quarantined(store, datetime(2024, 1, 15, 12, 30))
