"""Links between trips and incidents in the stored fact, runs of disrupted trips, and delay drivers."""

from collections import Counter
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest

from starmart import jobs
from starmart.plans import disruptions
from starmart.plans.drivers import FACTORS, least_squares
from starmart.plans.fact import FACT_SCHEMA, FACT_TABLE, PARTITION_COLUMN, read_fact
from starmart.plans.sql import with_views
from starmart.plans.warehouse import Warehouse
from starmart.sources.raw import SOURCE_SCHEMAS
from starmart.sources.store import TableStore

INCIDENTS = "incident_id string, incident_key long, line_key long, severity_category string, start_minute long"


def fact_rows(spark, trips):
    """Made-up fact rows from (trip_id, line_key, departure, delay_category); other columns are NULL."""
    rows = [
        {"trip_id": i, "line_key": line, "scheduled_departure": t, "delay_category": kind, "delay_minutes": 20,
         "is_cancelled": kind == "Cancelled", PARTITION_COLUMN: t.year * 100 + t.month}
        for i, line, t, kind in trips
    ]
    return spark.createDataFrame([tuple(r.get(f) for f in FACT_SCHEMA.names) for r in rows], FACT_SCHEMA)


def minute(t):
    return int((t - datetime(1970, 1, 1)).total_seconds()) // 60


def test_links_follow_corrected_incidents(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    noon = datetime(2024, 1, 31, 12)
    trips = [(1, 1, noon, "None"), (2, 1, noon + timedelta(hours=3), "None"), (3, 2, noon, "None"), (4, 1, noon + timedelta(days=2), "None")]
    store.write_partitions(FACT_TABLE, fact_rows(spark, trips), PARTITION_COLUMN)

    def link(*incidents):
        months = disruptions.link_incidents(store, spark.createDataFrame(list(incidents), INCIDENTS))
        return months, {r.trip_id: r.incident_key for r in read_fact(store).collect()}

    low, high = ("a", 10, 1, "Low", minute(noon)), ("b", 11, 1, "High", minute(noon) - 60)
    assert link(low, high) == ([202401], {1: 11, 2: None, 3: None, 4: None})
    assert link(low, high)[0] == []
    # The worse one turns out to have been later, on the day of the last trip.
    assert link(low, (*high[:4], minute(noon) + 48 * 60 - 179)) == ([202401, 202402], {1: 10, 2: None, 3: None, 4: 11})
    assert link() == ([202401, 202402], dict.fromkeys(range(1, 5)))


def test_runs_cross_midnight_and_days_without_trips(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    night = datetime(2024, 3, 31, 23, 30)
    kinds = ["None", "Severe", "Cancelled", "Moderate", "Minor", "Severe", "Severe", "None", "Severe", "Severe", "Severe"]
    hours = [0, 0, 1, 50, 51, 52, 53, 54, 55, 55, 200]
    trips = [(i, 1, night + timedelta(hours=h), kind) for i, (h, kind) in enumerate(zip(hours, kinds))]
    store.write_partitions(FACT_TABLE, fact_rows(spark, trips), PARTITION_COLUMN)
    store.write("dim_line", spark.createDataFrame([(1, "L1")], "line_key long, line_id string"))
    incidents = spark.createDataFrame([("a", 1, 1, "Low", minute(night) - 181), ("b", 2, 1, "Low", minute(night) + 60 * 100)], INCIDENTS)
    found = disruptions.line_disruptions(Warehouse(store), incidents).orderBy("first_trip_id").collect()
    assert [(r.line_id, r.first_trip_id, r.trip_count, r.cancelled_count, r.is_logged) for r in found] == [
        ("L1", 1, 3, 1, False), ("L1", 8, 3, 0, True)
    ]
    assert found[0].last_departure == night + timedelta(hours=50)


LEVELS = """
SELECT b.line_id, b.time_of_day, coalesce(b.weather_condition, 'None'), coalesce(b.temp_category, 'None'),
       CASE max(CASE i.severity_category WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 END)
         WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' ELSE 'None' END,
       any_value(b.delay_minutes)
FROM measures_base b LEFT JOIN dim_incident i ON i.line_id = b.line_id AND i.incident_date = CAST(b.scheduled_departure AS DATE)
GROUP BY b.trip_id, 1, 2, 3, 4
"""


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delay_drivers_match_a_fit_on_single_trips(spark, data_root, name):
    con = duckdb.connect()
    for t in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{name}/{t}.parquet')")
    trips = con.execute(with_views(LEVELS)).fetchall()
    counts = [Counter(t[k] for t in trips) for k in range(len(FACTORS))]
    usual = [min(c, key=lambda level: (-c[level], level)) for c in counts]
    columns = [(f, level) for f, c, b in zip(range(len(FACTORS)), counts, usual) for level in c if level != b]
    x = np.array([[1.0] + [float(t[f] == level) for f, level in columns] for t in trips])
    y = np.array([t[-1] for t in trips], float)
    effects, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(np.sum((y - x @ effects) ** 2) / (len(y) - rank) * np.diag(np.linalg.pinv(x.T @ x)))

    found = {(FACTORS.index(r.factor), r.level): r for r in jobs.delay_drivers(spark, f"{data_root}/{name}").collect()}
    assert {k: r.trip_count for k, r in found.items()} == {(f, level): n for f, c in enumerate(counts) for level, n in c.items()}
    assert {k for k, r in found.items() if r.is_baseline} == set(enumerate(usual))
    for at, level in enumerate(columns, 1):
        if np.linalg.matrix_rank(np.delete(x, at, 1)) == rank:
            assert found[level].effect_minutes is None and found[level].std_error is None
        else:
            assert found[level].effect_minutes == pytest.approx(effects[at], abs=1e-6)
            assert found[level].std_error == pytest.approx(errors[at], abs=1e-6)


def test_effects_that_always_occur_together_stay_open():
    x = np.array([[1, 0, 0, 0], [1, 1, 1, 0], [1, 1, 1, 1], [1, 0, 0, 1], [1, 0, 0, 0]], float)
    y = np.array([1, 5, 8, 4, 1], float)
    effects, errors = least_squares(x.T @ x, x.T @ y, y @ y, len(y))
    assert np.isnan(effects[1:3]).all() and np.isnan(errors[1:3]).all()
    assert effects[[0, 3]] == pytest.approx([1, 3]) and errors[3] == pytest.approx(0, abs=1e-6)
