"""Dimensions and fact against the reference views, comparing everything but the open key values,
and the approximate statistics against exact ones within their stated error."""

import decimal
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.sql import with_views
from starmart.sources.raw import SOURCE_SCHEMAS


def _norm(row):
    return tuple(
        ("nan" if math.isnan(v) else round(v, 6)) if isinstance(v, float) else (float(v) if isinstance(v, decimal.Decimal) else v)
        for v in row
    )


def _rows(rows):
    return sorted((_norm(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(source):
    con = duckdb.connect()
    for t in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    yield con
    con.close()


def _views_query(con, select):
    return con.execute(with_views(select)).fetchall()


def test_line_dimension(spark, source, duck):
    got = jobs.upsert_line_dimension(spark, source).drop("line_key").collect()
    want = _views_query(duck, "SELECT * FROM dim_line")
    assert _rows(got) == _rows(want)


def test_station_dimension(spark, source, duck):
    cols = ["station_id", "station_name", "is_major_hub", "location_category", "effective_start_date",
            "effective_end_date", "is_current"]
    got = jobs.upsert_station_dimension(spark, source).select(*cols).collect()
    want = _views_query(duck, f"SELECT {', '.join(cols)} FROM dim_station")
    assert _rows(got) == _rows(want)


def test_weather_dimension(spark, source, duck):
    cols = ["ts", "temperature_c", "precipitation_mm", "wind_speed_kmh", "weather_condition", "temp_category", "data_source"]
    dim = jobs.merge_weather_dimension(spark, source)
    assert dim.select("weather_key").distinct().count() == dim.count()
    want = _views_query(duck, f"SELECT {', '.join(cols)} FROM dim_weather")
    assert _rows(dim.select(*cols).collect()) == _rows(want)


def test_incident_dimension(spark, source, duck):
    lines = jobs.upsert_line_dimension(spark, source).select("line_key", "line_id")
    dim = jobs.upsert_incident_dimension(spark, source).join(lines, "line_key", "left")
    cols = ["incident_id", "incident_type", "delay_impact_factor", "line_id", "incident_date", "incident_hour",
            "severity_category"]
    want = _views_query(duck, f"SELECT {', '.join(cols)} FROM dim_incident")
    assert _rows(dim.select(*cols).collect()) == _rows(want)


def test_fact_rows(spark, source, duck):
    fact = jobs.load_trip_fact(spark, source)
    cols = ["trip_id", "date_key", "scheduled_departure", "delay_minutes", "is_delayed", "is_cancelled", "is_peak_hour",
            "delay_category", "time_of_day", "performance_score"]
    want = _views_query(duck, f"SELECT {', '.join(cols)} FROM fact")
    assert _rows(fact.select(*cols).collect()) == _rows(want)
    keys = fact.select("trip_key").orderBy("trip_key").collect()
    assert [r[0] for r in keys] == list(range(1, len(keys) + 1))
    assert fact.filter(F.col("incident_key").isNotNull() | F.col("trip_duration_cat").isNotNull()).count() == 0


def test_delay_quantiles_within_error(spark, source, duck):
    got = {r.line_id: r for r in jobs.delay_quantiles_by_line(spark, source).collect()}
    delays = _views_query(duck, "SELECT line_id, delay_minutes FROM fact")
    by_line = {}
    for line, d in delays:
        by_line.setdefault(line, []).append(d)
    assert set(got) == set(by_line)
    for line, values in by_line.items():
        n = len(values)
        assert got[line].n == n
        for q, v in [(0.5, got[line].p50), (0.9, got[line].p90), (0.99, got[line].p99)]:
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_distinct_routes_exact_when_small(spark, source, duck):
    got = {r.line_id: r for r in jobs.approx_distinct_routes_by_line(spark, source).collect()}
    want = _views_query(
        duck,
        "SELECT line_id, count(*), count(DISTINCT (start_station_id, end_station_id)) FROM fact GROUP BY line_id",
    )
    for line, trips, routes in want:
        assert got[line].exact_trips == trips
        if routes < 100:
            assert got[line].distinct_routes == routes
        else:
            assert abs(got[line].distinct_routes - routes) <= 0.05 * routes
