"""Each job with reference SQL returns the same rows as the SQL run by DuckDB on the raw tables."""

import decimal
import math

import duckdb
import pytest

from starmart import jobs
from starmart.plans.sql import reference_names, reference_sql
from starmart.sources.raw import SOURCE_SCHEMAS

JOB_FUNCTIONS = {
    "table_row_counts": jobs.table_row_counts_of_sources,
    "load_warehouse": jobs.load_warehouse_job,
    "calendar_counts": jobs.calendar_counts_job,
    "holiday_days": jobs.holiday_days_job,
}


def _job(name):
    return JOB_FUNCTIONS.get(name) or getattr(jobs, name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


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


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, source, duck, name):
    df = _job(name)(spark, source)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    result = duck.execute(reference_sql(name))
    assert [c[0] for c in result.description] == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_sort_key)
    assert got == want
