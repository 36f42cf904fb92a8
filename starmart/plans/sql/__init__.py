"""Reference SQL of the warehouse jobs, for DuckDB over the raw extracts.

Each ``<job>.sql`` file states, independently of the Spark code, what one job returns; the shared
views in ``warehouse_views.sql`` rebuild the dimensions and the fact in plain SQL.  Tests run both
and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "warehouse_views")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name``: the shared views followed by the job's SELECT."""
    views = (_HERE / "warehouse_views.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return f"WITH {views}\n{body}"


def with_views(select: str) -> str:
    """A DuckDB query that runs ``select`` over the shared warehouse views."""
    return f"WITH {(_HERE / 'warehouse_views.sql').read_text()}\n{select}"
