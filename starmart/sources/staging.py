"""Staging: raw extracts copied unchanged into staging tables, replaced on every run."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.raw import read_source
from starmart.sources.store import TableStore

STAGED_SOURCES = (
    "trip_feed",
    "line_feed",
    "station_feed",
    "incident_log",
    "weather_file",
    "completion_feed",
)


def stage_sources(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    tables: Sequence[str] = STAGED_SOURCES,
    read: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Copy each extract, read with its declared schema (or by ``read``), into the staging table ``stg_<name>``.

    Nothing is trimmed, cast, deduplicated or filtered.  Each run writes a new version that
    replaces the previous contents for every reader, so reruns never accumulate rows.  Returns one
    row per staging table with its row count read back from the staged copy.
    """
    read = read or (lambda name: read_source(spark, source_dir, name))
    counts = []
    for name in tables:
        staged = store.write(f"stg_{name}", read(name))
        counts.append(
            staged.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("staging_table"), "row_count"
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
