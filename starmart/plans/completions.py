"""Completion notices applied to the accumulating trip fact.

Each notice names a trip (``txn_id``) and a completion time.  The feed is reduced to one row per
trip (latest parsed time) before it meets the fact, so the update join never multiplies rows.
Only the departure months that contain a completed or backfilled trip are rewritten; the other
months are not touched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.timeparts import parse_timestamp, process_hours
from starmart.operators.keys import spread
from starmart.plans.fact import (
    FACT_COLUMNS,
    FACT_TABLE,
    PARTITION_COLUMN,
    append_new_trips,
    ensure_lifecycle_columns,
    read_fact,
    upgrade_fact,
)
from starmart.sources.store import TableStore


def parsed_completions(feed: DataFrame) -> DataFrame:
    """Completion rows with the time parsed (NULL when it does not parse)."""
    return feed.select("txn_id", "accm_txn_complete_time", parse_timestamp(F.col("accm_txn_complete_time")).alias("completed_at"))


def completion_quarantine(feed: DataFrame) -> DataFrame:
    """Notices whose time is missing or does not parse as ``yyyy-MM-dd HH:mm:ss``."""
    return parsed_completions(feed).filter(F.col("completed_at").isNull()).select(
        "txn_id", F.col("accm_txn_complete_time").alias("raw_value"), F.lit("bad_completion_time").alias("reason")
    )


def latest_completions(feed: DataFrame, trips: int | None = None) -> DataFrame:
    """One row per txn_id with its latest parsed completion time.

    With ``trips``, the number of trips that will meet them, there are tasks enough for a join with so many.
    """
    return (
        parsed_completions(feed if trips is None else spread(feed, "txn_id", trips))
        .filter(F.col("completed_at").isNotNull())
        .groupBy("txn_id")
        .agg(F.max("completed_at").alias("completed_at"))
    )


def completed_fact(fact: DataFrame, completions: DataFrame, load_ts: datetime) -> DataFrame:
    """The fact's next state: create times backfilled, completion time and hours set.

    ``completions`` has one row per txn_id.  Unknown ids change nothing; modified_date and all
    other columns stay as they are.
    """
    fact = ensure_lifecycle_columns(fact)
    created = F.coalesce(F.col("accm_txn_create_time"), F.lit(load_ts).cast("timestamp_ntz"))
    joined = fact.join(completions.withColumnRenamed("txn_id", "trip_id"), "trip_id", "left")
    done = F.col("completed_at").isNotNull()
    return joined.withColumns(
        {
            "accm_txn_create_time": created,
            "accm_txn_complete_time": F.when(done, F.col("completed_at")).otherwise(F.col("accm_txn_complete_time")),
            "txn_process_time_hours": F.when(done, process_hours(created, F.col("completed_at"))).otherwise(
                F.col("txn_process_time_hours")
            ),
        }
    ).drop("completed_at")


def apply_completions(store: TableStore, feed: DataFrame, load_ts: datetime, into: TableStore | None = None) -> list[int]:
    """Apply a completion feed to the stored fact; returns the departure months rewritten.

    Notices whose time does not parse are written to ``completion_quarantine``.  Months affected
    are those in which the feed changes a completion time or a trip has no create time.
    The list of months is small (one value per month of departures) and is the only thing
    collected to the driver.  Only those months are rewritten.

    With ``into``, a store without a fact, the stored fact stays as it is: all its months go there, with the
    completions.  As all of them are written, the affected ones are noted on the way instead of being looked up before.
    """
    (into or store).write("completion_quarantine", completion_quarantine(feed))
    store.recover(FACT_TABLE, PARTITION_COLUMN)
    fact = read_fact(store)
    if fact is None:
        return []
    fact = ensure_lifecycle_columns(fact)
    latest = latest_completions(feed, fact.count())
    if into is not None:
        return _write_completed(fact, latest, load_ts, into)
    stored = fact.select("trip_id", "accm_txn_complete_time", PARTITION_COLUMN)
    touched = stored.join(latest.withColumnRenamed("txn_id", "trip_id"), "trip_id").filter(
        ~F.col("accm_txn_complete_time").eqNullSafe(F.col("completed_at"))
    ).select(PARTITION_COLUMN)
    backfill = fact.filter(F.col("accm_txn_create_time").isNull()).select(PARTITION_COLUMN)
    months = sorted(r[0] for r in touched.union(backfill).distinct().collect())
    if not months:
        return []
    part = ensure_lifecycle_columns(read_fact(store, months))
    updated = completed_fact(part, latest, load_ts).select(*FACT_COLUMNS, PARTITION_COLUMN)
    store.write_partitions(FACT_TABLE, updated, PARTITION_COLUMN, replace=True)
    return months


def _write_completed(fact: DataFrame, latest: DataFrame, load_ts: datetime, into: TableStore) -> list[int]:
    """Write ``fact`` with its completions to ``into``; returns the departure months that they change."""
    before = {"_completed_before": F.col("accm_txn_complete_time"), "_created_before": F.col("accm_txn_create_time")}
    updated = completed_fact(fact.withColumns(before), latest, load_ts)
    changed = F.col("_created_before").isNull() | ~F.col("_completed_before").eqNullSafe(F.col("accm_txn_complete_time"))
    affected = Observation()
    updated = updated.observe(affected, F.collect_set(F.when(changed, F.col(PARTITION_COLUMN))).alias("months"))
    into.create_partitions(FACT_TABLE, fact.schema, PARTITION_COLUMN)
    into.write_partitions(FACT_TABLE, updated.select(*FACT_COLUMNS, PARTITION_COLUMN), PARTITION_COLUMN)
    return sorted(affected.get["months"])


def upgrade_and_load(store: TableStore, resolved: DataFrame, feed: DataFrame, load_ts: datetime) -> DataFrame:
    """Bring a stored fact up to the current layout, then load new trips and completions into all its months."""
    upgrade_fact(store, load_ts)
    append_new_trips(store, resolved, load_ts)
    apply_completions(store, feed, load_ts)
    return read_fact(store)


def verify_completions(fact: DataFrame) -> DataFrame:
    """Recompute process hours on every completed row: CORRECT or MISMATCH (NULL is a mismatch)."""
    expected = process_hours(F.col("accm_txn_create_time"), F.col("accm_txn_complete_time"))
    stored = F.col("txn_process_time_hours")
    return fact.filter(F.col("accm_txn_complete_time").isNotNull()).select(
        "trip_id",
        "accm_txn_create_time",
        "accm_txn_complete_time",
        stored.alias("stored_hours"),
        expected.alias("expected_hours"),
        F.when(stored == expected, F.lit("CORRECT")).otherwise(F.lit("MISMATCH")).alias("status"),
    )


def completion_progress(fact: DataFrame) -> DataFrame:
    """Total, completed and pending fact rows (0 on an empty fact)."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("accm_txn_complete_time").isNotNull()).alias("completed"),
        F.count_if(F.col("accm_txn_complete_time").isNull()).alias("pending"),
    )


def unmatched_completions(feed: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct txn_ids with no fact row, with their number of notices (unparseable included)."""
    per_id = feed.groupBy("txn_id").agg(F.count(F.lit(1)).alias("notices"))
    return per_id.join(fact.select(F.col("trip_id").alias("txn_id")), "txn_id", "left_anti")


def process_hours_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows per distinct non-NULL process-hours value."""
    return (
        fact.filter(F.col("txn_process_time_hours").isNotNull())
        .groupBy(F.col("txn_process_time_hours").alias("process_hours"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
