"""Incidents and the trips they affect: links stored in the fact, and disruptions found from the trips alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_seconds
from starmart.operators.lookup import lookup_key
from starmart.plans.dimensions import prepare_incidents
from starmart.plans.fact import FACT_COLUMNS, FACT_TABLE, PARTITION_COLUMN, read_fact
from starmart.plans.warehouse import Warehouse
from starmart.sources.store import TableStore

DISRUPTED = ["Moderate", "Severe", "Cancelled"]


def incident_starts(wh: Warehouse, incident_log: DataFrame) -> DataFrame:
    """Incidents on a known line whose start parses, with the minute (since 1970) in which they start."""
    prepared = prepare_incidents(incident_log, wh.dim_line).where("line_key IS NOT NULL AND incident_start IS NOT NULL")
    starts = prepared.select("incident_id", F.floor(epoch_seconds("incident_start") / 60).alias("start_minute"))
    return wh.dim_incident.select("incident_id", "incident_key", "line_key", "severity_category").join(starts, "incident_id")


def affecting_incidents(incidents: DataFrame, hours: int = 3) -> DataFrame:
    """The incident that counts for a line's departures, for every minute within ``hours`` of a start.

    The worst severity counts, then the latest start, then the smallest incident_id.  One row per line and
    minute means that a trip finds its incident by an equal join, however many incidents overlap.
    """
    rank = F.when(F.col("severity_category") == "High", 0).when(F.col("severity_category") == "Medium", 1).otherwise(2)
    choice = F.struct(rank.alias("rank"), (-F.col("start_minute")).alias("start"), "incident_id", "incident_key")
    at_once = incidents.groupBy("line_key", "start_minute").agg(F.min(choice).alias("choice"))
    minutes = F.sequence("start_minute", F.col("start_minute") + 60 * hours - 1)
    spread = at_once.select("line_key", F.explode(minutes).alias("minute"), "choice")
    best = spread.groupBy("line_key", "minute").agg(F.min("choice").alias("choice"))
    return best.select("line_key", "minute", F.col("choice.incident_key").alias("_affecting"))


def link_incidents(store: TableStore, incidents: DataFrame, hours: int = 3) -> list[int]:
    """Set the stored fact's incident_key to the incident that affected each trip; returns the months rewritten.

    ``incidents`` is the result of ``incident_starts``.  Links that no longer hold are replaced or cleared.
    Only months with a changed link are written, so a second run changes nothing; only their numbers come
    to the driver.
    """
    store.recover(FACT_TABLE, PARTITION_COLUMN)
    affecting = affecting_incidents(incidents, hours)

    def linked(fact: DataFrame) -> DataFrame:
        fact = fact.withColumn("minute", F.floor(epoch_seconds("scheduled_departure") / 60))
        return fact.join(affecting, ["line_key", "minute"], "left")

    fact = read_fact(store)
    if fact is None:
        return []
    changed = linked(fact).where(~F.col("incident_key").eqNullSafe(F.col("_affecting")))
    months = sorted(r[0] for r in changed.select(PARTITION_COLUMN).distinct().collect())
    if months:
        rows = linked(read_fact(store, months)).withColumn("incident_key", F.col("_affecting"))
        store.write_partitions(FACT_TABLE, rows.select(*FACT_COLUMNS, PARTITION_COLUMN), PARTITION_COLUMN, replace=True)
    return months


def trip_incidents(fact: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every trip of a linked fact with its incident, the severity and the full minutes since the start."""
    found = incidents.select("incident_key", "incident_id", "severity_category", "start_minute")
    minutes = F.floor(epoch_seconds("scheduled_departure") / 60) - F.col("start_minute")
    return fact.select("trip_id", "scheduled_departure", "incident_key").join(found, "incident_key", "left").select(
        "trip_id", "incident_id", "severity_category", minutes.cast("int").alias("minutes_after_start")
    )


def line_disruptions(wh: Warehouse, incidents: DataFrame, least: int = 3, hours: int = 3) -> DataFrame:
    """Longest runs of at least ``least`` successive badly delayed or cancelled trips of a line.

    A run is named by the number of its line's undisturbed trips before it.  That number is counted within
    each day and shifted by the days before, so no task has to sort a whole line.  ``is_logged`` tells
    whether an incident of ``incidents`` started on the line from ``hours`` before the run until its end.
    """
    trips = wh.fact().select(
        "line_key", F.to_date("scheduled_departure").alias("day"), "scheduled_departure", "trip_id", "is_cancelled", "delay_minutes",
        F.coalesce(F.col("delay_category").isin(DISRUPTED), F.lit(False)).alias("disrupted"),
    )
    calm = F.when(F.col("disrupted"), 0).otherwise(1)
    days = trips.groupBy("line_key", "day").agg(F.sum(calm).alias("calm"))
    earlier = Window.partitionBy("line_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("line_key", "day", F.coalesce(F.sum("calm").over(earlier), F.lit(0)).alias("calm_before"))
    today = Window.partitionBy("line_key", "day").orderBy("scheduled_departure", "trip_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = trips.withColumn("calm_today", F.sum(calm).over(today)).where("disrupted").join(days, ["line_key", "day"])
    runs = placed.groupBy("line_key", (F.col("calm_before") + F.col("calm_today")).alias("run")).agg(
        F.min(F.struct("scheduled_departure", "trip_id")).alias("first"),
        F.max("scheduled_departure").alias("last_departure"),
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if("is_cancelled").alias("cancelled_count"),
        F.max("delay_minutes").alias("max_delay"),
    ).where(F.col("trip_count") >= least)

    # Incidents are looked up by hour.  The span has several hours, so at most one end lies in each.
    begin, end = epoch_seconds("first.scheduled_departure") - 3600 * hours, epoch_seconds("last_departure")
    runs = runs.withColumns({"begin": begin, "end": end})
    runs = runs.withColumn("hour", F.explode(F.sequence(F.floor(F.col("begin") / 3600), F.floor(F.col("end") / 3600))))
    started = incidents.groupBy("line_key", F.floor(F.col("start_minute") / 60).alias("hour")).agg(
        (F.min("start_minute") * 60).alias("soonest"), (F.max("start_minute") * 60).alias("latest")
    )
    logged = F.coalesce((F.col("latest") >= F.col("begin")) & (F.col("soonest") <= F.col("end")), F.lit(False))
    own = ["line_key", "first", "last_departure", "trip_count", "cancelled_count", "max_delay"]
    found = runs.join(started, ["line_key", "hour"], "left").groupBy(*own).agg(F.bool_or(logged).alias("is_logged"))
    return lookup_key(found, wh.dim_line, [("line_key", "line_key")], "line_id", "line_id").select(
        "line_id",
        F.col("first.trip_id").alias("first_trip_id"),
        F.col("first.scheduled_departure").alias("first_departure"),
        *own[2:],
        "is_logged",
    )
