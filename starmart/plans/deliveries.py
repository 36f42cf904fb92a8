"""What became of each delivered trip row, and what late corrections changed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import parse_timestamp, valid_integer_text
from starmart.plans import reports
from starmart.plans.fact import fact_rows, resolve_trips
from starmart.plans.trips import latest_deliveries, prepare_trips
from starmart.plans.warehouse import Warehouse
from starmart.sources.store import TableStore

OUTCOMES = ["loaded", "quarantined", "invalid"]

#: Reports compared before and after corrections, with their key columns.
COMPARED_REPORTS = {
    "line_punctuality": (reports.line_punctuality, ["line_id"]),
    "station_performance": (reports.station_performance, ["station_id", "role"]),
    "weather_impact": (reports.weather_impact, ["weather_condition", "temp_category"]),
    "incident_impact": (reports.incident_impact, ["incident_severity"]),
    "peak_comparison": (reports.peak_comparison, ["is_peak_hour"]),
    "monthly_trend": (reports.monthly_trend, ["year", "month"]),
    "status_share": (reports.status_share, ["status"]),
}


def reconcile_deliveries(trip_feed: DataFrame, fact: DataFrame) -> DataFrame:
    """Per day of receipt: all delivered rows, and how many of them had each outcome.

    One row of each trip counts, the latest delivery: it is invalid, loaded or quarantined.  All other rows of
    the day were superseded, so rows that equal each other need no number to tell them apart.
    """
    day = F.to_date("received_at").alias("received_date")
    valid = parse_timestamp("scheduled_departure_time").isNotNull() & valid_integer_text("delay_minutes")
    kept = latest_deliveries(trip_feed).select("trip_id", day, valid.alias("_valid"))
    loaded = fact.select("trip_id", F.lit(True).alias("_loaded"))
    outcome = F.when(~F.col("_valid"), "invalid").when(F.col("_loaded"), "loaded").otherwise("quarantined")
    judged = kept.join(loaded, "trip_id", "left").select("received_date", outcome.alias("_outcome"))
    counts = judged.groupBy("received_date").agg(*[F.count_if(F.col("_outcome") == o).alias(o) for o in OUTCOMES])
    delivered = trip_feed.groupBy(day).agg(F.count(F.lit(1)).alias("delivered"))
    out = delivered.join(counts, "received_date", "left").na.fill(0, OUTCOMES)
    return out.withColumn("superseded", F.col("delivered") - sum(F.col(o) for o in OUTCOMES))


@dataclass
class RebuiltWarehouse(Warehouse):
    """A warehouse whose fact is replaced by other trips, for reports on what might have been."""

    trips: DataFrame

    def fact(self, months: list[int] | None = None) -> DataFrame:
        return self.trips


def early_deliveries(trip_feed: DataFrame, hours: int) -> DataFrame:
    """Deliveries received at most ``hours`` after the first delivery of their trip."""
    first = trip_feed.groupBy("trip_id").agg(F.min("received_at").alias("_first"))
    in_time = F.col("received_at") <= F.col("_first") + F.make_dt_interval(hours=F.lit(hours))
    return trip_feed.join(first, "trip_id").where(in_time).select(*trip_feed.columns)


def _figures(name: str, report: DataFrame, keys: list[str], version: str) -> DataFrame:
    """A report in long form: one row per group and figure, the group's keys as text."""
    figures = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in keys]
    groups = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
    return report.select(
        F.lit(name).alias("report"), groups[0].alias("group_1"), groups[1].alias("group_2"), F.lit(version).alias("version"), F.inline(F.array(*figures))
    )


def correction_impact(wh: Warehouse, trip_feed: DataFrame, store: TableStore, load_ts: datetime, hours: int = 24) -> DataFrame:
    """Each report's figures from early deliveries alone and from all, with the change.

    The early fact is rebuilt in ``store`` from the deliveries received up to ``hours`` after each trip's first one,
    with the same dimensions.
    """
    prepared = prepare_trips(early_deliveries(trip_feed, hours))
    resolved = resolve_trips(prepared, wh.dim_line, wh.dim_station, wh.dim_date, wh.dim_weather)
    early = RebuiltWarehouse(wh.store, store.write("early_trips", fact_rows(resolved, load_ts)))
    both = None
    for name, (report, keys) in COMPARED_REPORTS.items():
        for version, source in (("early", early), ("final", wh)):
            rows = _figures(name, report(source), keys, version)
            both = rows if both is None else both.unionByName(rows)
    value = lambda version: F.max(F.when(F.col("version") == version, F.col("value"))).alias(f"{version}_value")
    out = both.groupBy("report", "group_1", "group_2", "figure").agg(value("early"), value("final"))
    return out.withColumn("change", F.round(F.col("final_value") - F.col("early_value"), 6))
