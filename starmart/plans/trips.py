"""Trip deliveries: validation, latest-delivery selection and derived columns.

A trip can be delivered several times (re-deliveries and corrections).  The latest delivery by
``received_at`` wins, ties going to the row greatest in the remaining columns; the trip is then
dropped if that delivery's departure or delay text is invalid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.bands import delay_category, performance_score, time_of_day
from starmart.functions.flags import text_flag
from starmart.functions.timeparts import (
    date_key,
    epoch_seconds,
    hour_bucket,
    month_key,
    parse_timestamp,
    valid_integer_text,
)
from starmart.operators.keys import id_range, spread
from starmart.operators.latest import latest_per_key

#: Column with a trip's range of ids.  All trips of a range are in one task after the latest deliveries were found.
ID_RANGE = "id_range"

PREPARED_COLUMNS = [
    "trip_id",
    "line_id",
    "start_station_id",
    "end_station_id",
    "scheduled_departure",
    "date_key",
    "departure_hour",
    "delay_minutes",
    "is_delayed",
    "is_cancelled",
    "is_peak_hour",
    "delay_category",
    "time_of_day",
    "performance_score",
]


def parsed_delay(text: Column | str) -> Column:
    """Delay minutes from validated text (surrounding spaces removed); NULL when invalid."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(valid_integer_text(c), F.trim(c).try_cast("int"))


def typed_trip_columns(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw delivery rows with departure, delay and flags parsed once; ``_valid`` marks rows whose
    departure and delay text are valid.  Columns in ``keep`` stay as they are."""
    return rows.select(
        F.col("trip_id"),
        F.col("line_id"),
        F.col("start_station_id"),
        F.col("end_station_id"),
        parse_timestamp(F.col("scheduled_departure_time")).alias("scheduled_departure"),
        parsed_delay("delay_minutes").alias("delay_minutes"),
        text_flag("is_delayed").alias("is_delayed"),
        text_flag("is_cancelled").alias("is_cancelled"),
        text_flag("is_peak_hour").alias("is_peak_hour"),
        valid_integer_text(F.col("delay_minutes")).alias("_delay_ok"),
        *keep,
    ).withColumn("_valid", F.col("scheduled_departure").isNotNull() & F.col("_delay_ok"))


def derived_trip_columns(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The prepared trip columns from typed rows (calendar key, hour, bands and score), and those in ``keep``."""
    dep = F.col("scheduled_departure")
    return typed.select(
        "trip_id",
        "line_id",
        "start_station_id",
        "end_station_id",
        "scheduled_departure",
        date_key(dep).alias("date_key"),
        hour_bucket(dep).alias("departure_hour"),
        "delay_minutes",
        "is_delayed",
        "is_cancelled",
        "is_peak_hour",
        delay_category("delay_minutes", "is_cancelled").alias("delay_category"),
        time_of_day(F.hour(dep)).alias("time_of_day"),
        performance_score("delay_minutes", "is_cancelled").alias("performance_score"),
        *keep,
    )


def derive_trip_columns(rows: DataFrame) -> DataFrame:
    """Typed, derived trip columns from raw delivery rows (no validation or deduplication)."""
    return derived_trip_columns(typed_trip_columns(rows))


def latest_deliveries(trip_feed: DataFrame, rows: int | None = None) -> DataFrame:
    """One raw row per trip_id: latest received_at, ties to the greatest remaining columns.

    Few trips are delivered more than once, so the rows go to their trip's task at once: reducing them before
    would sort the whole feed for nothing.  Trips travel by ranges of ids (``id_range`` in the result), as rows with
    near ids resemble each other and shrink well.  ``rows``, the feed's size if known, keeps the tasks of a large feed small.
    """
    ranges = spread(trip_feed.withColumn(ID_RANGE, id_range("trip_id")), ID_RANGE, rows)
    return latest_per_key(ranges, [ID_RANGE, "trip_id"], ["received_at"])


def prepare_trips(
    trip_feed: DataFrame, keep_received_at: bool = False, rows: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One typed, derived row per trip whose latest delivery is valid, with the columns in ``keep``.

    The latest delivery is chosen first; a trip whose latest delivery is invalid is dropped even
    when an earlier delivery was valid.
    """
    latest = latest_deliveries(trip_feed, rows)
    typed = typed_trip_columns(latest, keep).filter(F.col("_valid"))
    prepared = derived_trip_columns(typed, keep)
    if keep_received_at:
        return prepared.join(latest.select("trip_id", "received_at"), "trip_id")
    return prepared


def invalid_trip_rows(trip_feed: DataFrame) -> DataFrame:
    """Every delivery that breaks a rule, once per occurrence, with the first rule broken.

    Rules in order: bad_departure, bad_delay, missing_line, missing_station.  Codes that are
    unknown to the dimensions and flag text are not judged here.
    """
    dep_ok = parse_timestamp(F.col("scheduled_departure_time")).isNotNull()
    delay_ok = valid_integer_text(F.col("delay_minutes"))
    station_missing = F.col("start_station_id").isNull() | F.col("end_station_id").isNull()
    reason = (
        F.when(~dep_ok, F.lit("bad_departure"))
        .when(~delay_ok, F.lit("bad_delay"))
        .when(F.col("line_id").isNull(), F.lit("missing_line"))
        .when(station_missing, F.lit("missing_station"))
    )
    raw = (
        F.when(~dep_ok, F.col("scheduled_departure_time"))
        .when(~delay_ok, F.col("delay_minutes"))
        .when(F.col("line_id").isNull(), F.lit(None).cast("string"))
        .when(F.col("start_station_id").isNull(), F.col("start_station_id"))
        .otherwise(F.col("end_station_id"))
    )
    return (
        trip_feed.select("trip_id", "received_at", reason.alias("reason"), raw.alias("raw_value"))
        .filter(F.col("reason").isNotNull())
    )


def duplicate_trip_audit(trip_feed: DataFrame) -> DataFrame:
    """Trips delivered more than once: deliveries, distinct versions, first and last delivery.

    Two deliveries are the same version when all columns but received_at are equal (NULL equal to
    NULL); deliveries are grouped on their full content, then per trip.
    """
    content = [c for c in trip_feed.columns if c != "received_at"]
    per_version = trip_feed.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    return (
        per_version.groupBy("trip_id")
        .agg(
            F.sum("_n").cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.min("_first").alias("first_received"),
            F.max("_last").alias("last_received"),
        )
        .filter(F.col("deliveries") > 1)
    )


def late_trip_rows(trip_feed: DataFrame, max_hours: int = 24) -> DataFrame:
    """Deliveries received more than ``max_hours`` after a valid scheduled departure."""
    dep = parse_timestamp(F.col("scheduled_departure_time"))
    seconds = epoch_seconds(F.col("received_at")) - epoch_seconds(dep)
    return (
        trip_feed.select(
            "trip_id",
            dep.alias("scheduled_departure"),
            "received_at",
            F.floor(seconds / 3600).cast("bigint").alias("lateness_hours"),
            seconds.alias("_s"),
        )
        .filter(F.col("scheduled_departure").isNotNull() & (F.col("_s") > max_hours * 3600))
        .drop("_s")
    )


def departure_month(ts: Column | str) -> Column:
    """Partition value of the trip fact: yyyyMM of the departure."""
    return month_key(ts)
