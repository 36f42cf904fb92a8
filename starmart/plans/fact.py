"""The accumulating trip fact: resolved against the dimensions, appended once per trip.

Loading takes prepared trips through five lookups (line, start station, end station, date and
weather hour).  Trips lacking a required key are quarantined with the reasons; trips already in
the fact are skipped, so a rerun adds nothing.  New trips get surrogate keys numbered upward from
the highest existing key and are appended to the fact folder, partitioned by departure month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.timeparts import month_key
from starmart.operators.conform import conform
from starmart.operators.keys import id_range, max_key, range_offsets
from starmart.operators.lookup import lookup_key
from starmart.plans.schemas import FACT_SCHEMA
from starmart.plans.trips import ID_RANGE, PREPARED_COLUMNS
from starmart.sources.store import TableStore

PARTITION_COLUMN = "departure_month"

FACT_COLUMNS = [
    "trip_key",
    "trip_id",
    "line_key",
    "start_station_key",
    "end_station_key",
    "date_key",
    "weather_key",
    "incident_key",
    "scheduled_departure",
    "delay_minutes",
    "is_delayed",
    "is_cancelled",
    "is_peak_hour",
    "delay_category",
    "time_of_day",
    "trip_duration_cat",
    "performance_score",
    "accm_txn_create_time",
    "accm_txn_complete_time",
    "txn_process_time_hours",
    "insert_date",
    "modified_date",
]

# Columns that may be NULL in a loaded fact row; every other column is required.
FACT_NULLABLE = {
    "weather_key",
    "incident_key",
    "trip_duration_cat",
    "accm_txn_create_time",
    "accm_txn_complete_time",
    "txn_process_time_hours",
}

# The lifecycle columns added to the fact for completion tracking.
LIFECYCLE_FIELDS = [
    T.StructField("accm_txn_create_time", T.TimestampNTZType()),
    T.StructField("accm_txn_complete_time", T.TimestampNTZType()),
    T.StructField("txn_process_time_hours", T.IntegerType()),
]


def resolve_trips(
    prepared: DataFrame,
    dim_line: DataFrame,
    dim_station: DataFrame,
    dim_date: DataFrame,
    dim_weather: DataFrame,
) -> DataFrame:
    """Prepared trips with line, station, date and weather keys looked up (NULL on a miss).

    Stations resolve against open versions only, so history never duplicates a trip.  The date
    lookup returns the calendar's own key, which is NULL when the date is outside the calendar.
    """
    open_stations = dim_station.filter(F.col("is_current"))
    t = lookup_key(prepared, dim_line, [("line_id", "line_id")], "line_key", "line_key")
    t = lookup_key(t, open_stations, [("start_station_id", "station_id")], "station_key", "start_station_key")
    t = lookup_key(t, open_stations, [("end_station_id", "station_id")], "station_key", "end_station_key")
    t = lookup_key(t, dim_date, [("date_key", "date_key")], "date_key", "_calendar_date_key")
    t = lookup_key(t, dim_weather, [("departure_hour", "ts")], "weather_key", "weather_key")
    return t


def quarantine_reason() -> F.Column:
    """Comma-separated list of the required keys a resolved trip lacks; NULL when complete."""
    parts = [
        F.when(F.col("line_key").isNull(), F.lit("missing_line")),
        F.when(F.col("start_station_key").isNull(), F.lit("missing_start_station")),
        F.when(F.col("end_station_key").isNull(), F.lit("missing_end_station")),
        F.when(F.col("_calendar_date_key").isNull(), F.lit("missing_date")),
    ]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


PLACE = "place_in_range"


def placed_trips(resolved: DataFrame) -> DataFrame:
    """Add each trip's range of ids and its number among the complete trips of that range, by trip_id.

    Trips that come from their latest deliveries lie together by range already, so nothing is shuffled for it.
    """
    if ID_RANGE not in resolved.columns:
        resolved = resolved.withColumn(ID_RANGE, id_range("trip_id"))
    so_far = Window.partitionBy(ID_RANGE).orderBy("trip_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return resolved.withColumn(PLACE, F.count_if(quarantine_reason().isNull()).over(so_far))


def fact_rows(resolved: DataFrame, load_ts: datetime, keep_incomplete: bool = False) -> DataFrame:
    """Fact columns for resolved trips that have every required key; trip_key only where the trips have it.

    With ``keep_incomplete=True`` trips lacking keys are kept too (the fact as it would be before
    quarantine, for constraint checks).
    """
    ts = F.lit(load_ts).cast("timestamp_ntz")
    rows = resolved if keep_incomplete else resolved.filter(quarantine_reason().isNull())
    return rows.select(
        *[c for c in rows.columns if c == "trip_key"],
        "trip_id",
        "line_key",
        "start_station_key",
        "end_station_key",
        F.col("_calendar_date_key").alias("date_key"),
        "weather_key",
        F.lit(None).cast("bigint").alias("incident_key"),
        "scheduled_departure",
        "delay_minutes",
        "is_delayed",
        "is_cancelled",
        "is_peak_hour",
        "delay_category",
        "time_of_day",
        F.lit(None).cast("string").alias("trip_duration_cat"),
        "performance_score",
        ts.alias("accm_txn_create_time"),
        F.lit(None).cast("timestamp_ntz").alias("accm_txn_complete_time"),
        F.lit(None).cast("int").alias("txn_process_time_hours"),
        ts.alias("insert_date"),
        ts.alias("modified_date"),
    )


def quarantine_rows(resolved: DataFrame, load_ts: datetime) -> DataFrame:
    """Resolved trips lacking a required key, as prepared and with the reasons, so that they can be tried again."""
    return resolved.select(
        *PREPARED_COLUMNS,
        quarantine_reason().alias("reason"),
        F.lit(load_ts).cast("timestamp_ntz").alias("quarantined_at"),
    ).filter(F.col("reason").isNotNull())


FACT_TABLE = "fact_trip"


def read_fact(store: TableStore, months: list[int] | None = None) -> DataFrame | None:
    """The stored fact (all months, or only ``months``), or None when nothing was loaded yet."""
    return store.read_partitions(FACT_TABLE, PARTITION_COLUMN, months, FACT_SCHEMA)


def ensure_lifecycle_columns(fact: DataFrame) -> DataFrame:
    """Add the three lifecycle columns as typed NULLs where a stored fact lacks them."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in LIFECYCLE_FIELDS if f.name not in fact.columns}
    return fact.withColumns(missing) if missing else fact


KEY_MARK = "_fact_key_mark"


def _highest_key(store: TableStore, existing: DataFrame | None) -> int:
    """Highest trip key: from the high-water mark written by each load, else from the fact."""
    mark = store.read(KEY_MARK)
    if mark is not None:
        value = mark.first()
        if value is not None:
            return int(value[0])
    return max_key(existing, "trip_key")


def append_new_trips(store: TableStore, resolved: DataFrame, load_ts: datetime) -> None:
    """Append resolved trips not yet in the fact to its months.

    Trip ids ascend with time, so the existing fact is read only for the incoming id range: the
    range filter reaches the Parquet scan and skips row groups outside it, and only that slice of
    trip ids is shuffled for the anti-join.  Keys are ranked by trip_id above the highest existing
    key (kept in a one-row high-water-mark table), independent of partitioning.  ``resolved`` has the trips'
    places (``placed_trips``) and is read several times, so it should be stored.
    """
    existing = read_fact(store)
    rows = resolved.filter(quarantine_reason().isNull())
    start = _highest_key(store, existing)
    if existing is not None:
        bounds = rows.agg(F.min("trip_id"), F.max("trip_id")).first()
        known = existing.select("trip_id").filter(F.col("trip_id").between(bounds[0], bounds[1]))
        if bounds[0] is not None and not known.isEmpty():
            # The new trips are read more than once (sizes, numbering): materialise them once instead of
            # repeating the anti-join.
            rows = store.write("_new_trips", placed_trips(rows.join(known, "trip_id", "left_anti")))
    # Reserve the keys before appending: if the append fails, a restart numbers above the
    # reservation, so keys are never reused (a failed run only leaves a gap).
    sizes = rows.groupBy(ID_RANGE).agg(F.max(PLACE).alias("_size"))
    # Stored, so that the join below knows how small they are and leaves the trips where they are.
    offsets = store.write("_key_offsets", range_offsets(sizes, ID_RANGE, "_size"))
    reserved = start + (offsets.agg(F.max(F.col("_offset") + F.col("_size"))).first()[0] or 0)
    store.write(KEY_MARK, rows.sparkSession.createDataFrame([(reserved,)], "trip_key bigint"))
    numbered = rows.join(offsets, ID_RANGE)
    keyed = fact_rows(numbered.withColumn("trip_key", F.lit(start) + F.col("_offset") + F.col(PLACE)), load_ts, keep_incomplete=True)
    out = keyed.select(*FACT_COLUMNS, month_key(F.col("scheduled_departure")).alias(PARTITION_COLUMN))
    store.write_partitions(FACT_TABLE, out, PARTITION_COLUMN)


def upgrade_fact(store: TableStore, load_ts: datetime) -> list[str]:
    """Bring months stored with other columns or types to the current ones; returns these months.

    Columns that a month lacks become NULL, missing create times ``load_ts``.  Other values and keys stay.  Only the
    months' file footers are read to find the old ones, so a second upgrade changes nothing.
    """
    store.recover(FACT_TABLE, PARTITION_COLUMN)
    current = T.StructType([f for f in FACT_SCHEMA.fields if f.name != PARTITION_COLUMN])
    wanted = {(f.name, f.dataType) for f in current.fields}
    months, upgraded = [], None
    for month, folder in store.partition_folders(FACT_TABLE).items():
        rows = store.spark.read.parquet(folder)
        if not month.isdigit() or {(f.name, f.dataType) for f in rows.schema.fields} == wanted:
            continue
        created = F.coalesce("accm_txn_create_time", F.lit(load_ts).cast("timestamp_ntz"))
        rows = conform(rows, current).withColumns({"accm_txn_create_time": created, PARTITION_COLUMN: F.lit(int(month))})
        upgraded = rows if upgraded is None else upgraded.unionByName(rows)
        months.append(month)
    if upgraded is not None:
        store.write_partitions(FACT_TABLE, upgraded, PARTITION_COLUMN, replace=True)
    return months
