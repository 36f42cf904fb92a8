"""The whole warehouse load: staging, calendar, lines, stations, weather, incidents, trip fact.

Every step writes its table to the table store before the next step reads it, which cuts the
lineage and lets a stopped run restart.  Calendar, weather and incidents are rebuilt from their
full inputs (deterministically, with stable keys); line and station batches are applied once each,
the batches already applied being remembered per dimension; trips already in the fact are
skipped.  Running the load again on the same inputs therefore leaves every table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import dimensions as dims
from starmart.plans.calendar import build_calendar
from starmart.plans.checks import NoChecks, RowChecks
from starmart.plans.schemas import FACT_SCHEMA, QUARANTINE_SCHEMA, WAREHOUSE_SCHEMAS
from starmart.plans.fact import FACT_TABLE, PARTITION_COLUMN, append_new_trips, placed_trips, quarantine_rows, read_fact, resolve_trips
from starmart.plans.trips import ID_RANGE, PREPARED_COLUMNS, prepare_trips
from starmart.sources.payloads import flatten_payloads
from starmart.sources.raw import read_source
from starmart.sources.staging import STAGED_SOURCES, stage_sources
from starmart.sources.store import TableStore

DEFAULT_LOAD_TS = datetime(2024, 1, 15, 12, 30, 0)
DEFAULT_CALENDAR = (date(2024, 1, 1), date(2024, 12, 31))

QUARANTINE = "fact_trip_quarantine"

#: Extracts staged for the dimensions; the other staged ones hold trips.
DIMENSION_SOURCES = ("line_feed", "station_feed", "incident_log", "weather_file")

WAREHOUSE_TABLES = ["dim_date", "dim_line", "dim_station", "dim_weather", "dim_incident", "fact_trip"]


@dataclass
class Warehouse:
    """Read access to the current state of a stored warehouse."""

    store: TableStore

    def table(self, name: str) -> DataFrame:
        if name == FACT_TABLE:
            return self.fact()
        if name == QUARANTINE:
            stored = self.store.read(QUARANTINE)
            loaded = self.fact().select("trip_id").join(stored.select("trip_id"), "trip_id", "left_semi")
            return stored.join(loaded, "trip_id", "left_anti")
        df = self.store.read(name)
        if df is None:
            raise LookupError(f"warehouse table {name} has not been loaded")
        return df

    def fact(self, months: list[int] | None = None) -> DataFrame:
        """The stored fact, or only ``months`` of it; an empty table where no trip has been loaded."""
        df = read_fact(self.store, months)
        return self.store.spark.createDataFrame([], FACT_SCHEMA) if df is None else df

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def dim_line(self) -> DataFrame:
        return self.table("dim_line")

    @property
    def dim_station(self) -> DataFrame:
        return self.table("dim_station")

    @property
    def dim_weather(self) -> DataFrame:
        return self.table("dim_weather")

    @property
    def dim_incident(self) -> DataFrame:
        return self.table("dim_incident")

    @property
    def quarantine(self) -> DataFrame:
        """Trips kept out of the fact for lacking a required key.

        The fact alone decides: a trip that has reached it is no longer in quarantine, even if a job stopped
        before it could take the trip out of the stored table.
        """
        return self.table(QUARANTINE)


def apply_batches(store: TableStore, line_feed: DataFrame, station_feed: DataFrame) -> None:
    """Apply the batches of both feeds that the line and station dimensions have not taken yet."""
    _apply_batches(store, "dim_line", line_feed, dims.reduce_line_batch, dims.upsert_lines)
    _apply_batches(store, "dim_station", station_feed, dims.reduce_station_batch, dims.upsert_stations)


def retry_quarantined(store: TableStore, load_ts: datetime) -> None:
    """Try the quarantined trips again with the dimensions as they are now.

    Trips that find all keys join the fact, which takes them out of quarantine; the stored quarantine follows.
    """
    wh = Warehouse(store)
    waiting = wh.quarantine.select(*PREPARED_COLUMNS, "quarantined_at")
    resolved = store.write(
        "_trips_retried", placed_trips(resolve_trips(waiting, wh.dim_line, wh.dim_station, wh.dim_date, wh.dim_weather))
    )
    append_new_trips(store, resolved, load_ts)
    since = resolved.select("trip_id", "quarantined_at")
    store.write(QUARANTINE, quarantine_rows(resolved, load_ts).drop("quarantined_at").join(since, "trip_id"))


def _apply_batches(store: TableStore, dim: str, feed: DataFrame, reduce, upsert) -> None:
    """Apply a feed's batches in ascending order, each once, writing the state after each.

    Every version written records the batch it applied as a tag, so a rerun or restart skips the
    batches already applied; re-applying an older batch after a newer one could otherwise open
    spurious history.  A batch whose version committed but whose tag was not yet recorded is
    applied again onto its own result, which changes nothing.
    """
    done = store.tags(dim)
    for batch_id, load_ts in dims.batch_load_times(feed):
        if f"batch_{batch_id}" in done:
            continue
        store.write(dim, upsert(store.read(dim), reduce(feed, batch_id), load_ts), tags=[f"batch_{batch_id}"])
        done.add(f"batch_{batch_id}")


def load_dimensions(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    load_ts: datetime = DEFAULT_LOAD_TS,
    calendar_range: tuple[date, date] = DEFAULT_CALENDAR,
    read: Callable[[str], DataFrame] | None = None,
    checks: RowChecks | NoChecks = NoChecks(),
    tables: Sequence[str] = DIMENSION_SOURCES,
) -> None:
    """Create the warehouse tables, stage the extracts in ``tables`` and load all dimensions, but no trips."""
    read = read or (lambda name: read_source(spark, source_dir, name))
    create_tables(spark, store)
    stage_sources(spark, source_dir, store, tables, read)

    def staged(name: str) -> DataFrame:
        return store.read(f"stg_{name}")

    holidays = read("holiday_dates")
    calendar = build_calendar(spark, calendar_range[0], calendar_range[1], holidays)
    store.write("dim_date", dims.calendar_dimension(calendar, load_ts))

    apply_batches(store, checks.lines(staged("line_feed")), checks.stations(staged("station_feed")))

    api_rows = flatten_payloads(read("weather_payloads"))
    merged = dims.merge_weather(checks.file_weather(staged("weather_file")), checks.api_weather(api_rows))
    store.write("dim_weather", dims.weather_dimension(merged, load_ts))

    incidents = dims.prepare_incidents(checks.incidents(staged("incident_log"), store.read("dim_line")), store.read("dim_line"))
    store.write("dim_incident", dims.upsert_incidents(store.read("dim_incident"), incidents, load_ts))


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    load_ts: datetime = DEFAULT_LOAD_TS,
    calendar_range: tuple[date, date] = DEFAULT_CALENDAR,
    read: Callable[[str], DataFrame] | None = None,
    checks: RowChecks | NoChecks = NoChecks(),
) -> DataFrame:
    """Run the whole load from the raw extracts in ``source_dir`` into ``store``.

    ``read`` gives an extract by name, for extracts in another form than Parquet.  ``checks`` decides which incoming
    rows the dimensions take.  Returns one row per warehouse table with its row count after the load.
    """
    store.recover(FACT_TABLE, PARTITION_COLUMN)
    load_dimensions(spark, source_dir, store, load_ts, calendar_range, read, checks, STAGED_SOURCES)
    wh = Warehouse(store)
    feed = store.read("stg_trip_feed")
    prepared = prepare_trips(feed, rows=feed.count(), keep=[ID_RANGE])
    resolved = store.write(
        "_trips_resolved", placed_trips(resolve_trips(prepared, wh.dim_line, wh.dim_station, wh.dim_date, wh.dim_weather))
    )
    store.write(QUARANTINE, quarantine_rows(resolved, load_ts))
    append_new_trips(store, resolved, load_ts)
    return table_row_counts(wh)


def create_tables(spark: SparkSession, store: TableStore) -> None:
    """Create the dimensions, the fact and its quarantine, empty and with their declared schemas, where absent."""
    store.create_partitions(FACT_TABLE, FACT_SCHEMA, PARTITION_COLUMN)
    for name, schema in {**WAREHOUSE_SCHEMAS, QUARANTINE: QUARANTINE_SCHEMA}.items():
        if not store.has(name):
            store.write(name, spark.createDataFrame([], schema))


def register_views(spark: SparkSession, wh: Warehouse, prefix: str = "") -> list[str]:
    """Register every warehouse table as a temporary view, so it can be queried with SQL."""
    names = WAREHOUSE_TABLES + [QUARANTINE]
    for name in names:
        wh.table(name).createOrReplaceTempView(prefix + name)
    return [prefix + n for n in names]


def table_row_counts(wh: Warehouse) -> DataFrame:
    """One row per warehouse table with its current row count."""
    names = WAREHOUSE_TABLES + [QUARANTINE]
    frames = [
        wh.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
