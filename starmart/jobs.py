"""Runnable jobs: each takes a session and the folder holding the raw extracts.

A job reads the extracts, builds (or reuses) the warehouse it needs in the session's shared
folder, and returns its result as a DataFrame.  The warehouse for one set of inputs is built once
per shared folder: its location is derived from the library version and the input files' paths,
sizes and modification times, and a finished build is recorded with a marker table, so later jobs
on the same inputs read the stored star instead of loading it again.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.plans import completions as comp
from starmart.plans import deliveries, disruptions
from starmart.plans import dimensions as dims
from starmart.plans import reports
from starmart.plans import trips as trip_plans
from starmart.plans import views
from starmart.plans.calendar import calendar_counts, holiday_days
from starmart.plans.drivers import delay_drivers as fit_delay_drivers
from starmart.plans.fact import FACT_COLUMNS, FACT_NULLABLE, FACT_TABLE, PARTITION_COLUMN, fact_rows, read_fact
from starmart.plans.checks import RowChecks
from starmart.plans.schemas import MAX_LENGTHS
from starmart.plans.warehouse import (
    DEFAULT_CALENDAR,
    DEFAULT_LOAD_TS,
    Warehouse,
    apply_batches,
    load_dimensions,
    load_warehouse,
    retry_quarantined,
    table_row_counts,
)
from starmart.session import shared_dir
from starmart.sources.payloads import flatten_payloads, rejected_payloads
from starmart.sources.csv_extracts import control_totals, read_exact_csv
from starmart.sources.raw import SOURCE_SCHEMAS, read_source, read_with_defaults, source_path
from starmart.sources.staging import STAGED_SOURCES, stage_sources
from starmart.sources.store import TableStore

_build_lock = threading.RLock()


def _code_version() -> str:
    """Digest of the library's own source, so a changed library never reuses an older build."""
    digest = hashlib.sha256()
    root = Path(__file__).parent
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Digest of the library version and of the input files' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    digest.update(_code_version().encode())
    for name in sorted(SOURCE_SCHEMAS):
        path = jvm.org.apache.hadoop.fs.Path(source_path(source_dir, name))
        fs = path.getFileSystem(conf)
        qualified = fs.makeQualified(path)
        digest.update(qualified.toString().encode())
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            status = fs.getFileStatus(path)
            digest.update(f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}".encode())
    return digest.hexdigest()[:20]


def _finished_build(spark: SparkSession, base: str) -> str | None:
    """A finished build under ``base`` (the first in name order), or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    builds = sorted(st.getPath().toString() for st in fs.listStatus(path) if st.isDirectory())
    for build in builds:
        if TableStore(spark, build).has("_loaded"):
            return build
    return None


def warehouse(spark: SparkSession, source_dir: str, completed: bool = False) -> Warehouse:
    """The stored warehouse for ``source_dir``, loaded on first use.

    With ``completed=True`` it holds only the fact, with the completion feed applied (made from the
    loaded warehouse, whose fact stays available as it was loaded).  Each
    build goes to its own folder and is marked finished at the end, so concurrent jobs never write
    into each other's tables; any finished build of the same inputs is reused.
    """
    base = f"{shared_dir(spark)}/warehouse-{_fingerprint(spark, source_dir)}{'-completed' if completed else ''}"
    with _build_lock:
        found = _finished_build(spark, base)
        if found is None:
            store = TableStore(spark, f"{base}/build-{uuid.uuid4().hex}")
            if completed:
                feed = read_source(spark, source_dir, "completion_feed")
                comp.apply_completions(warehouse(spark, source_dir).store, feed, DEFAULT_LOAD_TS, into=store)
            else:
                load_warehouse(spark, source_dir, store, DEFAULT_LOAD_TS, DEFAULT_CALENDAR)
            store.write("_loaded", spark.createDataFrame([(1,)], "done int"))
            found = store.root
    return Warehouse(TableStore(spark, found))


def dimensions(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse for ``source_dir`` for jobs that read only its dimensions.

    It is the loaded warehouse where there is one, else one with the dimensions alone, as trips are by far the most to load.
    """
    base = f"{shared_dir(spark)}/warehouse-{_fingerprint(spark, source_dir)}"
    with _build_lock:
        found = _finished_build(spark, base) or _finished_build(spark, f"{base}-dimensions")
        if found is None:
            store = TableStore(spark, f"{base}-dimensions/build-{uuid.uuid4().hex}")
            load_dimensions(spark, source_dir, store, DEFAULT_LOAD_TS, DEFAULT_CALENDAR)
            store.write("_loaded", spark.createDataFrame([(1,)], "done int"))
            found = store.root
    return Warehouse(TableStore(spark, found))


def _place(spark: SparkSession, source_dir: str, name: str) -> TableStore:
    """The tables of one job over one source folder: each run finds, and replaces, those of the run before."""
    return TableStore(spark, f"{shared_dir(spark)}/{name}-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:20]}")


def _without_partition(df: DataFrame) -> DataFrame:
    return df.drop(PARTITION_COLUMN)


# -- sources and staging -------------------------------------------------------------------------
def stage_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the six raw extracts unchanged and report each staging table's row count."""
    return stage_sources(spark, source_dir, _place(spark, source_dir, "staging"))


def load_csv_extracts(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the extracts in ``csv_dir`` (``<name>.csv``) into staging and report control totals per column."""
    store = _place(spark, csv_dir, "csv-staging")
    staged = {n: store.write(f"stg_{n}", read_exact_csv(spark, f"{csv_dir}/{n}.csv", SOURCE_SCHEMAS[n])) for n in STAGED_SOURCES}
    return control_totals(staged)


def staging_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A few raw trip rows, unchanged."""
    return read_source(spark, source_dir, "trip_feed").limit(n)


def table_row_counts_of_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """One labelled row count per raw source table."""
    names = ["trip_feed", "line_feed", "station_feed", "incident_log", "weather_file", "weather_payloads",
             "completion_feed", "holiday_dates"]
    return quality.labelled_counts({n: read_source(spark, source_dir, n) for n in names})


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, exact distinct values and range of every column of the raw sources."""
    names = ["trip_feed", "line_feed", "station_feed", "incident_log", "weather_file", "completion_feed",
             "holiday_dates"]
    frames = [quality.column_profile(n, read_source(spark, source_dir, n)) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def time_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest parsed time of each time-stamped source."""
    from starmart.functions.timeparts import parse_timestamp

    def span(name: str, ts) -> DataFrame:
        return ts.agg(
            F.min("t").alias("earliest"), F.max("t").alias("latest"), F.count("t").alias("valid_rows")
        ).select(F.lit(name).alias("source"), "earliest", "latest", "valid_rows")

    def src(name: str) -> DataFrame:
        return read_source(spark, source_dir, name)

    parts = [
        span("trip_feed", src("trip_feed").select(parse_timestamp(F.col("scheduled_departure_time")).alias("t"))),
        span("weather_file", src("weather_file").select(parse_timestamp(F.col("timestamp")).alias("t"))),
        span("weather_payloads", flatten_payloads(src("weather_payloads")).select(F.col("ts").alias("t"))),
        span("incident_log", src("incident_log").select(parse_timestamp(F.col("timestamp")).alias("t"))),
        span("completion_feed", src("completion_feed").select(parse_timestamp(F.col("accm_txn_complete_time")).alias("t"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flatten_weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """One normalised row per hour of every accepted weather payload.

    The run also records the rejected payloads with their reasons and exports the normalised rows
    as a headed CSV extract, both in a new folder under the shared folder.
    """
    from starmart.sources.payloads import export_csv

    payloads = read_source(spark, source_dir, "weather_payloads")
    store = TableStore(spark, f"{shared_dir(spark)}/payloads-{uuid.uuid4().hex}")
    store.write("rejected_payloads", rejected_payloads(payloads))
    rows = store.write("weather_hours", flatten_payloads(payloads))
    export_csv(rows, store.folder("weather_hours_csv"))
    return rows


def rejected_weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payloads rejected whole, with the reason."""
    return rejected_payloads(read_source(spark, source_dir, "weather_payloads"))


# -- trips before loading ------------------------------------------------------------------------
def prepare_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed, derived row per trip from its latest valid delivery."""
    return trip_plans.prepare_trips(read_source(spark, source_dir, "trip_feed"))


def invalid_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip delivery that fails validation, with the first rule it breaks.

    The rows replace those of the last run in a delivery quarantine table and are returned as stored.
    """
    store = _place(spark, source_dir, "delivery-quarantine")
    return store.write("trip_delivery_quarantine", trip_plans.invalid_trip_rows(read_source(spark, source_dir, "trip_feed")))


def duplicate_trip_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips delivered more than once, with delivery and version counts."""
    return trip_plans.duplicate_trip_audit(read_source(spark, source_dir, "trip_feed"))


def late_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries received more than a day after their scheduled departure."""
    return trip_plans.late_trip_rows(read_source(spark, source_dir, "trip_feed"), 24)


def assign_trip_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partition-independent surrogate keys for all prepared trips, from 1 in trip_id order."""
    from starmart.operators.keys import assign_keys

    # The numbering reads the ids twice: store them instead of preparing the trips again.
    store = TableStore(spark, f"{shared_dir(spark)}/trip-keys-{uuid.uuid4().hex}")
    trips = store.write("trip_ids", prepare_trip_rows(spark, source_dir).select("trip_id"))
    return assign_keys(trips, "trip_id", "trip_key", 0, ordered=True)


# -- dimensions ----------------------------------------------------------------------------------
def build_calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2024 date dimension as stored by the warehouse load."""
    return dimensions(spark, source_dir).dim_date.drop("insert_date", "modified_date")


def calendar_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days, weekend days and holidays of the stored calendar, in one pass."""
    return calendar_counts(dimensions(spark, source_dir).dim_date)


def holiday_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The public holidays of the stored calendar."""
    return holiday_days(dimensions(spark, source_dir).dim_date)


def upsert_line_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line dimension after all line batches."""
    return dimensions(spark, source_dir).dim_line


def classify_line_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert or update for each line of batch 2 against batch 1."""
    return dims.classify_line_batch(read_source(spark, source_dir, "line_feed"), 2, 1)


def upsert_station_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The station dimension (all versions) after all station batches."""
    return dimensions(spark, source_dir).dim_station.drop("insert_date", "modified_date")


def classify_station_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route every station of every later batch against the open versions before that batch.

    The batches are replayed into a private store so each one is compared with the state after
    all earlier batches.
    """
    feed = read_source(spark, source_dir, "station_feed")
    store = TableStore(spark, f"{shared_dir(spark)}/station-replay-{uuid.uuid4().hex}")
    frames = []
    current = None
    for batch_id, load_ts in dims.batch_load_times(feed):
        batch = dims.reduce_station_batch(feed, batch_id)
        if current is not None:
            frames.append(
                dims.classify_stations(current, batch).select(
                    F.lit(batch_id).cast("int").alias("batch_id"), "station_id", "change_type"
                )
            )
            frames[-1] = store.write(f"classified_{batch_id}", frames[-1])
        current = store.write("dim_station", dims.upsert_stations(current, batch, load_ts))
    if not frames:
        return spark.createDataFrame([], "batch_id int, station_id string, change_type string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_weather_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One weather row per hour from both sources, the file source winning."""
    return dimensions(spark, source_dir).dim_weather.drop("insert_date", "modified_date")


def upsert_incident_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incident dimension with line keys, dates, hours and severity bands."""
    return dimensions(spark, source_dir).dim_incident.drop("insert_date", "modified_date")


def weather_source_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours where file and API temperatures differ by more than three degrees."""
    file_hours = dims.reduce_file_weather(read_source(spark, source_dir, "weather_file"))
    api_hours = dims.reduce_api_weather(flatten_payloads(read_source(spark, source_dir, "weather_payloads")))
    return reports.weather_source_disagreement(file_hours, api_hours, 3.0)


# -- fact ----------------------------------------------------------------------------------------
def load_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole load and report every table's size.  A run on the same inputs resumes one that stopped."""
    store = TableStore(spark, f"{shared_dir(spark)}/load-{_fingerprint(spark, source_dir)}")
    return load_warehouse(spark, source_dir, store, DEFAULT_LOAD_TS, DEFAULT_CALENDAR)


def load_checked_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole load, keeping rows that break a declared rule in quarantine; report rows and rejections.

    Extracts may omit columns that have a default.
    """
    store = TableStore(spark, f"{shared_dir(spark)}/checked-load-{_fingerprint(spark, source_dir)}")
    checks = RowChecks(store)
    read = lambda name: read_with_defaults(spark, source_dir, name)
    load_warehouse(spark, source_dir, store, DEFAULT_LOAD_TS, DEFAULT_CALENDAR, read, checks)
    wh = Warehouse(store)
    sources = {
        "dim_date": [],
        "dim_line": [checks.rejected("line_feed")],
        "dim_station": [checks.rejected("station_feed")],
        "dim_weather": [checks.rejected("weather_file"), checks.rejected("weather_payloads")],
        "dim_incident": [checks.rejected("incident_log")],
        "fact_trip": [wh.quarantine],
    }
    rows = None
    for name, rejected in sources.items():
        kinds = [wh.table(name).select(F.lit(0).alias("_rejected"))] + [r.select(F.lit(1).alias("_rejected")) for r in rejected]
        for kind in kinds:
            part = kind.select(F.lit(name).alias("table_name"), "_rejected")
            rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("table_name").agg(
        F.count_if(F.col("_rejected") == 0).alias("row_count"), F.count_if(F.col("_rejected") == 1).alias("rejected_rows")
    )
    names = spark.createDataFrame([(name,) for name in sources], "table_name string")
    return names.join(counts, "table_name", "left").na.fill(0)


def reload_quarantined_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load with the first line and station batches, then the later ones, and tell which quarantined trips they let in."""
    store = TableStore(spark, f"{shared_dir(spark)}/reload-{uuid.uuid4().hex}")
    feeds = {name: read_source(spark, source_dir, name) for name in ("line_feed", "station_feed")}
    first = {name: feed.join(feed.agg(F.min("batch_id").alias("batch_id")), "batch_id", "left_semi") for name, feed in feeds.items()}
    read = lambda name: first[name].select(*feeds[name].columns) if name in first else read_source(spark, source_dir, name)
    load_warehouse(spark, source_dir, store, DEFAULT_LOAD_TS, DEFAULT_CALENDAR, read)
    waiting = store.write("first_quarantine", Warehouse(store).quarantine)
    apply_batches(store, feeds["line_feed"], feeds["station_feed"])
    retry_quarantined(store, DEFAULT_LOAD_TS)
    loaded = Warehouse(store).fact().select("trip_id", F.lit(True).alias("loaded"))
    reasons = ["missing_line", "missing_start_station", "missing_end_station", "missing_date"]
    return waiting.join(loaded, "trip_id", "left").select(
        "trip_id", *[F.array_contains(F.split("reason", ","), r).alias(r) for r in reasons], F.coalesce("loaded", F.lit(False)).alias("loaded")
    )


def load_trip_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded trip fact."""
    return _without_partition(warehouse(spark, source_dir).fact())


def fact_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips kept out of the fact for lacking a required key, with the reasons."""
    return warehouse(spark, source_dir).quarantine


def apply_trip_completions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's lifecycle columns after the completion feed was applied."""
    fact = warehouse(spark, source_dir, completed=True).fact()
    return fact.select("trip_id", "accm_txn_create_time", "accm_txn_complete_time", "txn_process_time_hours", "modified_date")


def verify_trip_completions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed process hours on every completed fact row: CORRECT or MISMATCH."""
    return comp.verify_completions(warehouse(spark, source_dir, completed=True).fact())


def completion_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed and pending trips of the fact after the completion feed."""
    return comp.completion_progress(warehouse(spark, source_dir, completed=True).fact())


def process_hours_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per process-hours value after the completion feed."""
    return comp.process_hours_distribution(warehouse(spark, source_dir, completed=True).fact())


def unmatched_completions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completion notices whose trip is not in the fact."""
    return comp.unmatched_completions(
        read_source(spark, source_dir, "completion_feed"), warehouse(spark, source_dir).fact()
    )


def completion_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completion notices whose time does not parse."""
    return comp.completion_quarantine(read_source(spark, source_dir, "completion_feed"))


# -- audits --------------------------------------------------------------------------------------
def null_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and the NULLs of each of the six dimension keys."""
    keys = ["line_key", "start_station_key", "end_station_key", "date_key", "weather_key", "incident_key"]
    return quality.null_counts(warehouse(spark, source_dir).fact(), keys)


def orphan_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared trips whose line, stations or date find no dimension row, before quarantine."""
    resolved = warehouse(spark, source_dir).store.read("_trips_resolved")
    return resolved.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("line_key").isNull()).alias("missing_line"),
        F.count_if(F.col("start_station_key").isNull()).alias("missing_start_station"),
        F.count_if(F.col("end_station_key").isNull()).alias("missing_end_station"),
        F.count_if(F.col("_calendar_date_key").isNull()).alias("missing_date"),
    )


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared rules checked on the dimensions and on the fact before quarantine."""
    from starmart.operators.keys import assign_keys

    wh = warehouse(spark, source_dir)
    resolved = wh.store.read("_trips_resolved")
    fact = fact_rows(resolved, DEFAULT_LOAD_TS, keep_incomplete=True)
    # Trips are numbered by their ids alone: only the rules on the key need it, and whole trips would be shuffled for it.
    keys = assign_keys(fact.select("trip_id"), "trip_id", "trip_key", 0, ordered=True).select("trip_key")
    tables = {
        "dim_date": wh.dim_date,
        "dim_line": wh.dim_line,
        "dim_station": wh.dim_station,
        "dim_weather": wh.dim_weather,
        "dim_incident": wh.dim_incident,
        "fact_trip": fact,
    }
    nullable = {
        "dim_date": ["holiday_name"],
        "dim_station": ["effective_end_date"],
        "fact_trip": sorted(FACT_NULLABLE),
    }
    unique = {
        "dim_date": ["date_key"],
        "dim_line": ["line_key"],
        "dim_station": ["station_key"],
        "dim_weather": ["weather_key"],
        "dim_incident": ["incident_key"],
    }
    of_keys = quality.constraint_violations({"fact_trip": keys}, {}, {"fact_trip": ["trip_key"]}, MAX_LENGTHS)
    return quality.constraint_violations(tables, nullable, unique, MAX_LENGTHS).unionByName(of_keys)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose non-NULL keys match no dimension row, per enforced relation."""
    wh = warehouse(spark, source_dir)
    return quality.foreign_key_violations(
        wh.fact(),
        [
            ("line_key", "line_key", wh.dim_line, "line_key"),
            ("start_station_key", "start_station_key", wh.dim_station, "station_key"),
            ("end_station_key", "end_station_key", wh.dim_station, "station_key"),
            ("date_key", "date_key", wh.dim_date, "date_key"),
            ("weather_key", "weather_key", wh.dim_weather, "weather_key"),
        ],
    )


def table_column_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of each stored warehouse table (the fact's partition folder is not a column)."""
    wh = warehouse(spark, source_dir)
    rows = [
        ("dim_date", len(wh.dim_date.columns)),
        ("dim_line", len(wh.dim_line.columns)),
        ("dim_station", len(wh.dim_station.columns)),
        ("dim_weather", len(wh.dim_weather.columns)),
        ("dim_incident", len(wh.dim_incident.columns)),
        ("fact_trip", len(_without_partition(wh.fact()).columns)),
    ]
    return spark.createDataFrame(rows, "table_name string, column_count int")


def column_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, declared nullability and observed NULLs of each fact column after completions."""
    fact = _without_partition(warehouse(spark, source_dir, completed=True).fact())
    types = {f.name: f.dataType.simpleString() for f in fact.schema.fields}
    counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_COLUMNS])
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(types[c]).alias("data_type"),
                        F.lit(c in FACT_NULLABLE).alias("declared_nullable"),
                        F.col(c).cast("bigint").alias("null_count"),
                    )
                    for c in FACT_COLUMNS
                ]
            )
        )
    )
    return stacked


def warehouse_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the stored warehouse tables."""
    return table_row_counts(warehouse(spark, source_dir))


# -- reports -------------------------------------------------------------------------------------
def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(warehouse(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _dimension_report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(dimensions(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


delay_share = _report(reports.delay_share)
status_share = _report(reports.status_share)
trips_by_delay_category = _report(reports.trips_by_delay_category)
trips_by_time_of_day = _report(reports.trips_by_time_of_day)
score_summary = _report(reports.score_summary)
headline_metrics = _report(reports.headline_metrics)
first_trips_by_key = _report(reports.first_trips_by_key)
line_punctuality = _report(reports.line_punctuality)
weather_impact = _report(reports.weather_impact)
station_performance = _report(reports.station_performance)
incident_impact = _report(reports.incident_impact)
peak_comparison = _report(reports.peak_comparison)
monthly_trend = _report(reports.monthly_trend)
route_punctuality = _report(reports.route_punctuality)
holiday_punctuality = _report(reports.holiday_punctuality)
weekday_hour_profile = _report(reports.weekday_hour_profile)
date_rollup = _report(reports.date_rollup)
network_rollup = _report(reports.network_rollup)
punctuality_cube = _report(reports.punctuality_cube)
delay_pivot = _report(reports.delay_pivot)
rolling_line_delay = _report(reports.rolling_line_delay)
worst_trips_per_line = _report(reports.worst_trips_per_line)
line_day_anomalies = _report(reports.line_day_anomalies)
delay_quantiles_by_line = _report(reports.delay_quantiles_by_line)
approx_distinct_routes_by_line = _report(reports.approx_distinct_routes_by_line)
daily_weather_summary = _dimension_report(reports.daily_weather_summary)
weather_by_source = _dimension_report(reports.weather_by_source)
weather_by_band = _dimension_report(reports.weather_by_band)
weather_coverage_gaps = _report(reports.weather_coverage_gaps)
station_version_history = _dimension_report(reports.station_version_history)
trip_scope_share = _report(reports.trip_scope_share)
incidents_with_line = _dimension_report(reports.incidents_with_line)
incidents_by_line = _dimension_report(reports.incidents_by_line)
incidents_by_severity = _dimension_report(reports.incidents_by_severity)
incidents_by_type = _dimension_report(reports.incidents_by_type)
incidents_by_time = _dimension_report(reports.incidents_by_time)
punctuality_by_station_version = _report(reports.punctuality_by_station_version)
incident_recovery_time = _report(reports.incident_recovery_time)
line_propensity_check = _report(reports.line_propensity_check)
station_hub_effect = _report(reports.station_hub_effect)


def reconcile_trip_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of receipt: delivered trip rows that were loaded, quarantined, invalid or superseded."""
    return deliveries.reconcile_deliveries(read_source(spark, source_dir, "trip_feed"), warehouse(spark, source_dir).fact())


def late_correction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Figures of seven reports without and with the deliveries received over 24 hours after a trip's first one."""
    store = TableStore(spark, f"{shared_dir(spark)}/corrections-{uuid.uuid4().hex}")
    feed = read_source(spark, source_dir, "trip_feed")
    return deliveries.correction_impact(warehouse(spark, source_dir), feed, store, DEFAULT_LOAD_TS)


def publish_trip_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema as SQL views and return the rows of the wide one."""
    views.publish_views(warehouse(spark, source_dir))
    return spark.sql(f"SELECT * FROM {views.TRIP_VIEW}")


STATION_AS_OF_MOMENT = datetime(2024, 6, 1, 0, 0, 0)


def station_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station as it stood at 2024-06-01 00:00."""
    return reports.station_as_of(dimensions(spark, source_dir), STATION_AS_OF_MOMENT)


def incident_window_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips of each incident's line departing within three hours after it began."""
    wh = warehouse(spark, source_dir)
    incidents = dims.prepare_incidents(read_source(spark, source_dir, "incident_log"), wh.dim_line)
    return reports.incident_window_trips(wh, incidents, 3)


def link_trip_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store in the fact which incident was affecting each trip's line at departure, and return the links.

    The links go to a copy of the loaded fact, which later runs on the same inputs keep up to date.
    """
    wh = warehouse(spark, source_dir)
    store = TableStore(spark, f"{shared_dir(spark)}/linked-{_fingerprint(spark, source_dir)}")
    if not store.has("_copied"):
        fact = wh.fact()
        store.create_partitions(FACT_TABLE, fact.schema, PARTITION_COLUMN)
        store.write_partitions(FACT_TABLE, fact, PARTITION_COLUMN, replace=True)
        store.write("_copied", spark.createDataFrame([(1,)], "done int"))
    incidents = disruptions.incident_starts(wh, read_source(spark, source_dir, "incident_log"))
    disruptions.link_incidents(store, incidents)
    return disruptions.trip_incidents(read_fact(store), incidents)


def line_disruptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of at least three badly delayed or cancelled trips of a line, and whether the incident log has them."""
    wh = warehouse(spark, source_dir)
    return disruptions.line_disruptions(wh, disruptions.incident_starts(wh, read_source(spark, source_dir, "incident_log")))


def delay_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes of delay that line, time of day, weather and incidents each add when the others are equal."""
    return fit_delay_drivers(warehouse(spark, source_dir))


def station_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations grouped into connected parts of the network by the trips run between them."""
    from starmart.operators.graph import connected_components

    shared_dir(spark)
    trips = reports.star_trips(warehouse(spark, source_dir), with_stations=True)
    comps = connected_components(trips.select("start_station_id", "end_station_id"), "start_station_id", "end_station_id")
    return comps.select(F.col("node").alias("station_id"), F.col("component").alias("component_id"), "component_size")


RISK_CUTOFF = datetime(2024, 10, 1)


def delay_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay probability of trips from October on, from a model fitted on the earlier trips."""
    from starmart.plans.model import delay_risk_scores

    return delay_risk_scores(warehouse(spark, source_dir), RISK_CUTOFF)
