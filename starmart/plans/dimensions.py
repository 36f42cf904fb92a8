"""Dimension loads of the rail warehouse: lines, stations, weather and incidents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.bands import line_category, severity_category, temperature_band
from starmart.functions.flags import text_flag
from starmart.functions.timeparts import epoch_seconds, parse_timestamp
from starmart.operators.keys import assign_keys, max_key
from starmart.operators.latest import latest_per_key
from starmart.operators.lookup import lookup_key
from starmart.operators.scd import scd_classify, scd_mixed_apply
from starmart.operators.type1 import type1_upsert

LINE_ATTRIBUTES = ["line_name", "is_ring_line", "delay_propensity", "line_category"]
STATION_TYPE2 = ["station_name", "location_category"]
STATION_TYPE1 = ["is_major_hub"]
STATION_COLUMNS = [
    "station_key",
    "station_id",
    "station_name",
    "is_major_hub",
    "location_category",
    "effective_start_date",
    "effective_end_date",
    "is_current",
    "insert_date",
    "modified_date",
]
WEATHER_COLUMNS = [
    "weather_key",
    "ts",
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "weather_condition",
    "temp_category",
    "data_source",
]
INCIDENT_COLUMNS = [
    "incident_key",
    "incident_id",
    "incident_type",
    "delay_impact_factor",
    "line_key",
    "incident_date",
    "incident_hour",
    "severity_category",
]


# -- batches -------------------------------------------------------------------------------------
def batch_ids(feed: DataFrame) -> list[int]:
    """The extraction runs of a feed in ascending order (a handful of values)."""
    return [b for b, _ in batch_load_times(feed)]


def batch_load_times(feed: DataFrame) -> list[tuple[int, datetime]]:
    """Each extraction run with its load time (greatest extraction time), in ascending order.

    One aggregation; the result has one row per extraction run, so it is small by construction.
    """
    rows = feed.groupBy("batch_id").agg(F.max("extracted_at").alias("t")).orderBy("batch_id").collect()
    return [(r[0], r[1]) for r in rows]


# -- lines ---------------------------------------------------------------------------------------
def reduce_line_batch(feed: DataFrame, batch_id: int) -> DataFrame:
    """One row per line_id of a batch: latest extracted_at, ties to the greatest values."""
    rows = feed.filter(F.col("batch_id") == batch_id).select(
        "line_id", "line_name", "is_ring_line", "delay_propensity", "extracted_at"
    )
    best = latest_per_key(rows, ["line_id"], ["extracted_at"], ["line_name", "is_ring_line", "delay_propensity"])
    ring = text_flag("is_ring_line")
    return best.select(
        "line_id",
        "line_name",
        ring.alias("is_ring_line"),
        F.col("delay_propensity").cast("double"),
        line_category(ring).alias("line_category"),
    )


def upsert_lines(current: DataFrame | None, batch: DataFrame, load_ts: datetime) -> DataFrame:
    """Type 1 upsert of one reduced line batch into the line dimension."""
    return type1_upsert(current, batch, "line_id", LINE_ATTRIBUTES, "line_key", load_ts)


def classify_line_batch(feed: DataFrame, batch_id: int = 2, against: int = 1) -> DataFrame:
    """Label each line of ``batch_id`` ``update`` if its line_id occurs in batch ``against``."""
    batch = reduce_line_batch(feed, batch_id).select("line_id")
    known = feed.filter(F.col("batch_id") == against).select("line_id").distinct().withColumn("_k", F.lit(1))
    return batch.join(known, "line_id", "left").select(
        "line_id", F.when(F.col("_k").isNotNull(), F.lit("update")).otherwise(F.lit("insert")).alias("action")
    )


# -- stations ------------------------------------------------------------------------------------
def reduce_station_batch(feed: DataFrame, batch_id: int) -> DataFrame:
    """One row per station_id of a batch, with the hub flag parsed."""
    rows = feed.filter(F.col("batch_id") == batch_id).select(
        "station_id", "name", "is_major_hub", "location_category", "extracted_at"
    )
    best = latest_per_key(rows, ["station_id"], ["extracted_at"], ["name", "is_major_hub", "location_category"])
    return best.select(
        "station_id",
        F.col("name").alias("station_name"),
        text_flag("is_major_hub").alias("is_major_hub"),
        "location_category",
    )


def upsert_stations(current: DataFrame | None, batch: DataFrame, load_ts: datetime) -> DataFrame:
    """Mixed Type 1 / Type 2 station upsert: name and location versioned, hub flag in place."""
    nxt = scd_mixed_apply(current, batch, "station_id", STATION_TYPE2, STATION_TYPE1, "station_key", load_ts)
    return nxt.select(*STATION_COLUMNS)


def classify_stations(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Route a reduced station batch against the open versions of ``current``."""
    open_versions = current.filter(F.col("is_current")) if current is not None else None
    return scd_classify(open_versions, batch, "station_id", STATION_TYPE2, STATION_TYPE1)


# -- weather -------------------------------------------------------------------------------------
def merge_weather(weather_file: DataFrame, api_rows: DataFrame) -> DataFrame:
    """One row per hour from the file and API sources, the file source winning.

    Among file rows of one hour the greatest (temperature, precipitation, wind, condition) wins,
    NULL lowest; among API rows the latest fetch, then the greatest payload id.  The winning row
    is taken whole.  ``weather_key`` is the hour's wall-clock epoch seconds: unique, stable across
    reruns and computed without a shuffle.
    """
    null_ts = F.lit(None).cast("timestamp_ntz")
    file_rows = weather_file.select(
        parse_timestamp(F.col("timestamp")).alias("ts"),
        F.lit(1).alias("_prio"),
        "temperature_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "weather_condition",
        null_ts.alias("_fetched"),
        F.lit(None).cast("bigint").alias("_payload"),
        F.lit("Kaggle").alias("data_source"),
    ).filter(F.col("ts").isNotNull())
    api = api_rows.select(
        "ts",
        F.lit(0).alias("_prio"),
        "temperature_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "weather_condition",
        F.col("fetched_at").alias("_fetched"),
        F.col("payload_id").alias("_payload"),
        F.lit("Open-Meteo").alias("data_source"),
    ).filter(F.col("ts").isNotNull())
    both = file_rows.unionByName(api)
    # File rows rank by their values; API rows by fetch time then payload id.  The priority field
    # decides between sources, so each source's own tie fields never compete with the other's.
    ranked = both.select(
        "ts",
        F.struct(
            F.col("_prio"),
            F.when(F.col("_prio") == 1, F.col("temperature_c")).alias("_t"),
            F.when(F.col("_prio") == 1, F.col("precipitation_mm")).alias("_p"),
            F.when(F.col("_prio") == 1, F.col("wind_speed_kmh")).alias("_w"),
            F.when(F.col("_prio") == 1, F.col("weather_condition")).alias("_c"),
            F.col("_fetched"),
            F.col("_payload"),
            F.col("temperature_c"),
            F.col("precipitation_mm"),
            F.col("wind_speed_kmh"),
            F.col("weather_condition"),
            F.col("data_source"),
        ).alias("_row"),
    )
    best = ranked.groupBy("ts").agg(F.max("_row").alias("_row"))
    return best.select(
        epoch_seconds(F.col("ts")).alias("weather_key"),
        "ts",
        F.col("_row.temperature_c").alias("temperature_c"),
        F.col("_row.precipitation_mm").alias("precipitation_mm"),
        F.col("_row.wind_speed_kmh").alias("wind_speed_kmh"),
        F.col("_row.weather_condition").alias("weather_condition"),
        temperature_band(F.col("_row.temperature_c")).alias("temp_category"),
        F.col("_row.data_source").alias("data_source"),
    )


def reduce_file_weather(weather_file: DataFrame) -> DataFrame:
    """File weather reduced to one row per hour (greatest values, NULL lowest)."""
    rows = weather_file.select(
        parse_timestamp(F.col("timestamp")).alias("ts"),
        "temperature_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "weather_condition",
    ).filter(F.col("ts").isNotNull())
    return latest_per_key(rows, ["ts"], ["temperature_c", "precipitation_mm", "wind_speed_kmh", "weather_condition"])


def reduce_api_weather(api_rows: DataFrame) -> DataFrame:
    """API weather reduced to one row per hour (latest fetch, then greatest payload id)."""
    rows = api_rows.select(
        "ts", "fetched_at", "payload_id", "temperature_c", "precipitation_mm", "wind_speed_kmh", "weather_condition"
    ).filter(F.col("ts").isNotNull())
    return latest_per_key(rows, ["ts"], ["fetched_at", "payload_id"])


# -- incidents -----------------------------------------------------------------------------------
def prepare_incidents(incident_log: DataFrame, dim_line: DataFrame) -> DataFrame:
    """One row per incident (latest report) with line key, date, hour and severity."""
    best = latest_per_key(
        incident_log.select(
            "incident_id", "reported_at", "timestamp", "incident_type", "delay_impact_factor", "line_id"
        ),
        ["incident_id"],
        ["reported_at"],
        ["timestamp", "incident_type", "delay_impact_factor", "line_id"],
    )
    started = parse_timestamp(F.col("timestamp"))
    typed = best.select(
        "incident_id",
        "incident_type",
        F.col("delay_impact_factor").cast("double"),
        "line_id",
        F.to_date(started).alias("incident_date"),
        F.hour(started).cast("int").alias("incident_hour"),
        severity_category(F.col("delay_impact_factor")).alias("severity_category"),
        started.alias("incident_start"),
    )
    return lookup_key(typed, dim_line, [("line_id", "line_id")], "line_key", "line_key")


def upsert_incidents(current: DataFrame | None, prepared: DataFrame, load_ts: datetime) -> DataFrame:
    """Type 1 upsert of prepared incidents into the incident dimension."""
    attrs = [c for c in INCIDENT_COLUMNS if c not in ("incident_key", "incident_id")]
    return type1_upsert(current, prepared, "incident_id", attrs, "incident_key", load_ts)


def weather_dimension(merged: DataFrame, load_ts: datetime) -> DataFrame:
    """The stored weather dimension: merged rows plus audit columns."""
    ts = F.lit(load_ts).cast("timestamp_ntz")
    return merged.select(*WEATHER_COLUMNS, ts.alias("insert_date"), ts.alias("modified_date"))


def calendar_dimension(calendar: DataFrame, load_ts: datetime) -> DataFrame:
    """The stored date dimension: calendar rows plus audit columns."""
    ts = F.lit(load_ts).cast("timestamp_ntz")
    return calendar.withColumns({"insert_date": ts, "modified_date": ts})


__all__ = [
    "assign_keys",
    "batch_ids",
    "batch_load_times",
    "classify_line_batch",
    "classify_stations",
    "max_key",
    "merge_weather",
    "prepare_incidents",
    "reduce_api_weather",
    "reduce_file_weather",
    "reduce_line_batch",
    "reduce_station_batch",
    "upsert_incidents",
    "upsert_lines",
    "upsert_stations",
    "weather_dimension",
]
