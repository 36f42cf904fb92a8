"""Declared schemas of the raw extracts and their readers.

Extracts keep values exactly as delivered: flags, numbers and file times stay text, keys repeat.
Reading with a declared schema (never inference) keeps every run's types identical and lets the
Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.operators.conform import conform

_S = T.StringType()
_TS = T.TimestampNTZType()

TRIP_FEED = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("line_id", _S),
        T.StructField("start_station_id", _S),
        T.StructField("end_station_id", _S),
        T.StructField("scheduled_departure_time", _S),
        T.StructField("is_peak_hour", _S),
        T.StructField("is_delayed", _S),
        T.StructField("delay_minutes", _S),
        T.StructField("is_cancelled", _S),
        T.StructField("received_at", _TS),
    ]
)

COMPLETION_FEED = T.StructType(
    [T.StructField("txn_id", T.LongType()), T.StructField("accm_txn_complete_time", _S)]
)

INCIDENT_LOG = T.StructType(
    [
        T.StructField("incident_id", _S),
        T.StructField("timestamp", _S),
        T.StructField("incident_type", _S),
        T.StructField("delay_impact_factor", T.DoubleType()),
        T.StructField("line_id", _S),
        T.StructField("reported_at", _TS),
    ]
)

LINE_FEED = T.StructType(
    [
        T.StructField("line_id", _S),
        T.StructField("line_name", _S),
        T.StructField("is_ring_line", _S),
        T.StructField("delay_propensity", T.DoubleType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("extracted_at", _TS),
    ]
)

STATION_FEED = T.StructType(
    [
        T.StructField("station_id", _S),
        T.StructField("name", _S),
        T.StructField("is_major_hub", _S),
        T.StructField("location_category", _S),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("extracted_at", _TS),
    ]
)

WEATHER_FILE = T.StructType(
    [
        T.StructField("timestamp", _S),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("weather_condition", _S),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField("time", T.ArrayType(_S)),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
        T.StructField("wind_speed_10m", T.ArrayType(T.DoubleType())),
        T.StructField("weather_code", T.ArrayType(T.IntegerType())),
    ]
)

WEATHER_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", _TS),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", _S),
        T.StructField("hourly", HOURLY),
    ]
)

HOLIDAY_DATES = T.StructType(
    [T.StructField("full_date", T.DateType()), T.StructField("holiday_name", _S)]
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "trip_feed": TRIP_FEED,
    "completion_feed": COMPLETION_FEED,
    "incident_log": INCIDENT_LOG,
    "line_feed": LINE_FEED,
    "station_feed": STATION_FEED,
    "weather_file": WEATHER_FILE,
    "weather_payloads": WEATHER_PAYLOADS,
    "holiday_dates": HOLIDAY_DATES,
}


#: Values of columns that an extract omits; other omitted columns are NULL.
SOURCE_DEFAULTS = {
    "trip_feed": {"delay_minutes": "0", "is_delayed": "False", "is_cancelled": "False", "is_peak_hour": "False"},
    "line_feed": {"is_ring_line": "False"},
    "station_feed": {"is_major_hub": "False"},
}


def source_path(source_dir: str, name: str) -> str:
    """Location of one extract inside a source folder (one Parquet dataset per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract from ``source_dir`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


def read_with_defaults(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract that may omit columns, which take their declared defaults."""
    return conform(spark.read.parquet(source_path(source_dir, name)), SOURCE_SCHEMAS[name], SOURCE_DEFAULTS.get(name))


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Read a headed, comma-separated UTF-8 extract with a declared schema.

    With ``strict=True`` a malformed record fails the read (a typed bulk load); otherwise values are
    read as the schema says and malformed fields become NULL.  A byte-order mark and CRLF line ends
    need no option.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("enforceSchema", False)
        .csv(path)
    )


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a headed CSV extract (one new folder of part files; an existing folder is an error)."""
    df.write.mode("errorifexists").option("header", True).csv(path)
