"""Saved hourly weather payloads: parallel lists flattened into hourly rows.

Each payload holds one fetch of one day as an ``hourly`` struct of five parallel lists.  Spark's
``arrays_zip`` pads short lists with NULL, so list lengths are compared first: a payload with a
NULL ``hourly`` or lists of unequal length is rejected whole, with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.bands import weather_condition
from starmart.functions.timeparts import parse_iso_minute

_LISTS = ["time", "temperature_2m", "precipitation", "wind_speed_10m", "weather_code"]


def _rejection_reason() -> Column:
    sizes = [F.coalesce(F.size(F.col(f"hourly.{name}")), F.lit(-1)) for name in _LISTS]
    same = sizes[0] >= 0
    for s in sizes[1:]:
        same = same & (s == sizes[0])
    return F.when(F.col("hourly").isNull(), F.lit("hourly_missing")).when(
        ~same, F.lit("list_length_mismatch")
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """One row per rejected payload: payload_id, fetched_at and the reason."""
    return (
        payloads.select("payload_id", "fetched_at", _rejection_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """One normalised row per list position of every accepted payload.

    Columns: payload_id, ts (zone-less), ts_text (``yyyy-MM-dd HH:mm:ss``), fetched_at,
    temperature_c, precipitation_mm, wind_speed_kmh (NULL elements stay NULL), weather_code and the
    decoded weather_condition.  Hours fetched twice appear twice.  No shuffle: every payload is
    flattened inside the task that reads it.
    """
    accepted = payloads.filter(_rejection_reason().isNull())
    zipped = accepted.select(
        "payload_id",
        "fetched_at",
        F.inline(F.arrays_zip(*[F.col(f"hourly.{name}") for name in _LISTS])),
    ).toDF("payload_id", "fetched_at", "time_text", "temperature_c", "precipitation_mm", "wind_speed_kmh", "weather_code")
    ts = parse_iso_minute(F.col("time_text"))
    return zipped.select(
        F.col("payload_id").cast("bigint"),
        ts.alias("ts"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("ts_text"),
        "fetched_at",
        F.col("temperature_c").cast("double"),
        F.col("precipitation_mm").cast("double"),
        F.col("wind_speed_kmh").cast("double"),
        F.col("weather_code").cast("int"),
        weather_condition(F.col("weather_code")).alias("weather_condition"),
    )


def export_csv(rows: DataFrame, path: str) -> None:
    """Write normalised hourly rows as a headed CSV extract into a new folder."""
    rows.write.mode("errorifexists").option("header", True).csv(path)


def read_payloads_json(spark, path: str) -> DataFrame:
    """Read saved forecast-archive responses (one JSON object per line) with the declared schema."""
    from starmart.sources.raw import WEATHER_PAYLOADS

    return spark.read.schema(WEATHER_PAYLOADS).json(path)
