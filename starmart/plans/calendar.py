"""The date dimension, generated from a date range and a holiday table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.bands import season
from starmart.functions.timeparts import date_key

CALENDAR_COLUMNS = [
    "date_key",
    "full_date",
    "day_of_week",
    "day_number",
    "month_number",
    "month_name",
    "quarter",
    "year",
    "season",
    "is_weekend",
    "is_public_holiday",
    "holiday_name",
]


def build_calendar(spark: SparkSession, start: date, end: date, holidays: DataFrame) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar parts and holiday flags.

    ``holidays`` has ``full_date`` and ``holiday_name``; dates outside the range are ignored.  The
    holiday side is reduced to one row per date inside the range, so its size is bounded by the
    number of days and it is safe to broadcast.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date")
    )
    in_range = (
        holidays.filter(F.col("full_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy("full_date")
        .agg(F.min("holiday_name").alias("holiday_name"))
    )
    d = F.col("full_date")
    return (
        days.join(F.broadcast(in_range), "full_date", "left")
        .select(
            date_key(d).alias("date_key"),
            d.alias("full_date"),
            F.date_format(d, "EEEE").alias("day_of_week"),
            F.dayofmonth(d).cast("int").alias("day_number"),
            F.month(d).cast("int").alias("month_number"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
            F.year(d).cast("int").alias("year"),
            season(F.month(d)).alias("season"),
            (F.weekday(d) >= 5).alias("is_weekend"),
            F.col("holiday_name").isNotNull().alias("is_public_holiday"),
            F.col("holiday_name"),
        )
    )


def calendar_counts(calendar: DataFrame) -> DataFrame:
    """All days, weekend days and holidays of a calendar, counted in one pass."""
    return calendar.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("is_weekend")).alias("weekend_days"),
        F.count_if(F.col("is_public_holiday")).alias("holidays"),
    )


def holiday_days(calendar: DataFrame) -> DataFrame:
    """The public holidays of a calendar in date order."""
    return (
        calendar.filter(F.col("is_public_holiday"))
        .select("date_key", "full_date", "holiday_name", "day_of_week")
        .orderBy("full_date")
    )
