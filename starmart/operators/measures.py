"""Shared measures of the punctuality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def punctuality_measures() -> list[Column]:
    """The standard measures over all trips of a group.

    trip_count; delayed_count and delay_rate; cancelled_count and cancel_rate; avg_delay and
    max_delay of delay_minutes; avg_score, the mean performance score.  All are algebraic, so Spark
    combines them partially before the shuffle.
    """
    trips = F.count(F.lit(1))
    delayed = F.count_if(F.col("is_delayed"))
    cancelled = F.count_if(F.col("is_cancelled"))
    return [
        trips.alias("trip_count"),
        delayed.alias("delayed_count"),
        (delayed / trips).cast("double").alias("delay_rate"),
        cancelled.alias("cancelled_count"),
        (cancelled / trips).cast("double").alias("cancel_rate"),
        F.avg("delay_minutes").cast("double").alias("avg_delay"),
        F.max("delay_minutes").cast("int").alias("max_delay"),
        F.avg("performance_score").cast("double").alias("avg_score"),
    ]


MEASURE_COLUMNS = [
    "trip_count",
    "delayed_count",
    "delay_rate",
    "cancelled_count",
    "cancel_rate",
    "avg_delay",
    "max_delay",
    "avg_score",
]


def share_pct(count: Column, total: Column) -> Column:
    """``100 * count / total`` rounded half up to hundredths, as ``decimal(5,2)``.

    Integer arithmetic gives exact half-up rounding: 1 of 32 is 3.13 and 201 of 20,000 is 1.01.
    """
    n = count.cast("bigint")
    t = total.cast("bigint")
    a = n * 20000 + t
    b = t * 2
    # a - pmod(a, b) is an exact multiple of b and the quotient is at most 10,000, so rounding the
    # floating-point quotient recovers the integer exactly.
    hundredths = F.round((a - F.pmod(a, b)) / b).cast("bigint")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def with_shares(counts: DataFrame, count_col: str, out_col: str = "share_pct") -> DataFrame:
    """Add each row's share of the column total.  ``counts`` is already aggregated (a few rows)."""
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return counts.withColumn(out_col, share_pct(F.col(count_col), total))
