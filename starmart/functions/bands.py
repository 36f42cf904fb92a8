"""Banding rules of the punctuality warehouse.

In every chain the first matching rule wins and NULL inputs fall through to the last branch,
so a NULL delay is ``Severe``, a NULL temperature ``Hot`` and a NULL impact ``High``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delay_category(delay: Column | str, cancelled: Column | str) -> Column:
    """Cancelled first; then 0 None, at most 5 Minor (negatives too), at most 15 Moderate, else Severe."""
    d = _c(delay)
    return (
        F.when(_c(cancelled), F.lit("Cancelled"))
        .when(d == 0, F.lit("None"))
        .when(d <= 5, F.lit("Minor"))
        .when(d <= 15, F.lit("Moderate"))
        .otherwise(F.lit("Severe"))
    )


def performance_score(delay: Column | str, cancelled: Column | str) -> Column:
    """Score of the delay categories: Cancelled 0, None 100, Minor 75, Moderate 50, Severe 25."""
    d = _c(delay)
    return (
        F.when(_c(cancelled), F.lit(0))
        .when(d == 0, F.lit(100))
        .when(d <= 5, F.lit(75))
        .when(d <= 15, F.lit(50))
        .otherwise(F.lit(25))
    ).cast("int")


def time_of_day(hour: Column | str) -> Column:
    """Hours 6-11 Morning, 12-17 Afternoon, 18-21 Evening, anything else (NULL too) Night."""
    h = _c(hour)
    return (
        F.when(h.between(6, 11), F.lit("Morning"))
        .when(h.between(12, 17), F.lit("Afternoon"))
        .when(h.between(18, 21), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def temperature_band(temp: Column | str) -> Column:
    """Below 5 Cold, below 15 Mild, below 25 Warm, else (NULL too) Hot."""
    t = _c(temp)
    return (
        F.when(t < 5, F.lit("Cold"))
        .when(t < 15, F.lit("Mild"))
        .when(t < 25, F.lit("Warm"))
        .otherwise(F.lit("Hot"))
    )


def severity_category(impact: Column | str) -> Column:
    """Impact factor at most 2 Low, at most 5 Medium, else (NULL too) High."""
    i = _c(impact)
    return F.when(i <= 2, F.lit("Low")).when(i <= 5, F.lit("Medium")).otherwise(F.lit("High"))


def line_category(is_ring: Column | str) -> Column:
    """``Ring`` for ring lines, ``Suburban`` otherwise."""
    return F.when(_c(is_ring), F.lit("Ring")).otherwise(F.lit("Suburban"))


def season(month: Column | str) -> Column:
    """Months 3-5 Spring, 6-8 Summer, 9-11 Autumn, else Winter."""
    m = _c(month)
    return (
        F.when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Autumn"))
        .otherwise(F.lit("Winter"))
    )


# Weather-code groups of the forecast archive, as decoded by the weather source:
# 0 clear; 1-2 partly cloudy; 3 cloudy; drizzle, rain and showers rainy; snow codes snowy;
# thunderstorm codes stormy.  Codes outside these lists (fog 45, freezing rain 66, ...) are Cloudy.
CLEAR_CODES = (0,)
PARTLY_CLOUDY_CODES = (1, 2)
CLOUDY_CODES = (3,)
RAINY_CODES = (51, 53, 55, 61, 63, 65, 80, 81, 82)
SNOWY_CODES = (71, 73, 75, 77, 85, 86)
STORMY_CODES = (95, 96, 99)


def weather_condition(code: Column | str) -> Column:
    """Decode a weather code into a condition name; unknown codes and NULL are ``Cloudy``."""
    c = _c(code)
    return (
        F.when(c.isin(*CLEAR_CODES), F.lit("Clear"))
        .when(c.isin(*PARTLY_CLOUDY_CODES), F.lit("Partly Cloudy"))
        .when(c.isin(*CLOUDY_CODES), F.lit("Cloudy"))
        .when(c.isin(*RAINY_CODES), F.lit("Rainy"))
        .when(c.isin(*SNOWY_CODES), F.lit("Snowy"))
        .when(c.isin(*STORMY_CODES), F.lit("Stormy"))
        .otherwise(F.lit("Cloudy"))
    )


def trip_status(cancelled: Column | str, delayed: Column | str) -> Column:
    """``Cancelled`` if cancelled, else ``Delayed`` if delayed, else ``On time``."""
    return (
        F.when(_c(cancelled), F.lit("Cancelled"))
        .when(_c(delayed), F.lit("Delayed"))
        .otherwise(F.lit("On time"))
    )
