"""Boundary cases of the column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    date_key,
    delay_category,
    hour_bucket,
    parse_timestamp,
    performance_score,
    process_hours,
    severity_category,
    temperature_band,
    text_flag,
    time_of_day,
    valid_integer_text,
    weather_condition,
)
from starmart.operators.measures import share_pct


def _one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_text_flag(spark):
    values = ["True", "TRUE", "True ", "true", "False", " False", " True", "1", "yes", "", None]
    got = _one_column(spark, values, "v string", text_flag("v"))
    assert got == [True, True, True, True, False, False, False, False, False, False, False]


def test_temperature_band(spark):
    values = [4.99, 5.0, 14.99, 15.0, 24.99, 25.0, None, -10.0]
    got = _one_column(spark, values, "v double", temperature_band("v"))
    assert got == ["Cold", "Mild", "Mild", "Warm", "Warm", "Hot", "Hot", "Cold"]


def test_severity(spark):
    values = [2.0, 2.01, 5.0, 5.01, None, 1.01]
    got = _one_column(spark, values, "v double", severity_category("v"))
    assert got == ["Low", "Medium", "Medium", "High", "High", "Low"]


def test_delay_category_and_score(spark):
    rows = [(7, True), (0, False), (-1, False), (1, False), (5, False), (6, False), (15, False), (16, False), (None, False)]
    df = spark.createDataFrame(rows, "d int, c boolean")
    got = [(r[0], r[1]) for r in df.select(delay_category("d", "c"), performance_score("d", "c")).collect()]
    assert got == [
        ("Cancelled", 0), ("None", 100), ("Minor", 75), ("Minor", 75), ("Minor", 75),
        ("Moderate", 50), ("Moderate", 50), ("Severe", 25), ("Severe", 25),
    ]


def test_time_of_day(spark):
    values = [6, 11, 12, 17, 18, 21, 22, 5, None]
    got = _one_column(spark, values, "v int", time_of_day("v"))
    assert got == ["Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night", "Night"]


def test_weather_condition(spark):
    values = [0, 2, 82, 77, 99, 3, 45, 66, None, 1, 51, 95]
    got = _one_column(spark, values, "v int", weather_condition("v"))
    assert got == ["Clear", "Partly Cloudy", "Rainy", "Snowy", "Stormy", "Cloudy", "Cloudy", "Cloudy", "Cloudy",
                   "Partly Cloudy", "Rainy", "Stormy"]


def test_parse_timestamp_is_strict_and_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        values = ["2024-03-31 02:30:00", "2024-02-29 23:59:00", "2024-02-30 10:00:00", "31.05.2024 08:15",
                  "", None, " 2024-01-01 00:00:00", "2024-13-01 25:00:00", "2024-01-01 00:00:60"]
        got = _one_column(spark, values, "v string", parse_timestamp("v"))
        assert got == [datetime(2024, 3, 31, 2, 30), datetime(2024, 2, 29, 23, 59), None, None, None, None, None, None, None]
        df = spark.createDataFrame([("2024-03-31 02:30:00",), ("2024-02-29 23:59:00",)], "v string")
        out = df.select(hour_bucket(parse_timestamp("v")), date_key(parse_timestamp("v"))).collect()
        assert out[0][0] == datetime(2024, 3, 31, 2, 0)
        assert out[1][1] == 20240229
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_valid_integer_text(spark):
    values = ["12", " 12", "7 ", "-3", "4.0", "n/a", "", None, "--1", "+1"]
    got = _one_column(spark, values, "v string", valid_integer_text("v"))
    assert got == [True, True, True, True, False, False, False, False, False, False]


@pytest.mark.parametrize(
    "start,end,hours",
    [
        ("2024-01-01 10:59:00", "2024-01-01 11:01:00", 1),
        ("2024-01-01 10:00:00", "2024-01-01 10:59:00", 0),
        ("2024-01-01 11:01:00", "2024-01-01 10:59:00", -1),
        ("2024-01-15 12:30:00", "2024-01-14 23:00:00", -13),
        (None, "2024-01-01 11:01:00", None),
    ],
)
def test_process_hours(spark, start, end, hours):
    df = spark.createDataFrame([(start, end)], "a string, b string")
    got = df.select(process_hours(parse_timestamp("a"), parse_timestamp("b"))).first()[0]
    assert got == hours


def test_share_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 32), (201, 20000), (1, 3), (2, 3), (5, 5)], "n long, t long")
    got = [str(r[0]) for r in df.select(share_pct(F.col("n"), F.col("t"))).collect()]
    assert got == ["3.13", "1.01", "33.33", "66.67", "100.00"]
