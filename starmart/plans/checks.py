"""Declared rules, judged on each incoming row before it is written.

Rows that break a rule go to a quarantine table of their source, whole and with the names of all rules that they
break; the others go on to their dimension.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import parse_timestamp
from starmart.operators.lookup import lookup_key
from starmart.plans.schemas import MAX_LENGTHS
from starmart.sources.store import TableStore

_WEATHER = ["temperature_c", "precipitation_mm", "wind_speed_kmh", "weather_condition"]


def broken_rules(values: Mapping[str, Column]) -> Column:
    """Names of the rules that a row's values break: every value is required, and texts have a greatest length."""
    checks = []
    for name, value in values.items():
        checks.append(F.when(value.isNull(), f"{name} not_null"))
        if name in MAX_LENGTHS:
            checks.append(F.when(F.length(value) > MAX_LENGTHS[name], f"{name} max_length"))
    return F.array_compact(F.array(*checks))


class RowChecks:
    """Splits each source into accepted rows and a quarantine table in ``store``."""

    def __init__(self, store: TableStore):
        self.store = store

    def rejected(self, source: str) -> DataFrame | None:
        """Quarantined rows of a source with their ``broken_rules``."""
        return self.store.read(f"rejected_{source}")

    def _accept(self, source: str, rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        judged = rows.withColumn("broken_rules", broken_rules(values))
        self.store.write(f"rejected_{source}", judged.where(F.size("broken_rules") > 0))
        return judged.where(F.size("broken_rules") == 0).drop("broken_rules")

    def lines(self, feed: DataFrame) -> DataFrame:
        return self._accept("line_feed", feed, {c: F.col(c) for c in ("line_id", "line_name", "delay_propensity")})

    def stations(self, feed: DataFrame) -> DataFrame:
        values = {"station_id": F.col("station_id"), "station_name": F.col("name"), "location_category": F.col("location_category")}
        return self._accept("station_feed", feed, values)

    def file_weather(self, rows: DataFrame) -> DataFrame:
        return self._accept("weather_file", rows, {"ts": parse_timestamp("timestamp"), **{c: F.col(c) for c in _WEATHER}})

    def api_weather(self, hours: DataFrame) -> DataFrame:
        return self._accept("weather_payloads", hours, {c: F.col(c) for c in ("ts", *_WEATHER)})

    def incidents(self, log: DataFrame, dim_line: DataFrame) -> DataFrame:
        """Reports that give a dimension row all it needs, a known line included."""
        started = parse_timestamp("timestamp")
        values = {c: F.col(c) for c in ("incident_id", "incident_type", "delay_impact_factor", "line_key")}
        with_line = lookup_key(log, dim_line, [("line_id", "line_id")], "line_key", "line_key")
        values |= {"incident_date": started, "incident_hour": started}
        return self._accept("incident_log", with_line, values).drop("line_key")


class NoChecks:
    """Accepts every row, for loads that report broken rules afterwards."""

    def lines(self, feed: DataFrame) -> DataFrame:
        return feed

    stations = file_weather = api_weather = lines

    def incidents(self, log: DataFrame, dim_line: DataFrame) -> DataFrame:
        return log
