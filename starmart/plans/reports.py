"""Punctuality reports over the stored star schema.

Every report starts from the trip fact and joins only the dimension columns it needs; dimension
sides are broadcast after a size check (``lookup_key``).  Aggregations are algebraic, so Spark
combines them on the map side before shuffling, and the few windows run over already aggregated
rows (one per line, day or category) or over salted partitions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.bands import time_of_day, trip_status
from starmart.functions.timeparts import epoch_seconds, hour_bucket, month_key
from starmart.operators.lookup import lookup_key
from starmart.operators.measures import MEASURE_COLUMNS, punctuality_measures, with_shares
from starmart.plans.warehouse import Warehouse

TRIP_COLUMNS = [
    "trip_id",
    "line_key",
    "start_station_key",
    "end_station_key",
    "date_key",
    "weather_key",
    "scheduled_departure",
    "delay_minutes",
    "is_delayed",
    "is_cancelled",
    "is_peak_hour",
    "delay_category",
    "time_of_day",
    "performance_score",
]


def star_trips(wh: Warehouse, with_stations: bool = False) -> DataFrame:
    """Loaded trips with their line code (and station codes when asked for)."""
    t = wh.fact().select(*TRIP_COLUMNS)
    t = lookup_key(t, wh.dim_line, [("line_key", "line_key")], "line_id", "line_id")
    if with_stations:
        stations = wh.dim_station
        t = lookup_key(t, stations, [("start_station_key", "station_key")], "station_id", "start_station_id")
        t = lookup_key(t, stations, [("end_station_key", "station_key")], "station_id", "end_station_id")
    return t


def _measured(trips: DataFrame, keys: list) -> DataFrame:
    return trips.groupBy(*keys).agg(*punctuality_measures())


# -- shares and counts over the fact -----------------------------------------------------------
def delay_share(wh: Warehouse) -> DataFrame:
    """Count and share (decimal, half up to hundredths) of loaded trips per delay category."""
    counts = wh.fact().groupBy("delay_category").agg(F.count(F.lit(1)).alias("trip_count"))
    return with_shares(counts, "trip_count")


def status_share(wh: Warehouse) -> DataFrame:
    """Share of loaded trips that are cancelled, else delayed, else on time."""
    counts = (
        wh.fact()
        .groupBy(trip_status("is_cancelled", "is_delayed").alias("status"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    return with_shares(counts, "trip_count")


def trips_by_delay_category(wh: Warehouse) -> DataFrame:
    """Loaded trips per delay category, largest first."""
    return (
        wh.fact()
        .groupBy("delay_category")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.desc("trip_count"), "delay_category")
    )


def trips_by_time_of_day(wh: Warehouse) -> DataFrame:
    """Loaded trips per part of the day, largest first."""
    return (
        wh.fact()
        .groupBy("time_of_day")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.desc("trip_count"), "time_of_day")
    )


def score_summary(wh: Warehouse) -> DataFrame:
    """Mean, minimum and maximum performance score of the loaded trips."""
    return wh.fact().agg(
        F.avg("performance_score").cast("double").alias("avg_score"),
        F.min("performance_score").cast("int").alias("min_score"),
        F.max("performance_score").cast("int").alias("max_score"),
    )


def headline_metrics(wh: Warehouse) -> DataFrame:
    """Totals, departure span, delay bands on minutes alone (cancellations overlap), maximum delay."""
    d = F.col("delay_minutes")
    return wh.fact().agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.min("scheduled_departure").alias("first_departure"),
        F.max("scheduled_departure").alias("last_departure"),
        F.count_if(d <= 0).alias("on_time"),
        F.count_if(d.between(1, 5)).alias("minor"),
        F.count_if(d.between(6, 15)).alias("moderate"),
        F.count_if(d > 15).alias("severe"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
        F.max(d).cast("int").alias("max_delay"),
    )


def first_trips_by_key(wh: Warehouse, n: int = 10) -> DataFrame:
    """The first loaded trips by trip id."""
    return (
        wh.fact()
        .select("trip_id", "scheduled_departure", "delay_minutes", "delay_category", "performance_score")
        .orderBy("trip_id")
        .limit(n)
    )


# -- punctuality by dimension --------------------------------------------------------------------
def line_punctuality(wh: Warehouse) -> DataFrame:
    """Standard punctuality measures per line, densely ranked by delay rate."""
    per_line = _measured(star_trips(wh), ["line_id"])
    # One row per line: the ranking window runs over the aggregated rows only.
    rank = F.dense_rank().over(Window.orderBy(F.desc("delay_rate"))).cast("int")
    return per_line.withColumn("delay_rank", rank)


def weather_impact(wh: Warehouse) -> DataFrame:
    """Standard measures per weather condition and temperature band at departure."""
    weather = wh.dim_weather.select("weather_key", "weather_condition", "temp_category")
    t = wh.fact().select(*TRIP_COLUMNS)
    t = lookup_key(t, weather, [("weather_key", "weather_key")], "weather_condition", "weather_condition")
    t = lookup_key(t, weather, [("weather_key", "weather_key")], "temp_category", "temp_category")
    return _measured(t, ["weather_condition", "temp_category"])


def station_performance(wh: Warehouse) -> DataFrame:
    """Standard measures per station and role (start or end), across all its versions."""
    t = star_trips(wh, with_stations=True)
    roles = t.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit("start").alias("role")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit("end").alias("role")),
            )
        ).alias("_r"),
    ).select("_r.station_id", "_r.role", "is_delayed", "is_cancelled", "delay_minutes", "performance_score")
    return _measured(roles, ["station_id", "role"])


def punctuality_by_station_version(wh: Warehouse) -> DataFrame:
    """Punctuality of each version of a station, by the trips that started there while it was valid.

    A station's versions travel as one list, from which each trip picks the one valid at its departure; no trip is
    paired with several versions.  Versions without trips have 0 trips and no rates.
    """
    versions = wh.dim_station
    spans = versions.groupBy("station_id").agg(
        F.collect_list(F.struct("effective_start_date", "effective_end_date", "station_key")).alias("_versions")
    )
    of_key = versions.select("station_id", "station_key").join(spans, "station_id")
    trips = wh.fact().select("start_station_key", "scheduled_departure", "delay_minutes", "is_delayed", "is_cancelled")
    t = lookup_key(trips, of_key, [("start_station_key", "station_key")], "_versions", "_versions")
    departure = F.col("scheduled_departure")
    valid = F.filter(
        "_versions",
        lambda v: (v["effective_start_date"] <= departure) & (v["effective_end_date"].isNull() | (v["effective_end_date"] > departure)),
    )
    counts = t.groupBy(F.get(valid, F.lit(0))["station_key"].alias("station_key")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if("is_delayed").alias("delayed_count"),
        F.count_if("is_cancelled").alias("cancelled_count"),
        F.avg("delay_minutes").cast("double").alias("avg_delay"),
    )
    out = versions.join(counts, "station_key", "left").na.fill(0, ["trip_count", "delayed_count", "cancelled_count"])
    return out.select(
        "station_id", "effective_start_date", "station_name", "location_category", "trip_count", "delayed_count",
        F.try_divide("delayed_count", "trip_count").cast("double").alias("delay_rate"), "cancelled_count", "avg_delay",
    )


def incident_recovery_time(wh: Warehouse) -> DataFrame:
    """Hours from each incident until its line's hourly delay rate is back at the line's usual rate.

    The search runs once over each line's hours, latest first, and remembers the next hour at the usual rate;
    incidents then look up their own hour, however many of them overlap.
    """
    number = lambda date, hour: (F.datediff(date, F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + hour).alias("_hour")
    hourly = wh.fact().groupBy("line_key", hour_bucket("scheduled_departure").alias("hour")).agg(
        F.count(F.lit(1)).alias("_trips"), F.count_if("is_delayed").alias("_delayed")
    )
    usual = hourly.groupBy("line_key").agg(F.sum("_trips").alias("_all_trips"), F.sum("_delayed").alias("_all_delayed"))
    # Shares are compared as products of whole numbers, so that equal ones are equal.
    calm = hourly.join(usual, "line_key").where("_delayed * _all_trips <= _all_delayed * _trips")
    incidents = wh.dim_incident.where(F.col("line_key").isNotNull()).select(
        "incident_id", "line_key", number(F.col("incident_date"), F.col("incident_hour"))
    )
    starts = incidents.where(F.col("_hour").isNotNull()).select("line_key", "_hour").distinct()
    hours = calm.select("line_key", number(F.to_date("hour"), F.hour("hour")), "hour").unionByName(
        starts.withColumn("hour", F.lit(None).cast("timestamp_ntz"))
    )
    later = Window.partitionBy("line_key").orderBy(F.desc("_hour")).rangeBetween(Window.unboundedPreceding, -1)
    ahead = hours.withColumn("recovered_hour", F.min("hour").over(later)).where(F.col("hour").isNull()).drop("hour")
    found = incidents.join(ahead, ["line_key", "_hour"], "left").join(usual, "line_key", "left")
    found = found.join(wh.dim_line.select("line_key", "line_id"), "line_key")
    recovered = F.col("recovered_hour")
    return found.select(
        "incident_id",
        "line_id",
        F.try_divide("_all_delayed", "_all_trips").cast("double").alias("usual_rate"),
        "recovered_hour",
        (number(F.to_date(recovered), F.hour(recovered)) - F.col("_hour")).cast("int").alias("recovery_hours"),
    )


def _severity_rank() -> F.Column:
    c = F.col("severity_category")
    return F.when(c == "High", 3).when(c == "Medium", 2).when(c == "Low", 1)


def with_incident_severity(trips: DataFrame, wh: Warehouse, day: str) -> DataFrame:
    """Add ``incident_severity``, the worst of the incidents on the row's line_key on its ``day``, or None."""
    worst = (
        wh.dim_incident.filter(F.col("line_key").isNotNull() & F.col("incident_date").isNotNull())
        .groupBy("line_key", "incident_date")
        .agg(F.max(_severity_rank()).alias("_worst"))
        .select(
            "line_key",
            "incident_date",
            F.when(F.col("_worst") == 3, "High").when(F.col("_worst") == 2, "Medium").otherwise("Low").alias(
                "incident_severity"
            ),
        )
    )
    # `worst` has one row per line and day, so the left join never counts a trip twice.
    return trips.join(
        worst,
        (trips["line_key"] == worst["line_key"]) & (trips[day] == worst["incident_date"]),
        "left",
    ).select(trips["*"], F.coalesce(F.col("incident_severity"), F.lit("None")).alias("incident_severity"))


def incident_impact(wh: Warehouse) -> DataFrame:
    """Trips grouped by the worst incident severity on their line and departure day, or None."""
    t = wh.fact().select(*TRIP_COLUMNS).withColumn("_dep_date", F.to_date("scheduled_departure"))
    return _measured(with_incident_severity(t, wh, "_dep_date"), ["incident_severity"])


def peak_comparison(wh: Warehouse) -> DataFrame:
    """Standard measures for peak and off-peak trips, by the given peak flag."""
    return _measured(wh.fact(), ["is_peak_hour"])


def monthly_trend(wh: Warehouse) -> DataFrame:
    """Standard measures per year and month of departure."""
    t = wh.fact()
    return _measured(
        t,
        [F.year("scheduled_departure").cast("int").alias("year"), F.month("scheduled_departure").cast("int").alias("month")],
    )


def route_punctuality(wh: Warehouse) -> DataFrame:
    """Standard measures per ordered (start, end) station pair."""
    return _measured(star_trips(wh, with_stations=True), ["start_station_id", "end_station_id"])


def holiday_punctuality(wh: Warehouse) -> DataFrame:
    """Standard measures for public holidays, weekends and working days."""
    cal = wh.dim_date.select(
        "date_key",
        F.when(F.col("is_public_holiday"), "holiday").when(F.col("is_weekend"), "weekend").otherwise("weekday").alias(
            "day_type"
        ),
    )
    t = lookup_key(wh.fact(), cal, [("date_key", "date_key")], "day_type", "day_type")
    return _measured(t, ["day_type"])


def weekday_hour_profile(wh: Warehouse) -> DataFrame:
    """Trip volume, delay rate and mean delay by weekday and departure hour."""
    t = wh.fact()
    return t.groupBy(
        F.date_format("scheduled_departure", "EEEE").alias("day_of_week"),
        F.hour("scheduled_departure").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        (F.count_if(F.col("is_delayed")) / F.count(F.lit(1))).cast("double").alias("delay_rate"),
        F.avg("delay_minutes").cast("double").alias("avg_delay"),
    )


def line_propensity_check(wh: Warehouse) -> DataFrame:
    """Each line's declared delay propensity next to its observed punctuality.

    ``propensity_rank`` and ``delay_rate_rank`` rank the lines (dense, highest first), so a line
    whose observed rank sits far from its declared rank stands out.  Lines without trips are
    omitted; a NULL propensity takes no rank.
    """
    lines = wh.dim_line.select("line_key", "line_id", "delay_propensity")
    per_line = _measured(wh.fact(), ["line_key"])
    joined = per_line.join(lines, "line_key")
    # One row per line: the ranking windows run over aggregated rows only.
    return joined.select(
        "line_id",
        "delay_propensity",
        "trip_count",
        "delay_rate",
        "avg_delay",
        F.when(
            F.col("delay_propensity").isNotNull(),
            F.dense_rank().over(Window.orderBy(F.col("delay_propensity").desc_nulls_last())),
        ).cast("int").alias("propensity_rank"),
        F.dense_rank().over(Window.orderBy(F.desc("delay_rate"))).cast("int").alias("delay_rate_rank"),
    )


def station_hub_effect(wh: Warehouse) -> DataFrame:
    """Punctuality by whether the start station is a major hub and by its location category.

    Stations are taken in the version the trip was loaded against (its start station key).
    """
    stations = wh.dim_station.select("station_key", "is_major_hub", "location_category")
    t = wh.fact().select(*TRIP_COLUMNS)
    t = lookup_key(t, stations, [("start_station_key", "station_key")], "is_major_hub", "is_major_hub")
    t = lookup_key(t, stations, [("start_station_key", "station_key")], "location_category", "location_category")
    return _measured(t, ["is_major_hub", "location_category"])


# -- hierarchies and cubes -----------------------------------------------------------------------
def _finest(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Counts and sums of each finest group, so that subtotals copy groups and not trips."""
    return trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_trips"),
        F.count_if(F.col("is_delayed")).alias("_delayed"),
        F.sum("delay_minutes").alias("_minutes"),
        F.count("delay_minutes").alias("_timed"),
    )


def _mean_delay() -> Column:
    return F.try_divide(F.sum("_minutes"), F.sum("_timed")).cast("double")


def date_rollup(wh: Warehouse) -> DataFrame:
    """Trip counts and delay with subtotals by year, quarter, month and day."""
    day = F.col("full_date")
    t = _finest(wh.fact(), F.to_date("scheduled_departure").alias("full_date")).select(
        F.year(day).cast("int").alias("year"),
        F.quarter(day).cast("int").alias("quarter"),
        F.month(day).cast("int").alias("month"),
        "*",
    )
    g = t.rollup("year", "quarter", "month", "full_date").agg(
        F.grouping_id().alias("_g"),
        F.sum("_trips").alias("trip_count"),
        F.sum("_delayed").alias("delayed_count"),
        _mean_delay().alias("avg_delay"),
    )
    level = (
        F.when(F.col("_g") == 0, "day")
        .when(F.col("_g") == 1, "month")
        .when(F.col("_g") == 3, "quarter")
        .when(F.col("_g") == 7, "year")
        .otherwise("all")
    )
    return g.select(level.alias("level"), "year", "quarter", "month", "full_date", "trip_count", "delayed_count", "avg_delay")


def network_rollup(wh: Warehouse) -> DataFrame:
    """Trip counts and delay with subtotals for the network, each line and each start station within a line."""
    t = _finest(star_trips(wh, with_stations=True), "line_id", "start_station_id")
    g = t.rollup("line_id", "start_station_id").agg(
        F.grouping_id().alias("_g"),
        F.sum("_trips").alias("trip_count"),
        F.sum("_delayed").alias("delayed_count"),
        _mean_delay().alias("avg_delay"),
    )
    level = F.when(F.col("_g") == 0, "station").when(F.col("_g") == 1, "line").otherwise("network")
    return g.select(level.alias("level"), "line_id", "start_station_id", "trip_count", "delayed_count", "avg_delay")


def punctuality_cube(wh: Warehouse) -> DataFrame:
    """Trip counts and mean delay for every combination of month, line and delay category, with all subtotals."""
    t = _finest(star_trips(wh), month_key("scheduled_departure").alias("month_key"), "line_id", "delay_category")
    g = t.cube("month_key", "line_id", "delay_category").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("_trips").alias("trip_count"),
        _mean_delay().alias("avg_delay"),
    )
    return g.select("grouping_id", "month_key", "line_id", "delay_category", "trip_count", "avg_delay")


DELAY_CATEGORIES = ["Cancelled", "None", "Minor", "Moderate", "Severe"]


def delay_pivot(wh: Warehouse) -> DataFrame:
    """Trip counts with lines as rows and delay categories as columns."""
    t = star_trips(wh)
    # Explicit pivot values: no extra job to discover the categories.
    p = t.groupBy("line_id").pivot("delay_category", DELAY_CATEGORIES).agg(F.count(F.lit(1)))
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in DELAY_CATEGORIES}
    p = p.select("line_id", *[cols[c].alias(c.lower()) for c in DELAY_CATEGORIES])
    total = sum((F.col(c.lower()) for c in DELAY_CATEGORIES[1:]), F.col(DELAY_CATEGORIES[0].lower()))
    return p.withColumn("total", total.cast("bigint"))


# -- trips over time -----------------------------------------------------------------------------
def rolling_line_delay(wh: Warehouse, days: int = 7) -> DataFrame:
    """Per line and departure day: trips and mean delay over that day and the six days before."""
    daily = (
        star_trips(wh)
        .groupBy("line_id", F.to_date("scheduled_departure").alias("full_date"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("delay_minutes").alias("_sum"))
        .withColumn("_day", F.datediff("full_date", F.lit("1970-01-01").cast("date")))
    )
    w = Window.partitionBy("line_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "line_id",
        "full_date",
        F.sum("_n").over(w).cast("bigint").alias("trips_in_window"),
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).cast("double").alias("rolling_avg_delay"),
    )


def worst_trips_per_line(wh: Warehouse, k: int = 3) -> DataFrame:
    """The ``k`` most delayed trips per line (delay descending, then trip id).

    Spark cuts every task's rows to ``k`` per line before the shuffle, so a line with most trips is no
    bottleneck.
    """
    worst = Window.partitionBy("line_id").orderBy(F.col("delay_minutes").desc_nulls_last(), F.col("trip_id").asc())
    ranked = star_trips(wh).withColumn("rank", F.row_number().over(worst).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("line_id", "rank", "trip_id", "delay_minutes", "scheduled_departure")


def line_day_anomalies(wh: Warehouse, threshold: float = 3.0) -> DataFrame:
    """Line days whose mean delay lies more than three standard deviations above the line's daily mean."""
    daily = (
        star_trips(wh)
        .groupBy("line_id", F.to_date("scheduled_departure").alias("full_date"))
        .agg(F.avg("delay_minutes").cast("double").alias("day_avg_delay"))
    )
    w = Window.partitionBy("line_id")
    scored = daily.select(
        "*",
        F.avg("day_avg_delay").over(w).alias("_m"),
        F.stddev_samp("day_avg_delay").over(w).alias("_s"),
        F.count(F.lit(1)).over(w).alias("_days"),
    ).withColumn("z_score", ((F.col("day_avg_delay") - F.col("_m")) / F.col("_s")).cast("double"))
    return scored.filter((F.col("_days") >= 2) & (F.col("_s") > 0) & (F.col("z_score") > threshold)).select(
        "line_id", "full_date", "day_avg_delay", "z_score"
    )


def incident_window_trips(wh: Warehouse, incidents: DataFrame, hours: int = 3) -> DataFrame:
    """Per incident with a line: its line's trips departing in ``[start, start + hours)``.

    ``incidents`` holds incident_id, line_key and incident_start.  The range join is an equi-join
    on (line, departure hour): each incident is expanded to the hours its window touches, then
    the exact bounds are applied.  Trips are first summed per line and departure time, so an incident
    meets no more rows than its window has departure times, however many trips run.
    """
    inc = incidents.filter(F.col("line_key").isNotNull()).select("incident_id", "line_key", "incident_start")
    start_s = epoch_seconds("incident_start")
    # An incident whose start does not parse keeps its row (no trips fall in its window).
    expanded = inc.filter(F.col("incident_start").isNotNull()).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("_h"),
    ).withColumn("_hour_s", (F.floor(start_s / 3600) + F.col("_h")) * 3600)
    trips = (
        wh.fact()
        .groupBy("line_key", epoch_seconds("scheduled_departure").alias("_dep_s"))
        .agg(
            F.count(F.lit(1)).alias("_trips"),
            F.count_if(F.col("is_delayed")).alias("_delayed"),
            F.sum("delay_minutes").alias("_minutes"),
            F.count("delay_minutes").alias("_timed"),
        )
        .withColumn("_hour_s", F.floor(F.col("_dep_s") / 3600) * 3600)
    )
    matched = (
        expanded.join(trips, ["line_key", "_hour_s"], "inner")
        .filter((F.col("_dep_s") >= start_s) & (F.col("_dep_s") < start_s + hours * 3600))
        .groupBy("incident_id")
        .agg(
            F.sum("_trips").alias("_n"),
            F.sum("_delayed").alias("_d"),
            F.try_divide(F.sum("_minutes"), F.sum("_timed")).cast("double").alias("avg_delay"),
        )
    )
    with_line = lookup_key(inc, wh.dim_line, [("line_key", "line_key")], "line_id", "line_id")
    return with_line.join(matched, "incident_id", "left").select(
        "incident_id",
        "line_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("trips_in_window"),
        F.coalesce(F.col("_d"), F.lit(0)).cast("bigint").alias("delayed_in_window"),
        "avg_delay",
    )


# -- approximate statistics ----------------------------------------------------------------------
def delay_quantiles_by_line(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of delay per line (relative rank error about 1/accuracy)."""
    q = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        star_trips(wh)
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "line_id",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_distinct_routes_by_line(wh: Warehouse) -> DataFrame:
    """Trips and distinct (start, end) routes per line, counted exactly.

    Most trips may run on a route of their own, so they are grouped once only, by numbers: each station
    stands for all its versions by the first one's key.
    """
    station = Window.partitionBy("station_id")
    versions = wh.dim_station.select("station_key", F.min("station_key").over(station).alias("_first"))
    trips = lookup_key(wh.fact(), wh.dim_line, [("line_key", "line_key")], "line_id", "line_id")
    for end in ("start", "end"):
        trips = lookup_key(trips, versions, [(f"{end}_station_key", "station_key")], "_first", f"_{end}")
    routes = trips.groupBy("line_id", "_start", "_end").agg(F.count(F.lit(1)).alias("_n"))
    return routes.groupBy("line_id").agg(
        F.sum("_n").alias("exact_trips"), F.count(F.lit(1)).cast("bigint").alias("distinct_routes")
    )


# -- weather -------------------------------------------------------------------------------------
def daily_weather_summary(wh: Warehouse) -> DataFrame:
    """Hours, temperature range and mean, total precipitation and maximum wind per day of merged weather."""
    return wh.dim_weather.groupBy(F.to_date("ts").alias("full_date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature_c").alias("min_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.avg("temperature_c").cast("double").alias("avg_temp"),
        F.sum("precipitation_mm").alias("total_precip"),
        F.max("wind_speed_kmh").alias("max_wind"),
    )


def weather_by_source(wh: Warehouse) -> DataFrame:
    """Merged weather hours taken from each source."""
    return wh.dim_weather.groupBy("data_source").agg(F.count(F.lit(1)).alias("hour_count"))


TEMPERATURE_BANDS = ["Cold", "Mild", "Warm", "Hot"]


def weather_by_band(wh: Warehouse) -> DataFrame:
    """Merged weather hours per temperature band with its lowest and highest temperature, coldest first."""
    order = F.array_position(F.array(*[F.lit(b) for b in TEMPERATURE_BANDS]), F.col("temp_category"))
    return (
        wh.dim_weather.groupBy("temp_category")
        .agg(
            F.count(F.lit(1)).alias("hour_count"),
            F.min("temperature_c").alias("min_temp"),
            F.max("temperature_c").alias("max_temp"),
        )
        .orderBy(order)
    )


def weather_coverage_gaps(wh: Warehouse, start: date = date(2024, 1, 1), end: date = date(2024, 12, 31)) -> DataFrame:
    """Hours of the range with no merged weather, with the loaded trips departing in each."""
    days = wh.fact().sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("_d")
    )
    hours = days.select("_d", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")).select(
        F.make_timestamp_ntz(F.year("_d"), F.month("_d"), F.dayofmonth("_d"), F.col("_h"), F.lit(0), F.lit(0)).alias("ts")
    )
    missing = hours.join(wh.dim_weather.select("ts"), "ts", "left_anti")
    per_hour = (
        wh.fact()
        .select(hour_bucket("scheduled_departure").alias("ts"))
        .groupBy("ts")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return missing.join(per_hour, "ts", "left").select(
        "ts", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("trips_affected")
    )


def weather_source_disagreement(file_hours: DataFrame, api_hours: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours present in both reduced sources whose temperatures differ by more than ``threshold``."""
    f = file_hours.select("ts", F.col("temperature_c").alias("file_temp"))
    a = api_hours.select("ts", F.col("temperature_c").alias("api_temp"))
    return (
        f.join(a, "ts")
        .filter(F.col("file_temp").isNotNull() & F.col("api_temp").isNotNull())
        .withColumn("diff", F.col("file_temp") - F.col("api_temp"))
        .filter(F.abs(F.col("diff")) > threshold)
    )


# -- stations ------------------------------------------------------------------------------------
def station_as_of(wh: Warehouse, moment: datetime) -> DataFrame:
    """Each station's version valid at a given moment."""
    t = F.lit(moment).cast("timestamp_ntz")
    return wh.dim_station.filter(
        (F.col("effective_start_date") <= t) & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") > t))
    ).select("station_id", "station_name", "is_major_hub", "location_category", "effective_start_date")


def station_version_history(wh: Warehouse) -> DataFrame:
    """Full version history of every station with more than one version."""
    s = wh.dim_station
    w = Window.partitionBy("station_id")
    return (
        s.withColumn("_versions", F.count(F.lit(1)).over(w))
        .filter(F.col("_versions") > 1)
        .withColumn("version_no", F.row_number().over(w.orderBy("effective_start_date")).cast("int"))
        .select(
            "station_id",
            "version_no",
            "station_name",
            "is_major_hub",
            "location_category",
            "effective_start_date",
            "effective_end_date",
            "is_current",
        )
        .orderBy("station_id", "effective_start_date")
    )


def trip_scope_share(wh: Warehouse) -> DataFrame:
    """Local trips (both stations' open versions share a location category) versus cross-city."""
    t = star_trips(wh, with_stations=True)
    open_loc = wh.dim_station.filter(F.col("is_current")).select("station_id", "location_category")
    t = lookup_key(t, open_loc, [("start_station_id", "station_id")], "location_category", "_start_loc")
    t = lookup_key(t, open_loc, [("end_station_id", "station_id")], "location_category", "_end_loc")
    scope = F.when(
        F.col("_start_loc").isNotNull() & (F.col("_start_loc") == F.col("_end_loc")), "local"
    ).otherwise("cross_city")
    counts = t.groupBy(scope.alias("scope")).agg(F.count(F.lit(1)).alias("trip_count"))
    return with_shares(counts, "trip_count")


# -- incidents -----------------------------------------------------------------------------------
def incidents_with_line(wh: Warehouse) -> DataFrame:
    """Each incident with the line code recovered from its line key."""
    lines = wh.dim_line.select("line_key", "line_id")
    return wh.dim_incident.join(lines, "line_key", "inner").select(
        "incident_id", "incident_type", "severity_category", "incident_date", "incident_hour", "line_id"
    )


def incidents_by_line(wh: Warehouse) -> DataFrame:
    """Incidents per line, largest first, for lines that have incidents."""
    return (
        incidents_with_line(wh)
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy(F.desc("incident_count"), "line_id")
    )


def incidents_by_severity(wh: Warehouse) -> DataFrame:
    """Incidents per severity band."""
    return wh.dim_incident.groupBy("severity_category").agg(F.count(F.lit(1)).alias("incident_count"))


def incidents_by_type(wh: Warehouse) -> DataFrame:
    """Incidents per incident type as recorded."""
    return wh.dim_incident.groupBy("incident_type").agg(F.count(F.lit(1)).alias("incident_count"))


def incidents_by_time(wh: Warehouse) -> DataFrame:
    """Incident counts by part of the day, by date and by month, as one grouping-sets query."""
    i = wh.dim_incident.select(
        time_of_day(F.col("incident_hour")).alias("_tod"),
        F.date_format("incident_date", "yyyy-MM-dd").alias("_date"),
        F.date_format("incident_date", "yyyy-MM").alias("_month"),
    )
    g = i.groupingSets([["_tod"], ["_date"], ["_month"]], "_tod", "_date", "_month").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("incident_count")
    )
    grouping = F.when(F.col("_g") == 3, "time_of_day").when(F.col("_g") == 5, "date").otherwise("month")
    label = F.when(F.col("_g") == 3, F.col("_tod")).when(F.col("_g") == 5, F.col("_date")).otherwise(F.col("_month"))
    return g.select(grouping.alias("grouping"), label.alias("label"), "incident_count")


__all__ = [name for name in dir() if not name.startswith("_")] + ["MEASURE_COLUMNS"]
