"""What delays trips: the minutes that each factor adds when the others are equal, by least squares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup_key
from starmart.plans.reports import with_incident_severity
from starmart.plans.warehouse import Warehouse

FACTORS = ["line_id", "time_of_day", "weather_condition", "temp_category", "incident_severity"]
_SCHEMA = "factor string, level string, is_baseline boolean, trip_count bigint, effect_minutes double, std_error double"


def trip_groups(wh: Warehouse) -> DataFrame:
    """Loaded trips grouped by their level of each factor, with the count, sum and sum of squares of their delays.

    Trips are grouped by keys first, so dimensions are looked up once for each group.
    """
    delay = F.col("delay_minutes").cast("bigint")
    sums = [F.count(F.lit(1)).alias("n"), F.sum(delay).alias("total"), F.sum((delay * delay).cast("decimal(38,0)")).alias("squares")]
    keys = ["line_key", F.to_date("scheduled_departure").alias("departure_date"), "time_of_day", "weather_key"]
    groups = with_incident_severity(wh.fact().groupBy(*keys).agg(*sums), wh, "departure_date")
    groups = lookup_key(groups, wh.dim_line, [("line_key", "line_key")], "line_id", "line_id")
    weather = wh.dim_weather.withColumn("_both", F.struct("weather_condition", "temp_category"))
    groups = lookup_key(groups, weather, [("weather_key", "weather_key")], "_both", "_weather")
    levels = {f: F.coalesce(f"_weather.{f}", F.lit("None")) for f in ("weather_condition", "temp_category")}
    return groups.withColumns(levels).groupBy(*FACTORS).agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])


def least_squares(products: np.ndarray, with_delay: np.ndarray, squares: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors from the sums of products of the columns; NaN where not determined.

    ``with_delay`` has the columns' products with the delays, ``squares`` the sum of squared delays.
    """
    scale = np.sqrt(np.diag(products))
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    kept = values > 1e-10 * values[-1]
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    effects = inverse @ (with_delay / scale) / scale
    free = n - int(kept.sum())
    spread = max(squares - float(effects @ with_delay), 0.0) / free if free > 0 else np.nan
    errors = np.sqrt(spread * np.diag(inverse)) / scale
    # A direction without influence on any trip leaves every effect that it moves open.
    unclear = (np.abs(vectors[:, ~kept]) > 1e-6).any(axis=1)
    effects[unclear] = errors[unclear] = np.nan
    return effects, errors


def delay_drivers(wh: Warehouse) -> DataFrame:
    """Minutes of delay that each level of each factor adds to those of the factor's most frequent level.

    Spark reduces the trips to one row for each pair of levels.  These come to the driver, which solves the
    equations; their number depends on the lines and categories, not on the trips.  A trip without a weather
    row, or whose row lacks the value, has the level None.
    """
    names = F.array(*[F.struct(F.lit(k).alias("factor"), F.col(f).alias("level")) for k, f in enumerate(FACTORS)])
    sums = ["n", "total", "squares"]
    cells = trip_groups(wh).select(*sums, names.alias("levels"), F.explode(names).alias("one"))
    pairs = cells.select(*sums, "one", F.explode("levels").alias("other")).groupBy("one", "other")
    counts = {(tuple(r.one), tuple(r.other)): r for r in pairs.agg(*[F.sum(c).alias(c) for c in sums]).collect()}
    own = {one: r for (one, other), r in counts.items() if one == other}
    if not own:
        return wh.store.spark.createDataFrame([], _SCHEMA)
    baselines = {(k, min((-r.n, level) for (f, level), r in own.items() if f == k)[1]) for k in range(len(FACTORS))}
    free = sorted(set(own) - baselines)

    # Delays are measured from their mean, which changes the constant alone and keeps the sums small.
    of_first = [r for (f, _), r in own.items() if f == 0]
    n, total, squares = (sum(int(r[c]) for r in of_first) for c in sums)
    mean = total / n
    products = np.zeros((len(free) + 1, len(free) + 1))
    products[0, 0] = n
    products[0, 1:] = products[1:, 0] = [own[level].n for level in free]
    place = {level: i for i, level in enumerate(free, 1)}
    for (one, other), r in counts.items():
        if one in place and other in place:
            products[place[one], place[other]] = r.n
    with_delay = np.array([0.0] + [own[level].total - mean * own[level].n for level in free])
    effects, errors = least_squares(products, with_delay, (squares * n - total * total) / n, n)

    number = lambda x: None if np.isnan(x) else float(x)
    rows = [
        (FACTORS[k], level, True, r.n, 0.0, None) if (k, level) in baselines
        else (FACTORS[k], level, False, r.n, number(effects[place[k, level]]), number(errors[place[k, level]]))
        for (k, level), r in own.items()
    ]
    return wh.store.spark.createDataFrame(rows, _SCHEMA)
