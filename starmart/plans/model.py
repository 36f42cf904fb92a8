"""A delay-risk model: the chance that a trip is delayed, learnt from earlier trips.

Features are the trip's line, start station, departure hour, peak flag, weather condition and
temperature band at departure, and the worst incident severity on its line that day.  A logistic
regression (Spark ML, trained with distributed L-BFGS) is fitted on trips departing before a cut-off
and scores the trips from the cut-off on.  Categories unseen in training fall into their own
bucket.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup_key
from starmart.plans.reports import star_trips
from starmart.plans.warehouse import Warehouse

CATEGORICAL = ["line_id", "start_station_id", "hour", "weather_condition", "temp_category", "incident_severity"]


def risk_features(wh: Warehouse) -> DataFrame:
    """One row per loaded trip with the model's features and its delayed label."""
    t = star_trips(wh, with_stations=True)
    weather = wh.dim_weather.select("weather_key", "weather_condition", "temp_category")
    t = lookup_key(t, weather, [("weather_key", "weather_key")], "weather_condition", "weather_condition")
    t = lookup_key(t, weather, [("weather_key", "weather_key")], "temp_category", "temp_category")
    rank = (
        F.when(F.col("severity_category") == "High", 3)
        .when(F.col("severity_category") == "Medium", 2)
        .when(F.col("severity_category") == "Low", 1)
    )
    worst = (
        wh.dim_incident.filter(F.col("line_key").isNotNull() & F.col("incident_date").isNotNull())
        .groupBy("line_key", "incident_date")
        .agg(F.max(rank).alias("_worst"))
    )
    t = t.withColumn("_day", F.to_date("scheduled_departure"))
    t = t.join(worst, (t["line_key"] == worst["line_key"]) & (t["_day"] == worst["incident_date"]), "left").select(
        t["*"], F.coalesce(F.col("_worst"), F.lit(0)).alias("_worst")
    )
    return t.select(
        "trip_id",
        "scheduled_departure",
        "line_id",
        "start_station_id",
        F.hour("scheduled_departure").cast("string").alias("hour"),
        F.coalesce(F.col("weather_condition"), F.lit("unknown")).alias("weather_condition"),
        F.coalesce(F.col("temp_category"), F.lit("unknown")).alias("temp_category"),
        F.col("_worst").cast("string").alias("incident_severity"),
        F.col("is_peak_hour").cast("double").alias("peak"),
        F.col("is_delayed").cast("double").alias("label"),
    )


def delay_risk_pipeline(reg_param: float = 0.1) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + ["peak"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )


def delay_risk_scores(wh: Warehouse, cutoff: datetime) -> DataFrame:
    """Fit on trips departing before ``cutoff`` and score the trips from ``cutoff`` on."""
    features = risk_features(wh)
    train = features.filter(F.col("scheduled_departure") < F.lit(cutoff).cast("timestamp_ntz"))
    later = features.filter(F.col("scheduled_departure") >= F.lit(cutoff).cast("timestamp_ntz"))
    model = delay_risk_pipeline().fit(train)
    scored = model.transform(later)
    return scored.select(
        "trip_id",
        "scheduled_departure",
        "line_id",
        F.col("label").cast("boolean").alias("is_delayed"),
        F.element_at(vector_to_array(F.col("probability")), 2).alias("delay_probability"),
    )
