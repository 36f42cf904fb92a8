"""Network components against a brute-force union-find, model quality on held-out trips, plan shape."""

import math

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_small_graph(spark):
    edges = [("b", "a"), ("c", "b"), ("x", "y"), ("z", "z"), ("d", "c"), ("e", "d"), ("f", "e"), ("g", "f"), ("a", "g")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.component_size) for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_components_of_trip_network(spark, data_root):
    source = f"{data_root}/sf0.001"
    got = {r.station_id: (r.component_id, r.component_size) for r in jobs.station_network_components(spark, source).collect()}
    trips = jobs.load_trip_fact(spark, source)
    stations = jobs.upsert_station_dimension(spark, source).select("station_key", "station_id")
    s = trips.join(stations.withColumnRenamed("station_key", "start_station_key").withColumnRenamed("station_id", "a"), "start_station_key")
    s = s.join(stations.withColumnRenamed("station_key", "end_station_key").withColumnRenamed("station_id", "b"), "end_station_key")
    edges = [(r.a, r.b) for r in s.select("a", "b").distinct().collect()]
    assert got == _union_find(edges)


def test_delay_model_scores_later_trips_no_worse_than_base_rate(spark, data_root):
    source = f"{data_root}/sf0.01"
    scored = jobs.delay_risk_model(spark, source)
    later = jobs.load_trip_fact(spark, source).filter(F.col("scheduled_departure") >= F.lit(jobs.RISK_CUTOFF).cast("timestamp_ntz"))
    assert scored.count() == later.count() == scored.select("trip_id").distinct().count()
    stats = scored.agg(
        F.avg(F.col("is_delayed").cast("double")).alias("rate"),
        F.avg(
            -F.when(F.col("is_delayed"), F.log("delay_probability")).otherwise(F.log(1 - F.col("delay_probability")))
        ).alias("logloss"),
        F.min("delay_probability").alias("lo"),
        F.max("delay_probability").alias("hi"),
    ).first()
    base = -(stats.rate * math.log(stats.rate) + (1 - stats.rate) * math.log(1 - stats.rate))
    assert 0 < stats.lo <= stats.hi < 1
    assert stats.logloss <= base * 1.01


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_udf_or_cartesian_product(spark, data_root):
    source = f"{data_root}/sf0.001"
    for job in [jobs.delay_share, jobs.line_punctuality, jobs.incident_impact, jobs.station_performance,
                jobs.worst_trips_per_line, jobs.punctuality_cube, jobs.incident_window_trips]:
        plan = _plan(job(spark, source))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.delay_share(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<delay_category:string>" in plan


def test_constraint_check_numbers_trips_without_their_other_columns(spark, data_root):
    """However large the fact is, only ids are brought together for the rules on its key."""

    def widths(plan):
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        own = [plan.output().size()] if plan.nodeName() == "Join" else []
        return own + [w for child in children for w in widths(child)]

    found = jobs.constraint_violations(spark, f"{data_root}/sf0.001")
    joins = widths(found._jdf.queryExecution().optimizedPlan())
    assert joins and max(joins) <= 4
