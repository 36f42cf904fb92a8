"""Connected components of an edge list, by iterative minimum-label propagation.

Every node starts with its own id as label.  Each round a node takes the smallest label among
itself and its neighbours, then jumps to its label's label (pointer jumping), so labels converge
in a number of rounds that grows with the logarithm of the component diameter in practice.  Each
round's labels are checkpointed to the session's checkpoint folder to keep the plan short, and
the loop stops when no label changes (counted on the cluster, not collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of ``edges`` with the smallest node id of its component.

    Returns ``node``, ``component`` and ``component_size``.  Edges are undirected; self-loops and
    repeated edges are harmless.  Ids compare by their natural (for text: plain binary) order.
    """
    shared_dir(edges.sparkSession)
    und = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
        .checkpoint()
    )
    labels = und.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offered = und.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = spread.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "node")
            .filter(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "component_size")
