"""Connected components of links by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has a and b (long, not NULL, in either order, repeats allowed); returns node and component.
    Each round merges every node with its smallest neighbour and keeps links between merged nodes, which
    at least halves the nodes that are left; it ends when no link is left.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = ends.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ends.groupBy("a").agg(F.min("b").alias("least"))
        merged = stored(nearest.select(F.col("a").alias("old"), F.least("a", "least").alias("new")), "merged")
        to_a, to_b = (merged.select(F.col("old").alias(x), F.col("new").alias(f"new_{x}")) for x in "ab")
        links = stored(
            links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
            "links",
        )
        labels = stored(
            labels.join(merged, labels.component == merged.old, "left").select("node", F.coalesce("new", "component").alias("component")),
            "labels",
        )
    return labels
