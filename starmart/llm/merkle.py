"""Merkle manifest: one digest that vouches for a whole dataset, and a short proof for each document.

The documents of a source, in ascending order of their ids, are the leaves of a tree in which 16 consecutive
nodes become one.  The roots of all sources, in order of the sources, are the leaves of one more tree, whose
root stands for the dataset.  Only every second level is stored.  A proof lists, level by level, the other
nodes of each run on the way to the root; the levels in between are computed again from the stored nodes
below them, 256 at a time, and dropped.

NULLs are values of their own: they change a digest, and a NULL source is a source.  Documents with equal ids
(or none) are ordered by their digests.  An empty dataset has neither a root nor proofs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import numbered, stored

#: Nodes that become one node of the next level.
RUN = 16
#: Levels from one stored level to the next: the one above the stored nodes, and the next one stored.
STRIDE = 2
_HEX = 64


def digest(text: Column) -> Column:
    """SHA-256 of UTF-8 text in lowercase hexadecimal digits."""
    return F.sha2(text, 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values in which neither NULLs nor shifted borders go unnoticed."""
    as_text = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in as_text]))


def siblings(path: Column) -> Column:
    """The digests of a proof, joined from the leaf's run up to the root's."""
    others = lambda step: F.concat(F.substr(step["run"], F.lit(1), step["place"] * _HEX), F.substr(step["run"], (step["place"] + 1) * _HEX + 1))
    return F.array_join(F.transform(path, others), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the other nodes of its proof lead to."""
    put_in = lambda node, step: F.concat(
        F.substr(step["run"], F.lit(1), step["place"] * _HEX), node, F.substr(step["run"], (step["place"] + 1) * _HEX + 1)
    )
    return F.aggregate(path, leaf, lambda node, step: digest(put_in(node, step)))


@dataclass
class Forest:
    """Trees over groups of rows.

    ``levels`` are the stored levels from the leaves up, with a row (tree, place, count, nodes) for each subtree:
    ``nodes`` are its nodes at this level, ``count`` those of the whole tree.  ``roots`` holds (tree, node).
    """

    levels: list[DataFrame]
    roots: DataFrame


def _fewer(count: Column, levels: int) -> Column:
    """Nodes of a tree that are left some levels further up."""
    return F.ceil(count / F.lit(RUN**levels)).cast("long")


def _joined(nodes: Column, count: Column) -> Column:
    """A subtree's nodes on the level above, run by run.  A tree's root stays as it is."""
    last = ((F.size(nodes) - 1) / RUN).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: digest(F.array_join(F.slice(nodes, i * RUN + 1, F.lit(RUN)), "")))
    return F.when(count > 1, runs).otherwise(nodes)


def grow(leaves: DataFrame, order: list[str]) -> Forest:
    """Build a tree over the rows of each ``tree``, in the given order; ``node`` is a row's digest.

    All other columns of ``leaves`` are kept with the leaves.
    """
    nodes = numbered(leaves, ["tree"], order)
    levels = []
    while True:
        inside = [c for c in nodes.columns if c not in ("tree", "place", "count")]
        subtree = F.floor(F.col("place") / RUN**STRIDE).alias("place")
        blocks = nodes.groupBy("tree", subtree).agg(
            F.first("count").alias("count"), F.sort_array(F.collect_list(F.struct("place", *inside))).alias("nodes")
        )
        levels.append(stored(blocks, "manifest-level"))
        count = F.col("count")
        halfway = levels[-1].select("tree", "place", "count", _joined(F.col("nodes.node"), count).alias("nodes"))
        top = F.when(_fewer(count, 1) > 1, digest(F.array_join("nodes", ""))).otherwise(F.col("nodes")[0])
        nodes = halfway.select("tree", "place", top.alias("node"), _fewer(count, STRIDE).alias("count"))
        if nodes.where("count > 1").isEmpty():
            return Forest(levels, nodes.select("tree", "node"))


def proofs(forest: Forest, roots: DataFrame) -> DataFrame:
    """Each leaf's columns with ``path``: the runs of nodes from its own one up, and its place in each.

    ``roots`` holds each tree's name and the ``path`` on from its root; further columns are passed on.
    """
    found = roots.withColumn("place", F.lit(0).cast("long"))
    passed = [c for c in roots.columns if c not in ("tree", "path")]
    for level in reversed(forest.levels):
        above = found.select(F.col("tree").alias("its_tree"), F.col("place").alias("its_place"), "path", *passed)
        found = level.join(above, F.col("tree").eqNullSafe(F.col("its_tree")) & (F.col("place") == F.col("its_place")))
        for depth in reversed(range(STRIDE)):
            width = RUN**depth
            parts = F.transform(
                F.sequence(F.lit(0), ((F.size("nodes") - 1) / width).cast("int")), lambda i: F.slice("nodes", i * width + 1, F.lit(width))
            )
            run = F.array_join(_joined(F.col("nodes.node"), F.col("count")) if depth else F.col("nodes.node"), "")
            found = found.select("tree", "count", "path", *passed, run.alias("run"), F.posexplode(parts).alias("at", "nodes"))
            step = F.array(F.struct(F.col("at").alias("place"), "run"))
            path = F.when(_fewer(F.col("count"), depth) > 1, F.concat(step, "path")).otherwise(F.col("path"))
            found = found.select("tree", "count", path.alias("path"), *passed, "nodes")
        found = found.select("tree", "path", *passed, F.col("nodes")[0].alias("leaf")).select("tree", "path", *passed, "leaf.*")
    return found.drop("place")


def prove(docs: DataFrame, *carried: str) -> DataFrame:
    """Store a manifest of ``docs`` and return (doc_id, leaf, subroot, root, path) for each of them.

    ``docs`` needs doc_id, source, lang, n_chars and text.  Columns named in ``carried`` come along.
    """
    leaf = row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    leaves = stored(docs.select(F.col("source").alias("tree"), "doc_id", leaf.alias("node"), *carried), "manifest-leaves")
    sources = grow(leaves, ["doc_id", "node"])
    dataset = grow(sources.roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), ["source"])
    start = dataset.roots.select("tree", F.col("node").alias("root"), F.array().cast("array<struct<place:int,run:string>>").alias("path"))
    subroots = proofs(dataset, start).select(F.col("source").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    return proofs(sources, subroots).select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "path", *carried)
