"""Mixing sources to target weights without sorting documents.

Every document has a pick, a hash of its id.  A source's budget becomes a threshold: documents with a
pick below it are taken once more than the others.  The threshold is found from histograms of words
by source and leading bits of the pick; each further histogram covers only the bucket in which the
budget runs out, so the sums stay small whatever the size of the corpus or of one source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored, word_count

_PICK_BITS = 60
_LEVEL_BITS = 12


def pick(doc_id: Column) -> Column:
    """A fixed pseudo-random number of 60 bits per document id (NULL has one too)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - _PICK_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Target words per source: shares of the total by weight, at most ``most`` times the source's size.

    Sources take the weights in turn, in code point order with NULL last.  With caps c and weights w
    the fair level is the largest (total - caps before) / (weights from here on) over the sources in
    order of c / w, which is where resharing the excess ends.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
        .withColumn("_cap", F.col("source_size") * float(most))
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.col("_left") / F.sum("_weight").over(after)).over(everywhere))
        .select("source", "source_size", F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))
    )


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes over it, and the pick below which a document is taken once more.

    ``sizes`` has source, size and pick per document.  Ends when the bucket in which the budget runs
    out holds picks of one value only, which is one document unless ids repeat; it is taken if that
    brings the sum nearer to the target.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(
        targets.withColumn("copies", copies.cast("long"))
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long"))
        .withColumn("open", F.col("left") > 0),
        "mix-budgets",
    )
    for shift in range(_PICK_BITS - _LEVEL_BITS, -1, -_LEVEL_BITS):
        edge = state.where("open").select(F.col("source").alias("_source"), F.col("below").alias("_edge"), "left")
        inside = sizes.join(edge, sizes.source.eqNullSafe(edge._source)).where(
            F.shiftright("pick", shift + _LEVEL_BITS) == F.shiftright("_edge", shift + _LEVEL_BITS)
        )
        buckets = inside.groupBy("_source", "left", F.shiftright("pick", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("pick").alias("low"), F.max("pick").alias("high")
        )
        running = Window.partitionBy("_source").orderBy("bucket")
        last = F.col("low") == F.col("high")
        over = (
            buckets.withColumn("reach", F.sum("words").over(running))
            .where(F.col("reach") > F.col("left"))
            .groupBy("_source")
            .agg(F.min_by(F.struct("left", "words", "reach", "low", "high", "bucket"), "bucket").alias("b"))
            .select("_source", "b.*")
            .select(
                "_source",
                (F.col("left") - F.col("reach") + F.col("words")).alias("_left"),
                F.when(last & (F.col("reach") - F.col("left") <= F.col("words") / 2), F.col("high") + 1)
                .when(last, F.col("low"))
                .otherwise(F.shiftleft("bucket", shift))
                .alias("_below"),
                (~last).alias("_open"),
            )
        )
        # A budget that no bucket exceeds takes the whole range.
        whole = F.shiftleft(F.shiftright("below", shift + _LEVEL_BITS) + 1, shift + _LEVEL_BITS)
        state = stored(
            state.join(over, state.source.eqNullSafe(over._source), "left").select(
                "source", "source_size", "target", "copies",
                F.coalesce("_left", "left").alias("left"),
                F.when(F.col("open"), F.coalesce("_below", whole)).otherwise(F.col("below")).alias("below"),
                (F.col("open") & F.coalesce("_open", F.lit(False))).alias("open"),
            ),
            "mix-budgets",
        )
        if state.where("open").isEmpty():
            break
    return state.select("source", "source_size", "target", "copies", "below")


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words; 0 for NULL text), source_size, target and times (0 to
    ``most``) per row of ``docs``; other columns are ignored.  An empty table gives an empty result;
    repeated rows are taken together.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), pick(F.col("doc_id")).alias("pick")),
        "mix-sizes",
    )
    limits = thresholds(sizes, source_targets(sizes, weights, most)).withColumnRenamed("source", "_source")
    return sizes.join(limits, sizes.source.eqNullSafe(limits._source)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("copies") + (F.col("pick") < F.col("below")).cast("long")).alias("times"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The rows of ``docs`` repeated as often as the mix takes them, with their own columns only."""
    sizes = stored(
        docs.select("source", word_count(F.col("text")).alias("size"), pick(F.col("doc_id")).alias("pick")), "mix-sizes"
    )
    limits = thresholds(sizes, source_targets(sizes, weights, most)).select(
        F.col("source").alias("_mix_source"), F.col("copies").alias("_mix_copies"), F.col("below").alias("_mix_below")
    )
    times = (F.col("_mix_copies") + (pick(docs["doc_id"]) < F.col("_mix_below")).cast("long")).cast("int")
    return (
        docs.join(limits, docs["source"].eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(True), times)))
        .select(*(docs[c] for c in docs.columns))
    )
