"""Line dedup against levelled, sorted runs of line hashes.

A run is a bucketed, sorted table of line keys with the document that holds each first.  A new batch
anti-joins the runs that exist, which are bucketed alike and so aren't shuffled again, and what is new
in it becomes the next run.  Runs of one level are compacted into one of the next level, so a key is
rewritten a logarithmic number of times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import WHITE_SPACE, new_folder, shuffle_partitions, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["k1", "k2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.length(bare) == F.octet_length(bare)  # lower() changes other letters than A-Z too
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


class LineRuns:
    """Runs of line keys in the shared folder; ``fanout`` runs of a level make one of the next."""

    def __init__(self, spark: SparkSession, fanout: int = 2, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or shuffle_partitions(spark)
        self.levels: list[list[DataFrame]] = []

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add the keys of a batch (k1, k2, owner) that no run has, each with its smallest owner."""
        firsts = lines.groupBy(*_KEY).agg(F.min("owner").alias("owner"))
        for level in self.levels:
            for run in level:
                firsts = firsts.join(run, _KEY, "left_anti")
        self._place(self._written(firsts), 0)

    def _written(self, keys: DataFrame) -> DataFrame:
        path = new_folder(self.spark, "line-run")
        name = path.rpartition("/")[2].replace("-", "_")
        (
            keys.select(*_KEY, "owner")
            .repartition(self.buckets, *_KEY)
            .write.bucketBy(self.buckets, *_KEY)
            .sortBy(*_KEY)
            .option("path", path)
            .saveAsTable(name)
        )
        return self.spark.table(name)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._place(self._written(merged), level + 1)


def dedup_lines(docs: DataFrame, least: int = 10, batches: int = 3) -> DataFrame:
    """Drop lines that a document with a smaller id holds too.

    Lines are parts between line feeds, compared by ``line_key``; keys shorter than ``least`` code
    points always stay, and so do all lines of the first document that holds a key.  ``docs`` is taken
    in ``batches`` ranges of ascending doc_id.  Returns doc_id, n_lines, n_dropped and kept (the text
    left) per row of ``docs``.  NULL text is one empty line; rows with a NULL doc_id come last and
    count as one document, and so do rows that share an id.
    """
    spark = docs.sparkSession
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    edges = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    lines = (
        texts.select(owner.alias("owner"), F.xxhash64("text").alias("row"), F.posexplode(F.split("text", "\n")))
        .select("owner", "row", F.col("pos").alias("line"), line_key(F.col("col")).alias("key"))
        .where(F.length("key") >= least)
        .select("owner", "row", "line", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))
    )
    lines = stored(lines, "line-keys")

    runs = LineRuns(spark)
    low = None
    for high in [*sorted(set(edges)), None]:
        batch = lines if low is None else lines.where(F.col("owner") > int(low))
        runs.add(batch if high is None else batch.where(F.col("owner") <= int(high)))
        low = high
    # A line stays where its key's first holder is its own document.
    dropped = (
        lines.join(runs.all(), [*_KEY, "owner"], "left_anti")
        .groupBy(F.col("owner").alias("_owner"), F.col("row").alias("_row"))
        .agg(F.collect_set("line").alias("gone"))
    )
    # The lines that stay are picked by their places, so a document's cost grows with its lines alone.
    places = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "gone")
    texts = texts.select("doc_id", owner.alias("_of"), F.xxhash64("text").alias("_hash"), F.split("text", "\n").alias("parts"))
    left = F.when(F.col("gone").isNull(), F.col("parts")).otherwise(F.transform(places, lambda i: F.get("parts", i)))
    return texts.join(dropped, (F.col("_of") == F.col("_owner")) & (F.col("_hash") == F.col("_row")), "left").select(
        "doc_id",
        F.size("parts").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(left, "\n").alias("kept"),
    )
