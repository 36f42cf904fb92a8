"""Intermediate tables in the shared folder, and the names of columns that operators add."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[ \t-\r]+"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage, survives lost executors and gives the planner the table's real size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its group, from 0 in the given order, and the group's ``count`` of rows.

    Rows are cut into sorted ranges and shifted by what earlier ranges hold, so no group has to fit in a task.
    Rows that are equal in ``order`` get places in any order.
    """
    keys = [*group, *order]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    ranges = stored(ranges, "numbered").withColumn("_range", F.shiftright("_row", 33))
    sizes = ranges.groupBy(*group, "_range").agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("size"))
    of_group = Window.partitionBy(*map(F.col, group)) if group else Window.partitionBy(F.lit(0))
    before = F.sum("size").over(of_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select(
        *[F.col(g).alias(f"_{g}") for g in group],
        F.col("_range").alias("_its_range"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("_shift"),
        F.sum("size").over(of_group).alias("count"),
    )
    same = F.col("_range") == F.col("_its_range")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return ranges.join(shifts, same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "count")


def least_rows(rows: DataFrame, pick: str, most: int) -> list[Row]:
    """The ``most`` rows with the smallest ``pick``, a column of evenly spread hashes.

    Rows far above the expected limit are left out first, so that all tasks together send the driver about
    twice what it keeps.
    """
    total = rows.count()
    if total > 2 * most:
        rows = rows.where(F.col(pick) < int(2**64 * (2 * most / total)) - 2**63)
    return rows.orderBy(pick, *[c for c in rows.columns if c != pick]).limit(most).collect()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, WHITE_SPACE_RUN))).otherwise(0).cast("long")
