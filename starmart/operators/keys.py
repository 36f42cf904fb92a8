"""Surrogate keys that are stable under any partitioning.

A global ``row_number`` runs in one task and ``monotonically_increasing_id`` changes with the
partitioning.  Here rows are split into buckets by a deterministic function of the natural key,
numbered inside each bucket, and shifted by the running total of the sizes of earlier buckets.
Integer keys that must keep their order are cut into ranges of equal width, all others into a fixed
number of hash buckets, so the numbering follows the same rule at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_BUCKETS = 1024

#: Width of a range of integer ids.  A task takes many of them, so that tasks get about equally much.
_IDS_PER_RANGE = 20_000

#: Rows of a table as wide as the trip feed that a task sorts in memory.
_ROWS_PER_TASK = 500_000


def id_range(column: str) -> Column:
    """The range of consecutive integers in which an id lies."""
    return F.floor(F.col(column) / _IDS_PER_RANGE).cast("bigint")


def spread(df: DataFrame, column: str, rows: int | None = None) -> DataFrame:
    """Bring equal values of ``column`` into one task.

    The session says how many tasks there are, unless ``rows``, the size of ``df``, needs more to be sorted in memory.
    """
    tasks = (rows or 0) // _ROWS_PER_TASK
    return df.repartition(tasks, column) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df.repartition(column)


def range_offsets(sizes: DataFrame, group: str, size: str) -> DataFrame:
    """Per group, in ascending order, how many rows all groups before it have (``_offset``)."""
    before = F.sum(size).over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select(group, size, F.coalesce(before, F.lit(0)).alias("_offset"))


def max_key(df: DataFrame | None, key_col: str) -> int:
    """Highest existing key of a table, 0 when the table is absent or empty."""
    if df is None:
        return 0
    value = df.agg(F.max(F.col(key_col))).first()[0]
    return int(value) if value is not None else 0


def key_stats(new_rows: DataFrame, current: DataFrame | None, key_col: str, extra: DataFrame | None = None):
    """Row count of ``new_rows``, highest ``key_col`` of ``current`` and row count of ``extra``,
    computed in one job (a union of three narrow projections, then one aggregate)."""
    parts = [new_rows.select(F.lit(1).alias("_n"), F.lit(None).cast("bigint").alias("_k"), F.lit(0).alias("_x"))]
    if current is not None:
        parts.append(current.select(F.lit(0).alias("_n"), F.col(key_col).cast("bigint").alias("_k"), F.lit(0).alias("_x")))
    if extra is not None:
        parts.append(extra.select(F.lit(0).alias("_n"), F.lit(None).cast("bigint").alias("_k"), F.lit(1).alias("_x")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    row = union.agg(F.sum("_n"), F.max("_k"), F.sum("_x")).first()
    return int(row[0] or 0), int(row[1] or 0), int(row[2] or 0)


def assign_keys(
    df: DataFrame,
    natural_key: str,
    key_name: str,
    start_after: int = 0,
    ordered: bool = False,
    rows_per_bucket: int = 100_000,
) -> DataFrame:
    """Add ``key_name`` numbering the rows of ``df`` from ``start_after + 1`` with no gaps.

    ``natural_key`` must be unique in ``df``.  With ``ordered=True`` (numeric keys) the keys follow
    the natural key's ascending order, so the result equals a global ``row_number``; otherwise the
    order is a fixed hash order.  Either way the result does not depend on the partitioning.
    ``rows_per_bucket`` is the width of an ordered bucket in natural keys: narrow, so that buckets spread evenly
    over the tasks and each is sorted in memory.
    """
    natural = F.col(natural_key)
    bucket = F.floor(natural / rows_per_bucket) if ordered else F.pmod(F.xxhash64(natural), F.lit(_HASH_BUCKETS))
    with_bucket = df.withColumn("_bucket", bucket.cast("bigint"))
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the running total is a window over at most `buckets` rows.
    offsets = range_offsets(sizes, "_bucket", "_size").drop("_size")
    numbered = with_bucket.join(offsets, "_bucket").withColumn(
        key_name,
        (
            F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(natural_key)))
            + F.col("_offset")
            + F.lit(start_after)
        ).cast("bigint"),
    )
    return numbered.drop("_bucket", "_offset")
