"""Mixed Type 1 / Type 2 dimension maintenance.

Changes to Type 2 attributes close the open version and open a new one with a new surrogate key;
changes to Type 1 attributes alone overwrite the open version in place.  One load time is used for
both ends, so a station's versions form gapless ``[start, end)`` ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys, key_stats


def _any_differs(attrs: Sequence[str], prefix: str) -> Column:
    if not attrs:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(prefix + a)) for a in attrs])


def scd_classify(
    open_versions: DataFrame | None,
    batch: DataFrame,
    natural_key: str,
    type2: Sequence[str],
    type1: Sequence[str],
) -> DataFrame:
    """Add ``change_type`` to each batch row: new, historical, in_place or unchanged.

    Attributes compare exactly and NULL equals NULL.  ``open_versions`` holds one row per key.
    """
    attrs = list(type2) + list(type1)
    if open_versions is None:
        return batch.withColumn("change_type", F.lit("new"))
    cur = open_versions.select(
        natural_key, F.lit(True).alias("_has_open"), *[F.col(a).alias("_cur_" + a) for a in attrs]
    )
    joined = batch.join(cur, natural_key, "left")
    change = (
        F.when(F.col("_has_open").isNull(), F.lit("new"))
        .when(_any_differs(type2, "_cur_"), F.lit("historical"))
        .when(_any_differs(type1, "_cur_"), F.lit("in_place"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("change_type", change).drop("_has_open", *["_cur_" + a for a in attrs])


def scd_mixed_apply(
    current: DataFrame | None,
    batch: DataFrame,
    natural_key: str,
    type2: Sequence[str],
    type1: Sequence[str],
    key_col: str,
    load_ts: datetime,
    start_col: str = "effective_start_date",
    end_col: str = "effective_end_date",
    current_col: str = "is_current",
    insert_col: str = "insert_date",
    modified_col: str = "modified_date",
) -> DataFrame:
    """Next state of a mixed Type 1 / Type 2 dimension after one batch (one row per key).

    * new key: an open version starting at ``load_ts``;
    * Type 2 change: the open version is closed (end = ``load_ts``, not current, old values kept)
      and an open version with all batch values starts at ``load_ts``;
    * Type 1 change only: the open version's Type 1 attributes are overwritten;
    * otherwise, and for keys absent from the batch, nothing changes.

    Audit columns: opened versions get both set to ``load_ts``; closed and overwritten versions
    get ``modified_col`` = ``load_ts``.
    """
    attrs = list(type2) + list(type1)
    columns = [key_col, natural_key, *attrs, start_col, end_col, current_col, insert_col, modified_col]
    ts = F.lit(load_ts).cast("timestamp_ntz")
    b = batch.select(natural_key, *attrs)

    def open_new(rows: DataFrame, after: int, count: int | None = None) -> DataFrame:
        return assign_keys(rows, natural_key, key_col, after).select(
            key_col, natural_key, *attrs, ts.alias(start_col),
            F.lit(None).cast("timestamp_ntz").alias(end_col), F.lit(True).alias(current_col),
            ts.alias(insert_col), ts.alias(modified_col),
        )

    if current is None:
        return open_new(b, 0)
    cur = current.select(*columns)
    closed_history = cur.filter(~F.col(current_col))
    open_rows = cur.filter(F.col(current_col))
    routed = scd_classify(open_rows, b, natural_key, type2, type1)
    routes = routed.select(natural_key, "change_type")
    # A new version must start after the one it closes, or versions would overlap: a batch
    # older than the dimension's state is refused instead of rewriting history out of order.
    stale_rows = (
        routes.filter(F.col("change_type") == "historical")
        .join(open_rows.select(natural_key, start_col), natural_key)
        .filter(F.col(start_col) >= ts)
    )
    to_open = routed.filter(F.col("change_type").isin("new", "historical")).select(natural_key, *attrs)
    n_open, highest, stale = key_stats(to_open, cur, key_col, stale_rows)
    if stale:
        raise ValueError(f"batch loaded at {load_ts} changes history that starts at or after it")

    open_routed = open_rows.join(routes, natural_key, "left")
    kept = open_routed.filter(
        F.col("change_type").isNull() | F.col("change_type").isin("unchanged", "new")
    ).select(*columns)
    closed = open_routed.filter(F.col("change_type") == "historical").select(
        key_col, natural_key, *attrs, start_col, ts.alias(end_col), F.lit(False).alias(current_col),
        insert_col, ts.alias(modified_col),
    )
    batch_type1 = b.select(natural_key, *[F.col(a).alias("_new_" + a) for a in type1])
    overwritten = (
        open_routed.filter(F.col("change_type") == "in_place")
        .join(batch_type1, natural_key, "inner")
        .select(
            key_col,
            natural_key,
            *[F.col("_new_" + a).alias(a) if a in type1 else F.col(a) for a in attrs],
            start_col,
            end_col,
            current_col,
            insert_col,
            ts.alias(modified_col),
        )
    )
    opened = open_new(to_open, highest, n_open)
    return (
        closed_history.unionByName(kept)
        .unionByName(closed)
        .unionByName(overwritten)
        .unionByName(opened)
    )
