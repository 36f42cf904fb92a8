"""Type 1 dimension maintenance: overwrite attributes in place, keep surrogate keys.

Plain Parquet tables accept no ``UPDATE`` or ``MERGE``, so the operator returns the table's next
state: untouched rows, updated rows (old key and insert date, new attributes and modified date)
and inserted rows (new keys above the current highest key).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys, key_stats


def type1_upsert(
    current: DataFrame | None,
    batch: DataFrame,
    natural_key: str,
    attributes: Sequence[str],
    key_col: str,
    load_ts: datetime,
    insert_col: str = "insert_date",
    modified_col: str = "modified_date",
) -> DataFrame:
    """Apply ``batch`` (one row per ``natural_key``) to ``current`` as a Type 1 upsert.

    Existing keys get every attribute overwritten and ``modified_col`` = ``load_ts`` even when
    nothing changed; new keys are inserted with both audit columns = ``load_ts``; rows absent from
    the batch are left as they are.  Natural keys compare exactly.
    """
    attributes = list(attributes)
    ts = F.lit(load_ts).cast("timestamp_ntz")
    columns = [key_col, natural_key, *attributes, insert_col, modified_col]
    b = batch.select(natural_key, *attributes)
    if current is None:
        inserted = assign_keys(b, natural_key, key_col, 0)
        return inserted.select(
            key_col, natural_key, *attributes, ts.alias(insert_col), ts.alias(modified_col)
        )
    cur = current.select(*columns)
    existing = cur.select(key_col, natural_key, insert_col)
    updated = b.join(existing, natural_key, "inner").select(
        key_col, natural_key, *attributes, insert_col, ts.alias(modified_col)
    )
    untouched = cur.join(b.select(natural_key), natural_key, "left_anti").select(*columns)
    fresh = b.join(cur.select(natural_key), natural_key, "left_anti")
    n_fresh, highest, _ = key_stats(fresh, cur, key_col)
    inserted = assign_keys(fresh, natural_key, key_col, highest).select(
        key_col, natural_key, *attributes, ts.alias(insert_col), ts.alias(modified_col)
    )
    return untouched.unionByName(updated).unionByName(inserted)


def split_new_existing(batch: DataFrame, current: DataFrame | None, natural_key: str) -> DataFrame:
    """Label each batch row ``insert`` or ``update`` by whether its key exists in ``current``."""
    if current is None:
        return batch.withColumn("action", F.lit("insert"))
    known = current.select(natural_key).distinct().withColumn("_known", F.lit(True))
    return batch.join(known, natural_key, "left").withColumn(
        "action", F.when(F.col("_known"), F.lit("update")).otherwise(F.lit("insert"))
    ).drop("_known")
