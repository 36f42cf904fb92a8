"""Dimension lookups that never change the fact's row count.

A lookup is a left equi-join to a dimension that is unique on its lookup columns.  The join
type is left to Spark, which broadcasts a dimension by its size and splits skewed keys otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    key_col: str,
    as_name: str,
) -> DataFrame:
    """Add ``as_name`` = ``dim.key_col`` where ``df.left == dim.right`` for every pair in ``on``.

    A miss, including a NULL lookup value, gives NULL.  ``dim`` must be unique on its lookup
    columns, so the row count of ``df`` never changes.
    """
    renamed = [(left, f"_lk_{as_name}_{i}") for i, (left, _) in enumerate(on)]
    side = dim.select(
        *[F.col(right).alias(alias) for (_, right), (_, alias) in zip(on, renamed)],
        F.col(key_col).alias(as_name),
    )
    cond = None
    for left, alias in renamed:
        c = df[left] == side[alias]
        cond = c if cond is None else cond & c
    joined = df.join(side, cond, "left")
    return joined.drop(*[alias for _, alias in renamed])
