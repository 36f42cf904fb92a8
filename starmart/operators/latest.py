"""Pick one whole row per key by an explicit order.

Spark rows have no arrival order, so "the last delivery wins" needs an explicit ordering: the
order columns first, then tie-breaking columns, each compared with NULL lowest.  The winner is
found with ``max`` over a struct, which Spark aggregates partially on the map side: a key that
holds a third of all rows is reduced inside every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` then ``ties`` (NULL lowest); whole rows only.

    ``ties`` defaults to every other column in table order.  The result has the input's columns in
    the input's order.
    """
    keys = list(keys)
    order = list(order)
    if ties is None:
        ties = [c for c in df.columns if c not in keys and c not in order]
    ranked = list(order) + [c for c in ties if c not in order]
    rest = [c for c in df.columns if c not in keys and c not in ranked]
    fields = ranked + rest
    packed = F.struct(*[F.col(c) for c in fields]).alias("_row")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in fields]).select(
        *df.columns
    )
