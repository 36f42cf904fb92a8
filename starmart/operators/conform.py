"""Conform a DataFrame to a declared schema: retype columns and fill omitted ones with defaults."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types.

    A column missing from ``df`` takes its default from ``defaults`` (or NULL); a column that is
    present keeps its values, explicit NULLs included.  Casting follows Spark's ANSI rules, so a
    value that cannot be converted fails the job instead of silently becoming NULL.
    """
    defaults = dict(defaults or {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)
