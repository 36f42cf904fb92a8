"""Flag text to boolean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_flag(c: Column | str) -> Column:
    """True only when the text, lower-cased with trailing spaces removed, is ``true``.

    Every other value - ``False``, ``1``, ``yes``, leading spaces, empty text or NULL - is false,
    so the result is never NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.rtrim(col)) == F.lit("true"), F.lit(False))
