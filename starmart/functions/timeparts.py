"""Zone-free time handling.

All warehouse times are local wall-clock times without a zone (``timestamp_ntz``).  Spark's
zoned parsers and ``date_trunc`` move times that fall into a daylight-saving gap, so parsing and
hour bucketing here are built from field arithmetic and never consult the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_MINUTE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(text: Column, positions: list[tuple[int, int]]) -> list[Column]:
    return [F.substring(text, start, length).cast("int") for start, length in positions]


def parse_timestamp(text: Column | str) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``; anything else gives NULL.

    Impossible dates (30 February, month 13, hour 25), other layouts, surrounding spaces and empty
    text all give NULL.  Times inside a spring clock-change gap are kept as written.
    """
    t = _c(text)
    y, mo, d, h, mi, s = _fields(t, [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)])
    ok = t.rlike(_DATETIME_RE) & (s < 60)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_iso_minute(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` text (forecast archive layout) into ``timestamp_ntz``."""
    t = _c(text)
    y, mo, d, h, mi = _fields(t, [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2)])
    return F.when(t.rlike(_ISO_MINUTE_RE), F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0)))


def valid_integer_text(text: Column | str) -> Column:
    """True when the text, stripped of surrounding spaces, is an optional minus sign and digits."""
    return F.coalesce(F.trim(_c(text)).rlike(r"^-?[0-9]+$"), F.lit(False))


def date_key(ts: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a date or timestamp."""
    t = _c(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def month_key(ts: Column | str) -> Column:
    """Integer ``yyyyMM`` of a date or timestamp."""
    t = _c(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def hour_bucket(ts: Column | str) -> Column:
    """Cut a ``timestamp_ntz`` down to its hour without any zone shift."""
    t = _c(ts)
    return F.try_make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def process_hours(start: Column | str, end: Column | str) -> Column:
    """Signed number of hour boundaries crossed from ``start`` to ``end``.

    Whole days between the two dates times 24, plus the end hour minus the start hour: 10:59 to
    11:01 is 1, 10:00 to 10:59 is 0, and an end before the start is negative.
    """
    a, b = _c(start), _c(end)
    return (F.datediff(F.to_date(b), F.to_date(a)) * 24 + F.hour(b) - F.hour(a)).cast("int")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock time, ignoring zones (a stable numeric key)."""
    t = _c(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t).cast("bigint")
