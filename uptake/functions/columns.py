"""Column expressions used across the jobs.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def python_minor(c: Column | str) -> Column:
    """Minor Python version from a version text: ``3.11.4`` -> ``3.11``.

    Text before the first dot, a dot, text between the first and second dot;
    a missing part is empty (``3`` -> ``3.``, empty -> ``.``).  NULL stays NULL.
    Versions stay text, so ``3.10`` and ``3.1`` differ.
    """
    c = as_col(c)
    dot = F.lit(".")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.split_part(c, dot, F.lit(1)), dot, F.split_part(c, dot, F.lit(2))))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the non-NULL values joined by ``|``.

    NULLs are skipped, so values shifting between positions collide; the digest
    is a label, never a merge key.
    """
    return F.md5(F.concat_ws("|", *[as_col(c).cast("string") for c in cols]))


def week_start(d: Column | str) -> Column:
    """Monday on or before a date (or timestamp), as a date."""
    return F.trunc(F.to_date(as_col(d)), "week")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(F.to_date(as_col(d)), "month")


def utc_from_iso(c: Column | str) -> Column:
    """Parse ISO-8601 text with a zone (``...Z`` or an offset) to a UTC wall-clock
    ``timestamp_ntz``.  Unparsable or NULL text gives NULL.  Independent of the
    session time zone: the instant is counted from the epoch and never passes
    through local time, where an hour repeats when clocks go back.
    """
    micros = F.unix_micros(F.try_to_timestamp(as_col(c)))
    return (ts_lit("1970-01-01T00:00:00")
            + F.expr("INTERVAL '0 00:00:00.000001' DAY TO SECOND") * micros)


def ts_lit(value: dt.datetime | str | None) -> Column:
    """A zone-less timestamp literal, built from text so that neither the
    Python process's nor the session's time zone can shift it."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def like_pattern(c: Column | str, pattern: str) -> Column:
    """SQL ``LIKE`` with ``%`` and ``_`` wildcards, case-sensitive; a NULL value
    never matches.  Backslash is the escape character."""
    return F.coalesce(as_col(c).like(pattern), F.lit(False))


def ceil_div(a: Column | str, b: int) -> Column:
    """Integer ceiling division for non-negative ``a``."""
    a = as_col(a)
    return F.floor((a + F.lit(b - 1)) / F.lit(b)).cast("long")
