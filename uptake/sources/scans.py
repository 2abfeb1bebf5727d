"""Range scans over the download event log.

Each scan is a filter on the source DataFrame written so that Catalyst pushes
it into the Parquet reader: an equality on the project and a literal time
range, both visible in ``PushedFilters`` and usable against row-group
statistics.  Calendar-day bounds are rewritten as a timestamp range for the
same reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import ts_lit


def _as_datetime(v) -> dt.datetime:
    return dt.datetime.fromisoformat(v) if isinstance(v, str) else v


def _as_date(v) -> dt.date:
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def scan_project_range(src: DataFrame, project: str, start, end=None,
                       ts_col: str = "timestamp") -> DataFrame:
    """One project's events with ``start <= ts < end``; ``end`` defaults to the
    24 hours from ``start``.  Identical rows are all kept."""
    start = _as_datetime(start)
    end = _as_datetime(end) if end is not None else start + dt.timedelta(days=1)
    return src.where((F.col("project") == F.lit(project))
                     & (F.col(ts_col) >= ts_lit(start)) & (F.col(ts_col) < ts_lit(end)))


def scan_projects_window(src: DataFrame, projects: list[str], start, end,
                         ts_col: str = "timestamp") -> DataFrame:
    """Events of the listed projects with ``start <= ts < end``."""
    names = sorted(set(projects))
    return src.where(F.col("project").isin(names)
                     & (F.col(ts_col) >= ts_lit(_as_datetime(start)))
                     & (F.col(ts_col) < ts_lit(_as_datetime(end))))


def calendar_range(first, last) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range covering calendar days ``first..last``."""
    first, last = _as_date(first), _as_date(last)
    return (dt.datetime.combine(first, dt.time()),
            dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))


def scan_calendar_days(src: DataFrame, project: str, first, last,
                       ts_col: str = "timestamp") -> DataFrame:
    """One project's events on calendar days ``first`` to ``last``, both included."""
    lo, hi = calendar_range(first, last)
    return src.where((F.col("project") == F.lit(project))
                     & (F.col(ts_col) >= ts_lit(lo)) & (F.col(ts_col) < ts_lit(hi)))
