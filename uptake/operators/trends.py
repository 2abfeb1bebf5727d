"""Search-interest series: wide fetches melted to long form, latest value kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import date_lit


def trends_long(wide: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """One row per fetched row and tool column: ``(fetched_at, date, tool,
    popularity)``; ``isPartial`` is dropped and NULL values stay as rows."""
    return (wide.select("fetched_at", "date", *[F.col(k).cast("long").alias(k) for k in keywords])
            .unpivot(["fetched_at", "date"], list(keywords), "tool", "popularity"))


def latest_trends(long: DataFrame, start, today) -> DataFrame:
    """Per (date, tool) with ``start <= date <= today``: the popularity of the most
    recent fetch (NULL kept).  Nothing loads when the cursor is already today.
    ``max_by`` is combined per task before the shuffle."""
    if start == today:
        return long.limit(0).select("date", "tool", "popularity")
    return latest_values(long.where((F.col("date") >= date_lit(start)) & (F.col("date") <= date_lit(today))))


def latest_values(long: DataFrame) -> DataFrame:
    """Per (date, tool) the popularity of the most recent fetch (NULL kept)."""
    return (long.groupBy("date", "tool")
            .agg(F.max_by(F.struct("popularity"), F.col("fetched_at")).alias("_v"))
            .select("date", "tool", F.col("_v.popularity").alias("popularity")))
