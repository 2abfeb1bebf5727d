"""Comparing packages over time: all signals side by side, and a forecast."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import date_lit, ts_lit, week_start

COUNTS = ("downloads", "new_stars", "new_forks", "mentions")
FORECAST_WEEKS = 4
#: Numbers of past weeks whose mean may serve as the forecast.
SPANS = (1, 2, 3, 4, 6, 8, 12)


def package_name(name: Column) -> Column:
    """The name under which package indexes, repositories and tools agree."""
    return F.regexp_replace(F.lower(name), "[-_.]+", "-")


def package_popularity(signals: dict[str, DataFrame], interest: DataFrame) -> DataFrame:
    """One row per package and week with any signal.

    ``signals`` maps each of ``COUNTS`` to rows (name, at, n); ``interest`` has
    (date, tool, popularity), one value a day.  Each signal is added up per
    week on its own, so only weekly rows meet.
    """
    keys = [package_name(F.col("name")).alias("name"), week_start("at").alias("week_start")]
    weekly = [rows.groupBy(*keys).agg(F.sum("n").alias(signal)) for signal, rows in signals.items()]
    weekly.append(interest.where("popularity is not null").groupBy(package_name(F.col("tool")).alias("name"), week_start("date").alias("week_start"))
                  .agg(F.avg("popularity").alias("search_interest")))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), weekly)
    return (together.where("name is not null and week_start is not null").groupBy("name", "week_start")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS], F.max("search_interest").alias("search_interest")))


def recent_weekly_counts(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Per project with downloads before ``as_of``: ``weeks``, its downloads in
    each of the weeks before that Monday, latest first."""
    before = F.floor(F.date_diff(F.date_sub(date_lit(as_of), 1), F.to_date("timestamp")) / 7)
    counts = F.array(*[F.count_if(before == i).cast("double") for i in range(max(SPANS) + FORECAST_WEEKS)])
    return (events.where((F.col("timestamp") < ts_lit(as_of.isoformat())) & F.col("project").isNotNull())
            .groupBy("project").agg(counts.alias("weeks")))


def _mean(first: int, span: int) -> Column:
    return F.aggregate(F.slice("weeks", first + 1, span), F.lit(0.0), lambda total, x: total + x) / span


def best_span(counts: DataFrame) -> int:
    """How many weeks to average: the span that would have forecast the latest
    known weeks best over all projects (one row reaches the driver)."""
    errors = [F.sum(sum((F.col("weeks")[i] - _mean(FORECAST_WEEKS, span)) ** 2 for i in range(FORECAST_WEEKS))).alias(str(span)) for span in SPANS]
    found = counts.agg(*errors).first()
    return min(SPANS, key=lambda span: (found[str(span)] or 0.0, -span))


def forecast_downloads(counts: DataFrame, as_of: dt.date, span: int) -> DataFrame:
    """Expected downloads of each project in each of the weeks from ``as_of`` on."""
    weeks = F.array(*[date_lit(as_of + dt.timedelta(weeks=i)) for i in range(FORECAST_WEEKS)])
    return counts.select("project", F.explode(weeks).alias("week_start"), _mean(0, span).alias("forecast"))
