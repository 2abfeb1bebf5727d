"""Dashboard report queries over the daily and weekly tables.

Every report reads the weekly rollup, which is itself a small aggregate of the
daily table.  The "recent weeks" sub-select of the dashboards is a plain range
filter on the same table (no self-join).  Top-k rankings aggregate to one row
per dimension value and keep ``k`` rows with ``TakeOrderedAndProject``; only
those ``k`` values are broadcast into the semi join, so the broadcast side is
bounded by ``k`` whatever the data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import date_lit, like_pattern, month_start, week_start
from uptake.operators.downloads import download_dimensions

WEEKLY_KEYS = ["project", "week_start_date", "year", "version", "country_code", "python_version"]
#: By week; the other keys break ties, so a week's rows can spread over many tasks.
WEEKLY_ORDER = ["week_start_date", *[k for k in WEEKLY_KEYS if k != "week_start_date"]]
WEEKLY_COLUMNS = WEEKLY_KEYS + ["weekly_download_sum"]


def weekly_downloads(daily: DataFrame, ordered: bool = True) -> DataFrame:
    """Roll daily counts up to Monday weeks; ``year`` is the calendar year of the
    day, so a week spanning New Year yields a row for each year."""
    out = (daily.groupBy(
        F.col("project"),
        week_start("download_date").alias("week_start_date"),
        F.year("download_date").cast("long").alias("year"),
        F.col("version"), F.col("country_code"), F.col("python_version"))
        .agg(F.sum("daily_download_sum").cast("long").alias("weekly_download_sum")))
    return out.orderBy(*WEEKLY_ORDER) if ordered else out


def weekly_from_events(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Weekly rows straight from raw events, at the weekly grain or a coarser
    one (``keys`` a subset of the weekly keys).

    Counting events per week gives the same sums as counting per day and then
    summing days, so a report that reads raw events needs one aggregation
    (one shuffle, combined map-side) instead of a chain of three.
    """
    keys = keys or WEEKLY_KEYS
    dims = download_dimensions(events).select(
        "*", week_start("download_date").alias("week_start_date"),
        F.year("download_date").cast("long").alias("year"))
    return dims.groupBy(*keys).agg(F.count(F.lit(1)).alias("weekly_download_sum"))


def refresh_date(daily: DataFrame) -> DataFrame:
    """One row: the latest download date (NULL when there are no rows)."""
    return daily.agg(F.max("download_date").alias("max_date"))


def project_years(weekly: DataFrame) -> DataFrame:
    """Distinct (project, year) pairs; year is the day's calendar year."""
    return weekly.select("project", "year").distinct()


def download_totals(events: DataFrame) -> DataFrame:
    """Downloads by project and year, by project, by year and overall, told apart by ``level``.

    The events are counted once, by project and calendar year; the other levels
    add these counts up.  NULL is a project of its own.  ``all`` has a row even
    without any event.
    """
    counts = events.groupBy("project", F.year(F.to_date("timestamp")).cast("long").alias("year")).agg(F.count("*").alias("n"))
    nothing = events.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("project"), F.lit(None).cast("long").alias("year"), F.lit(0).cast("long").alias("n"))
    both = counts.withColumn("real", F.lit(True)).unionByName(nothing.withColumn("real", F.lit(False)))
    level = F.element_at(F.array(*map(F.lit, ["project_year", "project", "year", "all"])), F.col("grouping") + 1)
    totals = both.groupingSets([["project", "year"], ["project"], ["year"], []], "project", "year").agg(
        F.grouping_id("project", "year").cast("int").alias("grouping"), F.sum("n").alias("downloads"), F.max("real").alias("real"))
    return totals.where("real or grouping = 3").select(level.alias("level"), "project", "year", "downloads")


def filter_project_year(weekly: DataFrame, project: str = "%", year: str = "%") -> DataFrame:
    """Keep weekly rows whose project matches the ``LIKE`` pattern and whose week
    start's year, as text, matches the year pattern."""
    return weekly.where(
        like_pattern("project", project)
        & like_pattern(F.year("week_start_date").cast("string"), year))


def monthly_downloads(weekly: DataFrame, project: str = "%", year: str = "%") -> DataFrame:
    """Downloads by month of the week start and project, largest first.  A week
    is credited whole to the month in which it starts."""
    return (filter_project_year(weekly, project, year)
            .groupBy(month_start("week_start_date").alias("month"), F.col("project"))
            .agg(F.sum("weekly_download_sum").cast("long").alias("downloads"))
            .select("month", "downloads", "project")
            .orderBy(F.desc("downloads"), "month", F.asc_nulls_last("project")))


def as_of_column(daily_or_weekly: DataFrame, as_of: dt.date | str | None,
                 date_col: str = "week_start_date") -> Column:
    """The report date as a column: the given date, or else the data's own
    refresh date (its latest date) as a scalar subquery."""
    if as_of is not None:
        return date_lit(as_of)
    return daily_or_weekly.agg(F.max(date_col)).scalar()


def recent_cutoff(as_of: Column) -> Column:
    """Monday on or before ``as_of`` minus 28 days: the reports' "last 30 days"."""
    return week_start(F.date_sub(as_of, 28))


def recent_rows(weekly: DataFrame, as_of: Column) -> DataFrame:
    """Weekly rows whose week starts on or after the cut-off (no upper bound)."""
    return weekly.where(F.col("week_start_date") >= recent_cutoff(as_of))


def recent_weeks(weekly: DataFrame, as_of: Column) -> DataFrame:
    """Distinct recent week starts, newest first (up to five weeks)."""
    return (recent_rows(weekly, as_of).select("week_start_date").distinct()
            .orderBy(F.desc("week_start_date")))


def top_dimension_values(weekly: DataFrame, dim: str, as_of: Column, k: int) -> DataFrame:
    """The ``k`` values of ``dim`` with most recent downloads across all projects;
    NULL is a value and may take a place; ties by value, NULL last."""
    return (recent_rows(weekly, as_of)
            .groupBy(dim).agg(F.sum("weekly_download_sum").cast("long").alias("total_downloads"))
            .orderBy(F.desc("total_downloads"), F.asc_nulls_last(dim))
            .limit(k))


def downloads_by_dimension(weekly: DataFrame, dim: str, as_of: Column, k: int) -> DataFrame:
    """Recent downloads per project and ``dim`` value, restricted to the top-``k``
    values overall.  A NULL among the top values is dropped by the membership
    test, leaving ``k - 1`` values, as the dashboards do."""
    # The ranking is made from the breakdown, so both come from one aggregation.
    parts = (recent_rows(weekly, as_of).groupBy(dim, "project")
             .agg(F.sum("weekly_download_sum").cast("long").alias("total_downloads")))
    top = (parts.groupBy(dim).agg(F.sum("total_downloads").alias("_all"))
           .orderBy(F.desc("_all"), F.asc_nulls_last(dim)).limit(k))
    out = parts.join(F.broadcast(top.select(dim).where(F.col(dim).isNotNull())), on=dim, how="left_semi")
    return out.orderBy(F.desc("total_downloads"), dim, F.asc_nulls_last("project"))


def python_version_share(weekly: DataFrame) -> DataFrame:
    """Each Python minor version's share of all downloads per week (NULL, an
    unknown client, is a version of its own): the adoption curve of Python
    releases across every project.  Week totals are an aggregate joined back,
    one row per week."""
    by_version = (weekly.groupBy("week_start_date", "python_version")
                  .agg(F.sum("weekly_download_sum").cast("long").alias("downloads")))
    totals = weekly.groupBy("week_start_date").agg(F.sum("weekly_download_sum").alias("_total"))
    return (by_version.join(totals, "week_start_date")
            .select("week_start_date", "python_version", "downloads",
                    (F.col("downloads") / F.col("_total")).alias("share")))
