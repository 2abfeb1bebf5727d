"""Download analytics jobs: the daily table, the weekly rollup and the reports.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame.  Report jobs take ``as_of``; left unset it is the data's own
refresh date (the latest download day), so a report always describes the
newest data rather than the wall clock.

The ``*_SQL`` constants state each result in plain SQL over the same tables
(DuckDB dialect); the test suite compares the jobs against them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.columns import date_lit, ts_lit
from uptake.operators import downloads as dl
from uptake.operators import reports as rp
from uptake.operators.nested import nested_to_json as to_json_cols
from uptake.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_downloads")


def _report_day(events: DataFrame, as_of: dt.date | str | None) -> dt.date | None:
    """The given date, or else the latest UTC download day (one value, read from one column)."""
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if as_of is not None:
        return as_of
    latest = events.agg(F.max("timestamp")).first()[0]
    return None if latest is None else latest.date()


def _recent(events: DataFrame, day: dt.date | None) -> DataFrame:
    """Events from the reports' first Monday on, as a plain time range that
    reaches the Parquet scan."""
    if day is None:
        return events.limit(0)
    monday = day - dt.timedelta(days=28)
    monday -= dt.timedelta(days=monday.weekday())
    return events.where(F.col("timestamp") >= ts_lit(monday.isoformat()))


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.daily_stats(_events(spark, data_dir))


def weekly_table(spark: SparkSession, data_dir: str, ordered: bool = False,
                 keys: list[str] | None = None) -> DataFrame:
    """Weekly rows computed from the raw events in one aggregation."""
    out = rp.weekly_from_events(_events(spark, data_dir), keys)
    return out.orderBy(*rp.WEEKLY_ORDER) if ordered else out


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads per day and eight dimensions with the digest id."""
    return daily_table(spark, data_dir)


def weekly_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-week rollup (the daily table's sums by week), ordered by week."""
    return weekly_table(spark, data_dir, ordered=True).select(*rp.WEEKLY_COLUMNS)


def refresh_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest download date in the daily table."""
    return rp.refresh_date(_events(spark, data_dir).select(F.to_date("timestamp").alias("download_date")))


def download_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All totals of the report selectors at once."""
    return rp.download_totals(_events(spark, data_dir))


DOWNLOAD_TOTALS_SQL = """
SELECT ['project_year', 'project', 'year', 'all'][1 + grouping(project, year)] AS level, project, year,
       CAST(count(*) AS BIGINT) AS downloads
FROM (SELECT project, year("timestamp") AS year FROM file_downloads)
GROUP BY GROUPING SETS ((project, year), (project), (year), ())
"""


def project_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (project, year) pairs for report selectors."""
    return rp.project_years(weekly_table(spark, data_dir, keys=["project", "year"]))


def monthly_downloads(spark: SparkSession, data_dir: str, project: str = "%",
                      year: str = "%") -> DataFrame:
    """Monthly downloads per project under project and year patterns."""
    return rp.monthly_downloads(weekly_table(spark, data_dir, keys=["project", "week_start_date"]),
                                project, year)


def recent_weeks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Week starts that count as the reports' last thirty days."""
    events = _events(spark, data_dir)
    day = _report_day(events, as_of)
    return rp.recent_weeks(rp.weekly_from_events(_recent(events, day), ["week_start_date"]), date_lit(day))


def _top(spark, data_dir, dim, as_of, k):
    events = _events(spark, data_dir)
    day = _report_day(events, as_of)
    weekly = rp.weekly_from_events(_recent(events, day), ["week_start_date", dim])
    return rp.top_dimension_values(weekly, dim, date_lit(day), k)


def _by_dim(spark, data_dir, dim, as_of, k):
    events = _events(spark, data_dir)
    day = _report_day(events, as_of)
    weekly = rp.weekly_from_events(_recent(events, day), ["project", "week_start_date", dim])
    return rp.downloads_by_dimension(weekly, dim, date_lit(day), k)


def top_python_versions(spark: SparkSession, data_dir: str, as_of=None, k: int = 6) -> DataFrame:
    """Top ``k`` Python minor versions by recent downloads."""
    return _top(spark, data_dir, "python_version", as_of, k)


def top_countries(spark: SparkSession, data_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """Top ``k`` countries by recent downloads."""
    return _top(spark, data_dir, "country_code", as_of, k)


def downloads_by_python_version(spark: SparkSession, data_dir: str, as_of=None,
                                k: int = 6) -> DataFrame:
    """Recent downloads per project for the top Python versions."""
    return _by_dim(spark, data_dir, "python_version", as_of, k).select(
        "project", "python_version", "total_downloads")


def downloads_by_country(spark: SparkSession, data_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """Recent downloads per project for the top countries."""
    return _by_dim(spark, data_dir, "country_code", as_of, k).select(
        "country_code", "project", "total_downloads")


def python_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of downloads per Python minor version across all projects."""
    return rp.python_version_share(
        weekly_table(spark, data_dir, keys=["week_start_date", "python_version"]))


def version_adoption(spark: SparkSession, data_dir: str, first_days: int = 7) -> DataFrame:
    """First day, first-week and total downloads of every project release."""
    return dl.version_adoption(_events(spark, data_dir), first_days)


def ci_download_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly downloads per project and the share made from CI systems."""
    return dl.ci_download_share(_events(spark, data_dir))


def python_minor_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw Python version strings and the minor version the reports use."""
    return dl.python_minor_versions(_events(spark, data_dir))


def daily_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest ids shared by more than one daily group."""
    return dl.daily_id_collisions(daily_table(spark, data_dir))


def approx_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct versions per project and day."""
    return dl.approx_distinct_versions(_events(spark, data_dir))


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct countries per project and week."""
    return dl.approx_country_reach(_events(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the input tables (DuckDB dialect).

WEEKLY_ROWS_SQL = """
SELECT project, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start_date,
       CAST(year("timestamp") AS BIGINT) AS year, file.version AS version, country_code,
       split_part(details.python, '.', 1) || '.' || split_part(details.python, '.', 2) AS python_version,
       CAST(count(*) AS BIGINT) AS weekly_download_sum
FROM file_downloads GROUP BY ALL
"""

WEEKLY_DOWNLOADS_SQL = WEEKLY_ROWS_SQL + " ORDER BY week_start_date"

REFRESH_DATE_SQL = """SELECT max(CAST("timestamp" AS DATE)) AS max_date FROM file_downloads"""

PROJECT_YEARS_SQL = f"""
WITH weekly AS ({WEEKLY_ROWS_SQL}) SELECT DISTINCT project, year FROM weekly
"""

MONTHLY_DOWNLOADS_SQL = f"""
WITH weekly AS ({WEEKLY_ROWS_SQL})
SELECT CAST(date_trunc('month', week_start_date) AS DATE) AS month,
       CAST(sum(weekly_download_sum) AS BIGINT) AS downloads, project
FROM weekly
WHERE project LIKE '%' AND CAST(year(week_start_date) AS VARCHAR) LIKE '%'
GROUP BY ALL ORDER BY downloads DESC
"""

_RECENT = f"""
weekly AS ({WEEKLY_ROWS_SQL}),
report_day AS (SELECT max(CAST("timestamp" AS DATE)) AS as_of FROM file_downloads),
recent AS (
  SELECT * FROM weekly
  WHERE week_start_date >= (SELECT CAST(date_trunc('week', as_of - INTERVAL 28 DAY) AS DATE)
                            FROM report_day))
"""

RECENT_WEEKS_SQL = f"""
WITH {_RECENT}
SELECT DISTINCT week_start_date FROM recent ORDER BY week_start_date DESC
"""


def _top_sql(dim: str, k: int) -> str:
    return f"""
WITH {_RECENT}
SELECT {dim}, CAST(sum(weekly_download_sum) AS BIGINT) AS total_downloads
FROM recent GROUP BY {dim}
ORDER BY total_downloads DESC, {dim} ASC NULLS LAST LIMIT {k}
"""


def _by_dim_sql(dim: str, k: int, cols: str) -> str:
    return f"""
WITH {_RECENT},
top AS (
  SELECT {dim}, sum(weekly_download_sum) AS total_downloads FROM recent GROUP BY {dim}
  ORDER BY total_downloads DESC, {dim} ASC NULLS LAST LIMIT {k})
SELECT {cols}
FROM (SELECT {dim}, project, CAST(sum(weekly_download_sum) AS BIGINT) AS total_downloads
      FROM recent WHERE {dim} IN (SELECT {dim} FROM top) GROUP BY {dim}, project)
ORDER BY total_downloads DESC
"""


TOP_PYTHON_VERSIONS_SQL = _top_sql("python_version", 6)
TOP_COUNTRIES_SQL = _top_sql("country_code", 5)
DOWNLOADS_BY_PYTHON_VERSION_SQL = _by_dim_sql(
    "python_version", 6, "project, python_version, total_downloads")
DOWNLOADS_BY_COUNTRY_SQL = _by_dim_sql("country_code", 5, "country_code, project, total_downloads")

PYTHON_MINOR_VERSIONS_SQL = """
SELECT details.python AS python,
       CASE WHEN details.python IS NULL THEN NULL
            ELSE concat(split_part(details.python, '.', 1), '.',
                        split_part(details.python, '.', 2)) END AS python_version,
       CAST(count(*) AS BIGINT) AS downloads
FROM file_downloads GROUP BY 1
"""


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads with the ``file`` struct as compact JSON text."""
    df = _events(spark, data_dir).select("timestamp", "project", "file")
    return to_json_cols(df, ["file"]).withColumnRenamed("file", "file_json")


NESTED_TO_JSON_SQL = """
SELECT "timestamp", project,
       CASE WHEN file IS NULL THEN NULL ELSE
         '{"filename":' || coalesce(to_json(file.filename)::VARCHAR, 'null') ||
         ',"project":' || coalesce(to_json(file.project)::VARCHAR, 'null') ||
         ',"version":' || coalesce(to_json(file.version)::VARCHAR, 'null') ||
         ',"type":' || coalesce(to_json(file.type)::VARCHAR, 'null') || '}' END AS file_json
FROM file_downloads
"""

PYTHON_VERSION_SHARE_SQL = f"""
WITH weekly AS ({WEEKLY_ROWS_SQL}),
v AS (SELECT week_start_date, python_version, sum(weekly_download_sum) AS downloads
      FROM weekly GROUP BY ALL)
SELECT week_start_date, python_version, CAST(downloads AS BIGINT) AS downloads,
       downloads / sum(downloads) OVER (PARTITION BY week_start_date) AS share
FROM v
"""

VERSION_ADOPTION_SQL = """
WITH d AS (SELECT project, file.version AS version, CAST("timestamp" AS DATE) AS day FROM file_downloads),
f AS (SELECT project, version, min(day) AS first_day FROM d GROUP BY ALL)
SELECT f.project, f.version, f.first_day,
       CAST(count(*) FILTER (WHERE d.day - f.first_day < 7) AS BIGINT) AS first_week_downloads,
       CAST(count(*) AS BIGINT) AS downloads
FROM d JOIN f ON d.project IS NOT DISTINCT FROM f.project AND d.version IS NOT DISTINCT FROM f.version
GROUP BY ALL
"""

CI_DOWNLOAD_SHARE_SQL = """
SELECT project, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start_date,
       CAST(count(*) AS BIGINT) AS downloads,
       CAST(count(*) FILTER (WHERE coalesce(details.ci, false)) AS BIGINT) AS ci_downloads,
       count(*) FILTER (WHERE coalesce(details.ci, false)) / count(*) AS ci_share
FROM file_downloads GROUP BY ALL
"""
