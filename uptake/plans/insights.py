"""Reports that set adoption signals side by side.

The ``*_SQL`` constants state the results in plain SQL over the same tables
(DuckDB dialect); the test suite compares the jobs against them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import audience
from uptake.operators import github as gh
from uptake.operators import hackernews as hn
from uptake.operators import popularity as pop
from uptake.operators import trends as tr
from uptake.plans import config
from uptake.session import new_run_dir
from uptake.sources.tables import read_table


def package_popularity(spark: SparkSession, data_dir: str, tools=config.TOOL_KEYWORDS) -> DataFrame:
    """Downloads, new stars, new forks, news mentions and search interest per package and week."""
    table = lambda name: read_table(spark, data_dir, name)
    mentions = hn.weekly_mentions(table("hn_stories"), hn.keyword_table(spark, tools))
    one = F.lit(1).alias("n")
    signals = {
        "downloads": table("file_downloads").select(F.col("project").alias("name"), F.col("timestamp").alias("at"), one),
        "new_stars": gh.merged_stargazers(table("stargazers")).select(F.col("repository_name").alias("name"), F.col("starredAt").alias("at"), one),
        "new_forks": gh.merged_forks(table("repo_forks")).select(F.col("repository_name").alias("name"), F.col("createdAt").alias("at"), one),
        "mentions": mentions.select(F.col("tool_name").alias("name"), F.col("week_start").alias("at"), F.col("stories").alias("n")),
    }
    return pop.package_popularity(signals, tr.latest_values(tr.trends_long(table("search_trends"), list(tools))))


def repo_maintenance_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items opened, closed and left open per repository and week, and how soon maintainers reply."""
    return audience.maintenance_health(read_table(spark, data_dir, "repo_issues"))


def shared_stargazers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories that share an audience, with the size of the overlap."""
    return audience.shared_stargazers(read_table(spark, data_dir, "stargazers"))


def forecast_downloads(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each project's expected downloads in the four weeks from ``as_of``, a Monday.

    Left unset, it is the Monday three weeks before the latest week, so that the
    forecast can be compared with what happened.
    """
    events = read_table(spark, data_dir, "file_downloads").select("project", "timestamp")
    if as_of is None:
        latest = events.agg(F.max("timestamp")).first()[0] or dt.datetime(1970, 1, 5)
        as_of = latest.date() - dt.timedelta(days=latest.weekday() + 21)
    path = new_run_dir(spark, "weekly_counts")
    pop.recent_weekly_counts(events, as_of).write.parquet(path)
    counts = spark.read.parquet(path)
    return pop.forecast_downloads(counts, as_of, pop.best_span(counts))


_NAME = "regexp_replace(lower({}), '[-_.]+', '-', 'g')"
_WEEK = "CAST(date_trunc('week', {}) AS DATE)"

PACKAGE_POPULARITY_SQL = f"""
WITH kw(tool) AS (VALUES ('quillkit'), ('duckpond'), ('arrowfly'), ('polarline'), ('sparkletable')),
stars AS (
  SELECT * FROM stargazers
  QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name, node.id
                             ORDER BY fetched_at DESC, starredAt DESC) = 1),
forks AS (
  SELECT * FROM repo_forks
  QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name, id
                             ORDER BY fetched_at DESC, owner.id DESC NULLS LAST, createdAt DESC) = 1),
days AS (
  UNPIVOT (SELECT date, fetched_at, coalesce(quillkit, -1) AS quillkit, coalesce(duckpond, -1) AS duckpond,
                  coalesce(arrowfly, -1) AS arrowfly, coalesce(polarline, -1) AS polarline,
                  coalesce(sparkletable, -1) AS sparkletable
           FROM search_trends
           QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC) = 1)
  ON quillkit, duckpond, arrowfly, polarline, sparkletable INTO NAME tool VALUE popularity),
events AS (
  SELECT project AS name, timestamp AS moment, 1 AS d, 0 AS s, 0 AS f, 0 AS m, NULL AS interest FROM file_downloads
  UNION ALL SELECT repository_name, starredAt, 0, 1, 0, 0, NULL FROM stars
  UNION ALL SELECT repository_name, createdAt, 0, 0, 1, 0, NULL FROM forks
  UNION ALL SELECT tool, created_at, 0, 0, 0, 1, NULL FROM hn_stories JOIN kw ON contains(lower(title), tool)
  UNION ALL SELECT tool, date, 0, 0, 0, 0, popularity FROM days WHERE popularity >= 0)
SELECT {_NAME.format('name')} AS name, {_WEEK.format('moment')} AS week_start,
       CAST(sum(d) AS BIGINT) AS downloads, CAST(sum(s) AS BIGINT) AS new_stars,
       CAST(sum(f) AS BIGINT) AS new_forks, CAST(sum(m) AS BIGINT) AS mentions, avg(interest) AS search_interest
FROM events WHERE name IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2
"""

REPO_MAINTENANCE_HEALTH_SQL = f"""
WITH items AS (
  SELECT *, list_min([c.createdAt FOR c IN comments.nodes
                      IF c.authorAssociation IN ('OWNER', 'MEMBER', 'COLLABORATOR')
                         AND coalesce(c.author.login <> author.login, true)]) AS replied
  FROM repo_issues
  QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name, number ORDER BY fetched_at DESC) = 1),
weeks AS (
  SELECT repository_owner AS o, repository_name AS r, {_WEEK.format('createdAt')} AS w FROM items WHERE createdAt IS NOT NULL
  UNION SELECT repository_owner, repository_name, {_WEEK.format('closedAt')} FROM items WHERE closedAt IS NOT NULL)
SELECT o AS repository_owner, r AS repository_name, w AS week_start,
       count(*) FILTER (createdAt >= w AND createdAt < w + 7) AS opened,
       count(*) FILTER (closedAt >= w AND closedAt < w + 7) AS closed,
       count(*) FILTER (createdAt < w + 7 AND (closedAt IS NULL OR closedAt >= w + 7)) AS open_at_end,
       median((epoch_us(replied) - epoch_us(createdAt)) / 3.6e9) FILTER (createdAt >= w AND createdAt < w + 7) AS first_reply_hours
FROM weeks JOIN items ON repository_owner IS NOT DISTINCT FROM o AND repository_name IS NOT DISTINCT FROM r
GROUP BY ALL
"""

SHARED_STARGAZERS_SQL = """
WITH s AS (
  SELECT DISTINCT repository_owner || '/' || repository_name AS repo, node.id AS usr FROM stargazers
  WHERE node.id IS NOT NULL AND repository_owner IS NOT NULL AND repository_name IS NOT NULL),
n AS (SELECT repo, count(*) AS users FROM s GROUP BY repo),
p AS (SELECT a.repo AS x, b.repo AS y, count(*) AS c FROM s a JOIN s b ON a.usr = b.usr AND a.repo < b.repo GROUP BY ALL)
SELECT x AS repository_a, y AS repository_b, c AS common_users, c / (nx.users + ny.users - c) AS jaccard
FROM p JOIN n nx ON nx.repo = x JOIN n ny ON ny.repo = y
"""
