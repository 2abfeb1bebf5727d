"""News-site and search-interest jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import hackernews as hn
from uptake.operators import sentiment as sm
from uptake.operators import threads
from uptake.operators import trends as tr
from uptake.plans import config
from uptake.plans import github as code_host
from uptake.session import new_run_dir
from uptake.sources import fs, sinks
from uptake.sources.tables import read_table


def _top(spark, data_dir, keywords=config.TOOL_KEYWORDS, k=5, min_comments=1):
    return hn.top_stories(read_table(spark, data_dir, "hn_stories"),
                          hn.keyword_table(spark, keywords), k, min_comments)


def top_stories(spark: SparkSession, data_dir: str, keywords=config.TOOL_KEYWORDS, k: int = 5,
                min_comments: int = 1, work_dir: str | None = None) -> DataFrame:
    """Top stories per tool keyword, appended to the stories table."""
    root = work_dir or new_run_dir(spark, "stories")
    sinks.write_append(_top(spark, data_dir, keywords, k, min_comments), f"{root}/stories")
    return spark.read.parquet(f"{root}/stories")


def comment_page_plan(spark: SparkSession, data_dir: str, page_size: int = 20) -> DataFrame:
    """One comment-page request per story and page."""
    return hn.comment_page_plan(read_table(spark, data_dir, "hn_stories"), page_size)


def enrich_story_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of the top stories with tool name, story title and URL."""
    return hn.enrich_story_comments(_top(spark, data_dir), read_table(spark, data_dir, "hn_comments"))


def load_story_comments(spark: SparkSession, data_dir: str, scorer=None,
                        work_dir: str | None = None) -> DataFrame:
    """Plan comment pages for the top stories, enrich their comments, score
    them (with ``scorer``, else with the learned model) and append them to the
    comments table (one run)."""
    root = work_dir or new_run_dir(spark, "story_comments")
    top = _top(spark, data_dir)
    sinks.write_append(hn.comment_page_plan(top), f"{root}/comment_pages")
    comments = read_table(spark, data_dir, "hn_comments")
    rows = _scored(hn.enrich_story_comments(top, comments), comments, scorer)
    sinks.write_append(rows, f"{root}/comments")
    return spark.read.parquet(f"{root}/comments")


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thread, depth and number of replies of every story comment."""
    return threads.comment_threads(read_table(spark, data_dir, "hn_comments"))


def score_comment_sentiment(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Every comment with a sentiment score from ``scorer``, else from the model
    learned from all comments."""
    comments = read_table(spark, data_dir, "hn_comments")
    return _scored(comments, comments, scorer)


def _scored(rows: DataFrame, comments: DataFrame, scorer) -> DataFrame:
    if scorer is not None:
        return hn.score_comments(rows, scorer)
    return sm.score_sentiment(rows, sm.learn_sentiment(comments))


def tool_sentiment(spark: SparkSession, data_dir: str, keywords=config.TOOL_KEYWORDS) -> DataFrame:
    """Weekly mean sentiment of the comments on stories that mention each tool."""
    comments = read_table(spark, data_dir, "hn_comments")
    return sm.weekly_tool_sentiment(read_table(spark, data_dir, "hn_stories"), comments,
                                    hn.keyword_table(spark, keywords), sm.learn_sentiment(comments))


def weekly_mentions(spark: SparkSession, data_dir: str, keywords=config.TOOL_KEYWORDS) -> DataFrame:
    """Weekly news-site stories and points per tracked tool."""
    return hn.weekly_mentions(read_table(spark, data_dir, "hn_stories"),
                              hn.keyword_table(spark, keywords))


def trends_long(spark: SparkSession, data_dir: str, keywords=config.TOOL_KEYWORDS) -> DataFrame:
    """Fetched wide search-interest rows in long form."""
    return tr.trends_long(read_table(spark, data_dir, "search_trends"), list(keywords))


def load_search_trends(spark: SparkSession, data_dir: str, start=dt.date(2024, 10, 1),
                       today=dt.date(2025, 1, 15), keywords=config.TOOL_KEYWORDS,
                       work_dir: str | None = None) -> DataFrame:
    """Latest search interest per tool and day from ``start`` to ``today``,
    appended to the trends table.

    The cursor is the latest stored date: a later run goes on with the day after
    it, and a rerun appends nothing.  Stored days keep the value they were
    loaded with."""
    root = work_dir or new_run_dir(spark, "trends")
    target = f"{root}/trends"
    stored = fs.exists(spark, target)
    if stored:
        last = spark.read.parquet(target).agg(F.max("date")).first()[0]
        start = max(start, last + dt.timedelta(days=1)) if last else start
    rows = tr.latest_trends(tr.trends_long(read_table(spark, data_dir, "search_trends"),
                                           list(keywords)), start, today)
    if start <= today or not stored:
        sinks.write_append(rows, target)
    return spark.read.schema(rows.schema).parquet(target)


def run_community_assets(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run every community load once and report the rows then stored per table.

    A later run with the same ``work_dir`` merges into the stored tables; only
    stories and their comments, which are snapshots, are appended again.
    """
    root = work_dir or new_run_dir(spark, "community")
    days = read_table(spark, data_dir, "search_trends").agg(F.min("date"), F.max("date")).first()

    def trends(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
        first, last = days[0] or dt.date(1970, 1, 1), days[1] or dt.date(1970, 1, 1)
        return load_search_trends(spark, data_dir, first, last, work_dir=work_dir)

    loads = {
        "issues": code_host.load_issues,
        "pull_requests": code_host.load_pull_requests,
        "stargazers": code_host.load_stargazers,
        "forks": code_host.load_forks,
        "repo_events": code_host.load_repo_events,
        "stories": top_stories,
        "story_comments": load_story_comments,
        "search_trends": trends,
    }
    sizes = [(name, load(spark, data_dir, work_dir=f"{root}/{name}").count()) for name, load in loads.items()]
    return spark.createDataFrame(sizes, "table_name string, row_count long")


# ---------------------------------------------------------------------------
# The same results in plain SQL over the input tables (DuckDB dialect).

_KEYWORDS = "VALUES ('quillkit'), ('duckpond'), ('arrowfly'), ('polarline'), ('sparkletable')"

TOP_STORIES_SQL = f"""
WITH kw(tool_name) AS ({_KEYWORDS})
SELECT * FROM (
  SELECT tool_name, story_id, title, url, num_comments,
         CAST(row_number() OVER (PARTITION BY tool_name ORDER BY points DESC, story_id ASC) AS INTEGER)
           AS rank
  FROM hn_stories JOIN kw ON contains(lower(title), lower(tool_name))
  WHERE num_comments >= 1)
WHERE rank <= 5
"""

COMMENT_PAGE_PLAN_SQL = """
SELECT story_id, CAST(page AS INTEGER) AS page
FROM hn_stories, range(0, CAST(ceil(num_comments / 20.0) AS BIGINT)) t(page)
WHERE num_comments > 0
"""

ENRICH_STORY_COMMENTS_SQL = f"""
WITH top AS ({TOP_STORIES_SQL})
SELECT c.comment_id, c.story_id, c.comment_text, t.tool_name, t.title AS story_title,
       t.url AS story_url
FROM hn_comments c JOIN top t ON c.story_id = t.story_id
"""

TRENDS_LONG_SQL = """
SELECT fetched_at, date, tool, popularity FROM (
  SELECT fetched_at, date, 'quillkit' AS tool, quillkit AS popularity, 1 AS o FROM search_trends
  UNION ALL SELECT fetched_at, date, 'duckpond', duckpond, 2 FROM search_trends
  UNION ALL SELECT fetched_at, date, 'arrowfly', arrowfly, 3 FROM search_trends
  UNION ALL SELECT fetched_at, date, 'polarline', polarline, 4 FROM search_trends
  UNION ALL SELECT fetched_at, date, 'sparkletable', sparkletable, 5 FROM search_trends)
"""

LOAD_SEARCH_TRENDS_SQL = f"""
SELECT date, tool, popularity FROM ({TRENDS_LONG_SQL})
WHERE date BETWEEN DATE '2024-10-01' AND DATE '2025-01-15'
QUALIFY row_number() OVER (PARTITION BY date, tool ORDER BY fetched_at DESC) = 1
"""

WEEKLY_MENTIONS_SQL = f"""
WITH kw(tool_name) AS ({_KEYWORDS})
SELECT tool_name, CAST(date_trunc('week', created_at) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS stories, CAST(coalesce(sum(points), 0) AS BIGINT) AS points
FROM hn_stories JOIN kw ON contains(lower(title), lower(tool_name))
GROUP BY ALL
"""
