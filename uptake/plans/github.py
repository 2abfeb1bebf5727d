"""Code-host jobs: issues, pull requests, stars, forks and repository events.

Loading jobs write their tables under a run folder (``work_dir`` or a fresh
folder in the shared root) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.columns import utc_from_iso
from uptake.operators import github as gh
from uptake.operators import incremental as inc
from uptake.operators.merge import merge_upsert
from uptake.operators.nested import normalize_nested
from uptake.session import new_run_dir
from uptake.sources import events as event_store
from uptake.sources import sinks
from uptake.sources.documents import latest_unless_stored, merge_documents
from uptake.sources.tables import read_table


def _issues(spark, data_dir, item_type=None) -> DataFrame:
    df = read_table(spark, data_dir, "repo_issues")
    return df if item_type is None else df.where(F.col("item_type") == F.lit(item_type))


def load_documents(spark: SparkSession, documents: DataFrame, comment_reactions: DataFrame,
                   root: str, name: str) -> DataFrame:
    """Load fetched documents into stored root, comment and reaction tables.

    Documents are reduced to the latest fetch per key; reactions are looked up
    only for reacted comments and attached to them; the documents are
    normalised and merged by key into the stored tables (children of every
    reloaded document are replaced).  Returns the stored root table.
    """
    latest = latest_unless_stored(documents.drop("item_type"), root, name)
    wanted = gh.reacted_comments(latest).select(F.col("comment_id").alias("id"))
    fetched = comment_reactions.join(wanted, "id", "left_semi")
    merge_documents(gh.with_attached_reactions(latest, fetched), root, name)
    return sinks.read_current(spark, f"{root}/{name}")


def _root_columns(stored_root: DataFrame) -> DataFrame:
    return stored_root.select(
        "repository_owner", "repository_name", "number", "url", "title", "body",
        F.col("author__login").alias("author_login"), "authorAssociation", "closed", "closedAt",
        "createdAt", "state", "updatedAt",
        "reactions_totalCount", "comments_totalCount")


def load_issues(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load issues with comments and attached comment reactions; merge by key."""
    root = work_dir or new_run_dir(spark, "issues")
    stored = load_documents(spark, _issues(spark, data_dir, "issue"),
                            read_table(spark, data_dir, "comment_reactions"), root, "issues")
    return _root_columns(stored)


def load_pull_requests(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load pull requests with comments and attached comment reactions; merge by key."""
    root = work_dir or new_run_dir(spark, "pull_requests")
    stored = load_documents(spark, _issues(spark, data_dir, "pull_request"),
                            read_table(spark, data_dir, "comment_reactions"), root, "pull_requests")
    return _root_columns(stored)


def flatten_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched document with its counts beside its lists."""
    return gh.flatten_issues(_issues(spark, data_dir))


def reacted_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments with any reaction, with the document listing them."""
    return gh.reacted_comments(_issues(spark, data_dir))


def attach_comment_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment of the latest documents: fetched reaction counts or NULL."""
    return gh.attach_comment_reactions(gh.latest_documents(_issues(spark, data_dir), ["comments"]),
                                       read_table(spark, data_dir, "comment_reactions"))


def newest_per_repo(spark: SparkSession, data_dir: str, max_items: int | None = 5,
                    page_size: int = 2) -> DataFrame:
    """Newest issues per repository under the per-page cap."""
    return gh.newest_per_repo(gh.latest_documents(_issues(spark, data_dir, "issue"), ["createdAt"]),
                              max_items, page_size)


def comments_child_table(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The comments child table of normalised documents, in its stored shape."""
    df = tables[f"{name}__comments__nodes"]
    return df.select(*gh.ISSUE_KEY, F.col("_pos").cast("int").alias("position"), "id", "url",
                     "body", "author__login", "author__avatarUrl", "author__url",
                     "authorAssociation", "createdAt", "reactionGroups")


def normalize_issue_comments(spark: SparkSession, data_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Split the latest documents into a root table (child lists removed) and a
    comments child table; deeper lists stay JSON.  Returns the comments table."""
    root = work_dir or new_run_dir(spark, "normalize_issues")
    latest = sinks.written_once(gh.latest_documents(_issues(spark, data_dir)), "latest_issues")
    tables = normalize_nested(latest, "issues", gh.ISSUE_KEY, max_nesting=1)
    sinks.write_version(tables["issues"], f"{root}/issues")
    sinks.write_version(comments_child_table(tables, "issues"), f"{root}/issues__comments")
    return sinks.read_current(spark, f"{root}/issues__comments")


def load_stargazers(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge flattened star edges into the stored stargazers table."""
    root = work_dir or new_run_dir(spark, "stargazers")
    flat = gh.flatten_stargazers(read_table(spark, data_dir, "stargazers"))
    stored = sinks.read_current(spark, f"{root}/stargazers")
    merged = merge_upsert(stored, flat, gh.STAR_KEY, order_by=["fetched_at", "starredAt"], keep_newer=True)
    sinks.write_version(merged, f"{root}/stargazers")
    return sinks.read_current(spark, f"{root}/stargazers").drop("fetched_at")


def load_forks(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge flattened forks into the stored forks table."""
    root = work_dir or new_run_dir(spark, "forks")
    flat = gh.flatten_forks(read_table(spark, data_dir, "repo_forks"))
    stored = sinks.read_current(spark, f"{root}/forks")
    sinks.write_version(gh.latest_forks(flat if stored is None else stored.unionByName(flat)), f"{root}/forks")
    return sinks.read_current(spark, f"{root}/forks").drop("fetched_at")


def weekly_stars_forks(spark: SparkSession, data_dir: str) -> DataFrame:
    """New stars and forks per repository and week after merging fetches."""
    return gh.weekly_stars_forks(gh.merged_stargazers(read_table(spark, data_dir, "stargazers")),
                                 gh.merged_forks(read_table(spark, data_dir, "repo_forks")))


def approx_distinct_stargazers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users who starred each repository."""
    return gh.approx_distinct_stargazers(read_table(spark, data_dir, "stargazers"))


def repo_event_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per repository, type and day."""
    return gh.repo_event_daily_counts(read_table(spark, data_dir, "repo_events"))


def load_repo_events(spark: SparkSession, data_dir: str, initial: str = "1970-01-01T00:00:00Z",
                     runs: int = 2, work_dir: str | None = None) -> DataFrame:
    """Load repository events incrementally by creation time into one table
    per type; run ``runs`` times over the table (later runs add nothing).
    The stored events' payloads are then also written as columns, at most two
    levels deep, with deeper lists as child tables or JSON text."""
    root = work_dir or new_run_dir(spark, "repo_events")
    src = read_table(spark, data_dir, "repo_events")
    for _ in range(runs):
        event_store.load_events(spark, src, root, initial)
    stored = event_store.read_events(spark, root)
    for name, frame in event_store.normalize_events(stored).items():
        sinks.write_version(frame, f"{root}/normalized/{name}")
    return stored.select(*gh.EVENT_COLUMNS)


def route_events_by_type(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write every event to the table of its type; rows per type."""
    root = work_dir or new_run_dir(spark, "route_events")
    return sinks.route_by_type(read_table(spark, data_dir, "repo_events"), "type", f"{root}/events")


def cursor_filter_events(spark: SparkSession, data_dir: str, last=dt.datetime(2024, 11, 1),
                         end=dt.datetime(2025, 1, 1), direction: str = "max") -> DataFrame:
    """Events whose parsed ``created_at`` lies between ``last`` and ``end``."""
    src = read_table(spark, data_dir, "repo_events")
    return inc.cursor_filter(src, utc_from_iso("created_at"), last, end, direction)


def normalize_repo_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parse event payloads with a schema inferred from all of them, split into
    root and child tables at most two levels deep, and store them.  Returns
    the root table."""
    root = work_dir or new_run_dir(spark, "normalize_events")
    tables = event_store.normalize_events(read_table(spark, data_dir, "repo_events"))
    for name, frame in tables.items():
        sinks.write_version(frame, f"{root}/{name}")
    return sinks.read_current(spark, f"{root}/events")


# ---------------------------------------------------------------------------
# The same results in plain SQL over the input tables (DuckDB dialect).

_LATEST_DOCS = """
latest AS (
  SELECT * FROM repo_issues {where}
  QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name, number
                             ORDER BY fetched_at DESC) = 1)
"""


def _load_docs_sql(item_type: str) -> str:
    return "WITH " + _LATEST_DOCS.format(where=f"WHERE item_type = '{item_type}'") + """
SELECT repository_owner, repository_name, number, url, title, body, author.login AS author_login,
       authorAssociation, closed, closedAt, createdAt, state, updatedAt,
       CAST(coalesce(reactions.totalCount, 0) AS BIGINT) AS reactions_totalCount,
       CAST(coalesce(comments.totalCount, 0) AS BIGINT) AS comments_totalCount
FROM latest
"""


LOAD_ISSUES_SQL = _load_docs_sql("issue")
LOAD_PULL_REQUESTS_SQL = _load_docs_sql("pull_request")

FLATTEN_ISSUES_SQL = """
SELECT repository_owner, repository_name, number, fetched_at,
       CAST(coalesce(reactions.totalCount, 0) AS BIGINT) AS reactions_totalCount,
       CAST(coalesce(comments.totalCount, 0) AS BIGINT) AS comments_totalCount,
       CAST(len(reactions.nodes) AS INTEGER) AS reactions_listed,
       CAST(len(comments.nodes) AS INTEGER) AS comments_listed
FROM repo_issues
"""

REACTED_COMMENTS_SQL = """
WITH c AS (
  SELECT repository_owner, repository_name, number, unnest(comments.nodes) AS cm FROM repo_issues)
SELECT cm.id AS comment_id, min(repository_owner) AS repository_owner,
       min(repository_name) AS repository_name, min(number) AS number
FROM c
WHERE len(list_filter(cm.reactionGroups, lambda g: g.createdAt IS NOT NULL)) > 0
GROUP BY cm.id
"""

ATTACH_COMMENT_REACTIONS_SQL = "WITH " + _LATEST_DOCS.format(where="") + """,
c AS (
  SELECT repository_owner, repository_name, number,
         CAST(generate_subscripts(comments.nodes, 1) - 1 AS INTEGER) AS position,
         unnest(comments.nodes) AS cm
  FROM latest),
r AS (SELECT id, any_value(reactions) AS reactions FROM comment_reactions GROUP BY id)
SELECT c.repository_owner, c.repository_name, c.number, c.position, c.cm.id AS comment_id,
       CASE WHEN reacted THEN r.reactions.totalCount END AS reactions_totalCount,
       CAST(CASE WHEN reacted THEN len(r.reactions.nodes) END AS INTEGER) AS reactions_listed
FROM (SELECT *, coalesce(len(list_filter(cm.reactionGroups, lambda g: g.createdAt IS NOT NULL)) > 0,
                         false) AS reacted FROM c) c
LEFT JOIN r ON r.id = c.cm.id
"""

NEWEST_PER_REPO_SQL = "WITH " + _LATEST_DOCS.format(where="WHERE item_type = 'issue'") + """
SELECT * FROM (
  SELECT repository_owner, repository_name, number, createdAt,
         CAST(row_number() OVER (PARTITION BY repository_owner, repository_name
                                 ORDER BY createdAt DESC, number DESC) AS INTEGER) AS rank
  FROM latest) WHERE rank <= 6
"""

_JSON_GROUPS = """
CASE WHEN cm.reactionGroups IS NULL THEN NULL ELSE
  '[' || coalesce(array_to_string(list_transform(cm.reactionGroups, lambda g:
     '{"content":' || coalesce(to_json(g.content)::VARCHAR, 'null') || ',"createdAt":' ||
     coalesce('"' || strftime(g.createdAt, '%Y-%m-%dT%H:%M:%S.%f') || '"', 'null') || '}'), ','), '')
  || ']' END
"""

NORMALIZE_ISSUE_COMMENTS_SQL = "WITH " + _LATEST_DOCS.format(where="") + f""",
c AS (
  SELECT repository_owner, repository_name, number,
         CAST(generate_subscripts(comments.nodes, 1) - 1 AS INTEGER) AS position,
         unnest(comments.nodes) AS cm
  FROM latest)
SELECT repository_owner, repository_name, number, position, cm.id AS id, cm.url AS url,
       cm.body AS body, cm.author.login AS author__login, cm.author.avatarUrl AS author__avatarUrl,
       cm.author.url AS author__url, cm.authorAssociation AS authorAssociation,
       cm.createdAt AS createdAt, {_JSON_GROUPS} AS reactionGroups
FROM c
"""

LOAD_STARGAZERS_SQL = """
SELECT repository_owner, repository_name, node.id AS id, node.name AS name, node.login AS login,
       starredAt
FROM stargazers
QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name, node.id
                           ORDER BY fetched_at DESC, starredAt DESC) = 1
"""

LOAD_FORKS_SQL = """
SELECT repository_owner, repository_name, id, createdAt, owner.id AS owner_id,
       owner.login AS owner_login
FROM repo_forks
QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name, id
                           ORDER BY fetched_at DESC, owner.id IS NULL, createdAt DESC,
                                    owner.id NULLS LAST, owner.login NULLS LAST) = 1
"""

WEEKLY_STARS_FORKS_SQL = f"""
WITH s AS ({LOAD_STARGAZERS_SQL}), f AS ({LOAD_FORKS_SQL}),
sw AS (SELECT repository_owner, repository_name, CAST(date_trunc('week', starredAt) AS DATE) AS week_start,
              count(*) AS n FROM s GROUP BY ALL),
fw AS (SELECT repository_owner, repository_name, CAST(date_trunc('week', createdAt) AS DATE) AS week_start,
              count(*) AS n FROM f GROUP BY ALL)
SELECT coalesce(sw.repository_owner, fw.repository_owner) AS repository_owner,
       coalesce(sw.repository_name, fw.repository_name) AS repository_name,
       coalesce(sw.week_start, fw.week_start) AS week_start,
       CAST(coalesce(sw.n, 0) AS BIGINT) AS new_stars, CAST(coalesce(fw.n, 0) AS BIGINT) AS new_forks
FROM sw FULL OUTER JOIN fw
  ON sw.repository_owner IS NOT DISTINCT FROM fw.repository_owner
 AND sw.repository_name IS NOT DISTINCT FROM fw.repository_name
 AND sw.week_start IS NOT DISTINCT FROM fw.week_start
"""

_UTC = "CAST(timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS TIMESTAMP)"

REPO_EVENT_DAILY_COUNTS_SQL = f"""
SELECT repo.name AS repo_name, type, CAST({_UTC} AS DATE) AS day,
       CAST(count(DISTINCT id) AS BIGINT) AS events
FROM repo_events GROUP BY ALL
"""

LOAD_REPO_EVENTS_SQL = f"""
SELECT id, type, {_UTC} AS created_at, actor.login AS actor_login, repo.name AS repo_name, payload
FROM repo_events
WHERE {_UTC} >= TIMESTAMP '1970-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

ROUTE_EVENTS_BY_TYPE_SQL = """
SELECT type, CAST(count(*) AS BIGINT) AS rows FROM repo_events GROUP BY type
"""

CURSOR_FILTER_EVENTS_SQL = f"""
SELECT * FROM repo_events
WHERE {_UTC} >= TIMESTAMP '2024-11-01 00:00:00' AND {_UTC} < TIMESTAMP '2025-01-01 00:00:00'
"""
