"""Code-host documents: issues and pull requests with comments and reactions,
star edges, forks and repository events.

Fetched documents are nested (``{totalCount, nodes}`` connections, lists cut
at 100 entries).  These operators tag, flatten, select and re-attach parts of
them with built-in array functions, so a document is reshaped inside its own
row without a shuffle; only the keyed merges and look-ups shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from uptake.functions.columns import ts_lit, utc_from_iso, week_start
from uptake.operators.incremental import rank_in_groups
from uptake.operators.merge import first_per_key, latest_per_key, reject_null_keys

ISSUE_KEY = ["repository_owner", "repository_name", "number"]
STAR_KEY = ["repository_owner", "repository_name", "id"]

ISSUE_COLUMNS = ["repository_owner", "repository_name", "number", "url", "title", "body",
                 "author_login", "authorAssociation", "closed", "closedAt", "createdAt", "state",
                 "updatedAt", "reactions_totalCount", "comments_totalCount"]


def _size_or_null(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.size(c))


def latest_documents(issues: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The most recently fetched document per (owner, repository, number).

    ``columns`` limits the document to the fields a job needs; the choice of
    the latest fetch happens inside one aggregate, so naming the columns here
    is what keeps the scan from reading whole documents (bodies, lists)."""
    if columns is not None:
        issues = issues.select(*dict.fromkeys(ISSUE_KEY + ["fetched_at"] + list(columns)))
    return latest_per_key(issues, ISSUE_KEY, ["fetched_at"])


def flatten_issues(issues: DataFrame) -> DataFrame:
    """Per document: its key and fetch time, the connection counts (0 when
    NULL) and how many nodes were actually listed."""
    return issues.select(
        *ISSUE_KEY, "fetched_at",
        F.coalesce(F.col("reactions.totalCount"), F.lit(0)).cast("long").alias("reactions_totalCount"),
        F.coalesce(F.col("comments.totalCount"), F.lit(0)).cast("long").alias("comments_totalCount"),
        _size_or_null(F.col("reactions.nodes")).alias("reactions_listed"),
        _size_or_null(F.col("comments.nodes")).alias("comments_listed"))


def is_reacted(comment: Column) -> Column:
    """A comment is reacted when any reaction group has a ``createdAt``."""
    return F.coalesce(F.exists(comment.getField("reactionGroups"),
                               lambda g: g.getField("createdAt").isNotNull()), F.lit(False))


def comment_rows(issues: DataFrame) -> DataFrame:
    """One row per listed comment: document key, 0-based position, comment."""
    return issues.select(*ISSUE_KEY, F.posexplode(F.col("comments.nodes")).alias("position", "comment"))


def reacted_comments(issues: DataFrame) -> DataFrame:
    """Distinct comment ids with any reaction, with the document listing them;
    reactions are then fetched only for these."""
    rows = comment_rows(issues).where(is_reacted(F.col("comment")))
    return (rows.groupBy(F.col("comment.id").alias("comment_id"))
            .agg(F.min_by(F.struct(*ISSUE_KEY), F.struct(*ISSUE_KEY)).alias("doc"))
            .select("comment_id", *[F.col("doc").getField(k).alias(k) for k in ISSUE_KEY]))


def attach_comment_reactions(documents: DataFrame, comment_reactions: DataFrame) -> DataFrame:
    """Per comment of each document: its position and id, and, when it is
    reacted and reactions were fetched for its id, their total and listed
    counts (otherwise NULL, not 0).  Fetched reactions without a comment are
    ignored."""
    fetched = (comment_reactions.groupBy(F.col("id").alias("comment_id"))
               .agg(F.first("reactions").alias("fetched")))
    rows = comment_rows(documents).select(
        *ISSUE_KEY, F.col("position").cast("int").alias("position"),
        F.col("comment.id").alias("comment_id"), is_reacted(F.col("comment")).alias("_reacted"))
    joined = rows.join(fetched, "comment_id", "left")
    hit = F.col("_reacted") & F.col("fetched").isNotNull()
    return joined.select(
        *ISSUE_KEY, "position", "comment_id",
        F.when(hit, F.col("fetched.totalCount")).cast("long").alias("reactions_totalCount"),
        F.when(hit, _size_or_null(F.col("fetched.nodes"))).cast("int").alias("reactions_listed"))


def with_attached_reactions(documents: DataFrame, comment_reactions: DataFrame) -> DataFrame:
    """Documents whose reacted comments carry the separately fetched reactions
    (``reactions`` and ``reactions_totalCount`` inside each comment; NULL for
    comments without reactions) in place of ``reactionGroups``.

    Comments are exploded with their positions, joined to the fetched
    reactions by id and gathered back per document in list order; a document
    lists at most 100 comments, so each gathered group is small.
    """
    fetched = (comment_reactions.groupBy(F.col("id").alias("_cid"))
               .agg(F.first("reactions").alias("_fetched")))
    rows = comment_rows(documents).join(fetched, F.col("comment.id") == F.col("_cid"), "left")
    hit = is_reacted(F.col("comment")) & F.col("_fetched").isNotNull()
    comment = (F.col("comment").dropFields("reactionGroups")
               .withField("reactions", F.when(hit, F.col("_fetched.nodes")))
               .withField("reactions_totalCount", F.when(hit, F.col("_fetched.totalCount"))))
    gathered = (rows.groupBy(*ISSUE_KEY)
                .agg(F.array_sort(F.collect_list(F.struct(F.col("position"), comment.alias("c"))))
                     .alias("_cs"))
                .select(*ISSUE_KEY, F.transform("_cs", lambda x: x.getField("c")).alias("_comments")))
    return (documents.join(gathered, ISSUE_KEY, "left")
            .withColumn("comments", F.col("comments").withField("nodes", F.col("_comments")))
            .drop("_comments"))


def lift_connections(documents: DataFrame) -> DataFrame:
    """Replace each ``{totalCount, nodes}`` connection of a document by its list
    plus ``<name>_totalCount`` (0 when the count is missing).  Comment-level
    reactions are lifted by ``with_attached_reactions``, where a comment without
    reactions keeps NULL, not 0."""
    return documents.withColumns({
        "reactions_totalCount": F.coalesce(F.col("reactions.totalCount"), F.lit(0)).cast("long"),
        "comments_totalCount": F.coalesce(F.col("comments.totalCount"), F.lit(0)).cast("long"),
        "reactions": F.col("reactions.nodes"),
        "comments": F.col("comments.nodes"),
    })


def issue_root(documents: DataFrame) -> DataFrame:
    """Root columns of issue or pull-request documents."""
    return documents.select(
        "repository_owner", "repository_name", "number", "url", "title", "body",
        F.col("author.login").alias("author_login"), "authorAssociation", "closed", "closedAt",
        "createdAt", "state", "updatedAt",
        F.coalesce(F.col("reactions.totalCount"), F.lit(0)).cast("long").alias("reactions_totalCount"),
        F.coalesce(F.col("comments.totalCount"), F.lit(0)).cast("long").alias("comments_totalCount"))


def page_cap(max_items: int | None, page_size: int = 100) -> int | None:
    """Documents kept when paging stops after the page that reaches
    ``max_items``: ``ceil(max_items / page_size) * page_size``; 0 or None means all."""
    if not max_items:
        return None
    return -(-max_items // page_size) * page_size


def newest_per_repo(documents: DataFrame, max_items: int | None, page_size: int = 100) -> DataFrame:
    """Newest documents per repository (createdAt then number, descending), up
    to the page cap, with their rank (1 = newest).

    With a cap, ``row_number`` below a limit lets Spark keep only the first
    ``cap`` rows per repository inside each task before the shuffle, so a hot
    repository sends at most ``cap`` rows per task.  Without a cap the rank is
    computed from a global sort (per-partition numbering plus offsets), which
    never puts one repository in a single task.
    """
    order = [F.col("createdAt").desc(), F.col("number").desc()]
    cap = page_cap(max_items, page_size)
    cols = ["repository_owner", "repository_name", "number", "createdAt"]
    if cap is not None:
        w = Window.partitionBy("repository_owner", "repository_name").orderBy(*order)
        return (documents.select(*cols).withColumn("rank", F.row_number().over(w))
                .where(F.col("rank") <= cap))
    return rank_in_groups(documents.select(*cols), ["repository_owner", "repository_name"], order)


def flatten_stargazers(edges: DataFrame) -> DataFrame:
    """Star edges with the user's id, name and login lifted beside ``starredAt``."""
    return edges.select("repository_owner", "repository_name",
                        F.col("node.id").alias("id"), F.col("node.name").alias("name"),
                        F.col("node.login").alias("login"), "starredAt", "fetched_at")


def merged_stargazers(edges: DataFrame) -> DataFrame:
    """One edge per (repository, user): the latest fetch, then the latest star."""
    flat = flatten_stargazers(edges)
    return latest_per_key(flat, STAR_KEY, ["fetched_at", "starredAt"]).drop("fetched_at")


def flatten_forks(forks: DataFrame) -> DataFrame:
    """Forks with ``owner.{id, login}`` as ``owner_id``, ``owner_login``."""
    return forks.select("repository_owner", "repository_name", "id", "createdAt",
                        F.col("owner.id").alias("owner_id"), F.col("owner.login").alias("owner_login"),
                        "fetched_at")


def latest_forks(flat: DataFrame) -> DataFrame:
    """One row per (repository, fork id), from the latest fetch.

    Rows fetched at the same moment can still differ (an owner's account deleted
    between two listings): a known owner wins, then the later creation, then
    the smaller owner id and login.
    """
    def later_first(name: str) -> Column:
        return -F.timestamp_diff("MICROSECOND", ts_lit(dt.datetime(1970, 1, 1)), F.col(name))

    order = [later_first("fetched_at"), F.col("owner_id").isNull(), later_first("createdAt"),
             F.col("owner_id"), F.col("owner_login").isNull(), F.col("owner_login")]
    return first_per_key(reject_null_keys(flat, STAR_KEY), STAR_KEY, order)


def merged_forks(forks: DataFrame) -> DataFrame:
    """``latest_forks`` of fetched forks."""
    return latest_forks(flatten_forks(forks)).drop("fetched_at")


def weekly_stars_forks(stars: DataFrame, forks: DataFrame) -> DataFrame:
    """New stars and forks per repository and Monday week (absent counts 0)."""
    repo = ["repository_owner", "repository_name"]
    s = (stars.groupBy(*repo, week_start("starredAt").alias("week_start"))
         .agg(F.count(F.lit(1)).alias("new_stars")))
    f = (forks.groupBy(*repo, week_start("createdAt").alias("week_start"))
         .agg(F.count(F.lit(1)).alias("new_forks")))
    keys = repo + ["week_start"]
    joined = s.join(f, [s[k].eqNullSafe(f[k]) for k in keys], "full")
    return joined.select(*[F.coalesce(s[k], f[k]).alias(k) for k in keys],
                         F.coalesce(s["new_stars"], F.lit(0)).cast("long").alias("new_stars"),
                         F.coalesce(f["new_forks"], F.lit(0)).cast("long").alias("new_forks"))


def approx_distinct_stargazers(edges: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct users per repository (mergeable HLL sketches)."""
    return (edges.groupBy("repository_owner", "repository_name")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("node.id"), lg_k)),
                            F.lit(0)).cast("long").alias("users")))


EVENT_COLUMNS = ["id", "type", "created_at", "actor_login", "repo_name", "payload"]


def event_rows(events: DataFrame) -> DataFrame:
    """Repository events with ``created_at`` parsed as a UTC timestamp and the
    actor and repository names lifted; payload text unchanged."""
    return events.select("id", "type", utc_from_iso("created_at").alias("created_at"),
                         F.col("actor.login").alias("actor_login"),
                         F.col("repo.name").alias("repo_name"), "payload", "fetched_at")


def repo_event_daily_counts(events: DataFrame) -> DataFrame:
    """Distinct event ids per repository, type and UTC day.  Exact: ids are
    deduplicated per group by a two-level aggregation, both levels combined
    map-side."""
    rows = events.select(F.col("repo.name").alias("repo_name"), "type",
                         F.to_date(utc_from_iso("created_at")).alias("day"), "id")
    return (rows.distinct()
            .groupBy("repo_name", "type", "day").agg(F.count(F.lit(1)).alias("events")))
