"""Stored issue and pull-request documents: a root table and one table per list.

Documents are merged by key, and a stored document is never replaced by an
older fetch, so batches may arrive in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import github as gh
from uptake.operators.merge import merge_nested
from uptake.operators.nested import normalize_nested
from uptake.sources import sinks


def latest_unless_stored(documents: DataFrame, root: str, name: str) -> DataFrame:
    """The latest fetch per key, without documents stored from a later fetch."""
    latest = gh.latest_documents(documents)
    stored = sinks.read_current(documents.sparkSession, f"{root}/{name}")
    if stored is None:
        return latest
    newer = stored.select(*gh.ISSUE_KEY, F.col("fetched_at").alias("_stored_at"))
    return (latest.join(newer, gh.ISSUE_KEY, "left")
            .where(F.col("_stored_at").isNull() | (F.col("fetched_at") >= F.col("_stored_at")))
            .select(*latest.columns))


def merge_documents(documents: DataFrame, root: str, name: str) -> None:
    """Merge documents into the stored tables, replacing the lists of each.

    The documents are written once and every table is taken from that copy.  The
    root table goes first: after a stop, the same batch is as new as what is
    stored and replaces the lists that were not reached.
    """
    spark = documents.sparkSession
    shaped = sinks.written_once(gh.lift_connections(documents), name)
    batch = normalize_nested(shaped, name, gh.ISSUE_KEY, max_nesting=2)
    stored = {t: sinks.read_current(spark, f"{root}/{t}") for t in batch}
    current = None if stored[name] is None else {t: d for t, d in stored.items() if d is not None}
    for table, frame in merge_nested(current, batch, name, gh.ISSUE_KEY, order_by=["fetched_at"]).items():
        sinks.write_version(frame, f"{root}/{table}")


def document_overview(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Each stored document with its comments' ids in list order and its number of reactions."""
    comments = (sinks.read_current(spark, f"{root}/{name}__comments").groupBy(*gh.ISSUE_KEY)
                .agg(F.array_sort(F.collect_list(F.struct("_pos", "id"))).alias("comments")))
    reactions = sinks.read_current(spark, f"{root}/{name}__reactions").groupBy(*gh.ISSUE_KEY).agg(F.count("*").alias("reactions"))
    return (sinks.read_current(spark, f"{root}/{name}").join(comments, gh.ISSUE_KEY, "left").join(reactions, gh.ISSUE_KEY, "left")
            .select(*gh.ISSUE_KEY, "item_type", "title", "state", "updatedAt", "fetched_at",
                    F.coalesce("comments.id", F.array().cast("array<string>")).alias("comment_ids"),
                    F.coalesce("reactions", F.lit(0)).cast("long").alias("reactions_stored")))
