"""Discussion trees rebuilt from each comment's parent.

Every comment knows one ancestor; in each round it takes over what that ancestor
knows, so the known distance doubles.  Replies are summed the same way.  The
number of rounds grows with the logarithm of the deepest thread.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import ts_lit
from uptake.operators.merge import first_per_key
from uptake.sources.sinks import written_once


def current_comments(comments: DataFrame) -> DataFrame:
    """One row per comment: the latest ``created_at``, then the smaller parent and story."""
    age = -F.timestamp_diff("MICROSECOND", ts_lit(dt.datetime(1970, 1, 1)), F.col("created_at"))
    rows = comments.select("comment_id", "story_id", "parent_id", "created_at")
    return first_per_key(rows, ["comment_id"], [age, F.col("parent_id"), F.col("story_id")]).drop("created_at")


def comment_threads(comments: DataFrame) -> DataFrame:
    """For each comment its thread's first comment (root_id), its depth below it,
    the number of replies anywhere below, and whether the thread is complete.

    A thread is complete if its first comment answers the story itself;
    otherwise the comment above was never fetched.  All four are NULL for
    comments in a loop of parents or below one.
    """
    rows = current_comments(comments)
    parents = rows.select(F.col("comment_id").alias("ancestor"))
    # ancestor: the one ``distance`` steps up, or NULL once the root is known.
    known = F.when(F.col("ancestor").isNull(), F.struct(
        F.col("comment_id").alias("root_id"), F.lit(0).alias("depth"), F.col("parent_id").eqNullSafe(F.col("story_id")).alias("complete")))
    state = written_once(rows.join(parents, F.col("parent_id") == F.col("ancestor"), "left")
                         .select("comment_id", "story_id", "ancestor", known.alias("found"), F.lit(1).cast("long").alias("size")), "threads")
    distance, open_rows, before = 1, state.where("ancestor is not null").count(), None
    # Each round reaches the root of some comments, unless all that are left lead into loops.
    while open_rows and open_rows != before:
        above = state.select(F.col("comment_id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("found").alias("theirs"))
        below = state.where("ancestor is not null").groupBy(F.col("ancestor").alias("comment_id")).agg(F.sum("size").alias("more"))
        reached = F.when(F.col("theirs").isNotNull(), F.struct(
            F.col("theirs.root_id").alias("root_id"), (F.col("theirs.depth") + distance).alias("depth"), F.col("theirs.complete").alias("complete")))
        state = written_once(
            state.join(above, "ancestor", "left").join(below, "comment_id", "left")
            .select("comment_id", "story_id", F.col("next").alias("ancestor"), F.coalesce("found", reached).alias("found"),
                    (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")), "threads")
        distance, before, open_rows = 2 * distance, open_rows, state.where("ancestor is not null").count()
    return state.select("comment_id", "story_id", "found.root_id", "found.depth",
                        F.when(F.col("found").isNotNull(), F.col("size") - 1).alias("replies"), "found.complete")
