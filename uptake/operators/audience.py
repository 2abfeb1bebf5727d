"""How repositories are looked after and who follows them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from uptake.functions.columns import week_start
from uptake.operators.github import latest_documents

MAINTAINERS = ("OWNER", "MEMBER", "COLLABORATOR")


def _hours(span: Column) -> Column:
    """Length of a day-time interval in hours, independent of any time zone."""
    part = lambda field: F.extract(F.lit(field), span)
    seconds = ((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")
    return (seconds * 1_000_000).cast("long") / F.lit(3.6e9)


def first_maintainer_reply(comments: Column, author: Column) -> Column:
    """Time of the earliest comment by a maintainer other than ``author``.
    Unknown logins count as different people."""
    replies = F.filter(comments, lambda c: c["authorAssociation"].isin(*MAINTAINERS)
                       & ~F.coalesce(c["author"]["login"] == author, F.lit(False)))
    return F.array_min(F.transform(replies, lambda c: c["createdAt"]))


def maintenance_health(issues: DataFrame) -> DataFrame:
    """Per repository and week with activity: items opened and closed, items
    open at the week's end, and the median hours until a maintainer replied.

    An item gives up to three dated marks (created, closed, no longer open), so
    one aggregate and a running sum over a repository's weeks do all the work.
    """
    reply = first_maintainer_reply(F.col("comments.nodes"), F.col("author.login"))
    items = latest_documents(issues.withColumn("replied", reply), ["createdAt", "closedAt", "replied"])

    def mark(when: Column, opened: int, closed: int, change: int, hours: Column) -> Column:
        return F.struct(week_start(when).alias("week_start"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"),
                        F.lit(change).alias("change"), hours.alias("hours"))

    created, closed, none = F.col("createdAt"), F.col("closedAt"), F.lit(None).cast("double")
    # An item that closed before it was created was never open.
    gone = F.when(created.isNotNull() & closed.isNotNull(), F.greatest(created, closed))
    marks = F.array(mark(created, 1, 0, 1, _hours(F.col("replied") - created)), mark(closed, 0, 1, 0, none), mark(gone, 0, 0, -1, none))
    repository = ["repository_owner", "repository_name"]
    weeks = (items.select(*repository, F.inline(marks)).where("week_start is not null")
             .groupBy(*repository, "week_start")
             .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("change").alias("change"),
                  F.median("hours").alias("first_reply_hours")))
    so_far = Window.partitionBy(*repository).orderBy("week_start")
    return weeks.select(*repository, "week_start", "opened", "closed", F.sum("change").over(so_far).alias("open_at_end"), "first_reply_hours")


def shared_stargazers(edges: DataFrame) -> DataFrame:
    """For each two repositories with a common stargazer: how many they share,
    and which part of both audiences that is.

    Each star counts once however often it was fetched.  The join on the user
    makes one row per user and pair, added up before the shuffle.
    """
    stars = edges.select(F.concat("repository_owner", F.lit("/"), "repository_name").alias("repository"),
                         F.col("node.id").alias("user")).where("repository is not null and user is not null").distinct()
    left, right = stars.withColumnRenamed("repository", "repository_a"), stars.withColumnRenamed("repository", "repository_b")
    pairs = (left.join(right, "user").where("repository_a < repository_b")
             .groupBy("repository_a", "repository_b").agg(F.count("*").alias("common_users")))
    sizes = stars.groupBy("repository").agg(F.count("*").alias("users"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("repository").alias(f"repository_{side}"), F.col("users").alias(f"users_{side}")), f"repository_{side}")
    either = F.col("users_a") + F.col("users_b") - F.col("common_users")
    return pairs.select("repository_a", "repository_b", "common_users", (F.col("common_users") / either).alias("jaccard"))
