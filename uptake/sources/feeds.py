"""Polling the event feeds of repositories.

A feed lists a repository's events page by page, newest first.  The creation
time of the newest stored event travels with the repository's requests, so each
chain of pages ends by itself at the first page that reaches older events.
Events go to one table per type; the cursors are stored after them, and an event
that is listed again is recognised by repository and id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.functions.columns import ts_lit, utc_from_iso
from uptake.operators.merge import latest_per_key
from uptake.sources import fs, sinks
from uptake.sources.events import without_stored
from uptake.sources.rest import Paginator, Transport, fetch_pages

#: Where a feed starts that has no stored event yet.
FIRST_CURSOR = "1970-01-01T00:00:00Z"
EVENT_KEY = ["repo_name", "id"]
LISTED = "array<struct<id: string, type: string, created_at: string, actor: struct<login: string>, payload: string>>"
STORED = T.StructType([T.StructField(name, T.TimestampNTZType() if name == "created_at" else T.StringType())
                       for name in ("id", "created_at", "actor_login", "repo_name", "payload", "type")])

#: A chain ends at a page with an event before its cursor, at an empty page or without a next link.
FEED_PAGES = Paginator(kind="header_link", records_path="$", stop=f"""
    exists(from_json(body, '{LISTED}'), e -> try_to_timestamp(e.created_at) < try_to_timestamp(cursor))""")


def stored_events(spark: SparkSession, root: str) -> DataFrame | None:
    """All events stored by polls, or ``None`` before the first."""
    path = f"{root}/events"
    return spark.read.schema(STORED).parquet(path) if fs.exists(spark, path) else None


def append_events(events: DataFrame, root: str) -> DataFrame:
    """Append events to the tables of their types and then move the cursors.

    Returns the events as written.  A repository's cursor is its newest creation
    time; repositories without new events keep theirs.
    """
    spark = events.sparkSession
    fresh = sinks.written_once(events.select(*STORED.names), "feed-events")
    if not fresh.isEmpty():
        sinks.write_append(fresh, f"{root}/events", ["type"])
        latest = fresh.select("repo_name", F.col("created_at").alias("cursor"))
        known = sinks.read_current(spark, f"{root}/cursors")
        both = latest if known is None else latest.unionByName(known)
        sinks.write_version(both.groupBy("repo_name").agg(F.max("cursor").alias("cursor")), f"{root}/cursors")
    return fresh


def poll_feeds(repositories: DataFrame, transport: Transport, root: str) -> DataFrame:
    """Read the feed of every repository (repo_name) down to its stored cursor
    and append the events that are not stored yet.

    ``transport`` answers requests for ``repos/<repo_name>/events``; each page is a
    JSON list of events, and its ``Link`` header names the next one.  Events of the
    cursor's own moment are read again, since others may share it.  Returns per
    repository pages_read (empty pages don't count), new_events and
    cursor_after, the newest creation time then stored.
    """
    spark = repositories.sparkSession
    cursors = sinks.read_current(spark, f"{root}/cursors")
    if cursors is None:
        cursors = spark.createDataFrame([], "repo_name string, cursor timestamp_ntz")
    names = repositories.select("repo_name").where("repo_name is not null").distinct()
    since = F.coalesce(F.concat(F.date_format("cursor", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")), F.lit(FIRST_CURSOR))
    asked = names.join(cursors, "repo_name", "left").select(
        F.xxhash64("repo_name").alias("request_id"), F.concat(F.lit("repos/"), "repo_name", F.lit("/events")).alias("url"), since.alias("cursor"))
    pages = fetch_pages(spark, asked, transport, FEED_PAGES, f"{root}/polls/{uuid.uuid4().hex}")
    failed = pages.where(~F.col("status").between(200, 299)).select("url").limit(5).collect()
    if failed:
        raise RuntimeError(f"feeds were not answered: {[r['url'] for r in failed]}")
    named = pages.select(F.regexp_extract("url", "^repos/(.*)/events", 1).alias("repo_name"), F.from_json("body", LISTED).alias("events"))
    listed = named.select("repo_name", F.explode("events").alias("e")).select(
        "e.id", "e.type", utc_from_iso("e.created_at").alias("created_at"), F.col("e.actor.login").alias("actor_login"), "repo_name", "e.payload")
    fresh = append_events(latest_per_key(without_stored(listed, stored_events(spark, root), EVENT_KEY), EVENT_KEY, ["created_at"]), root)
    read = named.where(F.size("events") > 0).groupBy("repo_name").agg(F.count("*").alias("pages_read"))
    added = fresh.groupBy("repo_name").agg(F.count("*").alias("new_events"))
    after = sinks.read_current(spark, f"{root}/cursors")
    after = cursors if after is None else after
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (names.join(read, "repo_name", "left").join(added, "repo_name", "left").join(after, "repo_name", "left")
            .select("repo_name", count("pages_read"), count("new_events"),
                    F.coalesce("cursor", ts_lit("1970-01-01T00:00:00")).alias("cursor_after")))
