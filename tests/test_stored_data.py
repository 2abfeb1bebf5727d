"""Stored tables keep their newest rows whatever order batches and failures come in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from uptake.operators import conform
from uptake.operators import incremental as inc
from uptake.operators.github import latest_forks
from uptake.operators.merge import merge_upsert
from uptake.plans import downloads as dl_jobs
from uptake.plans.github import load_documents
from uptake.sources import events as store
from uptake.sources import fs, sinks
from uptake.sources.tables import read_table
from uptake.streaming import events as se
from tests.compare import plan_text


def test_positions_are_exact_with_columns_beyond_the_sort_keys(spark):
    n = 2_000_000
    df = spark.range(0, n, numPartitions=9).select(
        ((F.col("id") * 7919) % n).alias("v"), F.sha1(F.col("id").cast("string")).alias("carried"))
    out = inc.global_position(df.orderBy("v"))
    got = out.agg(F.count("*"), F.countDistinct("v"), F.sum(F.abs(F.col("position") - F.col("v") - 1))).first()
    assert tuple(got) == (n, n, 0)


def test_older_batches_do_not_replace_newer_rows(spark):
    new = spark.createDataFrame([(1, 5, "new"), (2, 1, "two")], "k long, at long, v string")
    old = spark.createDataFrame([(1, 3, "old"), (3, 1, "three")], "k long, at long, v string")
    got = merge_upsert(new, old, ["k"], order_by=["at"], keep_newer=True).collect()
    assert sorted(map(tuple, got)) == [(1, 5, "new"), (2, 1, "two"), (3, 1, "three")]


def test_documents_loaded_newest_first_end_like_one_load(spark, sf_mid, scratch):
    docs = read_table(spark, sf_mid, "repo_issues").where("item_type = 'issue'")
    reactions = read_table(spark, sf_mid, "comment_reactions")
    once = load_documents(spark, docs, reactions, f"{scratch}/once", "issues")
    middle = docs.agg(F.expr("percentile(unix_micros(cast(fetched_at as timestamp)), 0.5)")).first()[0]
    late = F.expr(f"unix_micros(cast(fetched_at as timestamp)) > {middle}")
    load_documents(spark, docs.where(late), reactions, f"{scratch}/twice", "issues")
    twice = load_documents(spark, docs.where(~late), reactions, f"{scratch}/twice", "issues")
    keys = ["repository_owner", "repository_name", "number", "fetched_at", "state"]
    assert once.select(*keys).exceptAll(twice.select(*keys)).isEmpty()
    assert once.count() == twice.count()


def test_an_empty_pointer_is_an_error_and_writes_replace_it_whole(spark, scratch):
    table = f"{scratch}/t"
    assert sinks.read_current(spark, table) is None
    sinks.write_version(spark.range(3), table)
    sinks.write_version(spark.range(5), table)
    assert sinks.read_current(spark, table).count() == 5
    fs.write_text(spark, f"{table}/_CURRENT", "")
    with pytest.raises(ValueError, match="_CURRENT"):
        sinks.read_current(spark, table)


def test_only_a_single_json_string_is_unwrapped(spark):
    texts = ['"a","b"', '"a"', '"', '"{}"', "null", '"a" ']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, j string")
    got = [r[0] for r in df.orderBy("i").select(conform.unwrap_json(F.col("j"))).collect()]
    assert got == ['"a","b"', "a", '"', "{}", None, '"a" ']


@pytest.mark.parametrize("lateness,kept", [(None, ["1", "2", "3"]), ("400 days", ["1", "2", "3"]), ("1 day", ["1", "3"])])
def test_streamed_events_are_kept_once_whatever_their_copies_say(spark, scratch, lateness, kept):
    # Events made up for the test, months apart and out of order; copies of the first differ in type and time.
    def event(i, day, kind="PushEvent"):
        return (str(i), kind, f"2024-{day}T03:00:00Z", (1, "a"), (2, "o/r"), "{}", True, dt.datetime(2024, 9, 9))
    for rows in ([event(1, "12-01")], [event(1, "12-01"), event(1, "12-02", "ForkEvent"), event(2, "01-05"), event(3, "12-03")]):
        spark.createDataFrame(rows, se.EVENT_SOURCE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        se.stream_repo_events(se.event_stream(spark, f"{scratch}/source", 1), f"{scratch}/events", f"{scratch}/checkpoint",
                              lateness=lateness).awaitTermination()
    assert sorted(r["id"] for r in se.read_stored(spark, f"{scratch}/events").collect()) == kept


def test_an_event_listed_again_with_another_time_loads_once(spark, scratch):
    # Made up: the second listing of event 1 moves it behind the cursor's moment.
    def event(i, day):
        return (str(i), "PushEvent", f"2024-05-{day}T03:00:00Z", (1, "a"), (2, "o/r"), "{}", True, dt.datetime(2024, 9, day))
    for rows in ([event(1, 10), event(2, 11)], [event(1, 12), event(3, 12)]):
        store.load_events(spark, spark.createDataFrame(rows, se.EVENT_SOURCE_SCHEMA), scratch)
    assert sorted(r["id"] for r in store.read_events(spark, scratch).collect()) == ["1", "2", "3"]


def test_tied_forks_prefer_a_known_owner_then_the_later_creation(spark):
    # Made up: rows of one fork fetched at the same moment.
    at = dt.datetime(2025, 1, 9)
    rows = [("o", "r", "f", at.replace(day=3), None, None, at), ("o", "r", "f", at.replace(day=1), "u1", "a", at),
            ("o", "r", "f", at.replace(day=2), "u3", "a", at), ("o", "r", "f", at.replace(day=2), "u2", None, at),
            ("o", "r", "f", at.replace(day=2), "u2", "b", at), ("o", "r", "f", at.replace(day=8), "u9", "z", at.replace(day=8))]
    flat = spark.createDataFrame(rows, "repository_owner string, repository_name string, id string, createdAt timestamp_ntz, "
                                       "owner_id string, owner_login string, fetched_at timestamp_ntz")
    assert [tuple(r)[3:6] for r in latest_forks(flat).collect()] == [(at.replace(day=2), "u2", "b")]


def test_reports_read_recent_events_only(spark, sf_small):
    plan = plan_text(dl_jobs.downloads_by_python_version(spark, sf_small))
    assert "GreaterThanOrEqual(timestamp," in plan
