"""Connectors, stores and streams on small rows built by the tests (values are made up)."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from uptake.operators.downloads import daily_stats
from uptake.sources import events as event_store
from uptake.sources import rest, sql
from uptake.sources.tables import read_table
from uptake.streaming import events as se


def test_link_paging_follows_next_until_missing(spark, scratch):
    # Three made-up linked pages; the last has no "next".
    pages = {
        "https://api.example/p1": {"items": [1, 2], "next": "https://api.example/p2"},
        "https://api.example/p2": {"items": [3], "next": "https://api.example/p3"},
        "https://api.example/p3": {"items": [4]},
    }

    def fetch(req):
        return {"status": 200, "body": json.dumps(pages[req["url"]])}

    reqs = spark.createDataFrame([(1, "https://api.example/p1")], "request_id long, url string")
    out = rest.fetch_pages(spark, reqs, rest.function_transport(fetch, 2),
                           rest.Paginator(kind="json_link", next_path="$.next",
                                          records_path="$.items"), f"{scratch}/pages")
    got = sorted((r["page"], r["url"]) for r in out.collect())
    assert got == [(0, "https://api.example/p1"), (1, "https://api.example/p2"),
                   (2, "https://api.example/p3")]


def test_page_count_from_first_page_requests_the_rest_at_once(spark, scratch):
    recorded = spark.createDataFrame(
        [(7, p, 200, json.dumps({"hits": [p], "nbPages": 3})) for p in range(3)]
        + [(8, 0, 200, json.dumps({"hits": [], "nbPages": 1}))],
        "request_id long, page int, status int, body string")
    reqs = spark.createDataFrame([(7, "u7"), (8, "u8")], "request_id long, url string")
    out = rest.fetch_pages(spark, reqs, rest.replay_transport(recorded),
                           rest.Paginator(kind="page_number", total_path="$.nbPages",
                                          records_path="$.hits"), f"{scratch}/pages")
    got = sorted((r["request_id"], r["page"], r["level"]) for r in out.collect())
    assert got == [(7, 0, 0), (7, 1, 1), (7, 2, 1), (8, 0, 0)]


def test_event_stream_loads_each_id_once(spark, scratch):
    def ev(i, t):
        return (str(i), "PushEvent", t, (1, "a"), (2, "o/r"), "{}", True, dt.datetime(2024, 9, 9))
    rows = [ev(1, "2024-09-02T03:00:00Z"), ev(2, "2024-09-02T03:00:00Z"), ev(1, "2024-09-02T03:00:00Z")]
    later = [ev(3, "2024-09-01T01:00:00Z"), ev(2, "2024-09-02T03:00:00Z")]
    source, root, ckpt = f"{scratch}/src", f"{scratch}/events", f"{scratch}/ckpt"
    spark.createDataFrame(rows, se.EVENT_SOURCE_SCHEMA).write.mode("append").parquet(source)
    se.stream_repo_events(se.event_stream(spark, source), root, ckpt).awaitTermination()
    spark.createDataFrame(later, se.EVENT_SOURCE_SCHEMA).write.mode("append").parquet(source)
    se.stream_repo_events(se.event_stream(spark, source), root, ckpt).awaitTermination()
    assert sorted(r["id"] for r in se.read_stored(spark, root).collect()) == ["1", "2", "3"]


def test_event_store_rerun_and_partial_write_add_nothing_twice(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "repo_events")
    root = f"{scratch}/store"
    event_store.load_events(spark, src, root)
    assert event_store.load_events(spark, src, root) == 0
    distinct = src.select("id").distinct().count()
    assert event_store.read_events(spark, root).count() == distinct
    # A run that wrote its rows but died before storing its cursor.
    other = f"{scratch}/store2"
    rows = spark.read.schema(event_store.STORE_SCHEMA).parquet(f"{root}/events")
    rows.where(F.col("created_at") > F.lit(dt.datetime(2024, 1, 1))).limit(5) \
        .write.mode("append").partitionBy("type").parquet(f"{other}/events")
    event_store.load_events(spark, src, other)
    assert event_store.read_events(spark, other).count() == distinct


def test_sql_table_incremental_runs_merge_ties(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "db_family")
    target = f"{scratch}/family"
    start = dt.datetime(2024, 1, 1)
    for _ in range(3):
        out = sql.load_table_incremental(spark, src, target, ["family_acc"], "updated", start)
    want = src.where(F.col("updated") >= F.lit(start)).count()
    assert out.count() == want
    assert out.select("family_acc").distinct().count() == want


def test_bulk_stage_round_trips_odd_values(spark, scratch):
    # Made-up rows with quotes, separators, newlines, padding, empty and NULL text.
    rows = [("a", ' lead, "q"\nnext ', bytearray(b"\x00\x01"), dt.datetime(2024, 1, 1, 1, 2, 3, 45)),
            ("b", "", None, None), ("c", None, bytearray(b""), dt.datetime(2024, 5, 5))]
    df = spark.createDataFrame(rows, "k string, t string, b binary, ts timestamp_ntz")
    back = sql.bulk_transfer(df, f"{scratch}/stage", "csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_copy_database_views_only_when_asked(spark, sf_small, scratch):
    fam = read_table(spark, sf_small, "db_family")
    tables = {"family": sql.TableSpec(fam, ["family_acc"]),
              "family_view": sql.TableSpec(fam.select("family_acc"), is_view=True)}
    names = {r["table_name"] for r in sql.copy_database(spark, tables, f"{scratch}/a").collect()}
    assert names == {"family"}
    names = {r["table_name"] for r in sql.copy_database(spark, tables, f"{scratch}/b",
                                                        only=["family_view"]).collect()}
    assert names == {"family_view"}


def test_export_to_parquet_from_cursor(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "db_family")
    last = dt.datetime(2024, 6, 1)
    out = sql.export_to_parquet(spark, src, f"{scratch}/out", "updated", last)
    assert out.count() == src.where(F.col("updated") >= F.lit(last)).count()
