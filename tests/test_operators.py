"""Operator edge cases on small rows built by the tests (values are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.operators import conform as cf
from uptake.operators import github as gh
from uptake.operators import incremental as inc
from uptake.operators import merge as mg
from uptake.operators import nested as ns
from uptake.operators import trends as tr


def test_cursor_filter_both_directions(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, None]], "c long")
    up = sorted(r[0] for r in inc.cursor_filter(df, "c", 2, 4, "max").collect())
    down = sorted(r[0] for r in inc.cursor_filter(df, "c", 4, 2, "min").collect())
    assert up == [2, 3] and down == [3, 4]
    assert sorted(r[0] for r in inc.cursor_filter(df, "c", 4, None, "max").collect()) == [4, 5]
    with pytest.raises(ValueError):
        inc.cursor_filter(df, "c", 1, 2, "sideways")


def test_cursor_dedup_keeps_only_unseen_keys_at_the_bound(spark):
    previous = spark.createDataFrame([("a", 5), ("z", 4)], "id string, c long")
    batch = spark.createDataFrame([("a", 5), ("b", 5), ("z", 6)], "id string, c long")
    got = sorted(r["id"] for r in inc.cursor_dedup(batch, previous, "c", 5).collect())
    assert got == ["b", "z"]


def test_advance_cursor_keeps_old_value_on_empty_batch(spark):
    empty = spark.createDataFrame([], "c timestamp_ntz")
    old = dt.datetime(2024, 1, 1)
    assert inc.advance_cursor(empty, "c", old).first()["cursor"] == old
    batch = spark.createDataFrame([(dt.datetime(2024, 2, 1),), (None,)], "c timestamp_ntz")
    assert inc.advance_cursor(batch, "c", old).first()["cursor"] == dt.datetime(2024, 2, 1)
    assert inc.advance_cursor(batch, "c", old, "min").first()["cursor"] == old


def test_global_position_matches_sorted_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5003).alias("v"))
    out = inc.cursor_ordered_chunks(df, "v", None, "max", chunk_size=1000).collect()
    ordered = sorted(r["v"] for r in out)
    by_pos = [r["v"] for r in sorted(out, key=lambda r: r["position"])]
    assert by_pos == ordered
    assert sorted(r["position"] for r in out) == list(range(1, 5001))
    assert max(r["chunk"] for r in out) == 5
    first_two = inc.cursor_ordered_chunks(df, "v", None, "max", chunk_size=1000, chunks=2)
    assert first_two.count() == 2000


def test_late_rows_count_only_rows_behind_their_project_mark(spark):
    schema = "timestamp timestamp_ntz, file struct<project:string>"
    t = dt.datetime(2025, 1, 10, 12)
    landed = spark.createDataFrame([(t, ("p",)), (t, ("q",))], schema)
    batch = spark.createDataFrame([(t - dt.timedelta(days=3), ("p",)), (t, ("p",)),
                                   (t + dt.timedelta(hours=1), ("p",)),
                                   (t - dt.timedelta(days=1), ("r",))], schema)
    got = {(r["project"], r["download_date"]): r["late"]
           for r in inc.late_rows_behind_mark(landed, batch).collect()}
    assert got == {("p", dt.date(2025, 1, 7)): 1, ("p", dt.date(2025, 1, 10)): 1}


def test_upsert_replaces_rejects_null_keys_and_honours_merge_key(spark):
    current = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "a", 1)],
                                    "k long, grp string, v long")
    batch = spark.createDataFrame([(1, "a", 5), (1, "a", 7), (None, "x", 9), (4, "c", 1)],
                                  "k long, grp string, v long")
    got = sorted(tuple(r) for r in mg.merge_upsert(current, batch, ["k"], ["v"]).collect())
    assert got == [(1, "a", 7), (2, "b", 1), (3, "a", 1), (4, "c", 1)]
    got = sorted(tuple(r) for r in mg.merge_upsert(current, batch, ["k"], ["v"],
                                                   merge_key=["grp"]).collect())
    assert got == [(1, "a", 7), (2, "b", 1), (4, "c", 1)]
    once = mg.merge_upsert(current, batch, ["k"], ["v"])
    twice = mg.merge_upsert(once, batch, ["k"], ["v"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


DOC_SCHEMA = ("k long, fetched_at long, comments array<struct<id:string, "
              "groups:array<struct<content:string>>>>")


def test_normalize_and_nested_merge_remove_orphans(spark):
    current = spark.createDataFrame([(1, 1, [("c1", [("UP",)]), ("c2", [])]), (2, 1, [("c3", None)])],
                                    DOC_SCHEMA)
    batch = spark.createDataFrame([(1, 2, [])], DOC_SCHEMA)
    cur = ns.normalize_nested(current, "docs", ["k"], max_nesting=1)
    assert set(cur) == {"docs", "docs__comments"}
    kids = sorted((r["k"], r["_pos"], r["id"], r["groups"]) for r in cur["docs__comments"].collect())
    assert kids == [(1, 0, "c1", '[{"content":"UP"}]'), (1, 1, "c2", "[]"), (2, 0, "c3", None)]
    merged = mg.merge_nested(cur, ns.normalize_nested(batch, "docs", ["k"], 1), "docs", ["k"],
                             ["fetched_at"])
    assert sorted((r["k"], r["id"]) for r in merged["docs__comments"].collect()) == [(2, "c3")]
    assert sorted((r["k"], r["fetched_at"]) for r in merged["docs"].collect()) == [(1, 2), (2, 1)]
    deeper = ns.normalize_nested(current, "docs", ["k"], max_nesting=2)
    groups = deeper["docs__comments__groups"].collect()
    assert [(r["k"], r["_pos_1"], r["_pos"], r["content"]) for r in groups] == [(1, 0, 0, "UP")]


ISSUE_SCHEMA = T.StructType([
    T.StructField("repository_owner", T.StringType()), T.StructField("repository_name", T.StringType()),
    T.StructField("number", T.LongType()), T.StructField("createdAt", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("comments", T.StructType([
        T.StructField("totalCount", T.LongType()),
        T.StructField("nodes", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("reactionGroups", T.ArrayType(T.StructType([
                T.StructField("content", T.StringType()),
                T.StructField("createdAt", T.TimestampNTZType())])))])))])),
])


def test_newest_per_repo_cap_rounds_up_to_whole_pages(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("o", "r", n, t0 + dt.timedelta(hours=n), t0, None) for n in range(250)]
    docs = spark.createDataFrame(rows, ISSUE_SCHEMA)
    kept = gh.newest_per_repo(docs, 150, 100).collect()
    assert len(kept) == 200 and min(r["number"] for r in kept) == 50
    assert {r["rank"] for r in kept} == set(range(1, 201))
    everything = gh.newest_per_repo(docs, 0).collect()
    assert len(everything) == 250
    assert {(r["number"], r["rank"]) for r in everything} == {(n, 250 - n) for n in range(250)}


def test_reactions_attach_only_to_reacted_comments(spark):
    t = dt.datetime(2024, 3, 1)
    docs = spark.createDataFrame([
        ("o", "r", 1, t, t, (3, [("c1", [("UP", t), ("EYES", None)]),
                                 ("c2", [("UP", None), ("EYES", None)]),
                                 ("c3", None)])),
    ], ISSUE_SCHEMA)
    fetched = spark.createDataFrame([("c1", (120, [("x",), ("y",)])), ("c2", (1, [("z",)])),
                                     ("gone", (5, []))],
                                    "id string, reactions struct<totalCount:long, "
                                    "nodes:array<struct<content:string>>>")
    got = {r["comment_id"]: (r["position"], r["reactions_totalCount"], r["reactions_listed"])
           for r in gh.attach_comment_reactions(docs, fetched).collect()}
    assert got == {"c1": (0, 120, 2), "c2": (1, None, None), "c3": (2, None, None)}
    assert [r["comment_id"] for r in gh.reacted_comments(docs).collect()] == ["c1"]
    shaped = gh.with_attached_reactions(docs, fetched).first()["comments"]["nodes"]
    assert [c["id"] for c in shaped] == ["c1", "c2", "c3"]
    assert shaped[0]["reactions_totalCount"] == 120 and shaped[1]["reactions"] is None


def test_trends_long_keeps_nulls_and_latest_fetch_wins(spark):
    wide = spark.createDataFrame([
        (dt.date(2024, 1, 1), 10, None, False, dt.datetime(2024, 1, 5)),
        (dt.date(2024, 1, 1), 20, 3, True, dt.datetime(2024, 1, 12)),
        (dt.date(2024, 1, 2), None, 4, False, dt.datetime(2024, 1, 5)),
    ], "date date, a long, b long, isPartial boolean, fetched_at timestamp_ntz")
    long = tr.trends_long(wide, ["a", "b"])
    assert long.count() == 6 and long.where(F.col("popularity").isNull()).count() == 2
    got = {(r["date"], r["tool"]): r["popularity"]
           for r in tr.latest_trends(long, dt.date(2024, 1, 1), dt.date(2024, 1, 2)).collect()}
    assert got == {(dt.date(2024, 1, 1), "a"): 20, (dt.date(2024, 1, 1), "b"): 3,
                   (dt.date(2024, 1, 2), "a"): None, (dt.date(2024, 1, 2), "b"): 4}
    assert tr.latest_trends(long, dt.date(2024, 1, 2), dt.date(2024, 1, 2)).count() == 0


def test_unwrap_json_cases(spark):
    df = spark.createDataFrame([('"{\\"a\\":1}"',), ("null",), ('{"a":"b"}',), (None,), ('"',)],
                               "j string")
    got = [r[0] for r in df.select(cf.unwrap_json(F.col("j"))).collect()]
    assert got == ['{"a":1}', None, '{"a":"b"}', None, '"']


def test_coerce_and_drop_null_columns(spark):
    df = spark.createDataFrame([("27.345", None, "x"), ("n/a", None, None), ("", None, "y")],
                               "d string, notes string, other string")
    got = [r[0] for r in cf.coerce_decimals(df, {"d": T.DecimalType(10, 2)}).collect()]
    assert [str(x) if x is not None else None for x in got] == ["27.35", None, None]
    assert cf.drop_untyped_null_columns(df, ["notes", "other"]).columns == ["d", "other"]


def test_select_columns_errors_on_unknown(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, c long")
    assert cf.select_columns(df, keep=["c", "a"]).columns == ["c", "a"]
    assert cf.select_columns(df, drop=["b"]).columns == ["a", "c"]
    with pytest.raises(ValueError):
        cf.select_columns(df, keep=["nope"])


def test_conform_types_levels(spark):
    df = spark.createDataFrame([("7", "1.005", "12:00:00")], "n string, d string, t string")
    cols = [cf.SourceColumn("n", "integer"), cf.SourceColumn("d", "numeric", 10, 2),
            cf.SourceColumn("t", "time")]
    full = cf.conform_types(df, cols, "full")
    assert [f.dataType for f in full.schema.fields] == [T.LongType(), T.DecimalType(10, 2),
                                                        T.StringType()]
    precise = cf.conform_types(df, cols, "full_with_precision")
    assert precise.schema["n"].dataType == T.IntegerType()
    assert cf.conform_types(df, cols, "minimal").schema == df.schema
    hinted = cf.conform_types(df, cols, "full", hints={"n": T.StringType()})
    assert hinted.schema["n"].dataType == T.StringType()


def test_contract_modes(spark):
    known = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    batch = spark.createDataFrame([("a", "1", None), ("b", "x", "new")],
                                  "id string, n string, extra string")
    with pytest.raises(ValueError):
        cf.apply_contract(batch, known, "freeze")
    assert cf.apply_contract(batch, known, "evolve").columns == ["id", "n", "extra"]
    dv = sorted(tuple(r) for r in cf.apply_contract(batch, known, "discard_value").collect())
    assert dv == [("a", 1), ("b", None)]
    dr = [tuple(r) for r in cf.apply_contract(batch, known, "discard_row").collect()]
    assert dr == [("a", 1)]


def test_custom_cursor_aggregate(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "c long")
    out = inc.advance_cursor(df, "c", 0, value_type=T.LongType(),
                             aggregate=lambda c: F.percentile_approx(c, 0.5))
    assert out.first()["cursor"] == 5
    empty = spark.createDataFrame([], "c long")
    assert inc.advance_cursor(empty, "c", 7, value_type=T.LongType(),
                              aggregate=F.min).first()["cursor"] == 7


def test_partition_dir_escapes_like_spark(spark, scratch):
    from uptake.sources import fs
    df = spark.createDataFrame([("a/b=c", 1), (None, 2), ("plain", 3)], "p string, v long")
    df.write.partitionBy("p").parquet(scratch + "/t")
    import os
    names = set(os.listdir(scratch + "/t"))
    for value in ("a/b=c", None, "plain"):
        assert fs.partition_dir("p", value) in names


def test_marks_fall_back_to_the_start(spark):
    start = dt.datetime(2024, 9, 1)
    got = {r["project"]: r["mark"] for r in inc.high_water_marks(spark, None, ["b", "a", "a"], start)
           .collect()}
    assert got == {"a": start, "b": start}
    landed = spark.createDataFrame([(dt.datetime(2024, 10, 1), ("a",)), (None, ("a",))],
                                   "timestamp timestamp_ntz, file struct<project:string>")
    got = {r["project"]: r["mark"] for r in inc.high_water_marks(spark, landed, ["a", "b"], start)
           .collect()}
    assert got == {"a": dt.datetime(2024, 10, 1), "b": start}
    assert inc.select_after_marks(landed, [], dt.datetime(2025, 1, 1)).count() == 0
