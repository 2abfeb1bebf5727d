"""Running a load again, and exporting days that have changed (values are made up)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from uptake.functions.columns import utc_from_iso
from uptake.plans import community
from uptake.sources import landing, sinks
from uptake.sources.tables import read_table

START, END = dt.datetime(2024, 9, 1), dt.datetime(2025, 2, 3)


def _files(root):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)


def test_rerun_of_a_complete_load_writes_no_files(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    root = f"{scratch}/landing"
    first = landing.ingest_incremental(spark, src, root, ["quillkit"], START, END).count()
    before = _files(root)
    # Rows that reach the source later do not make the load run again.
    again = landing.ingest_incremental(spark, src.unionByName(src), root, ["quillkit"], START, END)
    assert again.count() == first > 0
    assert _files(root) == before


def test_project_added_later_is_landed_up_to_the_same_end(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    root = f"{scratch}/landing"
    landing.ingest_incremental(spark, src, root, ["quillkit"], START, END)
    landing.ingest_incremental(spark, src, root, ["quillkit", "procorzen"], START, END)
    want = src.where(F.col("file.project").isin("quillkit", "procorzen")
                     & (F.col("timestamp") > F.lit(START)) & (F.col("timestamp") <= F.lit(END)))
    assert landing.read_landing(spark, root, src.schema).count() == want.count()


def test_overwritten_range_survives_a_run_with_the_same_end(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    root = f"{scratch}/landing"
    landing.ingest_incremental(spark, src, root, ["quillkit"], START, END)
    landing.overwrite_project(spark, src, root, "quillkit", dt.datetime(2024, 12, 1), END)
    kept = landing.read_landing(spark, root, src.schema).count()
    landing.ingest_incremental(spark, src, root, ["quillkit"], START, END)
    assert landing.read_landing(spark, root, src.schema).count() == kept
    # After an overwrite with an earlier end, the next run adds only what follows.
    landing.overwrite_project(spark, src, root, "quillkit", START, dt.datetime(2024, 12, 1))
    landing.ingest_incremental(spark, src, root, ["quillkit"], START, END)
    want = src.where((F.col("file.project") == "quillkit") & (F.col("timestamp") > F.lit(START))
                     & (F.col("timestamp") <= F.lit(END))).count()
    assert landing.read_landing(spark, root, src.schema).count() == want


def test_search_trends_go_on_after_the_latest_stored_day(spark, sf_small, scratch):
    day, today = dt.date(2024, 12, 20), dt.date(2025, 1, 15)
    community.load_search_trends(spark, sf_small, today=day, work_dir=scratch)
    out = community.load_search_trends(spark, sf_small, today=today, work_dir=scratch)
    rows = out.count()
    assert rows == out.select("date", "tool").distinct().count()
    assert rows == community.load_search_trends(spark, sf_small, today=today).count()
    before = _files(scratch)
    community.load_search_trends(spark, sf_small, today=out.agg(F.max("date")).first()[0], work_dir=scratch)
    assert _files(scratch) == before


def test_export_clears_a_day_that_has_become_empty(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads").where(F.col("project") == "quillkit")
    first, last = dt.date(2024, 12, 20), dt.date(2024, 12, 31)
    days = {r["download_date"]: r["row_count"] for r in
            sinks.export_daily_parquet(src, "quillkit", first, last, scratch).collect()}
    gone = min(days)
    less = src.where(F.to_date("timestamp") != F.lit(gone))
    again = {r["download_date"]: r["row_count"] for r in
             sinks.export_daily_parquet(less, "quillkit", first, last, scratch).collect()}
    assert again == {d: n for d, n in days.items() if d != gone}


def test_utc_from_iso_keeps_the_hour_that_repeats_locally(spark):
    df = spark.createDataFrame([("2024-11-03T05:30:00Z",), ("2024-11-03T06:30:00.000001Z",),
                                ("2024-11-03T08:30:00+02:00",), ("no date",), (None,)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(utc_from_iso("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 6, 30, 0, 1),
                   dt.datetime(2024, 11, 3, 6, 30), None, None]


def test_a_second_community_run_only_appends_snapshots(spark, sf_small, scratch):
    from uptake.plans.community import run_community_assets
    first, second = ({r["table_name"]: r["row_count"] for r in run_community_assets(spark, sf_small, scratch).collect()} for _ in range(2))
    appended = {"stories", "story_comments"}
    assert len(first) == 8 and all(second[t] == n * (2 if t in appended else 1) for t, n in first.items())


def test_documents_streamed_newest_first_and_twice(spark, sf_small, scratch):
    from uptake.sources.documents import document_overview, latest_unless_stored, merge_documents
    from uptake.sources.tables import read_table
    issues = read_table(spark, sf_small, "repo_issues")
    middle = issues.selectExpr("percentile_approx(unix_seconds(cast(fetched_at as timestamp)), 0.5)").first()[0]
    newer = f"unix_seconds(cast(fetched_at as timestamp)) >= {middle}"
    for batch in (issues.where(newer), issues.where(f"not ({newer})"), issues.where(newer)):
        merge_documents(latest_unless_stored(batch, f"{scratch}/parts", "d"), f"{scratch}/parts", "d")
    merge_documents(latest_unless_stored(issues, f"{scratch}/whole", "d"), f"{scratch}/whole", "d")
    parts, whole = (document_overview(spark, f"{scratch}/{x}", "d") for x in ("parts", "whole"))
    assert whole.count() > 0 and parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()
