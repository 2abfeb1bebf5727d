"""Scans, incremental landing, exports, backfills and serving tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, plan_text
from uptake.operators import incremental as inc
from uptake.plans import landing as jobs
from uptake.operators.downloads import daily_stats
from uptake.sources import landing, sinks
from uptake.sources.tables import read_table

CASES = [
    ("scan_project_range", jobs.scan_project_range, jobs.SCAN_PROJECT_RANGE_SQL),
    ("scan_projects_window", jobs.scan_projects_window, jobs.SCAN_PROJECTS_WINDOW_SQL),
    ("scan_calendar_days", jobs.scan_calendar_days, jobs.SCAN_CALENDAR_DAYS_SQL),
    ("ingest_downloads_incremental", jobs.ingest_downloads_incremental,
     jobs.INGEST_DOWNLOADS_INCREMENTAL_SQL),
    ("backfill_daily_windows", jobs.backfill_daily_windows, jobs.BACKFILL_DAILY_WINDOWS_SQL),
    ("export_daily_parquet", jobs.export_daily_parquet, jobs.EXPORT_DAILY_PARQUET_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_split_runs_equal_one_run_and_rerun_lands_nothing(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    projects = ["quillkit", "procorzen"]
    start, mid, end = dt.datetime(2024, 9, 1), dt.datetime(2024, 11, 20, 5), dt.datetime(2025, 2, 3)
    one, two = f"{scratch}/one", f"{scratch}/two"
    landing.ingest_incremental(spark, src, one, projects, start, end)
    landing.ingest_incremental(spark, src, two, projects, start, mid)
    landing.ingest_incremental(spark, src, two, projects, start, end)
    again = landing.ingest_incremental(spark, src, two, projects, start, end)
    a = landing.read_landing(spark, one, src.schema).drop("load_id")
    b = landing.read_landing(spark, two, src.schema).drop("load_id")
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert again.count() == b.where(F.col("load_id") == landing.load_id_for(end)).count()
    expected = src.where(F.col("file.project").isin(projects)
                         & (F.col("timestamp") > F.lit(start)) & (F.col("timestamp") <= F.lit(end)))
    assert expected.count() == a.count()


def test_restart_after_partial_load_lands_nothing_twice(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    projects = ["quillkit"]
    start, end = dt.datetime(2024, 9, 1), dt.datetime(2025, 2, 3)
    root = f"{scratch}/landing"
    # A crashed run leaves part of its load behind: only the first half of its rows.
    partial = (src.where((F.col("file.project") == "quillkit")
                         & (F.col("timestamp") > F.lit(start))
                         & (F.col("timestamp") <= F.lit(dt.datetime(2024, 11, 1))))
               .withColumn("landing_project", F.col("file.project"))
               .withColumn("load_id", F.lit(landing.load_id_for(end))))
    sinks.write_partitions(partial, root, landing.PARTITION_COLS)
    landing.ingest_incremental(spark, src, root, projects, start, end)
    got = landing.read_landing(spark, root, src.schema)
    want = src.where((F.col("file.project") == "quillkit") & (F.col("timestamp") > F.lit(start))
                     & (F.col("timestamp") <= F.lit(end)))
    assert got.count() == want.count()


def test_overwrite_touches_only_its_project(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    root = f"{scratch}/landing"
    start, end = dt.datetime(2024, 9, 1), dt.datetime(2025, 2, 3)
    landing.ingest_incremental(spark, src, root, ["quillkit", "procorzen"], start, end)
    before = landing.read_landing(spark, root, src.schema).where(F.col("landing_project") == "procorzen")
    rows_before = sorted(map(str, before.collect()))
    landing.overwrite_project(spark, src, root, "quillkit", dt.datetime(2024, 12, 1), end)
    landing.overwrite_project(spark, src, root, "quillkit", dt.datetime(2024, 12, 1), end)
    after = landing.read_landing(spark, root, src.schema)
    assert sorted(map(str, after.where(F.col("landing_project") == "procorzen").collect())) == rows_before
    q = after.where(F.col("landing_project") == "quillkit")
    assert q.agg(F.min("timestamp")).first()[0] > dt.datetime(2024, 12, 1)


def test_windows_anchor_at_cursor_time_of_day(spark):
    w = inc.day_windows(spark, dt.datetime(2024, 8, 13, 18), dt.datetime(2024, 8, 15, 6)).collect()
    assert [(r["window_start"], r["window_end"]) for r in w] == [
        (dt.datetime(2024, 8, 13, 18), dt.datetime(2024, 8, 14, 18)),
        (dt.datetime(2024, 8, 14, 18), dt.datetime(2024, 8, 15, 6))]


def _assert_equal_rows(got, want):
    got = got.select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_materialize_equals_full_rebuild(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    early = src.where(F.col("timestamp") < F.lit(dt.datetime(2025, 1, 10)))
    late = src.where(F.col("timestamp") >= F.lit(dt.datetime(2025, 1, 10)))
    # Move a few early rows into the batch so it carries late rows for old days.
    target = f"{scratch}/daily"
    kept, moved = early.where(F.hour("timestamp") != 3), early.where(F.hour("timestamp") == 3)
    sinks.build_daily(kept, target)
    batch = late.unionByName(moved)
    sinks.materialize_daily(src, batch, target)
    _assert_equal_rows(sinks.read_daily(spark, target), daily_stats(src))


def test_scan_filters_reach_parquet(spark, sf_small):
    df = jobs.scan_project_range(spark, sf_small)
    plan = plan_text(df)
    assert "EqualTo(project,quillkit)" in plan
    assert "GreaterThanOrEqual(timestamp,2024-12-31T00:00)" in plan


def test_routed_types_get_one_view_each(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "repo_events")
    counts = {r["type"]: r["rows"] for r in sinks.route_by_type(src, "type", f"{scratch}/ev").collect()}
    views = sinks.register_type_views(spark, f"{scratch}/ev", prefix="ev_")
    assert len(views) == len(counts)
    for t, n in counts.items():
        assert spark.table("ev_" + t).count() == n


def test_materialize_with_day_partitions(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    early = src.where(F.col("timestamp") < F.lit(dt.datetime(2025, 1, 20)))
    target = f"{scratch}/daily"
    sinks.build_daily(early, target, sinks.DAY_PARTITIONS)
    batch = src.where(F.col("timestamp") >= F.lit(dt.datetime(2025, 1, 20)))
    sinks.materialize_daily(src, batch, target, sinks.DAY_PARTITIONS)
    _assert_equal_rows(sinks.read_daily(spark, target), daily_stats(src))


def test_backfill_resumes_without_losing_a_cut_window(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    projects = ["quillkit", "procorzen", "xelxel-ext"]
    cursor = dt.datetime(2025, 1, 10, 6)
    root = f"{scratch}/bf"
    jobs.backfill_windows(spark, src, projects, cursor, dt.datetime(2025, 1, 15, 18), root)
    again = jobs.backfill_windows(spark, src, projects, cursor, dt.datetime(2025, 1, 20), root)
    fresh = jobs.backfill_windows(spark, src, projects, cursor, dt.datetime(2025, 1, 20),
                                  f"{scratch}/bf2")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fresh.collect()))
    total = sum(r["downloads"] for r in again.collect())
    want = src.where(F.col("project").isin(projects) & (F.col("timestamp") >= F.lit(cursor))
                     & (F.col("timestamp") < F.lit(dt.datetime(2025, 1, 20)))).count()
    assert total == want


def test_backfill_one_window_per_job_equals_one_job(spark, sf_small, scratch):
    src = read_table(spark, sf_small, "file_downloads")
    projects = ["quillkit", "procorzen"]
    cursor, now = dt.datetime(2025, 1, 10, 6, 30), dt.datetime(2025, 1, 14, 1)
    one = jobs.backfill_windows(spark, src, projects, cursor, now, f"{scratch}/a", None)
    each = jobs.backfill_windows(spark, src, projects, cursor, now, f"{scratch}/b", 1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, each.collect()))


def test_calendar_days_and_cursor_bounds_reach_parquet(spark, sf_small):
    plan = plan_text(jobs.scan_calendar_days(spark, sf_small))
    assert "GreaterThanOrEqual(timestamp,2024-12-30T00:00)" in plan
    assert "LessThan(timestamp,2025-01-06T00:00)" in plan
    # Numbering writes the sorted rows first; what it sorts is this selection.
    from uptake.operators.incremental import cursor_filter
    plan = plan_text(cursor_filter(read_table(spark, sf_small, "db_family"), "updated", dt.datetime(2024, 6, 1)))
    assert "GreaterThanOrEqual(updated,2024-06-01T00:00)" in plan
