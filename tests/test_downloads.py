"""Daily table, weekly rollup and reports against plain SQL over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, plan_text
from uptake.operators import downloads as dl
from uptake.operators import reports as rp
from uptake.plans import downloads as jobs

CASES = [
    ("weekly_downloads", jobs.weekly_downloads, jobs.WEEKLY_DOWNLOADS_SQL, ["week_start_date"]),
    ("refresh_date", jobs.refresh_date, jobs.REFRESH_DATE_SQL, None),
    ("project_years", jobs.project_years, jobs.PROJECT_YEARS_SQL, None),
    ("monthly_downloads", jobs.monthly_downloads, jobs.MONTHLY_DOWNLOADS_SQL, ["downloads"]),
    ("recent_weeks", jobs.recent_weeks, jobs.RECENT_WEEKS_SQL, ["week_start_date"]),
    ("top_python_versions", jobs.top_python_versions, jobs.TOP_PYTHON_VERSIONS_SQL,
     ["python_version", "total_downloads"]),
    ("top_countries", jobs.top_countries, jobs.TOP_COUNTRIES_SQL,
     ["country_code", "total_downloads"]),
    ("downloads_by_python_version", jobs.downloads_by_python_version,
     jobs.DOWNLOADS_BY_PYTHON_VERSION_SQL, ["total_downloads"]),
    ("downloads_by_country", jobs.downloads_by_country, jobs.DOWNLOADS_BY_COUNTRY_SQL,
     ["total_downloads"]),
    ("python_minor_versions", jobs.python_minor_versions, jobs.PYTHON_MINOR_VERSIONS_SQL, None),
    ("python_version_share", jobs.python_version_share, jobs.PYTHON_VERSION_SHARE_SQL, None),
    ("version_adoption", jobs.version_adoption, jobs.VERSION_ADOPTION_SQL, None),
    ("ci_download_share", jobs.ci_download_share, jobs.CI_DOWNLOAD_SHARE_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,order", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql, order):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, ordered_by=order)


def test_python_minor_edge_values(spark):
    df = spark.createDataFrame([("3.10.12",), ("3.13.0rc1",), ("3",), ("",), (None,), ("3.1",)],
                               "v string")
    got = [r[0] for r in df.select(F.col("v"), jobs.dl.python_minor("v")).collect()]
    assert got == ["3.10.12", "3.13.0rc1", "3", "", None, "3.1"]
    got = [r[0] for r in df.select(dl.python_minor("v")).collect()]
    assert got == ["3.10", "3.13", "3.", ".", None, "3.1"]


def test_recent_cutoff_is_monday_of_four_weeks_ago(spark):
    df = spark.range(1).select(rp.recent_cutoff(F.lit(dt.date(2025, 1, 30))).alias("c"))
    assert df.first()["c"] == dt.date(2024, 12, 30)


def test_daily_law_sum_equals_rows(spark, sf_mid):
    events = spark.read.parquet(f"{sf_mid}/file_downloads.parquet")
    daily = dl.daily_stats(events)
    weekly = rp.weekly_downloads(daily)
    n = events.count()
    assert daily.agg(F.sum("daily_download_sum")).first()[0] == n
    assert weekly.agg(F.sum("weekly_download_sum")).first()[0] == n


def test_daily_plan_prunes_nested_columns(spark, sf_small):
    daily = jobs.daily_stats(spark, sf_small)
    plan = plan_text(daily)
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("url", "tls_cipher", "openssl_version", "installer", "filename"):
        assert unused not in read_schema, read_schema
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


@pytest.mark.parametrize("job", [jobs.daily_stats, jobs.weekly_downloads, jobs.monthly_downloads,
                                 jobs.downloads_by_country, jobs.top_python_versions,
                                 jobs.python_version_share, jobs.approx_country_reach])
def test_report_plans_stay_in_the_jvm(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    assert not any(n in plan for n in PYTHON_NODES)


def test_top_values_reach_the_breakdown_as_a_broadcast_semi_join(spark, sf_small):
    plan = plan_text(jobs.downloads_by_python_version(spark, sf_small))
    assert "BroadcastExchange" in plan and "LeftSemi" in plan
    assert "TakeOrderedAndProject" in plan
