"""Adoption reports against plain SQL, hand-worked rows and a naive forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from uptake.operators import audience
from uptake.operators import popularity as pop
from uptake.plans import insights

CASES = [
    (insights.package_popularity, insights.PACKAGE_POPULARITY_SQL),
    (insights.repo_maintenance_health, insights.REPO_MAINTENANCE_HEALTH_SQL),
    (insights.shared_stargazers, insights.SHARED_STARGAZERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_shared_audience_counts_each_star_once(spark):
    rows = [("o", "a", ("1",)), ("o", "a", ("1",)), ("o", "a", ("2",)), ("o", "b", ("1",)), ("o", "c", ("3",)), ("o", "c", (None,))]
    edges = spark.createDataFrame(rows, "repository_owner string, repository_name string, node struct<id:string>")
    assert [tuple(r) for r in audience.shared_stargazers(edges).collect()] == [("o/a", "o/b", 1, 0.5)]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_forecast_is_no_worse_than_repeating_last_week(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = insights.forecast_downloads(spark, data_dir).collect()
    as_of = min(r["week_start"] for r in rows)
    counts = dict(((p, w.date() if isinstance(w, dt.datetime) else w), n) for p, w, n in duck(data_dir).execute(
        "SELECT project, date_trunc('week', timestamp), count(*) FROM file_downloads GROUP BY ALL").fetchall())
    assert len(rows) == 4 * len({p for p, w in counts if p is not None and w is not None and w < as_of})
    ours = sum((r["forecast"] - counts.get((r["project"], r["week_start"]), 0)) ** 2 for r in rows)
    naive = sum((counts.get((r["project"], as_of - dt.timedelta(7)), 0) - counts.get((r["project"], r["week_start"]), 0)) ** 2 for r in rows)
    assert ours <= naive and all(r["forecast"] >= 0 for r in rows)


def test_forecast_knows_nothing_after_its_date(spark):
    events = spark.range(200).select(F.lit("p").alias("project"), F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(cast(id as int))").alias("timestamp"))
    as_of = dt.date(2024, 5, 6)
    known = pop.recent_weekly_counts(events, as_of).first()["weeks"]
    assert known == [7.0] * len(known)
    assert pop.recent_weekly_counts(events.where("timestamp < '2024-05-06'"), as_of).first()["weeks"] == known
