"""Code-host, news-site, search-interest, source-database and REST jobs
against plain SQL over the same tables."""

from __future__ import annotations

import pytest
from uptake.plans import github as gh


def test_issue_loads_in_batches_equal_one_load(spark, sf_small, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from uptake.sources.tables import read_table
    docs = read_table(spark, sf_small, "repo_issues").where(F.col("item_type") == "issue")
    reactions = read_table(spark, sf_small, "comment_reactions")
    cut = F.lit(dt.datetime(2024, 12, 1))
    one = gh.load_documents(spark, docs, reactions, f"{scratch}/one", "issues")
    gh.load_documents(spark, docs.where(F.col("fetched_at") < cut), reactions, f"{scratch}/two",
                      "issues")
    two = gh.load_documents(spark, docs.where(F.col("fetched_at") >= cut), reactions,
                            f"{scratch}/two", "issues")
    cols = [c for c in one.columns]
    assert sorted(map(str, one.select(*cols).collect())) == sorted(map(str, two.select(*cols).collect()))


def test_issue_load_writes_child_tables_with_reactions(spark, sf_small, scratch):
    from pyspark.sql import functions as F

    from uptake.sources import sinks
    from uptake.sources.tables import read_table
    docs = read_table(spark, sf_small, "repo_issues").where(F.col("item_type") == "issue")
    reactions = read_table(spark, sf_small, "comment_reactions")
    gh.load_documents(spark, docs, reactions, scratch, "issues")
    comments = sinks.read_current(spark, f"{scratch}/issues__comments")
    assert comments is not None and "reactions_totalCount" in comments.columns
    assert "reactionGroups" not in comments.columns
    latest = gh.gh.latest_documents(docs)
    assert comments.count() == latest.select(F.explode("comments.nodes")).count()
    attached = gh.gh.attach_comment_reactions(latest, reactions)
    want = attached.where(F.col("reactions_totalCount").isNotNull()).count()
    assert comments.where(F.col("reactions_totalCount").isNotNull()).count() == want
    child = sinks.read_current(spark, f"{scratch}/issues__comments__reactions")
    if want:
        assert child is not None and child.count() > 0
