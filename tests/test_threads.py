"""Threads rebuilt from parents, against walking up comment by comment."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from uptake.operators.threads import comment_threads
from uptake.plans import community
from uptake.sources.tables import read_table

COMMENTS = "comment_id long, story_id long, parent_id long, created_at timestamp_ntz, depth string"


def _walked(rows: list) -> dict:
    best = {}
    for c, story, parent, at, *_ in rows:
        best[c] = max(best.get(c, (dt.datetime.min, 0, 0)), (at, -parent, -story))
    parents = {c: -b[1] for c, b in best.items()}
    found, below = {}, Counter()
    for c in parents:
        path, at = [], c
        while at in parents and at not in path:
            path.append(at)
            at = parents[at]
        if at not in path:
            root = path[-1]
            found[c] = (root, len(path) - 1, parents[root] == -best[root][2])
            below.update(path[1:])
    return {c: (-b[2], *((found[c][0], found[c][1], below[c], found[c][2]) if c in found else (None,) * 4)) for c, b in best.items()}


def _got(frame) -> dict:
    return {r["comment_id"]: tuple(r)[1:] for r in frame.collect()}


def test_made_up_threads_with_loops_and_missing_parents(spark):
    rng, at = random.Random(5), dt.datetime(2025, 1, 1)
    rows = [(i, 1, i - 1 if i > 100 else 1, at, "clash") for i in range(100, 140)]
    rows += [(i, 2, rng.choice([2, *range(200, i)]), at, "") for i in range(200, 260)]
    # A loop of three with a comment below it, its own parent, a parent that was never fetched, and a newer copy.
    rows += [(301, 3, 302, at, ""), (302, 3, 303, at, ""), (303, 3, 301, at, ""), (304, 3, 301, at, ""), (305, 3, 305, at, ""),
             (306, 3, 999, at, ""), (307, 3, 306, at, ""), (307, 3, 3, at.replace(year=2024), ""), (307, 3, 400, at, "")]
    assert _got(comment_threads(spark.createDataFrame(rows, COMMENTS))) == _walked(rows)
    assert comment_threads(spark.createDataFrame([], COMMENTS)).count() == 0


def test_threads_of_odd_comments(spark, odd_dir):
    rows = [tuple(r) for r in read_table(spark, odd_dir, "hn_comments").select("comment_id", "story_id", "parent_id", "created_at").collect()]
    assert _got(community.comment_threads(spark, odd_dir)) == _walked(rows)
