"""Laws that hold for any input: generated download rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from uptake.operators import downloads as dl
from uptake.operators import merge as mg

_T0 = dt.datetime(2024, 12, 20)

rows = st.lists(st.tuples(
    st.integers(0, 24 * 30 - 1),
    st.sampled_from(["a", "b", "C_c", None]),
    st.sampled_from(["1.0", "2.0", None]),
    st.sampled_from(["US", "DE", None]),
    st.sampled_from(["3.12.1", "3.10", "3", "", None]),
    st.sampled_from([("Linux", "1"), (None, "x"), ("x", None), None]),
), min_size=0, max_size=40)


def _rows(df):
    """Rows as comparable, NULL-safe tuples."""
    return sorted(tuple((v is None, v) for v in r) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(current=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9)), max_size=12),
       batch=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9)), max_size=12))
def test_upsert_is_idempotent_and_keyed(spark, current, batch):
    schema = "k long, v long"
    cur = mg.latest_per_key(spark.createDataFrame(current, schema), ["k"], ["v"]) if current else None
    bat = spark.createDataFrame(batch, schema)
    once = mg.merge_upsert(cur, bat, ["k"], ["v"])
    twice = mg.merge_upsert(once, bat, ["k"], ["v"])
    got = sorted(map(tuple, once.collect()))
    assert got == sorted(map(tuple, twice.collect()))
    expect = {k: v for k, v in current}
    expect = {k: max(v for kk, v in current if kk == k) for k in expect}
    for k in {k for k, _ in batch}:
        expect[k] = max(v for kk, v in batch if kk == k)
    assert got == sorted(expect.items())
