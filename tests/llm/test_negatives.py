"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from uptake.llm import negatives

ROWS = "vec_id long, label int, vector array<long>, area string"


def _brute_force(rows: list, anchors: set, k: int, n: int) -> set:
    out = set()
    for own, label, anchor, _ in rows:
        if own not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other == label) for i, other, v, _ in rows if i != own)
        for low, positive, _ in [s for s in scores if s[2]][:k]:
            fits = [(-s, i) for s, i, same in scores if not same and 30 * -low <= 100 * -s <= 90 * -low]
            out |= {(own, positive, rank, i, -low, s) for rank, (s, i) in enumerate(fits[:n], 1)}
    return out


def _made_up(count: int) -> list:
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(6, 12))
    vectors = (middles[rng.integers(0, 6, count)] + rng.normal(size=(count, 12)) * 0.4) * rng.choice([3, 10, 40], (count, 1))
    rows = [(i, int(l), [int(x) for x in v], "clash") for i, l, v in zip(range(count), rng.choice(3, count, p=[0.7, 0.2, 0.1]), vectors)]
    # Equal vectors, a vector without length, and a shorter one.
    return rows + [(count + i, i % 2, rows[3][2], "") for i in range(6)] + [(count + 9, 1, [0] * 12, ""), (count + 10, 1, [50, 2], "")]


@pytest.mark.parametrize("block", [negatives.BLOCK_VECTORS, 90])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(negatives, "BUCKET_VECTORS", 50)
    rows = _made_up(300)
    odd = [(None, 1, [1] * 12, ""), (900, None, [99] * 12, ""), (901, 1, None, ""), rows[5]]
    table = spark.createDataFrame(rows + odd, ROWS)
    got = negatives.hard_negatives(table.where("vec_id % 10 = 0"), table).collect()
    assert len(got) > 300 and len({tuple(r) for r in got}) == len(got)
    assert {tuple(r) for r in got} == _brute_force(rows, {r[0] for r in rows if r[0] % 10 == 0}, 5, 10)


def test_no_rows_give_no_negatives(spark):
    table = spark.createDataFrame([(1, 1, [1])], "vec_id long, label int, vector array<long>")
    assert negatives.hard_negatives(table, table).count() == 0
    assert negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_coordinate_ranges_lose_no_close_vector():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(4000, 8)) * 100).astype(np.int64)
    index = negatives.LengthBuckets(vectors)
    for anchor in vectors[:40]:
        scores = vectors @ anchor
        least = int(np.sort(scores)[-20])
        found = [rows for rows, _ in index.scores(anchor, lambda: least)]
        assert set(np.flatnonzero(scores >= least)) <= set(np.concatenate(found)) and sum(map(len, found)) < 2000
