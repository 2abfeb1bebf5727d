"""The vocabulary audit against its SQL and small counts by hand."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from uptake.llm import divergence
from uptake.llm.divergence import SOURCE_DIVERGENCE_SQL

DOCS = "doc_id long, text string, lang string, source string, term string"


def _expected(path: str) -> list:
    with duckdb.connect() as db:
        db.execute(f"create view documents as select * from '{path}'")
        return sorted(db.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def _made_up(rng: random.Random) -> list[tuple]:
    vocabulary = ["a", "Tee", "wordword", "ninechars", "sixteenlettersxx", "seventeenlettersx", "Übung", "übung", "日本語", "eighteen" * 5]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["aa", "bb", None, ""]), rng.choice(["s1", "s2", "S2", None])
        words = rng.choices(vocabulary, [3 + (source == "s1") * i % 5 for i in range(10)], k=rng.randint(0, 30))
        rows.append((i, rng.choice([" ", "1", "_\n", "'"]).join(words), lang, source, "clash"))
    return rows + [(900, None, "aa", "only null", ""), (901, "rare", "cc", "s1", ""), (902, "", "cc", "s9", "")]


def test_audit_matches_its_sql(spark, tmp_path, monkeypatch):
    spark.createDataFrame(_made_up(random.Random(1)), DOCS).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    expected = _expected(f"{tmp_path}/documents.parquet/*.parquet")
    assert {r[2] for r in expected} == {"pair", "term"}
    assert sorted(map(tuple, divergence.divergent_sources(spark, str(tmp_path)).collect())) == expected
    # Small blocks and slices change nothing.
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    assert sorted(map(tuple, divergence.divergent_sources(spark, str(tmp_path)).collect())) == expected


def test_audit_of_odd_documents_matches_its_sql(spark, odd_dir):
    got = sorted(map(tuple, divergence.divergent_sources(spark, odd_dir).collect()))
    assert got == _expected(f"{odd_dir}/documents.parquet")


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("count", [1, 2])
def test_radix_order_is_a_stable_sort(count):
    rng = np.random.default_rng(count)
    words = [rng.integers(0, 2 ** 64, 5000, dtype=np.uint64) >> np.uint64(50 * i) << np.uint64(40 * i) for i in range(count)]
    assert (divergence.radix_order(words) == np.lexsort(words[::-1])).all()


def test_a_very_long_text_counts_as_one_document(monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_BYTES", 64)
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"text": ["one two three " * 100, "two"], "lang": ["x", "x"], "source": ["s", "s"]})
    found = {r["term"]: (r["count"], r["docs"]) for out in divergence._counted(iter([batch])) for r in out.to_pylist()}
    assert found == {"one": (100, 1), "two": (101, 2), "three": (100, 1)}
