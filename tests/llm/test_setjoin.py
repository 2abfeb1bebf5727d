"""The exact similarity join on small sets and made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from uptake.llm import setjoin

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*[words[i:] for i in range(width)]))


def _groups(sets: list, percent: int) -> list[int]:
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a) and len(b) and group[i] != group[j]:
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = [new if g == old else g for g in group]
    return group


def _edited(rng: random.Random, count: int) -> list[str]:
    """Made-up texts of many lengths, each with copies that differ by ever more words."""
    texts = []
    for _ in range(count):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice([4, 9, 30, 120, 400]))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy[:len(copy) - rng.choice([0, 0, 1, 6])]))
    return texts


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_part(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 4, 5, 7, 9, 12, 20, 37, 60, 150, 151, 400, 3000]:
        for _ in range(30):
            shared = rng.integers(0, 2 ** 63, size).astype(np.uint64)
            more = int(rng.integers(0, setjoin.most_different(2 * size, percent) + 1))
            left = int(rng.integers(0, more + 1))
            a = np.unique(np.r_[shared, rng.integers(0, 2 ** 63, left).astype(np.uint64)])
            b = np.unique(np.r_[shared, rng.integers(0, 2 ** 63, more - left).astype(np.uint64)])
            if 100 * size >= percent * (size + more):
                classes = setjoin.size_classes(percent, 2 * (size + more))
                assert np.intersect1d(*[setjoin.part_keys(s, percent, classes) for s in (a, b)]).size


def test_taken_over_answers_equal_a_full_comparison():
    rng = np.random.default_rng(3)
    sets = []
    for size in (30, 90, 300):
        base = rng.integers(0, 2 ** 63, size).astype(np.uint64)
        for edits in rng.integers(0, size // 6, 60).tolist():
            sets.append(np.unique(np.r_[base[edits:], rng.integers(0, 2 ** 63, edits // 2).astype(np.uint64)]))
    found = {at: set(near.tolist()) for at, near in setjoin.SetIndex(sets, 80).answers(np.arange(len(sets)))}
    for i, a in enumerate(sets):
        both = np.array([len(np.intersect1d(a, b)) for b in sets])
        sizes = np.array([len(b) for b in sets])
        assert found[i] == set(np.flatnonzero(100 * both >= 80 * (len(a) + sizes - both)).tolist())


@pytest.mark.parametrize("block", [setjoin.BLOCK_SETS, 5])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(setjoin, "BLOCK_SETS", block)
    texts = [None, "", " \t ", "...", "one", "ONE", "two words", "two\nWORDS", "x" * 40_000] + _edited(random.Random(7), 14)
    expected = _groups(sets := [_shingles(t, 5) for t in texts], 80)
    rows = spark.createDataFrame([(i, t, "clash", None, 1) for i, t in enumerate(texts)], DOCS).withColumnRenamed("lang", "node")
    got = setjoin.similarity_groups(rows).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, expected))]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(7, text), (7, text), (None, text), (None, None), (3, "else")], "doc_id long, text string")
    got = [tuple(r) for r in setjoin.similarity_groups(rows).collect()]
    assert sorted(got, key=str) == sorted([(7, 36, 7), (7, 36, 7), (None, 36, 7), (None, 0, None), (3, 1, 3)], key=str)
    assert setjoin.similarity_groups(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        setjoin.similarity_groups(rows, 5, 60)


def test_the_documents_job_links_four_fifths_of_five_word_shingles(spark, tmp_path):
    texts = _edited(random.Random(9), 6)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["component_id"] for r in setjoin.similar_documents(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(_groups([_shingles(t, 5) for t in texts], 80)))


def test_texts_that_only_share_passages_are_set_aside(spark):
    # Made up: sixty texts take a quarter of their words from one text, so each shares a part with many others; two are copies but for a word.
    rng = random.Random(4)
    words = lambda count: [f"w{rng.randrange(10 ** 9)}" for _ in range(count)]
    common = words(100)
    texts = [" ".join(common + words(300)) for _ in range(60)]
    texts.append(texts[7] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = spark.createDataFrame(
        [(setjoin._node(s), len(s), (i, i)) for i, s in enumerate(setjoin.shingle_sets(pa.array(texts), 5))],
        "node long, n_shingles long, chosen struct<text_key: long, doc: long>")
    paired = setjoin._with_partners(docs, classes, 61 * 400, 5, 80).collect()
    assert sorted(row["doc"] for row in paired) == [7, 60]
    assert {r["doc_id"]: r["component_id"] for r in setjoin.similarity_groups(docs).collect()} == {i: i for i in range(60)} | {60: 7}


def test_own_shingles_are_counted_in_a_row_per_range_of_sets():
    keys, nodes = np.arange(3000, dtype=np.uint64), np.repeat(np.arange(-500, 500, dtype=np.int64) << 53, 3)
    packs = pa.table(setjoin._packed(keys, nodes, 1))
    packed = setjoin._lone_of_bucket(4)(packs)
    assert packed.num_rows <= 4
    counts = setjoin._lone_of_range(pa.concat_tables([packed, packed]))
    assert counts["node"].to_pylist() == np.unique(nodes).tolist() and set(counts["lone"].to_pylist()) == {6}


def test_a_quoted_passage_does_not_keep_unlike_texts_in_one_cluster(spark):
    # Made up: forty pairs of near copies, all of which quote one passage that is longer than any text's own words.
    rng = random.Random(12)
    words = lambda count: [f"w{rng.randrange(10 ** 9)}" for _ in range(count)]
    quoted, texts = words(60), []
    for _ in range(40):
        own = words(50)
        texts += [" ".join(quoted + own), " ".join(quoted + own[:-1])]
    sets = list(setjoin.shingle_sets(pa.array(texts), 5))
    rows = spark.createDataFrame([(setjoin._node(s), len(s), t) for s, t in zip(sets, texts)], "node long, n_shingles long, text string")
    assert setjoin._clusters(rows, 5, 80).select("component").distinct().count() == 1
    sizes = setjoin._rare_clusters(rows, 5, 80).groupBy("component").count().collect()
    assert [r["count"] for r in sizes] == [2] * 40


def test_clusters_by_rare_shingles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(setjoin, "BLOCK_SETS", 3)
    rng = random.Random(21)
    quoted = " ".join(f"q{i}" for i in range(30))
    # Made up: edited copies of all lengths, half of which quote the same passage.
    texts = [f"{quoted} {t}" if rng.random() < 0.5 else t for t in _edited(rng, 12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in setjoin.similarity_groups(docs).collect()}
    assert got == dict(enumerate(_groups([_shingles(t, 5) for t in texts], 80)))


def test_only_texts_that_are_needed_again_are_taken(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    chosen = setjoin._keyed(docs).where("doc_id % 100 = 0").selectExpr("text_key", "doc_id AS doc")
    got = {r["text"] for r in setjoin._texts_of(docs, chosen).collect()}
    assert {f"text {i}" for i in range(0, 3000, 100)} <= got and len(got) < 60


def test_repeated_rows_of_a_set_do_not_hide_its_rare_shingles(spark):
    texts = [" ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(5, 60))]
    sets = list(setjoin.shingle_sets(pa.array(texts), 5))
    rows = spark.createDataFrame([(setjoin._node(s), len(s), t) for s, t in zip(sets, texts)] * 3, "node long, n_shingles long, text string")
    assert {r["node"] for r in setjoin._rare_clusters(rows, 5, 80).collect()} == {setjoin._node(s) for s in sets}
