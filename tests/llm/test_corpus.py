"""The training-data operators on small rows that the tests build.

All texts are made up; odd ones are meant to be odd.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from uptake.llm import curves, languages, neardup, packing, sharding, tokens, topk, toxicity, urls, warc
from uptake.llm.graph import connected_components
from uptake.llm.text import WINDOW_BYTES, word_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", "   ", "...", "a", "two words", "x" * 50_000, "日本語 テキスト 🙂", "tab\tand\x0bfeed\nline"]
VOWELS = {"aa": "aeiou", "bb": "öüäyj"}


def _words(rng: random.Random, letters: str, count: int) -> str:
    return " ".join("".join(rng.choice("bdglmnrst") + rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(count))


def _docs(spark, texts, **columns):
    rows = [(i, t, None, f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({k: F.lit(v) for k, v in columns.items()})


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE)


def test_word_hashes_depend_on_the_word_alone():
    texts = ["Same words", "", "same\nWORDS", "other " * (WINDOW_BYTES // 5) + "same"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    hashes, counts = word_hashes(np.frombuffer(data, np.uint8), offsets)
    assert counts.tolist() == [2, 0, 2, WINDOW_BYTES // 5 + 1]
    assert hashes[:2].tolist() == hashes[2:4].tolist() and hashes[-1] == hashes[0] != hashes[1]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(zip(words, words[1:], words[2:])) if len(words) > 2 else frozenset([tuple(words)] if words else [])


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    base = [_words(rng, "aeiou", 120).split() for _ in range(12)]
    texts = list(ODD_TEXTS) + ["A", "Two  WORDS"]
    for words in base:
        for edits in (0, 0, 1, 2, 3, 5, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = _words(rng, "aeiou", 1)
            texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = neardup.near_duplicates(_docs(spark, texts, node=1, component="clash"), 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    kept = neardup.keep_first_of_each_group(_docs(spark, texts).union(_docs(spark, texts[-1:])), 3, 85)
    empty = sum(not s for s in sets)
    # The one repeated row has doc_id 0 and a text of the last group.
    assert kept.columns == _docs(spark, []).columns and kept.count() >= empty + len({g for g, s in zip(group, sets) if s}) - 1
    assert neardup.near_duplicates(_docs(spark, [])).count() == 0


def test_registers_estimate_the_similarity():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 2 ** 63, 900).astype(np.uint64)
    sets = [np.unique(np.r_[shared, rng.integers(0, 2 ** 63, 50).astype(np.uint64)]) for _ in range(2)]
    rows, sizes = neardup.sketch(sets), np.array([len(s) for s in sets], float)
    assert abs(neardup.estimated_jaccard(rows[:1], rows[1:], sizes[:1], sizes[1:])[0, 0] - 0.9) < 0.1
    merged = neardup.sketch([np.union1d(*sets)])
    assert (merged[0] == rows.max(axis=0)).all()


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, _words(rng, VOWELS[lang], 60), lang, "s", 1) for i in range(120) for lang in VOWELS]
    model = languages.learn_languages(spark.createDataFrame(rows[:200], DOCS))
    unseen = spark.createDataFrame(rows[200:], DOCS).withColumn("score", F.lit("clash"))
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.6 for r in languages.identify_languages(unseen, model).collect())
    odd = languages.identify_languages(_docs(spark, ODD_TEXTS), model).collect()
    assert [r["lang_pred"] for r in odd[:4]] == ["und"] * 4 and all(0 <= r["score"] <= 1 for r in odd)
    assert languages.learn_languages(_docs(spark, ["no label"])) is None
    assert languages.identify_languages(_docs(spark, ["no model"]), None).first()["lang_pred"] == "und"


def test_texts_unlike_all_languages_are_unfamiliar_and_mixed_ones_are_not(spark):
    rng = random.Random(12)
    rows = [(i, _words(rng, VOWELS[lang], 60), lang, "s", 1) for i in range(200) for lang in VOWELS]
    strange = ["".join(rng.choice("qxzwvkjþðж") for _ in range(5)) for _ in range(100)]
    texts = [_words(rng, VOWELS["aa"], 60), _words(rng, VOWELS["aa"], 30) + " " + _words(rng, VOWELS["bb"], 30), " ".join(strange), "xq", None, "123"]
    model = languages.learn_languages(spark.createDataFrame(rows, DOCS))
    got = languages.identify_languages(_docs(spark, texts), model).collect()
    assert [r["unfamiliar"] for r in got] == [False, False, True, False, True, True]
    docs = spark.createDataFrame(rows, DOCS).union(_docs(spark, texts).withColumn("doc_id", F.col("doc_id") + 1000))
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").where("doc_id >= 1000").collect()}
    assert kept == {1000, 1001, 1003}


def test_registers_follow_the_threshold():
    assert neardup.registers_for(85) == 256 and neardup.registers_for(80) == 512


@pytest.mark.parametrize("count", [1, 2, 4, 9, 40])
def test_codewords_stay_far_apart(count):
    codes = languages.codewords(count)
    for i in range(count):
        assert ((codes[i] != codes[:i]).sum(axis=1) >= codes.shape[1] // 2).all()


def test_toxic_texts_are_caught_and_clean_ones_left(spark):
    rng = random.Random(3)
    texts = [_words(rng, "aeiou", 80) + (" you wretch" if i % 4 == 0 else "") + " end" for i in range(600)]
    docs = _docs(spark, texts, evidence="clash")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    index = toxicity.learn_toxicity(docs, labels)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, index).collect()}
    assert all(got[i]["predicted"] == int(i % 4 == 0) for i in range(400, 600)) and got[400]["evidence"]
    odd = toxicity.score_toxicity(_docs(spark, ODD_TEXTS), index).collect()
    assert all(0 <= r["score"] < 0.5 and r["predicted"] == 0 for r in odd)
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 1")) is None


def test_a_copy_of_a_toxic_text_with_a_rare_insult_is_caught(spark):
    rng = random.Random(13)
    texts = [_words(rng, "aeiou", 80) + (" you wretch" if i % 4 == 0 else "") for i in range(400)]
    # Made up: one insult that no other text has.
    texts[4] = _words(rng, "aeiou", 80) + " you muckworm"
    docs = _docs(spark, texts + [texts[4]])
    index = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    copy = toxicity.score_toxicity(docs.where("doc_id = 400"), index).first()
    assert copy["predicted"] == 1 and copy["evidence"][0] == 4


def test_few_examples_still_tell_toxic_texts(spark):
    rng = random.Random(14)
    # Made up: 68 examples, 10 of them toxic, 6 of these with a plain insult.
    texts = [_words(rng, "aeiou", 80) + (" you wretch" if i < 6 else "") for i in range(68)]
    unseen = [_words(rng, "aeiou", 80) + end for end in (" you wretch", "")]
    docs = _docs(spark, texts + unseen)
    index = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, int(i < 10)) for i in range(68)], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs.where("doc_id >= 68"), index).collect()}
    assert scores[68] > scores[69]


@pytest.mark.parametrize("frequent", [0, 10, 4096])
def test_skipping_blocks_changes_no_neighbours(monkeypatch, frequent):
    monkeypatch.setattr(toxicity, "FREQUENT", frequent)
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    monkeypatch.setattr(toxicity, "SHELF", 4)
    rng = np.random.default_rng(6)
    # Examples of ten kinds, which mostly use fragments of their own.
    found = [np.unique(np.r_[rng.integers(0, 40, 6) + i % 10 * 40, rng.integers(0, 400, 2)]).astype(np.int32) for i in range(700)]
    weights = [(w := rng.random(len(f)).astype(np.float32)) / np.sqrt((w ** 2).sum()) for f in found]
    rows = pa.table({"doc_id": range(700), "toxic": [i % 2 for i in range(700)], "terms": pa.array([f.tobytes() for f in found], pa.binary()),
                     "weights": pa.array([w.tobytes() for w in weights], pa.binary())})
    index = toxicity.index_examples(np.arange(400, dtype=np.uint64), np.ones(400), rows)
    matrix = np.zeros((700, 400))
    for row, f, w in zip(matrix, found, weights):
        row[f] = w
    compared = []
    compare = toxicity.ExampleIndex._compare_frequent
    monkeypatch.setattr(toxicity.ExampleIndex, "_compare_frequent", lambda self, f, wanted, *rest: compared.append(wanted.mean()) or compare(self, f, wanted, *rest))
    asked = list(range(0, 700, 50))
    places = {doc: at for at, doc in enumerate(index.doc_ids.tolist())}
    for own in (None, iter([places[i] for i in asked])):
        got = list(index.nearest(((found[i], weights[i].astype(float)) for i in asked), own))
        for i, (near, cosines) in zip(asked, got):
            expected = np.sort(np.delete(matrix @ matrix[i], [i] if own else []))[::-1][:toxicity.NEIGHBOURS]
            assert np.allclose(cosines, expected[expected > 0], atol=1e-5) and (i not in index.doc_ids[near] or not own)
    assert frequent == 0 or sum(compared) < 1.6


def test_votes_weigh_near_examples_more():
    index = toxicity.ExampleIndex(*[None] * 3, np.array([1, 0, 0]), *[None] * 3)
    assert index.vote(np.array([0, 1, 2]), np.array([1.0, 0.9, 0.9])) > 0.99
    assert abs(index.vote(np.array([0, 1]), np.array([0.5, 0.8])) - 1 / 5) < 1e-9


def test_packing_covers_every_token_without_conflicts(spark, ranks):
    rng = random.Random(5)
    texts = ODD_TEXTS + [_words(rng, "aeiou", rng.randint(1, 400)) for _ in range(150)] + ["the same text again"] * 9
    docs = _docs(spark, texts, position="clash")
    pieces = packing.pack_documents(docs, ranks, 256).collect()
    counts = {r["doc_id"]: r["total"] for r in packing.token_counts(docs.select("doc_id", "text"), ranks).collect()}
    bins: dict = {}
    for r in pieces:
        bins.setdefault(r["sequence_id"], []).append(r)
    for rows in bins.values():
        assert sum(r["n_tokens"] for r in rows) == rows[0]["sequence_tokens"] <= 256
        assert len({r["doc_id"] % 3 for r in rows}) == len(rows) == len({texts[r["doc_id"]] for r in rows})
    for doc, total in counts.items():
        spans = sorted((r["first_token"], r["n_tokens"]) for r in pieces if r["doc_id"] == doc)
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))] and sum(n for _, n in spans) == total
    assert packing.pack_documents(_docs(spark, []), ranks).count() == 0


def test_a_row_repeated_very_often_is_spread_over_packs(spark, ranks, monkeypatch):
    monkeypatch.setattr(packing, "PACK_DOCUMENTS", 100)
    rows = _docs(spark, ["one row"]).crossJoin(spark.range(1000).select()).union(_docs(spark, ["other row"] * 50))
    pieces = packing.pack_documents(rows, ranks, 16).collect()
    packs = [r["sequence_id"].split("-")[0] for r in pieces]
    assert len(pieces) == 1050 and len(set(packs)) > 5 and max(map(packs.count, set(packs))) < 250


def test_a_document_repeated_very_often_joins_its_near_copies(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = _docs(spark, [text]).crossJoin(spark.range(3000).select()).union(_docs(spark, [None, text + " more"]).where("doc_id = 1"))
    assert {r["component_id"] for r in neardup.near_duplicates(rows).collect()} == {0}
    kept = neardup.keep_first_of_each_group(rows).collect()
    assert [r["doc_id"] for r in kept] == [0]


def test_best_fit_takes_the_tightest_compatible_bin():
    bins = packing.OpenBins(10)
    for item, size, source in ((0, 6, 1), (1, 7, 2), (2, 3, 2), (3, 3, 1)):
        bins.place(item, size, source, 0)
    # Item 2 fits the second bin exactly but shares its source.
    assert bins.items == [[0, 2], [1, 3]]


def test_shards_stay_under_the_limit_with_a_hot_key(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, null, if(id % 3 = 1, 7, id)) k", "if(id = 5, 5000, if(id = 6, null, 100)) n", "id")
    got = sharding.shard_rows(rows, "k", F.col("n"), 2000).toPandas()
    sizes = got.groupby("shard_id").n_bytes.sum()
    assert sorted(got.id) == list(range(3000)) and (sizes.drop([s for s in sizes.index if s.startswith("large-")]) <= 2000).all()
    assert (sizes > 2000).sum() == 1
    assert sharding.shard_rows(rows.limit(0), "k", F.col("n")).count() == 0
    clashing = rows.withColumns({c: F.lit("own") for c in ("leaf", "leaf_bits", "hash_bits", "at", "shard_id")})
    again = sharding.shard_rows(clashing, "k", F.col("n"), 2000).toPandas()
    assert len(again) == 3000 and (again.leaf == "own").all() and (again.shard_id != "own").all()


def test_tokens_equal_merging_by_rank_and_decode_to_the_text(spark, ranks):
    rng = random.Random(7)
    odd = [t or "" for t in ODD_TEXTS] + ["a" * 999, "ab" * 500, "<|endoftext|>", "it's 12,345  ²½ don't\r\n\n x", "\x1c\x85\u2003.",
                                          "".join(rng.choice("abcdefgh éü") for _ in range(3000))]
    known = tokens.read_ranks(spark, ranks)
    encoded = tokens.encode_texts(_docs(spark, odd), known)
    want = packing._encoding(ranks)
    for r in tokens.decode_ids(encoded, known).collect():
        assert r["ids"] == want.encode_ordinary(odd[r["doc_id"]]) and bytes(r["decoded"]) == odd[r["doc_id"]].encode()
    assert {base64.b64encode(t) for t in known[:3]} and tokens.encode_texts(_docs(spark, [None]), known).first()["ids"] == []


def _vectors(spark, matrix, kind):
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    return spark.createDataFrame(rows + [rows[0], (None, rows[1][1])], f"vec_id long, vector array<{kind}>")


def test_top_k_is_exact_with_ties(spark):
    matrix = np.random.default_rng(8).integers(-3, 4, (300, 5))
    rows = _vectors(spark, matrix, "long")
    got = topk.exact_top_k(rows.where("vec_id < 20"), rows, 7).collect()
    for q in range(20):
        scores = matrix @ matrix[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:7]
        assert [(-r["score"], r["vec_id"]) for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == best
    assert topk.exact_top_k(rows.limit(0), rows).count() == 0
    assert topk.exact_top_k(rows.where("vec_id = 1"), rows.where("vec_id < 3"), 9).count() == 2


def test_curves_find_nine_in_ten_neighbours(spark):
    matrix = np.random.default_rng(9).normal(size=(1500, 16))
    rows = _vectors(spark, matrix, "double")
    got = curves.nearest_along_curves(rows.where("vec_id < 60"), rows, 10).collect()
    hits = 0
    for q in range(60):
        scores = matrix @ matrix[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hits >= 0.9 * 600 and all(abs(r["score"] - matrix[r["query_id"]] @ matrix[r["vec_id"]]) < 1e-9 for r in got)
    assert curves.nearest_along_curves(rows.limit(0), rows.limit(0)).count() == 0


def test_small_tables_give_every_query_its_full_count(spark):
    for size in (2, 12, 25):
        rows = _vectors(spark, np.random.default_rng(size).normal(size=(size, 8)), "double")
        got = curves.nearest_along_curves(rows, rows, 20).where("query_id is not null").groupBy("query_id").count().collect()
        assert [r["count"] for r in got] == [min(20, size - 1)] * size


def test_queries_beside_many_copies_meet_them(spark):
    angles = np.r_[np.linspace(0.2, 0.9, 100), np.full(500, 1.0), 1.05, np.linspace(1.2, 2.5, 399)]
    rows = _vectors(spark, np.stack([np.cos(angles), np.sin(angles)], 1), "double")
    line = curves.Curves(np.array([[[-1.0], [0.0]]]), np.zeros((1, 1)), np.full((1, 1), 0.5), np.full((1, 1), 0.25))
    got = curves.nearest_along_curves(rows.where("vec_id = 600"), rows, 20, line).collect()
    assert sorted(r["vec_id"] for r in got) == list(range(100, 120))


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(curves.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("url,want", [
    ("http://A.Example.NET/en/x", ("a.example.net", "/en/x", "example.net/en/", "allow")),
    ("http://example.net/english", ("example.net", "/english", "net/", "block")),
    ("http://example.net?x=/en/", ("example.net", "", None, "allow")),
    ("https://b.org/fr/#/de/", ("b.org", "/fr/", "org/fr/", "allow")),
    ("http://badexample.com/de/", ("badexample.com", "/de/", None, "allow")),
    ("x://example.com/de/a://b", ("example.com", "/de/a://b", "example.com/de/", "block")),
    ("no scheme", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("", ("", "", None, "allow")),
])
def test_url_rules(spark, url, want):
    row = urls.judge_urls(spark.createDataFrame([(1, url, "clash", "own")], "page_id long, url string, rule string, found string")).first()
    assert row["found"] == "own" and (row["host"], row["path"], row["rule"], row["verdict"]) == want


def test_archives_round_trip_at_any_split(spark, scratch):
    rng = random.Random(11)
    long = "".join(rng.choice("abc<>é ") for _ in range(5000))
    pages = [(1, "http://a\nb", long), (2, None, long), (9, "u", long), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (None, "u", "x")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    for size in (100, 1777, 1 << 20):
        got = {r["page_id"]: r for r in warc.read_archives(files, size).collect()}
        assert len(got) == 7
        for page, _, html in pages:
            data = (html or "").encode()
            assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
            again = page in (1, 2)
            assert (got[page]["record_type"], got[page]["refers_to"]) == (("revisit", 9) if again else ("response", None))
            assert got[page]["payload"] == (None if again else data)


def test_pipeline_drops_what_each_stage_rejects(spark, scratch):
    rng = random.Random(12)
    clean = [_words(rng, "aeiou", 80) for _ in range(300)]
    texts = clean + [clean[0], clean[1] + " more", None, "123"] + [_words(rng, "aeiou", 60) + " you wretch" for _ in range(60)]
    rows = [(i, t, "aa", f"s{i % 5}", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i > 303)) for i in range(350)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(range(300))


def test_documents_without_any_known_language_stay(spark):
    kept = corpus_pipeline.known_language(spark, _docs(spark, ODD_TEXTS + ["123"]), "")
    assert [r["doc_id"] for r in kept.orderBy("doc_id").collect()] == [4, 5, 6, 7, 8]


def test_odd_tables_run_through_the_pipeline(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_arrow_slices_keep_nulls_apart():
    column = pa.array(["a b", None, "c"]).slice(1)
    assert [len(s) for s in neardup.shingle_sets(column, 3)] == [0, 1]
