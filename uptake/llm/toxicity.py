"""Toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of TF-IDF vectors over six-byte
fragments of words, so inflected and compounded insults match too.  Every
fragment of the examples takes part; those that go with a label weigh more.

Similar examples stand together in blocks of an inverted index, which keeps the
largest weight of each fragment in each block.  They bound what a text can share
with any example of a block, and blocks that can't reach its nearest examples so
far are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.ngrams import letter_slices, sample_per_class
from uptake.llm.storage import stored

#: Labelled examples of each class in the index, at most (about).
EXAMPLES_PER_CLASS = 4000
FRAGMENT = 6
BLOCK = 64
#: Blocks whose postings are skipped together.
SHELF = 16
#: The most frequent fragments are compared as a matrix, block by block; all others through their postings.
FREQUENT = 1024
NEIGHBOURS = 15
#: Texts compared at once, and the most promising blocks that each meets first.
BATCH = 256
FIRST_BLOCKS = 2
#: Rows that a task scores and returns together: copies of their texts take memory beside the index.
ROWS = 1024
#: Rounding can't move a cosine further than this.
SLACK = 1e-5
#: From here on, cosines are computed again in double precision: votes weigh by the distance from 1.
ALMOST_EQUAL = 0.99

Vector = tuple[np.ndarray, np.ndarray]


@dataclass
class ExampleIndex:
    """Unit vectors of the examples, similar ones side by side: their fragments' positions and weights."""

    fragments: np.ndarray
    strengths: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __reduce__(self) -> tuple:
        """Travel without what the fields can rebuild."""
        return ExampleIndex, (self.fragments, self.strengths, self.doc_ids, self.labels, self.starts, self.terms, self.weights)

    def release(self) -> None:
        """Forget what can be built again; idle workers keep the index itself."""
        for name in ("highest", "slots", "columns", "matrix", "postings"):
            self.__dict__.pop(name, None)

    def owners(self) -> np.ndarray:
        """The example of each weight."""
        return np.repeat(np.arange(len(self.labels), dtype=np.int32), np.diff(self.starts))

    @cached_property
    def highest(self) -> tuple[np.ndarray, np.ndarray]:
        """The largest weight of each fragment in each block, as whole 255ths, rounded up, of its largest anywhere."""
        blocks = -(-len(self.labels) // BLOCK)
        most = np.zeros(len(self.fragments), np.float32)
        np.maximum.at(most, self.terms, self.weights)
        out = np.zeros((len(self.fragments), blocks), np.uint8)
        for block in range(blocks):
            part = slice(self.starts[block * BLOCK], self.starts[min((block + 1) * BLOCK, len(self.labels))])
            terms = self.terms[part]
            np.maximum.at(out[:, block], terms, np.minimum(np.ceil(255 * self.weights[part] / most[terms]), 255).astype(np.uint8))
        return out, most / 255

    @cached_property
    def slots(self) -> np.ndarray:
        """A fragment's position by its hash, -1 where no fragment has that hash."""
        slots = np.full(1 << 21, -1, np.int32)
        slots[_slot(self.fragments)] = np.arange(len(self.fragments))
        return slots

    @cached_property
    def columns(self) -> np.ndarray:
        """The column of each frequent fragment in the matrix, -1 for all others."""
        frequent = np.argsort(-np.bincount(self.terms, minlength=len(self.fragments)), kind="stable")[:FREQUENT]
        columns = np.full(len(self.fragments), -1, np.int32)
        columns[frequent] = np.arange(len(frequent))
        return columns

    @cached_property
    def matrix(self) -> np.ndarray:
        """The examples' weights of the frequent fragments."""
        columns = self.columns[self.terms]
        inside = np.flatnonzero(columns >= 0)
        matrix = np.zeros((len(self.labels), min(FREQUENT, len(self.fragments))), np.float32)
        matrix[self.owners()[inside], columns[inside]] = self.weights[inside]
        return matrix

    @cached_property
    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of each fragment start on each shelf, and those of all but the frequent ones: a
        64-bit number holds the example and the weight."""
        others = np.flatnonzero(self.columns[self.terms] < 0)
        others = others[np.argsort(self.terms[others], kind="stable")]
        pairs = np.empty((len(others), 2), np.int32)
        pairs[:, 0], pairs[:, 1] = self.owners()[others], self.weights[others].view(np.int32)
        shelves = -(-len(self.labels) // (BLOCK * SHELF))
        places = self.terms[others] * np.int64(shelves) + pairs[:, 0] // (BLOCK * SHELF)
        cuts = np.append(0, np.cumsum(np.bincount(places, minlength=len(self.fragments) * shelves))).astype(np.int32)
        return np.stack([cuts[:-1], cuts[1:]], axis=1).reshape(-1, shelves, 2), pairs.view(np.int64).ravel()

    def vectors(self, texts: pa.Array) -> Iterator[Vector]:
        """Fragment positions and unit-length weights of each text."""
        for codes, counts in _fragments(texts):
            found = self.slots[_slot(codes)]
            known = found >= 0
            other = np.flatnonzero(known)[self.fragments[found[known]] != codes[known]]
            found[other], known[other] = _positions(self.fragments, codes[other])
            yield found[known], _unit(found[known], counts[known], self.strengths)

    def nearest(self, vectors: Iterator[Vector], leave_out: Iterator[int] | None = None) -> Iterator[Vector]:
        """For each vector the examples with the largest cosines above 0, and these; ties go to the smaller doc_id.

        ``leave_out`` names for each vector an example that it isn't compared with.
        """
        # Building the postings takes the most memory for a while, so they come first.
        _, (highest, scale) = self.postings, self.highest
        while some := list(islice(vectors, BATCH)):
            own = np.array(list(islice(leave_out, len(some)))) if leave_out else None
            bounds = np.stack([(weights * scale[found]).astype(np.float32) @ highest[found].astype(np.float32) for found, weights in some])
            frequent = np.zeros((len(some), self.matrix.shape[1]), np.float32)
            for row, (found, weights) in zip(frequent, some):
                columns = self.columns[found]
                row[columns[columns >= 0]] = weights[columns >= 0]
            scores = np.zeros((len(some), bounds.shape[1] * BLOCK), np.float32)
            best = np.argpartition(-bounds, min(FIRST_BLOCKS, bounds.shape[1]) - 1, axis=1)[:, :FIRST_BLOCKS]
            first = np.zeros(bounds.shape, bool)
            np.put_along_axis(first, best, True, axis=1)
            self._compare_frequent(frequent, first, scores, own)
            # Without their other fragments, the first examples' cosines are too low, if anything.
            places = (best[:, :, None] * BLOCK + np.arange(BLOCK)).reshape(len(some), -1)
            least = self._last(np.take_along_axis(scores, places, axis=1))
            open_blocks = first | ((bounds + SLACK >= least[:, None]) & (bounds > 0))
            self._compare_frequent(frequent, open_blocks & ~first, scores, own)
            self._add_others(some, open_blocks, scores, own)
            yield from self._best(some, scores[:, :len(self.labels)])

    def _compare_frequent(self, frequent: np.ndarray, wanted: np.ndarray, scores: np.ndarray, own: np.ndarray | None) -> None:
        """Fill in what frequent fragments add to the cosines of texts with the blocks ``wanted`` for each."""
        for block in np.flatnonzero(wanted.any(axis=0)).tolist():
            low, high = block * BLOCK, min((block + 1) * BLOCK, len(self.labels))
            rows = np.flatnonzero(wanted[:, block])
            scores[rows, low:high] = frequent[rows] @ self.matrix[low:high].T
        if own is not None:
            scores[np.arange(len(own)), own] = 0

    def _add_others(self, some: list[Vector], wanted: np.ndarray, scores: np.ndarray, own: np.ndarray | None) -> None:
        """Add what all other fragments share; examples of skipped blocks stay at 0."""
        cuts, pairs = self.postings
        shelves = np.logical_or.reduceat(wanted, np.arange(0, wanted.shape[1], SHELF), axis=1)
        for row, blocks, open_shelves, (found, weights) in zip(scores, wanted, shelves, some):
            rare = self.columns[found] < 0
            # A fragment's postings on neighbouring shelves are one run.
            turns = np.flatnonzero(np.diff(open_shelves, prepend=False, append=False))
            places = cuts[found[rare]]
            low = places[:, turns[::2], 0]
            sizes = places[:, turns[1::2] - 1, 1] - low
            ends = np.cumsum(sizes).reshape(sizes.shape)
            at = np.repeat((low - ends + sizes).ravel(), sizes.ravel())
            at += np.arange(len(at))
            lists = pairs.take(at).view(np.int32)
            shares = np.repeat(weights[rare].astype(np.float32), sizes.sum(axis=1))
            shares *= lists[1::2].view(np.float32)
            row += np.bincount(lists[::2], shares, len(row))
            row *= np.repeat(blocks, BLOCK)
        if own is not None:
            scores[np.arange(len(own)), own] = 0

    @staticmethod
    def _last(scores: np.ndarray) -> np.ndarray:
        """The cosine of each text's last neighbour so far."""
        if scores.shape[1] <= NEIGHBOURS:
            return np.zeros(len(scores), np.float32)
        return np.partition(scores, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]

    def _best(self, some: list[Vector], scores: np.ndarray) -> Iterator[Vector]:
        """The nearest examples and their cosines."""
        for (found, weights), row, least in zip(some, scores, self._last(scores)):
            near = np.flatnonzero((row >= least) & (row > 0))
            cosines = row[near].astype(np.float64)
            if cosines.max(initial=0) > ALMOST_EQUAL:
                whole = np.zeros(len(self.fragments))
                whole[found] = weights
                for i in np.flatnonzero(cosines > ALMOST_EQUAL).tolist():
                    own = slice(self.starts[near[i]], self.starts[near[i] + 1])
                    cosines[i] = whole[self.terms[own]] @ self.weights[own]
            order = np.lexsort((self.doc_ids[near], -cosines))[:NEIGHBOURS]
            yield near[order], cosines[order]

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples, the closer the heavier; an equal text decides."""
        weights = cosines / np.maximum(1 - cosines, 1e-6)
        return float((weights * self.labels[near]).sum() / weights.sum())


@dataclass
class ToxicityModel:
    """The shared examples, the toxic share of texts that resemble none, and the line that calibrates votes."""

    examples: Broadcast
    base: float
    slope: float
    shift: float

    def score(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * vote + self.shift))))


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)


def _positions(fragments: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where codes stand among the sorted fragments, and which of them are there at all."""
    at = np.minimum(np.searchsorted(fragments, codes), len(fragments) - 1)
    return at, fragments[at] == codes


def _unit(found: np.ndarray, counts: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * strengths[found]
    return weights / max(np.sqrt((weights ** 2).sum()), 1e-12)


def similar_first(starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """An order of vectors in which similar ones share blocks of ``size``: halved again and again by which of
    two vectors far from each other is closer."""
    whole = np.zeros(int(terms.max(initial=0)) + 1, np.float32)

    def likeness(of: int, ids: np.ndarray) -> np.ndarray:
        own = slice(starts[of], starts[of + 1])
        whole[terms[own]] = weights[own]
        out = np.array([whole[terms[a:b]] @ weights[a:b] for a, b in zip(starts[ids], starts[ids + 1])])
        whole[terms[own]] = 0
        return out

    done, waiting = [], [np.arange(len(starts) - 1)]
    while waiting:
        ids = waiting.pop()
        if len(ids) <= size:
            done.append(ids)
            continue
        near = likeness(ids[len(ids) // 2], ids)
        order = np.argsort(likeness(ids[np.argmin(near)], ids) - near, kind="stable")
        # Whole blocks on the side that is taken first.
        half = -(-len(ids) // size) // 2 * size
        waiting += [ids[order[half:]], ids[order[:half]]]
    return np.concatenate(done)


def _fragments(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The fragments of each text in ascending order, with their counts.

    A fragment holds a space at most at its ends; a word too short to fill one
    is a fragment of its own.
    """
    for _, data, offsets in letter_slices(texts):
        size = len(data)
        data = np.concatenate([data, np.full(FRAGMENT, 32, np.uint8)])
        blank = data == 32
        codes, ended, inner = np.zeros(size, np.uint64), np.zeros(size, bool), np.zeros(size, bool)
        for i in range(FRAGMENT):
            codes = (codes << np.uint64(8)) | np.where(ended, 32, data[i:size + i])
            if i:
                inner = ended.copy()
                ended |= blank[i:size + i]
        at = np.flatnonzero(np.where(blank[:size], ~blank[1:size + 1], ~inner))
        rows = np.searchsorted(offsets, at, "right") - 1
        keys = np.sort((rows.astype(np.uint64) << np.uint64(8 * FRAGMENT)) | codes[at])
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        counts, keys = np.diff(starts, append=len(keys)), keys[starts]
        cuts = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(8 * FRAGMENT))
        codes = keys & np.uint64((1 << 8 * FRAGMENT) - 1)
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield codes[start:end], counts[start:end]


def _example_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = list(_fragments(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array([r[0].astype(np.int64) for r in rows], pa.list_(pa.int64())),
             pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32()))], names=["doc_id", "toxic", "codes", "counts"])


def _fragment_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many examples, and in how many toxic ones, each fragment stands."""
    for batch in batches:
        codes, at = np.unique(batch.column("codes").flatten().to_numpy(), return_inverse=True)
        toxic = np.repeat(batch.column("toxic").to_numpy(), batch.column("codes").value_lengths().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(codes), *(pa.array(np.bincount(at, w, len(codes)).astype(np.int64)) for w in (None, toxic))],
                                         names=["code", "seen", "bad"])


def _example_vectors(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments, strengths = shared.value
        for batch in batches:
            terms, weights = [], []
            for codes, counts in zip(batch.column("codes"), batch.column("counts")):
                found, _ = _positions(fragments, codes.values.to_numpy().astype(np.uint64))
                terms.append(found.astype(np.int32).tobytes())
                weights.append(_unit(found, counts.values.to_numpy(), strengths).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(terms, pa.binary()), pa.array(weights, pa.binary())],
                                             names=["doc_id", "toxic", "terms", "weights"])
    return run


def _votes(shared: Broadcast):
    """Each example with the vote of the others, NULL if it resembles none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        places = {doc: at for at, doc in enumerate(index.doc_ids.tolist())}
        for batch in batches:
            own = [places[doc] for doc in batch.column("doc_id").to_pylist()]
            vectors = ((index.terms[a:b], index.weights[a:b]) for a, b in zip(index.starts[own], index.starts[np.array(own, int) + 1]))
            votes = [index.vote(*found) if len(found[0]) else None for found in index.nearest(vectors, iter(own))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(votes, pa.float64())], names=["toxic", "vote"])
        index.release()
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel | None:
    """Index a bounded sample of labelled texts.

    ``labels`` has doc_id and toxic (1 or 0).  Repeated labels of a document
    count as toxic if half of them or more say so.  Rows without a label, an id
    or a text teach nothing; without examples of both classes there is no model.
    """
    spark = docs.sparkSession
    marked = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic")))
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    chosen = sample_per_class(marked, F.col("doc_id"), "toxic", per_class)
    # The sample is small by construction, so the texts stay where they are.
    sample = (docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
              .groupBy(F.xxhash64("text")).agg(F.min_by(F.struct("doc_id", "text", "toxic"), "doc_id").alias("row")).select("row.*")
              .groupBy("doc_id").agg(F.min_by(F.struct("text", "toxic"), "text").alias("row")).select("doc_id", "row.*"))
    examples = stored(sample.mapInArrow(_example_fragments, "doc_id long, toxic int, codes array<long>, counts array<int>"), "toxicity-examples")
    size = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return None
    seen = (examples.mapInArrow(_fragment_counts, "code long, seen long, bad long").groupBy("code")
            .agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad")).orderBy("code").toArrow())
    fragments, total = seen["code"].to_numpy().astype(np.uint64), sum(size.values())
    strengths = _strengths(seen["seen"].to_numpy(), seen["bad"].to_numpy(), total, size[1] / total)
    known = spark.sparkContext.broadcast((fragments, strengths))
    rows = examples.mapInArrow(_example_vectors(known), "doc_id long, toxic int, terms binary, weights binary").toArrow().sort_by("doc_id")
    shared = spark.sparkContext.broadcast(index_examples(fragments, strengths, rows))
    voted = examples.select("doc_id", "toxic").mapInArrow(_votes(shared), "toxic int, vote double").toArrow()
    return _calibrated(shared, voted, {k: counts[k] / size[k] for k in size})


def _strengths(seen: np.ndarray, bad: np.ndarray, total: int, share: float) -> np.ndarray:
    """Inverse document frequency times how far a fragment goes with a label.

    By chance alone chi-square is about 1; adding 1 leaves no fragment without weight.
    """
    surprise = (bad - seen * share) ** 2 / (seen * share * (1 - share) * (1 - seen / (total + 1)))
    return (np.log((total + 1) / seen) + 1) * (1 + surprise)


def index_examples(fragments: np.ndarray, strengths: np.ndarray, rows: pa.Table) -> ExampleIndex:
    """Index vectors given as rows of doc_id, toxic, terms and weights."""
    def joined(name: str, kind: type, order: np.ndarray) -> np.ndarray:
        return np.concatenate([np.frombuffer(rows[name][i].as_py(), kind) for i in order.tolist()])

    order = np.arange(len(rows))
    sizes = np.array([len(x.as_buffer()) // 4 for x in rows["terms"]])
    order = similar_first(np.append(0, np.cumsum(sizes)), joined("terms", np.int32, order), joined("weights", np.float32, order), BLOCK)
    return ExampleIndex(fragments, strengths, rows["doc_id"].to_numpy()[order], rows["toxic"].to_numpy()[order],
                        np.append(0, np.cumsum(sizes[order])), joined("terms", np.int32, order), joined("weights", np.float32, order))


def _calibrated(shared: Broadcast, voted: pa.Table, stands_for: dict[int, float]) -> ToxicityModel:
    """Fit scores to the examples' own labels, each example voted on by the others.

    An example counts for as many labelled documents as it stands for.
    """
    labels, votes = voted["toxic"].to_numpy(), voted["vote"].to_numpy()
    weights, alike = np.where(labels == 1, stands_for[1], stands_for[0]), ~np.isnan(votes)
    base = (1e-3 + (weights * labels)[~alike].sum()) / (1.0 + weights[~alike].sum())
    x, y, w = np.column_stack([votes, np.ones(len(votes))])[alike], labels[alike], weights[alike]
    line = np.array([8.0, -4.0])
    pull = np.diag([0.02, 0.02]) * max(w.sum(), 1) / 100
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ line)))
        slope = x.T @ (w * (p - y)) + pull @ (line - [8.0, -4.0])
        line = line - np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + pull, slope)
    return ToxicityModel(shared, float(base), *line.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add score (0 to 1), predicted (1 from 0.5 up) and evidence to every row of ``docs``.

    Reads only the whole ``text``.  evidence lists the ids of the three nearest
    examples.  A text that shares nothing with the examples, empty and NULL
    texts too, gets the toxic share of such examples; without a model every
    score is 0.  Other columns pass through; columns with the names of the
    three results are replaced.
    """
    spark = docs.sparkSession
    kept = docs.drop("score", "predicted", "evidence")
    schema = spark.createDataFrame([], kept.schema).withColumns(
        {"score": F.lit(0.0), "predicted": F.lit(0), "evidence": F.array().cast("array<bigint>")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = model.examples.value if model else None
        for batch in (rows.slice(start, ROWS) for rows in batches for start in range(0, rows.num_rows, ROWS)):
            scores, evidence = np.full(batch.num_rows, model.base if model else 0.0), [[]] * batch.num_rows
            texts = batch.column(batch.schema.get_field_index("text"))
            for i, (near, cosines) in enumerate(index.nearest(index.vectors(texts)) if model else ()):
                if len(near):
                    scores[i] = model.score(index.vote(near, cosines))
                    evidence[i] = index.doc_ids[near[:3]].tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(evidence, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "score", "predicted", "evidence"])

    return kept.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    part = F.crc32(F.col("doc_id").cast("string")) % 5
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(part != 0))
    return score_toxicity(docs.select("doc_id", F.coalesce(part == 0, F.lit(False)).alias("held_out"), "text"), model).drop("text")
