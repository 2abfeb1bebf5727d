"""Hard negatives: rows that resemble an anchor about as much as its positives do, but have another label.

Rows are compared in blocks.  A block sorts its vectors into buckets of similar
length, and each bucket keeps every coordinate of its unit vectors as a sorted list.
A vector can only score high enough if its direction lies close to the anchor's,
which limits each of its coordinates.  For the anchor's strongest coordinates
these ranges are looked up in the lists; vectors within all of them are compared
exactly, and buckets too short for the score are skipped whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.llm.vectors import BLOCK_QUERIES, BLOCK_VECTORS, dense

POSITIVES, NEGATIVES = 5, 10
#: Least and largest score of a negative, in percent of its positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Vectors of a bucket are at most this much shorter than its longest.
LENGTH_RATIO = 0.9
BUCKET_VECTORS = 2048
#: Coordinates whose ranges are looked up for an anchor.
FOCUS = 4
#: Angles are widened by this much, far more than rounding can move them.
SLACK = 1e-6
LOWEST = np.iinfo(np.int64).min


class LengthBuckets:
    """Integer vectors by length, with sorted lists of the coordinates of their directions."""

    def __init__(self, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.order = np.argsort(-lengths, kind="stable")
        self.vectors, self.buckets = vectors[self.order], []
        lengths, start = lengths[self.order], 0
        while start < len(lengths):
            shorter = int(np.searchsorted(-lengths, -LENGTH_RATIO * lengths[start], "right"))
            end = min(max(shorter, start + 1), start + BUCKET_VECTORS)
            units = self.vectors[start:end] / np.maximum(lengths[start:end, None], 1e-300)
            lists = np.argsort(units, axis=0)
            self.buckets.append((start, end, lengths[start], lists, np.take_along_axis(units, lists, axis=0)))
            start = end

    def scores(self, anchor: np.ndarray, least: Callable[[], int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Vectors, by their place in the input, with their exact inner products.

        All that score ``least()`` or more are among them; it is asked again for
        every bucket, as found vectors may raise it.
        """
        length = np.sqrt((anchor.astype(np.float64) ** 2).sum())
        unit = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        for start, end, longest, lists, values in self.buckets:
            wanted, rows = least(), np.arange(start, end)
            if wanted > 0:
                cosine = wanted / max(length * longest, 1e-300)
                if cosine > 1 + SLACK:
                    return
                rows = start + self._feasible(unit, focus, np.arccos(min(1.0, cosine)) + SLACK, lists, values)
            if len(rows):
                yield self.order[rows], self.vectors[rows] @ anchor

    def _feasible(self, unit: np.ndarray, focus: np.ndarray, angle: float, lists: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Vectors within ``angle`` of a direction as far as the focus coordinates tell."""
        hits, looked = np.zeros(len(lists), np.int8), 0
        for f in focus:
            own = np.arccos(np.clip(unit[f], -1, 1))
            low, high = np.cos(min(np.pi, own + angle)) - SLACK, np.cos(max(0.0, own - angle)) + SLACK
            first, last = np.searchsorted(values[:, f], low), np.searchsorted(values[:, f], high, "right")
            if last - first < len(lists):
                hits[lists[first:last, f]] += 1
                looked += 1
        return np.flatnonzero(hits == looked)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best, ties to smaller ids."""
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _same_width(asked: pa.Table, held: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' vectors; missing components count as 0."""
    anchors, vectors = dense(asked.column("vector"), np.int64), dense(held.column("vector"), np.int64)
    width = max(anchors.shape[1], vectors.shape[1])
    return tuple(np.pad(side, ((0, 0), (0, width - side.shape[1]))) for side in (anchors, vectors))


def _positives(k: int):
    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            anchors, vectors = _same_width(asked, held)
            ids, index = held.column("vec_id").to_numpy(), LengthBuckets(vectors)
            for own, anchor in zip(asked.column("vec_id").to_pylist(), anchors):
                best = np.empty(0, np.int64), np.empty(0, np.int64)
                for rows, scores in index.scores(anchor, lambda: int(best[1][-1]) if len(best[1]) == k else LOWEST):
                    others = ids[rows] != own
                    best = _best(np.r_[best[0], ids[rows[others]]], np.r_[best[1], scores[others]], k)
                found += [(own, i, s) for i, s in zip(*map(np.ndarray.tolist, best))]
        return pa.table(list(zip(*found)) or [[]] * 3, schema=pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")]))
    return run


def _negatives(k: int, least: int, most: int):
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            anchors, vectors = _same_width(asked, held)
            ids, labels, index = held.column("vec_id").to_numpy(), held.column("label").to_numpy(), LengthBuckets(vectors)
            for own, label, anchor, positives in zip(*(asked.column(c).to_pylist() for c in ("vec_id", "label")), anchors, asked.column("positives").to_pylist()):
                # 100 * score lies between least * positive and most * positive.
                ranges = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in positives]
                best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ranges]

                def lowest() -> int:
                    return min(max(low, int(b[1][-1])) if len(b[1]) == k else low for (low, _), b in zip(ranges, best))

                for rows, scores in index.scores(anchor, lowest):
                    rows, scores = rows[other := labels[rows] != label], scores[other]
                    for i, (low, high) in enumerate(ranges):
                        if (fits := (scores >= low) & (scores <= high)).any():
                            best[i] = _best(np.r_[best[i][0], ids[rows[fits]]], np.r_[best[i][1], scores[fits]], k)
                found += [(own, p["id"], p["score"], i, s) for p, b in zip(positives, best) for i, s in zip(*map(np.ndarray.tolist, b))]
        return pa.table(list(zip(*found)) or [[]] * 5, schema=pa.schema([(c, pa.int64()) for c in names]))
    return run


def _compared(anchors: DataFrame, rows: DataFrame, area: str | None, run: Callable, columns: str) -> DataFrame:
    """``run`` on every block of anchors with every block of rows, of the same ``area`` only if one is named."""
    def cut(side: DataFrame, most: int) -> tuple[DataFrame, int]:
        side = side.withColumn("area", F.col(area) if area else F.lit(0).cast("long"))
        count = side.groupBy("area").count().agg(F.max("count")).first()[0] or 1
        return side, -(-count // most)

    (anchors, anchor_blocks), (rows, row_blocks) = cut(anchors, BLOCK_QUERIES), cut(rows, BLOCK_VECTORS)
    mine = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    keys = ["area", "row_block", "anchor_block"]
    left = anchors.withColumn("anchor_block", mine(anchor_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", mine(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(run, columns)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a range of scores.

    Both tables have vec_id, label and vector (array<long>); the score is the
    inner product.  An anchor's positives are the ``positives`` best other rows of
    its label.  Negatives score from ``least_percent`` to ``most_percent`` of the
    positive's score, so a positive below 0 has none; at most ``negatives``
    are returned.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows without id, label or vector take no part; an id that
    is repeated counts once, with its least label and vector; missing components
    count as 0; other columns are ignored.
    """
    def whole(side: DataFrame, name: str) -> DataFrame:
        known = side.where("vec_id is not null and label is not null and vector is not null")
        return stored(known.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
                      .select("vec_id", "row.*"), name)

    def first(found: DataFrame, keys: list[str], score: str, item: str, most: int) -> DataFrame:
        order = Window.partitionBy(keys).orderBy(F.desc(score), item)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors, rows = whole(anchors, "negatives-anchors"), whole(rows, "negatives-rows")
    near = _compared(anchors, rows, "label", _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asked = stored(anchors.join(near, "vec_id"), "negatives-positives")
    found = _compared(asked, rows, None, _negatives(negatives, least_percent, most_percent),
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
