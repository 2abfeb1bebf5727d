"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift.  A curve is cut into stretches
of about equally many vectors; a query is compared with the vectors of its own and
the two neighbouring stretches of every curve, or of more where these hold too
few, and the exact inner products are merged.

How much a window finds depends on the data.  The defaults find over nine in ten
neighbours even among vectors without any clusters, at the price of about as
many comparisons as an exhaustive search; clustered vectors allow more
stretches and fewer curves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.llm.vectors import best_per_query, dense, finite, one_per_id

BITS = 8
DIMENSIONS = 4
CURVES = 6
STRETCHES = 10
#: Vectors that scale the projections.
SAMPLE = 5000


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of integer points (rows, each value below 2**bits) on a Hilbert curve.

    Works on all rows at once: for each bit from the highest, coordinates are
    inverted or swapped so that the curve enters the next smaller cube where it
    left the last one; a Gray code of the result numbers the cubes in order.
    """
    x = cells.T.astype(np.uint64).copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            high = (x[i] >> np.uint64(bit)) & np.uint64(1) == 1
            swapped = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turned
    keys = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << np.uint64(1)) | ((row >> np.uint64(bit)) & np.uint64(1))
    return keys


@dataclass
class Curves:
    """For each curve, a projection to a few dimensions and how to place its points in the cube."""

    projections: np.ndarray
    middles: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's position on each curve."""
        width = self.projections.shape[1]
        vectors = np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))
        points = np.einsum("nw,cwd->cnd", _unit(vectors), self.projections)
        # Four standard deviations fill half of the cube; the shift moves them within it.
        places = (points - self.middles[:, None]) / (8 * self.spreads[:, None]) + 0.25 + self.shifts[:, None]
        cells = np.clip(places * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        return np.stack([hilbert_keys(c) for c in cells], axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors ** 2).sum(axis=1, keepdims=True)), 1e-300)


def fit_curves(rows: DataFrame, curves: int = CURVES, sample: int = SAMPLE) -> Curves | None:
    """Choose projections and scale them to a sample of at most ``sample`` vectors."""
    some = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()
    if not some:
        return None
    width = max(len(r["vector"]) for r in some)
    vectors = _unit(np.array([r["vector"] + [0.0] * (width - len(r["vector"])) for r in some]))
    random = np.random.default_rng(20)
    dimensions = min(DIMENSIONS, width)
    projections = np.stack([np.linalg.qr(random.normal(size=(width, dimensions)))[0] for _ in range(curves)])
    points = np.einsum("nw,cwd->cnd", vectors, projections)
    return Curves(projections, points.mean(axis=1), np.maximum(points.std(axis=1), 1e-9), random.random((curves, dimensions)) * 0.5)


def _search(k: int):
    def run(asked: pa.Table, held: pa.Table) -> list[list[tuple[float, int]]]:
        ids, rows = held.column("vec_id").to_numpy(), dense(held.column("vector"), np.float64)
        queries = dense(asked.column("vector"), np.float64)
        width = min(rows.shape[1], queries.shape[1])
        rows, queries, out = rows[:, :width], queries[:, :width], []
        for first in range(0, len(queries), 128):
            rough = queries[first:first + 128] @ rows.T
            for own, query, scores in zip(asked.column("vec_id").to_pylist()[first:], queries[first:], rough):
                scores[ids == own] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                near = np.flatnonzero((scores >= least - 1e-9 * max(1.0, abs(least))) & (scores > -np.inf)) if least > -np.inf else np.flatnonzero(scores > -np.inf)
                # Summed row by row, equal vectors get equal scores.
                exact = (rows[near] * query).sum(axis=1)
                order = np.lexsort((ids[near], -exact))[:k]
                out.append(list(zip((-exact[order]).tolist(), ids[near[order]].tolist())))
        return out
    return run


def _window(sizes: list[int], at: int, least: int) -> tuple[int, int]:
    """First and last stretch around ``at``: its neighbours, and more until they hold ``least`` rows or all."""
    low, high = max(0, at - 1), min(len(sizes) - 1, at + 1)
    while sum(sizes[low:high + 1]) < min(least, sum(sizes)):
        low, high = max(0, low - 1), min(len(sizes) - 1, high + 1)
    return low, high


def nearest_along_curves(queries: DataFrame, rows: DataFrame, k: int = 20, model: Curves | None = None) -> DataFrame:
    """About the ``k`` rows with the largest inner product for each query.

    Both tables have vec_id and vector (array<double>); queries are compared
    with the rows of ``rows``.  Returns query_id, rank (from 1), vec_id and
    score, the exact inner product; ties go to the smaller vec_id.  Every window
    holds ``k`` other rows or the whole table, so a query gets ``k`` rows, or all
    if there are fewer.  A row with the query's own id is not compared with it.
    Repeated ids count once, with their least vector; rows without an id take
    no part.
    """
    rows = stored(one_per_id(rows), "curves-rows")
    model = model or fit_curves(rows)
    if model is None or rows.isEmpty():
        return best_per_query(one_per_id(queries).withColumn("area", F.lit(0)), rows.withColumn("area", F.lit(0)), _search(k), "double", k)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = shared.value.keys(dense(batch.column("vector"), np.float64)).view(np.int64)
                yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    def on_curves(side: DataFrame) -> DataFrame:
        keyed = side.select("vec_id", "vector").mapInArrow(placed, "vec_id long, vector array<double>, keys array<long>")
        return keyed.select("vec_id", "vector", F.posexplode("keys").alias("curve", "key"))

    located = stored(on_curves(rows), "curves-keys")
    parts = [i / STRETCHES for i in range(1, STRETCHES)]
    found = located.groupBy("curve").agg(F.percentile_approx("key", parts, 10_000).alias("at")).collect()
    # Equal borders would leave empty stretches beside a vector with many copies.
    borders = [sorted(set(r["at"])) for r in sorted(found, key=lambda r: r["curve"])]
    table = F.array(*[F.array(*map(F.lit, b)) for b in borders])
    stretch = F.size(F.filter(F.element_at(table, F.col("curve") + 1), lambda border: border < F.col("key")))
    area = F.col("curve") * STRETCHES + F.col("stretch")
    held = located.withColumn("stretch", stretch)
    sizes = [[0] * (len(b) + 1) for b in borders]
    for r in held.groupBy("curve", "stretch").count().collect():
        sizes[r["curve"]][r["stretch"]] = r["count"]
    windows = F.array(*[F.array(*[F.array(*map(F.lit, _window(s, i, k + 1))) for i in range(len(s))]) for s in sizes])
    window = F.element_at(F.element_at(windows, F.col("curve") + 1), stretch + 1)
    asked = (on_curves(one_per_id(queries)).withColumn("window", window)
             .withColumn("stretch", F.explode(F.sequence(F.col("window")[0], F.col("window")[1]))).select("vec_id", "vector", area.alias("area")))
    held = held.select("vec_id", "vector", area.alias("area"))
    return best_per_query(asked, held, _search(k), "double", k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest found for every twentieth vector of ``embeddings``."""
    vector = F.col("embedding").cast("array<double>")
    rows = stored(spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite(F.col("embedding")))
                  .select("vec_id", vector.alias("vector")).where(F.exists("vector", lambda x: x != 0)), "curves-input")
    return nearest_along_curves(rows.where("vec_id % 20 = 0"), rows, 20)
