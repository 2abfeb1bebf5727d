"""Comparing a set of query vectors with a table of vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors and queries that one task holds at a time.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048


def finite(vector: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def one_per_id(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) with each id once: repeated ids keep their least vector, rows without an id go."""
    return rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))


def dense(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy()
    sizes, values = np.diff(offsets), column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), sizes[0]).astype(kind, copy=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), kind)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(offsets[:-1] - offsets[0], sizes)] = values
    return out


def best_per_query(queries: DataFrame, rows: DataFrame, search: Callable, score_type: str, k: int) -> DataFrame:
    """The ``k`` best rows of each query over all blocks: query_id, rank, vec_id, score.

    Both sides have vec_id, vector and area; a query meets the rows of its own
    areas only.  ``search(queries, rows)`` takes two Arrow tables and gives, for
    each query, lists of (negated score, vec_id) with at least the block's ``k``
    best.  Each area is cut into blocks, so a task's memory has a bound.
    """
    def blocks(side: DataFrame, most: int) -> int:
        counts = side.groupBy("area").count().agg(F.max("count")).first()[0] or 1
        return -(-counts // most)

    row_blocks, query_blocks = blocks(rows, BLOCK_VECTORS), blocks(queries, BLOCK_QUERIES)
    mine = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    keys = ["area", "row_block", "query_block"]
    left = queries.withColumn("query_block", mine(query_blocks)).withColumn("row_block", every(row_blocks)).groupBy(keys)
    right = rows.withColumn("row_block", mine(row_blocks)).withColumn("query_block", every(query_blocks)).groupBy(keys)
    kind = f"array<struct<low:{score_type},vec_id:long>>"
    arrow = pa.list_(pa.struct([("low", pa.int64() if score_type == "long" else pa.float64()), ("vec_id", pa.int64())]))

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = search(asked, held) if asked.num_rows and held.num_rows else []
        return pa.table({"query_id": asked.column("vec_id") if found else pa.array([], pa.int64()),
                         "best": pa.array([[{"low": s, "vec_id": i} for s, i in x] for x in found], arrow)})

    best = (left.cogroup(right).applyInArrow(run, f"query_id long, best {kind}").groupBy("query_id")
            .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("best")))), 1, k).alias("best")))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.low")).alias("score"))
