"""Exact top-k search by term-at-a-time accumulation.

Components are terms: each block of vectors becomes posting lists of its
non-zero components.  A query adds its weighted postings to a score for every
vector of the block, term after term; the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.llm.vectors import best_per_query, dense, finite, one_per_id


def _search(k: int):
    def run(asked: pa.Table, held: pa.Table) -> list[list[tuple[int, int]]]:
        ids = held.column("vec_id").to_numpy()
        postings = [(rows := np.flatnonzero(terms), terms[rows]) for terms in dense(held.column("vector"), np.int64).T]
        out = []
        for own, query in zip(asked.column("vec_id").to_pylist(), dense(asked.column("vector"), np.int64)):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(query[:len(postings)]):
                rows, weights = postings[term]
                scores[rows] += query[term] * weights
            others = np.flatnonzero(ids != own)
            if len(others) > k:
                least = np.partition(scores[others], len(others) - k)[len(others) - k]
                others = others[scores[others] >= least]
            order = others[np.lexsort((ids[others], -scores[others]))][:k]
            out.append(list(zip((-scores[order]).tolist(), ids[order].tolist())))
        return out
    return run


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query.

    Both tables have vec_id and vector (array<long>).  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and fewer rows
    come back only if there are fewer.  A row with the query's own id is not
    compared with it.  Repeated ids count once, with their least vector; rows
    without an id take no part; missing components count as 0.
    """
    area = F.lit(0).alias("area")
    return best_per_query(one_per_id(queries).select("*", area), one_per_id(rows).select("*", area), _search(k), "long", k)


def nearest_by_integer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector of ``embeddings``, in fixed-point arithmetic."""
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    rows = stored(spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite(F.col("embedding")))
                  .select("vec_id", whole.alias("vector")), "topk-vectors")
    return exact_top_k(rows.where("vec_id % 100 = 0"), rows, 10)
