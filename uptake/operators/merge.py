"""Keyed merges: latest row per key, upsert, and nested (root plus children) merge.

"Latest per key" is an aggregation (``max_by`` over a struct), not a window:
Spark combines it inside every task before the shuffle, so a key that holds a
large share of all rows never arrives in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values (compared
    left to right).  Rows tied on key and order are expected to be identical;
    one of them is kept."""
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(f"`{c}`") for c in rest]),
                      F.struct(*[F.col(f"`{c}`") for c in order_by])).alias("_row")
    return (df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(picked)
            .select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest])
            .select(*df.columns))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ascending ``order``.  For orders that
    ``latest_per_key`` cannot state, such as the smaller of two texts."""
    keys = list(keys)
    first = F.min_by(F.struct(*[F.col(f"`{c}`") for c in df.columns]), F.struct(*order)).alias("_row")
    return (df.groupBy(*[F.col(f"`{k}`").alias(f"_key{i}") for i, k in enumerate(keys)]).agg(first)
            .select("_row.*"))


def reject_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose primary key has no NULL part (the others cannot be merged)."""
    cond = None
    for k in keys:
        term = F.col(f"`{k}`").isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def merge_upsert(current: DataFrame | None, batch: DataFrame, primary_key: Sequence[str],
                 order_by: Sequence[str] | None = None,
                 merge_key: Sequence[str] | None = None, keep_newer: bool = False) -> DataFrame:
    """The stored table after an upsert: incoming rows replace stored rows with
    the same key and the rest stay.

    Within the batch the row with the greatest ``order_by`` wins; rows with a
    NULL key part are rejected.  With ``merge_key`` every stored row sharing
    it with a batch row is deleted as well.  With ``keep_newer`` a stored row
    whose ``order_by`` values are greater stays, so batches may arrive in any
    order.  Without any key the batch is
    appended.  Deletion is an anti join on the batch's keys; adaptive
    execution broadcasts the key side only when its measured size is small.
    """
    primary_key = list(primary_key or [])
    if not primary_key:
        return batch if current is None else current.unionByName(batch, allowMissingColumns=True)
    incoming = reject_null_keys(batch, primary_key)
    if order_by and keep_newer and not merge_key and current is not None:
        both = current.unionByName(incoming, allowMissingColumns=True)
        return latest_per_key(both, primary_key, order_by)
    if order_by:
        incoming = latest_per_key(incoming, primary_key, order_by)
    else:
        incoming = incoming.dropDuplicates(primary_key)
    if current is None:
        return incoming
    kept = current.join(incoming.select(*primary_key).distinct(), primary_key, "left_anti")
    if merge_key:
        kept = kept.join(incoming.select(*merge_key).distinct(), list(merge_key), "left_anti")
    # A join on column names moves the key columns first; keep the stored order.
    kept = kept.select(*[F.col(f"`{c}`") for c in current.columns])
    return kept.unionByName(incoming, allowMissingColumns=True)


def merge_nested(current: dict[str, DataFrame] | None, batch: dict[str, DataFrame],
                 root: str, root_key: Sequence[str],
                 order_by: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Merge a batch of normalised documents (root table plus child tables).

    The root table is upserted by ``root_key``.  Every child row carries the
    root key, so each child table drops all stored rows of every reloaded
    document and takes the batch's rows instead: a document reloaded with
    fewer children leaves no orphans.
    """
    root_key = list(root_key)
    if current is None:
        return dict(batch)
    out = {root: merge_upsert(current[root], batch[root], root_key, order_by)}
    reloaded = reject_null_keys(batch[root], root_key).select(*root_key).distinct()
    for name in set(current) | set(batch):
        if name == root:
            continue
        stored, incoming = current.get(name), batch.get(name)
        kept = None if stored is None else stored.join(reloaded, root_key, "left_anti").select(
            *[F.col(f"`{c}`") for c in stored.columns])
        if kept is None:
            out[name] = incoming
        elif incoming is None:
            out[name] = kept
        else:
            out[name] = kept.unionByName(incoming, allowMissingColumns=True)
    return out
