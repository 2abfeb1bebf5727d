"""Dividing a table into shards under a byte limit by extendible hashing.

A directory maps prefixes of a row's hash to shards.  Only a prefix whose rows
exceed the limit is told apart by another bit, so shards stay near the limit
whatever the distribution, and most rows keep their shard when a table grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.storage import stored

SHARD_BYTES = 64 << 20
#: Bits that one pass over the sizes can tell apart below a known prefix.
BITS_PER_PASS = 12
HASH_BITS = 62


def _prefix(bits: Column) -> Column:
    return F.substring("hash_bits", 1, bits)


def shard_rows(rows: DataFrame, key: str, size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Add shard_id, shard_bits and n_bytes to the rows' other columns.

    shard_id is the shard's hash prefix (``root`` for no bits), shard_bits its
    length.  No shard has more than ``limit`` bytes by ``size`` (NULL: 0), but
    for a row that is larger by itself: it is a shard of its own, named
    ``large-`` and its hash.  Rows are hashed by ``key``; the last 30 of 62 bits
    also depend on the row's place, so rows with one key or none (NULL) can
    be told apart however many there are.  An empty table has no shards.
    Columns with the names of the three results are replaced.  ``rows`` should
    hold narrow columns only, as they are written once.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard_id", "shard_bits", "n_bytes")])
    place = F.monotonically_increasing_id()
    half = lambda value, bits: F.lpad(F.bin(F.shiftrightunsigned(value, 64 - bits)), bits, "0")
    hashed = stored(rows.select(
        kept.alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("n_bytes"),
        F.concat(half(F.xxhash64(key), 32), half(F.xxhash64(F.lit(1), key, place), 30)).alias("hash_bits")), "shard-rows")
    small = hashed.where(F.col("n_bytes") <= limit)
    total = small.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(HASH_BITS, math.ceil(math.log2(max(total / limit, 1))) + 3)
    found, open_rows, known = None, small, 0
    while True:
        directory, crowded = _split(open_rows, known, bits, limit)
        found = directory if found is None else found.union(directory)
        if bits == HASH_BITS or crowded.isEmpty():
            break
        open_rows = stored(open_rows.join(crowded, _prefix(F.lit(bits)) == crowded["crowded"], "left_semi"), "shard-crowded")
        known, bits = bits, min(HASH_BITS, bits + BITS_PER_PASS)
    found = stored(found, "shard-directory")
    placed = small
    lengths = sorted(r["leaf_bits"] for r in found.select("leaf_bits").distinct().collect())
    # A leaf of the directory is looked up at the length of the pass that found it.
    leaves = F.explode(F.array(*[F.struct(F.lit(n).alias("leaf_bits"), _prefix(F.lit(n)).alias("leaf")) for n in lengths] or [
        F.struct(F.lit(0).alias("leaf_bits"), F.lit("").alias("leaf"))]))
    placed = placed.withColumn("at", leaves).withColumns({"leaf": F.col("at.leaf"), "leaf_bits": F.col("at.leaf_bits")}).drop("at")
    placed = placed.join(found, ["leaf", "leaf_bits"]).drop("leaf", "leaf_bits", "hash_bits")
    alone = hashed.where(F.col("n_bytes") > limit).withColumns(
        {"shard_id": F.concat(F.lit("large-"), "hash_bits"), "shard_bits": F.lit(HASH_BITS)}).drop("hash_bits")
    return placed.unionByName(alone).select("row.*", "n_bytes", "shard_id", "shard_bits")


def _split(rows: DataFrame, known: int, bits: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """The directory's leaves that fit by ``bits`` bits, and the prefixes that do not.

    Each leaf belongs to its shortest prefix, beyond the ``known`` bits, whose
    rows fit together.
    """
    leaves = stored(rows.groupBy(_prefix(F.lit(bits)).alias("leaf")).agg(F.sum("n_bytes").alias("n")), "shard-leaves")
    depths = leaves.withColumn("depth", F.explode(F.sequence(F.lit(known), F.lit(bits))))
    depths = depths.withColumn("prefix", F.substring("leaf", 1, F.col("depth")))
    fitting = depths.groupBy("prefix").agg(F.sum("n").alias("n")).where(
        (F.col("n") <= limit) | (F.length("prefix") == HASH_BITS))
    shards = (depths.select("leaf", "prefix", "depth").join(fitting, "prefix").groupBy("leaf")
              .agg(F.min("depth").alias("shard_bits")))
    directory = shards.select(
        "leaf", F.lit(bits).alias("leaf_bits"),
        F.when(F.col("shard_bits") == 0, "root").otherwise(F.substring("leaf", 1, F.col("shard_bits"))).alias("shard_id"), "shard_bits")
    return directory, leaves.where(F.col("n") > limit).select(F.col("leaf").alias("crowded"))


def write_shards(rows: DataFrame, shards: DataFrame, key: str, path: str) -> None:
    """Write ``rows`` as Parquet under ``path``, one folder a shard.

    ``shards`` is what ``shard_rows`` returned for these rows; ``key`` must be unique.
    """
    (rows.join(shards.select(key, "shard_id"), key).hint("rebalance", "shard_id")
     .write.partitionBy("shard_id").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document: at most 64 MiB of text a shard."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", F.octet_length("text").alias("text_bytes"))
    return shard_rows(sized, "doc_id", F.col("text_bytes")).drop("text_bytes")
