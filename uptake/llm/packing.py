"""Packing documents into fixed-length training sequences.

Best fit decreasing under conflicts: a sequence takes at most one document of a
source and one of a duplicate cluster, so no example repeats itself or is all of
one kind.  Texts longer than a sequence fill sequences of their own; only what
is left over is packed.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.llm.tokens import RANKS_FILE, SPLIT_PATTERN

SEQUENCE_TOKENS = 2048
#: Documents packed together (about); more fill sequences hardly better.
PACK_DOCUMENTS = 8192

_PACKED_SCHEMA = "sequence_id string, doc_id long, first_token long, n_tokens int, position int, sequence_tokens int"


class OpenBins:
    """Bins by free space, each with bitmaps of the sources and clusters inside."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        #: Bit r is set while some bin has exactly r tokens free.
        self.spaces = 0
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.items: list[list[int]] = []

    def place(self, item: int, size: int, source: int, cluster: int) -> None:
        """Put an item into the fullest compatible bin, or a new one.

        ``source`` and ``cluster`` are single bits, or 0 where nothing conflicts.
        """
        space, ahead = size, self.spaces >> size
        while ahead:
            step = (ahead & -ahead).bit_length() - 1
            space += step
            for at, found in enumerate(self.by_space[space]):
                if not (self.sources[found] & source or self.clusters[found] & cluster):
                    self._take(space, at)
                    self._fill(found, space - size, item, source, cluster)
                    return
            ahead >>= step + 1
            space += 1
        self.sources.append(0)
        self.clusters.append(0)
        self.items.append([])
        self._fill(len(self.items) - 1, self.capacity - size, item, source, cluster)

    def _take(self, space: int, at: int) -> None:
        self.by_space[space].pop(at)
        if not self.by_space[space]:
            self.spaces ^= 1 << space

    def _fill(self, found: int, space: int, item: int, source: int, cluster: int) -> None:
        self.items[found].append(item)
        self.sources[found] |= source
        self.clusters[found] |= cluster
        self.by_space[space].append(found)
        self.spaces |= 1 << space


def _bits(values: list) -> list[int]:
    """A bit for each value that occurs more than once; others, and None, conflict with nothing."""
    often = [v for v, n in Counter(values).items() if n > 1 and v is not None]
    bit = {v: 1 << i for i, v in enumerate(often)}
    return [bit.get(v, 0) for v in values]


def _pack(capacity: int):
    def run(key: tuple[pa.Scalar, ...], pack: pa.Table) -> pa.Table:
        rows = pack.to_pylist()
        # The order, and so the result, does not depend on how rows arrive.
        rows.sort(key=lambda r: (-r["rest"], r["doc_id"] is None, r["doc_id"] or 0, r["cluster"]))
        bins = OpenBins(capacity)
        sources, clusters = _bits([r["source"] for r in rows]), _bits([r["cluster"] for r in rows])
        for i, row in enumerate(rows):
            bins.place(i, row["rest"], sources[i], clusters[i])
        part, out = key[0].as_py(), []
        for number, items in enumerate(bins.items):
            total = sum(rows[i]["rest"] for i in items)
            out += [{"sequence_id": f"{part}-{number}", "doc_id": rows[i]["doc_id"], "first_token": rows[i]["total"] - rows[i]["rest"],
                     "n_tokens": rows[i]["rest"], "position": at, "sequence_tokens": total} for at, i in enumerate(items)]
        for number, row in enumerate(rows):
            out += [{"sequence_id": f"{part}-{number}-{first // capacity}", "doc_id": row["doc_id"], "first_token": first,
                     "n_tokens": capacity, "position": 0, "sequence_tokens": capacity}
                    for first in range(0, row["total"] - row["rest"], capacity)]
        return pa.Table.from_pylist(out, schema=_ARROW_SCHEMA)
    return run


_ARROW_SCHEMA = pa.schema([("sequence_id", pa.string()), ("doc_id", pa.int64()), ("first_token", pa.int64()),
                           ("n_tokens", pa.int32()), ("position", pa.int32()), ("sequence_tokens", pa.int32())])


@lru_cache(maxsize=1)
def _encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_counts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``text`` by ``total``, its number of byte-pair tokens (NULL: 0)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            counts = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("total", pa.array(counts, pa.int64()))
    return docs.mapInArrow(run, docs.drop("text").withColumn("total", F.lit(0).cast("long")).schema)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS,
                   cluster: str | None = None) -> DataFrame:
    """Assign every token of ``docs`` (doc_id, text, source) to a sequence.

    Returns one row per piece: sequence_id, doc_id, first_token and n_tokens
    (which tokens of the document), position in the sequence, and
    sequence_tokens, the tokens the sequence holds (at most ``capacity``).
    ``cluster`` names a column of duplicate clusters; without one, equal texts
    form a cluster.  NULL sources and clusters conflict with nothing.  Texts
    without tokens (NULL or empty) have no piece; repeated rows are packed each.
    """
    marked = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"),
                         (F.col(cluster) if cluster else F.xxhash64("text")).cast("string").alias("cluster"))
    sized = stored(token_counts(marked, ranks_path).where("total > 0")
                   .withColumn("rest", (F.col("total") - 1) % capacity + 1), "packing-sizes")
    packs = max(1, round(sized.count() / PACK_DOCUMENTS))
    # Numbered copies spread a row that is repeated very often over all packs.
    numbered = sized.groupBy(sized.columns).count().withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
    pack = F.pmod(F.xxhash64("doc_id", "cluster", "copy"), F.lit(packs)).alias("pack")
    return numbered.select(*sized.columns, pack).groupBy("pack").applyInArrow(_pack(capacity), _PACKED_SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``documents`` into sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
