"""Near-duplicate documents by SetSketch registers, checked on full shingle sets.

1. Each document becomes the set of its distinct word shingles.  Documents with
   the same set form one class at once, so copies cost one row from here on.
2. A class is sketched into registers: exponentially spaced, truncated minima
   of hashed shingles.  Registers of two sets merge by ``max`` and agree about
   as often as the sets overlap.
3. Runs of registers (bands) are hashed; classes that share a band fall into
   one group.  Stars around each band's smallest class keep this linear.
4. Each group is cut into blocks of bounded size.  A task compares two blocks:
   a likelihood estimate from the registers rules pairs out, the rest are
   settled by exact intersection sizes, and only a spanning forest of the
   confirmed links leaves the task.
5. Connected components of those links give the groups of near duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.graph import connected_components
from uptake.llm.storage import stored
from uptake.llm.text import mix, text_slices, word_hashes

#: Words in a shingle, and the percentage of shared shingles that makes near duplicates.
WORDS, PERCENT = 5, 80
BAND_WIDTH = 8
#: Registers come in steps of this many, until at most this share of pairs at the threshold meets in no band.
REGISTERS = 256
MISSED_PAIRS = 5e-5
#: Base of the register spacing: with values this close, registers of different minima rarely agree.
SPACING = 1.001
RATE = 20.0
TOP_VALUE = 65_534
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 400_000
#: A pair is ruled out if the estimate lies this many standard errors below the threshold.
ERRORS_BELOW = 5.0

_SKETCH_SCHEMA = ("doc_id long, text_key long, n_shingles long, node long, "
                  "registers binary, bands array<long>")
_SET_SCHEMA = "cluster long, node long, blocks int, registers binary, shingles binary"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashed shingles of each text, row by row.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_slices(texts):
        words, counts = word_hashes(data, offsets)
        ends = np.cumsum(counts)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            runs += words[i:i + len(runs)] * factors[i]
        runs = mix(runs)
        for end, count in zip(ends.tolist(), counts.tolist()):
            if count >= width:
                yield np.unique(runs[end - count:end - width + 1])
            elif count:
                short = (words[end - count:end] * factors[:count]).sum(dtype=np.uint64) + np.uint64(count)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def registers_for(percent: int) -> int:
    """The number of registers that finds nearly all pairs of this similarity."""
    count = REGISTERS
    while (1 - (percent / 100) ** BAND_WIDTH) ** (count // BAND_WIDTH) > MISSED_PAIRS:
        count += REGISTERS
    return count


def _coefficients(count: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (seeds[:count] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (seeds[count:] >> np.uint64(32)).astype(np.uint32)


def sketch(sets: list[np.ndarray], count: int = REGISTERS) -> np.ndarray:
    """Registers (one row of ``count`` 16-bit values per set) of non-empty sets."""
    factors, shifts = _coefficients(count)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.empty((count, len(sets)), np.uint32)
    room = np.empty_like(values)
    for i in range(count):
        np.multiply(values, factors[i], out=room)
        np.add(room, shifts[i], out=room)
        np.minimum.reduceat(room, starts, out=least[i])
    minima = -np.log1p(-(least.T + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(minima) / np.log(SPACING)), 0, TOP_VALUE + 1).astype(np.uint16)


def _band_hashes(registers: np.ndarray) -> np.ndarray:
    bands = registers.reshape(len(registers), -1, BAND_WIDTH).astype(np.uint64)
    factors = mix(np.arange(101, 101 + BAND_WIDTH, dtype=np.uint64)) | np.uint64(1)
    which = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return mix((mix(bands + np.uint64(1)) * factors).sum(axis=2, dtype=np.uint64) + which).view(np.int64)


def _sketches(width: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = list(shingle_sets(part.column("text"), width))
                full = [i for i, s in enumerate(sets) if len(s)]
                nodes, registers, bands = ([None] * len(sets) for _ in range(3))
                if full:
                    rows = sketch([sets[i] for i in full], count)
                    for i, row, keys in zip(full, rows, _band_hashes(rows)):
                        nodes[i] = int.from_bytes(hashlib.blake2b(sets[i], digest_size=8).digest(), "little", signed=True)
                        registers[i], bands[i] = row.tobytes(), keys
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(nodes, pa.int64()), pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                ], names=["doc_id", "text_key", "n_shingles", "node", "registers", "bands"])
    return run


def _member_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                # A row that is repeated often stands for its class once in a task.
                fresh = []
                for node in part.column("node").to_pylist():
                    fresh.append(node not in seen)
                    seen.add(node)
                part = part.filter(pa.array(fresh, pa.bool_()))
                sets = pa.array([s.tobytes() for s in shingle_sets(part.column("text"), width)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("cluster", "node", "blocks", "registers")] + [sets],
                    names=["cluster", "node", "blocks", "registers", "shingles"])
    return run


def estimated_jaccard(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of every row of ``a`` with every row of ``b``.

    With known set sizes, a register is larger in the one set with probability
    u - vJ, in the other with v - uJ, and equal otherwise (u, v: the sizes'
    shares).  Setting the likelihood's slope to zero gives a quadratic in J.
    """
    more = np.stack([(row > b).sum(axis=1) for row in a]).astype(np.float64)
    less = np.stack([(row < b).sum(axis=1) for row in a]).astype(np.float64)
    equal = a.shape[1] - more - less
    u = sizes_a[:, None] / (sizes_a[:, None] + sizes_b[None, :])
    v = 1 - u
    # more * -v/(u-vJ) + less * -u/(v-uJ) + equal/J = 0, with u + v = 1
    square = u * v * a.shape[1]
    linear = -(more * v * v + less * u * u + equal * (u * u + v * v))
    free = equal * u * v
    root = (-linear - np.sqrt(np.maximum(linear * linear - 4 * square * free, 0))) / (2 * square)
    return np.clip(root, 0, np.minimum(u, v) / np.maximum(u, v))


def _intersections(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set of ``a`` with each of ``b``."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    total = np.zeros((len(a), len(b)), np.float32)
    for first in range(0, len(shared), 4096):
        columns = shared[first:first + 4096]

        def table(sets: list[np.ndarray]) -> np.ndarray:
            out = np.zeros((len(sets), len(columns)), np.float32)
            for row, s in zip(out, sets):
                s = s[np.searchsorted(s, columns[0]):np.searchsorted(s, columns[-1], "right")]
                at = np.searchsorted(columns, s)
                row[at[columns[at] == s]] = 1
            return out
        total += table(a) @ table(b).T
    return total


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest of a symmetric boolean matrix."""
    fresh = np.ones(len(linked), bool)
    for seed in range(len(linked)):
        if not fresh[seed]:
            continue
        fresh[seed], waiting = False, [seed]
        while waiting:
            at = waiting.pop()
            for other in np.flatnonzero(linked[at] & fresh).tolist():
                fresh[other] = False
                waiting.append(other)
                yield at, other


def _block_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        _, keep = np.unique(nodes, return_index=True)
        nodes, blocks = nodes[keep], table.column("block").to_numpy()[keep]
        sets = [np.frombuffer(table.column("shingles")[int(i)].as_py(), np.uint64) for i in keep]
        registers = np.stack([np.frombuffer(table.column("registers")[int(i)].as_py(), np.uint16) for i in keep])
        sizes = np.array([len(s) for s in sets], np.float64)
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        limit = percent / 100
        lowest = limit - ERRORS_BELOW * np.sqrt(limit * (1 - limit) / registers.shape[1])
        likely = estimated_jaccard(registers[left], registers[right], sizes[left], sizes[right]) >= lowest
        likely &= nodes[left][:, None] != nodes[right][None, :]
        left, right = left[likely.any(axis=1)], right[likely.any(axis=0)]
        a, b = [], []
        if len(left) and len(right):
            both = _intersections([sets[i] for i in left], [sets[i] for i in right])
            close = 100 * both >= percent * (sizes[left][:, None] + sizes[right][None, :] - both)
            linked = np.zeros((len(nodes), len(nodes)), bool)
            linked[np.ix_(left, right)] = close
            for x, y in _forest(linked | linked.T):
                a.append(nodes[x])
                b.append(nodes[y])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns per row
    doc_id, text_key (a hash of the text), n_shingles, component_id (the
    smallest doc_id in the group) and kept (doc_id = component_id).

    Words are runs without blanks, A-Z lower-cased.  Texts that are NULL or
    have no word have no shingles and form groups of their own, as do documents
    of an empty table: none.  Rows with the same text are one class whatever
    their doc_id; repeated rows are repeated in the result; a NULL doc_id
    counts as larger than all others.  Two similar classes are missed only if
    no band agrees: at most 5 in 100,000 at the threshold, and ever fewer above it.
    """
    component = F.coalesce("component_id", "doc_id")
    return _grouped(docs, width, percent).select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each row's id, text key and shingle count with its group (NULL without shingles)."""
    sketches = stored(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
        .mapInArrow(_sketches(width, registers_for(percent)), _SKETCH_SCHEMA), "neardup-sketches")
    classes = stored(
        sketches.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"),
            # One document stands for the class where its text is needed again.
            F.min(F.struct("text_key", F.coalesce("doc_id", F.lit(-1)).alias("doc"))).alias("chosen"),
            F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
            F.first("bands").alias("bands")), "neardup-classes")
    groups = connected_components(_links(docs, classes, width, percent))
    named = classes.select("node", F.col("doc_id").alias("low")).join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    lows = named.groupBy("component").agg(F.min("low").alias("component_id"))
    names = named.join(lows, "component").select("node", "component", "component_id")
    return sketches.select("doc_id", "text_key", "n_shingles", "node").join(names, "node", "left")


def keep_first_of_each_group(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest doc_id of each
    group stays, and one row of it if it is repeated.

    Texts without words are linked with nothing, so all of them stay.  Columns
    stay as they are; a NULL doc_id counts as larger than all others.
    """
    found = stored(_grouped(docs, width, percent).where("component is not null")
                   .groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("rows")), "neardup-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    groups = found.groupBy("component").agg(F.count("*").alias("texts"), F.min(order).alias("first")).where("texts > 1")
    others = found.join(groups, "component").where(~order.eqNullSafe(F.col("first"))).select("doc_id", "text_key")
    repeated = found.where("rows > 1").select("doc_id", "text_key")
    row = docs.select(F.struct(*docs.columns).alias("row"))
    key = {"doc_id": F.col("row.doc_id").cast("long"), "text_key": F.xxhash64("row.text")}

    def same(listed: DataFrame):
        return keyed["doc_id"].eqNullSafe(listed["doc_id"]) & (keyed["text_key"] == listed["text_key"])

    keyed = row.withColumns(key)
    kept = keyed.join(others, same(others), "left_anti")
    if not repeated.isEmpty():
        keyed = kept
        once = keyed.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text_key"])
        kept = keyed.join(repeated, same(repeated), "left_anti").union(once)
    return kept.select("row.*")


def _links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between classes, enough to connect each group."""
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    stars = banded.join(shared, "band").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    clusters = stored(connected_components(stars), "neardup-clusters")
    grouped = clusters.join(classes.drop("bands"), "node")
    sizes = grouped.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = grouped.join(sizes, "component").select(
        F.col("component").alias("cluster"), "node", "blocks", "registers", "chosen.*")
    texts = docs.select(F.xxhash64("text").alias("text_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"),
                        F.col("text").cast("string"))
    sets = texts.join(members, ["text_key", "doc"]).mapInArrow(_member_sets(width), _SET_SCHEMA)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (sets.withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"p": F.least("block", "other"), "q": F.greatest("block", "other")}))
    return (paired.select("cluster", "p", "q", "block", "node", "registers", "shingles")
            .groupBy("cluster", "p", "q").applyInArrow(_block_links(percent), "a long, b long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 85).drop("text_key")
