"""Exact similarity join of documents by their word n-grams.

1. Each document becomes the set of its distinct word shingles.  A set with more
   shingles to itself than similar sets may differ in has no partner, and is done.
   Counting how far a fixed part of all shingles is spread finds most such sets.
2. Similar sets differ in a bounded number of shingles, so if both are cut into
   more parts than that, some part is the same in both.  Sets that share a part
   become neighbours, and connected neighbours a cluster; no similar pair is lost.
   Passages that many texts quote can chain unlike sets to large clusters.  These
   are clustered anew by the shingles that are rarest among them.
3. A cluster is joined in blocks of bounded size.  Each block has an index of its
   shingles whose lists are ordered by position, so a probe skips all entries
   too far back to belong to a similar set.
4. A set that hardly differs from one already answered takes over its overlaps,
   corrected by the few shingles that differ.
5. Large clusters are mostly one group after the join within blocks.  Only the
   sets outside of a cluster's largest group then meet the other blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.llm.graph import connected_components
from uptake.llm.neardup import shingle_sets
from uptake.llm.storage import stored
from uptake.llm.text import mix

#: Words in a shingle, and the percentage of shared shingles that links two documents.
WORDS, PERCENT = 5, 80
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1_000_000
#: Part keys that a task collects before it passes them on, and that a later task compares at once.
#: With far more data than memory, raise both with the memory of a task, so that packs stay full.
CHUNK_KEYS = 1 << 21
BUCKET_KEYS = 1 << 22
#: Shingles of the sets whose counts are added up together.
RANGE_SHINGLES = 1 << 24
#: Bytes of a key that are kept beside its bucket: few enough keys share a bucket to tell them apart.
KEY_BYTES = 5
#: Bits that tell which texts are needed again, at most: 16 MB. With many more such texts, some others come along.
MOST_SLOTS = 1 << 27

_ROW_SCHEMA = "doc_id long, text_key long, n_shingles long, node long"
_PACK_SCHEMA = "bucket int, keys binary, nodes binary, counts binary"
_PART_SCHEMA = f"{_PACK_SCHEMA}, a binary, b binary"
_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def most_different(sizes: int, percent: int) -> int:
    """Shingles that only one of two similar sets has, at most; ``sizes`` is the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def size_classes(percent: int, largest: int) -> list[int]:
    """Upper bounds of size classes; sets similar to each other lie in one class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 100 // percent))
    return bounds


def part_keys(shingles: np.ndarray, percent: int, classes: list[int]) -> np.ndarray:
    """Keys of the parts of a set (sorted hashes); two similar sets share a key.

    Sets of one size class, and smaller ones that may resemble them, are cut
    into the same parts: one more than two of them can differ in, and some to
    spare.  Empty parts have no key.  If more than the spare ones are empty,
    the set is cut once more in another way.  At the first way that suits one of
    two similar sets, both have keys, and some part that isn't empty is the same.
    """
    size, out = len(shingles), []
    at = int(np.searchsorted(classes, size))
    for upper in classes[at:at + 1 + (size * 100 // percent > classes[at])]:
        different = most_different(2 * upper, percent)
        spare = (different + 5) // 10
        count, way = np.uint64(different + 1 + spare), 0
        while True:
            hashes = np.sort(mix(shingles + np.uint64(way * 0x9E3779B97F4A7C15 % 2 ** 64))) if way else shingles
            parts = ((hashes >> np.uint64(32)) * count) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))
            place = np.uint64((upper * 64 + way) * 0xD6E8FEB86659FD93 % 2 ** 64)
            out.append(mix(np.add.reduceat(hashes, starts) + mix(parts[starts] + place)))
            if int(count) - len(starts) <= spare:
                break
            way += 1
    return np.concatenate(out)


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True)


def _described(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
            ], names=["doc_id", "text_key", "n_shingles", "node"])
    return run


def _shared(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, ascending, with its smallest node, and that node paired with all others of the key."""
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    least = np.minimum.reduceat(nodes, np.flatnonzero(first))
    ahead = least[np.cumsum(first) - 1]
    linked = nodes != ahead
    return keys[first], least, np.unique(np.stack([nodes[linked], ahead[linked]]), axis=1)


def _chunks(batches: Iterator[pa.RecordBatch], width: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the texts' sets, each with its set, about CHUNK_KEYS at a time; copies of a set count once in a chunk."""
    keys, nodes, held, seen = [], [], 0, set()

    def chunk() -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(keys), np.repeat(np.array(nodes, np.int64), [len(k) for k in keys])

    for batch in batches:
        for shingles in shingle_sets(batch.column("text"), width):
            node = _node(shingles) if len(shingles) else None
            if node is None or node in seen:
                continue
            seen.add(node)
            keys.append(keys_of(shingles))
            nodes.append(node)
            held += len(keys[-1])
            if held >= CHUNK_KEYS:
                yield chunk()
                keys, nodes, held, seen = [], [], 0, set()
    if held:
        yield chunk()


def _packed(keys: np.ndarray, nodes: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """Ascending keys and their sets, as one row per bucket."""
    # Sorted keys lie bucket by bucket.
    cuts = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    short = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    packs = []
    for low, high in zip(cuts[full], cuts[full + 1]):
        # A set names itself once for all of its keys in the bucket.
        order = low + np.argsort(nodes[low:high], kind="stable")
        own, counts = np.unique(nodes[order], return_counts=True)
        packs.append((short[order].tobytes(), own.tobytes(), counts.astype(np.int32).tobytes()))
    return {"bucket": pa.array(full, pa.int32())} | {
        name: pa.array(column, pa.binary()) for name, column in zip(("keys", "nodes", "counts"), zip(*packs))}


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    short = _joined(table.column("keys"), np.uint8).reshape(-1, KEY_BYTES)
    nodes = np.repeat(_joined(table.column("nodes"), np.int64), _joined(table.column("counts"), np.int32))
    return np.pad(short, ((0, 0), (0, 8 - KEY_BYTES))).view("<u8").ravel(), nodes


def watched_shingles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The shingles whose spread is counted: the same ones in every set, twice the share that similar sets may differ in."""
    return shingles[(shingles & np.uint64(1023)) < np.uint64(1024 * 2 * (100 - percent) // 100 + 1)]


def _watched(width: int, percent: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, nodes in _chunks(batches, width, lambda shingles: watched_shingles(shingles, percent)):
            order = np.argsort(keys)
            keys, nodes = keys[order], nodes[order]
            # Two sets are enough to show that a shingle is shared.
            third = np.concatenate([[False, False], keys[2:] == keys[:-2]])[:len(keys)]
            yield pa.RecordBatch.from_pydict(_packed(keys[~third], nodes[~third], buckets))
    return run


def _lone_of_bucket(ranges: int):
    """How many shingles of the bucket each set has to itself, as one row per range of sets."""
    def run(table: pa.Table) -> pa.Table:
        keys, nodes = _unpacked(table)
        order = np.argsort(keys)
        keys, nodes = keys[order], nodes[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        least = np.minimum.reduceat(nodes, starts)
        own, counts = np.unique(least[least == np.maximum.reduceat(nodes, starts)].view(np.uint64), return_counts=True)
        cuts = np.searchsorted(((own >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(cuts))
        parts = list(zip(cuts[full], cuts[full + 1]))
        return pa.table({"part": pa.array(full, pa.int32()), "nodes": pa.array([own[i:j].tobytes() for i, j in parts], pa.binary()),
                         "counts": pa.array([counts[i:j].astype(np.int32).tobytes() for i, j in parts], pa.binary())})
    return run


def _lone_of_range(table: pa.Table) -> pa.Table:
    """The counts of all buckets, added up for each set."""
    own, at = np.unique(_joined(table.column("nodes"), np.int64), return_inverse=True)
    return pa.table({"node": own, "lone": np.bincount(at, _joined(table.column("counts"), np.int32)).astype(np.int64)})


def _parts(width: int, percent: int, classes: list[int], buckets: int):
    """Part keys with their sets, packed by bucket; a key common in a task leaves it once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, nodes in _chunks(batches, width, lambda shingles: part_keys(shingles, percent, classes)):
            keys, nodes, links = _shared(keys, nodes)
            packs = _packed(keys, nodes, buckets)
            spread = np.array_split(np.arange(links.shape[1]), len(packs["bucket"]))
            yield pa.RecordBatch.from_pydict(packs | {
                name: pa.array([side[part].tobytes() for part in spread], pa.binary()) for name, side in zip("ab", links)})
    return run


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in column])


def _edges_of_bucket(table: pa.Table) -> pa.Table:
    keys, nodes = _unpacked(table)
    known = np.stack([_joined(table.column(side), np.int64) for side in "ab"])
    return pa.table(list(np.concatenate([_shared(keys, nodes)[2], known], axis=1)), schema=_EDGES)


class SetIndex:
    """The shingles of some sets, each with its sets in order of the shingle's position in them.

    Within a set, shingles stand from the rarest to the most common.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        ranks = np.empty(len(counts), np.int64)
        ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.span = int(self.sizes.max()) + 1
        self.tokens = np.sort(owners * len(counts) + ranks[tokens]) - owners * len(counts)
        places = np.arange(len(owners)) - self.starts[owners]
        order = np.argsort(self.tokens * self.span + places)
        self.entries, self.holders = (self.tokens * self.span + places)[order], owners[order]
        self.marks = np.zeros(len(counts), bool)

    def shingles(self, at: int) -> np.ndarray:
        return self.tokens[self.starts[at]:self.starts[at + 1]]

    def _holders(self, tokens: np.ndarray, furthest: np.ndarray) -> np.ndarray:
        """The sets that have each token at its furthest position or before."""
        low = np.searchsorted(self.entries, tokens * self.span)
        sizes = np.searchsorted(self.entries, tokens * self.span + furthest, "right") - low
        return self.holders[np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)]

    def _everywhere(self, tokens: np.ndarray) -> np.ndarray:
        """How many of the tokens each set has."""
        return np.bincount(self._holders(tokens, np.full(len(tokens), self.span - 1)), minlength=len(self.sizes))

    def _similar(self, size: int, near: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        return near[100 * overlaps >= self.percent * (size + self.sizes[near] - overlaps)]

    def answers(self, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each asked set with all sets similar to it, itself included."""
        waiting = np.zeros(len(self.sizes), bool)
        waiting[asked] = True
        for base in np.argsort(self.sizes, kind="stable").tolist():
            if not waiting[base]:
                continue
            size, own = int(self.sizes[base]), self.shingles(base)
            # Sets this close to the base take its answers over, so their partners must be found as well.
            close = max(1, size // 20)
            reach = most_different((size + close) * (100 + self.percent) // self.percent, self.percent) + close
            probes = own[:reach + 1]
            near = np.flatnonzero(np.bincount(self._holders(probes, np.minimum(reach - np.arange(len(probes)), self.span - 1)),
                                              minlength=len(self.sizes)))
            self.marks[own] = True
            overlaps = np.array([np.count_nonzero(self.marks[self.shingles(i)]) for i in near.tolist()])
            waiting[base] = False
            yield base, self._similar(size, near, overlaps)
            for other, shared in zip(near.tolist(), overlaps.tolist()):
                if waiting[other] and size + self.sizes[other] - 2 * shared <= close:
                    theirs = self.shingles(other)
                    fresh = theirs[~self.marks[theirs]]
                    gone = own[~np.isin(own, theirs, assume_unique=True)]
                    changed = overlaps + (self._everywhere(fresh) - self._everywhere(gone))[near]
                    waiting[other] = False
                    yield other, self._similar(int(self.sizes[other]), near, changed)
            self.marks[own] = False


def linking_pairs(sets: list[np.ndarray], percent: int, asked: np.ndarray, groups: np.ndarray) -> list[tuple[int, int]]:
    """Enough similar pairs with an asked set to connect all groups that such pairs connect."""
    groups, out = groups.copy(), []
    for at, found in SetIndex(sets, percent).answers(asked):
        names, first = np.unique(groups[found], return_index=True)
        fresh = names != groups[at]
        if fresh.any():
            out += [(at, other) for other in found[first[fresh]].tolist()]
            groups[np.isin(groups, names)] = groups[at]
    return out


def _block_links(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes, asked = table.column("node").to_numpy(), table.column("asked").to_numpy(zero_copy_only=False)
        # A set that stands on both sides is asked once.
        order = np.lexsort((~asked, nodes))
        keep = order[np.concatenate([[True], np.diff(nodes[order]) != 0])]
        sets = list(shingle_sets(table.column("text").take(pa.array(keep)).combine_chunks(), width))
        _, groups = np.unique(table.column("group").to_numpy()[keep], return_inverse=True)
        pairs = linking_pairs(sets, percent, np.flatnonzero(asked[keep]), groups) if len(keep) > 1 else []
        ends = nodes[keep][np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.table([ends[:, 0], ends[:, 1]], schema=_EDGES)
    return run


def _once_a_task(width: int):
    """The set of each text; a text that is repeated very often stands for its set once in each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, fresh = [], [], []
            for at, shingles in enumerate(shingle_sets(batch.column("text"), width)):
                node = _node(shingles)
                if len(shingles) and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    sizes.append(len(shingles))
                    fresh.append(at)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), batch.column("text").take(pa.array(fresh, pa.int64()))],
                                             names=["node", "n_shingles", "text"])
    return run


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))


def _texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of the ``chosen`` documents (text_key, doc), and perhaps a few others.

    A bitmap of bounded size tells them apart where they lie, so no text is moved.
    """
    slots = min(max(64 * chosen.count(), 1 << 15), MOST_SLOTS)
    slot = F.pmod(F.xxhash64("text_key", "doc"), F.lit(slots))
    bitmaps = (chosen.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    texts = _keyed(docs).withColumn("doc", F.coalesce("doc_id", F.lit(-1))).withColumn("slot", slot)
    at = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(bitmaps), F.bitmap_bucket_number("slot") == F.col("bucket"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select("text"))


def _with_partners(docs: DataFrame, classes: DataFrame, total: int, width: int, percent: int) -> DataFrame:
    """The classes that may have a similar one: those with few enough shingles to themselves."""
    buckets = -(-total * 2 * (100 - percent) // (100 * BUCKET_KEYS)) or 1
    lone = (docs.select(F.col("text").cast("string")).mapInArrow(_watched(width, percent, buckets), _PACK_SCHEMA)
            .groupBy("bucket").applyInArrow(_lone_of_bucket(-(-total // RANGE_SHINGLES)), "part int, nodes binary, counts binary")
            .groupBy("part").applyInArrow(_lone_of_range, "node long, lone long"))
    few = F.coalesce("lone", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - percent)
    return classes.join(lone, "node", "left").where(few).select("node", "n_shingles", "chosen.*")


def _clusters(sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets (node) that may be similar, with the smallest node of their cluster."""
    total, largest = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.coalesce(F.max("n_shingles"), F.lit(1))).first()
    buckets = -(-total // BUCKET_KEYS) or 1
    parts = sets.select("text").mapInArrow(
        _parts(width, percent, size_classes(percent, largest * 100 // percent + 1), buckets), _PART_SCHEMA)
    edges = parts.groupBy("bucket").applyInArrow(_edges_of_bucket, "a long, b long")
    return connected_components(edges)


def _spelled(width: int):
    """A row per shingle of each set.  Five bytes tell them apart well enough: a mix-up only adds neighbours."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, size, shingles in zip(batch.column("node").to_pylist(), batch.column("n_shingles").to_pylist(), shingle_sets(batch.column("text"), width)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(size, node)), pa.array(np.full(size, size, np.int32)), pa.array((shingles & np.uint64((1 << 40) - 1)).view(np.int64))],
                                                 names=["node", "size", "shingle"])
    return run


def _rare_clusters(sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Like ``_clusters``, but neighbours share a shingle that is rare among ``sets``.

    A similar set lacks at most ``100 - percent`` percent of a set's shingles.  So it has
    one of that many and one more, whichever they are; both sets take their rarest.
    """
    spelled = sets.select("node", "n_shingles", "text").mapInArrow(_spelled(width), "node long, size int, shingle long")
    counted = spelled.withColumn("holders", F.count("*").over(Window.partitionBy("shingle")))
    # A set that stands in several rows has each shingle as often, all at one place.
    place = F.dense_rank().over(Window.partitionBy("node").orderBy("holders", "shingle"))
    rare = (counted.withColumn("place", place).where(F.col("place") <= F.floor(F.col("size") * (100 - percent) / 100) + 1)
            .where("holders > 1"))
    return connected_components(rare.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("shingle")).alias("b")))


def _in_blocks(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """(cluster, node, blocks) of clustered sets."""
    members = clusters.join(sets.select("node", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(_blocks().alias("blocks"))
    return members.join(sizes, "component").select(F.col("component").alias("cluster"), "node", "blocks")


def _blocks() -> Column:
    """Blocks of bounded size that a group of sets needs."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _linked(sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of the sets that similar pairs connect."""
    join = _block_links(width, percent)
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    # The cluster's first set is close to many others and stands in every block.
    blocks = (sets.where("node <> cluster").withColumn("block", mine)
              .union(sets.where("node = cluster").withColumn("block", every("blocks"))))
    inside = connected_components(
        blocks.select("cluster", "block", "node", "text", F.col("node").alias("group"), F.lit(True).alias("asked"))
        .groupBy("cluster", "block").applyInArrow(join, "a long, b long"))
    large = sets.where("blocks > 1").drop("text").join(inside, "node", "left").select(
        "cluster", "node", "blocks", "n_shingles", F.coalesce("component", "node").alias("group"))
    main = (large.groupBy("cluster", "group").count().groupBy("cluster")
            .agg(F.max(F.struct("count", "group"))["group"].alias("main")))
    large = large.join(main, "cluster")
    others = large.where("group <> main").groupBy("cluster").agg(_blocks().alias("rest_blocks"))
    open_sets = stored(large.join(others, "cluster"), "setjoin-open")
    if open_sets.isEmpty():
        return inside
    held = open_sets.join(sets.select("node", "text"), "node")
    keys = ["cluster", "block", "rest_block"]
    columns = [*keys, "node", "text", "group", "asked"]
    left = held.withColumns({"block": mine, "asked": F.lit(False)}).withColumn("rest_block", every("rest_blocks"))
    right = (held.where("group <> main").withColumns({"rest_block": F.pmod(F.xxhash64("node"), F.col("rest_blocks")).cast("int"), "asked": F.lit(True)})
             .withColumn("block", every("blocks")))
    across = left.select(columns).union(right.select(columns)).groupBy(keys).applyInArrow(join, "a long, b long")
    return connected_components(inside.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across))


def similarity_groups(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` / 100
    or more (80 at least), and name each linked group.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns per row
    doc_id, n_shingles and component_id, the smallest doc_id that links reach.
    No similar pair is missed.

    Words are runs without blanks, A-Z lower-cased; fewer than ``width`` of them
    form one shingle.  Texts that are NULL or have no word link with nothing.
    Repeated rows are repeated in the result; a NULL doc_id counts as larger
    than all others.  An empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("sets less than 80 % similar differ in too many parts")
    rows = stored(_keyed(docs).mapInArrow(_described(width), _ROW_SCHEMA), "setjoin-rows")
    classes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        # One document stands for the set where its text is needed again.
        F.min(F.struct("text_key", F.coalesce("doc_id", F.lit(-1)).alias("doc"))).alias("chosen")), "setjoin-classes")
    total = classes.agg(F.sum("n_shingles")).first()[0]
    if not total:
        return rows.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    paired = stored(_with_partners(docs, classes, total, width, percent), "setjoin-paired")
    held = stored(_texts_of(docs, paired).mapInArrow(_once_a_task(width), "node long, n_shingles long, text string"), "setjoin-texts")
    members = stored(_in_blocks(_clusters(held, width, percent), paired), "setjoin-members")
    large = members.where("blocks > 1").select("node")
    if not large.isEmpty():
        members = members.where("blocks = 1").union(_in_blocks(_rare_clusters(held.join(large, "node"), width, percent), paired))
    sets = stored(held.join(members, "node").select("cluster", "node", "blocks", "n_shingles", "text"), "setjoin-sets")
    groups = _linked(sets, width, percent).join(classes.select("node", "doc_id"), "node")
    names = groups.join(groups.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").select("node", "component_id")
    single = classes.join(names, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (rows.where("node is not null").join(single, "node").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .union(rows.where("node is null").select("doc_id", "n_shingles", "doc_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share at least four fifths of their five-word shingles."""
    return similarity_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), 5, 80)
