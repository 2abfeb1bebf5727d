"""How far each source's vocabulary departs from its language's and from other sources'.

Terms are counted in numpy by length: up to eight bytes fit one 64-bit word, up to
sixteen fit two, and such terms are radix-sorted as numbers; longer ones are
sorted as bytes, one bucket for each length.  Equal terms then lie in runs, and
the lengths of the runs are the counts.  Spark adds the counts up and compares
smoothed shares in whole billionths, so results don't depend on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.llm.text import LOWER, text_slices

#: Documents of a language that must have a term before it counts.
LEAST_DOCUMENTS = 30
#: Terms reported for each source.
TOP_TERMS = 50
#: Added to every count, so that no share is zero.
SMOOTHING = 5
SCALE = 1_000_000_000
SLICE_BYTES = 1 << 23
#: Terms and sources that one task compares at a time.
BLOCK_TERMS, BLOCK_SOURCES = 4096, 256

_BYTES = np.arange(256)
#: ASCII letters and all bytes of other scripts.
IN_TERM = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_COUNTS = "lang string, source string, term string, count long, docs long"

#: The same audit as one statement; reads ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
with docs as (
  select doc_id, coalesce(lang, '') lang, coalesce(source, '') source, coalesce(text, '') text from documents),
words as (
  select doc_id, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) term from docs),
kept as (
  select lang, term, count(*)::hugeint total from words group by all having count(distinct doc_id) >= 30),
counted as (
  select lang, source, term, count(*)::hugeint n from words semi join kept using (lang, term) group by all),
langs as (
  select lang, coalesce(v, 0) v, coalesce(n, 0) n from (select distinct lang from docs)
  left join (select lang, count(*)::hugeint v, sum(total)::hugeint n from kept group by lang) using (lang)),
parts as (
  select lang, source, v, coalesce(s.n, 0)::hugeint n from (select distinct lang, source from docs) join langs using (lang)
  left join (select lang, source, sum(n) n from counted group by all) s using (lang, source)),
shares as (
  select lang, source, term, coalesce(c.n, 0) n, 1 + (1000000000 * (coalesce(c.n, 0) + 5)) // (p.n + 5 * v) p,
    1 + (1000000000 * (total + 5)) // (l.n + 5 * v) q
  from parts p join langs l using (lang, v) join kept using (lang) left join counted c using (lang, source, term)),
found as (
  select a.lang, a.source, 'pair' part, b.source item, coalesce(sum(abs(x.p - y.p)), 0) as value
  from parts a join parts b on a.lang = b.lang and a.source <> b.source
  left join shares x on x.lang = a.lang and x.source = a.source
  left join shares y on y.lang = b.lang and y.source = b.source and y.term = x.term
  where x.term is null or y.term is not null group by all
  union all select lang, source, 'term', term, p - q from shares where n > 0 and p > q),
ranked as (
  select *, row_number() over (partition by lang, source, part order by value desc, item) rank from found)
select lang, source, part, item, value::bigint as value, rank::int as rank from ranked where part = 'pair' or rank <= 50
"""


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of 64-bit words, the first word weighing most: sixteen bits at a time."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digits = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digits) and (digits != digits[0]).any():
                # Stable sorts of 16-bit numbers are radix sorts in numpy.
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def _words(data: np.ndarray, first: np.ndarray, sizes: np.ndarray, count: int) -> list[np.ndarray]:
    """Terms as ``count`` big-endian words that end in zeros."""
    out = []
    for start in range(0, 8 * count, 8):
        word = np.zeros(len(first), np.uint64)
        for i in range(start, start + 8):
            letters = np.where(sizes > i, data[np.minimum(first + i, len(data) - 1)], 0)
            word = (word << np.uint64(8)) | letters.astype(np.uint64)
        out.append(word)
    return out


def _texts(words: list[np.ndarray]) -> pa.Array:
    """Packed terms as strings again."""
    letters = np.stack(words, axis=1).astype(">u8").view(np.uint8).reshape(len(words[0]), -1)
    ends = np.concatenate([[0], np.cumsum((letters > 0).sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(letters), [None, pa.py_buffer(ends), pa.py_buffer(letters[letters > 0].tobytes())])


def _runs(starts: np.ndarray, rows: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Counts of sorted terms: where a run starts, and by run and group the count and the number of rows."""
    runs = np.cumsum(starts) - 1
    new_row = starts.copy()
    new_row[1:] |= rows[1:] != rows[:-1]
    span = int(groups.max()) + 1
    keys, at, counts = np.unique(runs * span + groups[rows], return_inverse=True, return_counts=True)
    return keys // span, keys % span, counts, np.bincount(at, new_row, len(keys)).astype(np.int64)


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count the terms of texts by their group: group, term, count and docs (texts with the term)."""
    data = LOWER[data]
    inside = IN_TERM[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    before[cuts], after[cuts - 1] = False, False
    first = np.flatnonzero(inside & ~before)
    sizes = np.flatnonzero(inside & ~after) + 1 - first
    rows = np.searchsorted(offsets, first, "right") - 1

    def table(found: tuple[np.ndarray, ...], terms: pa.Array) -> pa.RecordBatch:
        runs, owners, counts, docs = found
        return pa.RecordBatch.from_arrays([pa.array(owners), terms.take(pa.array(runs)), pa.array(counts), pa.array(docs)],
                                          names=["group", "term", "count", "docs"])

    for count in (1, 2):
        some = np.flatnonzero((sizes > 8 * count - 8) & (sizes <= 8 * count))
        if len(some):
            words = _words(data, first[some], sizes[some], count)
            order = radix_order(words)
            words = [w[order] for w in words]
            starts = np.ones(len(some), bool)
            starts[1:] = np.any([w[1:] != w[:-1] for w in words], axis=0)
            yield table(_runs(starts, rows[some[order]], groups), _texts([w[starts] for w in words]))
    long = np.flatnonzero(sizes > 16)
    long = long[np.argsort(sizes[long], kind="stable")]
    for some in np.split(long, np.flatnonzero(np.diff(sizes[long])) + 1) if len(long) else ():
        size = int(sizes[some[0]])
        terms = np.array([data[i:i + size].tobytes() for i in first[some].tolist()], f"S{size}")
        order = np.argsort(terms, kind="stable")
        terms, starts = terms[order], np.ones(len(some), bool)
        starts[1:] = terms[1:] != terms[:-1]
        yield table(_runs(starts, rows[some[order]], groups), pa.array(terms[starts].tolist(), pa.binary()).cast(pa.string()))


def _summed(parts: list[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(parts).group_by(["group", "term"]).aggregate([("count", "sum"), ("docs", "sum")])


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of texts as they are; one very long text in pieces that end between terms."""
    start = 0
    while len(offsets) == 2 and len(data) - start > 2 * SLICE_BYTES:
        end = start + SLICE_BYTES
        while end < len(data) and len(gaps := np.flatnonzero(~IN_TERM[data[end:end + SLICE_BYTES]])) == 0:
            end += SLICE_BYTES
        end = min(len(data), end + int(gaps[0]) if len(gaps) else len(data))
        yield data[start:end], np.array([0, end - start])
        start = end
    if start < len(data):
        yield data[start:], offsets - start if start == 0 else np.array([0, len(data) - start])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [pc.dictionary_encode(batch.column(c)) for c in ("lang", "source")]
        sources = max(1, len(names[1].dictionary))
        groups = names[0].indices.to_numpy().astype(np.int64) * sources + names[1].indices.to_numpy()
        parts = []
        for row, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            windows = [p for d, o in _windows(data, offsets) for p in count_terms(d, o, groups[row:row + len(offsets) - 1])]
            if len(offsets) == 2 and len(data) > SLICE_BYTES and windows:
                # Pieces of one text: each term is in one document.
                whole = _summed(windows)
                windows = pa.table([whole["group"], whole["term"], whole["count_sum"], pa.array(np.ones(len(whole), np.int64))],
                                   names=["group", "term", "count", "docs"]).to_batches()
            parts += windows
        if parts:
            total = _summed(parts).combine_chunks()
            owners = total["group"].to_numpy()
            for out in pa.table([names[0].dictionary.take(pa.array(owners // sources)), names[1].dictionary.take(pa.array(owners % sources)),
                                 total["term"], total["count_sum"], total["docs_sum"]],
                                names=["lang", "source", "term", "count", "docs"]).to_batches(1 << 18):
                yield out


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths, plus one; exact whatever the counts."""
    exact = lambda c: c.cast("decimal(28,0)")
    share = F.call_function("div", exact(count + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), exact(total + SMOOTHING * terms))
    return F.when(terms > 0, share + 1).otherwise(F.lit(0)).cast("long")


def _distances(key: tuple, table: pa.Table) -> pa.Table:
    """Summed differences between sources of two blocks over the terms of one bucket.

    Rows without a term name the sources and their share of a missing term.
    """
    lang, p, q = (k.as_py() for k in key[:3])
    headers = table.filter(pc.is_null(table["term"])).sort_by("source")
    cells = table.filter(pc.is_valid(table["term"]))
    sources, blocks = headers["source"], headers["source_block"].to_numpy()
    terms = pc.dictionary_encode(cells["term"]).combine_chunks()
    terms = terms if isinstance(terms, pa.DictionaryArray) else terms.chunk(0) if terms.num_chunks else pa.array([], pa.string()).dictionary_encode()
    missing = headers["share"].to_numpy()
    shares = np.repeat(missing[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(cells["source"], sources).to_numpy(), terms.indices.to_numpy()] = cells["share"].to_numpy()
    left, right = np.flatnonzero(blocks == p), np.flatnonzero(blocks == q)
    sums = np.array([np.abs(shares[right] - shares[i]).sum(axis=1) for i in left.tolist()], np.int64).reshape(len(left), len(right))
    a, b = np.repeat(left, len(right)), np.tile(right, len(left))
    return pa.table([pa.array([lang] * len(a), pa.string()), sources.take(pa.array(a)), sources.take(pa.array(b)), pa.array(sums.ravel()),
                     pa.array(np.full(len(a), shares.shape[1]))], names=["lang", "source", "item", "value", "terms"])


def _pairs(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """Sums of the differences of all kept terms for every two sources of a language."""
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("source_blocks"),
                                       F.ceil(F.greatest(F.max("terms"), F.lit(1)) / BLOCK_TERMS).cast("int").alias("buckets"))
    block = F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int").alias("source_block")
    headers = groups.join(sizes, "lang").select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("missing").alias("share"), block,
                                                "source_blocks", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))
    rows = cells.join(sizes, "lang").select("lang", "source", "term", "share", block, "source_blocks",
                                                         F.pmod(F.xxhash64("term"), F.col("buckets")).cast("int").alias("bucket"))
    other = F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1))
    both = headers.union(rows).withColumn("other", other)
    # A source meets each block once as the first and once as the second of a pair of blocks.
    sides = both.select("*", F.col("source_block").alias("p"), F.col("other").alias("q")).union(
        both.where("source_block <> other").select("*", F.col("other").alias("p"), F.col("source_block").alias("q")))
    sums = (sides.select("lang", "p", "q", "bucket", "source", "source_block", "term", "share").groupBy("lang", "p", "q", "bucket")
            .applyInArrow(_distances, "lang string, source string, item string, value long, terms long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("terms").alias("met")))
    own = groups.select("lang", "source", "terms", "missing")
    theirs = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("their_missing"))
    # Terms that no source of the two blocks has differ by the shares of a missing term.
    rest = (F.col("terms") - F.col("met")) * F.abs(F.col("missing") - F.col("their_missing"))
    return (sums.where("source <> item").join(own, ["lang", "source"]).join(theirs, ["lang", "item"])
            .select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("value") + rest).alias("value")))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the term shares of every source of a language with the language and with its other sources.

    ``docs`` needs text, lang and source; NULL counts as an empty string, other
    columns are ignored, and repeated rows count as documents of their own.
    Terms are runs of ASCII letters (A-Z lower-cased) and other scripts' characters; a
    language keeps those in ``least_documents`` of its documents.  A term's share is
    1 + floor(10**9 * (count + 5) / (all counts + 5 * kept terms)).

    Returns lang, source, part, item, value and rank (by value, then item).
    Part ``pair`` has each other source with the summed difference of all
    shares, 0 if no term is kept.  Part ``term`` has the ``top`` terms whose share
    exceeds the language's most.  An empty table gives an empty result.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(named.mapInArrow(_counted, _COUNTS).groupBy("lang", "source", "term")
                    .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "divergence-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"))
            .where(F.col("docs") >= least_documents).drop("docs"))
    cells = stored(counts.drop("docs").join(kept, ["lang", "term"]), "divergence-terms")
    langs = cells.groupBy("lang", "term").agg(F.first("total").alias("total")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    sums = cells.groupBy("lang", "source").agg(F.sum("count").alias("source_total"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = (named.select("lang", "source").distinct().join(langs, "lang", "left").join(sums, ["lang", "source"], "left")
              .select("lang", "source", zero("terms"), zero("lang_total"), zero("source_total")))
    groups = stored(groups.withColumn("missing", _share(F.lit(0), F.col("source_total"), F.col("terms"))), "divergence-sources")
    shares = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("source_total"), F.col("terms")).alias("share"),
        _share(F.col("total"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.where("share > lang_share")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return _pairs(groups, shares).withColumn("rank", F.row_number().over(order)).union(terms)


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary audit of all sources of ``documents``."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
