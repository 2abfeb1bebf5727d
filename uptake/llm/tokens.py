"""Byte-level BPE encoding and decoding of whole texts.

A piece of text (a match of the split pattern) is read as Latin-1, so that the
string automaton works on bytes.  The encoder takes the longest token at each
position and backs up wherever two neighbours would not stand next to each
other after merging; a run of tokens whose neighbours all fit is the one that
merging by rank gives.  Which pairs fit is worked out once per pair, so the
time grows with the length of the text and not with its square.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers and signs, each with a space before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of nothing but ASCII and these Latin letters, where Python's
#: own expressions, which know no Unicode classes, are twice as fast.
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
LATIN_PATTERN = SPLIT_PATTERN.replace(r"\s\p{L}\p{N}", rf"\s0-9{LATIN_LETTERS}").replace(r"\p{L}", f"[{LATIN_LETTERS}]").replace(r"\p{N}", "[0-9]")
#: Entries that a task remembers; a full memory is emptied, which changes no result.
REMEMBERED_PIECES = 500_000
REMEMBERED_PAIRS = 1_000_000
#: Longer pieces are rare and not worth remembering.
LONGEST_REMEMBERED = 64


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank, one base64 token and its rank a line."""
    lines = spark.read.text(path).where("value <> ''").collect()
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (r["value"].split() for r in lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} must run from 0 without gaps")
    return [token for _, token in ranked]


class BytePairEncoder(dict):
    """Encodes pieces; as a dict, it maps each remembered piece to its ids."""

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.tokens = tokens
        self.texts = [t.decode("latin-1") for t in tokens]
        self.ranks = {t: i for i, t in enumerate(self.texts)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall
        self.beyond_latin = re.compile(rf"[^\t\n\r -~{LATIN_LETTERS}]").search
        self.sizes = list(map(len, tokens))
        #: The longest other token that a token begins with, or -1.
        self.shorter = [next((self.ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ranks), -1) for t in self.texts]
        self.fits: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[str, int]]] = {}
        self.automaton = ahocorasick.Automaton()
        for text, rank in self.ranks.items():
            self.automaton.add_word(text, rank)
        self.automaton.make_automaton()

    def encode(self, text: str) -> np.ndarray:
        split = self.split if self.beyond_latin(text) else self.split_latin
        return np.fromiter(chain.from_iterable(map(self.__getitem__, split(text))), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def __missing__(self, piece: str) -> tuple[int, ...]:
        text = piece.encode("utf-8", "replace").decode("latin-1")
        whole = self.ranks.get(text)
        ids = (whole,) if whole is not None else self._longest_first(text)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def _longest_first(self, text: str) -> tuple[int, ...]:
        ids = tuple([rank for _, rank in self.automaton.iter_long(text)])
        fits = self.fits
        for pair in zip(ids, ids[1:]):
            if not (fits[pair] if pair in fits else self._fit(*pair)):
                return self._backing_up(text)
        return ids

    def _backing_up(self, text: str) -> tuple[int, ...]:
        fits, sizes, shorter, longest = self.fits, self.sizes, self.shorter, self.automaton.iter_long
        ids: list[int] = []
        at, dead = 0, set()
        rank = next(longest(text))[1]
        while True:
            # The longest token from here that fits its neighbour and leads on.
            while rank >= 0:
                if at + sizes[rank] not in dead:
                    pair = (ids[-1], rank) if ids else None
                    if pair is None or (fits[pair] if pair in fits else self._fit(*pair)):
                        break
                rank = shorter[rank]
            if rank >= 0:
                ids.append(rank)
                at += sizes[rank]
                if at == len(text):
                    return tuple(ids)
                rank = next(longest(text, at))[1]
            else:
                # No way on from here, whatever stands before: the text up to
                # here has one encoding, and that has just been tried.
                dead.add(at)
                rank = ids.pop()
                at -= sizes[rank]

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again.

        It does unless some pair across their border merges before both of its
        parts have become something longer.
        """
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        self.fits[left, right] = known = not any(
            rank < a_until and rank <= b_until
            for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0)
            if (rank := self.ranks.get(a + b)) is not None)
        return known

    def _edge(self, token: int, side: int) -> list[tuple[str, int]]:
        """The parts at a token's left (0) or right (1) edge while it is merged,
        each with the rank of the merge that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            found, text, until = [], self.texts[token], len(self.ranks)
            while True:
                found.append((text, until))
                if len(text) == 1:
                    break
                until = self.ranks[text]
                text = self._last_merge(text)[side]
            self.edges[token, side] = found
        return found

    def _last_merge(self, text: str) -> list[str]:
        """The two parts that merging by rank joins last to give a token."""
        parts, ranks = list(text), self.ranks
        while len(parts) > 2:
            _, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> BytePairEncoder:
    return BytePairEncoder(list(tokens))


def encode_texts(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids of the whole text.

    NULL and empty texts have no ids.  No string stands for a special token.
    Other columns pass through; one named ids is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokens))
    kept = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(t.as_py() or "") for t in part.column(part.schema.get_field_index("text"))]
                offsets = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
                yield part.drop_columns(["text"]).append_column("ids", pa.ListArray.from_arrays(offsets, np.concatenate(ids)))

    return kept.mapInArrow(run, kept.drop("text").withColumn("ids", F.array().cast("array<int>")).schema)


def decode_ids(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for (NULL: none), to every row."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(tokens))
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = part.column(part.schema.get_field_index("ids")).fill_null([])
                values, ends = ids.values.to_numpy(), ids.offsets.to_pylist()
                texts = [encoder.decode(values[start:end].tolist()) for start, end in zip(ends, ends[1:])]
                yield part.append_column("decoded", pa.array(texts, pa.binary()))

    return kept.mapInArrow(run, kept.withColumn("decoded", F.lit(b"")).schema)


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of ``documents`` with digests of the ids and of the text they decode to."""
    tokens = read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), tokens)
    return decode_ids(encoded, tokens).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"))
