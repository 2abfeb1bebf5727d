"""Language identification with error-correcting output codes.

Each language has a codeword; one linear classifier over byte trigrams predicts
each bit.  Decoding sums every bit's logistic loss against each codeword,
weighted by how reliable the bit was on the examples, and takes the codeword
with the least loss.  Any two codewords differ in half of their bits, so single
wrong bits are outvoted; a close second codeword marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.ngrams import letter_slices, ngrams, sample_per_class
from uptake.llm.storage import stored

UNDETERMINED = "und"
#: Texts of each language that the classifiers learn from, at most (about).
EXAMPLES_PER_LANGUAGE = 2000
BUCKETS = 1 << 15
#: Below this score, or this lead over the next language, a text is ambiguous.
CLEAR_SCORE = 0.6
#: A text of this many trigrams or more is unfamiliar if they are rarer than in all but one in a thousand
#: examples, and by this many times their distance from the middle.
LEAST_TRIGRAMS = 100
FAR = 2.0


@dataclass
class LanguageModel:
    """languages, their codewords (+1 / -1), and per bit trigram weights, gain and reliability.

    The last column of weights tells how common a trigram is in all languages
    together, and ``rarest`` how rare those of a text may be on average.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    gains: np.ndarray
    reliability: np.ndarray
    rarest: float = -np.inf

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean trigram weights of each text, and its number of trigrams."""
        out, sizes = np.zeros((len(texts), self.weights.shape[1])), np.zeros(len(texts))
        for first, data, offsets in letter_slices(texts):
            sums, counts = out[first:first + len(offsets) - 1], np.zeros(len(offsets) - 1)
            for codes, rows in ngrams(data, offsets, 3):
                if len(rows):
                    starts = np.flatnonzero(np.diff(rows, prepend=-1))
                    sums[rows[starts]] += np.add.reduceat(self.weights[_bucket(codes)], starts, axis=0)
                    counts += np.bincount(rows, minlength=len(counts))
            sums /= np.maximum(counts, 1)[:, None]
            sizes[first:first + len(counts)] = counts
        return out, sizes

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language's index and its share of the evidence, from 0 to 1."""
        signed = (margins[:, :-1] * self.gains)[:, None, :] * self.codes[None, :, :]
        losses = (np.logaddexp(0, -signed) * self.reliability).sum(axis=2)
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        best = losses.argmin(axis=1)
        return best, 1 / likely.sum(axis=1)


def codewords(count: int) -> np.ndarray:
    """``count`` codewords of +1 and -1, any two differing in half of the bits or more."""
    size = 8
    while size < 2 * count:
        size *= 2
    both = np.arange(1, count + 1)[:, None] & np.arange(1, size)[None, :]
    return 1 - 2 * (np.bitwise_count(both) % 2).astype(np.float64)


def _bucket(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B1)) >> np.uint64(9)).astype(np.int64) % BUCKETS


def _trigram_counts(table: pa.Table) -> pa.Table:
    counts = np.zeros(BUCKETS)
    for chunk in table.column("text").chunks:
        for _, data, offsets in letter_slices(chunk):
            for codes, _ in ngrams(data, offsets, 3):
                counts += np.bincount(_bucket(codes), minlength=BUCKETS)
    return pa.table({"lang": table.column("lang").slice(0, 1), "counts": pa.array([counts.tobytes()], pa.binary())})


def learn_languages(examples: DataFrame, per_language: int = EXAMPLES_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on a bounded sample of ``examples`` (doc_id, text, lang).

    Rows without text or lang teach nothing; without any examples there is no
    model.  Languages with more rows are sampled down to ``per_language``.
    """
    examples = examples.select("doc_id", "text", F.col("lang").cast("string")).where("lang is not null and text is not null")
    sample = stored(sample_per_class(examples, F.col("doc_id"), "lang", per_language), "language-examples")
    counted = sorted((r["lang"], np.frombuffer(r["counts"])) for r in
                     sample.groupBy("lang").applyInArrow(_trigram_counts, "lang string, counts binary").collect())
    if not counted:
        return None
    codes = codewords(len(counted))
    shares = np.stack([(c + 0.5) / (c.sum() + 0.5 * BUCKETS) for _, c in counted])
    weights = np.empty((BUCKETS, codes.shape[1] + 1), np.float32)
    weights[:, -1] = np.log(shares.mean(axis=0))
    for bit, column in enumerate(codes.T):
        yes, no = shares[column > 0], shares[column < 0]
        weights[:, bit] = np.log(yes.mean(axis=0) if len(yes) else 1) - np.log(no.mean(axis=0) if len(no) else 1)
    model = LanguageModel([lang for lang, _ in counted], codes, weights, np.ones(codes.shape[1]), np.ones(codes.shape[1]))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(list(model.margins(batch.column("text"))[0]), pa.list_(pa.float64()))], names=["lang", "margins"])

    rows = sample.select("lang", "text").mapInArrow(seen, "lang string, margins array<double>").collect()
    margins = np.array([r["margins"] for r in rows])
    wanted = codes[[model.languages.index(r["lang"]) for r in rows]]
    middle, low = np.quantile(margins[:, -1], [0.5, 0.001])
    model.rarest = float(middle - FAR * (middle - low))
    margins = margins[:, :-1]
    model.gains = 3 / np.maximum(np.abs(margins).mean(axis=0), 1e-9)
    right = np.clip(((margins * wanted) > 0).mean(axis=0), 0.51, 0.999)
    model.reliability = np.log(right / (1 - right))
    model.reliability /= model.reliability.mean()
    return model


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score (0 to 1), ambiguous and unfamiliar to every row of ``docs``.

    Reads only the whole ``text``.  A text that is NULL or has no letter is
    ``und`` with score 0, as is every text if there is no model.  unfamiliar
    marks texts that resemble no learned language, nor a mixture of them;
    very short texts get the benefit of the doubt.  Other columns pass through;
    columns with the names of the four results are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score", "ambiguous", "unfamiliar")
    schema = spark.createDataFrame([], kept.schema).withColumns(
        {"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0), "ambiguous": F.lit(True), "unfamiliar": F.lit(True)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            known = np.array([_has_letter(t.as_py()) for t in texts], bool) if fitted else np.zeros(len(texts), bool)
            names, scores, strange = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), ~known
            if known.any():
                margins, sizes = fitted.margins(texts)
                best, sure = fitted.decode(margins)
                strange |= (sizes >= LEAST_TRIGRAMS) & (margins[:, -1] < fitted.rarest)
                names[known] = np.array(fitted.languages, object)[best[known]]
                scores[known] = sure[known]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(scores < CLEAR_SCORE), pa.array(strange)],
                names=[*batch.schema.names, "lang_pred", "score", "ambiguous", "unfamiliar"])

    return kept.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = learn_languages(docs.where(part != 2))
    return identify_languages(docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "text"), model).drop("text")
