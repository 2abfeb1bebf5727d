"""Cleans a text corpus and packs it for training, stage by stage.

Each stage reads all that the one before kept.  The tables written between
stages cut the lineage, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.languages import identify_languages, learn_languages
from uptake.llm.neardup import keep_first_of_each_group
from uptake.llm.packing import pack_documents
from uptake.llm.storage import stored
from uptake.llm.tokens import RANKS_FILE
from uptake.llm.toxicity import learn_toxicity, score_toxicity


def _text_and_rest(docs: DataFrame) -> DataFrame:
    """Set columns other than the text aside, so that no result clashes with them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def _as_before(judged: DataFrame, docs: DataFrame) -> DataFrame:
    return judged.select(*[F.col("text" if c == "text" else f"rest.`{c}`") for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: NULL and letterless texts, and those unlike all examples."""
    model = learn_languages(docs)
    if model is None:
        # Without any known language there is nothing to tell apart, but letters still show a text.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(_text_and_rest(docs), model)
    return _as_before(judged.where("not unfamiliar"), docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read more like the toxic examples than like the clean ones."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _as_before(score_toxicity(_text_and_rest(docs), model).where("predicted = 0"), docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("language identification", known_language),
    ("toxicity", not_toxic),
    ("near-duplicate removal", no_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
