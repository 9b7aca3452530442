"""From raw documents to training tokens, in five stages.

Toxic documents go first, then exact copies and near copies of what is left, so that the
mix weighs sources by their own clean text. The last stage turns the mix into token ids.
Each stage is written as Parquet to the shared checkpoint folder and read again by the
next, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmetrics.llm import exact_dedup, mixing, queries, sentencepiece, simhash, toxicity
from logmetrics.llm.common import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, does not reject."""
    return toxicity.keep_clean(docs, queries.table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.keep_one(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix takes them."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts, beside the documents' other columns."""
    return sentencepiece.encode_documents(docs, queries.tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the last one's result."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
