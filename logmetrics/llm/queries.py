"""The corpus operators over a folder of tables, with production settings.

Each function takes the session and the folder that holds ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm import exact_dedup, license_notices, mixing, personal_data, phrases, sentencepiece, simhash, token_files, toxicity, url_rules, vector_search
from logmetrics.plans.workspace import fresh_dir

#: Verdict, host and path of the site rules.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2, 1 takes from each document."""
    mix = mixing.mix(table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


def token_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and report where each one's ids stand in them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(table(spark, sf_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return token_files.token_positions(spark, path)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches,
    and all spans with the terms that reveal them."""
    found = personal_data.personal_data(table(spark, sf_dir, "documents"))
    kinds = list(personal_data.PATTERNS)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *[count(k) for k in kinds], F.sha2(personal_data.spans_text(base), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a third of them,
    so its quality can be measured on those."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train(*toxicity.labelled_sample(docs, labels.where(~held_out)))
    scored = toxicity.toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the site rules allow or block each page."""
    rules = spark.createDataFrame(SITE_RULES, url_rules.RULES_DDL)
    return url_rules.judge_urls(table(spark, sf_dir, "pages"), rules)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for every document, of those with equal text."""
    return exact_dedup.exact_duplicates(table(spark, sf_dir, "documents"))


def sentencepiece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    tokens = sentencepiece.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"), verified="same_text")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "same_text")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names."""
    return license_notices.license_summary(table(spark, sf_dir, "documents"))


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words meet most often beyond chance."""
    return phrases.collocations(table(spark, sf_dir, "documents"))
