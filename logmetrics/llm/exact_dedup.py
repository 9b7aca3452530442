"""Exact duplicates among long documents, found by comparing short recipes.

Each text is cut into chunks at places that its own content defines (the first sentence
or line end after ``CHUNK_CHARS`` characters), so equal texts get equal chunks. Chunks are
deduplicated to identifiers: a 64-bit hash, verified by SHA-256. Where one hash stands for
several chunks, a number tells them apart. The ordered identifier list of a document is
its recipe, and documents are duplicates when their recipes are equal. Texts never move
between tasks; about 50 bytes per chunk do.

Texts are equal when identical after lower-casing A-Z only. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.llm.common import keep_decided, lower_ascii, saved

CHUNK_CHARS, MOST_CHARS = 1024, 16384
CHUNK = rf"(?s).{{{CHUNK_CHARS},{MOST_CHARS}}}?[.\n]|.{{1,{MOST_CHARS}}}"


def chunk_digests(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text_sha256, chunks`` per document; each chunk is ``short`` (64-bit
    hash) and ``sha`` (SHA-256), in text order. ``row`` tells repeated rows apart."""
    text = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    pieces = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    digest = lambda c: F.struct(F.xxhash64(c).alias("short"), F.unhex(F.sha2(c, 256)).alias("sha"))
    return text.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(pieces, digest).alias("chunks"),
    )


def recipes(digests: DataFrame) -> DataFrame:
    """``row, doc_id, text_sha256, recipe``: the chunks' verified identifiers in order."""
    chunks = digests.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    distinct = chunks.select("short", "sha").distinct()
    clashing = distinct.groupBy("short").count().where("count > 1").select("short")
    number = F.row_number().over(Window.partitionBy("short").orderBy("sha"))
    numbered = saved(distinct.join(clashing, "short", "left_semi").select("short", "sha", number.alias("number")), "chunk-clashes")
    plain = F.transform("chunks", lambda c: F.struct(c["short"].alias("short"), F.lit(0).alias("number")))
    renumbered = (
        chunks.join(numbered.select("short").distinct(), "short", "left_semi").select("row").distinct()
        .join(chunks, "row")
        .join(numbered, ["short", "sha"], "left")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("at", "short", F.coalesce("number", F.lit(0)).alias("number")))).alias("list"))
        .select("row", F.transform("list", lambda c: F.struct(c["short"].alias("short"), c["number"].alias("number"))).alias("exact"))
    )
    return digests.join(saved(renumbered, "chunk-renumbered"), "row", "left").select(
        "row", "doc_id", "text_sha256", F.coalesce("exact", plain).alias("recipe")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id`` (largest doc_id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Of repeated rows with the same doc_id and text exactly one is kept. Null ids rank
    below all others. Other columns are ignored; an empty table gives an empty result."""
    rows = saved(recipes(saved(chunk_digests(docs), "chunk-digests")), "recipes")
    last = F.max(F.struct("doc_id", "row")).alias("last")
    groups = saved(rows.groupBy("recipe").agg(last, F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "recipe-groups")
    return rows.join(groups, "recipe", "left").select(
        "doc_id",
        F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("last").isNull() | (F.col("last.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact duplicates, all columns unchanged; of equal
    texts the row with the largest doc_id stays, and one of rows that repeat it."""
    copies = exact_duplicates(docs).where("group_size > 1").groupBy("doc_id", F.col("text_sha256").alias("sha"))
    copies = copies.agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows")).where("not stays or rows > 1")
    sha = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    return keep_decided(docs, sha, saved(copies.select("doc_id", "sha", "stays"), "copies"))
