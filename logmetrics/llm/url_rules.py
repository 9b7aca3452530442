"""Allow and block pages by URL rules, for rule lists of any length.

A rule names a host and the start of a path; it fits that host and all its subdomains.
Each URL is expanded into the expressions a rule for it could have: its host and parent
domains, each with the leading folders of its path. Expressions and rules meet in an
equi-join on the first digits of their SHA-256 digests. The few that meet are confirmed
by their full digests and the rule's whole path, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.llm.common import lower_ascii, saved

PREFIX_DIGITS = 8
RULES_DDL = "verdict string, host string, path string"


def url_host(url: str | Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, A-Z lower-cased."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: str | Column) -> Column:
    """What follows the host up to '?', '#' or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _folders(path: str, most: int) -> Column:
    """'' and the starts of a path that end in '/', the shortest ``most`` of them."""
    parts = F.split(path, "/")
    ends = F.slice(F.sequence(F.lit(0), F.size(parts) - 1), 1, most + 1)
    return F.transform(ends, lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), k), "/"), F.lit("/"))))


def _domains(host: str, most: int) -> Column:
    """A host and its parent domains of at most ``most`` labels."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.greatest(F.lit(1), n - most + 1), n), lambda k: F.array_join(F.slice(labels, k, n), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row for each row of ``pages``: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``verdict`` ('allow' or 'block'), ``host`` and ``path``. Of the rules
    that fit, the one with the longest host and path together wins; ties go to the longer
    host, then to 'block'. Where none fits, ``rule`` is null and the verdict is
    ``default``. A null URL or one without '://' has an empty host and path. Repeated
    pages are judged one by one; other columns are ignored."""
    parsed = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    parsed = saved(parsed, "urls")
    stem = F.regexp_extract("path", r"(?s)^(.*/)?", 0)
    known = rules.select(
        "verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
        F.sha2(F.concat("host", stem), 256).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"), F.size(F.split("path", "/")).alias("depth"),
    ).distinct()
    most = known.agg(F.max("labels"), F.max("depth")).collect()[0]
    labels, depth = most[0] or 1, most[1] or 1
    expressions = (
        parsed.select("row", F.col("path").alias("url_path"), "path", F.explode(_domains("host", labels)).alias("domain"))
        .select("row", "url_path", "domain", F.explode(_folders("path", depth)).alias("folder"))
        .withColumn("digest", F.sha2(F.concat("domain", "folder"), 256))
    )
    met = F.substring("digest", 1, PREFIX_DIGITS) == F.substring("rule_digest", 1, PREFIX_DIGITS)
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("url_path").startswith(F.col("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("h"), (F.col("verdict") == "block").alias("b"), rule.alias("rule"), "verdict")
    best = expressions.join(known, met).where(fits).groupBy("row").agg(F.max(rank).alias("best"))
    return parsed.join(best, "row", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
