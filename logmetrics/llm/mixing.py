"""Mix document sources to target shares of all words.

Every source gets a word budget by its weight. Within a source, documents stand in the
order of a hash of their id, a random but repeatable order. The order is cut into equal
ranges of hash values, each sorted in one task, and the ranges' word counts add up to
distributed prefix sums: the words that stand before each document. The mix takes a
source whole as often as its budget allows, then documents from the front until the rest
is used up, which meets the budget to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.llm.common import WORD, free_name, saved

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Each source is sorted in 2 ** RANGE_BITS ranges of hash values.
RANGE_BITS = 10


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``sizes`` (``source, size``).

    Sources in code-point order, null last, take the weights in turn. Together they share
    the sum of all sizes, but no target exceeds ``most_repeats`` times its source's size;
    what that leaves over goes to the others by weight. With sources in the order of
    (limit / weight), those at their limit come first, and the level that the others
    share is the highest of the levels computed with all earlier ones at their limit.
    The windows here run over one row for each source."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    everyone = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(everyone))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _key(seed: int, size: str) -> Column:
    """A document's place in the order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", size)


def _taken(docs: DataFrame, weights: Sequence[float], most_repeats: float, seed: int) -> DataFrame:
    """The result of ``mix`` with each document's ``key`` and how often its source is taken
    whole (``rounds``)."""
    sized = docs.select("doc_id", "source", _size().alias("size")).withColumn("key", _key(seed, "size"))
    sized = saved(sized.withColumn("range", F.shiftright("key", 64 - RANGE_BITS)), "mix-sizes")
    targets = saved(source_targets(sized, weights, most_repeats), "mix-targets")

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("range").alias("part"), "start", "source_size", "target")
    )
    ranges = saved(ranges, "mix-ranges")

    above = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("above", F.coalesce(F.sum("size").over(above), F.lit(0)))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("start") - F.col("above")))
    return (
        placed.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
        .withColumn("rounds", rounds)
        .withColumn("taken", (F.col("rounds") * F.col("size") + part).cast("long"))
    )


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, source, size`` (words), ``source_size``,
    ``target`` (its source's budget) and ``taken`` (words the mix takes of it, repeats
    counted). A document at the cut is taken in part.

    Null and empty texts have size 0 and nothing to take; a null source is a source of
    its own. The same rows and seed always give the same mix."""
    return _taken(docs, weights, most_repeats, seed).select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as the mix takes it, all
    columns unchanged. The document at the cut counts as a whole one if at least half of it
    is taken, and so do rows that repeat it. Documents without words have no share and drop
    out.

    In each source, those before the cut are taken once more than the others. So one row for
    each source, with the place of its cut, tells every document's share, and no text moves."""
    words, copy, of, rounds, cut = (free_name(docs, n) for n in ("_words", "_copy", "_of", "_rounds", "_cut"))
    once_more = F.round(F.col("taken") / F.col("size")) > F.col("rounds")
    cuts = _taken(docs, weights, most_repeats, seed).where("size > 0").groupBy(F.col("source").alias(of))
    cuts = saved(cuts.agg(F.max("rounds").cast("int").alias(rounds), F.max(F.when(once_more, F.col("key"))).alias(cut)), "mix-cuts")
    sized = docs.withColumn(words, _size()).where(F.col(words) > 0)
    copies = F.col(rounds) + F.coalesce((_key(seed, words) <= F.col(cut)).cast("int"), F.lit(0))
    shared = sized.join(cuts, F.col("source").eqNullSafe(F.col(of))).withColumn(copy, copies).where(F.col(copy) > 0)
    return shared.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy)))).select(*docs.columns)
