"""Approximate answers with fixed-size state: distinct counts from HyperLogLog
sketches, size percentiles from a quantile summary, and uniform samples.

Daily HLL sketches are mergeable, so a trailing window is the union of at most
``days`` small daily sketches instead of a pass over its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.operators import metrics

# log2 of the HLL register count: 2^14 registers, about 0.8 % relative standard error.
HLL_LG_K = 14


def approx_distinct_daily(logs: DataFrame, key: str, out: str) -> DataFrame:
    """Estimated distinct ``key`` values per date, as DOUBLE."""
    sketch = logs.groupBy("date").agg(F.hll_sketch_agg(key, HLL_LG_K).alias("sketch"))
    return sketch.select("date", F.hll_sketch_estimate("sketch").cast("double").alias(out))


def approx_distinct_rolling(logs: DataFrame, key: str, out: str, days: int = 7) -> DataFrame:
    """Estimated distinct ``key`` values over the ``days`` days ending at every date:
    one sketch per day, spread over its windows and merged per window."""
    daily = logs.groupBy("date").agg(F.hll_sketch_agg(key, HLL_LG_K).alias("sketch"))
    spread = metrics.date_spine(daily, days)
    merged = spread.groupBy("timestamp").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select("timestamp", F.hll_sketch_estimate("sketch").cast("double").alias(out))


# Rank accuracy of the percentile summary: relative rank error about 1 / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_quantiles_daily(
    df: DataFrame, value: str, quantiles: dict[str, float], accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate percentiles of ``value`` per date; NULL values are ignored and
    dates without any value have no row."""
    probs = list(quantiles.values())
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy("date")
        .agg(F.percentile_approx(value, probs, accuracy).alias("q"))
    )
    return agg.select("date", *[F.col("q")[i].alias(name) for i, name in enumerate(quantiles)])


#: Values that a day's summary follows. Counts are off by at most 3.5 / 2048 of the day's rows.
TRACKED = 1000
#: Draws of a value from a day without heavy ones.
DRAWS = 16


def approx_top_daily(logs: DataFrame, key: str, n: int = 5, tracked: int = TRACKED) -> DataFrame:
    """Each day's ``n`` heaviest values of ``key`` with their estimated counts: ``date, key,
    estimate, rank``.

    A day is summed up by a mergeable summary of fixed size (frequent items), whatever number
    of values it has, so one row for each task and day is shuffled. It lists only values that
    are surely heavy. On flat days these may be fewer than ``n``; then any others are as good,
    and some are drawn by hash."""
    tops = logs.groupBy("date").agg(F.call_function("approx_top_k", F.col(key), F.lit(n), F.lit(tracked)).alias("top"))
    tops = tops.persist()
    heavy = tops.select("date", F.explode("top").alias("t")).select("date", F.col("t.item").alias(key), F.col("t.count").alias("estimate"))
    flat = tops.where(F.size("top") < n).select("date")
    drawn = [F.max(F.struct(F.xxhash64(F.lit(i), key), key))[key] for i in range(DRAWS)]
    others = logs.join(flat, "date").groupBy("date").agg(F.array(*drawn).alias("drawn")).select("date", F.explode("drawn").alias(key))
    listed = heavy.union(others.select("date", key, F.lit(1).cast("long"))).groupBy("date", key).agg(F.max("estimate").alias("estimate"))
    return metrics.top_n(listed, "date", key, n, "estimate").select("date", key, "estimate", "rank")


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sampling,
    done inside each task without a shuffle)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
