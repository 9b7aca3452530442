"""Per-client views of the cleaned table: distinct clients, first and last sight, new
and returning clients, and traffic spikes.

Each starts from distinct (client, day) pairs or daily counts, so a hot client
contributes one row per day to every later shuffle, whatever its request volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.operators import metrics


def distinct_clients_daily(logs: DataFrame, key: str = "ip_address") -> DataFrame:
    """Distinct clients per date: ``date, clients``."""
    return logs.groupBy("date").agg(F.count_distinct(key).alias("clients"))


def rolling_distinct(logs: DataFrame, key: str, days: int = 7, out: str = "clients") -> DataFrame:
    """Distinct ``key`` values over the ``days`` days ending at each ``timestamp``.

    Distinct (key, day) pairs are hash-partitioned by key, spread over the windows
    holding them and de-duplicated in place (the key partitioning already groups
    (key, window)); only the final per-window counts cross the network.
    """
    pairs = logs.select(key, "date").distinct().repartition(key)
    spread = metrics.date_spine(pairs, days).select(key, "timestamp").distinct()
    return spread.groupBy("timestamp").agg(F.count(F.lit(1)).alias(out))


def client_first_last_seen(logs: DataFrame, key: str = "ip_address") -> DataFrame:
    """Per client: first and last day (DATE), active days and requests. Counted per
    (client, day) first, so the per-client step sees one row per active day."""
    per_day = logs.groupBy(key, metrics.as_date("date").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy(key).agg(
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count("d").alias("active_days"),
        F.sum("n").cast("long").alias("requests"),
    )


def new_clients_daily(logs: DataFrame, key: str = "ip_address") -> DataFrame:
    """Per day (DATE): distinct clients, those seen for the first time, and the rest."""
    pairs = logs.select(key, metrics.as_date("date").alias("date")).distinct()
    first = F.min("date").over(Window.partitionBy(key))
    flagged = pairs.select("date", (F.col("date") == first).alias("is_new"))
    return (
        flagged.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.count_if(F.col("is_new")).alias("new_clients"),
        )
        .withColumn("returning_clients", F.col("clients") - F.col("new_clients"))
    )


def traffic_spikes(
    logs: DataFrame,
    ratio: float = 10.0,
    floor: int = 100,
    history: int = 28,
    key: str = "ip_address",
) -> DataFrame:
    """Days on which a client's requests reach ``floor`` and ``ratio`` times its mean
    daily count over the previous ``history`` days (silent days count as 0)."""
    daily = metrics.daily_counts(logs, key).select(
        metrics.as_date("date").alias("date"), key, "value"
    )
    w = Window.partitionBy(key).orderBy(F.unix_date("date")).rangeBetween(-history, -1)
    baseline = F.coalesce(F.sum("value").over(w), F.lit(0)).cast("double") / F.lit(float(history))
    return (
        daily.select("date", key, "value", baseline.alias("baseline"))
        .where((F.col("value") >= F.lit(floor)) & (F.col("value") >= F.lit(float(ratio)) * F.col("baseline")))
    )


def retention_weekly(logs: DataFrame, key: str = "ip_address") -> DataFrame:
    """Per cohort, the clients first seen in one week (from Monday), and each week with
    requests of theirs: ``cohort_week, weeks_later, cohort_clients, active_clients,
    retention``. The week 0 of a cohort has all its clients."""
    weeks = logs.select(key, F.trunc(metrics.as_date("date"), "week").alias("week")).distinct()
    seen = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy(key)))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = seen.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_clients"))
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("active_clients"))).over(Window.partitionBy("cohort_week"))
    shares = active.withColumn("cohort_clients", first)
    return shares.select(
        "cohort_week", "weeks_later", "cohort_clients", "active_clients",
        (F.col("active_clients") / F.col("cohort_clients")).alias("retention"),
    )
