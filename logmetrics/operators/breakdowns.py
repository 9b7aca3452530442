"""Daily breakdowns of the cleaned table by status, verb, path and device, and the
bot-label views that join it to reviewed client labels.

Joins to the labels come after the daily aggregation, so they see one row per
(day, client) rather than one per request. Spark picks a broadcast join only when the
labels' measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
execution re-checks it at run time) and a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.operators import metrics


def counts_by(logs: DataFrame, key: str) -> DataFrame:
    """Requests per date and ``key``: ``date, key, value``."""
    return metrics.daily_counts(logs, key)


def error_share_daily(logs: DataFrame) -> DataFrame:
    """Requests per day with the counts and shares of 4xx and 5xx statuses."""
    agg = logs.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").startswith("4")).alias("client_errors"),
        F.count_if(F.col("status").startswith("5")).alias("server_errors"),
    )
    return agg.select(
        "date",
        "requests",
        "client_errors",
        "server_errors",
        (F.col("client_errors") / F.col("requests")).cast("double").alias("client_error_share"),
        (F.col("server_errors") / F.col("requests")).cast("double").alias("server_error_share"),
    )


def top_not_found_paths(logs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` paths answered most often with status 404, per day."""
    missing = logs.where(F.col("status") == F.lit("404"))
    return metrics.top_daily(missing, "path", n)


def status_class(status):
    """'2xx', '3xx', '4xx' or '5xx' by the first digit of a status, else 'other'."""
    first = F.substring(status, 1, 1)
    return F.when(first.isin("2", "3", "4", "5"), F.concat(first, F.lit("xx"))).otherwise(F.lit("other"))


def top_paths_by_status_class(logs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most requested paths per day within each status class, to tell
    popular pages (2xx) from redirects, broken links and failing endpoints."""
    classed = logs.withColumn("status_class", status_class(F.col("status")))
    daily = metrics.daily_counts(classed, ["status_class", "path"])
    return metrics.top_n(daily, ["date", "status_class"], "path", n).select(
        "date", "status_class", "path", "value", "rank"
    )


def top_ips_by_device(logs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest clients per day within each device class."""
    daily = metrics.daily_counts(logs, ["device", "ip_address"])
    return metrics.top_n(daily, ["date", "device"], "ip_address", n).select(
        "date", "device", "ip_address", "value", "rank"
    )


def bot_clients(labels: DataFrame) -> DataFrame:
    """Addresses labelled as bots."""
    return labels.where(F.col("is_bot")).select("ip_address").distinct()


def human_top_ips(logs: DataFrame, labels: DataFrame, n: int = 5) -> DataFrame:
    """Daily top clients after removing those labelled as bots; unlabelled clients
    and inconclusive labels stay."""
    daily = metrics.daily_counts(logs, "ip_address")
    kept = daily.join(bot_clients(labels), "ip_address", "left_anti")
    return metrics.top_daily(logs, "ip_address", n, kept)


def bot_traffic_share(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per day: requests from bot-labelled, human-labelled and unlabelled clients."""
    daily = metrics.daily_counts(logs, "ip_address")
    label = labels.select("ip_address", "is_bot")
    joined = daily.join(label, "ip_address", "left")
    agg = joined.groupBy("date").agg(
        F.sum("value").alias("requests"),
        F.sum(F.when(F.col("is_bot") == F.lit(True), F.col("value")).otherwise(0)).alias("bot_requests"),
        F.sum(F.when(F.col("is_bot") == F.lit(False), F.col("value")).otherwise(0)).alias("human_requests"),
        F.sum(F.when(F.col("is_bot").isNull(), F.col("value")).otherwise(0)).alias("unlabelled_requests"),
    )
    return agg.select(
        "date",
        F.col("requests").cast("long").alias("requests"),
        F.col("bot_requests").cast("long").alias("bot_requests"),
        F.col("human_requests").cast("long").alias("human_requests"),
        F.col("unlabelled_requests").cast("long").alias("unlabelled_requests"),
        (F.col("bot_requests") / F.col("requests")).cast("double").alias("bot_share"),
    )
