"""Counting, rolling windows and top-N ranking over the cleaned request table.

Plan shape, per report:

* daily count: ``groupBy(date, key)`` -- a partial aggregate on the map side, so a hot
  client (a crawler with a third of all rows) is folded to one row per task before the
  shuffle;
* rolling count: the daily counts (not the requests) are spread over the days whose
  window holds them and summed. They are first hash-partitioned by key alone, which
  already satisfies the grouping by (key, day) after the spread, so the seven-fold
  exploded rows never cross the network;
* top N: ``row_number`` over the period filtered to ``rank <= n``, which Catalyst turns
  into a ``WindowGroupLimit`` on both sides of the shuffle, so each task sends at most n
  rows per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_date(col: str | Column) -> Column:
    """A 'yyyy-MM-dd' text column read as DATE (NULL when it is not a date)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c)


def daily_counts(
    logs: DataFrame, key: str | Sequence[str], date_col: str = "date", min_count: int = 1
) -> DataFrame:
    """Requests per (date, key): columns ``date, *key, value``. Every row counts,
    repeated rows included; groups below ``min_count`` are dropped."""
    keys = [key] if isinstance(key, str) else list(key)
    out = logs.groupBy(date_col, *keys).agg(F.count(F.lit(1)).alias("value"))
    if min_count > 1:
        out = out.where(F.col("value") >= F.lit(min_count))
    return out


def date_spine(
    df: DataFrame, days: int = 7, date_col: str = "date", out_col: str = "timestamp"
) -> DataFrame:
    """Repeat each row once for its own day and each of the following ``days - 1`` days,
    as DATE column ``out_col``: the trailing windows that contain the row."""
    d = as_date(date_col)
    others = [c for c in df.columns if c != date_col]
    return df.select(
        *others, F.explode(F.sequence(d, F.date_add(d, days - 1))).alias(out_col)
    )


def rolling_counts(
    daily: DataFrame, key: str | Sequence[str], days: int = 7, date_col: str = "date"
) -> DataFrame:
    """Requests per key over the ``days`` days ending at each ``timestamp`` (DATE), from
    daily counts. A key has a row for every day whose window holds any of its traffic,
    including days it was silent and the ``days - 1`` days after its last request."""
    keys = [key] if isinstance(key, str) else list(key)
    by_key = daily.repartition(*keys)
    spread = date_spine(by_key.select(*keys, date_col, "value"), days, date_col)
    return spread.groupBy(*keys, "timestamp").agg(F.sum("value").alias("value"))


def top_n(
    df: DataFrame,
    period: str | Sequence[str],
    key: str,
    n: int = 5,
    value: str = "value",
) -> DataFrame:
    """Number each period's rows by ``value`` descending and keep ranks 1 to ``n``.

    Ties are broken by ``key`` ascending, so the result is deterministic; ``rank`` is
    a gapless INT sequence per period.
    """
    periods = [period] if isinstance(period, str) else list(period)
    w = Window.partitionBy(*periods).orderBy(F.col(value).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))


def order_report(df: DataFrame, period: str, key: str, value: str = "value") -> DataFrame:
    """Sort a report for display: period ascending, count descending, key ascending."""
    return df.orderBy(F.col(period).asc(), F.col(value).desc(), F.col(key).asc())


def top_daily(logs: DataFrame, key: str, n: int = 5, daily: DataFrame | None = None) -> DataFrame:
    """The ``n`` busiest values of ``key`` per date: ``date, key, value, rank``."""
    daily = daily if daily is not None else daily_counts(logs, key)
    return top_n(daily, "date", key, n).select("date", key, "value", "rank")


def top_rolling(
    logs: DataFrame, key: str, n: int = 5, days: int = 7, daily: DataFrame | None = None
) -> DataFrame:
    """The ``n`` busiest values of ``key`` per trailing window of ``days`` days, one
    window ending on every day: ``key, timestamp, value, rank``."""
    daily = daily if daily is not None else daily_counts(logs, key)
    rolling = rolling_counts(daily, key, days)
    return top_n(rolling, "timestamp", key, n).select(key, "timestamp", "value", "rank")


def top_ips_daily(logs: DataFrame, n: int = 5) -> DataFrame:
    """Five busiest clients per day."""
    return top_daily(logs, "ip_address", n)


def top_ips_weekly(logs: DataFrame, n: int = 5, days: int = 7) -> DataFrame:
    """Five busiest clients per trailing seven-day window."""
    return top_rolling(logs, "ip_address", n, days)


def top_devices_daily(logs: DataFrame, n: int = 5) -> DataFrame:
    """Device classes ranked per day."""
    return top_daily(logs, "device", n)


def top_devices_weekly(logs: DataFrame, n: int = 5, days: int = 7) -> DataFrame:
    """Device classes ranked per trailing seven-day window."""
    return top_rolling(logs, "device", n, days)


REPORT_NAMES = ("top_ips_daily", "top_ips_weekly", "top_devices_daily", "top_devices_weekly")
# Column each stored report is partitioned by.
REPORT_PERIOD = {
    "top_ips_daily": "date",
    "top_ips_weekly": "timestamp",
    "top_devices_daily": "date",
    "top_devices_weekly": "timestamp",
}
REPORT_DDL = {
    "top_ips_daily": "date STRING, ip_address STRING, value BIGINT, rank INT",
    "top_ips_weekly": "ip_address STRING, timestamp DATE, value BIGINT, rank INT",
    "top_devices_daily": "date STRING, device STRING, value BIGINT, rank INT",
    "top_devices_weekly": "device STRING, timestamp DATE, value BIGINT, rank INT",
}
UNION_DDL = "report STRING, period DATE, item STRING, value BIGINT, rank INT"


def all_reports(logs: DataFrame, n: int = 5, days: int = 7) -> dict[str, DataFrame]:
    """The four reports. Each pair shares its daily counts, so in one plan Spark
    reuses the exchange and in separate writes a cache of the counts can serve both."""
    ip_daily = daily_counts(logs, "ip_address")
    dev_daily = daily_counts(logs, "device")
    return {
        "top_ips_daily": top_daily(logs, "ip_address", n, ip_daily),
        "top_ips_weekly": top_rolling(logs, "ip_address", n, days, ip_daily),
        "top_devices_daily": top_daily(logs, "device", n, dev_daily),
        "top_devices_weekly": top_rolling(logs, "device", n, days, dev_daily),
    }


def report_rows(name: str, report: DataFrame) -> DataFrame:
    """One report in the common layout ``report, period, item, value, rank``."""
    period = REPORT_PERIOD[name]
    item = next(c for c in report.columns if c not in (period, "value", "rank"))
    period_col = as_date(period) if period == "date" else F.col(period)
    return report.select(
        F.lit(name).alias("report"),
        period_col.alias("period"),
        F.col(item).alias("item"),
        F.col("value").cast("long").alias("value"),
        F.col("rank").cast("int").alias("rank"),
    )


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports stacked in the common layout."""
    frames = [report_rows(name, reports[name]) for name in REPORT_NAMES if name in reports]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def report_union(logs: DataFrame, n: int = 5, days: int = 7) -> DataFrame:
    """The four reports over ``logs`` in the common layout."""
    return union_reports(all_reports(logs, n, days))
