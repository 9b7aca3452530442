"""Jobs that keep the stored tables current without recomputing everything:
incremental cleaning of newly uploaded objects, merging cleaned rows into the
archive by whole dates, and recomputing only the report periods that can change.

All writes are re-runnable: they replace exactly the partitions they own (dynamic
partition overwrite), so a job stopped half-way and started again ends with the same
tables as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.functions import logline as L
from logmetrics.operators import cleaning, metrics
from logmetrics.plans import jobs
from logmetrics.sources import storage

BATCH_COL = "batch"
#: A batch has one row when it starts, and one row for each of its objects when its
#: requests are stored (``finished``).
PROGRESS_DDL = "batch STRING, since_us BIGINT, until_us BIGINT, object_key STRING, finished BOOLEAN"


def _micros(t: dt.datetime | int | None) -> int | None:
    if t is None or isinstance(t, int):
        return t
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 10**6 + delta.microseconds


# -- incremental cleaning ----------------------------------------------------------


def _batch_name(lo: int | None, hi: int) -> str:
    return f"{lo if lo is not None else 'start'}-{hi}"


def read_progress(spark: SparkSession, progress_path: str, fmt: str = "parquet") -> DataFrame:
    """Recorded incremental batches. Rows stored before starts were recorded too have no
    ``finished`` flag and count as finished."""
    if not storage.exists(spark, progress_path):
        return spark.createDataFrame([], PROGRESS_DDL)
    rows = storage.read_table(spark, progress_path, PROGRESS_DDL, fmt)
    return rows.withColumn("finished", F.coalesce("finished", F.lit(True)))


def run_incremental_clean(
    spark: SparkSession,
    lines: DataFrame | Callable[[list[str]], DataFrame],
    objects: DataFrame,
    table_path: str,
    progress_path: str,
    since: dt.datetime | int | None = None,
    until: dt.datetime | int | None = None,
    fmt: str = "parquet",
) -> str | None:
    """Clean the visible '.gz' objects uploaded after the last recorded mark (or
    ``since``) and up to ``until`` (default: the latest upload), and append their
    requests to ``table_path``, partitioned by date and batch.

    The batch is named by its (mark, until) range. That range is recorded before anything
    is written, and the objects and the new mark afterwards. A run that finds a range
    started but not finished cleans exactly that range again, which replaces what the
    stopped run left, and then goes on from its end; so every object is in the table once,
    whatever has been uploaded in between. Returns the name of the last batch cleaned, or
    None when there is nothing new.

    ``lines`` is either a table of raw lines with their object key in ``file`` (the
    selected objects are picked from it by a semi-join), or a function that reads
    the given object keys, such as ``lambda keys: storage.read_object_lines(spark,
    root, keys)``; then only the new objects are read, which is what keeps each run
    proportional to the new data rather than to the whole log history. The list of
    keys of one increment goes through the driver, as any file listing does.
    """
    progress = read_progress(spark, progress_path, fmt)
    ranges = progress.groupBy("batch", "since_us", "until_us").agg(F.max("finished").alias("finished"))
    stopped = ranges.where(~F.col("finished")).orderBy("until_us").head()
    mark, batch = progress.where("finished").agg(F.max("until_us")).collect()[0][0], None
    if stopped:
        batch = _clean_range(spark, lines, objects, table_path, progress_path, stopped["since_us"], stopped["until_us"], fmt)
        mark = stopped["until_us"]
    lo = _micros(since)
    if mark is not None:
        lo = mark if lo is None else max(lo, mark)
    hi = _micros(until)
    if hi is None:
        hi = objects.agg(F.max(F.unix_micros("last_modified"))).collect()[0][0]
    if hi is None or (lo is not None and hi <= lo):
        return batch
    started = spark.createDataFrame([(_batch_name(lo, hi), lo, hi, None, False)], PROGRESS_DDL)
    storage.write_table(started, progress_path, None, fmt, mode="append")
    return _clean_range(spark, lines, objects, table_path, progress_path, lo, hi, fmt)


def _clean_range(
    spark: SparkSession,
    lines: DataFrame | Callable[[list[str]], DataFrame],
    objects: DataFrame,
    table_path: str,
    progress_path: str,
    lo: int | None,
    hi: int,
    fmt: str,
) -> str:
    """Store the requests of the objects uploaded in (lo, hi] as one batch, then record it."""
    batch = _batch_name(lo, hi)
    lm = F.unix_micros("last_modified")
    cond = L.is_gzip_object(F.col("object_key")) & (lm <= F.lit(hi))
    if lo is not None:
        cond = cond & (lm > F.lit(lo))
    done = read_progress(spark, progress_path, fmt).where("finished").select("object_key")
    selected = objects.where(cond).select("object_key").join(done, "object_key", "left_anti")
    if callable(lines):
        keys = [r[0] for r in selected.collect()]
        new_lines = lines(keys) if keys else spark.createDataFrame([], "file STRING, value STRING")
    else:
        new_lines = lines.join(selected.withColumnRenamed("object_key", "file"), "file", "left_semi")
    rows = cleaning.clean_lines(new_lines).withColumn(BATCH_COL, F.lit(batch))
    storage.write_table(rows, table_path, ["date", BATCH_COL], fmt, mode="overwrite", dynamic=True)
    record = selected.unionByName(spark.createDataFrame([(None,)], "object_key STRING")).select(
        F.lit(batch).alias("batch"),
        F.lit(lo).cast("long").alias("since_us"),
        F.lit(hi).cast("long").alias("until_us"),
        "object_key",
        F.lit(True).alias("finished"),
    )
    storage.write_table(record, progress_path, None, fmt, mode="append")
    return batch


def read_incremental_table(
    spark: SparkSession, table_path: str, progress_path: str, fmt: str = "parquet"
) -> DataFrame:
    """The committed rows of an incrementally cleaned table."""
    if not storage.exists(spark, table_path):
        return spark.createDataFrame([], cleaning.USER_LOGS_DDL)
    rows = storage.read_table(spark, table_path, f"{cleaning.USER_LOGS_DDL}, {BATCH_COL} STRING", fmt)
    committed = read_progress(spark, progress_path, fmt).where("finished").select(BATCH_COL).distinct()
    return rows.join(committed, BATCH_COL, "left_semi").select(*cleaning.USER_LOGS_COLUMNS)


# -- merging into the archive ------------------------------------------------------


def merge_into_archive(new_rows: DataFrame, archive_path: str, fmt: str = "parquet") -> None:
    """Replace every archive date that ``new_rows`` covers by exactly those rows and
    leave all other dates untouched. Running it again with the same rows changes
    nothing."""
    rows = new_rows.select(*cleaning.USER_LOGS_COLUMNS)
    storage.write_table(jobs.balanced_for_write(rows, "date"), archive_path, "date", fmt, mode="overwrite", dynamic=True)


def merged_view(archive: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The archive after a merge, as a plan: archive rows of dates without new rows,
    plus all new rows."""
    new_dates = new_rows.select("date").distinct()
    kept = archive.join(new_dates, "date", "left_anti").select(*cleaning.USER_LOGS_COLUMNS)
    return kept.unionByName(new_rows.select(*cleaning.USER_LOGS_COLUMNS))


# -- partial report refreshes ------------------------------------------------------


def _write_periods(
    spark: SparkSession, reports: dict[str, DataFrame], output_path: str, fmt: str, periods: dict[str, list[dt.date]]
) -> None:
    """Store each report over its own ``periods`` ('date' and 'timestamp'), and empty the
    stored ones among them that no longer have rows. Other periods stay as they are."""
    for name in metrics.REPORT_NAMES:
        period, path = metrics.REPORT_PERIOD[name], jobs.report_path(output_path, name)
        stored = set()
        if storage.exists(spark, path):
            days = storage.read_table(spark, path, metrics.REPORT_DDL[name], fmt).select(F.col(period).cast("string")).distinct()
            stored = {r[0] for r in days.collect()} & {d.isoformat() for d in periods[period]}
        report = reports[name].persist()
        try:
            storage.write_table(
                jobs.partitioned_for_write(report, period), path, period, fmt, mode="overwrite", dynamic=True
            )
            filled = {r[0] for r in report.select(F.col(period).cast("string")).distinct().collect()}
            storage.empty_partitions(report, path, period, sorted(stored - filled), fmt)
        finally:
            report.unpersist()


def reports_for_periods(
    logs: DataFrame, daily_periods: DataFrame, weekly_periods: DataFrame, n: int = 5, days: int = 7
) -> dict[str, DataFrame]:
    """The four reports restricted to the given periods (one-column DataFrames of
    DATE ``period``). ``logs`` must already hold every row those periods' windows
    need; the restriction is applied to the counts before ranking."""
    d = daily_periods.select(F.date_format("period", "yyyy-MM-dd").alias("date"))
    w = weekly_periods.select(F.col("period").alias("timestamp"))
    out = {}
    for key, daily_name, weekly_name in (
        ("ip_address", "top_ips_daily", "top_ips_weekly"),
        ("device", "top_devices_daily", "top_devices_weekly"),
    ):
        counts = metrics.daily_counts(logs, key)
        daily = counts.join(d, "date", "left_semi")
        out[daily_name] = metrics.top_n(daily, "date", key, n).select("date", key, "value", "rank")
        rolling = metrics.rolling_counts(counts, key, days).join(w, "timestamp", "left_semi")
        out[weekly_name] = metrics.top_n(rolling, "timestamp", key, n).select(key, "timestamp", "value", "rank")
    return out


def _date_list(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(set(days))], "period DATE")


def _days_around(dates: list[dt.date], first: int, end: int) -> list[dt.date]:
    """All days from ``first`` to before ``end`` days after any of the dates, as far as
    the calendar goes."""
    shifted = {d.toordinal() + i for d in dates for i in range(first, end)}
    return [dt.date.fromordinal(n) for n in sorted(shifted) if 1 <= n <= dt.date.max.toordinal()]


def refresh_reports(
    spark: SparkSession,
    archive: DataFrame,
    new_dates: list[dt.date],
    output_path: str | None = None,
    n: int = 5,
    days: int = 7,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Recompute the report periods that rows dated ``new_dates`` can change: those
    days for the daily reports and the ``days`` windows holding each of them for the
    weekly ones. Only archive dates those windows reach are read (a partition filter
    on a stored archive). Stores them over the same periods when ``output_path`` is
    given, leaving every other period's partition as it was."""
    daily_p = sorted(set(new_dates))
    weekly_p = _days_around(daily_p, 0, days)
    needed = [d.isoformat() for d in _days_around(weekly_p, 1 - days, 1)]
    logs = archive.where(F.col("date").isin(needed)) if needed else archive.limit(0)
    reports = reports_for_periods(logs, _date_list(spark, daily_p), _date_list(spark, weekly_p), n, days)
    if output_path:
        _write_periods(spark, reports, output_path, fmt, {"date": daily_p, "timestamp": weekly_p})
    return reports


def backfill_reports(
    spark: SparkSession,
    archive: DataFrame,
    start: dt.date,
    end: dt.date,
    output_path: str | None = None,
    n: int = 5,
    days: int = 7,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Recompute the reports for periods ``start`` to ``end`` only. Weekly windows at
    the start of the range still see the ``days - 1`` earlier days, so the result
    equals a full run filtered to the range; only those dates are read. Stored periods of
    the range that no longer have rows are emptied."""
    lo = (start - dt.timedelta(days=days - 1)).isoformat()
    logs = archive.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(end.isoformat())))
    span = (end - start).days + 1
    in_range = [start + dt.timedelta(days=i) for i in range(span)]
    periods = _date_list(spark, in_range)
    reports = reports_for_periods(logs, periods, periods, n, days)
    if output_path:
        _write_periods(spark, reports, output_path, fmt, {"date": in_range, "timestamp": in_range})
    return reports


def new_row_dates(new_rows: DataFrame) -> list[dt.date]:
    """The distinct dates of newly cleaned rows, as a short list on the driver (at
    most one entry per calendar day)."""
    return [r[0] for r in new_rows.select(metrics.as_date("date").alias("d")).distinct().collect() if r[0] is not None]

