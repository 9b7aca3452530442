"""The batch jobs: clean raw lines into ``user_logs``, compute the four reports from it,
and both in order.

Each job takes its locations as arguments and fails unless they are given. A failure
raises, so a pipeline never computes reports over a table the cleaning did not finish.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from logmetrics.operators import cleaning, metrics
from logmetrics.sources import storage

QUARANTINE_DDL = "file STRING, line_no BIGINT, value STRING, reason STRING"
#: Cleaned requests with the key of the log object they came from.
ARCHIVE_DDL = f"file STRING, {cleaning.USER_LOGS_DDL}"


def _require(**locations: str | None) -> None:
    missing = [k for k, v in locations.items() if not v]
    if missing:
        raise ValueError(f"missing location(s): {', '.join(missing)}")


def _parallelism(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)


def partitioned_for_write(df: DataFrame, column: str) -> DataFrame:
    """Range-partition a small report by its output partition column, so its many period
    directories get one file each and all task slots write them in parallel."""
    return df.repartitionByRange(_parallelism(df.sparkSession), column)


def balanced_for_write(df: DataFrame, column: str) -> DataFrame:
    """Bring the rows of each output directory together, then let adaptive execution split
    large ones over several tasks and merge small ones, so that the number of files
    follows the size of the data at any number of input splits."""
    return df.hint("rebalance", column)


def run_clean(
    spark: SparkSession,
    input_path: str | None,
    output_path: str | None,
    fmt: str = "parquet",
    lines: DataFrame | None = None,
) -> str:
    """Clean raw log lines into ``user_logs`` at ``output_path``, partitioned by date.

    The whole table and its schema are replaced, so dates absent from the input
    disappear. ``lines`` (a DataFrame with a ``value`` column) may stand in for the
    files under ``input_path``. Each line is parsed where it is read; only cleaned rows
    are shuffled, by date, for the write.
    """
    _require(input_path=input_path, output_path=output_path)
    raw = lines if lines is not None else storage.read_logs(spark, input_path)
    cleaned = balanced_for_write(cleaning.clean_lines(raw), "date")
    storage.write_table(cleaned, output_path, "date", fmt)
    return output_path


def run_quarantine(
    spark: SparkSession, lines: DataFrame, output_path: str, fmt: str = "parquet"
) -> str:
    """Store every dropped line with its reason, partitioned by reason."""
    _require(output_path=output_path)
    rows = balanced_for_write(cleaning.quarantine_lines(lines), "reason")
    storage.write_table(rows, output_path, "reason", fmt)
    return output_path


def read_user_logs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored cleaned table with its schema and column order."""
    return storage.read_table(spark, path, cleaning.USER_LOGS_DDL, fmt)


def query_logs(spark: SparkSession, path: str, sql: str, fmt: str = "parquet") -> DataFrame:
    """The result of any SQL query over the stored cleaned table, which it names
    ``user_logs``. That name stays in the session for further queries."""
    storage.register_logs(read_user_logs(spark, path, fmt))
    return spark.sql(sql)


def run_clean_archive(spark: SparkSession, root: str, output_path: str, prefix: str = "logs/", fmt: str = "parquet") -> str:
    """Clean the visible '.gz' log objects under ``root`` whose keys start with ``prefix``, and
    store each request with the key of its object (``file``), partitioned by date. The whole
    table is replaced."""
    _require(root=root, output_path=output_path)
    keys = storage.gzip_object_keys(spark, root, prefix)
    kept = cleaning.kept_lines(storage.read_object_lines(spark, root, keys))
    rows = kept.select("file", *cleaning.user_log_columns(kept))
    storage.write_table(balanced_for_write(rows, "date"), output_path, "date", fmt)
    return output_path


def report_path(output_path: str, name: str) -> str:
    return f"{output_path.rstrip('/')}/{name}"


def run_metrics(
    spark: SparkSession,
    input_path: str | None,
    output_path: str | None,
    fmt: str = "parquet",
    n: int = 5,
    days: int = 7,
    reports_fmt: str | None = None,
) -> dict[str, str]:
    """Compute the four reports from the stored ``user_logs`` and store each one at
    ``<output_path>/<report>``, partitioned by its period and replacing it whole.

    The two daily-count tables feed two reports each; they are cached for the four
    writes (their size is that of the distinct (date, key) pairs, not of the logs).
    An empty input leaves four empty tables that read back. ``reports_fmt`` is the format
    of the reports, if not that of the logs.
    """
    _require(input_path=input_path, output_path=output_path)
    logs = read_user_logs(spark, input_path, fmt)
    ip_daily = metrics.daily_counts(logs, "ip_address").persist(StorageLevel.MEMORY_AND_DISK)
    dev_daily = metrics.daily_counts(logs, "device").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = {
            "top_ips_daily": metrics.top_daily(logs, "ip_address", n, ip_daily),
            "top_ips_weekly": metrics.top_rolling(logs, "ip_address", n, days, ip_daily),
            "top_devices_daily": metrics.top_daily(logs, "device", n, dev_daily),
            "top_devices_weekly": metrics.top_rolling(logs, "device", n, days, dev_daily),
        }
        paths = {}
        for name in metrics.REPORT_NAMES:
            paths[name] = report_path(output_path, name)
            period = metrics.REPORT_PERIOD[name]
            storage.write_table(partitioned_for_write(reports[name], period), paths[name], period, reports_fmt or fmt)
        return paths
    finally:
        ip_daily.unpersist()
        dev_daily.unpersist()


def read_reports(spark: SparkSession, output_path: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four stored reports, with their schemas."""
    return {
        name: storage.read_table(spark, report_path(output_path, name), metrics.REPORT_DDL[name], fmt)
        for name in metrics.REPORT_NAMES
    }


def run_pipeline(
    spark: SparkSession,
    raw_path: str | None,
    cleaned_path: str | None,
    metrics_path: str | None,
    fmt: str = "parquet",
    lines: DataFrame | None = None,
) -> dict[str, str]:
    """Clean, then report on the stored cleaned table. If cleaning raises, nothing
    is reported and the stored reports stay as they were."""
    _require(raw_path=raw_path if lines is None else "lines", cleaned_path=cleaned_path, metrics_path=metrics_path)
    run_clean(spark, raw_path or "lines", cleaned_path, fmt, lines=lines)
    return run_metrics(spark, cleaned_path, metrics_path, fmt)
