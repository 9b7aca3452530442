"""Ready-made queries over a folder of the standard input tables.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds ``access_lines``,
``log_objects``, ``user_logs_archive`` and ``client_labels`` as Parquet. Each reads
whole tables and returns a DataFrame; jobs that store tables write under the session's
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.functions import logline as L
from logmetrics.operators import bots, breakdowns, cleaning, clients, forecast, graph, metrics, objects, related, routes, sessions, sketches
from logmetrics.operators import lines as line_reports
from logmetrics.plans import jobs, maintenance, upkeep, workspace
from logmetrics.sources import storage, tables, versions
from logmetrics.streaming import jobs as stream_jobs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "access_lines")


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "user_logs_archive")


# -- parsing -----------------------------------------------------------------------


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's position with ``matched`` and its nine combined-layout fields."""
    parsed = cleaning.parse_lines(_lines(spark, data_dir))
    return parsed.select("file", "line_no", "matched", *L.LINE_FIELDS)


def log_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched lines with their timestamp field and the written day, or 'other'."""
    return cleaning.log_dates(_lines(spark, data_dir)).select(
        "file", "line_no", F.col("timestamp").alias("log_timestamp"), "date"
    )


def request_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched lines with their request field split into verb and path."""
    parsed = cleaning.parse_lines(_lines(spark, data_dir)).where(F.col("matched"))
    return parsed.select(
        "file",
        "line_no",
        "request",
        L.request_verb(F.col("request")).alias("http_verb"),
        L.request_path(F.col("request")).alias("path"),
    )


def device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched lines with their user agent and its device class."""
    parsed = cleaning.parse_lines(_lines(spark, data_dir)).where(F.col("matched"))
    return parsed.select("file", "line_no", "user_agent", L.device_type(F.col("user_agent")).alias("device"))


def read_gzip_logs(spark: SparkSession, data_dir: str, prefix: str = "logs/") -> DataFrame:
    """Lines of the visible '.gz' objects under ``prefix``, with their object key."""
    return cleaning.select_gzip_objects(_lines(spark, data_dir), prefix).select("file", "line_no", "value")


# -- the cleaning and report jobs ---------------------------------------------------


def clean_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job over all raw lines and return the stored table."""
    out = workspace.fresh_dir(spark, "user_logs")
    jobs.run_clean(spark, "access_lines", out, lines=_lines(spark, data_dir))
    return jobs.read_user_logs(spark, out)


def calculate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job over the cleaned archive and return the four stored reports
    stacked as ``report, period, item, value, rank``."""
    out = workspace.fresh_dir(spark, "reports")
    archive = tables.table_path(data_dir, "user_logs_archive")
    jobs.run_metrics(spark, archive, out)
    return metrics.union_reports(jobs.read_reports(spark, out))


def end_to_end_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw lines, store them, compute and store the four reports from the
    stored table, and return the reports stacked."""
    root = workspace.fresh_dir(spark, "end_to_end")
    jobs.run_pipeline(
        spark, "access_lines", f"{root}/user_logs", f"{root}/reports", lines=_lines(spark, data_dir)
    )
    return metrics.union_reports(jobs.read_reports(spark, f"{root}/reports"))


def _stored_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Store a report partitioned by its period, and read it back."""
    path, period = workspace.fresh_dir(spark, name), metrics.REPORT_PERIOD[name]
    storage.write_table(jobs.partitioned_for_write(report, period), path, period)
    return storage.read_table(spark, path, metrics.REPORT_DDL[name])


def top_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five busiest clients per day of the archive."""
    return _stored_report(spark, "top_ips_daily", metrics.top_ips_daily(_archive(spark, data_dir)))


def top_ips_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five busiest clients per trailing seven-day window of the archive."""
    return _stored_report(spark, "top_ips_weekly", metrics.top_ips_weekly(_archive(spark, data_dir)))


def top_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device classes ranked per day of the archive."""
    return _stored_report(spark, "top_devices_daily", metrics.top_devices_daily(_archive(spark, data_dir)))


def top_devices_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device classes ranked per trailing seven-day window of the archive."""
    return _stored_report(spark, "top_devices_weekly", metrics.top_devices_weekly(_archive(spark, data_dir)))


def daily_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and client, for every client."""
    return metrics.daily_counts(_archive(spark, data_dir), "ip_address")


def busy_clients_daily(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Clients whose requests on a day reach ``min_count``."""
    return metrics.daily_counts(_archive(spark, data_dir), "ip_address", min_count=min_count)


def rolling_ip_counts(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Each client's requests over the trailing ``days`` days ending at every date."""
    daily = metrics.daily_counts(_archive(spark, data_dir), "ip_address")
    return metrics.rolling_counts(daily, "ip_address", days).select("ip_address", "timestamp", "value")


# -- archive reports ----------------------------------------------------------------


def distinct_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients per day of the archive."""
    return clients.distinct_clients_daily(_archive(spark, data_dir))


def distinct_clients_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients per trailing seven-day window."""
    return clients.rolling_distinct(_archive(spark, data_dir), "ip_address", 7, "clients")


def approx_distinct_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct clients per day."""
    return sketches.approx_distinct_daily(_archive(spark, data_dir), "ip_address", "clients_estimate")


def approx_distinct_clients_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct clients per trailing seven-day window."""
    return sketches.approx_distinct_rolling(_archive(spark, data_dir), "ip_address", "clients_estimate", 7)


def approx_distinct_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct paths per day."""
    return sketches.approx_distinct_daily(_archive(spark, data_dir), "path", "paths_estimate")


def approx_top_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's five heaviest clients with their estimated counts."""
    return sketches.approx_top_daily(_archive(spark, data_dir), "ip_address", 5)


def approx_size_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of numeric response sizes per day."""
    kept = cleaning.kept_lines(_lines(spark, data_dir))
    sized = kept.select("date", L.numeric_size(F.col("size")).alias("size"))
    return sketches.approx_quantiles_daily(sized, "size", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def sample_cleaned_requests(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """A Bernoulli sample of the cleaned requests."""
    return sketches.sample_rows(cleaning.clean_lines(_lines(spark, data_dir)), fraction)


def client_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: first and last day, active days and requests."""
    return clients.client_first_last_seen(_archive(spark, data_dir))


def new_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct, new and returning clients."""
    return clients.new_clients_daily(_archive(spark, data_dir))


def client_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients by the week they first appeared, and how many return in each later week."""
    return clients.retention_weekly(_archive(spark, data_dir))


def traffic_spikes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client days far above the client's own recent daily average."""
    return clients.traffic_spikes(_archive(spark, data_dir))


def human_top_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top five clients without those labelled as bots."""
    labels = tables.load(spark, data_dir, "client_labels")
    return breakdowns.human_top_ips(_archive(spark, data_dir), labels)


def bot_traffic_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: requests by bot-labelled, human-labelled and unlabelled clients."""
    labels = tables.load(spark, data_dir, "client_labels")
    return breakdowns.bot_traffic_share(_archive(spark, data_dir), labels)


def top_not_found_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five paths answered 404 most often per day."""
    return breakdowns.top_not_found_paths(_archive(spark, data_dir))


def top_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most requested paths per day."""
    return metrics.top_daily(_archive(spark, data_dir), "path", 5)


def top_paths_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most requested paths per trailing seven-day window."""
    return metrics.top_rolling(_archive(spark, data_dir), "path", 5, 7)


def top_ips_rolling_30d(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """The five busiest clients per trailing thirty-day window."""
    return metrics.top_rolling(_archive(spark, data_dir), "ip_address", 5, days)


def top_paths_by_status_class_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most requested paths per day within each status class."""
    return breakdowns.top_paths_by_status_class(_archive(spark, data_dir))


def top_ips_by_device_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest clients per day and device class."""
    return breakdowns.top_ips_by_device(_archive(spark, data_dir))


def status_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and status code."""
    return breakdowns.counts_by(_archive(spark, data_dir), "status")


def error_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day with the shares of client and server errors."""
    return breakdowns.error_share_daily(_archive(spark, data_dir))


def verb_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and HTTP verb as written."""
    return breakdowns.counts_by(_archive(spark, data_dir), "http_verb")


# -- raw-line reports and input checks ------------------------------------------------


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every line the cleaning drops, with its reason, and return it."""
    out = workspace.fresh_dir(spark, "quarantine")
    jobs.run_quarantine(spark, _lines(spark, data_dir), out)
    return storage.read_table(spark, out, jobs.QUARANTINE_DDL)


def parse_quality_by_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: lines read, kept, and dropped by reason."""
    return line_reports.parse_quality_by_object(_lines(spark, data_dir))


def server_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept requests per edge server and written day."""
    listing = tables.load(spark, data_dir, "log_objects")
    return line_reports.server_daily_volume(_lines(spark, data_dir), listing)


def bytes_served_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept requests and bytes served per written day."""
    return line_reports.bytes_served_daily(_lines(spark, data_dir))


def referrer_domains_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept requests per written day and referring host."""
    return line_reports.referrer_domains_daily(_lines(spark, data_dir))


def hourly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept requests per written day and hour."""
    return line_reports.hourly_request_counts(_lines(spark, data_dir))


def top_referrers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five referrers sending the most requests per day."""
    return line_reports.top_referrers_daily(_lines(spark, data_dir))


def top_user_agents_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five user agents sending the most requests per day."""
    return line_reports.top_user_agents_daily(_lines(spark, data_dir))


def slow_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page with timed requests: their number, total seconds, and the median, 95th and
    99th percentile of their times."""
    return line_reports.slow_pages(_lines(spark, data_dir))


def client_request_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: active minutes, and the median and 99th percentile of requests in one."""
    return line_reports.request_rates(_lines(spark, data_dir))


def probing_clients(
    spark: SparkSession, data_dir: str, threshold: int = 5, span: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    """Clients that tried ``threshold`` or more missing pages within ``span``, and when they
    could first have been caught."""
    return line_reports.probing_clients(_lines(spark, data_dir), threshold, span)


def product_view_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per product page and the outside site that last brought the client."""
    return line_reports.product_view_sources(_lines(spark, data_dir))


def route_traffic(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Requests and distinct paths of each route, such as all product pages together."""
    workspace.checkpoint_root(spark)
    return routes.route_traffic(_archive(spark, data_dir), limit)


def related_products(spark: SparkSession, data_dir: str, prefix: str = "/p/", wide: int = 500) -> DataFrame:
    """For each product page the five others that most of its visitors also viewed."""
    workspace.checkpoint_root(spark)
    return related.related_pages(_archive(spark, data_dir), prefix, wide=wide)


def _kept_requests(lines: DataFrame) -> DataFrame:
    """Kept lines as (ip_address, instant, path) for sessionizing."""
    kept = cleaning.kept_lines(lines, instant=True)
    return kept.select(
        F.col("client").alias("ip_address"), "instant", L.request_path(F.col("request")).alias("path")
    )


def client_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Client visits split by more than ``gap_minutes`` of silence."""
    workspace.checkpoint_root(spark)
    return sessions.sessionize(_kept_requests(_lines(spark, data_dir)), gap_minutes * 60)


def late_lines_by_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: kept lines, late lines and the worst lateness."""
    return line_reports.late_lines_by_object(_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts that occur more than once, with row and object counts."""
    workspace.checkpoint_root(spark)
    return line_reports.duplicate_lines(_lines(spark, data_dir))


# -- the object listing --------------------------------------------------------------


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "log_objects")


def repeated_log_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Etags stored under more than one key."""
    return objects.repeated_objects(_objects(spark, data_dir))


def missing_object_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, the UTC hours without an object between its first and last."""
    return objects.missing_hours(_objects(spark, data_dir))


def late_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects uploaded more than a day after the hour they cover."""
    return objects.late_objects(_objects(spark, data_dir))


def clean_unique_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lines of every object except re-uploaded copies, store the table
    and return it."""
    unique = objects.lines_without_copies(_lines(spark, data_dir), _objects(spark, data_dir))
    out = workspace.fresh_dir(spark, "user_logs_unique")
    jobs.run_clean(spark, "access_lines", out, lines=unique)
    return jobs.read_user_logs(spark, out)


# -- keeping stored tables current ---------------------------------------------------


def incremental_clean_new_objects(spark: SparkSession, data_dir: str, since=None, until=None) -> DataFrame:
    """Append the requests of objects uploaded in (since, until] to a cleaned table
    and return its committed rows."""
    root = workspace.fresh_dir(spark, "incremental")
    maintenance.run_incremental_clean(
        spark, _lines(spark, data_dir), _objects(spark, data_dir),
        f"{root}/user_logs", f"{root}/progress", since, until,
    )
    return maintenance.read_incremental_table(spark, f"{root}/user_logs", f"{root}/progress")


def _stage_archive(spark: SparkSession, data_dir: str, root: str) -> str:
    """Store the archive partitioned by date, as the merge jobs keep it."""
    path = f"{root}/archive"
    storage.write_table(_archive(spark, data_dir), path, "date")
    return path


def merge_cleaned_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned raw lines into a stored copy of the archive, replacing the
    dates they cover, and return the stored result."""
    root = workspace.fresh_dir(spark, "merge")
    path = _stage_archive(spark, data_dir, root)
    maintenance.merge_into_archive(cleaning.clean_lines(_lines(spark, data_dir)), path)
    return jobs.read_user_logs(spark, path)


def refresh_reports_for_new_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned raw lines into a stored archive, then recompute and store
    only the report periods their dates can change; return those periods."""
    root = workspace.fresh_dir(spark, "refresh")
    path = _stage_archive(spark, data_dir, root)
    new_rows = cleaning.clean_lines(_lines(spark, data_dir))
    new_dates = maintenance.new_row_dates(new_rows)
    maintenance.merge_into_archive(new_rows, path)
    reports_dir = f"{root}/reports"
    maintenance.refresh_reports(spark, jobs.read_user_logs(spark, path), new_dates, reports_dir)
    return metrics.union_reports(jobs.read_reports(spark, reports_dir))


def backfill_reports_range(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 2, 1), end: dt.date = dt.date(2024, 2, 29)
) -> DataFrame:
    """Recompute and store the four reports for periods ``start`` to ``end`` only."""
    root = workspace.fresh_dir(spark, "backfill")
    path = _stage_archive(spark, data_dir, root)
    reports_dir = f"{root}/reports"
    maintenance.backfill_reports(spark, jobs.read_user_logs(spark, path), start, end, reports_dir)
    return metrics.union_reports(jobs.read_reports(spark, reports_dir))


# -- looking after the stored table -----------------------------------------------------


def _stage_versioned(spark: SparkSession, data_dir: str, name: str) -> str:
    """Store the archive as the first version of a table."""
    path = workspace.fresh_dir(spark, name)
    storage.write_table(jobs.balanced_for_write(_archive(spark, data_dir), "date"), path, "date", versions.FORMAT)
    return path


def replace_cleaned_table_safely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored table, holding the archive, by the cleaned raw lines at once, and
    return each date's requests before and after."""
    path = _stage_versioned(spark, data_dir, "replaced")
    jobs.run_clean(spark, "access_lines", path, versions.FORMAT, _lines(spark, data_dir))
    old, new = (versions.read(spark, path, cleaning.USER_LOGS_DDL, v) for v in (1, None))
    both = upkeep.requests_by_date(old, "requests_before").join(upkeep.requests_by_date(new, "requests_after"), "date", "full")
    return both.fillna(0).select("date", "requests_before", "requests_after")


def roll_back_cleaned_table(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Replace the archive by the cleaned raw lines, return to ``version``, and report the
    requests of each version and date."""
    path = _stage_versioned(spark, data_dir, "rolled_back")
    jobs.run_clean(spark, "access_lines", path, versions.FORMAT, _lines(spark, data_dir))
    versions.roll_back(spark, path, version)
    counts = [
        upkeep.requests_by_date(versions.read(spark, path, cleaning.USER_LOGS_DDL, v)).select(F.lit(v).alias("version"), "date", "requests")
        for v in versions.versions(spark, path)
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def pseudonymize_old_clients(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 2, 1), secret: str | None = None
) -> DataFrame:
    """The stored archive after the addresses of requests before ``cutoff`` have become
    pseudonyms. Without a ``secret`` they cannot be made again."""
    path = _stage_versioned(spark, data_dir, "pseudonyms")
    upkeep.pseudonymize(spark, path, cutoff, secret)
    return jobs.read_user_logs(spark, path, versions.FORMAT)


def erase_clients(spark: SparkSession, data_dir: str, clients: list[str] | None = None) -> DataFrame:
    """The stored archive after all requests of ``clients`` (by default those labelled as
    humans) have been erased from it and from its four reports."""
    path, reports = _stage_versioned(spark, data_dir, "erased"), workspace.fresh_dir(spark, "erased_reports")
    jobs.run_metrics(spark, path, reports, versions.FORMAT, reports_fmt="parquet")
    if clients is None:
        listed = tables.load(spark, data_dir, "client_labels").where("not is_bot").select("ip_address")
    else:
        listed = spark.createDataFrame([(c,) for c in clients], "ip_address STRING")
    upkeep.erase_clients(spark, path, listed, reports)
    return jobs.read_user_logs(spark, path, versions.FORMAT)


#: Requests and distinct clients per month and device, per month, and over everything.
MONTHLY_DEVICES = """
SELECT month, device, count(*) AS requests, count(DISTINCT ip_address) AS clients
FROM (SELECT substr(date, 1, 7) AS month, device, ip_address FROM user_logs) AS requests
GROUP BY GROUPING SETS ((month, device), (month), ())"""


def sql_user_logs(spark: SparkSession, data_dir: str, sql: str = MONTHLY_DEVICES) -> DataFrame:
    """Answer a SQL query over the stored archive, which it names ``user_logs``."""
    return jobs.query_logs(spark, tables.table_path(data_dir, "user_logs_archive"), sql)


# -- streaming jobs, run over the raw-line table as one arriving file -----------------


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_jobs.line_stream(spark, data_dir, "access_lines.parquet")


def streaming_clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean arriving lines into an appended, date-partitioned table; return it."""
    root = workspace.fresh_dir(spark, "stream_clean")
    stream_jobs.run_to_end(stream_jobs.start_clean(_stream(spark, data_dir), f"{root}/user_logs", f"{root}/checkpoint"))
    return jobs.read_user_logs(spark, f"{root}/user_logs")


def streaming_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divert dropped arriving lines, with their reason, into a quarantine table."""
    root = workspace.fresh_dir(spark, "stream_quarantine")
    q = stream_jobs.start_quarantine(_stream(spark, data_dir), f"{root}/quarantine", f"{root}/checkpoint")
    stream_jobs.run_to_end(q)
    return storage.read_table(spark, f"{root}/quarantine", jobs.QUARANTINE_DDL)


def streaming_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each (file, line_no) of the arriving lines on once."""
    root = workspace.fresh_dir(spark, "stream_dedup")
    stream_jobs.run_to_end(stream_jobs.start_dedup(_stream(spark, data_dir), f"{root}/lines", f"{root}/checkpoint"))
    return storage.read_table(spark, f"{root}/lines", stream_jobs.LINES_DDL)


def streaming_daily_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running requests per written day and client."""
    root = workspace.fresh_dir(spark, "stream_daily_counts")
    q = stream_jobs.start_daily_ip_counts(_stream(spark, data_dir), f"{root}/counts", f"{root}/checkpoint")
    stream_jobs.run_to_end(q)
    return stream_jobs.daily_counts_changelog(f"{root}/counts").latest(spark)


def streaming_top_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest clients of each written day, maintained as lines arrive."""
    root = workspace.fresh_dir(spark, "stream_top_ips")
    q = stream_jobs.start_top_ips_daily(_stream(spark, data_dir), f"{root}/top", f"{root}/checkpoint")
    stream_jobs.run_to_end(q)
    return stream_jobs.read_top_ips_daily(spark, f"{root}/top")


def streaming_rolling_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running requests per client over trailing seven-day windows."""
    root = workspace.fresh_dir(spark, "stream_rolling")
    q = stream_jobs.start_daily_ip_counts(_stream(spark, data_dir), f"{root}/counts", f"{root}/checkpoint")
    stream_jobs.run_to_end(q)
    return stream_jobs.read_rolling_ip_counts(spark, f"{root}/counts")


def streaming_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept requests per UTC event-time hour."""
    root = workspace.fresh_dir(spark, "stream_hourly")
    q = stream_jobs.start_hourly_event_counts(_stream(spark, data_dir), f"{root}/counts", f"{root}/checkpoint")
    stream_jobs.run_to_end(q)
    return stream_jobs.Changelog(f"{root}/counts", stream_jobs.HOURLY_DDL, ["window_start"]).latest(spark)


def streaming_error_rate_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, server errors and their share per five-minute event-time window."""
    root = workspace.fresh_dir(spark, "stream_errors")
    q = stream_jobs.start_error_rate(_stream(spark, data_dir), f"{root}/counts", f"{root}/checkpoint")
    stream_jobs.run_to_end(q)
    return stream_jobs.read_error_rate(spark, f"{root}/counts")


def streaming_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Client sessions maintained as lines arrive."""
    root = workspace.fresh_dir(spark, "stream_sessions")
    q = stream_jobs.start_sessions(
        _stream(spark, data_dir), f"{root}/state", f"{root}/sessions", f"{root}/checkpoint", gap_minutes * 60
    )
    stream_jobs.run_to_end(q)
    return stream_jobs.read_sessions(spark, f"{root}/sessions")


# -- the navigation graph ---------------------------------------------------------------


def referrer_page_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of the site's pages in the graph of internal referrers."""
    workspace.checkpoint_root(spark)
    return graph.page_rank(graph.referrer_edges(_lines(spark, data_dir)), damping)


def path_navigation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas of the site that internal referrers link together."""
    workspace.checkpoint_root(spark)
    return graph.connected_components(graph.referrer_edges(_lines(spark, data_dir)))


# -- models -------------------------------------------------------------------------------


def _stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic profiles of all clients, stored so that each model fit reads one row per
    client instead of parsing the raw lines again."""
    path = workspace.fresh_dir(spark, "client_profiles")
    profiles = bots.client_profiles(_lines(spark, data_dir))
    profiles.write.parquet(path)
    return spark.read.schema(profiles.schema).parquet(path)


def bot_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the bot classifier on the reviewed labels, store the model at ``model_path``
    (a new folder by default), from where ``bots.score_new_lines`` scores new days, and
    score every client of the raw lines (labelled clients out of fold)."""
    profiles = _stored_profiles(spark, data_dir)
    labels = tables.load(spark, data_dir, "client_labels")
    model = bots.train_bot_model(profiles, labels)
    model.write().overwrite().save(model_path or workspace.fresh_dir(spark, "bot_model"))
    return bots.score_clients(profiles, labels, model=model)


def bot_classifier_holdout_by_time(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Score the clients labelled from ``cutoff`` on by a classifier trained on the labels
    before, with its AUC and accuracy."""
    return bots.holdout_by_time(_stored_profiles(spark, data_dir), tables.load(spark, data_dir, "client_labels"), cutoff)


def predicted_human_top_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top five clients of the cleaned raw lines without predicted bots."""
    lines = _lines(spark, data_dir)
    scores = bots.score_clients(_stored_profiles(spark, data_dir), tables.load(spark, data_dir, "client_labels"))
    predicted = scores.where(F.col("predicted_bot")).select("ip_address")
    logs = cleaning.clean_lines(lines)
    daily = metrics.daily_counts(logs, "ip_address").join(predicted, "ip_address", "left_anti")
    return metrics.top_daily(logs, "ip_address", 5, daily)


def client_traffic_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """K-means groups of clients by traffic profile."""
    return bots.cluster_clients(_stored_profiles(spark, data_dir), k)


def daily_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per device class forecast for the seven days after the history."""
    return forecast.device_forecast(_archive(spark, data_dir))
