"""DuckDB statements of what catalog queries return, over views named after the input
tables. They are independent statements of each result, used to test the Spark
plans; ties in rankings are broken by the key ascending, as the Spark plans do.
"""

from __future__ import annotations

from logmetrics.functions.logline import NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES


def _top_daily(key: str, source: str = "user_logs_archive", where: str = "TRUE") -> str:
    return f"""
SELECT date, {key}, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT date, {key}, value,
         row_number() OVER (PARTITION BY date ORDER BY value DESC, {key}) AS rank
  FROM (SELECT date, {key}, CAST(count(*) AS BIGINT) AS value FROM {source} WHERE {where} GROUP BY date, {key})
) WHERE rank <= 5"""


def _rolling_counts(key: str, days: int, source: str = "user_logs_archive") -> str:
    return f"""
SELECT {key}, CAST(CAST(date AS DATE) + CAST(i AS INTEGER) AS DATE) AS timestamp, CAST(sum(value) AS BIGINT) AS value
FROM (SELECT {key}, date, count(*) AS value FROM {source} GROUP BY {key}, date),
     range(0, {days}) AS r(i)
GROUP BY 1, 2"""


def _top_rolling(key: str, days: int = 7, source: str = "user_logs_archive") -> str:
    return f"""
SELECT {key}, timestamp, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {key}, timestamp, value,
         row_number() OVER (PARTITION BY timestamp ORDER BY value DESC, {key}) AS rank
  FROM ({_rolling_counts(key, days, source)})
) WHERE rank <= 5"""


# Five busiest clients per day.
TOP_IPS_DAILY = _top_daily("ip_address")
# Five busiest clients per trailing seven days.
TOP_IPS_WEEKLY = _top_rolling("ip_address")
# Device classes ranked per day.
TOP_DEVICES_DAILY = _top_daily("device")
# Device classes ranked per trailing seven days.
TOP_DEVICES_WEEKLY = _top_rolling("device")
# Five most requested paths per day and per trailing seven days.
TOP_PATHS_DAILY = _top_daily("path")
TOP_PATHS_WEEKLY = _top_rolling("path")
# Five busiest clients per trailing thirty days.
TOP_IPS_ROLLING_30D = _top_rolling("ip_address", 30)
# Five paths answered 404 most often per day.
TOP_NOT_FOUND_PATHS_DAILY = _top_daily("path", where="status = '404'")

def _reports_union(source: str = "user_logs_archive") -> str:
    return f"""
SELECT 'top_ips_daily' AS report, CAST(date AS DATE) AS period, ip_address AS item, value, rank
FROM ({_top_daily("ip_address", source)})
UNION ALL
SELECT 'top_ips_weekly', timestamp, ip_address, value, rank FROM ({_top_rolling("ip_address", 7, source)})
UNION ALL
SELECT 'top_devices_daily', CAST(date AS DATE), device, value, rank FROM ({_top_daily("device", source)})
UNION ALL
SELECT 'top_devices_weekly', timestamp, device, value, rank FROM ({_top_rolling("device", 7, source)})"""


# The four reports stacked in one layout.
REPORTS_UNION = _reports_union()

# The reports restricted to periods from 2024-02-01 to 2024-02-29.
REPORTS_UNION_FEBRUARY_2024 = f"""
SELECT * FROM ({REPORTS_UNION}) WHERE period BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'"""

# Requests per day and client; those reaching 100; rolling seven-day counts.
DAILY_IP_COUNTS = """
SELECT date, ip_address, CAST(count(*) AS BIGINT) AS value FROM user_logs_archive GROUP BY date, ip_address"""
BUSY_CLIENTS_DAILY = f"SELECT * FROM ({DAILY_IP_COUNTS}) WHERE value >= 100"
ROLLING_IP_COUNTS = _rolling_counts("ip_address", 7)

# Distinct clients per day and per trailing seven days.
DISTINCT_CLIENTS_DAILY = """
SELECT date, CAST(count(DISTINCT ip_address) AS BIGINT) AS clients FROM user_logs_archive GROUP BY date"""
DISTINCT_CLIENTS_WEEKLY = """
SELECT CAST(CAST(date AS DATE) + CAST(i AS INTEGER) AS DATE) AS timestamp, CAST(count(DISTINCT ip_address) AS BIGINT) AS clients
FROM user_logs_archive, range(0, 7) AS r(i) GROUP BY 1"""

# Per client: first and last day, active days and requests.
CLIENT_FIRST_LAST_SEEN = """
SELECT ip_address, min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date,
       CAST(count(DISTINCT date) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS requests
FROM user_logs_archive GROUP BY ip_address"""

# Per day: distinct, first-time and returning clients.
NEW_CLIENTS_DAILY = """
WITH pairs AS (SELECT DISTINCT ip_address, CAST(date AS DATE) AS date FROM user_logs_archive),
     first AS (SELECT ip_address, min(date) AS first_date FROM pairs GROUP BY ip_address)
SELECT date, CAST(count(*) AS BIGINT) AS clients,
       CAST(count(*) FILTER (WHERE date = first_date) AS BIGINT) AS new_clients,
       CAST(count(*) FILTER (WHERE date <> first_date) AS BIGINT) AS returning_clients
FROM pairs JOIN first USING (ip_address) GROUP BY date"""

# Client days at least 100 requests and ten times the mean of the previous 28 days.
TRAFFIC_SPIKES_DAILY = """
WITH d AS (SELECT CAST(date AS DATE) AS date, ip_address, count(*) AS value FROM user_logs_archive GROUP BY 1, 2)
SELECT a.date, a.ip_address, CAST(a.value AS BIGINT) AS value,
       CAST(coalesce((SELECT sum(b.value) FROM d b WHERE b.ip_address = a.ip_address
                      AND b.date BETWEEN a.date - 28 AND a.date - 1), 0) AS DOUBLE) / 28 AS baseline
FROM d a WHERE a.value >= 100 AND a.value >= 10 * baseline"""

# Daily top five clients without bot-labelled ones.
HUMAN_TOP_IPS_DAILY = _top_daily(
    "ip_address",
    source="(SELECT * FROM user_logs_archive WHERE ip_address NOT IN "
    "(SELECT ip_address FROM client_labels WHERE is_bot))",
)

# Per day: requests by label.
BOT_TRAFFIC_SHARE_DAILY = """
SELECT date, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE l.is_bot) AS BIGINT) AS bot_requests,
       CAST(count(*) FILTER (WHERE NOT l.is_bot) AS BIGINT) AS human_requests,
       CAST(count(*) FILTER (WHERE l.is_bot IS NULL) AS BIGINT) AS unlabelled_requests,
       CAST(count(*) FILTER (WHERE l.is_bot) AS DOUBLE) / count(*) AS bot_share
FROM user_logs_archive a LEFT JOIN client_labels l USING (ip_address) GROUP BY date"""

# Five busiest clients per day and device class.
TOP_IPS_BY_DEVICE_DAILY = """
SELECT date, device, ip_address, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY date, device ORDER BY value DESC, ip_address) AS rank
  FROM (SELECT date, device, ip_address, CAST(count(*) AS BIGINT) AS value
        FROM user_logs_archive GROUP BY 1, 2, 3)
) WHERE rank <= 5"""

# Requests per day and status; per day and verb; error shares per day.
STATUS_COUNTS_DAILY = """
SELECT date, status, CAST(count(*) AS BIGINT) AS value FROM user_logs_archive GROUP BY 1, 2"""
VERB_COUNTS_DAILY = """
SELECT date, http_verb, CAST(count(*) AS BIGINT) AS value FROM user_logs_archive GROUP BY 1, 2"""
ERROR_SHARE_DAILY = """
SELECT date, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status LIKE '4%') AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE status LIKE '5%') AS BIGINT) AS server_errors,
       CAST(count(*) FILTER (WHERE status LIKE '4%') AS DOUBLE) / count(*) AS client_error_share,
       CAST(count(*) FILTER (WHERE status LIKE '5%') AS DOUBLE) / count(*) AS server_error_share
FROM user_logs_archive GROUP BY date"""

# Five paths per day and status class.
TOP_PATHS_BY_STATUS_CLASS_DAILY = """
SELECT date, status_class, path, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY date, status_class ORDER BY value DESC, path) AS rank
  FROM (SELECT date,
               CASE WHEN substr(status, 1, 1) IN ('2', '3', '4', '5') THEN substr(status, 1, 1) || 'xx'
                    ELSE 'other' END AS status_class,
               path, CAST(count(*) AS BIGINT) AS value
        FROM user_logs_archive GROUP BY 1, 2, 3)
) WHERE rank <= 5"""

# Etags stored under more than one key.
REPEATED_LOG_OBJECTS = """
SELECT etag, CAST(count(*) AS BIGINT) AS objects, list_sort(list(DISTINCT object_key)) AS keys
FROM log_objects GROUP BY etag HAVING count(*) >= 2"""

_OBJECT_HOURS = """
SELECT *, make_timestamptz(CAST(substr(stamp, 1, 4) AS INT), CAST(substr(stamp, 5, 2) AS INT),
                           CAST(substr(stamp, 7, 2) AS INT), CAST(substr(stamp, 10, 2) AS INT), 0, 0, 'UTC') AS hour
FROM (SELECT *, regexp_extract(regexp_extract(object_key, '[^/]*$'), '[0-9]{8}T[0-9]{2}') AS stamp FROM log_objects)
WHERE stamp <> '' AND NOT regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[_.]')"""

# Objects uploaded more than a day after the end of their hour.
LATE_OBJECTS = f"""
SELECT object_key, hour, last_modified,
       CAST(epoch_us(last_modified) - epoch_us(hour) - 3600000000 AS DOUBLE) / 3600000000 AS delay_hours
FROM ({_OBJECT_HOURS})
WHERE epoch_us(last_modified) - epoch_us(hour) - 3600000000 > 24 * 3600000000"""

# Per server, hours between its first and last object with no object.
MISSING_OBJECT_HOURS = f"""
WITH h AS (SELECT DISTINCT server, hour FROM ({_OBJECT_HOURS})),
     span AS (SELECT server, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY server),
     every AS (SELECT server, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span)
SELECT server, hour FROM every EXCEPT SELECT server, hour FROM h"""

# Lines of the visible '.gz' objects under 'logs/'.
READ_GZIP_LOGS = """
SELECT file, line_no, value FROM access_lines
WHERE starts_with(file, 'logs/') AND ends_with(regexp_extract(file, '[^/]*$'), '.gz')
  AND NOT regexp_matches(regexp_extract(file, '[^/]*$'), '^[_.]')"""


# -- raw lines ------------------------------------------------------------------------
# The parser restated in RE2 (DuckDB's engine): whitespace is Unicode whitespace plus
# U+001C-U+001F, \p{Nd} stands where the timestamp rules accept any decimal digit, and
# the offset's optional colons must be used consistently (two alternatives, since RE2
# has no back-references).
_W = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_T = "[^" + _W[1:]
_D = r"\p{Nd}"
_LINE = (
    rf"^({_T}+){_W}+({_T}+){_W}+({_T}+){_W}+\[([^\]]+)\]{_W}+" + '"([^"]*)"' + rf"{_W}+({_D}{{3}}){_W}+({_T}+){_W}+"
    + '"([^"]*)"' + rf"{_W}+" + '"([^"]*)"'
)
_TS = (
    rf"^(3[01]|[12]{_D}|0[1-9]|[1-9]| [1-9])/((?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))/({_D}{{4}})"
    rf":(2[0-3]|[01]{_D}|{_D}):([0-5]{_D}|{_D}):([0-5]{_D}|{_D}){_W}+"
    rf"(Z|[+-]{_D}{{2}}(?::[0-5]{_D}(?::[0-5]{_D}(?:\.{_D}{{1,6}})?)?|[0-5]{_D}(?:[0-5]{_D}(?:\.{_D}{{1,6}})?)?))$"
)
_VERB = rf"^{_W}*({_T}+)"
_PATH = rf"^{_W}*{_T}+{_W}+({_T}+)"


def _ascii(x: str) -> str:
    return f"translate({x}, '{NON_ASCII_DIGITS}', '{NON_ASCII_DIGIT_VALUES}')"


# Every raw line with the nine fields, its written day, hour, UTC instant and the
# reason it is dropped (NULL when the cleaning keeps it).
LINES_DATED = f"""(
WITH p AS (
  SELECT file, line_no, value,
         coalesce(regexp_matches(value, '{_LINE}'), FALSE) AS matched,
         regexp_extract(value, '{_LINE}',
           ['client', 'identity', 'user', 'timestamp', 'request', 'status', 'size', 'referrer', 'user_agent']) AS f
  FROM access_lines),
f AS (
  SELECT file, line_no, value, matched,
         CASE WHEN matched THEN f.client END AS client, CASE WHEN matched THEN f.identity END AS identity,
         CASE WHEN matched THEN f.user END AS "user", CASE WHEN matched THEN f.timestamp END AS timestamp,
         CASE WHEN matched THEN f.request END AS request, CASE WHEN matched THEN f.status END AS status,
         CASE WHEN matched THEN f.size END AS size, CASE WHEN matched THEN f.referrer END AS referrer,
         CASE WHEN matched THEN f.user_agent END AS user_agent
  FROM p),
t AS (
  SELECT *, coalesce(regexp_matches(timestamp, '{_TS}'), FALSE) AS ts_ok,
         regexp_extract(timestamp, '{_TS}', ['d', 'mon', 'y', 'h', 'mi', 's', 'z']) AS t
  FROM f),
v AS (
  SELECT *, {_ascii("replace(t.z, ':', '')")} AS z,
         CAST({_ascii("trim(t.d)")} AS INTEGER) AS dd,
         (instr('janfebmaraprmayjunjulaugsepoctnovdec', lower(t.mon)) + 2) // 3 AS mm,
         CAST({_ascii("t.y")} AS INTEGER) AS yy,
         CAST({_ascii("t.h")} AS INTEGER) AS hh, CAST({_ascii("t.mi")} AS INTEGER) AS mi,
         CAST({_ascii("t.s")} AS INTEGER) AS ss
  FROM t WHERE ts_ok
  UNION ALL BY NAME
  SELECT * FROM t WHERE NOT ts_ok),
w AS (
  SELECT *, CASE WHEN ts_ok AND yy > 0 AND (z = 'Z' OR CAST(substr(z, 2, 2) AS INTEGER) < 24)
                 THEN try(make_date(yy, mm, dd)) END AS log_day
  FROM v)
SELECT file, line_no, value, matched, client, identity, "user", timestamp, request, status, size, referrer, user_agent,
       log_day,
       CASE WHEN matched THEN coalesce(strftime(log_day, '%Y-%m-%d'), 'other') END AS date,
       CASE WHEN log_day IS NOT NULL THEN hh END AS hour,
       CASE WHEN log_day IS NOT NULL THEN to_timestamp(
         (log_day - DATE '1970-01-01') * 86400 + hh * 3600 + mi * 60 + ss
         - CASE WHEN z = 'Z' THEN 0 ELSE
             (CASE WHEN substr(z, 1, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(z, 2, 2) AS INTEGER) * 3600 + CAST(substr(z, 4, 2) AS INTEGER) * 60
                + coalesce(TRY_CAST(nullif(substr(z, 6, 2), '') AS INTEGER), 0)) END) END AS instant,
       CASE WHEN value IS NULL THEN 'null_line' WHEN NOT matched THEN 'no_match'
            WHEN log_day IS NULL THEN 'bad_timestamp' END AS reason,
       coalesce(nullif(regexp_extract(request, '{_VERB}', 1), ''), 'other') AS http_verb,
       coalesce(nullif(regexp_extract(request, '{_PATH}', 1), ''), 'other') AS path,
       CASE WHEN contains(lower(user_agent), 'mobile') THEN 'mobile'
            WHEN contains(lower(user_agent), 'tablet') THEN 'tablet'
            WHEN contains(lower(user_agent), 'web') THEN 'desktop' ELSE 'other' END AS device
FROM w)"""

_KEPT = f"(SELECT * FROM {LINES_DATED} WHERE reason IS NULL)"
_CLEAN_COLUMNS = "client AS ip_address, http_verb, path, date, device, status"

# Each raw line with its nine fields.
PARSE_ACCESS_LINES = f"""
SELECT file, line_no, matched, client, identity, "user", timestamp, request, status, size, referrer, user_agent
FROM {LINES_DATED}"""
# Matched lines: timestamp and written day; request parts; device class.
LOG_DATE = f"SELECT file, line_no, timestamp AS log_timestamp, date FROM {LINES_DATED} WHERE matched"
REQUEST_PARTS = f"SELECT file, line_no, request, http_verb, path FROM {LINES_DATED} WHERE matched"
DEVICE_TYPE = f"SELECT file, line_no, user_agent, device FROM {LINES_DATED} WHERE matched"
# The cleaned requests and the dropped lines.
CLEAN_ACCESS_LOGS = f"SELECT {_CLEAN_COLUMNS} FROM {_KEPT}"
QUARANTINE_BAD_LINES = f"SELECT file, line_no, value, reason FROM {LINES_DATED} WHERE reason IS NOT NULL"
# Per object: lines read, kept and dropped by reason.
PARSE_QUALITY_BY_OBJECT = f"""
SELECT file, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE reason = 'null_line') AS BIGINT) AS null_lines,
       CAST(count(*) FILTER (WHERE reason = 'no_match') AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE reason = 'bad_timestamp') AS BIGINT) AS bad_timestamp
FROM {LINES_DATED} GROUP BY file"""
# Kept requests and numeric bytes per day; per day and written hour.
BYTES_SERVED_DAILY = f"""
SELECT date, CAST(count(*) AS BIGINT) AS requests,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(size, '[0-9]{{1,18}}') THEN CAST(size AS BIGINT) END), 0) AS BIGINT) AS bytes
FROM {_KEPT} GROUP BY date"""
HOURLY_REQUEST_COUNTS = f"""
SELECT date, CAST(hour AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS value FROM {_KEPT} GROUP BY 1, 2"""
# Five referrers and five agents per day.
TOP_REFERRERS_DAILY = _top_daily("referrer", _KEPT, "referrer NOT IN ('-', '')")
TOP_USER_AGENTS_DAILY = f"""
SELECT date, user_agent,
       CASE WHEN contains(lower(user_agent), 'mobile') THEN 'mobile' WHEN contains(lower(user_agent), 'tablet') THEN 'tablet'
            WHEN contains(lower(user_agent), 'web') THEN 'desktop' ELSE 'other' END AS device, value, rank
FROM ({_top_daily("user_agent", _KEPT)})"""
# Kept requests per day and referring host.
REFERRER_DOMAINS_DAILY = f"""
SELECT date,
       CASE WHEN referrer IN ('-', '') THEN 'direct'
            WHEN regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) <> ''
            THEN lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1))
            ELSE 'other' END AS referrer_host,
       CAST(count(*) AS BIGINT) AS value
FROM {_KEPT} GROUP BY 1, 2"""
# Kept requests per edge server and day.
SERVER_DAILY_VOLUME = f"""
SELECT o.server, k.date, CAST(count(*) AS BIGINT) AS value
FROM {_KEPT} k LEFT JOIN log_objects o ON o.object_key = k.file GROUP BY 1, 2"""
# Per object with an hour in its name: kept, late and the worst lateness.
LATE_LINES_BY_OBJECT = f"""
WITH h AS (
  SELECT file, instant, regexp_extract(regexp_extract(file, '[^/]*$'), '([0-9]{{8}})T([0-9]{{2}})', ['d', 'h']) AS s
  FROM {_KEPT}),
hh AS (
  SELECT file, epoch(instant) AS t,
         epoch(try(make_timestamptz(CAST(substr(s.d, 1, 4) AS INT), CAST(substr(s.d, 5, 2) AS INT),
                                    CAST(substr(s.d, 7, 2) AS INT), CAST(s.h AS INT), 0, 0, 'UTC'))) AS hour_t
  FROM h WHERE s.d <> '')
SELECT file, CAST(count(*) AS BIGINT) AS kept, CAST(count(*) FILTER (WHERE hour_t > t) AS BIGINT) AS late,
       CAST(max(CASE WHEN hour_t > t THEN hour_t - t END) AS BIGINT) AS max_lateness_seconds
FROM hh WHERE hour_t IS NOT NULL GROUP BY file"""
# Texts seen in two or more rows.
DUPLICATE_LINES = """
SELECT value, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT file) AS BIGINT) AS objects
FROM access_lines WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""
# Cleaning without re-uploaded copies.
CLEAN_UNIQUE_OBJECTS = f"""
SELECT {_CLEAN_COLUMNS} FROM {_KEPT}
WHERE file NOT IN (SELECT object_key FROM log_objects o
                   WHERE object_key <> (SELECT min(object_key) FROM log_objects p WHERE p.etag = o.etag))"""
# The archive with every date the cleaned lines cover replaced by them.
MERGE_CLEANED_INTO_ARCHIVE = f"""
SELECT * FROM user_logs_archive WHERE date NOT IN (SELECT date FROM {_KEPT})
UNION ALL
SELECT {_CLEAN_COLUMNS} FROM {_KEPT}"""
# The four reports over the cleaned raw lines.
END_TO_END_LOG_REPORTS = _reports_union(f"(SELECT {_CLEAN_COLUMNS} FROM {_KEPT})")
# Report periods the cleaned lines' dates can change, over the merged archive.
REFRESH_REPORTS_FOR_NEW_DATES = f"""
WITH d AS (SELECT DISTINCT CAST(date AS DATE) AS d FROM {_KEPT})
SELECT * FROM ({_reports_union(f"({MERGE_CLEANED_INTO_ARCHIVE})")}) r
WHERE (report LIKE '%daily' AND period IN (SELECT d FROM d))
   OR (report LIKE '%weekly' AND EXISTS (SELECT 1 FROM d WHERE r.period BETWEEN d.d AND d.d + 6))"""
# Lines of visible '.gz' objects uploaded at or before the latest upload, cleaned.
INCREMENTAL_CLEAN_NEW_OBJECTS = f"""
SELECT {_CLEAN_COLUMNS} FROM {_KEPT}
WHERE file IN (SELECT object_key FROM log_objects
               WHERE ends_with(regexp_extract(object_key, '[^/]*$'), '.gz')
                 AND NOT regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[_.]'))"""
# Client sessions split by more than 30 minutes of silence.
CLIENT_SESSIONS = f"""
WITH r AS (SELECT client AS ip_address, instant, path FROM {_KEPT}),
g AS (SELECT *, CASE WHEN lag(instant) OVER (PARTITION BY ip_address ORDER BY instant) IS NULL
                       OR epoch(instant) - epoch(lag(instant) OVER (PARTITION BY ip_address ORDER BY instant)) > 1800
                     THEN 1 ELSE 0 END AS new FROM r),
s AS (SELECT *, sum(new) OVER (PARTITION BY ip_address ORDER BY instant ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip_address, min(instant) AS session_start, max(instant) AS session_end,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT path) AS BIGINT) AS distinct_paths
FROM s GROUP BY ip_address, sid"""
# Kept requests per UTC event hour; requests and 5xx per five-minute window.
STREAMING_HOURLY_EVENT_COUNTS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, instant) AS window_start, CAST(count(*) AS BIGINT) AS value FROM {_KEPT} GROUP BY 1"""
STREAMING_ERROR_RATE_5MIN = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, instant) AS window_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status LIKE '5%') AS BIGINT) AS server_errors,
       CAST(count(*) FILTER (WHERE status LIKE '5%') AS DOUBLE) / count(*) AS error_share
FROM {_KEPT} GROUP BY 1"""
# Each (file, line_no) once.
STREAMING_DEDUP_ROWS = "SELECT DISTINCT file, line_no, value FROM access_lines"
# Counts, top five and rolling counts over the cleaned raw lines.
STREAMING_DAILY_IP_COUNTS = f"""
SELECT date, client AS ip_address, CAST(count(*) AS BIGINT) AS value FROM {_KEPT} GROUP BY 1, 2"""
STREAMING_TOP_IPS_DAILY = _top_daily("ip_address", f"(SELECT {_CLEAN_COLUMNS} FROM {_KEPT})")
STREAMING_ROLLING_IP_COUNTS = _rolling_counts("ip_address", 7, f"(SELECT {_CLEAN_COLUMNS} FROM {_KEPT})")


ORACLE_SQL = {
    "top_ips_daily": TOP_IPS_DAILY,
    "top_ips_weekly": TOP_IPS_WEEKLY,
    "top_devices_daily": TOP_DEVICES_DAILY,
    "top_devices_weekly": TOP_DEVICES_WEEKLY,
    "top_paths_daily": TOP_PATHS_DAILY,
    "top_paths_weekly": TOP_PATHS_WEEKLY,
    "top_ips_rolling_30d": TOP_IPS_ROLLING_30D,
    "top_not_found_paths_daily": TOP_NOT_FOUND_PATHS_DAILY,
    "calculate_metrics": REPORTS_UNION,
    "backfill_reports_range": REPORTS_UNION_FEBRUARY_2024,
    "daily_ip_counts": DAILY_IP_COUNTS,
    "busy_clients_daily": BUSY_CLIENTS_DAILY,
    "rolling_ip_counts": ROLLING_IP_COUNTS,
    "distinct_clients_daily": DISTINCT_CLIENTS_DAILY,
    "distinct_clients_weekly": DISTINCT_CLIENTS_WEEKLY,
    "client_first_last_seen": CLIENT_FIRST_LAST_SEEN,
    "new_clients_daily": NEW_CLIENTS_DAILY,
    "traffic_spikes_daily": TRAFFIC_SPIKES_DAILY,
    "human_top_ips_daily": HUMAN_TOP_IPS_DAILY,
    "bot_traffic_share_daily": BOT_TRAFFIC_SHARE_DAILY,
    "top_ips_by_device_daily": TOP_IPS_BY_DEVICE_DAILY,
    "top_paths_by_status_class_daily": TOP_PATHS_BY_STATUS_CLASS_DAILY,
    "referrer_domains_daily": REFERRER_DOMAINS_DAILY,
    "status_counts_daily": STATUS_COUNTS_DAILY,
    "verb_counts_daily": VERB_COUNTS_DAILY,
    "error_share_daily": ERROR_SHARE_DAILY,
    "repeated_log_objects": REPEATED_LOG_OBJECTS,
    "late_objects": LATE_OBJECTS,
    "missing_object_hours": MISSING_OBJECT_HOURS,
    "read_gzip_logs": READ_GZIP_LOGS,
    "parse_access_lines": PARSE_ACCESS_LINES,
    "log_date": LOG_DATE,
    "request_parts": REQUEST_PARTS,
    "device_type": DEVICE_TYPE,
    "clean_access_logs": CLEAN_ACCESS_LOGS,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES,
    "parse_quality_by_object": PARSE_QUALITY_BY_OBJECT,
    "bytes_served_daily": BYTES_SERVED_DAILY,
    "hourly_request_counts": HOURLY_REQUEST_COUNTS,
    "top_referrers_daily": TOP_REFERRERS_DAILY,
    "top_user_agents_daily": TOP_USER_AGENTS_DAILY,
    "server_daily_volume": SERVER_DAILY_VOLUME,
    "late_lines_by_object": LATE_LINES_BY_OBJECT,
    "duplicate_lines": DUPLICATE_LINES,
    "clean_unique_objects": CLEAN_UNIQUE_OBJECTS,
    "merge_cleaned_into_archive": MERGE_CLEANED_INTO_ARCHIVE,
    "end_to_end_log_reports": END_TO_END_LOG_REPORTS,
    "refresh_reports_for_new_dates": REFRESH_REPORTS_FOR_NEW_DATES,
    "incremental_clean_new_objects": INCREMENTAL_CLEAN_NEW_OBJECTS,
    "client_sessions": CLIENT_SESSIONS,
    "streaming_sessions": CLIENT_SESSIONS,
    "streaming_clean_logs": CLEAN_ACCESS_LOGS,
    "streaming_quarantine_lines": QUARANTINE_BAD_LINES,
    "streaming_hourly_event_counts": STREAMING_HOURLY_EVENT_COUNTS,
    "streaming_error_rate_5min": STREAMING_ERROR_RATE_5MIN,
    "streaming_dedup_rows": STREAMING_DEDUP_ROWS,
    "streaming_daily_ip_counts": STREAMING_DAILY_IP_COUNTS,
    "streaming_top_ips_daily": STREAMING_TOP_IPS_DAILY,
    "streaming_rolling_ip_counts": STREAMING_ROLLING_IP_COUNTS,
}
