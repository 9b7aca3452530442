"""From raw access-log lines to the cleaned request table ``user_logs``.

The line is parsed once per row. Each expensive step (the line pattern, the timestamp
pattern) is evaluated inside ``explode(array(...))``: a generator's output is a plain
attribute, so Catalyst can neither inline the regex into later projections nor copy it
into filters pushed below them. Without that, a filter on ``date`` would be pushed
under the projection and run the whole parse twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.functions import logline as L

USER_LOGS_COLUMNS = ("ip_address", "http_verb", "path", "date", "device", "status")
USER_LOGS_DDL = ", ".join(f"{c} STRING" for c in USER_LOGS_COLUMNS)

REASON_NULL = "null_line"
REASON_NO_MATCH = "no_match"
REASON_BAD_TIMESTAMP = "bad_timestamp"

_PARTS = "__line_parts"
_TPARTS = "__ts_parts"
_DATE = "__log_day"


def _once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Append ``expr`` as column ``name``, evaluated exactly once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def parse_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Every input row with ``matched`` and the nine fields of the combined layout.

    ``matched`` is never NULL; the fields are NULL when it is false and otherwise the
    captured text, unchanged.
    """
    df = _once(lines, L.line_parts(F.col(col)), _PARTS)
    parts = F.col(_PARTS)
    matched = L.parts_matched(parts)
    fields = [F.when(matched, F.get(parts, i)).alias(name) for i, name in enumerate(L.LINE_FIELDS)]
    return df.select(*[F.col(c) for c in lines.columns], matched.alias("matched"), *fields)


def with_log_date(parsed: DataFrame, hour: bool = False, instant: bool = False) -> DataFrame:
    """Add ``log_day`` (DATE, NULL for an invalid timestamp) and ``date`` (its
    'yyyy-MM-dd' text, 'other' when invalid, NULL when the line did not match) to the
    output of ``parse_lines``. Optionally add the written ``hour`` and the UTC
    ``instant`` of the request."""
    df = _once(parsed, L.timestamp_parts(F.col("timestamp")), _TPARTS)
    df = _once(df, L.date_from_parts(F.col(_TPARTS)), _DATE)
    extra = []
    if hour:
        extra.append(F.when(F.col(_DATE).isNotNull(), L.hour_from_parts(F.col(_TPARTS))).alias("hour"))
    if instant:
        extra.append(L.instant_from_parts(F.col(_TPARTS), F.col(_DATE)).alias("instant"))
    return df.select(
        *[F.col(c) for c in parsed.columns],
        F.col(_DATE).alias("log_day"),
        F.when(F.col("matched"), L.date_text(F.col(_DATE))).alias("date"),
        *extra,
    )


def classify_lines(
    lines: DataFrame, col: str = "value", hour: bool = False, instant: bool = False
) -> DataFrame:
    """Parse and date every line and add ``reason``: NULL for a line the cleaning keeps,
    else 'null_line', 'no_match' or 'bad_timestamp'."""
    df = with_log_date(parse_lines(lines, col), hour=hour, instant=instant)
    reason = (
        F.when(F.col(col).isNull(), F.lit(REASON_NULL))
        .when(~F.col("matched"), F.lit(REASON_NO_MATCH))
        .when(F.col("log_day").isNull(), F.lit(REASON_BAD_TIMESTAMP))
    )
    return df.withColumn("reason", reason)


def kept_lines(
    lines: DataFrame, col: str = "value", hour: bool = False, instant: bool = False
) -> DataFrame:
    """The lines the cleaning keeps, with their parsed fields, ``log_day`` and ``date``
    (and optionally ``hour`` and ``instant``); repeated rows stay."""
    return classify_lines(lines, col, hour=hour, instant=instant).where(F.col("reason").isNull())


def user_log_columns(parsed: DataFrame) -> list[Column]:
    """The six ``user_logs`` columns from parsed and dated lines."""
    return [
        F.col("client").alias("ip_address"),
        L.request_verb(F.col("request")).alias("http_verb"),
        L.request_path(F.col("request")).alias("path"),
        F.col("date"),
        L.device_type(F.col("user_agent")).alias("device"),
        F.col("status"),
    ]


def to_user_logs(kept: DataFrame) -> DataFrame:
    """Project kept lines to the ``user_logs`` layout."""
    return kept.select(*user_log_columns(kept))


def drop_invalid(df: DataFrame) -> DataFrame:
    """Drop rows with no date (the line did not match) or the date 'other'."""
    return df.where(F.col("date").isNotNull() & (F.col("date") != F.lit("other")))


def clean_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Raw lines to cleaned requests: one row per kept line, nothing de-duplicated.

    The date is the day as the server wrote it; a line is kept when it has the
    combined layout and a valid timestamp.
    """
    return to_user_logs(kept_lines(lines, col))


def quarantine_lines(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Every line the cleaning drops, unchanged, with the reason it was dropped."""
    keep = tuple(c for c in keep if c in lines.columns)
    return (
        classify_lines(lines, col)
        .where(F.col("reason").isNotNull())
        .select(*keep, F.col(col), "reason")
    )


def log_dates(lines: DataFrame, col: str = "value") -> DataFrame:
    """Matched lines with their timestamp field and its written day (or 'other')."""
    return (
        with_log_date(parse_lines(lines, col))
        .where(F.col("matched"))
    )


def select_gzip_objects(lines: DataFrame, prefix: str = "logs/", col: str = "file") -> DataFrame:
    """Rows whose object key starts with ``prefix`` and names a visible '.gz' object."""
    key = F.col(col)
    return lines.where(key.startswith(prefix) & L.is_gzip_object(key))
