"""Client sessions: a client's requests split wherever more than ``gap`` passes
without a request.

A window over all of one client's requests would put a crawler's whole history in
one task. Instead the time axis is cut into buckets (one hour by default, so the
largest task holds one client-hour; the result does not depend on the bucket size):

1. within each (client, bucket) the requests are split into segments by the gap rule,
   in parallel across buckets, and folded to one row per (segment, path) with its
   first and last second and its request count (``segment_paths``);
2. segments (at most a few per client and bucket) are chained per client: a segment
   starts a new session when its first request comes more than ``gap`` after the
   previous segment's last;
3. session totals come from the segments, and distinct paths from the distinct
   (segment, path) rows mapped to their session (``sessions_from_segments``).

Step 1 is also the state a stream keeps: a micro-batch only re-splits the
(client, bucket) pairs it touched and re-chains the sessions near them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_DDL = "ip_address STRING, session_start TIMESTAMP, session_end TIMESTAMP, requests BIGINT, distinct_paths BIGINT"
# One row per (client, bucket, segment, path): seconds of its first and last request
# and the number of requests.
SEGMENT_PATHS_DDL = "k STRING, bucket BIGINT, seg BIGINT, p STRING, first_t BIGINT, last_t BIGINT, n BIGINT"
HOUR_SECONDS = 3600


def request_rows(
    requests: DataFrame,
    bucket_seconds: int = HOUR_SECONDS,
    key: str = "ip_address",
    time_col: str = "instant",
    path_col: str = "path",
) -> DataFrame:
    """Requests as ``k, t`` (UTC seconds), ``bucket`` and ``p``."""
    t = F.unix_seconds(F.col(time_col))
    return requests.select(
        F.col(key).alias("k"),
        t.alias("t"),
        F.floor(t / F.lit(bucket_seconds)).cast("long").alias("bucket"),
        F.col(path_col).alias("p"),
    )


def segment_paths(rows: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Split each (client, bucket)'s requests into segments by the gap rule and fold
    them to one row per (segment, path). Requests for one path in one second are counted
    before the window, so a client's busiest hour reaches its task as counts. The window's
    partitioning (client, bucket) already groups the last aggregate."""
    rows = rows.groupBy("k", "bucket", "t", "p").agg(F.count(F.lit(1)).alias("n"))
    w_bucket = Window.partitionBy("k", "bucket").orderBy("t")
    prev = F.lag("t").over(w_bucket)
    starts = rows.withColumn(
        "new_seg", F.when(prev.isNull() | ((F.col("t") - prev) > F.lit(gap_seconds)), 1).otherwise(0)
    )
    segmented = starts.withColumn(
        "seg",
        F.sum("new_seg").over(w_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"),
    )
    return segmented.groupBy("k", "bucket", "seg", "p").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.sum("n").alias("n")
    )


def sessions_from_segments(per_path: DataFrame, gap_seconds: int = 30 * 60, key: str = "ip_address") -> DataFrame:
    """Chain segments into sessions: ``key, session_start, session_end, requests,
    distinct_paths``."""
    segments = per_path.groupBy("k", "bucket", "seg").agg(
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.sum("n").alias("n")
    )
    w_key = Window.partitionBy("k").orderBy("first_t", "bucket", "seg")
    prev_end = F.max("last_t").over(w_key.rowsBetween(Window.unboundedPreceding, -1))
    chained = segments.withColumn(
        "new_session",
        F.when(prev_end.isNull() | ((F.col("first_t") - prev_end) > F.lit(gap_seconds)), 1).otherwise(0),
    ).withColumn(
        "session",
        F.sum("new_session").over(w_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    totals = chained.groupBy("k", "session").agg(
        F.min("first_t").alias("start_t"), F.max("last_t").alias("end_t"), F.sum("n").alias("requests")
    )
    seg_to_session = chained.select("k", "bucket", "seg", "session")
    paths = (
        per_path.select("k", "bucket", "seg", "p")
        .join(seg_to_session, ["k", "bucket", "seg"])
        .select("k", "session", "p")
        .distinct()
        .groupBy("k", "session")
        .agg(F.count(F.lit(1)).alias("distinct_paths"))
    )
    return totals.join(paths, ["k", "session"]).select(
        F.col("k").alias(key),
        F.timestamp_seconds("start_t").alias("session_start"),
        F.timestamp_seconds("end_t").alias("session_end"),
        F.col("requests").cast("long").alias("requests"),
        F.col("distinct_paths").cast("long").alias("distinct_paths"),
    )


def _with_hours(found: DataFrame, margin_seconds: int = 0) -> DataFrame:
    """Sessions once for each hour bucket they reach, widened by a margin on both sides."""
    first, last = F.unix_seconds("session_start") - margin_seconds, F.unix_seconds("session_end") + margin_seconds
    hour = lambda t: F.floor(t / F.lit(HOUR_SECONDS)).cast("long")
    return found.withColumn("bucket", F.explode(F.sequence(hour(first), hour(last))))


def sessions_near(found: DataFrame, touched: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """The sessions that requests in the ``touched`` hours (``k, bucket``) may extend or
    merge: those within the gap of such an hour."""
    hours = touched.select(F.col("k").alias("ip_address"), "bucket")
    near = _with_hours(found, gap_seconds).join(hours, ["ip_address", "bucket"], "left_semi")
    return near.select(*found.columns).distinct()


def segments_of(per_path: DataFrame, touched: DataFrame, found: DataFrame) -> DataFrame:
    """The segment rows of the ``touched`` hours and of the sessions in ``found``."""
    spans = _with_hours(found).select(
        F.col("ip_address").alias("k"), "bucket", F.unix_seconds("session_start").alias("from_t"), F.unix_seconds("session_end").alias("to_t")
    )
    whole = touched.select("k", "bucket", F.lit(None).cast("long").alias("from_t"), F.lit(None).cast("long").alias("to_t"))
    s, w = per_path.alias("s"), spans.unionByName(whole).alias("w")
    inside = F.col("w.from_t").isNull() | F.col("s.first_t").between(F.col("w.from_t"), F.col("w.to_t"))
    return s.join(w, (F.col("s.k") == F.col("w.k")) & (F.col("s.bucket") == F.col("w.bucket")) & inside, "left_semi")


def sessionize(
    requests: DataFrame,
    gap_seconds: int = 30 * 60,
    bucket_seconds: int = HOUR_SECONDS,
    key: str = "ip_address",
    time_col: str = "instant",
    path_col: str = "path",
    materialize: bool = True,
) -> DataFrame:
    """Sessions of ``requests`` (one row per request with ``key``, ``time_col`` and
    ``path_col``): ``key, session_start, session_end, requests, distinct_paths``.

    With ``materialize`` and a checkpoint folder set on the session, the per-segment
    aggregate is checkpointed there (a Spark job runs at call time), so the requests
    are scanned once for both the session totals and the distinct paths."""
    rows = request_rows(requests, bucket_seconds, key, time_col, path_col)
    per_path = segment_paths(rows, gap_seconds)
    if materialize and requests.sparkSession.sparkContext.getCheckpointDir():
        per_path = per_path.checkpoint()
    return sessions_from_segments(per_path, gap_seconds, key)
