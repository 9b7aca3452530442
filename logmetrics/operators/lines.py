"""Reports over raw lines that need fields the cleaned table drops (size, referrer,
user agent, hour, object key) and checks of the input's quality.

All start from ``cleaning.kept_lines`` (or ``classify_lines``), so a line counts here
exactly when the cleaning job keeps it, repeated rows included.
"""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.functions import logline as L
from logmetrics.operators import cleaning, metrics


def bytes_served_daily(lines: DataFrame) -> DataFrame:
    """Kept requests and the sum of their numeric sizes per written day."""
    kept = cleaning.kept_lines(lines)
    return kept.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(L.numeric_size(F.col("size"))), F.lit(0)).cast("long").alias("bytes"),
    )


def hourly_request_counts(lines: DataFrame) -> DataFrame:
    """Kept requests per written day and written hour (server-local time)."""
    kept = cleaning.kept_lines(lines, hour=True)
    return kept.groupBy("date", F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("value")
    )


def top_referrers_daily(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` referrers sending most kept requests per day ('-' and '' left out)."""
    kept = cleaning.kept_lines(lines).where(~F.col("referrer").isin("-", ""))
    return metrics.top_daily(kept, "referrer", n)


def top_user_agents_daily(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` user agents sending most kept requests per day, with device class."""
    kept = cleaning.kept_lines(lines)
    top = metrics.top_daily(kept, "user_agent", n)
    return top.select(
        "date", "user_agent", L.device_type(F.col("user_agent")).alias("device"), "value", "rank"
    )


def referrer_host(referrer):
    """The lower-cased host of a URL referrer ('direct' for '-' or empty, 'other' for
    a referrer that is not a URL with a scheme)."""
    host = F.regexp_extract(referrer, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return (
        F.when(referrer.isin("-", ""), F.lit("direct"))
        .when(host != F.lit(""), F.lower(host))
        .otherwise(F.lit("other"))
    )


def referrer_domains_daily(lines: DataFrame) -> DataFrame:
    """Kept requests per written day and referring host: which sites, apps and
    internal pages send traffic, with direct visits as their own row."""
    kept = cleaning.kept_lines(lines)
    return kept.groupBy("date", referrer_host(F.col("referrer")).alias("referrer_host")).agg(
        F.count(F.lit(1)).alias("value")
    )


def server_daily_volume(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Kept requests per edge server and written day. Lines are counted per
    (object, day) before joining the listing, so the join sees one row per pair; a
    line whose object is not listed counts under server NULL."""
    per_object = cleaning.kept_lines(lines).groupBy("file", "date").agg(F.count(F.lit(1)).alias("value"))
    listing = objects.select(F.col("object_key").alias("file"), "server")
    joined = per_object.join(listing, "file", "left")
    return joined.groupBy("server", "date").agg(F.sum("value").cast("long").alias("value"))


def late_lines_by_object(lines: DataFrame) -> DataFrame:
    """Per object with an hour in its name: kept lines, those whose request happened
    before that hour, and the worst lateness in seconds."""
    kept = cleaning.kept_lines(lines, instant=True)
    hour = L.object_hour(F.col("file"))
    lateness = F.unix_seconds(hour) - F.unix_seconds(F.col("instant"))
    with_hour = kept.select("file", lateness.alias("lateness")).where(F.col("lateness").isNotNull())
    return with_hour.groupBy("file").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("lateness") > F.lit(0)).alias("late"),
        F.max(F.when(F.col("lateness") > F.lit(0), F.col("lateness"))).cast("long").alias("max_lateness_seconds"),
    )


def _broadcast_limit(spark) -> int:
    """Largest side Spark may broadcast, in bytes (``spark.sql.autoBroadcastJoinThreshold``;
    non-positive disables broadcasting)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def duplicate_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Line texts occurring in two or more rows, with their row and object counts.

    First only two hashes of each text cross the network, to find the hashes seen
    twice. When that set is small enough to broadcast (checked against Spark's
    broadcast threshold, at 16 bytes per hash), each task keeps only the lines with
    such a hash, so unique lines (nearly all of them) are never shuffled whole; hash
    collisions only let a few more lines into the exact grouping. A larger set falls
    back to grouping all texts, which a shuffle join would cost anyway. The hash set
    is checkpointed when a checkpoint folder is set, so it is computed once.
    """
    texts = lines.where(F.col(col).isNotNull())
    hashed = texts.select("file", col, F.xxhash64(col).alias("h1"), F.hash(col).alias("h2"))
    repeated = (
        hashed.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("h1", "h2")
    )
    spark = lines.sparkSession
    if spark.sparkContext.getCheckpointDir():
        repeated = repeated.checkpoint()
    limit = _broadcast_limit(spark)
    if limit > 0 and repeated.count() * 16 <= limit:
        candidates = hashed.join(F.broadcast(repeated), ["h1", "h2"], "left_semi")
    else:
        candidates = texts
    return (
        candidates.groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("file").alias("objects"))
        .where(F.col("occurrences") >= 2)
    )


def parse_quality_by_object(lines: DataFrame) -> DataFrame:
    """Per object: lines read, kept, and dropped for each reason."""
    classified = cleaning.classify_lines(lines)
    r = F.col("reason")
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(r.isNull()).alias("kept"),
        F.count_if(r == F.lit(cleaning.REASON_NULL)).alias("null_lines"),
        F.count_if(r == F.lit(cleaning.REASON_NO_MATCH)).alias("unmatched"),
        F.count_if(r == F.lit(cleaning.REASON_BAD_TIMESTAMP)).alias("bad_timestamp"),
    )


#: Rank accuracy of the quantiles of request times: errors stay under a thousandth of the rows.
TIME_ACCURACY = 1000


def slow_pages(lines: DataFrame) -> DataFrame:
    """Timed requests per page: ``requests``, ``total_seconds`` and the times at the median,
    the 95th and the 99th percentile, which occur among them. Lines without a request time
    are left out. A page's quantiles come from mergeable summaries of fixed size, so a page
    with most requests is summed up by all tasks."""
    kept = cleaning.kept_lines(lines)
    timed = kept.select(L.page(L.request_path(F.col("request"))).alias("page"), L.request_seconds(F.col("value")).alias("seconds"))
    quantiles = F.percentile_approx(F.col("seconds").cast("double"), [0.5, 0.95, 0.99], TIME_ACCURACY)
    pages = timed.where("seconds IS NOT NULL").groupBy("page").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("seconds").cast("double").alias("total_seconds"), quantiles.alias("q")
    )
    return pages.select("page", "requests", "total_seconds", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def request_rates(lines: DataFrame) -> DataFrame:
    """Per client: the minutes with requests, and the median and 99th percentile of requests
    in such a minute (the smallest count that enough minutes do not exceed).

    Minutes with equal counts are summed up before a client's counts are put in order, so
    even a client that is always active has few rows there."""
    kept = cleaning.kept_lines(lines, instant=True)
    minute = F.floor(F.unix_seconds("instant") / 60)
    minutes = kept.groupBy(F.col("client").alias("ip_address"), minute.alias("minute")).agg(F.count(F.lit(1)).alias("rate"))
    counts = minutes.groupBy("ip_address", "rate").agg(F.count(F.lit(1)).alias("minutes"))
    client = Window.partitionBy("ip_address")
    ordered = counts.withColumn("all", F.sum("minutes").over(client)).withColumn("upto", F.sum("minutes").over(client.orderBy("rate")))
    rate = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("all"), F.col("rate")))
    return ordered.groupBy("ip_address").agg(
        F.max("all").alias("active_minutes"), rate(50).alias("median_rate"), rate(99).alias("p99_rate")
    )


def probing_clients(lines: DataFrame, threshold: int = 5, span: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Clients that asked for ``threshold`` or more different missing pages (status 404)
    within ``span``: when they first had (``first_reached``), the most pages within any such
    span, and all their probes.

    A page counts from a probe on until ``span`` has passed without another. So each client
    has a step up or down where a page comes or goes, and the running sum of the steps is the
    number of pages. It is summed by day first, so a scanner's days are worked on apart."""
    kept = cleaning.kept_lines(lines, instant=True).where("status = '404'")
    probes = kept.groupBy(
        F.col("client").alias("ip_address"), L.page(L.request_path(F.col("request"))).alias("page"), F.unix_seconds("instant").alias("at")
    ).agg(F.count(F.lit(1)).alias("n"))
    seconds, same = int(span.total_seconds()), Window.partitionBy("ip_address", "page").orderBy("at")
    new = F.coalesce(F.col("at") - F.lag("at").over(same) >= seconds, F.lit(True))
    last = F.coalesce(F.lead("at").over(same) - F.col("at") >= seconds, F.lit(True))
    step = lambda at, up, n: F.struct(at.alias("at"), F.lit(up).alias("up"), n.alias("n"))
    steps = F.array(
        F.when(F.col("new"), step(F.col("at"), 1, F.col("n"))).otherwise(step(F.col("at"), 0, F.col("n"))),
        F.when(F.col("last"), step(F.col("at") + seconds, -1, F.lit(0).cast("long"))),
    )
    moves = probes.withColumn("new", new).withColumn("last", last).select("ip_address", F.explode(F.array_compact(steps)).alias("s"))
    moves = moves.groupBy("ip_address", F.floor(F.col("s.at") / 86400).alias("day"), F.col("s.at").alias("at")).agg(
        F.sum("s.up").alias("up"), F.sum("s.n").alias("n")
    )
    day = Window.partitionBy("ip_address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moves.groupBy("ip_address", "day").agg(F.sum("up").alias("up")).select("ip_address", "day", F.coalesce(F.sum("up").over(day), F.lit(0)).alias("before"))
    within = Window.partitionBy("ip_address", "day").orderBy("at")
    pages = moves.withColumn("pages", F.sum("up").over(within)).join(days, ["ip_address", "day"]).withColumn("pages", F.col("pages") + F.col("before"))
    return pages.groupBy("ip_address").agg(
        F.timestamp_seconds(F.min(F.when(F.col("pages") >= threshold, F.col("at")))).alias("first_reached"),
        F.max("pages").alias("most_pages"), F.sum("n").alias("probes"),
    ).where("first_reached IS NOT NULL")


def product_view_sources(lines: DataFrame, prefix: str = "/p/", days: int = 7) -> DataFrame:
    """Views of each product page by the outside site or app that last brought the client, at
    most ``days`` days before (``source`` is NULL without one).

    Requests are folded by client and second first. The last source within a day and the last
    one of earlier days are found apart, so no client's history is put in order as a whole."""
    kept = cleaning.kept_lines(lines, instant=True)
    site = F.translate(F.substring_index("referrer", "/", 3), string.ascii_uppercase, string.ascii_lowercase)
    outside = F.when(site.contains("://") & (site != L.SITE_ORIGIN), site)
    path = L.request_path(F.col("request"))
    rows = kept.select(F.col("client").alias("ip_address"), F.unix_seconds("instant").alias("at"), outside.alias("site"), F.when(path.startswith(prefix), L.page(path)).alias("page"))
    rows = rows.where("site IS NOT NULL OR page IS NOT NULL")
    per_page = rows.groupBy("ip_address", "at", "page").agg(F.count(F.lit(1)).alias("views"), F.min("site").alias("site"))
    second = Window.partitionBy("ip_address", "at")
    came = F.min("site").over(second)
    per_page = per_page.withColumn("day", F.floor(F.col("at") / 86400)).withColumn("came", F.when(came.isNotNull(), F.struct("at", came.alias("site"))))
    by_day = per_page.groupBy("ip_address", "day").agg(F.max("came").alias("came"))
    before = Window.partitionBy("ip_address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select("ip_address", "day", F.max("came").over(before).alias("earlier"))
    so_far = Window.partitionBy("ip_address", "day").orderBy("at")
    views = per_page.withColumn("came", F.max("came").over(so_far)).join(by_day, ["ip_address", "day"]).where("page IS NOT NULL")
    last = F.coalesce("came", "earlier")
    source = F.when(F.col("at") - last["at"] <= days * 86400, last["site"])
    return views.groupBy("page", source.alias("source")).agg(F.sum("views").alias("views"))
