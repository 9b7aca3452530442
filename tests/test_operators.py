"""Single operators: SQL view, invalid-row filter, count threshold, date spine,
static and dynamic partition overwrite, and the duplicate search without broadcast."""

import datetime as dt

from pyspark.sql import functions as F

import compare
from logmetrics.operators import cleaning, lines, metrics
from logmetrics.sources import storage, tables


def test_sql_view_gives_the_same_daily_counts(spark, sf001):
    archive = tables.load(spark, sf001, "user_logs_archive")
    storage.register_logs(archive, "user_logs")
    by_sql = spark.sql("SELECT date, ip_address, count(*) AS value FROM user_logs GROUP BY date, ip_address")
    assert compare.spark_rows(by_sql)[1] == compare.spark_rows(metrics.daily_counts(archive, "ip_address"))[1]


def test_drop_invalid_and_to_user_logs(spark):
    rows = [("a", "GET", "/", "2024-01-01", "other", "200"), ("b", "GET", "/", "other", "other", "200"),
            ("c", "GET", "/", None, "other", "200")]
    df = spark.createDataFrame(rows, cleaning.USER_LOGS_DDL)
    assert [r.ip_address for r in cleaning.drop_invalid(df).collect()] == ["a"]


def test_count_threshold_only_removes_rows(spark, sf001):
    archive = tables.load(spark, sf001, "user_logs_archive")
    all_rows = compare.spark_rows(metrics.daily_counts(archive, "ip_address"))[1]
    for threshold in (2, 5, 20):
        kept = compare.spark_rows(metrics.daily_counts(archive, "ip_address", min_count=threshold))[1]
        assert kept == {r: n for r, n in all_rows.items() if r[2] >= threshold}


def test_date_spine_covers_seven_days(spark):
    df = spark.createDataFrame([("k", "2024-02-27")], "ip_address string, date string")
    days = sorted(r.timestamp for r in metrics.date_spine(df).collect())
    assert days == [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(7)]


def test_static_overwrite_drops_stale_dates_dynamic_keeps_them(spark, scratch):
    two = spark.createDataFrame([("a", "2024-01-01"), ("b", "2024-01-02")], "ip_address string, date string")
    one = spark.createDataFrame([("c", "2024-01-02")], "ip_address string, date string")
    storage.write_table(two, f"{scratch}/s", "date")
    storage.write_table(one, f"{scratch}/s", "date")
    got = storage.read_table(spark, f"{scratch}/s", "ip_address STRING, date STRING")
    assert got.columns == ["ip_address", "date"]
    assert sorted(tuple(r) for r in got.collect()) == [("c", "2024-01-02")]
    storage.write_table(two, f"{scratch}/d", "date")
    storage.write_table(one, f"{scratch}/d", "date", dynamic=True)
    got = storage.read_table(spark, f"{scratch}/d", "ip_address STRING, date STRING")
    assert sorted(tuple(r) for r in got.collect()) == [("a", "2024-01-01"), ("c", "2024-01-02")]


def test_duplicate_search_without_broadcast_gives_the_same_rows(spark, sf001):
    data = tables.load(spark, sf001, "access_lines")
    with_broadcast = compare.spark_rows(lines.duplicate_lines(data))[1]
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        without = compare.spark_rows(lines.duplicate_lines(data))[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert with_broadcast == without and len(without) > 0


def test_cleaning_is_independent_of_partitioning_and_time_zone(spark, sf001):
    data = tables.load(spark, sf001, "access_lines")
    base = compare.spark_rows(cleaning.clean_lines(data))[1]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        moved = compare.spark_rows(cleaning.clean_lines(data.repartition(7, F.rand(3))))[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert moved == base
