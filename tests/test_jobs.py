"""Storage round trips and the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from logmetrics.functions import logline as L
from logmetrics.operators import cleaning, metrics
from logmetrics.plans import jobs, maintenance
from logmetrics.sources import storage, tables


def test_clean_job_replaces_whole_table(spark, sf001, scratch):
    lines = tables.load(spark, sf001, "access_lines")
    out = f"{scratch}/user_logs"
    jobs.run_clean(spark, "in", out, lines=lines)
    first = jobs.read_user_logs(spark, out)
    assert first.columns == list(cleaning.USER_LOGS_COLUMNS)
    assert compare.spark_rows(first)[1] == compare.spark_rows(cleaning.clean_lines(lines))[1]
    one_day = lines.where(F.col("file").contains("/2024/03/05/"))
    jobs.run_clean(spark, "in", out, lines=one_day)
    dates = {r.date for r in jobs.read_user_logs(spark, out).select("date").distinct().collect()}
    assert dates == {r.date for r in cleaning.clean_lines(one_day).select("date").distinct().collect()}


def test_jobs_need_locations(spark):
    with pytest.raises(ValueError):
        jobs.run_clean(spark, "", "/x")
    with pytest.raises(ValueError):
        jobs.run_metrics(spark, "/x", None)


def test_metrics_job_round_trip_and_empty_input(spark, sf001, scratch):
    archive_path = f"{sf001}/user_logs_archive.parquet"
    jobs.run_metrics(spark, archive_path, f"{scratch}/r")
    stored = metrics.union_reports(jobs.read_reports(spark, f"{scratch}/r"))
    direct = metrics.report_union(jobs.read_user_logs(spark, archive_path))
    assert compare.spark_rows(stored)[1] == compare.spark_rows(direct)[1]
    for name, df in jobs.read_reports(spark, f"{scratch}/r").items():
        assert df.columns == [c.split()[0] for c in metrics.REPORT_DDL[name].split(", ")]
    empty = f"{scratch}/empty_logs"
    storage.write_table(spark.createDataFrame([], cleaning.USER_LOGS_DDL), empty, "date")
    jobs.run_metrics(spark, empty, f"{scratch}/e")
    for df in jobs.read_reports(spark, f"{scratch}/e").values():
        assert df.count() == 0


def test_pipeline_stops_when_cleaning_fails(spark, scratch):
    with pytest.raises(Exception):
        jobs.run_pipeline(spark, f"{scratch}/does-not-exist", f"{scratch}/c", f"{scratch}/r")
    assert not os.path.exists(f"{scratch}/r")


def test_read_gzip_logs_from_files(spark, scratch):
    import gzip

    root = scratch
    os.makedirs(f"{root}/sub")
    os.makedirs(f"{root}/_x/a b+c%20[1]")
    # made-up file content with mixed line endings and an invalid UTF-8 byte
    body = "line one\r\nline two\n\nlast\xff".encode("latin-1")
    for name in ("b.gz", "sub/c.gz", "_x/a b+c%20[1]/é.gz", "_d.gz", "sub/.e.gz", "f.GZ"):
        with gzip.open(f"{root}/{name}", "wb") as fh:
            fh.write(body)
    with open(f"{root}/a.log", "w") as fh:
        fh.write("plain\n")
    got = storage.read_gzip_logs(spark, root).collect()
    assert sorted({r.file for r in got}) == ["_x/a b+c%20[1]/é.gz", "b.gz", "sub/c.gz"]
    per_file = sorted((r.line_no, r.value) for r in got if r.file == "b.gz")
    assert per_file == [(1, "line one"), (2, "line two"), (3, ""), (4, "last�")]
    plain = storage.read_logs(spark, root).collect()
    assert {r.value for r in plain} >= {"plain", "line one"}


def test_incremental_clean_in_steps_equals_one_go(spark, sf001, scratch):
    import datetime as dt

    lines = tables.load(spark, sf001, "access_lines")
    objects = tables.load(spark, sf001, "log_objects")
    maintenance.run_incremental_clean(spark, lines, objects, f"{scratch}/one/t", f"{scratch}/one/p")
    whole = maintenance.read_incremental_table(spark, f"{scratch}/one/t", f"{scratch}/one/p")
    cuts = [dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc), dt.datetime(2024, 4, 25, tzinfo=dt.timezone.utc), None]
    t, p = f"{scratch}/steps/t", f"{scratch}/steps/p"
    for cut in cuts:
        maintenance.run_incremental_clean(spark, lines, objects, t, p, until=cut)
        # a restart with the same range finds nothing new
        assert maintenance.run_incremental_clean(spark, lines, objects, t, p, until=cut) is None
    steps = maintenance.read_incremental_table(spark, t, p)
    assert compare.spark_rows(steps)[1] == compare.spark_rows(whole)[1]
    selected = objects.where(L.is_gzip_object(F.col("object_key"))).select(F.col("object_key").alias("file"))
    expected = cleaning.clean_lines(lines.join(selected, "file", "left_semi"))
    assert compare.spark_rows(whole)[1] == compare.spark_rows(expected)[1]


def test_interrupted_batch_is_rewritten_not_doubled(spark, sf001, scratch):
    lines = tables.load(spark, sf001, "access_lines")
    objects = tables.load(spark, sf001, "log_objects")
    t, p = f"{scratch}/t", f"{scratch}/p"
    batch = maintenance.run_incremental_clean(spark, lines, objects, t, p)
    # simulate a stop after the data write but before the record: the progress is lost
    os.rename(p, f"{scratch}/p-lost")
    assert maintenance.read_incremental_table(spark, t, p).count() == 0
    again = maintenance.run_incremental_clean(spark, lines, objects, t, p)
    assert again == batch
    rows = maintenance.read_incremental_table(spark, t, p)
    selected = objects.where(L.is_gzip_object(F.col("object_key"))).select(F.col("object_key").alias("file"))
    assert rows.count() == cleaning.clean_lines(lines.join(selected, "file", "left_semi")).count()


def test_stopped_batch_is_finished_before_newer_objects(spark, sf001, scratch, monkeypatch):
    import datetime as dt

    lines = tables.load(spark, sf001, "access_lines")
    objects = tables.load(spark, sf001, "log_objects")
    early = dt.datetime(2024, 4, 10, tzinfo=dt.timezone.utc)
    known = objects.where(F.col("last_modified") <= F.lit(early))
    t, p = f"{scratch}/t", f"{scratch}/p"
    write, writes = storage.write_table, []

    def stop_before_third(*args, **kwargs):
        writes.append(args[1])
        if len(writes) == 3:
            raise RuntimeError("stopped")
        write(*args, **kwargs)

    monkeypatch.setattr(storage, "write_table", stop_before_third)
    with pytest.raises(RuntimeError):
        maintenance.run_incremental_clean(spark, lines, known, t, p)
    assert writes == [p, t, p]
    monkeypatch.setattr(storage, "write_table", write)
    maintenance.run_incremental_clean(spark, lines, objects, t, p)
    selected = objects.where(L.is_gzip_object(F.col("object_key"))).select(F.col("object_key").alias("file"))
    expected = cleaning.clean_lines(lines.join(selected, "file", "left_semi"))
    plain = jobs.read_user_logs(spark, t)
    assert compare.spark_rows(plain)[1] == compare.spark_rows(expected)[1]
    keys = maintenance.read_progress(spark, p).where("object_key is not null").select("object_key")
    assert keys.count() == keys.distinct().count() == selected.count()


def test_backfill_empties_periods_without_rows(spark, scratch):
    import datetime as dt

    # made-up requests: one client on three days that lie far apart
    days = ["2024-01-01", "2024-02-01", "2024-03-01"]
    logs = spark.createDataFrame([("1.1.1.1", "GET", "/", d, "mobile", "200") for d in days], cleaning.USER_LOGS_DDL)
    out = f"{scratch}/r"
    first, last = dt.date(2024, 1, 1), dt.date(2024, 3, 7)
    maintenance.backfill_reports(spark, logs, first, last, out)
    before = metrics.union_reports(jobs.read_reports(spark, out)).collect()
    fixed = logs.where("date <> '2024-02-01'")
    maintenance.backfill_reports(spark, fixed, dt.date(2024, 1, 20), dt.date(2024, 2, 5), out)
    after = metrics.union_reports(jobs.read_reports(spark, out)).collect()
    emptied = set(before) - set(after)
    assert set(after) < set(before) and len(after) == len(set(after))
    assert {r.period for r in emptied} == {dt.date(2024, 2, d) for d in range(1, 6)}
    assert not [r for r in after if dt.date(2024, 1, 20) <= r.period <= dt.date(2024, 2, 5)]


def test_merge_replaces_covered_dates_and_is_idempotent(spark, sf001, scratch):
    archive = tables.load(spark, sf001, "user_logs_archive")
    new = cleaning.clean_lines(tables.load(spark, sf001, "access_lines"))
    path = f"{scratch}/archive"
    storage.write_table(archive, path, "date")
    maintenance.merge_into_archive(new, path)
    once = compare.spark_rows(jobs.read_user_logs(spark, path))[1]
    assert once == compare.spark_rows(maintenance.merged_view(archive, new))[1]
    maintenance.merge_into_archive(new, path)
    assert compare.spark_rows(jobs.read_user_logs(spark, path))[1] == once


def test_refresh_and_backfill_equal_full_run_on_their_periods(spark, sf001, scratch):
    import datetime as dt

    archive = tables.load(spark, sf001, "user_logs_archive")
    new = cleaning.clean_lines(tables.load(spark, sf001, "access_lines"))
    merged = maintenance.merged_view(archive, new)
    full = metrics.report_union(merged)
    days = maintenance.new_row_dates(new)
    refreshed = metrics.union_reports(maintenance.refresh_reports(spark, merged, days))
    weekly = {d + dt.timedelta(days=i) for d in days for i in range(7)}
    keep = full.where(
        (F.col("report").endswith("daily") & F.col("period").isin(days))
        | (F.col("report").endswith("weekly") & F.col("period").isin(sorted(weekly)))
    )
    assert compare.spark_rows(refreshed)[1] == compare.spark_rows(keep)[1]

    start, end = dt.date(2024, 2, 10), dt.date(2024, 3, 5)
    back = metrics.union_reports(maintenance.backfill_reports(spark, merged, start, end, f"{scratch}/r"))
    expect = full.where(F.col("period").between(start, end))
    assert compare.spark_rows(back)[1] == compare.spark_rows(expect)[1]


def test_command_line_runs_both_jobs(spark, scratch):
    from logmetrics.__main__ import main

    os.makedirs(f"{scratch}/raw")
    with open(f"{scratch}/raw/a.log", "w") as fh:
        # made-up access log lines; the second one is malformed on purpose
        fh.write('1.2.3.4 - - [10/Oct/2023:13:55:36 +0000] "GET /a HTTP/1.1" 200 5 "-" "iPhone Mobile"\n')
        fh.write("not a log line\n")
    assert main(["all", f"{scratch}/raw", f"{scratch}/clean", f"{scratch}/reports"]) == 0
    logs = jobs.read_user_logs(spark, f"{scratch}/clean").collect()
    assert [tuple(r) for r in logs] == [("1.2.3.4", "GET", "/a", "2023-10-10", "mobile", "200")]
    reports = jobs.read_reports(spark, f"{scratch}/reports")
    assert reports["top_ips_weekly"].count() == 7
    with pytest.raises(SystemExit):
        main(["clean", f"{scratch}/raw"])


def test_incremental_clean_reads_only_new_objects(spark, scratch):
    import datetime as dt
    import gzip

    root = f"{scratch}/logs"
    os.makedirs(f"{root}/2024/03/01")
    # made-up objects: two hours of one server, uploaded an hour apart
    bodies = {
        "2024/03/01/access-20240301T00.log.gz": '1.1.1.1 - - [01/Mar/2024:00:10:00 +0000] "GET /a H" 200 1 "-" "x"\n',
        "2024/03/01/access-20240301T01.log.gz": '2.2.2.2 - - [01/Mar/2024:01:10:00 +0000] "GET /b H" 200 1 "-" "x"\nbad\n',
    }
    for key, body in bodies.items():
        with gzip.open(f"{root}/{key}", "wt") as fh:
            fh.write(body)
    listing = spark.createDataFrame(
        [(k, "s", 1, dt.datetime(2024, 3, 1, i + 1, 5, tzinfo=dt.timezone.utc), str(i)) for i, k in enumerate(bodies)],
        tables.TABLE_DDL["log_objects"],
    )
    def reader(keys):
        return storage.read_object_lines(spark, root, keys)

    t, p = f"{scratch}/t", f"{scratch}/p"
    first = maintenance.run_incremental_clean(
        spark, reader, listing, t, p, until=dt.datetime(2024, 3, 1, 1, 30, tzinfo=dt.timezone.utc)
    )
    assert first is not None
    assert [r.ip_address for r in maintenance.read_incremental_table(spark, t, p).collect()] == ["1.1.1.1"]
    maintenance.run_incremental_clean(spark, reader, listing, t, p)
    got = sorted(r.ip_address for r in maintenance.read_incremental_table(spark, t, p).collect())
    assert got == ["1.1.1.1", "2.2.2.2"]
    assert maintenance.run_incremental_clean(spark, reader, listing, t, p) is None


def test_gzip_line_numbers_follow_file_order_across_batches(spark, scratch):
    import gzip

    for name, n in (("big.gz", 25000), ("small1.gz", 3), ("small2.gz", 7)):
        with gzip.open(f"{scratch}/{name}", "wt") as fh:
            fh.write("".join(f"{name} line {i}\n" for i in range(1, n + 1)))
    rows = storage.read_gzip_logs(spark, scratch).collect()
    assert len(rows) == 25010
    for r in rows:
        name = os.path.basename(r.file)
        assert r.value == f"{name} line {r.line_no}"


def test_command_line_cleans_gzip_objects_only(spark, scratch):
    import gzip

    from logmetrics.__main__ import main

    # made-up access log line
    line = '1.2.3.4 - - [10/Oct/2023:13:55:36 +0000] "GET /a HTTP/1.1" 200 5 "-" "iPhone Mobile"\n'
    os.makedirs(f"{scratch}/raw/_day")
    with gzip.open(f"{scratch}/raw/_day/a.gz", "wt") as fh:
        fh.write(line)
    with open(f"{scratch}/raw/b.log", "w") as fh:
        fh.write(line)
    assert main(["clean", "--gzip-objects", f"{scratch}/raw", f"{scratch}/clean"]) == 0
    assert jobs.read_user_logs(spark, f"{scratch}/clean").count() == 1
