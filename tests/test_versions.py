"""Versioned tables: stopped writes, earlier versions, compaction, pseudonyms and erasure."""

import datetime as dt
import gzip
import hashlib
import hmac
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import compare
from logmetrics.operators import cleaning, metrics
from logmetrics.plans import catalog, jobs, maintenance, upkeep
from logmetrics.sources import storage, tables, versions

DDL = cleaning.USER_LOGS_DDL


def requests(spark, *rows):
    """Made-up requests of (client, date, times)."""
    return spark.createDataFrame([(ip, "GET", f"/{i}", d, "mobile", "200") for ip, d, n in rows for i in range(n)], DDL)


def content(df):
    return Counter((r.ip_address, r.date) for r in df.collect())


@pytest.fixture()
def table(spark, scratch):
    path = f"{scratch}/logs"
    storage.write_table(requests(spark, ("a", "2024-01-01", 3), ("b", "2024-01-01", 1), ("a", "2024-02-05", 2)), path, "date", versions.FORMAT)
    return path


def test_stopped_replacement_leaves_the_old_table(spark, table, monkeypatch):
    old = content(versions.read(spark, table, DDL))
    new = requests(spark, ("c", "2024-03-01", 2))
    broken = new.withColumn("status", F.when(F.col("path") == "/1", F.raise_error(F.lit("stopped"))).otherwise("200"))
    with pytest.raises(Exception, match="stopped"):
        storage.write_table(broken, table, "date", versions.FORMAT)
    assert content(versions.read(spark, table, DDL)) == old
    with monkeypatch.context() as m:  # all rows are written, but the run ends before the switch
        m.setattr(versions, "_commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.replace(new, table, "date")
    reader = versions.read(spark, table, DDL)
    assert content(reader) == old
    versions.replace(new, table, "date")
    assert content(reader) == old  # who began to read before still finds the old rows
    assert content(versions.read(spark, table, DDL)) == {("c", "2024-03-01"): 2}
    versions.replace(new.limit(0), table, "date")
    assert versions.read(spark, table, DDL).columns == list(cleaning.USER_LOGS_COLUMNS)
    assert versions.read(spark, table, DDL).count() == 0


def test_earlier_versions_and_single_dates(spark, table):
    first = content(versions.read(spark, table, DDL))
    versions.replace_partitions(requests(spark, ("z", "2024-02-05", 1), ("z", "a:b/c %41[1]", 1)), table, "date")
    second = {("a", "2024-01-01"): 3, ("b", "2024-01-01"): 1, ("z", "2024-02-05"): 1, ("z", "a:b/c %41[1]"): 1}
    assert content(versions.read(spark, table, DDL)) == second
    with pytest.raises(ValueError):
        versions.roll_back(spark, table, 7)
    assert versions.roll_back(spark, table, 1) == 3
    assert [content(versions.read(spark, table, DDL, v)) for v in (1, 2, 3, None)] == [first, second, first, first]


def test_compaction_merges_files_and_keeps_rows(spark, scratch):
    path = f"{scratch}/logs"
    for i in range(4):
        versions.append(requests(spark, (f"c{i}", "2024-01-01", 500), *([("a", "2024-02-01", 1)] if i == 0 else [])), path, "date")
    before = content(versions.read(spark, path, DDL))
    report = {r.date: tuple(r)[1:] for r in upkeep.compact(spark, path).collect()}
    assert report["2024-01-01"][0] == 2000 and report["2024-01-01"][2] == 1 < report["2024-01-01"][1]
    assert report["2024-02-01"] == (1, 1, 1)
    assert content(versions.read(spark, path, DDL)) == before
    again = versions.versions(spark, path)
    assert {r.files_after for r in upkeep.compact(spark, path).collect()} == {1}
    assert versions.versions(spark, path) == again  # nothing left to merge, so no new version
    size = upkeep.date_files(spark, path).where("date = '2024-01-01'").head()["bytes"]
    versions.append(requests(spark, *[(f"d{i}", "2024-01-01", 500) for i in range(4)]), path, "date")
    small = {r.date: r for r in upkeep.compact(spark, path, size // 2).collect()}["2024-01-01"]
    assert 1 < small.files_after <= small.files_before and small.requests == 4000


def stored_text(path):
    return b"".join(p.read_bytes() for p in Path(path).rglob("*") if p.is_file())


def test_pseudonyms_hide_old_addresses_everywhere(spark, scratch):
    """Made-up addresses and secret."""
    path, secret = f"{scratch}/logs", "correct horse"
    rows = requests(spark, ("192.0.2.77", "2024-01-01", 3), ("192.0.2.78", "1999-01-01", 2), ("192.0.2.79", "2024-03-01", 2))
    versions.replace(rows, path, "date")
    versions.replace(rows.where("path != '/2'"), path, "date")
    upkeep.pseudonymize(spark, path, dt.date(2024, 2, 1), secret)
    once = content(versions.read(spark, path, DDL))
    name = hmac.new(f"name:{secret}".encode(), b"192.0.2.77", hashlib.sha256).hexdigest()
    assert sorted(once.values()) == [2, 2, 2] and ("192.0.2.79", "2024-03-01") in once
    assert [ip for ip, d in once if d == "2024-01-01"][0].startswith(f"client-{name}")
    assert content(versions.read(spark, path, DDL, 1))[next(k for k in once if k[1] == "2024-01-01")] == 3
    assert b"192.0.2.77" not in stored_text(path) and b"192.0.2.79" in stored_text(path) and secret.encode() not in stored_text(path)
    upkeep.pseudonymize(spark, path, dt.date(2024, 4, 1), secret)
    later = content(versions.read(spark, path, DDL))
    assert {k: n for k, n in once.items() if k[1] < "2024-02"}.items() <= later.items() and len(later) == 3
    assert b"192.0.2.79" not in stored_text(path)


def test_erasure_survives_a_stop_and_updates_reports(spark, sf001, scratch, monkeypatch):
    path, reports = f"{scratch}/logs", f"{scratch}/reports"
    archive = tables.load(spark, sf001, "user_logs_archive").where("date between '2024-01-01' and '2024-01-06' or date < '2023'")
    versions.replace(archive.where("date < '2024-01-03'"), path, "date")
    versions.replace(archive, path, "date")
    jobs.run_metrics(spark, path, reports, versions.FORMAT, reports_fmt="parquet")
    rare = archive.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.first("ip_address").alias("ip_address")).where("n = 1")
    gone = rare.select("ip_address").union(archive.groupBy("ip_address").count().orderBy(F.desc("count"), "ip_address").limit(2).select("ip_address"))
    gone = spark.createDataFrame([tuple(r) for r in gone.collect()] + [("nobody",)], "ip_address STRING")
    expected = archive.join(gone, "ip_address", "left_anti").select(*cleaning.USER_LOGS_COLUMNS)

    with monkeypatch.context() as m:  # the changed rows are ready, and some of them stored
        m.setattr(versions, "mark", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.erase_clients(spark, path, gone, reports)
    with monkeypatch.context() as m:
        m.setattr(maintenance, "refresh_reports", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.erase_clients(spark, path, gone, reports)
    upkeep.erase_clients(spark, path, gone, reports)
    assert compare.spark_rows(versions.read(spark, path, DDL))[1] == compare.spark_rows(expected)[1]
    first = versions.read(spark, path, DDL, 1)
    assert compare.spark_rows(first)[1] == compare.spark_rows(expected.where("date < '2024-01-03'"))[1]
    stored = metrics.union_reports(jobs.read_reports(spark, reports))
    assert compare.spark_rows(stored)[1] == compare.spark_rows(metrics.report_union(expected))[1]
    everything = spark.read.schema(f"{DDL}, run STRING").parquet(f"{path}/rows")
    assert everything.join(gone, "ip_address", "left_semi").count() == 0


def test_log_objects_keep_their_keys(spark, scratch):
    """Made-up lines under odd keys."""
    good = '1.2.3.4 - - [10/Oct/2023:23:30:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "x"'
    keys = ["logs/a b/100%/é+=.log.gz", "logs/_x/.y/c%20[1].gz", "logs/_hidden.gz", "logs/.part.gz", "logs/plain.log", "logs/X.GZ", "other/z.gz"]
    rows = [(k, n, v) for k in keys for n, v in [(2, None), (1, good), (3, f"{good}\n{good}\r{good}"), (1, good)]]
    lines = spark.createDataFrame(rows, "file STRING, line_no LONG, value STRING")
    storage.write_log_objects(lines, f"{scratch}/objects")
    jobs.run_clean_archive(spark, f"{scratch}/objects", f"{scratch}/out")
    got = storage.read_table(spark, f"{scratch}/out", jobs.ARCHIVE_DDL)
    assert Counter(r.file for r in got.collect()) == {keys[0]: 5, keys[1]: 5}
    assert (Path(scratch) / "objects/logs/plain.log").read_text().startswith("1.2.3.4")
    assert [r.value for r in storage.read_object_lines(spark, f"{scratch}/objects", [keys[0]]).collect()][2] == ""


def test_new_archives_hold_the_objects_alone(spark, scratch):
    """Made-up lines, many of them in one object. A folder that exists gets the same objects."""
    line = "concat(id, if(id % 7 = 0, ' é', ''))"
    small = spark.range(90).selectExpr("concat('logs/', id % 3, '/', id % 30, if(id % 2 = 0, '.log.gz', '.log')) file", "-id line_no", f"{line} value")
    lines = small.union(spark.range(25_000).selectExpr("'logs/long.gz'", "id", f"if(id = 5, null, {line})"))
    (Path(scratch) / "there").mkdir()
    stored = {}
    for name in ("new", "there"):
        storage.write_log_objects(lines, f"{scratch}/{name}")
        paths = [p for p in (Path(scratch) / name).rglob("*") if p.is_file() and (name == "new" or p.suffix != ".crc")]
        read = {str(p.relative_to(Path(scratch) / name)): p.read_bytes() for p in paths}
        stored[name] = {key: gzip.decompress(data) if key.endswith(".gz") else data for key, data in read.items()}
    assert len(stored["new"]) == 31
    assert stored["new"]["logs/long.gz"].count(b"\n") == 25_000
    assert stored["new"] == stored["there"]
    assert sorted(storage.gzip_object_keys(spark, f"{scratch}/new", "logs/1/")) == sorted(k for k in stored["new"] if k.startswith("logs/1/") and k.endswith(".gz"))


def test_any_sql_over_the_stored_table(spark, sf001):
    total = catalog.sql_user_logs(spark, sf001).where("month IS NULL").collect()
    archive = tables.load(spark, sf001, "user_logs_archive")
    assert [(r.requests, r.clients) for r in total] == [(archive.count(), archive.select("ip_address").distinct().count())]
    assert catalog.sql_user_logs(spark, sf001, "SELECT * FROM user_logs").columns == list(cleaning.USER_LOGS_COLUMNS)
