"""Looking after a stored cleaned table: fewer and larger files, pseudonyms in place of old
addresses, and the erasure of clients. All take a ``versioned`` table (see
``sources.versions``)."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.operators import cleaning, metrics
from logmetrics.plans import maintenance
from logmetrics.sources import versions

TARGET_BYTES = 128 << 20
LOGS = cleaning.USER_LOGS_DDL


def requests_by_date(logs: DataFrame, name: str = "requests") -> DataFrame:
    """Rows per date, as text."""
    return logs.groupBy("date").agg(F.count(F.lit(1)).alias(name))


# -- files ------------------------------------------------------------------------------------


def date_files(spark: SparkSession, path: str) -> DataFrame:
    """``date, requests, files, bytes`` of the current version's data files. Only their
    footers are read."""
    logs = versions.read(spark, path, LOGS)
    if not logs.inputFiles():
        return spark.createDataFrame([], "date STRING, requests BIGINT, files BIGINT, bytes BIGINT")
    by_file = logs.groupBy("date", "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"))
    return by_file.groupBy("date").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each date into as few as ``target_bytes`` for a file allow, and
    return ``date, requests, files_before, files_after``.

    Dates that are as compact already keep their files. Readers switch to the new files once
    all are complete; earlier versions keep the old ones. A large date is written by several
    tasks, each one file."""
    before = date_files(spark, path).persist()
    wanted = F.greatest(F.lit(1), F.floor(F.col("bytes") / F.lit(target_bytes))).cast("int")
    many = before.withColumn("parts", wanted).where(F.col("files") > F.col("parts")).select("date", "parts")
    if not many.isEmpty():
        rows = versions.read(spark, path, LOGS).join(many, "date")
        part = F.pmod(F.xxhash64(*cleaning.USER_LOGS_COLUMNS), F.col("parts"))
        rows = rows.withColumn("part", part).repartition("date", "part")
        versions.replace_partitions(rows.select(*cleaning.USER_LOGS_COLUMNS), path, "date")
    after = date_files(spark, path).select("date", "requests", F.col("files").alias("files_after"))
    return after.join(before.select("date", F.col("files").alias("files_before")), "date").select(
        "date", "requests", "files_before", "files_after"
    )


# -- personal addresses -----------------------------------------------------------------------

PSEUDONYM = "client-"


def _hmac(secret: str, purpose: str, message: Column) -> Column:
    """HMAC-SHA-256 of a text as lower-case hex, by built-in functions."""
    key = f"{purpose}:{secret}".encode()
    if len(key) > 64:
        import hashlib

        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


def pseudonym(address: Column, secret: str) -> Column:
    """A name for an address that only the secret connects with it. It ends in a seal, made
    with the same secret, by which ``is_pseudonym`` knows it."""
    name = _hmac(secret, "name", address)
    return F.concat(F.lit(PSEUDONYM), name, F.substring(_hmac(secret, "seal", name), 1, 32))


def is_pseudonym(address: Column, secret: str) -> Column:
    name, seal = F.substring(address, len(PSEUDONYM) + 1, 64), F.substring(address, len(PSEUDONYM) + 65, 1 << 30)
    looks_like = address.rlike(f"^{PSEUDONYM}[0-9a-f]{{96}}\\z")
    return F.when(looks_like, seal == F.substring(_hmac(secret, "seal", name), 1, 32)).otherwise(F.lit(False))


def pseudonymize(spark: SparkSession, path: str, cutoff: dt.date, secret: str | None = None) -> None:
    """Replace the client addresses of requests dated before ``cutoff`` by pseudonyms, in
    every stored version. The same secret gives the same pseudonyms, and leaves those it made
    before as they are. Keep it apart from the data: who has it can try addresses. Without
    one, a new secret is made and forgotten, so nobody can."""
    secret = secret or secrets.token_hex(32)
    client = F.col("ip_address")
    named = F.when(is_pseudonym(client, secret), client).otherwise(pseudonym(client, secret))
    old = F.col("date") < F.lit(cutoff.isoformat())
    versions.rewrite(
        spark, path, LOGS, "date",
        lambda rows: rows.where(old & ~is_pseudonym(client, secret)),
        lambda rows: rows.withColumn("ip_address", named),
    )


def erase_clients(spark: SparkSession, path: str, clients: DataFrame, reports_path: str | None = None) -> None:
    """Remove every request of ``clients`` (``ip_address``) from all versions of the table,
    and compute the stored reports at ``reports_path`` anew for the periods that change.

    A run that was stopped is completed by the next one, reports included."""
    listed = clients.select("ip_address").distinct()
    versions.rewrite(
        spark, path, LOGS, "date",
        lambda rows: rows.join(listed, "ip_address", "left_semi"),
        lambda rows: rows.join(listed, "ip_address", "left_anti"),
    )
    plans = versions.pending(spark, path, "reported")
    if reports_path and plans:
        changed = spark.read.schema("date STRING").parquet(*[f"{p}/partitions" for p in plans])
        logs = versions.read(spark, path, LOGS)
        maintenance.refresh_reports(spark, logs, maintenance.new_row_dates(changed), reports_path)
        versions.mark(spark, plans, "reported")
