"""Checks over the listing of log objects: re-uploaded copies, missing hours, late
uploads, and the choice of objects for de-duplicated or incremental cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.functions import logline as L


def visible_objects(objects: DataFrame, key: str = "object_key") -> DataFrame:
    """Objects whose final name does not start with '_' or '.'."""
    name = L.final_name(F.col(key))
    return objects.where(~name.startswith("_") & ~name.startswith("."))


def repeated_objects(objects: DataFrame) -> DataFrame:
    """Etags shared by two or more objects, with the count and the sorted keys."""
    return (
        objects.groupBy("etag")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.array_sort(F.collect_set("object_key")).alias("keys"),
        )
        .where(F.col("objects") >= 2)
    )


def copy_objects(objects: DataFrame) -> DataFrame:
    """Keys of re-uploaded copies: every object of an etag group except the one with
    the smallest key."""
    first = objects.groupBy("etag").agg(F.min("object_key").alias("first_key"))
    return (
        objects.join(first, "etag")
        .where(F.col("object_key") != F.col("first_key"))
        .select(F.col("object_key").alias("file"))
    )


def lines_without_copies(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Lines of every object except re-uploaded copies; lines of unlisted objects
    stay. The copy list has one row per copy, far smaller than the lines."""
    return lines.join(copy_objects(objects), "file", "left_anti")


def object_hours(objects: DataFrame) -> DataFrame:
    """Visible objects with the UTC ``hour`` named in their key (rows without one are
    dropped)."""
    return visible_objects(objects).withColumn("hour", L.object_hour(F.col("object_key"))).where(
        F.col("hour").isNotNull()
    )


def missing_hours(objects: DataFrame) -> DataFrame:
    """Per server, every whole UTC hour between its first and last object that no
    object names."""
    hours = object_hours(objects).select("server", "hour").distinct()
    span = hours.groupBy("server").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    every = span.select(
        "server", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    return every.join(hours, ["server", "hour"], "left_anti")


def late_objects(objects: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Objects uploaded more than ``max_delay_hours`` after the end of their hour."""
    withh = object_hours(objects)
    delay = (F.unix_micros("last_modified") - (F.unix_micros("hour") + F.lit(3600 * 10**6))) / F.lit(3600.0 * 10**6)
    return withh.select("object_key", "hour", "last_modified", delay.cast("double").alias("delay_hours")).where(
        F.col("delay_hours") > F.lit(max_delay_hours)
    )


def uploaded_between(objects: DataFrame, since=None, until=None) -> DataFrame:
    """Visible '.gz' objects with ``since < last_modified <= until`` (either bound may
    be None)."""
    cond = L.is_gzip_object(F.col("object_key"))
    if since is not None:
        cond = cond & (F.col("last_modified") > F.lit(since))
    if until is not None:
        cond = cond & (F.col("last_modified") <= F.lit(until))
    return objects.where(cond)
