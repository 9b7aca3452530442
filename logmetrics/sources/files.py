"""What stands in a folder, on any file system that Spark reaches."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

#: Characters that a path given to Spark must escape to stand for themselves.
GLOB_SIGNS = r"[\[\]{}*?\\]"


def literal(path: str) -> str:
    """A path as Spark's readers must get it to take it literally."""
    return re.sub(GLOB_SIGNS, r"\\\g<0>", path)


def folder(spark: SparkSession, root: str) -> tuple:
    """The file system of ``root`` and its path there, without a slash at the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path).toUri().getPath().rstrip("/")


def mounted(spark: SparkSession, root: str) -> str | None:
    """The path of ``root`` if it is on a local or mounted disk, where Python reaches it too.

    Hadoop starts a process there for the permissions of each file that it creates or lists,
    which takes longer than a small file itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what stands directly in a folder; none if there is no such folder."""
    if not exists(spark, path):
        return []
    fs, _ = folder(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))]


def files_below(spark: SparkSession, path: str) -> Iterator[str]:
    """Paths, without their file system, of the files at any depth in a folder."""

    def fail(error: OSError) -> None:
        raise error

    top = mounted(spark, path)
    if top and os.path.isdir(top):
        for parent, _, names in os.walk(top, onerror=fail, followlinks=True):
            yield from (os.path.join(parent, name) for name in names)
        return
    fs, _ = folder(spark, path)
    found = fs.listFiles(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path), True)
    while found.hasNext():
        yield found.next().getPath().toUri().getPath()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths, without their file system, that a glob pattern matches."""
    fs, _ = folder(spark, pattern)
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern))
    return [s.getPath().toUri().getPath() for s in found or []]


def complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark job has written all of a folder."""
    return exists(spark, f"{path}/_SUCCESS")
