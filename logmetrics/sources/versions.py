"""Parquet tables whose readers always find one whole version.

Rows stand under ``rows/<partitions>/run=<run>``, each write in a run of its own, and never
change there. A version is a short list of the runs it takes from each partition. It counts
once Spark has completed that list, and readers take the newest version that counts. So a
stopped write leaves the table as it was, earlier versions stay readable, and replacing a
few partitions or going back to an earlier version copies no other rows.

One job may write a table at a time; any number may read it. The list of a version goes
through the driver, like the listing of any partitioned table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logmetrics.sources import files

FORMAT = "versioned"
RUN = "run"
LIST_DDL = "folder STRING, run STRING"


def _rows(path: str) -> str:
    return f"{path.rstrip('/')}/rows"


def _list(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/versions/version={version}"


def _columns(partition_by: str | Sequence[str]) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def _numbers(spark: SparkSession, path: str) -> list[int]:
    names = files.folder_names(spark, f"{path.rstrip('/')}/versions")
    return sorted(int(n.split("=")[1]) for n in names if n.startswith("version="))


def versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions of a table, oldest first."""
    return [n for n in _numbers(spark, path) if files.complete(spark, _list(path, n))]


def current(spark: SparkSession, path: str) -> int | None:
    """The version that readers find; None if the table was never written."""
    return next((n for n in reversed(_numbers(spark, path)) if files.complete(spark, _list(path, n))), None)


def _contents(spark: SparkSession, path: str, version: int | None) -> list[tuple[str, str]]:
    if version is None:
        return []
    return [tuple(r) for r in spark.read.schema(LIST_DDL).parquet(_list(path, version)).collect()]


def _commit(spark: SparkSession, path: str, contents: list[tuple[str, str]]) -> int:
    """Make ``contents`` the newest version; readers switch when its list is complete."""
    number = max(_numbers(spark, path), default=0) + 1
    spark.createDataFrame(contents, LIST_DDL).coalesce(1).write.parquet(_list(path, number))
    return number


def _store(df: DataFrame, path: str, partition_by: str | Sequence[str]) -> list[tuple[str, str]]:
    """Write rows as a run of their own and return the partitions it has."""
    run, columns = uuid.uuid4().hex, _columns(partition_by)
    df.withColumn(RUN, F.lit(run)).write.partitionBy(*columns, RUN).mode("append").parquet(_rows(path))
    found = files.matching(df.sparkSession, "/".join([_rows(path), *["*"] * len(columns), f"{RUN}={run}"]))
    return [("/".join(f.split("/")[-len(columns) - 1 : -1]), run) for f in found]


def replace(df: DataFrame, path: str, partition_by: str | Sequence[str]) -> int:
    """Make ``df`` the whole table, and return the new version."""
    return _commit(df.sparkSession, path, _store(df, path, partition_by))


def append(df: DataFrame, path: str, partition_by: str | Sequence[str]) -> int:
    """Add the rows of ``df``."""
    spark = df.sparkSession
    old = _contents(spark, path, current(spark, path))
    return _commit(spark, path, old + _store(df, path, partition_by))


def replace_partitions(df: DataFrame, path: str, partition_by: str | Sequence[str]) -> int:
    """Replace the partitions that ``df`` has rows for and leave all others as they are."""
    spark = df.sparkSession
    old, new = _contents(spark, path, current(spark, path)), _store(df, path, partition_by)
    replaced = {folder for folder, _ in new}
    return _commit(spark, path, [c for c in old if c[0] not in replaced] + new)


def roll_back(spark: SparkSession, path: str, version: int) -> int:
    """Make an earlier version the newest one. No rows are copied."""
    if version not in versions(spark, path):
        raise ValueError(f"{path} has no version {version}")
    return _commit(spark, path, _contents(spark, path, version))


def read(spark: SparkSession, path: str, schema: str | StructType, version: int | None = None) -> DataFrame:
    """The rows of a version, by default the newest, with the columns of ``schema``. Runs
    written meanwhile, or by writes that were stopped, are not among them."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    version = current(spark, path) if version is None else version
    if version is None or not files.complete(spark, _list(path, version)):
        raise ValueError(f"{path} has no version {version or ''}")
    paths = [files.literal("/".join(p for p in (_rows(path), folder, f"{RUN}={run}") if p)) for folder, run in _contents(spark, path, version)]
    if not paths:
        return spark.createDataFrame([], struct)
    stored = spark.read.schema(_with_run(struct)).option("basePath", _rows(path)).parquet(*paths)
    return stored.select(*struct.fieldNames())


def _with_run(struct: StructType) -> StructType:
    return StructType([*struct.fields, StructField(RUN, StringType())])


# -- changing rows in every version ----------------------------------------------------------


def rewrite(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    partition_by: str | Sequence[str],
    find: Callable[[DataFrame], DataFrame],
    change: Callable[[DataFrame], DataFrame],
) -> None:
    """Change stored rows for good, in earlier versions and stopped writes too.

    ``find`` picks the rows that must not stay as they are, and ``change`` turns all rows of
    the partitions that hold such rows into those to store instead. They are written beside
    the table first and then over the old files. A rewrite that was stopped after that is
    finished by the next call, before anything else. Until then a reader may miss rows of
    the partitions at hand."""
    struct = _with_run(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))
    columns = [*_columns(partition_by), RUN]
    for plan in pending(spark, path, "stored"):
        _put_over(spark, path, plan, struct, columns)
    if not files.exists(spark, _rows(path)):
        return
    stored = spark.read.schema(struct).parquet(_rows(path))
    plan = f"{path.rstrip('/')}/rewrites/{uuid.uuid4().hex}"
    find(stored).select(*columns).distinct().write.parquet(f"{plan}/partitions")
    hit = _partitions(spark, plan, struct, columns)
    if hit.isEmpty():
        return
    rows = change(stored.join(hit, columns, "left_semi")).select(*struct.fieldNames())
    rows.hint("rebalance", *columns).write.partitionBy(*columns).parquet(f"{plan}/rows")
    _put_over(spark, path, plan, struct, columns)


def _partitions(spark: SparkSession, plan: str, struct: StructType, columns: list[str]) -> DataFrame:
    return spark.read.schema(StructType([struct[c] for c in columns])).parquet(f"{plan}/partitions")


def _put_over(spark: SparkSession, path: str, plan: str, struct: StructType, columns: list[str]) -> None:
    """Store the rows of a plan in place of the partitions it lists."""
    new = spark.read.schema(struct).parquet(f"{plan}/rows")
    over = new.hint("rebalance", *columns).write.partitionBy(*columns).mode("overwrite")
    over.option("partitionOverwriteMode", "dynamic").parquet(_rows(path))
    emptied = _partitions(spark, plan, struct, columns).join(new.select(*columns).distinct(), columns, "left_anti")
    name = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for values in emptied.select(*[F.col(c).cast("string") for c in columns]).collect():
        folder = "/".join(name(c, v) for c, v in zip(columns, values, strict=True))
        new.limit(0).drop(*columns).write.mode("overwrite").parquet(f"{_rows(path)}/{folder}")
    mark(spark, [plan], "stored")


def pending(spark: SparkSession, path: str, step: str) -> list[str]:
    """Complete plans of rewrites that lack the mark of a step."""
    top = f"{path.rstrip('/')}/rewrites"
    plans = [f"{top}/{name}" for name in files.folder_names(spark, top)]
    return [p for p in plans if files.complete(spark, f"{p}/rows") and not files.complete(spark, f"{p}/{step}")]


def mark(spark: SparkSession, plans: Sequence[str], step: str) -> None:
    """Note that a step has been done for the given plans."""
    for plan in plans:
        spark.range(0).write.parquet(f"{plan}/{step}")
