"""Reading raw logs and reading and writing the partitioned tables.

Parquet is the default table format; ``versioned`` keeps earlier versions of a Parquet
table and switches readers at once (see ``versions``); ``fmt`` passes any other format Spark
knows (for example ``delta`` when its package is on the classpath) straight through.
"""

from __future__ import annotations

import gzip
import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmetrics.sources import versions
from logmetrics.sources.files import exists, files_below, folder, folder_names, literal, matching, mounted

LINE_DDL = "value STRING"


def read_logs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of a file, folder or glob of text logs; ``.gz`` files are
    decompressed by their extension. Column ``value``; line endings are removed."""
    return spark.read.schema(LINE_DDL).text(path)


def _number_lines(batches):
    """Number each file's lines from 1 within one task's stream of rows: the rows of
    an unsplittable object arrive contiguously and in file order, so a running
    counter per file is exact. Counters persist across the task's Arrow batches.
    Line text travels as bytes and is never decoded here."""
    import pandas as pd

    seen: dict[str, int] = {}
    for pdf in batches:
        if pdf.empty:
            yield pdf.assign(line_no=pd.Series(dtype="int64"))[["file", "line_no", "value"]]
            continue
        start = pdf["file"].map(seen).fillna(0).astype("int64")
        line_no = pdf.groupby("file", sort=False).cumcount().astype("int64") + 1 + start
        counts = pdf.groupby("file", sort=False).size()
        for f, c in counts.items():
            seen[f] = seen.get(f, 0) + int(c)
        yield pd.DataFrame({"file": pdf["file"], "line_no": line_no, "value": pdf["value"]})


def gzip_object_keys(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Keys, relative to ``root``, of the '.gz' objects at any depth whose own name does
    not start with '_' or '.'; the names of folders do not matter. Only keys that start with
    ``prefix`` are listed."""
    start = "/".join([root.rstrip("/"), *prefix.split("/")[:-1]])
    if not exists(spark, start):
        return []
    _, top = folder(spark, root)
    keys = []
    for path in files_below(spark, start):
        key = path[len(top) + 1 :]
        name = key.rsplit("/", 1)[-1]
        if key.startswith(prefix) and name.endswith(".gz") and not name.startswith(("_", ".")):
            keys.append(key)
    return keys


def read_object_lines(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Lines of the given objects (keys relative to ``root``) as ``file, value``, with
    ``file`` the key as listed; '.gz' objects are decompressed."""
    if not keys:
        return spark.createDataFrame([], f"file STRING, {LINE_DDL}")
    _, top = folder(spark, root)
    paths = [literal(root.rstrip("/") + "/" + k) for k in keys]
    # file_path is a URL: percent signs encode characters, but a plus sign is itself
    url = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    key = F.substring(F.regexp_replace(url, "^[^/:]+:(//[^/]*)?", ""), len(top) + 2, 1 << 20)
    return spark.read.schema(LINE_DDL).text(paths).select(key.alias("file"), "value")


def read_gzip_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the objects that ``gzip_object_keys`` lists, as ``file, line_no,
    value``, with ``file`` the object's key relative to ``root``.

    A gzip object cannot be split, so one task reads each object front to back, and
    ``line_no`` is numbered inside that task with no shuffle.
    """
    lines = read_object_lines(spark, root, gzip_object_keys(spark, root))
    lines = lines.select("file", F.col("value").cast("binary").alias("value"))
    numbered = lines.mapInPandas(_number_lines, "file STRING, line_no BIGINT, value BINARY")
    return numbered.select("file", "line_no", F.col("value").cast("string").alias("value"))


def write_log_objects(lines: DataFrame, root: str) -> None:
    """Store each ``file`` of ``lines`` (``file, line_no, value``) as one text object of that
    key under ``root``, its lines in order, a null as an empty one. Keys that end in '.gz'
    are compressed.

    One task writes an object, as only one can. In a new folder on a local or mounted disk
    the tasks write the objects themselves; elsewhere Spark's writer does."""
    top = mounted(lines.sparkSession, root)
    if top is None or exists(lines.sparkSession, root):
        _write_and_move(lines, root)
        return
    ordered = lines.where("file != ''").repartition("file").sortWithinPartitions("file", "line_no")
    text = ordered.select("file", F.coalesce("value", F.lit("")).cast("binary").alias("value"))
    text.mapInArrow(lambda batches: _write_objects(batches, top), "objects LONG").agg(F.sum("objects")).collect()


def _write_objects(batches: Iterator[pa.RecordBatch], top: str) -> Iterator[pa.RecordBatch]:
    """Write the objects of a task, whose lines follow each other, and return their number.
    An object gets its key when it is complete, so a task may be run again."""

    def parts() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs, values, start = pc.run_end_encode(batch.column("file")), batch.column("value").to_pylist(), 0
            for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                yield key, b"\n".join([*values[start:end], b""])
                start = end

    written = 0
    for key, texts in groupby(parts(), itemgetter(0)):
        parent = os.path.dirname(f"{top}/{key}")
        os.makedirs(parent, exist_ok=True)
        new = f"{parent}/.{uuid.uuid4().hex}"
        with open(new, "wb") as file:
            if key.endswith(".gz"):
                with gzip.GzipFile("", "wb", 6, file) as zipped:
                    zipped.writelines(text for _, text in texts)
            else:
                file.writelines(text for _, text in texts)
        os.replace(new, f"{top}/{key}")
        written += 1
    yield pa.record_batch({"objects": [written]})


def _write_and_move(lines: DataFrame, root: str) -> None:
    """Store log objects on any file system. Spark names the files it writes itself, so they
    are written under a new folder first and then moved to their keys."""
    spark, tmp = lines.sparkSession, f"{root.rstrip('/')}-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    zipped = F.col("file").endswith(".gz")
    for part, codec in ((lines.where(zipped), "gzip"), (lines.where(~zipped), "none")):
        ordered = part.repartition("file").sortWithinPartitions("file", "line_no")
        text = ordered.select("file", F.coalesce("value", F.lit("")).alias("value"))
        text.write.partitionBy("file").option("compression", codec).text(f"{tmp}/{codec}")
        fs, _ = folder(spark, tmp)
        for written in matching(spark, f"{tmp}/{codec}/file=*/part-*"):
            key = unescape(written.split("/")[-2].removeprefix("file="))
            target = path(f"{root.rstrip('/')}/{key}")
            fs.mkdirs(target.getParent())
            if not fs.rename(path(written), target):
                raise FileExistsError(f"cannot store {key}")
    fs.delete(path(tmp), True)


def read_table(spark: SparkSession, path: str, schema: str | StructType, fmt: str = "parquet") -> DataFrame:
    """Load a stored (partitioned) table with a fixed schema and its column order.

    Giving the schema keeps partition columns as stored (a 'yyyy-MM-dd' date stays a
    string), lets an empty table be read back, and restores the column order that
    partition discovery would otherwise change.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if fmt == versions.FORMAT:
        return versions.read(spark, path, struct)
    df = spark.read.format(fmt).schema(struct).load(path)
    return df.select(*[F.col(f.name) for f in struct.fields])


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    fmt: str = "parquet",
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` to ``path``, partitioned by the given column(s).

    ``overwrite`` replaces the whole table (static overwrite), so partitions absent
    from ``df`` disappear; ``dynamic=True`` replaces only the partitions ``df`` holds.
    With ``fmt='versioned'`` readers see the old table until the new one is complete.
    """
    if fmt == versions.FORMAT:
        store = versions.append if mode == "append" else versions.replace_partitions if dynamic else versions.replace
        store(df, path, partition_by or [])
        return
    writer = df.write.format(fmt).mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        if fmt == "delta":
            writer = writer.option("overwriteSchema", "true")
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = writer.partitionBy(*cols)
    writer.save(path)


def empty_partitions(df: DataFrame, path: str, column: str, values: list[str], fmt: str = "parquet") -> None:
    """Overwrite the partitions of a stored table where ``column`` has one of ``values`` by
    none of ``df``'s rows, keeping its schema."""
    none = df.limit(0)
    if fmt == "delta" and values:
        dates = ", ".join(f"'{v}'" for v in values)
        none.write.format(fmt).mode("overwrite").option("replaceWhere", f"{column} IN ({dates})").save(path)
        return
    for value in values:
        none.drop(column).write.format(fmt).mode("overwrite").save(f"{path}/{column}={value}")


def register_logs(df: DataFrame, name: str = "user_logs") -> DataFrame:
    """Expose the cleaned table to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df
