"""The input tables of the access-log jobs, read from a folder of Parquet files with
fixed schemas (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLE_DDL = {
    # one row per physical line of a log object
    "access_lines": "file STRING, line_no BIGINT, value STRING",
    # listing of the log objects
    "log_objects": "object_key STRING, server STRING, size_bytes BIGINT, last_modified TIMESTAMP, etag STRING",
    # requests cleaned by earlier runs
    "user_logs_archive": "ip_address STRING, http_verb STRING, path STRING, date STRING, device STRING, status STRING",
    # reviewed bot labels
    "client_labels": "ip_address STRING, is_bot BOOLEAN, label_source STRING, labeled_at TIMESTAMP",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    return spark.read.schema(StructType.fromDDL(TABLE_DDL[name])).parquet(table_path(data_dir, name))
