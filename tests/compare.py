"""Compare a Spark result with a DuckDB statement of it, as multisets of rows."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("access_lines", "log_objects", "user_logs_archive", "client_labels")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET enable_progress_bar = false")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(records, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def spark_rows(df):
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    res = con.sql(sql)
    names = res.columns
    assert list(names) == list(columns), (names, columns)
    return rows([dict(zip(names, t)) for t in res.fetchall()], columns)
