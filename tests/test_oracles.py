"""Each query with a DuckDB statement of its result gives exactly that result."""

import pytest

import compare
import conftest
from logmetrics.plans import catalog, catalog_sql

NAMES = sorted(catalog_sql.ORACLE_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_equals_sql(spark, which, name):
    data_dir = f"{conftest.data_root()}/{which}"
    cols, got = compare.spark_rows(getattr(catalog, name)(spark, data_dir))
    expected = compare.duck_rows(compare.duck(data_dir), catalog_sql.ORACLE_SQL[name], cols)
    assert got == expected
