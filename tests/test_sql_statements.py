"""Each job with a plain-SQL statement returns exactly what the SQL returns.

The SQL runs on DuckDB over the same Parquet tables, registered as views
under their own names, on the regular tables and on the small copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import duckdb
import pytest

from frames import assert_same_rows
from ovenline.plans import jobs, serving, sql_statements, streams
from ovenline.sources.tables import RAW_TABLES

NAMES = sorted(sql_statements.statements())


def job_of(name: str):
    """The job that a statement describes, from whichever module holds it."""
    return next(getattr(module, name) for module in (jobs, serving, streams) if hasattr(module, name))


def duck_result(data_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con.sql(sql_statements.statement(name)).df()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = duck_result(data_dir, name)
    actual = job_of(name)(spark, data_dir).select(*(f"`{column}`" for column in expected.columns)).toPandas()
    assert_same_rows(actual, expected)


def test_every_statement_names_a_job():
    assert NAMES
    for name in NAMES:
        assert callable(job_of(name))
