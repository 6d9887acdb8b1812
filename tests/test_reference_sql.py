"""Every job with reference SQL returns the same rows as that SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from tallyspark import jobs
from tallyspark.plans.sql import TABLES, names, reference_sql
from tallyspark.sources.tables import table_path

from conftest import assert_same_rows, folder


# The regular tables, and a small copy holding NULLs, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


def _duck(path):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(path, t)}')")
    return con


@pytest.fixture(scope="module")
def ducks():
    return {f: _duck(folder(f)) for f in FOLDERS}


@pytest.mark.parametrize("sf", FOLDERS)
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, ducks, name, sf):
    expected = ducks[sf].sql(reference_sql(name)).fetchall()
    df = getattr(jobs, name)(spark, folder(sf))
    assert_same_rows(df.collect(), expected, f"{name} on {sf}")
