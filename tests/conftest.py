import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tallyspark-test-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(work, "shared"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("z", None)
    return ("s", v)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if a[0] == "a":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((k, round(v, 6) if isinstance(v, float) else repr(v)) for k, v in row)


def assert_same_rows(actual, expected, label=""):
    """Compare two row collections as multisets, numbers within a relative 1e-9."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), \
            f"{label}: row {i} differs:\n  got      {x}\n  expected {y}"


def make(spark, table, rows):
    """A DataFrame with the declared schema of ``table``; fields missing from a row dict are NULL."""
    from pyspark.sql.types import StructType

    from tallyspark.sources.tables import SCHEMAS
    schema = StructType.fromDDL(SCHEMAS[table])
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
