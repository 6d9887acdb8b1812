"""Reading a report view from another database over JDBC, split into parallel range reads.

The critical-stock export selects the coverage view of the ERP database through a relay database.
In Spark the same read is one JDBC source: the query runs on the remote side (``query`` or
``dbtable``), and with a numeric or date ``partition_column`` and its bounds Spark issues
``num_partitions`` range queries at once instead of pulling every row through one connection.
Credentials come from the caller (for example a secret store); nothing here holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.columns import conform
from tallyspark.plans.supply import STOCK_COVERAGE_SPEC


def read_relay(spark: SparkSession, url: str, query: str, properties: dict[str, str],
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``query`` on the database at ``url``; partitioned when a column and bounds are given."""
    reader = (spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
              .options(**properties))
    if partition_column is None:
        return reader.option("query", query).load()
    # Partitioned reads need a table expression rather than the "query" option.
    return (reader.option("dbtable", f"({query}) relay_source")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions)).load())


def read_coverage_through_relay(spark: SparkSession, url: str, view: str, properties: dict[str, str]) -> DataFrame:
    """The coverage view as exported, typed like ``stock_coverage``: columns are matched by name,
    so the remote view must use this library's column names."""
    return conform(read_relay(spark, url, f"SELECT * FROM {view}", properties), STOCK_COVERAGE_SPEC)
