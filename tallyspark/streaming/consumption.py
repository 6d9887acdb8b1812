"""Trailing delivered quantity per item, kept current as delivery lines and header versions arrive.

Two file streams feed three stored tables under one folder:

* ``headers``   -- newest version per document (bucketed by document);
* ``lines``     -- delivery lines once each, bucketed by *item*, so one item's lines sit together;
* ``consumption`` -- the delivered quantity per item and document date, bucketed by item like the lines.
  The trailing window is applied when the table is read, so it follows the report date.

A micro-batch of lines touches the buckets of its items; a micro-batch of header versions touches
the buckets of the items on those documents (found with a semi join against the stored lines). Only
touched buckets are recomputed, from the stored lines and current headers, and overwritten whole --
so a cancelled document's quantity disappears, a line that arrived before its header is counted once
the header comes, and replaying a batch after a restart recomputes the same numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform
from tallyspark.operators.documents import DELIVERY
from tallyspark.operators.merge import (BUCKET, has_data, insert_absent, keep_newest, merge_into,
                                        overwrite_partitions, table_buckets, with_bucket)
from tallyspark.plans.supply import DEMAND_DAYS, TRAILING_CONSUMPTION_SPEC, as_of_column, daily_rate
from tallyspark.streaming.streams import run_until_caught_up, stream_table

HEADER_COLUMNS = ["doc_id", "updated_at", "doc_date", "canceled"]
LINE_COLUMNS = ["doc_id", "line_num", "item_code", "quantity"]


class TrailingConsumption:
    """The stored state of one trailing-demand table; see the module documentation."""

    def __init__(self, spark: SparkSession, root: str, as_of, days: int = DEMAND_DAYS,
                 buckets: int | None = None):
        self.spark, self.root, self.as_of, self.days = spark, root, as_of, days
        # All three tables must agree on the buckets, so the lines' stored count holds for them all.
        self.buckets = table_buckets(spark, os.path.join(root, "lines"), buckets)
        self.headers = os.path.join(root, "headers")
        self.lines = os.path.join(root, "lines")
        self.consumption = os.path.join(root, "consumption")

    def _recompute(self, touched: DataFrame) -> None:
        """Rewrite the consumption buckets listed in ``touched`` (one column, ``bucket``)."""
        touched = touched.distinct()
        markers = touched.select(F.lit(None).cast("string").alias("item_code"),
                                 F.lit(None).cast("date").alias("doc_date"),
                                 F.lit(None).cast("decimal(38,6)").alias("consumption"), BUCKET)
        totals = markers
        if has_data(self.spark, self.lines) and has_data(self.spark, self.headers):
            live = (self.spark.read.parquet(self.headers)
                    .filter((F.col("canceled") == "N") & F.col("doc_date").isNotNull()).select("doc_id", "doc_date"))
            lines = self.spark.read.parquet(self.lines).join(F.broadcast(touched), BUCKET, "left_semi")
            sums = (lines.join(live, "doc_id", "inner").groupBy("item_code", "doc_date", BUCKET)
                    .agg(F.sum("quantity").cast("decimal(38,6)").alias("consumption")))
            totals = sums.unionByName(markers)
        overwrite_partitions(totals, self.consumption, [BUCKET])

    def add_headers(self, batch: DataFrame, epoch: int | None = None) -> None:
        # Every header is kept: a delivery line counts by its document's header whatever its type.
        batch = batch.select(*HEADER_COLUMNS)
        merge_into(batch, self.headers, ["doc_id"], keep_newest(["doc_id", BUCKET], "updated_at"), self.buckets)
        if has_data(self.spark, self.lines):
            docs = batch.select("doc_id").distinct()
            touched = self.spark.read.parquet(self.lines).join(docs, "doc_id", "left_semi").select(BUCKET)
            self._recompute(touched)

    def add_lines(self, batch: DataFrame, epoch: int | None = None) -> None:
        batch = batch.filter(F.col("obj_type") == DELIVERY).select(*LINE_COLUMNS)
        insert_absent(batch, self.lines, ["doc_id", "line_num"], bucket_key=["item_code"], buckets=self.buckets)
        self._recompute(with_bucket(batch.select("item_code"), ["item_code"], self.buckets).select(BUCKET))

    def read(self) -> DataFrame:
        if not has_data(self.spark, self.consumption):
            return self.spark.createDataFrame([], TRAILING_CONSUMPTION_SPEC)
        since = F.date_sub(as_of_column(self.as_of), self.days)
        stored = (self.spark.read.parquet(self.consumption)
                  .filter(F.col("item_code").isNotNull() & (F.col("doc_date") >= since))
                  .groupBy("item_code").agg(F.sum("consumption").cast("decimal(38,6)").alias("consumption")))
        return conform(stored.withColumn("daily_consumption", daily_rate(F.col("consumption"))),
                       TRAILING_CONSUMPTION_SPEC)


def incremental_consumption_refresh(spark: SparkSession, folder: str, root: str, as_of,
                                    days: int = DEMAND_DAYS, max_files: int | None = None) -> DataFrame:
    """Bring the trailing-demand table under ``root`` up to date with new headers and lines."""
    state = TrailingConsumption(spark, root, as_of, days)
    headers = stream_table(spark, folder, "doc_headers", max_files)
    run_until_caught_up(headers, state.add_headers, os.path.join(root, "_checkpoint_headers"), "append")
    lines = stream_table(spark, folder, "doc_lines", max_files)
    run_until_caught_up(lines, state.add_lines, os.path.join(root, "_checkpoint_lines"), "append")
    return state.read()
