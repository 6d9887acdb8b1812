"""Structured Streaming loads: ledger balances, machine-log totals, daily logins, trailing demand.

Each stream reads a table folder as a file stream (new files are new input), drops repeated records
with streaming de-duplication whose state lives in the checkpoint, aggregates with streaming state,
and writes each micro-batch's changed rows into a keyed Parquet table with ``foreachBatch``
(``update`` output mode emits the full new value of every key a batch touched, so replacing stored
rows by key is exact). Restarting from the checkpoint neither loses nor doubles input.

De-duplication keeps every key it has seen, because the input may arrive in any order; the state
store is RocksDB so that state spills to local disk instead of executor memory. A watermark would
bound that state, but would also drop rows arriving later than its delay. Unless the session says
otherwise the store does not count its rows: the count is a metric only, and keeping it costs one more
lookup for every row written.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform, exact_ratio
from tallyspark.operators.merge import BUCKET, merge_into, path_exists, read_keyed, with_bucket, overwrite_partitions
from tallyspark.plans.molds import MOLD_REASON, STOP, TIME
from tallyspark.plans.usage import FAILED, LOGIN, LOGOUT
from tallyspark.sources.tables import SCHEMAS, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table folder (or single-file table) read as a file stream with its declared schema."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def replace_by_key(path: str, key: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink: rows of a batch replace the stored rows with the same key.

    The latest batch always wins, also when a new checkpoint counts its batches from 0 over an old table.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        def combine(df: DataFrame) -> DataFrame:
            others = [c for c in df.columns if c not in (*key, BUCKET, "_new")]
            best = F.max(F.struct(F.col("_new"), *[F.col(c) for c in others])).alias("_b")
            return df.groupBy(*key, BUCKET).agg(best).select(
                *key, BUCKET, F.lit(0).alias("_new"), *[F.col(f"_b.{c}").alias(c) for c in others])

        merge_into(batch.withColumn("_new", F.lit(1)), path, key, combine)
    return write


def run_until_caught_up(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "update") -> None:
    """Process everything available now, then stop; the checkpoint remembers where it ended."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    if spark.conf.get(COUNT_STATE_ROWS, None) is None:
        spark.conf.set(COUNT_STATE_ROWS, "false")
    q = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# --------------------------------------------------------------------------- ledger balances


def stream_ledger_balances(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Balance, postings and last date per item and warehouse, kept current from the ledger stream."""
    path = os.path.join(root, "balances")
    ledger = stream_table(spark, folder, "stock_ledger", max_files).dropDuplicates(["trans_seq"])
    totals = (ledger.groupBy("item_code", "warehouse")
              .agg(F.sum(F.col("in_qty") - F.col("out_qty")).alias("balance"),
                   F.count(F.lit(1)).alias("postings"), F.max("doc_date").alias("last_doc_date")))
    run_until_caught_up(totals, replace_by_key(path, ["item_code", "warehouse"]), os.path.join(root, "_checkpoint"))
    return conform(read_keyed(spark, path), "item_code string, warehouse string, balance decimal(38,6), "
                                            "postings bigint, last_doc_date date")


# --------------------------------------------------------------------------- machine log


def ingest_shop_events_stream(spark: SparkSession, folder: str, root: str,
                              max_files: int | None = None) -> DataFrame:
    """Per-order stoppage and timing totals from the machine log, repeats counted once."""
    path = os.path.join(root, "order_totals")
    ev = stream_table(spark, folder, "shop_events", max_files).dropDuplicates(["event_id"])
    stop, timing = F.col("event_kind") == STOP, F.col("event_kind") == TIME
    totals = (ev.groupBy("work_order")
              .agg(F.count_if(stop).alias("stops"),
                   F.count_if(stop & (F.col("reason") == MOLD_REASON)).alias("mold_stops"),
                   F.count_if(timing).alias("timings"), F.count_if(F.col("cycle") == 0).alias("zero_cycles"),
                   F.sum("cycle").alias("cycle_sum"), F.count("cycle").alias("cycle_count"),
                   F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event")))
    run_until_caught_up(totals, replace_by_key(path, ["work_order"]), os.path.join(root, "_checkpoint"))
    out = read_keyed(spark, path).withColumn(
        "mean_cycle", exact_ratio(F.col("cycle_sum"), F.col("cycle_count"), 6, den_scale=0))
    return conform(out, "work_order bigint, stops bigint, mold_stops bigint, timings bigint, zero_cycles bigint, "
                        "mean_cycle decimal(38,6), first_event timestamp_ntz, last_event timestamp_ntz")


# --------------------------------------------------------------------------- logins


def ingest_login_stream(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Daily logins, logouts and failures per user code, exact repeats counted once."""
    path = os.path.join(root, "daily_logins")
    ev = stream_table(spark, folder, "login_log", max_files).dropDuplicates()
    action = F.col("action")
    daily = (ev.groupBy("user_code", F.to_date("session_ts").alias("day"))
             .agg(F.count_if(action == LOGIN).alias("logins"), F.count_if(action == LOGOUT).alias("logouts"),
                  F.count_if(action == FAILED).alias("failures")))
    run_until_caught_up(daily, replace_by_key(path, ["user_code", "day"]), os.path.join(root, "_checkpoint"))
    return conform(read_keyed(spark, path), "user_code string, day date, logins bigint, logouts bigint, "
                                            "failures bigint")
