"""Minutes that machines stood still, kept current from the machine log while it arrives in any order.

A stop lasts until the machine's next event, so one late event can shorten a stop that was already counted.
Totals are therefore never added to: each micro-batch rebuilds the machine-days it has events for. Three tables
are kept.

* ``log``: every event once, by month. A batch reads back only the months it touches.
* ``days``: one row per machine and day, with the stops that ended that day and the day's first and last event.
* ``downtime``: the totals. A stop that is still open at the end of a day ends at the first event of the
  machine's next day in ``days``, so no task ever orders more of a machine's log than one day.

Replaying a batch after a failure gives the same tables, since events are stored by their key and all else follows
from them. The stream needs no state store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform
from tallyspark.operators.merge import BUCKET, has_data, staged_overwrite, table_buckets, with_bucket
from tallyspark.plans.molds import STOP
from tallyspark.streaming.streams import run_until_caught_up, stream_table

DOWNTIME_SPEC = "machine string, day date, reason string, stops bigint, minutes double"


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds between two zoneless timestamps, whatever the session's time zone."""
    span = end - start
    parts = {"DAY": 86_400_000_000, "HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000}
    return sum((F.extract(F.lit(unit), span).cast("decimal(18,6)") * F.lit(size)).cast("bigint") for unit, size in parts.items())


def day_parts(events: DataFrame) -> DataFrame:
    """One row per machine and day: stops that ended within it, by reason, and its first and last event."""
    in_day = Window.partitionBy("machine", "day").orderBy("event_ts", "event_id")
    until = F.lead("event_ts").over(in_day)
    ended = (F.col("event_kind") == STOP) & (F.col("until") > F.col("event_ts"))
    by_reason = (events.withColumn("until", until).groupBy("machine", "day", "reason")
                 .agg(F.count_if(ended).alias("stops"),
                      F.sum(F.when(ended, micros_between(F.col("event_ts"), F.col("until")))).alias("micros"),
                      F.min("event_ts").alias("first_ts"),
                      F.max(F.struct("event_ts", "event_id", "event_kind", "reason")).alias("last")))
    return (by_reason.groupBy("machine", "day")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last").alias("last"),
                 F.collect_list(F.when(F.col("stops") > 0, F.struct("reason", "stops", "micros"))).alias("ended")))


def downtime_totals(days: DataFrame) -> DataFrame:
    """Stops and microseconds per machine, day and reason; days without any keep a row of zeros.

    Stops still open at the end of their day are split at each midnight until the machine's next event.
    """
    ended = days.select("machine", "day", F.inline_outer("ended"))
    resumed = F.lead("first_ts").over(Window.partitionBy("machine").orderBy("day"))
    still = (days.withColumn("until", resumed)
             .filter((F.col("last.event_kind") == STOP) & F.col("until").isNotNull())
             .select("machine", F.col("last.event_ts").alias("since"), "until", F.col("last.reason").alias("reason"),
                     F.explode(F.sequence("day", F.to_date("until"))).alias("day")))
    begin = F.greatest("since", F.col("day").cast("timestamp_ntz"))
    end = F.least("until", F.date_add("day", 1).cast("timestamp_ntz"))
    still = still.filter(end > begin).select("machine", "day", "reason", F.lit(1).cast("bigint").alias("stops"),
                                             micros_between(begin, end).alias("micros"))
    return (ended.unionByName(still).groupBy("machine", "day", "reason")
            .agg(F.coalesce(F.sum("stops"), F.lit(0)).alias("stops"), F.coalesce(F.sum("micros"), F.lit(0)).alias("micros")))


def _store_new_events(batch: DataFrame, path: str) -> None:
    spark = batch.sparkSession
    new = batch.dropDuplicates(["event_id"])
    if has_data(spark, path):
        months = F.broadcast(batch.select("month").distinct())
        held = spark.read.parquet(path).join(months, "month", "left_semi").select("month", "event_id")
        new = new.join(held, ["month", "event_id"], "left_anti")
    new.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path)


def update_downtime(batch: DataFrame, root: str) -> None:
    """Bring the three tables below ``root`` up to date with a batch of machine events.

    Events without a machine are left out. A batch may hold events seen before, and events of any date.
    """
    spark = batch.sparkSession
    log, days, totals = (os.path.join(root, name) for name in ("log", "days", "downtime"))
    day = F.to_date("event_ts")
    batch = (batch.filter("machine IS NOT NULL").select("event_id", "machine", "event_ts", "event_kind", "reason")
             .withColumn("day", day).withColumn("month", F.trunc(day, "month"))).persist()
    try:
        if batch.isEmpty():
            return
        _store_new_events(batch, log)
        touched = batch.select("month", "machine", "day").distinct()
        months = F.broadcast(touched.select("month").distinct())
        events = (spark.read.parquet(log).join(months, "month", "left_semi")
                  .join(touched, ["month", "machine", "day"], "left_semi"))
        buckets = table_buckets(spark, days)
        fresh = with_bucket(day_parts(events), ["machine"], buckets)
        if has_data(spark, days):
            machines = F.broadcast(with_bucket(touched, ["machine"], buckets).select(BUCKET).distinct())
            kept = (spark.read.parquet(days).join(machines, BUCKET, "left_semi")
                    .join(touched, ["machine", "day"], "left_anti"))
            fresh = kept.unionByName(fresh)
        staged_overwrite(fresh, days, [BUCKET])
        machines = F.broadcast(with_bucket(touched, ["machine"], buckets).select(BUCKET).distinct())
        current = spark.read.parquet(days).join(machines, BUCKET, "left_semi").drop(BUCKET)
        staged_overwrite(with_bucket(downtime_totals(current), ["machine"], buckets), totals, [BUCKET])
    finally:
        batch.unpersist()


def machine_downtime_stream(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Stopped minutes and stops per machine, day and reason, after all files of the log not read before."""
    run_until_caught_up(stream_table(spark, folder, "shop_events", max_files), lambda batch, _: update_downtime(batch, root),
                        os.path.join(root, "_checkpoint"), output_mode="append")
    path = os.path.join(root, "downtime")
    if not has_data(spark, path):
        return spark.createDataFrame([], DOWNTIME_SPEC)
    stopped = spark.read.parquet(path).filter("stops > 0")
    return conform(stopped.withColumn("minutes", F.col("micros") / F.lit(60_000_000)), DOWNTIME_SPEC)
