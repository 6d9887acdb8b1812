"""Keyed upserts into Parquet tables, without a table format that supports ``MERGE``.

A keyed table is stored partitioned by ``bucket = pmod(xxhash64(key), buckets)``. Merging a batch
rewrites only the buckets the batch touches:

1. read the touched buckets of the stored table (a semi join on the bucket column, which dynamic
   partition pruning turns into a partition filter) and union them with the batch;
2. reduce the union with the table's combine rule (for example "newest version per key");
3. write the result to a staging folder, then move it into place with a dynamic-partition overwrite
   of exactly those buckets.

Step 3 is needed because Spark cannot overwrite a path it is reading. Every combine rule used here
is idempotent and order-independent, so re-running a batch after a failure at any step -- or loading
it twice -- leaves the same table.

Buckets whose rows come out as they were are not written again.

Sizing: the bucket count bounds how much one batch rewrites. ``tallyspark.merge.buckets`` sets it when a
table is created and it is stored beside the table from then on; choose it so that a bucket stays in the
low gigabytes (for example 4096 for tens of terabytes). The size of a bucket decides how many tasks write
it (``rebalance``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_BUCKETS = 64
BUCKET = "bucket"
BUCKETS_CONF = "tallyspark.merge.buckets"
BUCKETS_FILE = "_buckets-"


def configured_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data files or partitions, and not just the markers of an empty write."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(p))


def table_buckets(spark: SparkSession, path: str, wanted: int | None = None) -> int:
    """The table's bucket count: as stored with it, else ``wanted`` or the session's, which is then stored."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        for f in fs.listStatus(p):
            if f.getPath().getName().startswith(BUCKETS_FILE):
                return int(f.getPath().getName().removeprefix(BUCKETS_FILE))
    buckets = wanted or configured_buckets(spark)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"{BUCKETS_FILE}{buckets}")
    fs.create(marker).close()
    return buckets


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def with_bucket(df: DataFrame, key: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int"))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are.

    Rows are gathered by partition value; large partitions are split over several tasks by their size.
    """
    (df.hint("rebalance", *partition_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def staged_overwrite(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Materialise ``df`` in a staging folder, then overwrite its partitions of ``path``."""
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(staging)
    try:
        overwrite_partitions(spark.read.parquet(staging), path, partition_by)
    finally:
        remove_own_folder(spark, staging)


def merge_into(updates: DataFrame, path: str, key: Sequence[str],
               combine: Callable[[DataFrame], DataFrame], buckets: int | None = None) -> None:
    """Merge ``updates`` into the keyed table at ``path`` with the ``combine`` rule.

    ``combine`` receives stored rows and new rows of the touched buckets (same columns, stored rows
    first in no particular order) and returns the rows to keep; it must keep the bucket column.
    """
    spark = updates.sparkSession
    held = has_data(spark, path)
    batch = with_bucket(updates, key, table_buckets(spark, path, buckets))
    if not held:
        staged_overwrite(combine(batch), path, [BUCKET])
        return
    touched = batch.select(BUCKET).distinct()
    stored = spark.read.parquet(path).join(F.broadcast(touched), BUCKET, "left_semi")
    merged = combine(stored.unionByName(batch, allowMissingColumns=True)).persist()
    try:
        def prints(df: DataFrame, name: str) -> DataFrame:
            row = F.xxhash64(*[F.col(c) for c in merged.columns]).cast("decimal(38,0)")
            return df.groupBy(BUCKET).agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias(name))

        changed = (prints(merged, "_new").join(prints(stored, "_old"), BUCKET, "left")
                   .filter(~F.col("_new").eqNullSafe(F.col("_old"))).select(BUCKET)
                   if set(merged.columns) <= set(stored.columns) else touched)
        fresh = merged.join(F.broadcast(changed), BUCKET, "left_semi")
        if not fresh.isEmpty():
            staged_overwrite(fresh, path, [BUCKET])
    finally:
        merged.unpersist()


def insert_absent(rows: DataFrame, path: str, key: Sequence[str], bucket_key: Sequence[str] | None = None,
                  buckets: int | None = None, one_per_key: bool = False) -> None:
    """Append to the keyed table at ``path`` the rows whose key it does not hold yet.

    For tables whose rows never change once stored (rows sharing a key are copies), a load only has
    to find the new keys: the batch is reduced to one row per key and anti-joined (null-safe) with the
    stored keys of the buckets it touches, and only the new rows are appended. A load therefore
    writes as much as it brings, and repeating it writes nothing. If a run stops after some of its
    files became visible, the next run inserts exactly the keys still missing.

    ``bucket_key`` (default ``key``) names the columns that choose the bucket; it must be a function
    of the key, so that copies of a row always land in the same bucket. ``one_per_key`` says the rows
    already hold one row per key, which saves the reduction (a shuffle of the batch).

    The first load of a table whose key chooses the bucket does both in one shuffle (``one_per_key_in_buckets``).
    """
    spark = rows.sparkSession
    held = has_data(spark, path)
    first_load = not (held or one_per_key or bucket_key)
    batch = with_bucket(rows if one_per_key or first_load else rows.dropDuplicates(list(key)), list(bucket_key or key),
                        table_buckets(spark, path, buckets))
    if held:
        touched = batch.select(BUCKET).distinct()
        stored = (spark.read.parquet(path).join(F.broadcast(touched), BUCKET, "left_semi")
                  .select(*[F.col(c).alias(f"_stored_{c}") for c in (BUCKET, *key)]))
        same = [F.col(BUCKET) == F.col(f"_stored_{BUCKET}")] + \
            [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in key]
        batch = batch.join(stored, same, "left_anti")
    # As in overwrite_partitions, a bucket that gets many rows is written by several tasks.
    placed = one_per_key_in_buckets(batch, key) if first_load else batch.hint("rebalance", BUCKET)
    placed.write.mode("append").partitionBy(BUCKET).parquet(path)


def one_per_key_in_buckets(batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key``, placed for a write by bucket, with a single shuffle of the rows.

    Ranges of bucket and key bring copies together, give each bucket few files and still split a large bucket
    over several tasks. Finding the ranges reads ``batch`` once more, so it should be cheap to compute.
    The sort that numbers the copies is also the one that the write needs.
    """
    copies = Window.partitionBy(BUCKET, *key).orderBy(BUCKET)
    return (batch.repartitionByRange(BUCKET, *key).withColumn("_copy", F.row_number().over(copies))
            .filter("_copy = 1").drop("_copy"))


def compact(spark: SparkSession, path: str, max_files: int = 1) -> None:
    """Rewrite the buckets of the keyed table at ``path`` that hold more than ``max_files`` data files.

    Loads that append add up to one file per touched bucket each time; compaction folds them back
    together. The crowded buckets are found with a Spark aggregate over the file of each row (at most
    one row per bucket comes out of it) and selected with a semi join, and each is replaced whole from
    a staging copy, so the rows never change and a compaction that stops part-way leaves a correct
    table.
    """
    stored = spark.read.parquet(path)
    crowded = (stored.select(BUCKET, F.input_file_name().alias("_file")).distinct()
               .groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_files"))
               .filter(F.col("_files") > max_files).select(BUCKET))
    staged_overwrite(stored.join(F.broadcast(crowded), BUCKET, "left_semi"), path, [BUCKET])


def read_keyed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The keyed table at ``path``; with ``schema``, a table without any rows yet reads as empty."""
    if schema is not None and not has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BUCKET)


# --------------------------------------------------------------------------- combine rules


def keep_newest(key: Sequence[str], version: str) -> Callable[[DataFrame], DataFrame]:
    """One row per key: the one with the greatest ``version`` (ties keep the greatest row)."""
    def combine(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in (*key, version)]
        best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_best")
        return df.groupBy(*key).agg(best).select(
            *key, *[F.col(f"_best.{c}").alias(c) for c in [version, *others]])
    return combine
