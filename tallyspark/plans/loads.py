"""Loads that keep stored tables current: headers, lines, ledger, catalog, machine log, exports,
and the dated critical-stock run.

Each load writes below a folder the caller names, re-runs safely (the stored state after a repeat or
a restart equals the state after one clean run), and returns the stored result as a DataFrame. That
DataFrame reads the stored files lazily: use it before the next load into the same folder rewrites them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform
from tallyspark.operators.merge import (has_data, insert_absent, keep_newest, merge_into,
                                        overwrite_partitions, path_exists, read_keyed)
from tallyspark.plans import supply, valuation
from tallyspark.plans.molds import STOP, TIME
from tallyspark.sources import exports

HEADER_STATE = ["doc_id", "updated_at", "obj_type", "doc_num", "doc_date", "canceled", "doc_status"]


def merge_document_headers(records: DataFrame, root: str) -> DataFrame:
    """Upsert header change records into ``root/headers``: the newest version per document.

    The stored row also keeps the distinct ``updated_at`` stamps seen for the document, so
    ``versions`` stays right whatever order or batching the records arrive in, and a record older
    than the stored version changes nothing but that count.
    """
    path = os.path.join(root, "headers")
    batch = records.select(*HEADER_STATE).withColumn("stamps", F.array(F.col("updated_at")))

    def combine(df: DataFrame) -> DataFrame:
        rest = [c for c in HEADER_STATE if c not in ("doc_id", "updated_at")]
        return (df.groupBy("doc_id", "bucket")
                .agg(F.max(F.struct("updated_at", *rest)).alias("v"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("stamps")))).alias("stamps"))
                .select("doc_id", "bucket", "v.*", "stamps"))

    merge_into(batch, path, ["doc_id"], combine)
    return current_headers_table(records.sparkSession, root)


def current_headers_table(spark: SparkSession, root: str) -> DataFrame:
    stored = read_keyed(spark, os.path.join(root, "headers"))
    return conform(stored.withColumn("versions", F.size("stamps")),
                   "doc_id bigint, obj_type int, doc_num bigint, doc_date date, canceled string, "
                   "doc_status string, updated_at timestamp_ntz, versions bigint")


LINE_CHECKS = ["no_header", "unknown_item", "no_warehouse", "no_quantity", "bad_quantity"]


def validate_lines(lines: DataFrame, headers: DataFrame, articles: DataFrame) -> DataFrame:
    """Distinct lines with the first failing check as ``reason`` (NULL when the line is good)."""
    docs = headers.select("doc_id").distinct().withColumn("_has_header", F.lit(True))
    items = articles.select("item_code").distinct().withColumn("_known_item", F.lit(True))
    ln = (lines.dropDuplicates(["doc_id", "line_num"])
          .join(docs, "doc_id", "left").join(items, "item_code", "left"))
    reason = (F.when(F.col("_has_header").isNull(), F.lit("no_header"))
              .when(F.col("_known_item").isNull(), F.lit("unknown_item"))
              .when(F.col("warehouse").isNull(), F.lit("no_warehouse"))
              .when(F.col("quantity").isNull(), F.lit("no_quantity"))
              .when(F.col("quantity") <= 0, F.lit("bad_quantity")))
    return ln.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop(
        "_has_header", "_known_item")


def _store_verdicts(checked: DataFrame, good_path: str, bad_path: str, key: list[str]) -> DataFrame:
    """Store validated rows and return the current verdict per key: the row, and its ``reason`` if rejected.

    An accepted key stays accepted and hides its earlier rejections, so a row that was rejected for want of
    a parent counts as accepted once the parent has come. A reject is stored when its reason differs from the
    latest one stored for its key, so a reason may come back. Repeating a load adds nothing.
    """
    spark = checked.sparkSession
    checked = checked.persist()
    columns = [c for c in checked.columns if c not in key]

    def latest(rejects: DataFrame) -> DataFrame:
        return rejects.groupBy(*key).agg(F.max_by(F.struct(*columns), "seen_at").alias("_row")).select(*key, "_row.*")

    try:
        good_rows = checked.filter("reason IS NULL").drop("reason")
        bad_rows = checked.filter("reason IS NOT NULL").withColumn("seen_at", F.current_timestamp())
        known = latest(read_keyed(spark, bad_path, bad_rows.schema)).select(*key, "reason")
        insert_absent(good_rows, good_path, key, one_per_key=True)
        insert_absent(bad_rows.join(known, [*key, "reason"], "left_anti"), bad_path, [*key, "seen_at"], bucket_key=key, one_per_key=True)
    finally:
        checked.unpersist()
    good = read_keyed(spark, good_path, good_rows.schema)
    rejected = latest(read_keyed(spark, bad_path, bad_rows.schema)).join(good.select(*key), key, "left_anti")
    return good.withColumn("reason", F.lit(None).cast("string")).unionByName(rejected, allowMissingColumns=True)


def load_document_lines(lines: DataFrame, headers: DataFrame, articles: DataFrame, root: str) -> DataFrame:
    """Accepted lines go to ``root/lines``, rejected ones with their reason to ``root/lines_rejected``.

    The result has one row per ``(doc_id, line_num)`` with its current verdict.
    """
    checked = validate_lines(lines, headers, articles).drop("accepted")
    out = _store_verdicts(checked, os.path.join(root, "lines"), os.path.join(root, "lines_rejected"),
                          ["doc_id", "line_num"]).withColumn("accepted", F.col("reason").isNull())
    return conform(out, "doc_id bigint, line_num int, item_code string, accepted boolean, reason string")


def load_stock_ledger(ledger: DataFrame, root: str) -> DataFrame:
    """Append postings to ``root/ledger`` once each (keyed by ``trans_seq``); counts per type."""
    path = os.path.join(root, "ledger")
    insert_absent(ledger, path, ["trans_seq"])
    stored = read_keyed(ledger.sparkSession, path)
    out = stored.groupBy("trans_type").agg(F.count(F.lit(1)).alias("postings"),
                                           F.sum("in_qty").alias("in_qty"), F.sum("out_qty").alias("out_qty"))
    return conform(out, "trans_type int, postings bigint, in_qty decimal(38,6), out_qty decimal(38,6)")


def catalog_snapshot_load(snapshot: DataFrame, root: str) -> DataFrame:
    """Upsert a catalog snapshot into ``root/catalog``: an object is replaced only by a newer one.

    ``root/catalog_changes`` gets a row for every object that a load adds or replaces, with the version it
    brought and whether the object was known before.
    """
    spark, path = snapshot.sparkSession, os.path.join(root, "catalog")
    cols = ["object_id", "updated_at", "object_kind", "schema_name", "object_name", "category_id",
            "category_name", "object_text", "created_at", "dependencies"]
    rows = snapshot.select(*cols)
    held = read_keyed(spark, path, rows.schema).select("object_id", F.col("updated_at").alias("_held"),
                                                       F.lit(True).alias("known"))
    newer = (rows.join(held, "object_id", "left")
             .filter(F.col("known").isNull() | (F.col("updated_at") > F.col("_held")).eqNullSafe(True)
                     | (F.col("_held").isNull() & F.col("updated_at").isNotNull()))
             .withColumn("known", F.coalesce("known", F.lit(False))).drop("_held").persist())
    try:
        if not newer.isEmpty():
            changes = newer.select("object_id", "object_kind", "object_name", "updated_at", "known")
            insert_absent(changes, os.path.join(root, "catalog_changes"), ["object_id", "updated_at"],
                          bucket_key=["object_id"])
            merge_into(newer.drop("known"), path, ["object_id"], keep_newest(["object_id", "bucket"], "updated_at"))
    finally:
        newer.unpersist()
    return conform(read_keyed(spark, path, rows.schema),
                   "object_id bigint, object_kind string, object_name string, updated_at timestamp_ntz")


def record_changed_objects(impact: DataFrame, since: dt.datetime, root: str) -> DataFrame:
    """Keep the changed objects of an impact report in ``root/changed_objects``, one partition per load time."""
    changed = impact.filter("changed").select("object_id", "object_kind", "object_name")
    replace_partitions(changed, os.path.join(root, "changed_objects"), "since", [since.strftime("%Y-%m-%dT%H-%M-%S")])
    return impact


def replace_partitions(rows: DataFrame, path: str, column: str, values: Sequence[str]) -> None:
    """Replace the partitions ``values`` of ``column``, also those that have no rows any more.

    Rows without the column belong to the only value.
    """
    spark = rows.sparkSession
    keyed = rows if column in rows.columns else rows.withColumn(column, F.lit(values[0]))
    filled = {r[0] for r in keyed.select(F.col(column).cast("string")).distinct().collect()}
    overwrite_partitions(keyed, path, [column])
    for value in set(values) - filled:
        partition = os.path.join(path, f"{column}={value}")
        if path_exists(spark, partition):
            spark.createDataFrame([], keyed.drop(column).schema).write.mode("overwrite").parquet(partition)


def month_end_stock_valuation(bin_stock: DataFrame, ledger: DataFrame, transfers: DataFrame, start: dt.date, end: dt.date,
                              root: str) -> DataFrame:
    """Value the stock at the month ends from ``start`` to ``end`` and store them in ``root/month_end_stock``.

    A month that is run again replaces its own partition only. The result has the months of this run.
    """
    path = os.path.join(root, "month_end_stock")
    rows = valuation.month_end_stock(bin_stock, ledger, transfers, start, end).persist()
    months = [dt.date(start.year + (start.month + k) // 12, (start.month + k) % 12 + 1, 1) - dt.timedelta(days=1)
              for k in range((end.year - start.year) * 12 + end.month - start.month + 1)]
    try:
        replace_partitions(rows, path, "month_end", [m.isoformat() for m in months])
    finally:
        rows.unpersist()
    stored = bin_stock.sparkSession.read.schema(rows.schema).parquet(path)
    return conform(stored.filter(F.col("month_end").isin(months)), valuation.MONTH_END_SPEC)


LATE_AFTER = "1 day"


def classify_events(events: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Distinct machine-log events with the first failing check as ``reason`` (NULL when valid)."""
    orders = work_orders.select("work_order").distinct().withColumn("_known", F.lit(True))
    ev = events.dropDuplicates(["event_id"]).join(orders, "work_order", "left")
    late = F.col("ingest_ts") > F.col("event_ts") + F.expr(f"INTERVAL {LATE_AFTER}")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_order"))
              .when(late, F.lit("late"))
              .when((F.col("event_kind") == STOP) & F.col("reason").isNull(), F.lit("stop_without_reason"))
              .when((F.col("event_kind") == TIME) & F.col("cycle").isNull(), F.lit("timing_without_cycle")))
    return (ev.withColumn("_check", reason).drop("_known")
            .withColumnRenamed("reason", "stop_reason").withColumnRenamed("_check", "reason"))


def quarantine_shop_events(events: DataFrame, work_orders: DataFrame, root: str) -> DataFrame:
    """Valid events to ``root/events``, rejects with their reason to ``root/events_rejected``.

    The result has one row per event with its current verdict.
    """
    out = _store_verdicts(classify_events(events, work_orders), os.path.join(root, "events"),
                          os.path.join(root, "events_rejected"), ["event_id"])
    return conform(out, "event_id bigint, work_order bigint, event_kind string, reason string")


# --------------------------------------------------------------------------- exported reports


def _export_rows(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored export rows; files without a data row leave an empty table of the same columns."""
    return spark.read.schema(like.schema).parquet(path) if has_data(spark, path) else spark.createDataFrame([], like.schema)


def ingest_stock_export(lines: DataFrame, root: str) -> DataFrame:
    """Load export lines into ``root/export_rows``, skipping files already loaded.

    Rows are written partitioned by ``report_file`` with a dynamic overwrite, so a file that was
    half written when a run stopped is simply rewritten on the next run. Rows with any bad cell are
    also written, with their raw line, to ``root/export_rejected``. A file is recorded in
    ``root/export_files`` only after both writes, which is what later runs skip on.
    """
    spark = lines.sparkSession
    log_path = os.path.join(root, "export_files")
    rows_path = os.path.join(root, "export_rows")
    bad_path = os.path.join(root, "export_rejected")
    pending = lines
    if has_data(spark, log_path):
        pending = lines.join(spark.read.parquet(log_path), "file_name", "left_anti")
    pending = pending.persist()
    typed = exports.typed_export(pending).withColumn("report_file", F.col("file_name"))
    try:
        if not pending.isEmpty():
            overwrite_partitions(typed, rows_path, ["report_file"])
            raw = pending.select("file_name", "line_no", F.decode("raw", exports.ENCODING).alias("raw_line"))
            new = pending.select(F.col("file_name").alias("report_file")).distinct()
            bad = (_export_rows(spark, rows_path, typed).join(new, "report_file", "left_semi")
                   .filter(F.size("parse_errors") > 0).join(raw, ["file_name", "line_no"], "inner"))
            overwrite_partitions(bad, bad_path, ["report_file"])
            files = pending.select("file_name").distinct()
            files.write.mode("append").parquet(log_path)
    finally:
        pending.unpersist()
    out = _export_rows(spark, rows_path, typed).withColumn("error_count", F.size("parse_errors"))
    return conform(out, "file_name string, line_no bigint, item_code string, meets_target int, status string, "
                        "error_count int")


# --------------------------------------------------------------------------- daily critical-stock run


def daily_stock_alert_run(articles: DataFrame, bin_stock: DataFrame, headers: DataFrame, lines: DataFrame,
                          as_of, root: str, goal: float = supply.GOAL) -> DataFrame:
    """Coverage for ``as_of``, written as a dated detail partition and a dated summary partition.

    The coverage is computed once and persisted for the three uses (detail, summary, emptiness
    check). Re-running a date replaces only that date's partitions. An empty report writes no detail;
    if an earlier run of the date left some, an empty table takes its place.
    """
    spark = articles.sparkSession
    report_date = supply.as_of_column(as_of)
    coverage = supply.stock_coverage(articles, bin_stock, headers, lines, as_of).persist()
    detail_path = os.path.join(root, "coverage_detail")
    try:
        detail = supply.stock_coverage_export(coverage).withColumn("report_date", report_date)
        if not coverage.isEmpty():
            overwrite_partitions(detail, detail_path, ["report_date"])
        else:
            day = spark.range(1).select(report_date.cast("string")).first()[0]
            partition = os.path.join(detail_path, f"report_date={day}")
            if path_exists(spark, partition):
                detail.drop("report_date").write.mode("overwrite").parquet(partition)
        summary = supply.compliance_summary(coverage, goal).withColumn("report_date", report_date)
        overwrite_partitions(summary, os.path.join(root, "coverage_summary"), ["report_date"])
    finally:
        coverage.unpersist()
    stored = (spark.read.parquet(os.path.join(root, "coverage_summary"))
              .filter(F.col("report_date") == report_date))
    return conform(stored, "report_date date, " + supply.COMPLIANCE_SPEC)
