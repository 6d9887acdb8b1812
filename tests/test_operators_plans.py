"""Building blocks against plain windows, approximate results against exact ones, and plan checks."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.operators.merge import compact, insert_absent, one_per_key_in_buckets, read_keyed, with_bucket
from tallyspark.operators.ranking import latest_per_key
from tallyspark.operators.running import running_total
from tallyspark.operators.sequence import ordered_running
from tallyspark.plans import inventory, supply, usage
from tallyspark.sources.tables import Tables

from conftest import folder, make


def test_running_total_equals_one_window_whatever_the_partitioning(spark):
    led = inventory.distinct_ledger(Tables(spark, folder()).stock_ledger).withColumn(
        "net", F.col("in_qty") - F.col("out_qty"))
    w = Window.partitionBy("item_code", "warehouse").orderBy("doc_date", "trans_seq")
    expected = {r.trans_seq: r.b for r in led.select("trans_seq", F.sum("net").over(w).alias("b")).collect()}
    for parts in (1, 7):
        got = running_total(led.repartition(parts), ["item_code", "warehouse"], "doc_date", "trans_seq", "net")
        assert {r.trans_seq: r.running for r in got.collect()} == expected


def test_running_balance_shuffles_the_postings_once(spark):
    out = inventory.ledger_running_balance(Tables(spark, folder()).stock_ledger)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    postings = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "REPARTITION_BY_COL" in line]
    assert sum("ReusedExchange" in line for line in postings) == 1 and len(postings) == 2, plan


def test_running_balance_of_odd_postings(spark):
    """Made-up postings: copies, one number with two quantities, and missing dates, keys and quantities."""
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [(1, "a", "w", d1, 5, 0), (1, "a", "w", d1, 5, 0), (2, "a", "w", d1, 0, 2), (3, "a", "w", d2, 4, 0), (3, "a", "w", d2, 6, 0),
            (4, "a", "w", None, 100, 0), (4, "a", "w", None, 100, 0), (5, None, "w", d1, 1, 0), (6, "a", None, d1, 1, 0),
            (7, "b", "w", d1, None, 1), (8, "b", "w", d2, 3, 0), (9, "c", "w", None, 1, 0)]
    names = ("trans_seq", "item_code", "warehouse", "doc_date", "in_qty", "out_qty")
    ledger = make(spark, "stock_ledger", [{n: D(v) if n.endswith("qty") and v is not None else v for n, v in zip(names, r)} for r in rows])
    got = sorted((r.trans_seq, r.balance) for r in inventory.ledger_running_balance(ledger).collect() if r.trans_seq != 3)
    assert got == [(1, 105), (2, 103), (7, None), (8, 3)]
    both = inventory.ledger_running_balance(ledger).filter("trans_seq = 3").collect()
    assert len(both) == 2 and max(r.balance for r in both) == 113
    assert inventory.ledger_running_balance(ledger.limit(0)).collect() == []


def test_first_load_drops_copies_in_the_shuffle_of_the_write(spark):
    rows = [(1, "a"), (1, "a"), (None, "n"), (None, "n"), (2, None), (2, None), (3, "c")]
    df = spark.createDataFrame(rows, "trans_seq bigint, item string").repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="first-"), "ledger")
    insert_absent(df.limit(0), path, ["trans_seq"], buckets=4)
    for _ in range(2):
        insert_absent(df, path, ["trans_seq"], buckets=4)
        assert sorted(map(tuple, read_keyed(spark, path).collect()), key=str) == sorted(set(rows), key=str)
    placed = one_per_key_in_buckets(with_bucket(spark.range(4000), ["id"], 1), ["id"])
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(bucket" in plan, plan
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        assert placed.select(F.spark_partition_id()).distinct().count() > 1  # one bucket, several tasks
    finally:
        spark.conf.unset(merging)


def test_insert_absent_resumes_and_repeats_without_copies(spark):
    rows = [(1, 0, "a"), (1, 1, "b"), (2, 0, "c"), (None, 0, "n"), (3, None, "m"), (2, 0, "c")]
    df = spark.createDataFrame(rows, "doc_id bigint, line_num int, item string")
    path = os.path.join(tempfile.mkdtemp(prefix="insert-"), "lines")
    key = ["doc_id", "line_num"]
    def data_files():
        return sorted(f for _, _, files in os.walk(path) for f in files if f.endswith(".parquet"))

    insert_absent(df.filter(F.col("doc_id") == 1), path, key, buckets=4)  # a run that stopped early
    insert_absent(df, path, key, buckets=4)  # the resumed run
    after_resume = data_files()
    insert_absent(df, path, key, buckets=4)  # a repeat finds nothing new and writes no file
    assert data_files() == after_resume
    got = sorted((tuple(r) for r in read_keyed(spark, path).collect()), key=repr)
    assert got == sorted({r for r in rows}, key=repr)


def test_compaction_leaves_one_file_per_bucket_and_the_same_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="compact-"), "ledger")
    for part in range(3):  # three loads, each appending a file to most buckets
        insert_absent(spark.range(part * 100, part * 100 + 100).withColumnRenamed("id", "trans_seq"), path,
                      ["trans_seq"], buckets=4)

    def files_per_bucket():
        return sorted(len([f for f in files if f.endswith(".parquet")])
                      for d, _, files in os.walk(path) if os.path.basename(d).startswith("bucket="))

    assert max(files_per_bucket()) == 3
    compact(spark, path)
    assert files_per_bucket() == [1, 1, 1, 1]
    assert sorted(r.trans_seq for r in read_keyed(spark, path).collect()) == list(range(300))
    compact(spark, path)  # nothing crowded: nothing changes
    assert files_per_bucket() == [1, 1, 1, 1]


def test_global_numbering_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v"), F.col("id").alias("k")).repartition(5)
    got = ordered_running(df, [F.col("v").desc(), F.col("k")], value="v", total_col="total")
    w = Window.orderBy(F.col("v").desc(), F.col("k"))
    exp = df.select("k", (F.row_number().over(w) - 1).alias("i"), F.sum("v").over(w).alias("s"))
    assert sorted((r.k, r.row_index, r.running) for r in got.collect()) == sorted(tuple(r) for r in exp.collect())


def test_latest_per_key_equals_row_number(spark):
    t = Tables(spark, folder())
    lines = t.doc_lines.dropDuplicates(["doc_id", "line_num"])
    got = latest_per_key(lines, ["item_code"], ["line_num", "doc_id"], ["quantity"])
    w = Window.partitionBy("item_code").orderBy(F.col("line_num").desc(), F.col("doc_id").desc())
    exp = lines.withColumn("r", F.row_number().over(w)).filter("r = 1").select("item_code", "line_num", "doc_id",
                                                                                  "quantity")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_quantile_ranks_within_one_percent(spark):
    t = Tables(spark, folder())
    q = {r.item_code: r for r in supply.approx_daily_demand_quantiles(t.doc_headers, t.doc_lines).collect()}
    from tallyspark.operators.documents import DELIVERY, live_lines
    daily = (live_lines(t.doc_headers, t.doc_lines, [DELIVERY], header_columns=("doc_date",))
             .groupBy("item_code", "doc_date").agg(F.sum("quantity").cast("double").alias("x")))
    per_item = {}
    for r in daily.collect():
        per_item.setdefault(r.item_code, []).append(r.x)
    for item, xs in per_item.items():
        xs = np.sort(np.array([x for x in xs if x is not None]))
        row = q[item]
        assert row.n_days == len(per_item[item])
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            lo, hi = np.searchsorted(xs, v, "left"), np.searchsorted(xs, v, "right")
            target = p * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_monthly_active_users_within_five_percent(spark):
    log = Tables(spark, folder()).login_log
    got = {(r.year, r.month): r for r in usage.approx_monthly_active_users(log).collect()}
    exact = (log.filter("action = 'L'").distinct()
             .groupBy(F.year("session_ts").alias("y"), F.month("session_ts").alias("m"))
             .agg(F.count_distinct("user_code").alias("u"), F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.y, r.m)]
        assert g.logins == r.n and abs(g.users - r.u) <= 0.05 * r.u


def test_census_reports_missing_tables(spark):
    rows = {r.table_name: (r.exists, r.row_count) for r in jobs.table_census(spark, folder()).collect()}
    assert rows["stock_transfers"] == (False, None)
    assert rows["doc_lines"] == (True, Tables(spark, folder()).doc_lines.count())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_and_no_cartesian_product(spark):
    for name in ["stock_coverage", "current_stock", "mold_performance", "kg_processed", "login_sessions",
                 "peak_concurrent_users", "view_lineage", "coerce_export_columns", "fifo_stock_ageing"]:
        plan = _plan(getattr(jobs, name)(spark, folder()))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} uses {bad}"


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.stock_by_warehouse(spark, folder()))
    assert "ReadSchema: struct<item_code:string,warehouse:string,on_hand:decimal(18,6)>" in plan
    assert "PushedFilters: [In(warehouse" in plan
