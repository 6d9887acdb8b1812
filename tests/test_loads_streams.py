"""Keyed loads and streams: any batching or order gives the batch result; repeats and restarts change nothing."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyspark.plans import inventory, loads, supply
from tallyspark.sources.tables import Tables, table_path
from tallyspark.streaming import consumption, streams

from conftest import assert_same_rows, folder, make

AS_OF = __import__("datetime").date(2026, 7, 1)


def _split_folder(spark, table, parts, key):
    """Copy ``table`` into a new folder as ``parts`` files, rows spread by ``key`` (in reverse order)."""
    out = tempfile.mkdtemp(prefix="split-")
    src = Tables(spark, folder())
    df = getattr(src, table)
    path = table_path(out, table)
    for i in reversed(range(parts)):
        df.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(path)
    return out


def test_header_merge_any_order_and_batches(spark):
    t = Tables(spark, folder())
    root = tempfile.mkdtemp(prefix="merge-")
    h = t.doc_headers
    late_first = h.filter(F.col("updated_at") >= "2025-01-01")
    loads.merge_document_headers(late_first, root)
    loads.merge_document_headers(h.filter(F.col("updated_at") < "2025-01-01"), root)
    out = loads.merge_document_headers(h, root).collect()  # a full reload changes nothing
    one = loads.merge_document_headers(h, tempfile.mkdtemp(prefix="merge-")).collect()
    assert_same_rows(out, one, "merge")
    assert len(out) == h.select("doc_id").distinct().count()


def test_ledger_load_is_idempotent(spark):
    t = Tables(spark, folder())
    root = tempfile.mkdtemp(prefix="ledger-")
    first = loads.load_stock_ledger(t.stock_ledger.filter("trans_seq % 2 = 0"), root).collect()
    assert first
    twice = loads.load_stock_ledger(t.stock_ledger, root).collect()
    again = loads.load_stock_ledger(t.stock_ledger, root).collect()
    assert_same_rows(twice, again, "reload")
    assert sum(r.postings for r in again) == t.stock_ledger.select("trans_seq").distinct().count()


def test_ledger_stream_restarts_without_doubling(spark):
    src = _split_folder(spark, "stock_ledger", 3, "trans_seq")
    root = tempfile.mkdtemp(prefix="stream-")
    streams.stream_ledger_balances(spark, src, root, max_files=1)
    out = streams.stream_ledger_balances(spark, src, root, max_files=1)  # restart: nothing new
    expected = inventory.ledger_net(Tables(spark, folder()).stock_ledger)
    got = {(r.item_code, r.warehouse): r.balance for r in out.collect()}
    assert got == {(r.item_code, r.warehouse): r.ledger_net for r in expected.collect()}


def test_ledger_stream_does_not_count_state_rows_unless_told(spark):
    """Made-up postings: repeats within and across loads, a missing quantity, date and warehouse."""
    day, old = dt.date(2026, 1, 5), dt.date(2025, 1, 5)
    first = [dict(trans_seq=1, item_code="a", warehouse="w", doc_date=day, in_qty=D(5), out_qty=D(0)),
             dict(trans_seq=1, item_code="a", warehouse="w", doc_date=day, in_qty=D(5), out_qty=D(0)),
             dict(trans_seq=2, item_code="a", warehouse="w", doc_date=old, in_qty=None, out_qty=D(1)),
             dict(trans_seq=3, item_code="a", warehouse=None, doc_date=None, in_qty=D(2), out_qty=D(0))]
    second = [first[0], dict(trans_seq=4, item_code="a", warehouse="w", doc_date=old, in_qty=D(0), out_qty=D(3))]
    spark.conf.unset(streams.COUNT_STATE_ROWS)
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="stream-")
    for rows in (first, second):
        make(spark, "stock_ledger", rows).write.mode("append").parquet(table_path(src, "stock_ledger"))
        out = streams.stream_ledger_balances(spark, src, root).collect()
    assert_same_rows(out, [("a", "w", D(2), 3, day), ("a", None, D(2), 1, None)], "balances")
    assert spark.conf.get(streams.COUNT_STATE_ROWS) == "false"
    spark.conf.set(streams.COUNT_STATE_ROWS, "true")
    try:
        streams.stream_ledger_balances(spark, src, root)
        assert spark.conf.get(streams.COUNT_STATE_ROWS) == "true"
    finally:
        spark.conf.unset(streams.COUNT_STATE_ROWS)


def test_incremental_demand_equals_batch_in_any_order(spark):
    src = tempfile.mkdtemp(prefix="docs-")
    t = Tables(spark, folder())
    # Lines arrive before their headers in the first round; later header versions arrive last.
    t.doc_lines.write.parquet(table_path(src, "doc_lines"))
    root = tempfile.mkdtemp(prefix="demand-")
    os.makedirs(table_path(src, "doc_headers"))
    t.doc_headers.filter("updated_at < '2025-06-01'").write.mode("append").parquet(table_path(src, "doc_headers"))
    consumption.incremental_consumption_refresh(spark, src, root, AS_OF)
    t.doc_headers.filter("updated_at >= '2025-06-01'").write.mode("append").parquet(table_path(src, "doc_headers"))
    out = consumption.incremental_consumption_refresh(spark, src, root, AS_OF)
    expected = supply.trailing_consumption(t.doc_headers, t.doc_lines, AS_OF)
    assert_same_rows(out.collect(), expected.collect(), "incremental")


def test_daily_run_replaces_its_date_only(spark):
    t = Tables(spark, folder())
    root = tempfile.mkdtemp(prefix="daily-")
    a = loads.daily_stock_alert_run(t.articles, t.bin_stock, t.doc_headers, t.doc_lines, AS_OF, root).collect()
    loads.daily_stock_alert_run(t.articles.limit(0), t.bin_stock, t.doc_headers, t.doc_lines, "2026-06-30", root)
    b = loads.daily_stock_alert_run(t.articles, t.bin_stock, t.doc_headers, t.doc_lines, AS_OF, root).collect()
    assert a == b
    detail = spark.read.parquet(os.path.join(root, "coverage_detail"))
    assert [r.report_date for r in detail.select("report_date").distinct().collect()] == [AS_OF]
    assert detail.count() == a[0].items_monitored
    empty = spark.read.parquet(os.path.join(root, "coverage_summary")).filter("report_date = '2026-06-30'").collect()
    assert empty[0].items_monitored == 0 and empty[0].share == 0.0
