"""Second runs of the jobs that keep tables: late parents, clean input, moved dates, nothing new. All rows are made up."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import make
from tallyspark.operators.merge import has_data, read_keyed
from tallyspark.plans import inventory, loads, supply, usage
from tallyspark.sources import exports
from tallyspark.streaming.consumption import TrailingConsumption
from tallyspark.streaming.streams import replace_by_key

DAY = dt.date(2026, 6, 1)
STAMP = dt.datetime(2026, 6, 1, 8)


def _root():
    return tempfile.mkdtemp(prefix="again-")


def _headers(spark, *ids):
    return make(spark, "doc_headers", [dict(doc_id=i, obj_type=15, doc_date=DAY, canceled="N", updated_at=STAMP)
                                       for i in ids])


def _line(doc, **more):
    return dict(doc_id=doc, line_num=0, obj_type=15, item_code="A", warehouse="W", quantity=Decimal(1)) | more


def test_late_header_replaces_the_reject(spark):
    root = _root()
    lines = make(spark, "doc_lines", [_line(1), _line(2), _line(3, quantity=Decimal(0))])
    items = make(spark, "articles", [dict(item_code="A")])
    first = loads.load_document_lines(lines, _headers(spark, 1), items, root).collect()
    assert {r.doc_id: r.reason for r in first} == {1: None, 2: "no_header", 3: "no_header"}
    for _ in range(2):
        later = loads.load_document_lines(lines, _headers(spark, 1, 2, 3), items, root).collect()
        assert sorted((r.doc_id, r.reason) for r in later) == [(1, None), (2, None), (3, "bad_quantity")]


def test_a_reason_that_comes_back(spark):
    root, headers = _root(), _headers(spark, 1)
    known, unknown = make(spark, "articles", [dict(item_code="A")]), make(spark, "articles", [dict(item_code="B")])
    lines = make(spark, "doc_lines", [_line(1, warehouse=None)])
    for items, reason in ((unknown, "unknown_item"), (known, "no_warehouse"), (unknown, "unknown_item"), (unknown, "unknown_item")):
        assert [r.reason for r in loads.load_document_lines(lines, headers, items, root).collect()] == [reason]
    assert read_keyed(spark, os.path.join(root, "lines_rejected")).count() == 3


def test_a_new_checkpoint_over_an_old_table(spark):
    path = os.path.join(_root(), "totals")
    sink = replace_by_key(path, ["k"])
    for epoch, rows in ((5, [(1, 10), (2, 7)]), (0, [(1, 20)]), (1, [(1, 3)])):
        sink(spark.createDataFrame(rows, "k int, v int"), epoch)
    assert sorted((r.k, r.v) for r in read_keyed(spark, path).collect()) == [(1, 3), (2, 7)]


def test_clean_events_and_late_work_order(spark):
    root = _root()
    events = make(spark, "shop_events", [dict(event_id=i, work_order=i, event_kind="TIME", cycle=Decimal(2),
                                              event_ts=STAMP, ingest_ts=STAMP) for i in (1, 2)])
    orders = make(spark, "work_orders", [dict(work_order=1), dict(work_order=2)])
    clean = loads.quarantine_shop_events(events, orders, _root()).collect()
    assert sorted((r.event_id, r.reason) for r in clean) == [(1, None), (2, None)]
    loads.quarantine_shop_events(events, orders.filter("work_order = 1"), root)
    out = loads.quarantine_shop_events(events, orders, root).collect()
    assert sorted((r.event_id, r.reason) for r in out) == [(1, None), (2, None)]


def test_demand_follows_the_report_date(spark):
    root = _root()
    headers, lines = _headers(spark, 1), make(spark, "doc_lines", [_line(1, quantity=Decimal(5))])
    state = TrailingConsumption(spark, root, dt.date(2026, 7, 1))
    state.add_lines(lines.withColumn("obj_type", F.lit(59)))  # a batch without deliveries
    assert state.read().count() == 0
    state.add_headers(headers)
    state.add_lines(lines)
    for as_of in (dt.date(2026, 7, 1), dt.date(2027, 7, 1)):
        got = TrailingConsumption(spark, root, as_of).read().collect()
        assert got == supply.trailing_consumption(headers, lines, as_of).collect()
    assert not got


def test_unchanged_headers_are_not_written_again(spark):
    root = _root()
    loads.merge_document_headers(_headers(spark, *range(50)), root)
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-"))
    before = files()
    assert loads.merge_document_headers(_headers(spark, *range(50)), root).count() == 50
    assert files() == before
    spark.conf.set("tallyspark.merge.buckets", "7")  # an existing table keeps its own count
    try:
        assert loads.merge_document_headers(_headers(spark, *range(60)), root).count() == 60
    finally:
        spark.conf.unset("tallyspark.merge.buckets")


def test_catalog_replaces_on_a_greater_stamp_only(spark):
    root = _root()
    def load(name, stamp):
        rows = make(spark, "catalog_objects", [dict(object_id=1, object_kind="VIEW", object_name=name, updated_at=stamp)])
        return loads.catalog_snapshot_load(rows, root).first().object_name
    assert load("b", STAMP) == "b"
    assert load("z", STAMP) == "b"
    assert load("c", STAMP + dt.timedelta(days=1)) == "c"
    changes = read_keyed(spark, os.path.join(root, "catalog_changes")).orderBy("updated_at").collect()
    assert [(r.object_name, r.known) for r in changes] == [("b", False), ("c", True)]


def test_empty_rerun_clears_the_days_detail(spark):
    root = _root()
    item = make(spark, "articles", [dict(item_code="A", item_name="a", watched="Y", lead_time=1, min_level=Decimal(1))])
    stock = make(spark, "bin_stock", [dict(item_code="A", warehouse="UIO_PT", on_hand=Decimal(1))])
    headers, lines = _headers(spark, 1), make(spark, "doc_lines", [_line(1)])
    run = lambda items: loads.daily_stock_alert_run(items, stock, headers, lines, "2026-07-01", root).first().items_monitored
    detail = os.path.join(root, "coverage_detail")
    assert run(item) == 1 and spark.read.parquet(detail).count() == 1
    assert run(item.limit(0)) == 0 and spark.read.parquet(detail).count() == 0


def test_export_of_noise_lines_only(spark):
    rows = spark.createDataFrame([("f", 1, b""), ("f", 2, b"-----"), ("f", 3, b"(0 rows affected)")],
                                 "file_name string, line_no long, raw binary")
    assert loads.ingest_stock_export(rows, _root()).count() == 0


def test_only_decimal_text_is_a_number(spark):
    cells = ["5d", "5f", "NaN", "inf", "0x1p3", "1,234.5", " 7 ", "-", "", "-.5", "1e3"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    value, bad = exports._number(F.col("c"))
    got = [(r[0], r[1]) for r in df.select(value, bad).collect()]
    assert got == [(None, True)] * 5 + [(1234.5, False), (7.0, False), (0.0, False), (0.0, False), (-0.5, False), (1000.0, False)]


def test_a_month_counts_when_completed(spark):
    users = make(spark, "erp_users", [dict(user_id=1, user_code="a"), dict(user_id=2, user_code="b")])
    log = make(spark, "login_log", [dict(user_code=u, action="L", session_ts=dt.datetime.combine(d, dt.time(9)), session_date=d)
                                    for u, d in (("a", dt.date(2026, 6, 30)), ("b", dt.date(2026, 6, 1)))])
    out = {r.user_code: r.logins_per_month for r in usage.user_session_stats(users, log, "2026-07-01").collect()}
    assert out == {"a": None, "b": Decimal("1.00")}


def test_ageing_sums_receipts_by_day_before_the_join(spark):
    stock = make(spark, "bin_stock", [dict(item_code="A", warehouse="W", on_hand=Decimal(10))])
    ledger = make(spark, "stock_ledger", [
        dict(trans_seq=i, item_code="A", warehouse="W", doc_date=d, in_qty=Decimal(q), out_qty=Decimal(0))
        for i, (d, q) in enumerate([(DAY, 2), (DAY, 3), (dt.date(2026, 4, 20), 4), (dt.date(2025, 1, 1), 9)])])
    out = inventory.fifo_stock_ageing(stock, ledger, "2026-07-01")
    assert {r.age_band: r.quantity for r in out.collect()} == {"0-30": 5, "31-90": 4, "181+": 1}


def test_marker_of_an_empty_table_is_no_data(spark):
    root = _root()
    spark.range(0).withColumn("bucket", F.lit(1)).write.mode("overwrite").partitionBy("bucket").parquet(root)
    assert not has_data(spark, root)
