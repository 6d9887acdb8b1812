"""Transfers, material balances, branch rebalancing and forecasts on small hand-made rows."""

import datetime as dt
from decimal import Decimal as D

from tallyspark.plans import inventory, production, supply

from conftest import make

T0 = dt.datetime(2026, 1, 1)


def _documents(spark, lines):
    """Headers and lines for (doc_date, line fields) pairs, one document each."""
    heads = [dict(doc_id=i, obj_type=row["obj_type"], doc_date=day, canceled="N", updated_at=T0)
             for i, (day, row) in enumerate(lines)]
    rows = [dict(row, doc_id=i, line_num=0) for i, (_, row) in enumerate(lines)]
    return make(spark, "doc_headers", heads), make(spark, "doc_lines", rows)


def test_transfers_with_a_missing_side(spark):
    def side(seq, transfer, warehouse, day, moved_in=0, moved_out=0):
        return dict(trans_seq=seq, transfer_id=transfer, line_num=0, item_code="A", warehouse=warehouse,
                    doc_date=dt.date(2026, *day), in_qty=D(moved_in), out_qty=D(moved_out))
    rows = [side(2, 1, "GYE_PT", (1, 31), moved_out=5), side(1, 1, "UIO_PT", (1, 31), moved_out=5),
            side(3, 1, "GYE_PT", (2, 1), moved_in=10), side(3, 1, "GYE_PT", (2, 1), moved_in=10),
            side(4, 2, "UIO_PT", (2, 2), moved_out=7), side(5, 3, "CUE_PT", (2, 3), moved_in=4)]
    out = inventory.transfer_flow(make(spark, "transfer_postings", rows)).collect()
    assert {(r.month, r.from_branch, r.to_branch, r.quantity, r.postings) for r in out} == {
        (2, "UIO", "GYE", 10, 1), (2, "UIO", None, 7, 1), (2, None, "CUE", 4, 1)}


def test_lines_of_unknown_weight_are_counted(spark):
    def line(obj_type, item, quantity, order=1):
        return dt.date(2026, 1, 1), dict(obj_type=obj_type, item_code=item, quantity=quantity, base_type=202, base_id=order)
    heads, lines = _documents(spark, [
        line(60, "RAW", D(10)), line(60, "RAW", None), line(60, "UNWEIGHED", D(3)), line(60, None, D(1)),
        line(59, "PIECE", D(90)), line(59, "PIECE", D(1), order=99)])
    items = make(spark, "articles", [dict(item_code="RAW", sales_unit="kg"), dict(item_code="UNWEIGHED", sales_unit="u"),
                                     dict(item_code="PIECE", sales_unit=None, weight_g=D(100))])
    orders = make(spark, "work_orders", [dict(work_order=1, mold_code="M", area="X"), dict(work_order=2)])
    rows = production.work_order_material_balance(orders, heads, lines, items).collect()
    assert [tuple(r) for r in rows] == [(1, "M", "X", 10.0, 9.0, 1.0, 0.1, 3)]


def test_spare_stock_goes_to_the_branch_in_need(spark):
    heads, lines = _documents(spark, [(dt.date(2026, 6, 1), dict(obj_type=15, item_code="A", warehouse="GYE_PT", quantity=D(90)))])
    items = make(spark, "articles", [dict(item_code="A", watched="Y"), dict(item_code="B", watched="Y")])
    stock = make(spark, "bin_stock", [dict(item_code="A", warehouse="UIO_PT", on_hand=D(12)), dict(item_code="B", warehouse="UIO_PT", on_hand=D(5))])
    rows = supply.branch_stock_rebalancing(items, stock, heads, lines, dt.date(2026, 7, 1)).collect()
    assert [tuple(r) for r in rows] == [("A", "UIO", "GYE", 20, 12)]


def test_a_seasonal_item_follows_last_year(spark):
    sold = {(2025, 4): 30, (2025, 7): 50, (2025, 8): 8, (2026, 4): 30}
    heads, lines = _documents(spark, [(dt.date(y, m, 9), dict(obj_type=15, item_code="A", quantity=D(q))) for (y, m), q in sold.items()])
    rows = supply.demand_forecast(heads, lines, dt.date(2026, 7, 15)).collect()
    assert [(r.month.month, r.method, r.forecast, r.backtest_error) for r in sorted(rows)] == [
        (7, "last_year", 50, 0), (8, "last_year", 8, 0), (9, "last_year", 0, 0)]
