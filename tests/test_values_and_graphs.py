"""Stock valuation, first-in-first-out costs, reorder plans and view graphs on rows made up for these tests."""

import datetime as dt
import os
import random
from collections import deque
from decimal import Decimal as D

from tallyspark.plans import loads, planning, valuation, view_graph

from conftest import make

T0 = dt.datetime(2026, 1, 1)


def _view(i, name, *bases, at=T0, schema="S"):
    deps = [dict(base_schema="S", base_name=b, base_type="VIEW") for b in bases]
    return dict(object_id=i, object_kind="VIEW", schema_name=schema, object_name=name, created_at=T0, updated_at=at, dependencies=deps)


def _query(i, text, at=T0):
    return dict(object_id=i, object_kind="QUERY", object_name=f"q{i}", object_text=text, created_at=T0, updated_at=at)


def test_a_change_reaches_circles_and_queries(spark, tmp_path):
    later = T0 + dt.timedelta(days=1)
    catalog = [_view(1, "BASE", at=later), _view(2, "MID", "BASE", "BASE", "TOP", "GONE"), _view(3, "TOP", "MID"), _view(4, "Gross Margin", "TOP"),
               _view(5, "ALONE"), _query(10, "select * from top"), _query(11, 'select 1 from "GROSS MARGIN" g'), _query(12, "from TOPÁ, TOP_2, gross  margins"),
               _query(13, "from alone", at=later), _query(14, "from base b join top t", at=later), _query(15, None)]
    run = lambda since: {r.object_id: (r.changed, r.hops) for r in view_graph.catalog_change_impact(make(spark, "catalog_objects", catalog), since).collect()}
    assert run(T0) == {1: (True, 0), 2: (False, 1), 3: (False, 2), 4: (False, 3), 10: (False, 3), 11: (False, 4), 13: (True, 0), 14: (True, 0)}
    assert run(later) == {}
    for since in (T0, later, T0):
        loads.record_changed_objects(view_graph.catalog_change_impact(make(spark, "catalog_objects", catalog), since), since, str(tmp_path))
    kept = spark.read.parquet(os.path.join(str(tmp_path), "changed_objects"))
    assert sorted(r.object_id for r in kept.collect()) == [1, 13, 14]


def test_views_follow_what_they_are_built_on(spark):
    catalog = [_view(1, "A"), _view(2, "B", "A", "C"), _view(3, "C", "D"), _view(4, "D", "B"), _view(5, "E", "D", "A"), _view(6, "F", "F"), _view(7, "G", "E", "A"),
               _view(8, "A", schema="T"), _view(9, "H", "F")]
    rows = view_graph.view_rebuild_order(make(spark, "catalog_objects", catalog)).collect()
    assert {r.object_id: (r.step, r.circle) for r in rows} == {
        1: (0, None), 8: (0, None), 2: (1, 2), 3: (1, 2), 4: (1, 2), 5: (2, None), 7: (3, None), 6: (0, 6), 9: (1, None)}
    assert view_graph.view_rebuild_order(make(spark, "catalog_objects", [])).count() == 0


def _postings(rng, n):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=rng.randint(0, 12)) for _ in range(n)]
    return [dict(trans_seq=i, trans_type=rng.choice([15, 59, 60, 67]), item_code=rng.choice("AAB"), warehouse=rng.choice(["W1", "W2"]), doc_date=day,
                 calc_price=rng.choice([None, D(rng.randint(1, 9)) / 7]), created_at=T0, base_ref="", line_num=0,
                 **dict(zip(rng.sample(["in_qty", "out_qty"], 2), (D(rng.randint(-2, 40)) / 4, D(0))))) for i, day in enumerate(days)]


def test_issues_cost_what_a_queue_says(spark):
    rows = _postings(random.Random(1), 300)
    expected = {}
    for item in "AB":
        own = sorted((r for r in rows if r["item_code"] == item and r["trans_type"] != 67), key=lambda r: (r["doc_date"], r["trans_seq"]))
        queue = deque([r["in_qty"], r["calc_price"]] for r in own if r["in_qty"] > 0)
        for r in own:
            left, cost, costed = r["out_qty"], D(0), D(0)
            while r["out_qty"] > 0 and left and queue:
                used = min(left, queue[0][0])
                if queue[0][1] is not None:
                    cost, costed = cost + used * queue[0][1].quantize(D("0.000001")), costed + used
                left, queue[0][0] = left - used, queue[0][0] - used
                if not queue[0][0]:
                    queue.popleft()
            if r["out_qty"] > 0:
                expected[r["trans_seq"]] = (cost.quantize(D("0.000001"), "ROUND_HALF_UP"), r["out_qty"] - costed)
    ledger = make(spark, "stock_ledger", [dict(r, calc_price=r["calc_price"] and r["calc_price"].quantize(D("0.000001"))) for r in rows + rows[:50]])
    found = valuation.fifo_issue_cost(ledger.repartition(5)).collect()
    assert {r.trans_seq: (r.cost, r.uncosted_qty) for r in found} == expected and len(found) == len(expected)


def test_a_month_run_again_replaces_only_itself(spark, tmp_path):
    def posting(seq, day, qty, price=None):
        return dict(trans_seq=seq, trans_type=59, item_code="A", warehouse="W", doc_date=dt.date(2026, *day), in_qty=D(qty), out_qty=D(0), calc_price=price)
    stock = make(spark, "bin_stock", [dict(item_code="A", warehouse="W", on_hand=D(10), avg_price=D(9))])
    moves = [posting(1, (2, 28), 4, D(2)), posting(2, (3, 1), 3), posting(3, (5, 2), 3, D(5)), posting(3, (5, 2), 3, D(5))]
    sent = make(spark, "transfer_postings", [dict(trans_seq=1, item_code="A", warehouse="X", doc_date=dt.date(2026, 3, 31), in_qty=D(0), out_qty=D(6))])
    run = lambda ledger, a, b: {(r.month_end.month, r.warehouse): (r.quantity, r.unit_cost, r.value) for r in loads.month_end_stock_valuation(
        stock, make(spark, "stock_ledger", ledger), sent, dt.date(2026, a, 1), dt.date(2026, b, 1), str(tmp_path)).collect()}
    first = run(moves, 1, 4)
    assert first == {(2, "W"): (4, 2, 8), (3, "W"): (7, 2, 14), (4, "W"): (7, 2, 14), (1, "X"): (6, None, None), (2, "X"): (6, None, None)}
    assert run([posting(9, (4, 3), 10)], 3, 3) == {}  # nothing was there before April any more
    kept = spark.read.parquet(os.path.join(str(tmp_path), "month_end_stock"))
    assert sorted((r.month_end.month, r.warehouse) for r in kept.collect()) == [(1, "X"), (2, "W"), (2, "X"), (4, "W")]


def test_materials_are_divided_among_products(spark):
    lines = [(1, 59, "P", 30), (1, 59, "Q", 10), (1, 60, "M", 8), (2, 59, "P", 10), (2, 60, "M", 4), (2, 60, "N", 2), (3, 60, "N", 100), (4, 59, "Z", 1)]
    heads = make(spark, "doc_headers", [dict(doc_id=i, obj_type=t, doc_date=T0.date(), canceled="N", updated_at=T0) for i, (_, t, _, _) in enumerate(lines)])
    rows = make(spark, "doc_lines", [dict(doc_id=i, line_num=0, obj_type=t, item_code=item, quantity=D(q), base_type=202, base_id=order)
                                     for i, (order, t, item, q) in enumerate(lines)])
    wanted = spark.createDataFrame([("P", D(20)), ("Q", D(5)), ("R", D(7)), ("Z", D(0))], "item_code string, suggested_qty decimal(38,2)")
    stock = make(spark, "bin_stock", [dict(item_code="M", warehouse=w, on_hand=D(2)) for w in "VW"])
    out = {r.item_code: tuple(r)[1:] for r in planning.material_requirements_plan(wanted, heads, rows, stock).collect()}
    # P used (6 + 4) / 40 of M and 2 / 40 of N, Q used 2 / 10 of M.
    assert out == {"M": (6.0, 4, 2.0, 2), "N": (1.0, 0, 1.0, 1)}
    assert [r.item_code for r in planning.never_produced(wanted, heads, rows).collect()] == ["R"]
