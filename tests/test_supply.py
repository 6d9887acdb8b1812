"""Stock coverage, trailing demand and compliance on small hand-made inputs."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyspark.plans import supply

from conftest import make

AS_OF = dt.date(2026, 7, 1)
T0 = dt.datetime(2026, 1, 1)


def _coverage_df(spark, stock, consumption, target=15, lead=None, min_level=None):
    arts = make(spark, "articles", [dict(item_code="A", watched="Y", target_days=target, lead_time=lead,
                                         min_level=min_level, updated_at=T0)])
    bins = make(spark, "bin_stock", [dict(item_code="A", warehouse="UIO_PT", warehouse_name="x", on_hand=D(stock),
                                          snapshot_at=T0)])
    heads = make(spark, "doc_headers", [dict(doc_id=1, obj_type=15, doc_num=1, series=1, doc_date=AS_OF,
                                             canceled="N", doc_status="C", created_at=T0, updated_at=T0)])
    lines = make(spark, "doc_lines", [dict(doc_id=1, line_num=0, obj_type=15, item_code="A", open_qty=D(0),
                                           quantity=D(consumption))] if consumption is not None else [])
    return supply.stock_coverage(arts, bins, heads, lines, AS_OF)


def _coverage(spark, stock, consumption, **kw):
    return _coverage_df(spark, stock, consumption, **kw).collect()[0]


def test_worked_example(spark):
    r = _coverage(spark, "65660", "228780")
    assert r.daily_consumption == D("2542.00") and r.days_on_hand == D("25.83") and r.status == "Verde"


def test_rounded_days_do_not_decide_the_flag(spark):
    r = _coverage(spark, "14999", "90000")
    assert r.days_on_hand == D("15.00") and r.meets_target == 0 and r.status == "Rojo"


def test_bands_at_the_target(spark):
    assert _coverage(spark, "15000", "90000").status == "Amarillo"
    assert _coverage(spark, "20000", "90000").status == "Verde"


def test_exact_quotient(spark):
    r = _coverage(spark, "7", "25", target=20)
    assert r.daily_consumption == D("0.28") and r.days_on_hand == D("25.00") and r.status == "Verde"


def test_no_demand_is_red(spark):
    r = _coverage(spark, "500", None)
    assert r.consumption is None and r.daily_consumption == 0 and r.days_on_hand == 0 and r.status == "Rojo"


def test_reorder_uses_the_unrounded_rate(spark):
    r = _coverage(spark, "0", "100", lead=30, min_level=None)
    assert r.daily_consumption == D("1.11") and r.reorder_qty == D("33.33")


def test_trailing_window_and_cancellations(spark):
    # Deliveries 90 and 91 days before the report date, one dated tomorrow, and one cancelled
    # (cancelled in a later header version); a repeated line and a line without header.
    dates = {1: AS_OF - dt.timedelta(days=90), 2: AS_OF - dt.timedelta(days=91), 3: AS_OF + dt.timedelta(days=1),
             4: AS_OF}
    heads = [dict(doc_id=i, obj_type=15, doc_num=i, series=1, doc_date=d, canceled="N", doc_status="O",
                  created_at=T0, updated_at=T0) for i, d in dates.items()]
    heads.append(dict(doc_id=4, obj_type=15, doc_num=4, series=1, doc_date=AS_OF, canceled="Y", doc_status="C",
                      created_at=T0, updated_at=T0 + dt.timedelta(days=1)))
    lines = [dict(doc_id=i, line_num=0, obj_type=15, item_code="A", open_qty=D(0), quantity=D(10 * i))
             for i in dates]
    lines.append(dict(doc_id=1, line_num=0, obj_type=15, item_code="A", open_qty=D(0), quantity=D(10)))
    lines.append(dict(doc_id=9, line_num=0, obj_type=15, item_code="A", open_qty=D(0), quantity=D(1000)))
    out = supply.trailing_consumption(make(spark, "doc_headers", heads), make(spark, "doc_lines", lines),
                                      AS_OF).collect()
    assert [(r.item_code, r.consumption) for r in out] == [("A", D("40.000000"))]


def test_compliance_goal_and_empty_report(spark):
    cov = spark.createDataFrame([(1 if i < 7 else 0,) for i in range(10)], "meets_target int")
    r = supply.compliance_summary(cov).collect()[0]
    assert (r.items_passing, r.items_failing, r.meets_goal, r.verdict) == (7, 3, True, "CUMPLE META")
    r = supply.compliance_summary(cov.limit(0)).collect()[0]
    assert (r.items_monitored, r.share, r.meets_goal) == (0, 0.0, False)


def test_digest_colours(spark):
    cov = spark.createDataFrame([("A", 1, " VERDE "), ("B", 0, "amarillo"), ("C", 0, "Rojo"), ("D", 0, "gris")],
                                "item_code string, meets_target int, status string")
    for c in ["item_name", "customer", "stock", "daily_consumption", "days_on_hand", "target_days"]:
        cov = cov.withColumn(c, F.lit(None))
    got = {r.item_code: (r.meets, r.colour) for r in supply.coverage_digest(cov).collect()}
    assert got == {"A": ("SI", "#27AE60"), "B": ("NO", "#F39C12"), "C": ("NO", "#E74C3C"), "D": ("NO", "#999")}


def _calendar(spark, stock, consumption, **kw):
    return supply.reorder_calendar(_coverage_df(spark, stock, consumption, **kw), AS_OF).collect()[0]


def test_calendar_whole_days(spark):
    r = _calendar(spark, "100", "900")
    assert (r.daily_consumption, r.reorder_qty, r.order_now) == (D("10.00"), D("0.00"), False)
    assert (r.days_to_reorder, r.reorder_date) == (10, dt.date(2026, 7, 11))
    assert (r.days_to_stockout, r.stockout_date) == (10, dt.date(2026, 7, 11))


def test_calendar_floor_is_exact_just_below_a_whole_day(spark):
    # 8.999999 / 3 = 2.9999996..., which a six-digit quotient would round up to 3.
    r = _calendar(spark, "8.999999", "270")
    assert r.daily_consumption == D("3.00") and r.days_to_reorder == 2 and r.days_to_stockout == 2


def test_calendar_below_reorder_level_orders_now(spark):
    r = _calendar(spark, "5", "270", min_level=D("10"))
    assert r.reorder_qty == D("10.00") and r.order_now
    assert (r.days_to_reorder, r.reorder_date, r.days_to_stockout) == (0, AS_OF, 1)


def test_calendar_negative_stock_and_no_demand(spark):
    r = _calendar(spark, "-4", "270")
    assert (r.days_to_reorder, r.days_to_stockout, r.stockout_date) == (0, 0, AS_OF)
    idle = _calendar(spark, "500", None)
    assert (idle.days_to_reorder, idle.reorder_date, idle.days_to_stockout, idle.stockout_date) == (None,) * 4


def test_status_changes_match_two_separate_coverages(spark):
    arts = make(spark, "articles", [dict(item_code=c, watched="Y", target_days=15, updated_at=T0) for c in "ABCD"])
    bins = make(spark, "bin_stock", [dict(item_code=c, warehouse="UIO_PT", warehouse_name="x", on_hand=D(q),
                                          snapshot_at=T0) for c, q in [("A", "2000"), ("B", "1000"), ("C", "10"),
                                                                       ("D", "500")]])

    def head(doc_id, day, canceled="N", updated=T0):
        return dict(doc_id=doc_id, obj_type=15, doc_num=doc_id, series=1, doc_date=day, canceled=canceled,
                    doc_status="C", created_at=T0, updated_at=updated)
    heads = make(spark, "doc_headers", [
        head(1, dt.date(2026, 2, 1)), head(2, dt.date(2026, 6, 1)), head(3, dt.date(2026, 6, 1), "Y"),
        head(4, dt.date(2026, 5, 1)), head(4, dt.date(2026, 5, 1), "Y", dt.datetime(2026, 5, 2))])
    lines = make(spark, "doc_lines", [
        dict(doc_id=d, line_num=0, obj_type=15, item_code=c, open_qty=D(0), quantity=D(q))
        for d, c, q in [(1, "A", "9000"), (2, "B", "900"), (3, "C", "5000"), (4, "D", "9000"), (1, "D", "45")]])
    first, second = dt.date(2026, 4, 1), AS_OF
    got = supply.coverage_status_changes(arts, bins, heads, lines, first, second).collect()
    c1 = {r.item_code: r for r in supply.stock_coverage(arts, bins, heads, lines, first).collect()}
    c2 = {r.item_code: r for r in supply.stock_coverage(arts, bins, heads, lines, second).collect()}
    expected = [(k, c1[k].status, c2[k].status, c1[k].days_on_hand, c2[k].days_on_hand)
                for k in c1 if c1[k].status != c2[k].status]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    # A and D have demand only in the earlier window; B's is in both; C's and D's later documents are cancelled.
    assert sorted((r.item_code, r.status_1, r.status_2) for r in got) == [("A", "Verde", "Rojo"), ("D", "Verde", "Rojo")]
