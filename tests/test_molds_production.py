"""Mold reports and kilograms on one hand-made order, and the per-order formulas against a plain join."""

import datetime as dt
import itertools
import math
from decimal import Decimal as D

import numpy as np
from pyspark.sql import functions as F

from tallyspark.plans import molds, production

from conftest import make

T0 = dt.datetime(2026, 3, 1, 8, 0)


def _one_order(spark):
    assets = make(spark, "fixed_assets", [dict(asset_code="AF1", shop_code="M1", maintenance_code="M1",
                                               description="mold", life_months=1, depreciation_count=0),
                                          dict(asset_code="AF2", shop_code="M9", maintenance_code=None,
                                               description="idle", life_months=1, depreciation_count=0)])
    orders = make(spark, "work_orders", [dict(work_order=1, doc_num=10, mold_code="M1", area="INY",
                                              start_date=dt.date(2026, 3, 1), std_cavities=4, usable_cavities=None,
                                              std_cycle=D("12"), positions=[])])
    ev = [dict(event_id=1, work_order=1, event_kind="STOP", event_ts=T0, ingest_ts=T0, reason="Moldes"),
          dict(event_id=2, work_order=1, event_kind="STOP", event_ts=T0, ingest_ts=T0, reason="Moldes"),
          dict(event_id=2, work_order=1, event_kind="STOP", event_ts=T0, ingest_ts=T0, reason="Moldes"),
          dict(event_id=3, work_order=1, event_kind="STOP", event_ts=T0, ingest_ts=T0, reason=" moldes"),
          dict(event_id=4, work_order=1, event_kind="TIME", event_ts=T0, ingest_ts=T0, cycle=D("10"), cavities=4),
          dict(event_id=5, work_order=1, event_kind="TIME", event_ts=T0, ingest_ts=T0, cycle=D("20"), cavities=3),
          dict(event_id=6, work_order=1, event_kind="TIME", event_ts=T0, ingest_ts=T0, cycle=None, cavities=None)]
    return assets, orders, make(spark, "shop_events", ev)


def test_failure_rate_counts_each_stoppage_once(spark):
    _, orders, events = _one_order(spark)
    r = molds.mold_failure_rate(orders, events).collect()
    assert len(r) == 1 and (r[0].year, r[0].month, r[0].mold_code) == (2026, 3, "M1")
    # Events 1 and 2 (2 twice) are mold stoppages; " moldes" is another reason. Three timings.
    assert (r[0].orders, r[0].timings, r[0].mold_stops) == (1, 3, 2)
    assert (r[0].stops_per_order, r[0].stops_per_1000_timings) == (D("2.0000"), D("666.6667"))


def test_failure_rate_order_without_events(spark):
    orders = make(spark, "work_orders", [dict(work_order=7, doc_num=1, mold_code="M2", start_date=dt.date(2026, 1, 5),
                                              positions=[]),
                                         dict(work_order=8, doc_num=2, mold_code=None, start_date=dt.date(2026, 1, 5),
                                              positions=[])])
    r = molds.mold_failure_rate(orders, make(spark, "shop_events", [])).collect()
    assert [(x.mold_code, x.orders, x.timings, x.mold_stops, x.stops_per_order, x.stops_per_1000_timings)
            for x in r] == [("M2", 1, 0, 0, D("0.0000"), None)]


def test_main_report_reproduces_the_join_fan_out(spark):
    r = molds.mold_performance(*_one_order(spark)).collect()
    assert len(r) == 1 and (r[0].failures, r[0].cycle, r[0].orders) == (6, D("15.000000"), 1)
    assert (r[0].cavities_min, r[0].cavities_max, r[0].usable_min) == (0, 4, 0)
    true = molds.mold_performance(*_one_order(spark), fan_out=False).collect()[0]
    assert (true.failures, true.cycle) == (2, D("15.000000"))


def test_timed_report_counts_joined_rows(spark):
    r = molds.mold_performance_timed(*_one_order(spark)).collect()
    assert len(r) == 1 and (r[0].failures, r[0].cycle, r[0].orders) == (4, D("15.000000"), 4)


def test_per_order_report_keeps_idle_assets(spark):
    rows = {r.asset_code: r for r in molds.mold_performance_by_order(*_one_order(spark)).collect()}
    assert (rows["AF1"].failures, rows["AF1"].cycle, rows["AF1"].orders) == (6, D("10.000000"), 1)
    idle = rows["AF2"]
    assert idle.work_order is None and idle.year is None and (idle.failures, idle.cycle, idle.orders) == (0, 0, 0)


def test_kilograms_per_position(spark):
    pos = [dict(position_no=1, item_code="P", produced_qty=D(1000), closed="J", closed_at=T0,
                resources=["MA1", "MA1", "OP1"]),
           dict(position_no=2, item_code="P", produced_qty=D(1000), closed="j", closed_at=T0, resources=[]),
           dict(position_no=3, item_code="K", produced_qty=D(7), closed="J", closed_at=T0, resources=None)]
    orders = make(spark, "work_orders", [dict(work_order=1, doc_num=1, start_date=dt.date(2026, 3, 1), positions=pos),
                                         dict(work_order=2, doc_num=2, start_date=dt.date(2026, 3, 1),
                                              positions=pos[:1])])
    arts = make(spark, "articles", [dict(item_code="P", sales_unit="UN", weight_g=D(25), watched="N", updated_at=T0),
                                    dict(item_code="K", sales_unit=" kg", weight_g=None, watched="N", updated_at=T0)])
    lines = make(spark, "doc_lines", [dict(doc_id=1, line_num=0, obj_type=59, item_code="P", open_qty=D(0),
                                           work_order=1, position_no=1, department="IMPR-BOB"),
                                      dict(doc_id=2, line_num=0, obj_type=59, item_code="P", open_qty=D(0),
                                           work_order=2, position_no=1, department="EXTR")])
    got = {(r.work_order, r.position_no): r for r in production.kg_processed(orders, arts, lines).collect()}
    assert set(got) == {(1, 1), (1, 3), (2, 1)}
    assert got[(1, 1)].kg == D("50.000000") and got[(1, 1)].ma_steps == 2
    assert got[(2, 1)].kg == D("25.000000")
    assert got[(1, 3)].base_kg is None and got[(1, 3)].branch == ""


def test_fan_out_formulas_equal_the_plain_join_on_real_tables(spark):
    from conftest import folder
    from tallyspark.sources.tables import Tables
    t = Tables(spark, folder())
    fast = molds.mold_performance(t.fixed_assets, t.work_orders, t.shop_events)
    ev = t.shop_events.dropDuplicates(["event_id"])
    stops = ev.filter((F.col("event_kind") == "STOP") & (F.col("reason") == "Moldes")).select(
        "work_order", F.lit(1).alias("stop"))
    times = ev.filter(F.col("event_kind") == "TIME").select("work_order", "cycle")
    joined = (t.work_orders.join(t.fixed_assets.select(F.col("shop_code").alias("mold_code"), "asset_code"), "mold_code")
              .join(stops, "work_order", "left").join(times, "work_order", "left"))
    slow = (joined.groupBy(F.year("start_date").alias("year"), F.month("start_date").alias("month"), "mold_code",
                           "area", "asset_code")
            .agg(F.count("stop").alias("failures"), F.count_distinct("work_order").alias("orders")))
    a = sorted((r.year, r.month, r.mold_code, r.area, r.asset_code, r.failures, r.orders)
               for r in fast.collect())
    b = sorted(tuple(r) for r in slow.collect())
    assert a == b


def test_energy_per_kg_keeps_both_sides(spark):
    kg = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2), "MA-1", D("200")), (dt.datetime(2026, 3, 20), "MA-1", D("100")),
         (dt.datetime(2026, 3, 5), "MA-2", D("0")), (None, "MA-1", D("50"))],
        "closed_at timestamp_ntz, machine string, kg decimal(38,6)")
    # Meter readings made up for the test.
    readings = make(spark, "energy_readings", [
        dict(machine="MA-1", day=dt.date(2026, 3, 1), kwh=D("400")),
        dict(machine="MA-1", day=dt.date(2026, 3, 31), kwh=D("500")),
        dict(machine="MA-2", day=dt.date(2026, 3, 5), kwh=D("7")),
        dict(machine="MA-3", day=dt.date(2026, 4, 1), kwh=D("9"))])
    got = {(r.year, r.month, r.machine): (r.positions, r.kg, r.kwh, r.kwh_per_kg)
           for r in production.energy_per_kg(kg, readings).collect()}
    assert got == {(2026, 3, "MA-1"): (2, D("300.000000"), D("900.000000"), D("3.000000")),
                   (2026, 3, "MA-2"): (1, D("0E-6"), D("7.000000"), None),
                   (2026, 4, "MA-3"): (0, None, D("9.000000"), None)}


def test_energy_per_kg_without_readings(spark):
    kg = spark.createDataFrame([(dt.datetime(2026, 3, 2), "", D("12.5"))],
                               "closed_at timestamp_ntz, machine string, kg decimal(38,6)")
    r = production.energy_per_kg(kg, make(spark, "energy_readings", [])).collect()
    assert [(x.machine, x.positions, x.kg, x.kwh, x.kwh_per_kg) for x in r] == [("", 1, D("12.5"), None, None)]


def _cheapest_cut(values):
    """Periods of the best of all possible cuts, tried one by one."""
    n, limit = len(values), 2 * np.var(values) * math.log(len(values))
    cuts = [(0, *c, n) for k in range(n // 5) for c in itertools.combinations(range(5, n - 4), k)]
    cuts = [c for c in cuts if all(b - a >= 5 for a, b in zip(c, c[1:]))]
    price = lambda c: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + limit for a, b in zip(c, c[1:]))
    return list(min(cuts, key=lambda c: (round(price(c), 9), len(c)))) if n >= 10 else [0, n]


def test_levels_are_those_of_the_best_cut():
    rng = np.random.default_rng(2)
    for n in [3, 9, 10, 17, 22] * 4:
        values = rng.normal(30, 1, n) + 4 * (np.arange(n) > rng.integers(0, n))
        assert molds.level_periods(values) == _cheapest_cut(values)
    assert molds.level_periods(np.full(40, 12.3)) == [0, 40]


def test_planted_shift_of_a_mold(spark):
    # Mold M slows down from 20 to 25 seconds on the 31st day; mold N keeps its pace.
    start = dt.datetime(2026, 1, 1, 9)
    events = [dict(event_id=i, work_order=1 + i % 2, event_kind="TIME", event_ts=start + dt.timedelta(days=i // 2),
                   cycle=D(20 + (5 if i % 2 and i >= 60 else 0)) + D(i % 3) / 10) for i in range(120)]
    events += [dict(events[5]), dict(event_id=900, work_order=2, event_kind="TIME", event_ts=start, cycle=D(0))]
    orders = make(spark, "work_orders", [dict(work_order=1, mold_code="N"), dict(work_order=2, mold_code="M"), dict(work_order=3)])
    rows = molds.mold_cycle_shifts(orders, make(spark, "shop_events", events)).orderBy("mold_code", "first_day").collect()
    assert [(r.mold_code, r.first_day.isoformat(), r.days) for r in rows] == [("M", "2026-01-01", 30), ("M", "2026-01-31", 30), ("N", "2026-01-01", 60)]
    assert rows[0].ratio is None and abs(rows[1].ratio - 25.1 / 20.1) < 1e-3
