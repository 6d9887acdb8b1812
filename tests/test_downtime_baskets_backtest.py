"""Machine downtime, item sets, replayed reorders and rolling users against plain Python on the same rows."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal as D
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans import backtest, baskets, usage
from tallyspark.sources.tables import Tables, table_path
from tallyspark.streaming import downtime

from conftest import assert_same_rows, folder, make

T0 = dt.datetime(2026, 1, 1)


def _event(i, hours, kind="TIME", reason=None, machine="M"):
    return dict(event_id=i, work_order=1, event_kind=kind, event_ts=T0 + dt.timedelta(hours=hours), ingest_ts=T0,
                reason=reason, machine=machine)


def test_late_events_correct_earlier_downtime(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")

    def arrive(*events):
        make(spark, "shop_events", events).coalesce(1).write.mode("append").parquet(table_path(source, "shop_events"))
        rows = downtime.machine_downtime_stream(spark, source, root).collect()
        assert len({(r.machine, r.day, r.reason) for r in rows}) == len(rows)
        return {(r.machine, r.day.day, r.reason): (r.stops, r.minutes) for r in rows}

    first = _event(1, 20, "STOP", "Moldes")
    assert arrive(first, first, _event(9, 1, "STOP", machine=None)) == {}  # no later event, so no end yet
    assert arrive(_event(2, 20 + 48)) == {("M", 1, "Moldes"): (1, 240), ("M", 2, "Moldes"): (1, 1440), ("M", 3, "Moldes"): (1, 1200)}
    # Late: the machine ran again on the first day, and stopped for an unknown reason on the second.
    assert arrive(_event(3, 21), _event(4, 47, "STOP"), first) == {
        ("M", 1, "Moldes"): (1, 60), ("M", 2, None): (1, 60), ("M", 3, None): (1, 1200)}
    # Two later events at the very moments the stops began leave nothing of them.
    assert arrive(_event(5, 20), _event(6, 47)) == {}


def test_downtime_in_many_batches_equals_one(spark, tmp_path):
    log = Tables(spark, folder("odd")).shop_events
    for part in range(3):
        (log.filter(F.pmod(F.xxhash64("event_id"), F.lit(3)) == part).coalesce(1)
         .write.mode("append").parquet(table_path(str(tmp_path), "shop_events")))
    found = downtime.machine_downtime_stream(spark, str(tmp_path), str(tmp_path / "out"), max_files=1).collect()
    assert_same_rows(found, jobs.machine_downtime_stream(spark, folder("odd")).collect(), "downtime")
    per_day = Counter()
    for r in found:
        per_day[r.machine, r.day] += r.minutes
    assert max(per_day.values()) <= 1440.000001


def _deliveries(path, spark):
    t = Tables(spark, path)
    current = {}
    for h in t.doc_headers.select("doc_id", "updated_at", "canceled", "doc_date").collect():
        current[h.doc_id] = max(current.get(h.doc_id, (dt.datetime.min,)), (h.updated_at, h.canceled, h.doc_date), key=lambda v: v[0])
    lines = t.doc_lines.filter("obj_type = 15 AND quantity > 0").select("doc_id", "line_num", "item_code", "quantity").distinct().collect()
    return [(r.doc_id, r.item_code, r.quantity, current[r.doc_id][2]) for r in lines if r.doc_id in current and current[r.doc_id][1] == "N"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_item_sets_equal_a_direct_count(spark, sf):
    held = defaultdict(set)
    for doc, item, _, _ in _deliveries(folder(sf), spark):
        held[doc].add(item)
    counts = Counter(c for items in held.values() for k in range(1, len(items) + 1) for c in combinations(sorted(items), k))
    total = len(held)
    expected = [(", ".join(c), len(c), n, n / total / prod(counts[i,] / total for i in c)) for c, n in counts.items()
                if len(c) > 1 and n >= 10 and n / max(counts[i,] for i in c) >= 0.1]
    assert expected
    assert_same_rows(jobs.items_delivered_together(spark, folder(sf)).collect(), expected, sf)


def test_item_sets_of_every_size(spark):
    sold = ["ABCDE"] * 4 + ["AB", "A", "F", "FA"] + ["F"] * 30
    heads = make(spark, "doc_headers", [dict(doc_id=i, obj_type=15, doc_date=T0.date(), canceled="N", updated_at=T0) for i in range(len(sold))])
    lines = [dict(doc_id=i, line_num=n, obj_type=15, item_code=item, quantity=D(1)) for i, items in enumerate(sold) for n, item in enumerate(items * 2)]
    rows = {r["items"]: r.deliveries for r in baskets.items_delivered_together(heads, make(spark, "doc_lines", lines), 1, 0.1).collect()}
    assert rows == {", ".join(c): 5 if c == ("A", "B") else 4 for k in range(2, 6) for c in combinations("ABCDE", k)}
    assert baskets.items_delivered_together(heads, make(spark, "doc_lines", []), 1, 0.1).collect() == []


def _replayed(article, demand, start, end):
    zero = lambda v: max(D(v or 0), D(0))
    lead = int(zero(article.lead_time))
    target = zero(20 if article.target_days is None else article.target_days)
    day, stock, open_lots, out = start, None, deque(), [D(0), D(0), 0, 0]
    while day <= end:
        rate = (sum((demand[day - dt.timedelta(days=i)] for i in range(1, 91)), D(0)) / 90).quantize(D("0.01"), ROUND_HALF_UP)
        point, lot = rate * lead + zero(article.min_level), rate * target
        stock = point if stock is None else stock
        stock += sum(q for due, q in open_lots if due == day)
        open_lots = deque((due, q) for due, q in open_lots if due > day)
        short = max(demand[day] - stock, D(0))
        stock -= demand[day] - short
        if stock + sum(q for _, q in open_lots) <= point and lot > 0:
            open_lots.append((day + dt.timedelta(days=max(lead, 1)), lot))
            out[3] += 1
        out = [out[0] + demand[day], out[1] + short, out[2] + (short > 0), out[3]]
        day += dt.timedelta(days=1)
    return (article.item_code, *out, stock)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reorder_rule_replayed_day_by_day(spark, sf):
    demand = defaultdict(lambda: defaultdict(D))
    for _, item, quantity, day in _deliveries(folder(sf), spark):
        demand[item][day] += quantity
    watched = Tables(spark, folder(sf)).articles.filter("watched = 'Y'").collect()
    expected = [_replayed(a, demand[a.item_code], *jobs.BACKTEST_PERIOD) for a in watched]
    assert any(row[2] > 0 for row in expected) and any(row[4] > 0 for row in expected)
    assert_same_rows(jobs.reorder_policy_backtest(spark, folder(sf)).collect(), expected, sf)


def test_rolling_users_stay_close_to_the_exact_count(spark):
    log = Tables(spark, folder()).login_log
    root = tempfile.mkdtemp(prefix="rolling-")
    usage.rolling_active_users(log.filter("session_ts < '2025-06-01' OR user_code < 'M'"), root)
    usage.rolling_active_users(log, root)
    found = usage.rolling_active_users(log, root).collect()
    seen = defaultdict(set)
    for r in log.filter("action = 'L'").select("user_code", "session_ts").collect():
        seen[r.session_ts.date()].add(r.user_code)
    assert len(found) == (max(seen) - min(seen)).days + 1 and len({r.day for r in found}) == len(found)
    for r in found:
        exact = set().union(*(seen.get(r.day - dt.timedelta(days=i), ()) for i in range(30)))
        assert abs(r.rolling_users - len(exact)) <= 0.05 * len(exact) and abs(r.users - len(seen.get(r.day, ()))) <= 0.05 * len(seen.get(r.day, ()))
