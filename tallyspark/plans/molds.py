"""Mold performance: cavities, cycle times, mold failures and orders per mold and month.

A work order has stoppages and cycle timings in the machine log. Joining both to the order multiplies
them (every stoppage meets every timing), and the published report computes its measures over that
product. Materialising it is quadratic per order, so each order is reduced first to

* ``s``      stoppages with the mold reason,
* ``t``      timings (positive ones only in the timed variant),
* ``sum_c``, ``n_c`` sum and count of non-NULL cycles,
* ``cav_min``, ``cav_max`` over its timings (0 without timings),

and the product's measures follow from ``w = max(s, 1)`` (how often each timing repeats):
failures ``Σ s·max(t,1)``, mean cycle ``Σ w·sum_c / Σ w·n_c``. ``fan_out=False`` gives the true
counts instead (``Σ s`` and the plain mean). The per-order reduction is a partial aggregate, so the
mold that takes a large share of orders costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform, exact_ratio

MOLD_REASON = "Moldes"   # stoppage reason of a mold failure, matched exactly
STOP, TIME = "STOP", "TIME"
NO_TIMINGS_REASON = "Sin registros en BEAS_TIEMPOS_PRODUCCION"

REPORT_SPEC = (
    "year int, month int, mold_code string, area string, asset_code string, description string, "
    "std_cavities int, std_cycle decimal(18,6), usable_min int, usable_max int, cavities_min int, "
    "cavities_max int, failures bigint, cycle decimal(38,6), orders bigint")
BY_ORDER_SPEC = REPORT_SPEC + ", work_order bigint"


def distinct_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Machine-log events once each: rows sharing ``event_id`` are copies.

    With ``columns`` only those (and ``event_id``) are kept and repeats are removed with
    ``distinct()`` on that projection, a hash aggregate over the needed columns.
    """
    if columns is None:
        return events.dropDuplicates(["event_id"])
    return events.select(*dict.fromkeys(["event_id", *columns])).distinct()


def order_event_totals(events: DataFrame, positive_only: bool = False) -> DataFrame:
    """Per work order: mold stoppages, timings, cycle sum and count, cavity range of the timings."""
    ev = distinct_events(events, ["work_order", "event_kind", "reason", "cycle", "cavities"])
    is_stop = (F.col("event_kind") == STOP) & (F.col("reason") == MOLD_REASON)
    is_time = F.col("event_kind") == TIME
    if positive_only:
        is_time = is_time & (F.col("cycle") > 0)
    cav = F.coalesce(F.col("cavities"), F.lit(0))
    return (ev.filter(is_stop | is_time)
            .groupBy("work_order")
            .agg(F.count_if(is_stop).alias("s"), F.count_if(is_time).alias("t"),
                 F.sum(F.when(is_time, F.col("cycle"))).alias("sum_c"),
                 F.count(F.when(is_time, F.col("cycle"))).alias("n_c"),
                 F.min(F.when(is_time, cav)).alias("cav_min"),
                 F.max(F.when(is_time, cav)).alias("cav_max")))


def _with_totals(orders: DataFrame, totals: DataFrame, inner: bool) -> DataFrame:
    joined = orders.join(totals, "work_order", "inner" if inner else "left")
    zero = F.lit(0)
    return (joined.withColumn("s", F.coalesce("s", zero)).withColumn("t", F.coalesce("t", zero))
            .withColumn("n_c", F.coalesce("n_c", zero))
            .withColumn("cav_min", F.coalesce("cav_min", zero))
            .withColumn("cav_max", F.coalesce("cav_max", zero))
            .withColumn("w", F.greatest(F.col("s"), F.lit(1))))


def _shared_measures() -> list[Column]:
    return [F.max("std_cavities").alias("std_cavities"), F.max("std_cycle").alias("std_cycle"),
            F.min(F.coalesce("usable_cavities", F.lit(0))).alias("usable_min"),
            F.max(F.coalesce("usable_cavities", F.lit(0))).alias("usable_max"),
            F.min("cav_min").alias("cavities_min"), F.max("cav_max").alias("cavities_max")]


def _matched(assets: DataFrame, work_orders: DataFrame, key: str) -> DataFrame:
    """Orders joined to every asset whose ``key`` code equals the order's mold code."""
    a = assets.select(F.col(key).alias("mold_code"), "asset_code", "description")
    return work_orders.join(a, "mold_code", "inner")


def _period(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("start_date")).withColumn("month", F.month("start_date"))


GROUP_KEY = ["year", "month", "mold_code", "area", "asset_code", "description"]


def mold_performance(assets: DataFrame, work_orders: DataFrame, events: DataFrame,
                     molds: Sequence[str] | None = None, fan_out: bool = True) -> DataFrame:
    """Monthly report per mold, assets matched on their shop-floor code (the main variant)."""
    orders = work_orders if molds is None else work_orders.filter(F.col("mold_code").isin(list(molds)))
    rows = _with_totals(_period(_matched(assets, orders, "shop_code")), order_event_totals(events), inner=False)
    sum_c = F.coalesce(F.col("sum_c"), F.lit(0))
    if fan_out:
        fail = F.sum(F.col("s") * F.greatest(F.col("t"), F.lit(1)))
        num, den = F.sum(F.col("w") * sum_c), F.sum(F.col("w") * F.col("n_c"))
    else:
        fail = F.sum("s")
        num, den = F.sum(sum_c), F.sum("n_c")
    out = (rows.groupBy(*GROUP_KEY)
           .agg(*_shared_measures(), fail.alias("failures"), num.alias("_num"), den.alias("_den"),
                # An order meets each asset once and its period, mold and area are its own, so every
                # group row is a distinct order: a plain count avoids a distinct-aggregate expansion.
                F.count(F.lit(1)).alias("orders"))
           .withColumn("cycle", F.coalesce(exact_ratio(F.col("_num"), F.col("_den"), 6, den_scale=0),
                                           F.lit(0))))
    return conform(out, REPORT_SPEC)


def mold_performance_timed(assets: DataFrame, work_orders: DataFrame, events: DataFrame) -> DataFrame:
    """The report over positive cycle times only, assets matched on their maintenance code.

    Orders without a positive timing drop out; ``orders`` counts joined rows, as the source does.
    """
    totals = order_event_totals(events, positive_only=True).filter(F.col("t") > 0)
    rows = _with_totals(_period(_matched(assets, work_orders, "maintenance_code")), totals, inner=True)
    wt = F.col("w") * F.col("t")
    out = (rows.groupBy(*GROUP_KEY)
           .agg(*_shared_measures(),
                F.sum(F.col("s") * F.greatest(F.col("t"), F.lit(1))).alias("failures"),
                F.sum(F.col("w") * F.col("sum_c")).alias("_num"), F.sum(wt).alias("orders"))
           .withColumn("cycle", exact_ratio(F.col("_num"), F.col("orders"), 6, den_scale=0)))
    return conform(out, REPORT_SPEC)


def mold_performance_by_order(assets: DataFrame, work_orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per asset and matched order (maintenance code); assets without orders kept once."""
    a = assets.select(F.col("maintenance_code").alias("mold_code"), "asset_code", "description")
    # The asset side is kept whole: an asset without a matching order yields one row of NULL order.
    rows = a.join(work_orders, "mold_code", "left")
    rows = _with_totals(_period(rows), order_event_totals(events), inner=False)
    has_order = F.col("work_order").isNotNull()
    out = (rows.withColumn("mold_code", F.when(has_order, F.col("mold_code")))
           .withColumn("failures", F.col("s") * F.greatest(F.col("t"), F.lit(1)))
           .withColumn("cycle", F.when(has_order, exact_ratio(F.coalesce("sum_c", F.lit(0)),
                                                              F.greatest(F.col("t"), F.lit(1)), 6,
                                                              den_scale=0)).otherwise(F.lit(0)))
           .withColumn("orders", F.when(has_order, 1).otherwise(0))
           .withColumn("usable_min", F.coalesce("usable_cavities", F.lit(0)))
           .withColumn("usable_max", F.coalesce("usable_cavities", F.lit(0)))
           .withColumn("cavities_min", F.col("cav_min")).withColumn("cavities_max", F.col("cav_max")))
    return conform(out, BY_ORDER_SPEC)


def mold_failure_rate(work_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Mold stoppages per order and per thousand timing records, per mold and month of order start.

    The true counts: each order contributes its own stoppages and timings once, so unlike the
    published report nothing is multiplied by the join of stoppages with timings. Orders without a
    mold code are left out; events of unknown orders are ignored.
    """
    ev = distinct_events(events, ["work_order", "event_kind", "reason"])
    is_stop = (F.col("event_kind") == STOP) & (F.col("reason") == MOLD_REASON)
    per_order = ev.groupBy("work_order").agg(F.count_if(is_stop).alias("s"),
                                             F.count_if(F.col("event_kind") == TIME).alias("t"))
    orders = _period(work_orders.filter(F.col("mold_code").isNotNull())).select(
        "work_order", "year", "month", "mold_code")
    out = (orders.join(per_order, "work_order", "left")
           .groupBy("year", "month", "mold_code")
           .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("t"), F.lit(0)).alias("timings"),
                F.coalesce(F.sum("s"), F.lit(0)).alias("mold_stops"))
           .withColumn("stops_per_order", exact_ratio(F.col("mold_stops"), F.col("orders"), 4, den_scale=0))
           .withColumn("stops_per_1000_timings",
                       exact_ratio(F.col("mold_stops") * 1000, F.col("timings"), 4, den_scale=0)))
    return conform(out, "year int, month int, mold_code string, orders bigint, timings bigint, "
                        "mold_stops bigint, stops_per_order decimal(38,4), stops_per_1000_timings decimal(38,4)")


def orders_without_timings(work_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Work orders with no timing event at all (an anti join)."""
    timed = events.filter(F.col("event_kind") == TIME).select("work_order")
    out = (_period(work_orders.join(timed, "work_order", "left_anti"))
           .withColumn("reason", F.lit(NO_TIMINGS_REASON)))
    return conform(out, "work_order bigint, mold_code string, start_date date, status string, "
                        "year int, month int, reason string")


def zero_cycle_orders(by_order: DataFrame, year: int) -> DataFrame:
    return by_order.filter((F.col("year") == year) & (F.col("cycle") == 0))


def positive_cycle_molds(performance: DataFrame, year: int) -> DataFrame:
    return performance.filter((F.col("year") == year) & (F.col("cycle") > 0))


def cycle_reconciliation(assets: DataFrame, work_orders: DataFrame, events: DataFrame, year: int) -> DataFrame:
    """Timing rows and the directly computed mean cycle per asset and order started in ``year``."""
    orders = work_orders.filter(F.year("start_date") == year)
    ev = distinct_events(events, ["work_order", "event_kind", "cycle"]).filter(F.col("event_kind") == TIME)
    timing = ev.groupBy("work_order").agg(F.count(F.lit(1)).alias("timing_rows"),
                                          F.count_if(F.col("cycle") == 0).alias("zero_rows"),
                                          exact_ratio(F.sum("cycle"), F.count("cycle"), 6, den_scale=0).alias("mean_cycle"))
    out = (_matched(assets, orders, "shop_code").join(timing, "work_order", "left")
           .withColumn("timing_rows", F.coalesce("timing_rows", F.lit(0)))
           .withColumn("zero_rows", F.coalesce("zero_rows", F.lit(0))))
    return conform(out, "asset_code string, work_order bigint, mold_code string, timing_rows bigint, "
                        "zero_rows bigint, mean_cycle decimal(38,6)")


def cycle_completeness(by_order: DataFrame) -> DataFrame:
    """Report rows in total, with a positive cycle and with a zero or NULL cycle."""
    out = by_order.agg(F.count(F.lit(1)).alias("total_rows"),
                       F.count_if(F.col("cycle") > 0).alias("with_cycle"),
                       F.count_if((F.col("cycle") == 0) | F.col("cycle").isNull()).alias("without_cycle"))
    return conform(out, "total_rows bigint, with_cycle bigint, without_cycle bigint")


def mold_key_mismatches(assets: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Assets whose two mold codes differ (NULL-safe), with the orders each code reaches."""
    counts = work_orders.groupBy("mold_code").agg(F.count(F.lit(1)).alias("n"))
    shop = counts.select(F.col("mold_code").alias("shop_code"), F.col("n").alias("shop_orders"))
    maint = counts.select(F.col("mold_code").alias("maintenance_code"), F.col("n").alias("maint_orders"))
    out = (assets.filter(~F.col("shop_code").eqNullSafe(F.col("maintenance_code")))
           .join(shop, "shop_code", "left").join(maint, "maintenance_code", "left")
           .withColumn("shop_orders", F.coalesce("shop_orders", F.lit(0)))
           .withColumn("maint_orders", F.coalesce("maint_orders", F.lit(0))))
    return conform(out, "asset_code string, shop_code string, maintenance_code string, "
                        "shop_orders bigint, maint_orders bigint")


def mold_cycle_deviation(performance: DataFrame) -> DataFrame:
    """Relative deviation of the actual from the standard cycle, where both are positive."""
    out = (performance.filter((F.col("std_cycle") > 0) & (F.col("cycle") > 0))
           .withColumn("deviation", F.col("cycle").cast("double") / F.col("std_cycle").cast("double") - 1))
    return conform(out, "year int, month int, mold_code string, area string, asset_code string, "
                        "std_cycle decimal(18,6), cycle decimal(38,6), deviation double")


# --------------------------------------------------------------------------- shifts of the cycle time

SHIFT_SPEC = "mold_code string, first_day date, last_day date, days bigint, cycle double, ratio double"
SHORTEST_PERIOD = 5  # days with timings


def level_periods(values: np.ndarray, shortest: int = SHORTEST_PERIOD) -> list[int]:
    """Where a series is best cut into periods of one level: the start of each, and the series' length.

    A cut costs the squared distances from the periods' means, plus 2 v ln(n) for each period (v is the variance
    of the n values). The cheapest cut of every beginning of the series follows from those of shorter ones;
    prefix sums give the cost of any period at once. Of equally cheap cuts the one with fewer periods wins.
    """
    n, spread = len(values), float(values.var())
    if n < 2 * shortest or spread <= 1e-18 * float(values.mean()) ** 2:
        return [0, n]
    x = values - values.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, periods, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        total = cost[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + 2 * spread * np.log(n)
        cheap = start[total <= total.min() + 1e-9 * spread]
        last[end] = cheap[periods[cheap].argmin()]
        cost[end], periods[end] = total[last[end]], periods[last[end]] + 1
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(last[cuts[-1]]))
    return cuts[::-1]


def mold_cycle_shifts(work_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Periods in which the cycle time of a mold kept one level, each with its ratio to the period before.

    Timings are reduced to one mean per mold and day first, so a mold reaches its task as one short series.
    """
    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        cuts = level_periods(series["cycle"].to_numpy())
        rows = pd.DataFrame([(series["mold_code"][0], series["day"][a], series["day"][b - 1], b - a, series["cycle"][a:b].mean())
                             for a, b in zip(cuts[:-1], cuts[1:])], columns=["mold_code", "first_day", "last_day", "days", "cycle"])
        return rows.assign(ratio=rows["cycle"] / rows["cycle"].shift())

    timings = distinct_events(events, ["work_order", "event_kind", "event_ts", "cycle"]).filter((F.col("event_kind") == TIME) & (F.col("cycle") > 0))
    molds = work_orders.filter("mold_code IS NOT NULL").select("work_order", "mold_code")
    daily = (timings.groupBy("work_order", F.to_date("event_ts").alias("day")).agg(F.sum("cycle").alias("cycle"), F.count("*").alias("n"))
             .join(molds, "work_order").groupBy("mold_code", "day").agg((F.sum("cycle").cast("double") / F.sum("n")).alias("cycle")))
    return daily.groupBy("mold_code").applyInPandas(periods, SHIFT_SPEC)
