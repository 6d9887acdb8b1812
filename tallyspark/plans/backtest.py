"""Replay of past deliveries under the reorder rule, to see how often each watched item would have run out."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform
from tallyspark.operators.documents import DELIVERY, live_lines
from tallyspark.plans.supply import DEFAULT_TARGET_DAYS, DEMAND_DAYS

# Quantities are counted in millionths, the last digit that the tables keep, so that sums and comparisons are exact.
UNIT = 1_000_000
OUTCOME = "demand bigint, lost bigint, days_short int, lots int, closing_stock bigint"
BACKTEST_SPEC = ("item_code string, demand decimal(38,6), lost decimal(38,6), days_short int, lots int, "
                 "closing_stock decimal(38,6)")


def replay(demand: np.ndarray, lead_time: np.ndarray, min_level: np.ndarray, target_days: np.ndarray) -> pd.DataFrame:
    """Outcome of the rule for many items at once, one row of ``demand`` each.

    ``demand`` holds the quantity of each day in millionths; its first ``DEMAND_DAYS`` days only set the first rates.
    """
    items, width = demand.shape
    days = width - DEMAND_DAYS
    sums = np.concatenate([np.zeros((items, 1), np.int64), demand.cumsum(axis=1)], axis=1)
    trailing = sums[:, DEMAND_DAYS:width] - sums[:, :days]
    hundredth = UNIT // 100
    rate = (2 * trailing + DEMAND_DAYS * hundredth) // (2 * DEMAND_DAYS * hundredth) * hundredth
    reorder_point = rate * lead_time[:, None] + min_level[:, None]
    lot = rate * target_days[:, None]
    wait = np.maximum(lead_time, 1)
    due = np.zeros((items, days), np.int64)
    stock, on_order = reorder_point[:, 0].copy(), np.zeros(items, np.int64)
    lost, days_short, lots = np.zeros(items, np.int64), np.zeros(items, np.int32), np.zeros(items, np.int32)
    for day in range(days):
        stock += due[:, day]
        on_order -= due[:, day]
        wanted = demand[:, DEMAND_DAYS + day]
        short = np.maximum(wanted - stock, 0)
        stock -= wanted - short
        lost += short
        days_short += short > 0
        orders = (stock + on_order <= reorder_point[:, day]) & (lot[:, day] > 0)
        lots += orders
        on_order += np.where(orders, lot[:, day], 0)
        arrives = np.flatnonzero(orders & (day + wait < days))
        due[arrives, day + wait[arrives]] += lot[arrives, day]
    return pd.DataFrame({"demand": demand[:, DEMAND_DAYS:].sum(axis=1), "lost": lost, "days_short": days_short,
                         "lots": lots, "closing_stock": stock})


def reorder_policy_backtest(articles: DataFrame, headers: DataFrame, lines: DataFrame, start: dt.date,
                            end: dt.date) -> DataFrame:
    """Demand lost, days short and lots ordered per watched item from ``start`` to ``end``, both included.

    Stock opens at the reorder point. Each day due lots arrive, demand is served as far as stock allows, and a lot
    for the target days is ordered when stock and open orders are at or below the reorder point. Deliveries are
    summed by item and day first, so an item is one row, as long as the period, and items are replayed in batches.
    """
    first = start - dt.timedelta(days=DEMAND_DAYS)
    width = (end - first).days + 1
    period = F.col("doc_date").between(F.lit(first), F.lit(end))
    daily = (live_lines(headers, lines, [DELIVERY], header_columns=("doc_date",), header_filter=period,
                        line_columns=("item_code", "quantity"))
             .filter("quantity > 0").groupBy("item_code", F.datediff("doc_date", F.lit(first)).alias("day"))
             .agg((F.sum("quantity") * UNIT).cast("bigint").alias("quantity")))
    series = daily.groupBy("item_code").agg(F.collect_list("day").alias("days"), F.collect_list("quantity").alias("quantities"))

    def at_least_zero(column: str, default: int = 0):
        return F.greatest(F.coalesce(F.col(column), F.lit(default)), F.lit(0))

    watched = (articles.filter("watched = 'Y'")
               .select("item_code", at_least_zero("lead_time").cast("bigint").alias("lead_time"),
                       (at_least_zero("min_level") * UNIT).cast("bigint").alias("min_level"),
                       at_least_zero("target_days", DEFAULT_TARGET_DAYS).cast("bigint").alias("target_days"))
               .join(series, "item_code", "left"))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                demand = np.zeros((len(rows), width), np.int64)
                for i, (days, quantities) in enumerate(zip(rows["days"], rows["quantities"])):
                    if days is not None:
                        demand[i, days] = quantities
                found = replay(demand, *(rows[c].to_numpy(np.int64) for c in ("lead_time", "min_level", "target_days")))
                found.insert(0, "item_code", rows["item_code"].to_numpy())
                yield found

    out = watched.mapInPandas(run, f"item_code string, {OUTCOME}")
    for column in ("demand", "lost", "closing_stock"):
        out = out.withColumn(column, F.col(column).cast("decimal(38,0)") / F.lit(UNIT).cast("decimal(7,0)"))
    return conform(out, BACKTEST_SPEC)
