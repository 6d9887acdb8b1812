"""Plans that follow from the suggested reorders: the materials and the machine time to produce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform
from tallyspark.operators.documents import ISSUE, RECEIPT, live_lines
from tallyspark.plans.inventory import WORK_ORDER_BASE
from tallyspark.plans.molds import TIME


def _wanted(suggestions: DataFrame) -> DataFrame:
    return suggestions.filter("suggested_qty > 0").select("item_code", "suggested_qty")


def order_quantities(headers: DataFrame, lines: DataFrame, obj_type: int) -> DataFrame:
    """(work_order, item_code, quantity) that work orders received (RECEIPT) or used (ISSUE), one row each."""
    live = live_lines(headers, lines, [obj_type], header_columns=(), line_columns=("item_code", "quantity", "base_type", "base_id"))
    return (live.filter((F.col("base_type") == WORK_ORDER_BASE) & F.col("base_id").isNotNull() & (F.col("quantity") > 0))
            .groupBy(F.col("base_id").alias("work_order"), "item_code").agg(F.sum("quantity").cast("double").alias("quantity")))


def material_requirements_plan(suggestions: DataFrame, headers: DataFrame, lines: DataFrame, bin_stock: DataFrame) -> DataFrame:
    """Materials needed for the suggested reorders, at the rates that past work orders used them, against stock.

    An order's materials are divided among its products by their received quantity. So a suggestion claims
    ``suggested * share of the order / all that was ever received of the product`` of each material of an
    order. Only orders that made a suggested item are joined to their materials.
    """
    received = order_quantities(headers, lines, RECEIPT)
    wanted = _wanted(suggestions)
    totals = received.groupBy("work_order").agg(F.sum("quantity").alias("order_total"))
    made = received.join(wanted, "item_code")
    ever = made.groupBy("item_code").agg(F.sum("quantity").alias("ever_received"))
    claims = (made.join(ever, "item_code").join(totals, "work_order")
              .select("work_order", F.col("item_code").alias("product"),
                      (F.col("suggested_qty").cast("double") * F.col("quantity") / F.col("order_total") / F.col("ever_received")).alias("claim")))
    needed = (order_quantities(headers, lines, ISSUE).join(claims, "work_order").groupBy("item_code", "product")
              .agg(F.sum(F.col("quantity") * F.col("claim")).alias("required"))
              .groupBy("item_code").agg(F.sum("required").alias("required"), F.count("*").alias("products")))
    stock = bin_stock.groupBy("item_code").agg(F.sum("on_hand").alias("on_hand"))
    out = (needed.filter("required > 0").join(stock, "item_code", "left").fillna(0, ["on_hand"])
           .withColumn("shortage", F.greatest(F.lit(0.0), F.col("required") - F.col("on_hand").cast("double"))))
    return conform(out, "item_code string, required double, on_hand decimal(38,6), shortage double, products bigint")


def never_produced(suggestions: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Suggested items that no work order ever received, so that nothing is known of their materials."""
    return _wanted(suggestions).join(order_quantities(headers, lines, RECEIPT), "item_code", "left_anti")


def item_molds(work_orders: DataFrame) -> DataFrame:
    """(item_code, mold_code): the mold of the latest work order that has one and a position with the item."""
    made = work_orders.filter("mold_code IS NOT NULL").select("work_order", "start_date", "mold_code", F.explode("positions.item_code").alias("item_code"))
    return (made.filter("item_code IS NOT NULL").groupBy("item_code")
            .agg(F.max(F.struct("start_date", "work_order", "mold_code")).alias("last")).select("item_code", "last.mold_code"))


def mold_capacity_plan(suggestions: DataFrame, work_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Machine hours that each mold needs for the suggested reorders, at the pace of its own timings.

    Timings are summed per work order before they meet its mold, and only molds with suggested items are summed.
    """
    pieces = (_wanted(suggestions).join(item_molds(work_orders), "item_code").groupBy("mold_code")
              .agg(F.count("*").alias("items"), F.sum("suggested_qty").alias("pieces")))
    timings = (events.filter((F.col("event_kind") == TIME) & (F.col("cycle") > 0) & (F.col("cavities") > 0))
               .select("event_id", "work_order", "cycle", "cavities").distinct()
               .groupBy("work_order").agg(F.sum("cycle").alias("seconds"), F.sum("cavities").alias("made")))
    pace = (timings.join(work_orders.select("work_order", "mold_code"), "work_order").join(pieces.select("mold_code"), "mold_code", "left_semi")
            .groupBy("mold_code").agg((F.sum("seconds").cast("double") / F.sum("made")).alias("seconds_per_piece")))
    out = (pieces.join(pace, "mold_code", "left")
           .withColumn("hours", F.col("pieces").cast("double") * F.col("seconds_per_piece") / 3600))
    return conform(out, "mold_code string, items bigint, pieces decimal(38,2), seconds_per_piece double, hours double")


def without_mold(suggestions: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Suggested items that no mold has made."""
    return _wanted(suggestions).join(item_molds(work_orders), "item_code", "left_anti")
