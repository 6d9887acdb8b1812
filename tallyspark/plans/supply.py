"""Critical-stock reports: warehouse pivot, trailing demand, coverage, export, compliance, digest.

Coverage joins three inputs that grow very differently: the watch list (a subset of the article
master), balances (one row per item and warehouse) and delivery lines (the largest fact table).
Demand is aggregated to one row per item *before* it meets the watch list, so the only large shuffle
is the aggregation of delivery lines, which Spark combines map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform, exact_ratio
from tallyspark.operators.documents import DELIVERY, live_lines
from tallyspark.operators.sequence import ordered_running

# Warehouses of the coverage pivot, in report order, with their output column. One code holds a
# space ("UIO_ MAT"); codes are matched exactly and never normalised.
COVERAGE_WAREHOUSES: list[tuple[str, str]] = [
    ("UIO_MP", "uio_mp"), ("UIO_PT", "uio_pt"), ("UIO_PROD", "uio_prod"), ("GYE_PT", "gye_pt"),
    ("GYE_MP", "gye_mp"), ("UIO_CONS", "uio_cons"), ("UIO_ MAT", "uio_mat"),
]
DEFAULT_CUSTOMER = "Otro"
DEFAULT_TARGET_DAYS = 20
BRANCHES = ("UIO", "GYE")
DEMAND_DAYS = 90          # trailing demand window
RATE_DIVISOR = 90         # demand is always spread over 3 x 30 days, whatever the window
GREEN_MARGIN_DAYS = 5     # "Verde" needs target + 5 days of cover
STATUS_COLOURS = {"verde": "#27AE60", "amarillo": "#F39C12", "rojo": "#E74C3C"}
UNKNOWN_COLOUR = "#999"
GOAL = 0.70

PIVOT_SPEC = ", ".join(f"{c} decimal(38,6)" for _, c in COVERAGE_WAREHOUSES)
STOCK_BY_WAREHOUSE_SPEC = (
    f"item_code string, {PIVOT_SPEC}, uio_total decimal(38,6), gye_total decimal(38,6), "
    "stock decimal(38,6)")
TRAILING_CONSUMPTION_SPEC = "item_code string, consumption decimal(38,6), daily_consumption decimal(38,2)"
STOCK_COVERAGE_SPEC = (
    "item_code string, secondary_code string, item_name string, customer string, target_days int, "
    f"lead_time int, min_level decimal(18,6), {PIVOT_SPEC}, uio_total decimal(38,6), "
    "gye_total decimal(38,6), stock decimal(38,6), consumption decimal(38,6), "
    "daily_consumption decimal(38,2), reorder_qty decimal(38,2), days_on_hand decimal(38,2), "
    "meets_target int, status string")
COMPLIANCE_SPEC = ("items_monitored bigint, items_passing bigint, items_failing bigint, share double, "
                   "meets_goal boolean, verdict string")


def as_of_column(as_of: dt.date | str | None) -> Column:
    """Report date as a literal; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def watch_list(articles: DataFrame) -> DataFrame:
    """Watched articles with their customer label and target days (defaults filled in)."""
    return (articles.filter(F.col("watched") == "Y")
            .withColumn("customer", F.coalesce("watch_customer", F.lit(DEFAULT_CUSTOMER)))
            .withColumn("target_days", F.coalesce("target_days", F.lit(DEFAULT_TARGET_DAYS))))


def warehouse_pivot(bin_stock: DataFrame,
                    warehouses: Sequence[tuple[str, str]] = COVERAGE_WAREHOUSES) -> DataFrame:
    """On-hand per item with one column per warehouse, plus branch subtotals.

    Conditional sums in one aggregate (one shuffle, combined map-side) rather than ``pivot()``,
    which would first collect the distinct values.
    """
    codes = [code for code, _ in warehouses]
    sums = [F.coalesce(F.sum(F.when(F.col("warehouse") == code, F.col("on_hand"))),
                       F.lit(0).cast("decimal(18,6)")).alias(name) for code, name in warehouses]
    pivot = bin_stock.filter(F.col("warehouse").isin(codes)).groupBy("item_code").agg(*sums)
    return (pivot
            .withColumn("uio_total", F.col("uio_prod") + F.col("uio_pt"))
            .withColumn("gye_total", F.col("gye_pt") + F.col("gye_mp"))
            .withColumn("stock", F.col("uio_pt") + F.col("gye_pt")))


def stock_by_warehouse(articles: DataFrame, bin_stock: DataFrame) -> DataFrame:
    """Pivoted balances of the watched items that have a balance in a pivot warehouse."""
    watched = watch_list(articles).select("item_code")
    return conform(warehouse_pivot(bin_stock).join(watched, "item_code", "left_semi"),
                   STOCK_BY_WAREHOUSE_SPEC)


def daily_rate(consumption: Column) -> Column:
    """Demand per day, rounded half up to hundredths."""
    return exact_ratio(consumption, F.lit(RATE_DIVISOR), 2, den_scale=0)


def trailing_demand(headers: DataFrame, lines: DataFrame, as_of, days: int = DEMAND_DAYS) -> DataFrame:
    """Delivered quantity per item from ``as_of - days`` on (no upper bound), uncancelled only."""
    since = F.date_sub(as_of_column(as_of), days)
    delivered = live_lines(headers, lines, [DELIVERY], header_columns=("doc_date",),
                           header_filter=F.col("doc_date") >= since, line_columns=("item_code", "quantity"))
    return delivered.groupBy("item_code").agg(F.sum("quantity").alias("consumption"))


def trailing_consumption(headers: DataFrame, lines: DataFrame, as_of, days: int = DEMAND_DAYS) -> DataFrame:
    demand = trailing_demand(headers, lines, as_of, days)
    return conform(demand.withColumn("daily_consumption", daily_rate(F.col("consumption"))),
                   TRAILING_CONSUMPTION_SPEC)


def coverage_measures(df: DataFrame) -> DataFrame:
    """Rate, reorder quantity, days on hand, target flag and traffic light.

    The rate is rounded for display and division, but the flag and the light compare the
    unrounded quotient ``stock / rate`` with the target; ``q >= t`` is evaluated as
    ``stock >= t * rate`` so no rounding enters the comparison.
    """
    c = F.coalesce(F.col("consumption"), F.lit(0))
    rate = daily_rate(c)
    numerator = c * F.coalesce(F.col("lead_time"), F.lit(0)) + \
        F.lit(RATE_DIVISOR) * F.coalesce(F.col("min_level"), F.lit(0))
    df = (df.withColumn("daily_consumption", rate)
          .withColumn("reorder_qty", exact_ratio(numerator, F.lit(RATE_DIVISOR), 2, den_scale=0)))
    dc = F.col("daily_consumption")
    positive = dc > 0

    def reaches(days: Column) -> Column:
        return F.when(positive, F.col("stock") >= days * dc).otherwise(F.lit(0) >= days)

    target = F.col("target_days")
    return (df.withColumn("days_on_hand", F.when(positive, exact_ratio(F.col("stock"), dc, 2, den_scale=2))
                          .otherwise(F.lit(0)))
            .withColumn("meets_target", F.when(reaches(target), 1).otherwise(0))
            .withColumn("status", F.when(reaches(target + GREEN_MARGIN_DAYS), F.lit("Verde"))
                        .when(reaches(target), F.lit("Amarillo")).otherwise(F.lit("Rojo"))))


def stock_coverage(articles: DataFrame, bin_stock: DataFrame, headers: DataFrame, lines: DataFrame,
                   as_of=None, days: int = DEMAND_DAYS) -> DataFrame:
    """Coverage of each watched item: pivot, demand, reorder quantity, flag and traffic light."""
    watched = watch_list(articles).select("item_code", "secondary_code", "item_name", "customer",
                                          "target_days", "lead_time", "min_level")
    base = watched.join(warehouse_pivot(bin_stock), "item_code", "inner")
    demand = trailing_demand(headers, lines, as_of, days)
    return conform(coverage_measures(base.join(demand, "item_code", "left")), STOCK_COVERAGE_SPEC)


def stock_coverage_export(coverage: DataFrame) -> DataFrame:
    """The coverage rows numbered in order of customer, then item (NULLs first)."""
    numbered = ordered_running(coverage, [F.col("customer").asc_nulls_first(),
                                          F.col("item_code").asc_nulls_first()])
    return conform(numbered.withColumn("row_no", F.col("row_index") + 1),
                   "row_no int, " + STOCK_COVERAGE_SPEC)


def compliance_summary(coverage: DataFrame, goal: float = GOAL) -> DataFrame:
    """One row: items monitored, passing and failing; share and verdict (share 0 without rows)."""
    agg = coverage.agg(F.count(F.lit(1)).alias("items_monitored"),
                       F.count_if(F.col("meets_target") == 1).alias("items_passing"))
    share = F.when(F.col("items_monitored") > 0,
                   F.col("items_passing").cast("double") / F.col("items_monitored")).otherwise(F.lit(0.0))
    return conform(agg.withColumn("items_failing", F.col("items_monitored") - F.col("items_passing"))
                   .withColumn("share", share)
                   .withColumn("meets_goal", F.col("share") >= F.lit(goal))
                   .withColumn("verdict", F.when(F.col("meets_goal"), F.lit("CUMPLE META"))
                               .otherwise(F.lit("NO CUMPLE META"))), COMPLIANCE_SPEC)


def status_colour(status: Column) -> Column:
    key = F.lower(F.trim(status))
    expr = None
    for name, colour in STATUS_COLOURS.items():
        expr = F.when(key == name, F.lit(colour)) if expr is None else expr.when(key == name, F.lit(colour))
    return expr.otherwise(F.lit(UNKNOWN_COLOUR))


def coverage_digest(coverage: DataFrame) -> DataFrame:
    """Nine columns for a mail body, plus the colour of the status."""
    return conform(coverage.withColumn("meets", F.when(F.col("meets_target") == 1, F.lit("SI"))
                                       .otherwise(F.lit("NO")))
                   .withColumn("colour", status_colour(F.col("status"))),
                   "item_code string, item_name string, customer string, stock decimal(38,6), "
                   "daily_consumption decimal(38,2), days_on_hand decimal(38,2), target_days int, "
                   "meets string, status string, colour string")


def reorder_suggestions(coverage: DataFrame) -> DataFrame:
    """Items below target with demand: quantity that brings cover up to the target."""
    need = F.round(F.col("target_days") * F.col("daily_consumption")
                   + F.coalesce(F.col("min_level"), F.lit(0)) - F.col("stock"), 2)
    return conform(coverage.filter((F.col("meets_target") == 0) & (F.col("daily_consumption") > 0))
                   .withColumn("suggested_qty", F.greatest(F.lit(0), need)),
                   "item_code string, customer string, status string, stock decimal(38,6), "
                   "daily_consumption decimal(38,2), suggested_qty decimal(38,2)")


def _whole_days(quantity: Column, rate: Column) -> Column:
    """Largest whole number of days ``n >= 0`` with ``n * rate <= quantity``; NULL without demand.

    The decimal quotient is rounded to a fixed scale, so its floor can be one too high when the exact
    quotient lies just below a whole number; the product check corrects that. Both sides of the check
    are cast to one bounded type first: comparing two 38-digit decimals of different scales would
    make Spark drop fractional digits to fit a common type.
    """
    exact = "decimal(32,6)"
    n = F.floor(quantity.cast(exact) / rate.cast(exact))
    n = F.when((n * rate).cast(exact) > quantity.cast(exact), n - 1).otherwise(n)
    return F.when(rate > 0, F.greatest(F.lit(0), n).cast("int"))


def reorder_calendar(coverage: DataFrame, as_of) -> DataFrame:
    """When each watched item reaches its reorder quantity, and when it runs out, at the trailing rate.

    Days are whole days of demand at ``daily_consumption`` from ``as_of``: the item reaches its
    reorder quantity after ``floor((stock - reorder_qty) / rate)`` days and runs out after
    ``floor(stock / rate)`` days (0 when it is already there). Items without demand get no dates.
    """
    day = as_of_column(as_of)
    rate = F.col("daily_consumption")
    out = (coverage
           .withColumn("days_to_reorder", _whole_days(F.col("stock") - F.col("reorder_qty"), rate))
           .withColumn("days_to_stockout", _whole_days(F.col("stock"), rate))
           .withColumn("reorder_date", F.date_add(day, F.col("days_to_reorder")))
           .withColumn("stockout_date", F.date_add(day, F.col("days_to_stockout")))
           .withColumn("order_now", F.col("stock") <= F.col("reorder_qty")))
    return conform(out, "item_code string, customer string, status string, stock decimal(38,6), "
                        "daily_consumption decimal(38,2), reorder_qty decimal(38,2), order_now boolean, "
                        "days_to_reorder int, reorder_date date, days_to_stockout int, stockout_date date")


def coverage_status_changes(articles: DataFrame, bin_stock: DataFrame, headers: DataFrame,
                            lines: DataFrame, as_of_1, as_of_2, days: int = DEMAND_DAYS) -> DataFrame:
    """Items whose traffic light differs between two report dates (balances are one snapshot).

    Both dates share one pass: delivery lines are read once from the earlier window start and
    summed per item with one conditional sum per date, and the balance pivot is built once. The
    two sets of measures are then narrow projections of the same rows.
    """
    starts = [F.date_sub(as_of_column(d), days) for d in (as_of_1, as_of_2)]
    delivered = live_lines(headers, lines, [DELIVERY], header_columns=("doc_date",),
                           header_filter=F.col("doc_date") >= F.least(*starts),
                           line_columns=("item_code", "quantity"))
    demand = delivered.groupBy("item_code").agg(
        *[F.sum(F.when(F.col("doc_date") >= start, F.col("quantity"))).alias(f"_demand_{i}")
          for i, start in enumerate(starts, 1)])
    watched = watch_list(articles).select("item_code", "target_days", "lead_time", "min_level")
    rows = watched.join(warehouse_pivot(bin_stock).select("item_code", "stock"), "item_code", "inner") \
        .join(demand, "item_code", "left")
    for i in (1, 2):
        rows = (coverage_measures(rows.withColumn("consumption", F.col(f"_demand_{i}")))
                .withColumnRenamed("status", f"status_{i}")
                .withColumnRenamed("days_on_hand", f"days_on_hand_{i}"))
    changed = rows.filter(F.col("status_1") != F.col("status_2"))
    return conform(changed, "item_code string, status_1 string, status_2 string, "
                            "days_on_hand_1 decimal(38,2), days_on_hand_2 decimal(38,2)")


def abc_classification(headers: DataFrame, lines: DataFrame, start, end,
                       a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """ABC class of items by delivered value in ``[start, end)`` from the cumulative value share."""
    lo, hi = as_of_column(start), as_of_column(end)
    delivered = live_lines(headers, lines, [DELIVERY], header_columns=("doc_date",),
                           header_filter=(F.col("doc_date") >= lo) & (F.col("doc_date") < hi),
                           line_columns=("item_code", "line_total"))
    values = (delivered.groupBy("item_code").agg(F.sum("line_total").alias("value"))
              .filter(F.col("value") > 0))
    ranked = ordered_running(values, [F.col("value").desc(), F.col("item_code").asc()],
                             value="value", running_col="running", total_col="total")
    cum_share = (F.col("running").cast("double") / F.col("total").cast("double"))
    return conform(ranked.withColumn("rank", F.col("row_index") + 1)
                   .withColumn("cum_share", cum_share)
                   .withColumn("class", F.when(F.col("cum_share") <= a_share, F.lit("A"))
                               .when(F.col("cum_share") <= b_share, F.lit("B")).otherwise(F.lit("C"))),
                   "item_code string, value decimal(38,6), rank int, cum_share double, class string")


def approx_daily_demand_quantiles(headers: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile of daily delivered quantity per item (approximate, 1/accuracy)."""
    delivered = live_lines(headers, lines, [DELIVERY], header_columns=("doc_date",),
                           line_columns=("item_code", "quantity"))
    daily = delivered.groupBy("item_code", "doc_date").agg(F.sum("quantity").alias("qty"))
    probs = [0.25, 0.5, 0.75, 0.95]
    q = F.percentile_approx(F.col("qty").cast("double"), probs, accuracy)
    out = daily.groupBy("item_code").agg(F.count(F.lit(1)).alias("n_days"), q.alias("q"))
    return conform(out.select("item_code", "n_days", *[F.col("q")[i].alias(n) for i, n in
                                                       enumerate(["p25", "p50", "p75", "p95"])]),
                   "item_code string, n_days bigint, p25 double, p50 double, p75 double, p95 double")


def branch_stock_rebalancing(articles: DataFrame, bin_stock: DataFrame, headers: DataFrame, lines: DataFrame,
                             as_of, days: int = DEMAND_DAYS) -> DataFrame:
    """Watched items with spare finished stock in one branch and too little for the target in the other.

    A branch's excess is its stock minus the demand of ``target_days``. It is compared as a multiple of
    RATE_DIVISOR, so that nothing is rounded before the end.
    """
    delivered = live_lines(headers, lines, [DELIVERY], header_columns=("doc_date",),
                           header_filter=F.col("doc_date") >= F.date_sub(as_of_column(as_of), days),
                           line_columns=("item_code", "quantity", "warehouse"))

    def per_branch(rows: DataFrame, value: str, belongs, suffix: str) -> DataFrame:
        return rows.groupBy("item_code").agg(*[
            F.sum(F.when(belongs(b), F.col(value))).alias(f"{b}_{suffix}") for b in BRANCHES])

    demand = per_branch(delivered, "quantity", lambda b: F.col("warehouse").startswith(b), "demand")
    stock = per_branch(bin_stock, "on_hand", lambda b: F.col("warehouse") == f"{b}_PT", "stock")
    rows = (watch_list(articles).select("item_code", "target_days")
            .join(stock, "item_code", "left").join(demand, "item_code", "left"))

    def excess(branch: str) -> Column:
        held, used = (F.coalesce(f"{branch}_{x}", F.lit(0)).cast("decimal(24,6)") for x in ("stock", "demand"))
        return (held * RATE_DIVISOR - used * F.col("target_days")).cast("decimal(32,6)")

    one, two = (excess(b) for b in BRANCHES)
    spare, need = F.greatest(one, two), F.least(one, two)
    moves = (rows.filter((spare > 0) & (need < 0))
             .withColumn("from_branch", F.when(one > two, F.lit(BRANCHES[0])).otherwise(F.lit(BRANCHES[1])))
             .withColumn("to_branch", F.when(one > two, F.lit(BRANCHES[1])).otherwise(F.lit(BRANCHES[0])))
             .withColumn("lack", exact_ratio(-need, F.lit(RATE_DIVISOR), 2, den_scale=0))
             .withColumn("quantity", exact_ratio(F.least(spare, -need), F.lit(RATE_DIVISOR), 2, den_scale=0)))
    return conform(moves.filter("quantity > 0"), "item_code string, from_branch string, to_branch string, "
                                                 "lack decimal(38,2), quantity decimal(38,2)")


def demand_forecast(headers: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Delivered quantity expected in the month of ``as_of`` and the next two, per item.

    Each item takes the method that came closest when it forecast the latest three full months from those
    before them. One pass sums the deliveries per item into its last 15 months; all else is arithmetic on
    that row.
    """
    first = F.trunc(as_of_column(as_of), "month")
    delivered = live_lines(headers, lines, [DELIVERY], header_columns=("doc_date",),
                           header_filter=F.col("doc_date") < first, line_columns=("item_code", "quantity"))
    age = (F.year(first) - F.year("doc_date")) * 12 + F.month(first) - F.month("doc_date")
    months = delivered.withColumn("age", age).groupBy("item_code").agg(*[
        F.coalesce(F.sum(F.when(F.col("age") == k, F.col("quantity"))), F.lit(0)).cast("decimal(28,6)").alias(f"m{k}")
        for k in range(1, 16)])

    def forecasts(skipped: int) -> dict[str, list[Column]]:
        """Each method's three months, made without the latest ``skipped`` months."""
        def mean(n: int) -> Column:
            total = sum((F.col(f"m{skipped + k}") for k in range(2, n + 1)), F.col(f"m{skipped + 1}"))
            return exact_ratio(total, F.lit(n), 2, den_scale=0)
        return {"mean_3": [mean(3)] * 3, "mean_12": [mean(12)] * 3,
                "last_year": [F.round(f"m{skipped + 12 - t}", 2) for t in range(3)]}

    tried, ahead = forecasts(3), forecasts(0)
    choices = [F.struct(
        sum((F.abs(F.col(f"m{3 - t}") - tried[method][t]) for t in (1, 2)), F.abs(F.col("m3") - tried[method][0]))
        .cast("decimal(38,6)").alias("error"), F.lit(rank).alias("rank"), F.lit(method).alias("method"),
        F.array(*[f.cast("decimal(38,2)") for f in ahead[method]]).alias("forecasts"))
        for rank, method in enumerate(ahead)]
    best = months.select("item_code", F.array_min(F.array(*choices)).alias("best"))
    rows = best.select("item_code", "best.method", F.col("best.error").alias("backtest_error"),
                       F.posexplode("best.forecasts").alias("ahead", "forecast"))
    return conform(rows.withColumn("month", F.add_months(first, F.col("ahead"))),
                   "item_code string, month date, method string, forecast decimal(38,2), backtest_error decimal(38,6)")
