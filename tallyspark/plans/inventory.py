"""Inventory reports: balances with last movements, signed movements, costed receipts, ledger checks.

Balances (one row per item and warehouse) are small next to document lines and ledger postings.
Every report reduces the large side first -- to one row per key with partial aggregates -- and only
then joins it to balances or the article master; adaptive execution broadcasts whichever side its
runtime size check finds small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyspark.functions.columns import branch_of, conform, grams_to_kg
from tallyspark.operators.documents import DELIVERY, ISSUE, RECEIPT, live_lines
from tallyspark.operators.ranking import latest_per_key
from tallyspark.operators.running import running_total
from tallyspark.plans.supply import as_of_column
from tallyspark.sources.tables import table_path

BRANCH_PREFIXES = ("UIO", "GYE")
# Item groups left out of the balance reports: spares, supplies and minor assets.
EXCLUDED_GROUPS = (106, 107, 108)
# Item groups of finished and semi-finished goods, the ones production receipts cost.
PRODUCED_GROUPS = (101, 102, 103, 104)
PRODUCTION_WAREHOUSES = ("UIO_PROD", "GYE_PROD")
WORK_ORDER_BASE = 202
DIRECTIONS = {RECEIPT: "ENTRADA", ISSUE: "SALIDA"}
AGE_BANDS = [(30, "0-30"), (90, "31-90"), (180, "91-180")]
OLDEST_BAND, UNKNOWN_BAND = "181+", "unknown"


def in_branches(warehouse: Column, prefixes: Sequence[str] = BRANCH_PREFIXES) -> Column:
    cond = None
    for p in prefixes:
        c = warehouse.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def stocked_articles(articles: DataFrame, excluded: Sequence[int] = EXCLUDED_GROUPS) -> DataFrame:
    """Articles with a group that is not excluded (a NULL group is excluded too)."""
    return articles.filter(F.col("group_code").isNotNull() & ~F.col("group_code").isin(list(excluded)))


def distinct_ledger(ledger: DataFrame, columns: Sequence[str] | None = None, together: Sequence[str] = ()) -> DataFrame:
    """Postings once each: rows sharing ``trans_seq`` are copies.

    With ``columns`` only those (and ``trans_seq``) are kept and repeats are removed with
    ``distinct()`` on that projection: a hash aggregate over the needed columns, where
    ``dropDuplicates`` would carry every other column through a sort-based ``first()``.

    ``together`` names columns to partition and sort the postings by. Copies are then dropped where they lie
    side by side, and a window over those columns and ``trans_seq`` needs no further shuffle or sort.
    """
    if columns is None:
        return ledger.dropDuplicates(["trans_seq"])
    names = list(dict.fromkeys([*together, "trans_seq", *columns]))
    if not together:
        return ledger.select(*names).distinct()
    copies = Window.partitionBy(*names).orderBy("trans_seq")
    return (ledger.select(*names).repartition(*together).withColumn("_copy", F.row_number().over(copies))
            .filter("_copy = 1").drop("_copy"))


# --------------------------------------------------------------------------- balances


def current_stock(bin_stock: DataFrame, articles: DataFrame, headers: DataFrame,
                  lines: DataFrame) -> DataFrame:
    """Non-zero balances in the branches with free stock and the last receipt and issue."""
    arts = stocked_articles(articles).select("item_code", "item_name")
    balances = (bin_stock.filter((F.col("on_hand") != 0) & in_branches(F.col("warehouse")))
                .join(arts, "item_code", "inner"))
    moves = live_lines(headers, lines, [RECEIPT, ISSUE], header_columns=("doc_num", "doc_date"),
                       line_columns=("item_code", "warehouse", "quantity"))
    moves = moves.filter(in_branches(F.col("warehouse")))

    def last(obj_type: int) -> Column:
        picked = F.when(F.col("obj_type") == obj_type,
                        F.struct("doc_date", "line_num", "doc_num", "quantity"))
        return F.max(picked)

    latest = moves.groupBy("item_code", "warehouse").agg(last(RECEIPT).alias("r"), last(ISSUE).alias("i"))
    out = (balances.join(latest, ["item_code", "warehouse"], "left")
           .withColumn("branch", branch_of("warehouse"))
           .withColumn("free_stock", F.col("on_hand") - F.coalesce("committed", F.lit(0)))
           .withColumn("last_receipt_date", F.col("r.doc_date"))
           .withColumn("last_receipt_doc", F.col("r.doc_num"))
           .withColumn("last_receipt_qty", F.col("r.quantity"))
           .withColumn("last_issue_date", F.col("i.doc_date"))
           .withColumn("last_issue_doc", F.col("i.doc_num"))
           .withColumn("last_issue_qty", F.col("i.quantity")))
    return conform(out, "branch string, warehouse string, warehouse_name string, item_code string, "
                        "item_name string, on_hand decimal(18,6), committed decimal(18,6), "
                        "free_stock decimal(38,6), on_order decimal(18,6), avg_price decimal(18,6), "
                        "stock_value decimal(18,6), last_receipt_date date, last_receipt_doc bigint, "
                        "last_receipt_qty decimal(18,6), last_issue_date date, last_issue_doc bigint, "
                        "last_issue_qty decimal(18,6)")


# --------------------------------------------------------------------------- movements

MOVEMENT_SPEC = ("doc_id bigint, line_num int, doc_num bigint, doc_date date, obj_type int, "
                 "direction string, item_code string, warehouse string, in_qty decimal(18,6), "
                 "out_qty decimal(18,6), net_qty decimal(18,6), price decimal(18,6)")


def movements(headers: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Receipts and issues dated in ``[start, end)`` as signed movements, in the branches only."""
    lo, hi = as_of_column(start), as_of_column(end)
    moves = live_lines(headers, lines, [RECEIPT, ISSUE], header_columns=("doc_num", "doc_date"),
                       header_filter=(F.col("doc_date") >= lo) & (F.col("doc_date") < hi),
                       line_columns=("item_code", "warehouse", "quantity", "price"))
    q = F.col("quantity")
    is_in = F.col("obj_type") == RECEIPT
    direction = F.when(is_in, F.lit(DIRECTIONS[RECEIPT])).otherwise(F.lit(DIRECTIONS[ISSUE]))
    return (moves.filter(in_branches(F.col("warehouse")))
            .withColumn("direction", direction)
            .withColumn("in_qty", F.when(is_in, q).otherwise(F.when(q.isNotNull(), F.lit(0))))
            .withColumn("out_qty", F.when(~is_in, q).otherwise(F.when(q.isNotNull(), F.lit(0))))
            .withColumn("net_qty", F.col("in_qty") - F.col("out_qty")))


def month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def stock_movements(headers: DataFrame, lines: DataFrame, year: int, month: int) -> DataFrame:
    """Signed receipts and issues of one calendar month."""
    start, end = month_range(year, month)
    return conform(movements(headers, lines, start, end), MOVEMENT_SPEC)


def latest_movements(headers: DataFrame, lines: DataFrame, articles: DataFrame, start, end) -> DataFrame:
    """Latest receipt or issue per item, direction and warehouse over ``[start, end)``."""
    arts = stocked_articles(articles).select("item_code", "item_name")
    latest = latest_per_key(movements(headers, lines, start, end), ["item_code", "obj_type", "warehouse"],
                            ["doc_date", "line_num", "doc_num", "quantity", "price"], ["direction", "net_qty"])
    latest = latest.join(arts, "item_code", "inner")
    return conform(latest.withColumn("branch", branch_of("warehouse")),
                   "branch string, doc_date date, obj_type int, direction string, doc_num bigint, "
                   "item_code string, item_name string, warehouse string, net_qty decimal(18,6), "
                   "price decimal(18,6)")


def monthly_item_flow(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly quantity in (receipts) and out (issues, deliveries) per item and branch."""
    moves = live_lines(headers, lines, [DELIVERY, RECEIPT, ISSUE], header_columns=("doc_date",),
                       line_columns=("item_code", "warehouse", "quantity"))
    q = F.col("quantity")
    zero = F.lit(0).cast("decimal(18,6)")
    flow = (moves.filter(F.col("warehouse").isNotNull())
            .groupBy(F.year("doc_date").alias("year"), F.month("doc_date").alias("month"),
                     branch_of("warehouse").alias("branch"), "item_code")
            .agg(F.coalesce(F.sum(F.when(F.col("obj_type") == RECEIPT, q)), zero).alias("in_qty"),
                 F.coalesce(F.sum(F.when(F.col("obj_type") != RECEIPT, q)), zero).alias("out_qty"),
                 F.count(F.lit(1)).alias("lines")))
    return conform(flow, "year int, month int, branch string, item_code string, in_qty decimal(38,6), "
                         "out_qty decimal(38,6), lines bigint")


# --------------------------------------------------------------------------- production receipts

WORK_ORDER_RECEIPTS_SPEC = (
    "doc_id bigint, line_num int, trans_seq bigint, doc_date date, work_order bigint, position_no int, "
    "item_code string, group_name string, quantity decimal(18,6), std_cost decimal(18,6), "
    "actual_cost decimal(18,6), ledger_qty decimal(18,6), value decimal(38,6), kg decimal(38,6)")


def work_order_receipts(headers: DataFrame, lines: DataFrame, ledger: DataFrame, articles: DataFrame,
                        years: Sequence[int] | None = None,
                        groups: Sequence[int] = PRODUCED_GROUPS) -> DataFrame:
    """Production receipt lines with standard cost, and one row per matching ledger posting.

    Value uses the ledger's price and quantity, kilograms the line's quantity and the article's
    unit weight. A line with several postings repeats; one with none keeps NULL ledger columns.
    """
    header_filter = F.year("doc_date").isin(list(years)) if years else None
    rec = live_lines(headers, lines, [RECEIPT], header_columns=("doc_num", "doc_date"),
                     header_filter=header_filter,
                     line_columns=("item_code", "quantity", "work_order", "position_no")
                     ).filter(F.col("work_order") > 0)
    arts = articles.filter(F.col("group_code").isin(list(groups))).select(
        "item_code", "group_name", F.col("last_purchase_price").alias("std_cost"), "weight_g")
    rec = rec.join(arts, "item_code", "inner").withColumn("_ref", F.col("doc_num").cast("string"))
    post = (distinct_ledger(ledger, ["trans_type", "base_ref", "line_num", "item_code", "calc_price", "in_qty"])
            .filter(F.col("trans_type") == RECEIPT)
            .select(F.col("base_ref").alias("_ref"), "line_num", "item_code", "trans_seq",
                    F.col("calc_price").alias("actual_cost"), F.col("in_qty").alias("ledger_qty")))
    out = (rec.join(post, ["_ref", "line_num", "item_code"], "left")
           .withColumn("value", F.col("actual_cost") * F.col("ledger_qty"))
           .withColumn("kg", grams_to_kg(F.col("quantity"), F.col("weight_g"))))
    return conform(out, WORK_ORDER_RECEIPTS_SPEC)


def receipt_cost_variance(receipts: DataFrame) -> DataFrame:
    """Actual against standard value of costed receipts per year, month and item group."""
    costed = receipts.filter(F.col("trans_seq").isNotNull() & F.col("std_cost").isNotNull())
    out = (costed.groupBy(F.year("doc_date").alias("year"), F.month("doc_date").alias("month"), "group_name")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("actual_value"),
                F.sum(F.col("std_cost") * F.col("ledger_qty")).cast("decimal(38,6)").alias("std_value"))
           .withColumn("variance", F.col("actual_value") - F.col("std_value")))
    return conform(out, "year int, month int, group_name string, rows bigint, actual_value decimal(38,6), "
                        "std_value decimal(38,6), variance decimal(38,6)")


def production_receipts(headers: DataFrame, lines: DataFrame, articles: DataFrame,
                        work_orders: DataFrame,
                        warehouses: Sequence[str] = PRODUCTION_WAREHOUSES) -> DataFrame:
    """Closed receipts into production warehouses, with the work-order number when based on one.

    The work-order lookup is guarded on the line's base type inside the join key, so lines based on
    something else stay, with a NULL order number.
    """
    rec = live_lines(headers, lines, [RECEIPT], header_columns=("doc_num", "doc_date"),
                     header_filter=(F.col("doc_status") == "C") & (F.col("obj_type") == RECEIPT),
                     filter_columns=("doc_status", "obj_type"),
                     line_columns=("item_code", "warehouse", "quantity", "base_type", "base_id"))
    rec = rec.filter(F.col("warehouse").isin(list(warehouses)))
    arts = articles.select("item_code", "item_name", "group_name")
    orders = work_orders.select(F.col("work_order").alias("_wo"), F.col("doc_num").alias("order_num"))
    out = (rec.join(arts, "item_code", "inner")
           .withColumn("_wo", F.when(F.col("base_type") == WORK_ORDER_BASE, F.col("base_id")))
           .join(orders, "_wo", "left"))
    return conform(out, "doc_id bigint, line_num int, doc_num bigint, doc_date date, item_code string, "
                        "item_name string, group_name string, warehouse string, quantity decimal(18,6), "
                        "base_type int, order_num bigint")


# --------------------------------------------------------------------------- ledger checks


def ledger_net(ledger: DataFrame) -> DataFrame:
    return (distinct_ledger(ledger, ["item_code", "warehouse", "in_qty", "out_qty"]).groupBy("item_code", "warehouse")
            .agg(F.sum(F.col("in_qty") - F.col("out_qty")).alias("ledger_net")))


def stock_reconciliation(bin_stock: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keys whose balance differs from the net of their ledger postings (either side may be missing)."""
    bal = bin_stock.groupBy("item_code", "warehouse").agg(F.sum("on_hand").alias("on_hand"))
    both = bal.join(ledger_net(ledger), ["item_code", "warehouse"], "full_outer")
    zero = F.lit(0).cast("decimal(18,6)")
    out = (both.withColumn("on_hand", F.coalesce("on_hand", zero))
           .withColumn("ledger_net", F.coalesce("ledger_net", zero))
           .filter(F.col("on_hand") != F.col("ledger_net"))
           .withColumn("difference", F.col("on_hand") - F.col("ledger_net")))
    return conform(out, "item_code string, warehouse string, on_hand decimal(38,6), "
                        "ledger_net decimal(38,6), difference decimal(38,6)")


def last_posting_dates(ledger: DataFrame) -> DataFrame:
    """Per key: latest date of an incoming and of an outgoing posting."""
    return (distinct_ledger(ledger, ["item_code", "warehouse", "in_qty", "out_qty", "doc_date"])
            .groupBy("item_code", "warehouse")
            .agg(F.max(F.when(F.col("in_qty") > 0, F.col("doc_date"))).alias("last_in"),
                 F.max(F.when(F.col("out_qty") > 0, F.col("doc_date"))).alias("last_out")))


def slow_moving_stock(bin_stock: DataFrame, ledger: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Positive balances with no outgoing posting for more than ``days`` days (or never)."""
    today = as_of_column(as_of)
    out = (bin_stock.filter(F.col("on_hand") > 0)
           .join(last_posting_dates(ledger), ["item_code", "warehouse"], "left")
           .withColumn("idle_days", F.datediff(today, F.col("last_out")))
           .filter(F.col("last_out").isNull() | (F.col("idle_days") > days)))
    return conform(out, "item_code string, warehouse string, on_hand decimal(18,6), "
                        "stock_value decimal(18,6), last_out date, idle_days int")


def negative_stock_check(bin_stock: DataFrame, ledger: DataFrame) -> DataFrame:
    """Balances below zero with the key's last incoming and outgoing posting dates."""
    out = (bin_stock.filter(F.col("on_hand") < 0)
           .join(last_posting_dates(ledger), ["item_code", "warehouse"], "left"))
    return conform(out, "item_code string, warehouse string, on_hand decimal(18,6), last_in date, "
                        "last_out date")


def ledger_running_balance(ledger: DataFrame) -> DataFrame:
    """Quantity balance per item and warehouse after each posting, in date then sequence order."""
    post = (distinct_ledger(ledger, ["in_qty", "out_qty"], together=["item_code", "warehouse", "doc_date"])
            .withColumn("_net", F.col("in_qty") - F.col("out_qty")))
    out = running_total(post, ["item_code", "warehouse"], "doc_date", "trans_seq", "_net", out="balance", gathered=True)
    return conform(out, "trans_seq bigint, item_code string, warehouse string, doc_date date, "
                        "in_qty decimal(18,6), out_qty decimal(18,6), balance decimal(38,6)")


def age_band(age_days: Column) -> Column:
    expr = None
    for limit, label in AGE_BANDS:
        expr = F.when(age_days <= limit, F.lit(label)) if expr is None else expr.when(age_days <= limit, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def fifo_stock_ageing(bin_stock: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """On-hand stock assigned to receipts, newest first, and summed by age band.

    The age of a receipt depends on its date only, so receipts are first summed per item, warehouse and
    day; that day total receives ``min(received, on_hand - newer days)``, and what no receipt covers is
    ``unknown``. All later steps see one row per day, however busy the item. Each positive balance is
    joined once to its days; every day emits its share, and the newest day (or the balance itself, without
    receipts) also emits the uncovered rest, so one aggregate by key and band gives the result.
    """
    keys = ["item_code", "warehouse"]
    today = as_of_column(as_of)
    bal = (bin_stock.filter(F.col("on_hand") > 0)
           .groupBy(*keys).agg(F.sum("on_hand").alias("on_hand")))
    by_day = (distinct_ledger(ledger, [*keys, "doc_date", "in_qty"]).filter(F.col("in_qty") > 0)
              .groupBy(*keys, "doc_date").agg(F.sum("in_qty").alias("in_qty")))
    newest_first = Window.partitionBy(*keys).orderBy(F.col("doc_date").desc_nulls_last())
    rec = (by_day.withColumn("_newer", F.coalesce(
        F.sum("in_qty").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_total_in", F.sum("in_qty").over(Window.partitionBy(*keys))))
    rows = bal.join(rec, keys, "left")
    has_layer = F.col("in_qty").isNotNull()
    share = F.least(F.col("in_qty"), F.greatest(F.col("on_hand") - F.col("_newer"), F.lit(0)))
    newest = ~has_layer | (F.col("_newer") == 0)
    rest = F.col("on_hand") - F.coalesce(F.col("_total_in"), F.lit(0))
    parts = F.array(
        F.when(has_layer, F.struct(age_band(F.datediff(today, F.col("doc_date"))).alias("age_band"),
                                   share.cast("decimal(38,6)").alias("quantity"))),
        F.when(newest, F.struct(F.lit(UNKNOWN_BAND).alias("age_band"), rest.cast("decimal(38,6)").alias("quantity"))))
    out = (rows.select(*keys, F.explode(parts).alias("_part")).filter(F.col("_part").isNotNull())
           .select(*keys, "_part.age_band", "_part.quantity")
           .groupBy(*keys, "age_band").agg(F.sum("quantity").alias("quantity"))
           .filter(F.col("quantity") > 0))
    return conform(out, "item_code string, warehouse string, age_band string, quantity decimal(38,6)")


# --------------------------------------------------------------------------- documents


def late_documents(headers: DataFrame, days: int = 3) -> DataFrame:
    """Documents entered more than ``days`` days after their date, per type and month."""
    # Type and date of the current version (versions sharing updated_at are copies); all
    # fixed-width, so the aggregate runs hash-based.
    docs = (headers.groupBy("doc_id")
            .agg(F.min("created_at").alias("entered"), F.max_by("obj_type", "updated_at").alias("obj_type"),
                 F.max_by("doc_date", "updated_at").alias("doc_date"))
            .withColumn("delay", F.datediff(F.to_date("entered"), F.col("doc_date"))))
    out = (docs.groupBy("obj_type", F.year("doc_date").alias("year"), F.month("doc_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col("delay") > days).alias("late"),
                F.max("delay").alias("max_delay")))
    return conform(out, "obj_type int, year int, month int, documents bigint, late bigint, max_delay int")


def table_census(spark: SparkSession, names: Sequence[str], folder: str | None = None) -> DataFrame:
    """Whether each named table can be read, and its row count (NULL when it cannot).

    With ``folder`` a name is a ``<name>.parquet`` table below it; without, a catalog table.
    Each count is a distributed aggregate; the per-name results are unioned into one DataFrame.
    """
    parts = []
    for name in names:
        try:
            df = spark.read.parquet(table_path(folder, name)) if folder else spark.table(name)
        except AnalysisException:
            df = None
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(False).alias("exists"),
                                               F.lit(None).cast("bigint").alias("row_count")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, exists boolean, row_count bigint")


def transfer_flow(postings: DataFrame) -> DataFrame:
    """Quantity moved per month, item and pair of branches, from transfer postings.

    Postings of one transfer line are a handful of rows. Each receipt moves its quantity from the branch of
    the line's first issue; a line without receipts moves what it issued to nowhere (NULL). The exchange by
    transfer serves the removal of repeats and the window.
    """
    line = Window.partitionBy("transfer_id", "line_num", "item_code")
    issued, received = F.col("out_qty") > 0, F.col("in_qty") > 0
    first_issue = F.min(F.when(issued, F.struct("trans_seq", "warehouse"))).over(line)
    sides = (postings.repartition("transfer_id").distinct()
             .withColumn("issue", first_issue)
             .withColumn("arrived", F.coalesce(F.max(received).over(line), F.lit(False)))
             .withColumn("receipt", F.coalesce(received, F.lit(False))))
    here = branch_of()
    moves = sides.filter(F.col("receipt") | (issued & ~F.col("arrived"))).select(
        F.year("doc_date").alias("year"), F.month("doc_date").alias("month"), "item_code",
        F.when(F.col("receipt"), branch_of("issue.warehouse")).otherwise(here).alias("from_branch"),
        F.when(F.col("receipt"), here).alias("to_branch"),
        F.when(F.col("receipt"), F.col("in_qty")).otherwise(F.col("out_qty")).alias("moved"))
    flow = moves.groupBy("year", "month", "item_code", "from_branch", "to_branch").agg(
        F.sum("moved").alias("quantity"), F.count("*").alias("postings"))
    return conform(flow, "year int, month int, item_code string, from_branch string, to_branch string, "
                         "quantity decimal(38,6), postings bigint")
