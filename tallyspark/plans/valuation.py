"""What stock is and was worth: per level of the organisation, at past month ends, and as it was used up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import branch_of, conform
from tallyspark.operators.running import running_total
from tallyspark.plans.inventory import distinct_ledger, in_branches, stocked_articles

TRANSFER = 67
MONTH_END_SPEC = ("month_end date, item_code string, warehouse string, quantity decimal(38,6), unit_cost decimal(18,6), "
                  "value decimal(38,6)")


def _amount(quantity: Column, price: Column) -> Column:
    """The exact product, with twelve decimals."""
    return quantity.cast("decimal(19,6)") * price.cast("decimal(18,6)")


def stock_value_by_level(bin_stock: DataFrame, articles: DataFrame) -> DataFrame:
    """Number and value of the non-zero balances per item group, warehouse and branch, and in total.

    All levels come from one pass over the balances. A row without a balance makes sure of the total.
    """
    keys = ["branch", "warehouse", "group_code"]
    balances = (bin_stock.filter((F.col("on_hand") != 0) & in_branches(F.col("warehouse")))
                .join(stocked_articles(articles).select("item_code", "group_code"), "item_code")
                .select(branch_of().alias("branch"), "warehouse", "group_code", F.lit(1).alias("n"), "stock_value"))
    nothing = bin_stock.sparkSession.range(1).select(F.lit(0).alias("n"))
    sets = [[F.col(k) for k in keys[:n]] for n in (3, 2, 1, 0)]
    levels = (balances.unionByName(nothing, allowMissingColumns=True).groupingSets(sets, *keys)
              .agg(F.grouping_id(*keys).alias("unused"), F.sum("n").alias("balances"), F.coalesce(F.sum("stock_value"), F.lit(0)).alias("value")))
    names = F.create_map(*[F.lit(x) for pair in ((0, "group"), (1, "warehouse"), (3, "branch"), (7, "total")) for x in pair])
    return conform(levels.withColumn("level", names[F.col("unused").cast("int")]).filter("balances > 0 OR level = 'total'"),
                   "level string, branch string, warehouse string, group_code int, balances bigint, value decimal(38,6)")


def month_end_stock(bin_stock: DataFrame, ledger: DataFrame, transfers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Quantity, cost and value per item and warehouse at the end of each month from ``start`` to ``end``.

    Today's balance is rewound: a month end lacks what was posted after it. The cost is that of the latest
    priced posting up to then. Postings are first reduced to one row per item, warehouse and month, so that a
    busy item is a few dozen rows when its months are worked out together.
    """
    keys = ["item_code", "warehouse"]
    months = (end.year - start.year) * 12 + end.month - start.month + 1
    age = (F.year("doc_date") - start.year) * 12 + F.month("doc_date") - start.month
    columns = [*keys, "doc_date", "in_qty", "out_qty"]
    postings = (distinct_ledger(ledger, [*columns, "calc_price"])
                .unionByName(distinct_ledger(transfers, columns), allowMissingColumns=True)
                .withColumn("month", F.greatest(F.lit(0), F.least(F.lit(months), age))))
    priced = F.when(F.col("calc_price").isNotNull(), F.struct("doc_date", "trans_seq", "calc_price"))
    moved = (postings.groupBy(*keys, "month").agg(F.sum(F.col("in_qty") - F.col("out_qty")).alias("net"), F.max(priced).alias("priced"))
             .groupBy(*keys).agg(F.collect_list(F.struct("month", "net", "priced")).alias("moves")))
    pairs = bin_stock.select(*keys, "on_hand", "avg_price").distinct().join(moved, keys, "full_outer")
    zero = F.lit(0).cast("decimal(38,6)")
    later = F.aggregate(F.filter(F.coalesce("moves", F.array()), lambda m: m["month"] > F.col("month")), zero,
                        lambda total, m: (total + m["net"]).cast("decimal(38,6)"))
    latest = F.array_max(F.transform(F.filter("moves", lambda m: m["month"] <= F.col("month")), lambda m: m["priced"]))
    out = (pairs.withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
           .withColumn("quantity", F.coalesce("on_hand", zero) - later).filter("quantity != 0")
           .withColumn("unit_cost", F.coalesce(latest["calc_price"], F.col("avg_price")))
           .withColumn("value", F.round(_amount(F.col("quantity"), F.col("unit_cost")), 6))
           .withColumn("month_end", F.last_day(F.add_months(F.lit(start.replace(day=1)), F.col("month")))))
    return conform(out, MONTH_END_SPEC)


def _until_next(column: str, window) -> Column:
    """The value of the next row, this one included, that has one."""
    return F.first(column, ignorenulls=True).over(window.rowsBetween(0, Window.unboundedFollowing))


def fifo_issue_cost(ledger: DataFrame) -> DataFrame:
    """Cost of every issued posting from the prices of the receipts that it used up, first in, first out.

    Received and issued units of an item are two cuttings of the same line of units, counted from its first.
    Days are laid over each other before postings: that gives stretches of units received on one day and issued
    on one day, at most two per day of the item. Within a stretch its receipts and issues are laid over each
    other. So a busy item is spread over its days, and no posting is compared with all others.
    """
    postings = distinct_ledger(ledger, ["trans_type", "item_code", "doc_date", "calc_price", "in_qty", "out_qty"]).filter(F.col("trans_type") != TRANSFER)

    def laid_out(quantity: str) -> DataFrame:
        """Postings with their place on the line: units after ``since``, up to ``until``."""
        some = postings.filter(F.col(quantity) > 0).withColumn("units", F.col(quantity).cast("decimal(24,6)"))
        placed = running_total(some, ["item_code"], "doc_date", "trans_seq", "units", out="until")
        return placed.withColumn("until", F.col("until").cast("decimal(24,6)")).withColumn("since", F.col("until") - F.col("units"))

    received, issued = laid_out("in_qty"), laid_out("out_qty")
    ends = [rows.groupBy("item_code", "doc_date").agg(F.max("until").alias("until")).withColumnRenamed("doc_date", day)
            for rows, day in ((received, "in_day"), (issued, "out_day"))]
    line = Window.partitionBy("item_code").orderBy("until")
    stretches = (ends[0].unionByName(ends[1], allowMissingColumns=True)
                 .groupBy("item_code", "until").agg(F.max("in_day").alias("in_day"), F.max("out_day").alias("out_day"))
                 .select("item_code", F.lag("until", 1, 0).over(line).alias("low"), F.col("until").alias("high"),
                         _until_next("in_day", line).alias("in_day"), _until_next("out_day", line).alias("out_day"))
                 .filter("in_day IS NOT NULL AND out_day IS NOT NULL"))

    def within(rows: DataFrame, day: str, value: Column, name: str) -> DataFrame:
        """The ends of all postings inside each stretch, cut off at its own end."""
        return (rows.withColumnRenamed("doc_date", day).join(stretches, ["item_code", day]).filter("until > low AND since < high")
                .select("item_code", "low", "high", F.least("until", "high").alias("until"), value.alias(name)))

    cuts = (within(received, "in_day", F.struct("calc_price"), "receipt")
            .unionByName(within(issued, "out_day", F.col("trans_seq"), "issue"), allowMissingColumns=True)
            .groupBy("item_code", "low", "high", "until").agg(F.max("receipt").alias("receipt"), F.max("issue").alias("issue")))
    stretch = Window.partitionBy("item_code", "low", "high").orderBy("until")
    pieces = cuts.select((F.col("until") - F.coalesce(F.lag("until").over(stretch), F.col("low"))).alias("units"),
                         _until_next("receipt", stretch)["calc_price"].alias("price"), _until_next("issue", stretch).alias("trans_seq"))
    costs = (pieces.filter("price IS NOT NULL").groupBy("trans_seq")
             .agg(F.sum(_amount(F.col("units"), F.col("price"))).alias("cost"), F.sum("units").alias("costed")))
    out = (issued.select("trans_seq", "item_code", "doc_date", "out_qty").join(costs, "trans_seq", "left").fillna(0, ["cost", "costed"])
           .withColumn("cost", F.round("cost", 6)).withColumn("uncosted_qty", F.col("out_qty") - F.col("costed")))
    return conform(out, "trans_seq bigint, item_code string, doc_date date, out_qty decimal(18,6), cost decimal(38,6), "
                        "uncosted_qty decimal(38,6)")
