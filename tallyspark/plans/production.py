"""Production reports: kilograms processed per closed work-order position, and receipt checks.

Positions are nested in the work orders (an array of structs with the routing resources inside),
so they are exploded in place; receipt lines are reduced to one row per (work order, position)
before they are joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform, exact_ratio, grams_to_kg
from tallyspark.operators.documents import ISSUE, RECEIPT, live_lines
from tallyspark.plans.supply import as_of_column

WORK_ORDER_BASE = 202  # base type of document lines made for a work order

WEIGHT_UNITS = ("KG", "KILOGRAMO")   # sales units already measured in kilograms
CLOSED = "J"                         # closed-position flag, matched exactly
PRINTING_DEPARTMENT = "IMPR-BOB"     # kilograms count once per printing machine step
MACHINE_PREFIX = "MA"
COST_CENTRES = ("branch", "area", "department", "machine", "warehouse")


def positions(work_orders: DataFrame) -> DataFrame:
    """One row per work-order position."""
    return work_orders.select("work_order", F.explode("positions").alias("p")).select("work_order", "p.*")


def kg_processed(work_orders: DataFrame, articles: DataFrame, lines: DataFrame) -> DataFrame:
    """Kilograms per closed position with produced quantity, with cost centres of its receipt lines."""
    pos = positions(work_orders).filter((F.col("closed") == CLOSED) & (F.col("produced_qty") > 0))
    arts = articles.select("item_code", "sales_unit", "weight_g")
    centres = (lines.filter(F.col("work_order").isNotNull() & F.col("position_no").isNotNull())
               .groupBy("work_order", "position_no")
               .agg(*[F.max(c).alias(c) for c in COST_CENTRES]))
    qty = F.col("produced_qty")
    base = F.when(F.upper("sales_unit").isin(list(WEIGHT_UNITS)), qty).otherwise(
        grams_to_kg(qty, F.col("weight_g")))
    steps = F.coalesce(F.size(F.filter(F.coalesce("resources", F.array()),
                                       lambda r: r.startswith(MACHINE_PREFIX))), F.lit(0))
    out = (pos.join(arts, "item_code", "left").join(centres, ["work_order", "position_no"], "left")
           .withColumn("base_kg", base).withColumn("ma_steps", steps))
    for c in COST_CENTRES:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    out = out.withColumn("kg", F.when(F.col("department") == PRINTING_DEPARTMENT,
                                      F.col("base_kg") * F.greatest(F.col("ma_steps"), F.lit(1)))
                         .otherwise(F.col("base_kg")))
    return conform(out, "work_order bigint, position_no int, item_code string, closed_at timestamp_ntz, "
                        "produced_qty decimal(18,6), base_kg decimal(38,6), branch string, area string, "
                        "department string, machine string, warehouse string, ma_steps int, kg decimal(38,6)")


def kg_by_department_month(kg: DataFrame) -> DataFrame:
    """Positions, kilograms and positions without kilograms per department and closing month."""
    out = (kg.filter(F.col("closed_at").isNotNull())
           .groupBy(F.year("closed_at").alias("year"), F.month("closed_at").alias("month"), "department")
           .agg(F.count(F.lit(1)).alias("positions"), F.sum("kg").alias("kg"),
                F.count_if(F.col("kg").isNull()).alias("kg_missing")))
    return conform(out, "year int, month int, department string, positions bigint, kg decimal(38,6), "
                        "kg_missing bigint")


def receipt_position_reconciliation(work_orders: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Produced quantity of each position against the quantity received into stock for it."""
    received = (live_lines(headers, lines, [RECEIPT], header_columns=(),
                           line_columns=("work_order", "position_no", "quantity"))
                .filter(F.col("work_order").isNotNull() & F.col("position_no").isNotNull())
                .groupBy("work_order", "position_no").agg(F.sum("quantity").alias("received")))
    zero = F.lit(0).cast("decimal(18,6)")
    out = (positions(work_orders).join(received, ["work_order", "position_no"], "left")
           .withColumn("received", F.coalesce(F.col("received"), zero))
           .withColumn("gap", F.coalesce(F.col("produced_qty"), zero) - F.col("received")))
    return conform(out, "work_order bigint, position_no int, produced_qty decimal(18,6), "
                        "received decimal(38,6), gap decimal(38,6)")


def energy_per_kg(kg: DataFrame, readings: DataFrame) -> DataFrame:
    """Metered energy per kilogram processed, per machine and month.

    Kilograms are those of closed positions (``kg_processed``), assigned to the machine of their
    receipt lines and the month they closed; energy is the sum of the readings of that machine and
    month, exact repeats counted once. Both sides are reduced to one row per machine and month before they meet, in a full
    join: a month with kilograms but no readings keeps NULL energy, and readings of a machine or
    month without kilograms keep NULL kilograms, so neither side is silently dropped.
    ``kwh_per_kg`` is NULL unless both are known and the kilograms are positive.
    """
    made = (kg.filter(F.col("closed_at").isNotNull())
            .groupBy(F.year("closed_at").alias("year"), F.month("closed_at").alias("month"), "machine")
            .agg(F.count(F.lit(1)).alias("positions"), F.sum("kg").alias("kg")))
    used = (readings.distinct().groupBy(F.year("day").alias("year"), F.month("day").alias("month"),
                             F.coalesce(F.col("machine"), F.lit("")).alias("machine"))
            .agg(F.sum("kwh").alias("kwh")))
    out = (made.join(used, ["year", "month", "machine"], "full")
           .withColumn("positions", F.coalesce(F.col("positions"), F.lit(0)))
           .withColumn("kwh_per_kg", F.when(F.col("kg") > 0, exact_ratio(F.col("kwh"), F.col("kg"), 6))))
    return conform(out, "year int, month int, machine string, positions bigint, kg decimal(38,6), "
                        "kwh decimal(38,6), kwh_per_kg decimal(38,6)")


def energy_baseline(kg: DataFrame, readings: DataFrame, baseline_end) -> DataFrame:
    """Each machine's monthly energy against what its months before ``baseline_end`` lead one to expect.

    A machine's baseline is the least-squares line of energy on kilograms, or the mean energy where all its
    baseline months have the same kilograms. Months before and after are both compared with it.
    """
    month = lambda day: F.trunc(F.to_date(day), "month").alias("month")
    used = (readings.distinct().filter("kwh IS NOT NULL").groupBy("machine", month("day"))
            .agg(F.sum("kwh").alias("kwh")))
    made = kg.groupBy("machine", month("closed_at")).agg(F.sum("kg").cast("double").alias("kg"))
    rows = used.join(made, ["machine", "month"], "left").fillna(0.0, ["kg"])
    x, y = F.col("kg"), F.col("kwh").cast("double")
    lines = (rows.filter(F.col("month") < as_of_column(baseline_end)).groupBy("machine")
             .agg(F.avg(x).alias("_kg"), F.avg(y).alias("_kwh"),
                  F.when(F.min(x) < F.max(x), F.regr_slope(y, x)).otherwise(0.0).alias("_slope")))
    out = (rows.join(lines, "machine", "left")
           .withColumn("expected", F.col("_kwh") + F.col("_slope") * (x - F.col("_kg")))
           .withColumn("ratio", F.when(F.col("expected") > 0, y / F.col("expected"))))
    return conform(out, "machine string, month date, kwh decimal(38,6), kg double, expected double, ratio double")


def work_order_material_balance(work_orders: DataFrame, headers: DataFrame, lines: DataFrame,
                                articles: DataFrame) -> DataFrame:
    """Kilograms issued to and received from each work order, and the share lost between the two.

    Lines are summed per order, direction and item before they meet the articles, so a raw material that
    most orders use costs one row per order. Lines whose weight is unknown are counted, not guessed.
    """
    based = live_lines(headers, lines.filter(F.col("base_type") == WORK_ORDER_BASE), [RECEIPT, ISSUE],
                       header_columns=("doc_date",), line_columns=("base_id", "item_code", "quantity"))
    used = based.groupBy("base_id", "obj_type", "item_code").agg(
        F.sum("quantity").cast("decimal(19,6)").alias("quantity"), F.count("*").alias("n"),
        F.count_if(F.col("quantity").isNull()).alias("n_null"))
    in_kg = F.coalesce(F.upper("sales_unit").isin("KG", "KILOGRAMO"), F.lit(False))
    items = articles.select("item_code", in_kg.alias("in_kg"), "weight_g")
    weighed = (used.join(items, "item_code", "left")
               .withColumn("known", F.coalesce(F.col("in_kg") | F.col("weight_g").isNotNull(), F.lit(False)))
               .withColumn("kg", F.when(F.col("in_kg"), F.col("quantity"))
                           .otherwise(grams_to_kg(F.col("quantity"), F.col("weight_g")))))

    def total(obj_type: int):
        return F.coalesce(F.sum(F.when(F.col("obj_type") == obj_type, F.col("kg"))), F.lit(0)).cast("double")

    balance = (weighed.groupBy(F.col("base_id").alias("work_order"))
               .agg(total(ISSUE).alias("issued_kg"), total(RECEIPT).alias("received_kg"),
                    F.sum(F.when(F.col("known"), F.col("n_null")).otherwise(F.col("n"))).alias("lines_without_kg"))
               .withColumn("loss_kg", F.col("issued_kg") - F.col("received_kg"))
               .withColumn("loss_share", F.when(F.col("issued_kg") != 0, F.col("loss_kg") / F.col("issued_kg"))))
    return conform(balance.join(work_orders.select("work_order", "mold_code", "area"), "work_order"),
                   "work_order bigint, mold_code string, area string, issued_kg double, received_kg double, "
                   "loss_kg double, loss_share double, lines_without_kg bigint")
