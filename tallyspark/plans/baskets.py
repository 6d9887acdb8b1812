"""Items that customers keep receiving together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform
from tallyspark.operators.documents import DELIVERY, live_lines
from tallyspark.session import work_dir

TOGETHER_SPEC = "items string, size int, deliveries bigint, lift double"


def items_delivered_together(headers: DataFrame, lines: DataFrame, min_deliveries: int = 10,
                             min_share: float = 0.1) -> DataFrame:
    """Sets of two or more items that at least ``min_deliveries`` live deliveries hold in full.

    These must also be ``min_share`` of the deliveries that hold the set's most often delivered item, so an item
    that is in nearly every delivery does not pair with everything. Both conditions pass from a set to its subsets.
    Sets therefore grow item by item: two sets of a delivery that differ in their last item only make the next
    larger one, and only sets that met both conditions grow on. Pairs whose items are delivered too unequally
    often to meet the share are never formed. Each size is checkpointed before the next one is built on it.
    """
    spark = lines.sparkSession
    work_dir(spark)  # names the checkpoint folder where the session has none
    held = (live_lines(headers, lines, [DELIVERY], header_columns=(), line_columns=("item_code", "quantity"))
            .filter("quantity > 0").select("doc_id", F.col("item_code").alias("item")).distinct())
    total = held.select("doc_id").distinct().count()
    often = held.groupBy("item").agg(F.count("*").alias("n")).filter(F.col("n") >= min_deliveries)
    # A row is a set within a delivery: its last item, those before it, its most frequent item's count, and the
    # product of its items' shares of all deliveries.
    sets = (held.join(often, "item").select("doc_id", F.array().cast("array<string>").alias("before"), "item", "n",
                                            F.col("n").alias("top"), (F.col("n") / F.lit(total)).alias("chance"))).checkpoint()
    found = None
    while not sets.isEmpty():
        other = sets.select("doc_id", "before", F.col("item").alias("next"), F.col("n").alias("next_n"))
        rarest = F.least("n", "next_n")
        grown = (sets.join(other, ["doc_id", "before"])
                 .filter((F.col("next") > F.col("item")) & (rarest / F.greatest("top", "next_n") >= min_share))
                 .select("doc_id", F.array_append("before", F.col("item")).alias("before"), F.col("next").alias("item"),
                         F.col("next_n").alias("n"), F.greatest("top", "next_n").alias("top"),
                         (F.col("chance") * F.col("next_n") / F.lit(total)).alias("chance")))
        kept = (grown.groupBy("before", "item").agg(F.count("*").alias("deliveries"), F.max("top").alias("_top"),
                                                    F.max("chance").alias("_chance"))
                .filter((F.col("deliveries") >= min_deliveries) & (F.col("deliveries") / F.col("_top") >= min_share))
                .checkpoint())
        found = kept if found is None else found.unionByName(kept)
        sets = grown.join(kept.select("before", "item"), ["before", "item"], "left_semi").checkpoint()
    if found is None:
        return spark.createDataFrame([], TOGETHER_SPEC)
    items = F.array_append("before", F.col("item"))
    return conform(found.select(F.concat_ws(", ", items).alias("items"), F.size(items).alias("size"), "deliveries",
                                (F.col("deliveries") / F.lit(total) / F.col("_chance")).alias("lift")), TOGETHER_SPEC)
