"""Global row numbers and running sums over a total order, without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here the rows are sorted
with a range-partitioned sort (parallel), tagged with ``monotonically_increasing_id`` (partition
index in the upper bits, position in the lower ones) and checkpointed, so that the per-partition
totals and the rows come from one materialised copy. A small table of partition offsets (one row per
partition, a proven bound) is then broadcast and added to the in-partition positions and sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import work_dir

_POSITION_BITS = 33


def ordered_running(df: DataFrame, order: Sequence[Column], value: str | None = None,
                    index_col: str = "row_index", running_col: str = "running",
                    total_col: str | None = None) -> DataFrame:
    """Add ``index_col`` (0-based position in ``order``) and, with ``value``, its running sum.

    ``order`` must be a total order (add a unique tie-breaker). ``total_col`` optionally adds the
    grand total of ``value``. This operator writes one checkpoint (an action).
    """
    work_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    tagged = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), _POSITION_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
              .checkpoint(eager=True))

    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.sum(value).alias("_s"))
    parts = tagged.groupBy("_pid").agg(*aggs)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_offset"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_offset"),
           F.sum("_s").over(Window.partitionBy()).alias("_total")] if value is not None else []))

    out = tagged.join(F.broadcast(offsets), "_pid", "inner")
    out = out.withColumn(index_col, F.col("_row_offset") + F.col("_pos"))
    drop = ["_mid", "_pid", "_pos", "_row_offset"]
    if value is not None:
        in_part = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(running_col, F.col("_sum_offset") + F.sum(value).over(in_part))
        if total_col:
            out = out.withColumn(total_col, F.col("_total"))
        drop += ["_sum_offset", "_total"]
    return out.drop(*drop)
