"""Running totals per key that stay parallel when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(date, seq)`` puts all postings of a key in one task. Here the
running sum is split in two levels:

1. day totals per key (a partial aggregate) and, per key, the sum of all earlier days -- a window
   over at most one row per key and day;
2. within each (key, day) the running sum of that day's rows, plus the day's offset.

The row-level window is partitioned by key *and* day, so a hot key spreads over as many tasks as it
has days, and the result is exactly the single-window running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], day: str, seq: str, value: str,
                  out: str = "running", total: str | None = None, gathered: bool = False) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` ordered by ``(day, seq)``,
    up to and including the current row. ``(keys, day, seq)`` must identify a row. Rows without a key
    or day are left out; those that only lack the day still count towards all days of their key.

    ``total`` optionally adds the key's grand total, taken from the same per-key window over day
    totals (no further shuffle). Set ``gathered`` when ``df`` is partitioned by ``(keys, day)`` already:
    both levels then read that one shuffle (see ``_last_of_day``)."""
    keys = list(keys)
    within = Window.partitionBy(*keys, day).orderBy(seq)
    rows = df.filter(F.col(day).isNotNull()) if gathered else df
    rows = rows.withColumn("_in_day", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    days = (_last_of_day(rows, within, [*keys, day]).unionByName(_undated(df, keys, day, value)) if gathered
            else df.groupBy(*keys, day).agg(F.sum(value).alias("_day_sum")))
    earlier = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_day_sum").over(Window.partitionBy(*keys)).alias(total)] if total else []
    offsets = days.select(*keys, day, F.coalesce(F.sum("_day_sum").over(earlier),
                                                 F.lit(0)).alias("_day_offset"), *extra)
    joined = rows.join(offsets, [*keys, day], "inner")
    return joined.withColumn(out, F.col("_day_offset") + F.col("_in_day")).drop("_day_offset", "_in_day")


def _last_of_day(rows: DataFrame, within: WindowSpec, columns: Sequence[str]) -> DataFrame:
    """Day totals as the running sum of each day's last row, so that they come from the rows' own shuffle and sort."""
    return (rows.withColumn("_last", F.lead(F.lit(False), 1, True).over(within)).filter("_last")
            .select(*columns, F.col("_in_day").alias("_day_sum")))


def _undated(df: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Per key, the sum of the rows without a day, which come before all days.

    The missing day is the ``max`` of none. As a grouping column it would let Spark filter one side of the
    join between rows and days more than the other, and the two could no longer share a shuffle."""
    return df.filter(F.col(day).isNull()).groupBy(*keys).agg(F.max(day).alias(day), F.sum(value).alias("_day_sum"))
