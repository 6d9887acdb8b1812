"""A Bloom filter as a small table: 64-bit words, each hash setting two bits of one word.

The filter is built with one aggregation and tested with one broadcast join, so rows that cannot match are
set aside before anything else is shuffled. It holds at most ``bits / 64`` pairs of longs (32 MB at the
default), whatever the input. With far more hashes than bits more rows pass the test; none is ever lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


def _word(bits: int) -> Column:
    return F.expr(f"pmod(h, {bits // 64}L)")


def _bits() -> Column:
    """The two of a word's 64 bits that belong to hash ``h``."""
    return F.expr("array_distinct(array(cast(shiftrightunsigned(h, 40) & 63 as int),"
                  " cast(shiftrightunsigned(h, 50) & 63 as int)))")


def filter_table(hashes: DataFrame, times: int = 1, bits: int = FILTER_BITS) -> DataFrame:
    """(word, mask): the bits that at least ``times`` rows of ``hashes`` (column ``h``) set."""
    return (hashes.select(_word(bits).alias("word"), F.explode(_bits()).alias("bit"))
            .groupBy("word", "bit").count().filter(F.col("count") >= times)
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask")))


def mark(rows: DataFrame, table: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with a column ``maybe``: false only if their ``h`` is surely not in the filter."""
    hit = F.expr("coalesce(forall(bits, b -> (mask & shiftleft(1L, b)) != 0), false)")
    return (rows.withColumns({"word": _word(bits), "bits": _bits()})
            .join(F.broadcast(table), "word", "left")
            .withColumn("maybe", hit).drop("word", "bits", "mask"))


def matching(rows: DataFrame, key: str, keys: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` without most of those whose long ``key`` does not occur in the column ``key`` of ``keys``."""
    table = filter_table(keys.select(F.xxhash64(key).alias("h")), 1, bits)
    return mark(rows.withColumn("h", F.xxhash64(key)), table, bits).filter("maybe").drop("h", "maybe")
