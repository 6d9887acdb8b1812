"""Exact duplicates, found with a two-pass Bloom filter.

The first pass hashes every text to two bits of a fixed-size filter and keeps the bits that several rows
hit. The second pass tests each row against those bits: a row that fails the test has a text of its own
and passes straight through, so only rows that may be repeated are shuffled and grouped.

Texts are equal when they are identical after lower-casing A-Z; NULL counts as the empty text. Of equal
texts the row with the largest id stays; an id of NULL is smaller than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.bloom import FILTER_BITS, filter_table, mark
from tallyspark.llm.common import ascii_lower, stored

def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id`` (the id that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the lower-cased text. Rows repeated with the same id count in ``group_size`` and
    are all marked as kept; :func:`drop_duplicates` keeps one of them.
    """
    signed = stored(docs.select(F.col(id_column).alias("id"),
                                F.sha2(ascii_lower(F.col(text_column)), 256).alias("text_sha256")), "signatures")
    hashed = signed.withColumn("h", F.xxhash64("text_sha256"))
    marked = mark(hashed, filter_table(hashed, 2, bits), bits).drop("h")
    maybe = marked.filter("maybe")
    groups = maybe.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    shuffled = maybe.join(groups, "text_sha256").select("id", "keep_id", "group_size", "text_sha256")
    single = marked.filter("NOT maybe").select("id", F.col("id").alias("keep_id"),
                                               F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return single.unionByName(shuffled).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row per distinct text. Large groups shrink to one row per task before the shuffle."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    normal = ascii_lower(F.col("row")[text_column])
    hashed = rows.withColumn("h", F.xxhash64(normal))
    marked = mark(hashed, filter_table(hashed.select("h"), 2, bits), bits)
    order = F.struct(F.col("row")[id_column], F.xxhash64("row"))
    merged = (marked.filter("maybe").groupBy(F.sha2(normal, 256).alias("text_sha256"))
              .agg(F.max_by("row", order).alias("row")))
    return marked.filter("NOT maybe").select("row.*").unionByName(merged.select("row.*"))
