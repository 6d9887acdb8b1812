"""Mixing document sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of all characters to its target weight.
Each document draws its number of copies by inverting the Poisson distribution of that rate at a
uniform number hashed from the seed and the document's id, so a rerun draws the same copies. The copies
are then spread over the whole output in hashed random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import stored

# Exponent of the default target: weight of a source = (its characters) ** TEMPERATURE, normalised.
# 1 keeps the present shares, 0 gives every source the same share.
TEMPERATURE = 0.7
BROADCAST_SOURCES = 10_000


def _uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _poisson_table(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... up to where the rest is below 1e-15.

    Terms are built as logarithms, so high rates do not underflow.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("table"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate) - F.log(k)
        total = acc["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"),
                        F.concat(acc["table"], F.array(total)).alias("table"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step)["table"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE,
                 source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Per source: ``chars``, ``weight`` (share of the output), ``rate`` (mean copies per document).

    With ``weights`` the given sources get those shares and all others none; without, targets follow
    ``temperature``. A NULL source counts as a source of its own, named NULL.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.coalesce(F.sum(F.char_length(text_column)), F.lit(0)).alias("chars"))
    if weights is None:
        target = F.when(F.col("chars") > 0, F.pow(F.col("chars").cast("double"), F.lit(temperature)))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        target = F.when((F.col("chars") > 0) & F.col("source").isNotNull(), given[F.col("source")])
    sizes = sizes.withColumn("target", F.coalesce(target, F.lit(0.0)))
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("target").alias("all_targets"))
    weight = F.coalesce(F.col("target") / F.nullif(F.col("all_targets"), F.lit(0.0)), F.lit(0.0))
    rate = F.coalesce(F.col("weight") * F.col("all_chars") / F.nullif(F.col("chars"), F.lit(0)), F.lit(0.0))
    return (sizes.join(F.broadcast(total)).withColumn("weight", weight).withColumn("rate", rate)
            .select("source", "chars", "weight", "rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE,
                seed: int = 17, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", copy_column: str | None = "copy") -> DataFrame:
    """``docs`` replicated to the target mix, in random order, with the copy's number in ``copy_column``.

    A column of ``docs`` with that name is replaced. Documents of a source without characters have no rate and
    drop out; all-empty input gives no rows.
    Rows repeated with the same id draw the same number of copies.
    """
    rates = stored(source_rates(docs, weights, temperature, source_column, text_column), "rates").select(
        "source", _poisson_table(F.col("rate")).alias("table"))
    if rates.count() <= BROADCAST_SOURCES:  # more sources meet their documents in an ordinary join
        rates = F.broadcast(rates)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    drawn = (rows.join(rates, F.col("row")[source_column].eqNullSafe(F.col("source")))
             .withColumn("u", _uniform(F.lit(seed), F.col("row")[id_column]))
             .withColumn("copies", F.expr("size(filter(table, p -> p <= u))"))
             .filter("table IS NOT NULL AND copies > 0")
             .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_no")))
    order = F.xxhash64(F.lit(seed + 1), F.col("row")[id_column], "copy_no")
    mixed = drawn.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    mixed = mixed.select("row.*", *([F.col("copy_no").alias("_copy_no")] if copy_column else []))
    return mixed.drop(copy_column).withColumnRenamed("_copy_no", copy_column) if copy_column else mixed
