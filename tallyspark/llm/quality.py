"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per failed
rule, so that policies (named, versioned subsets of the rules) and ablations are bit operations on a
narrow table and never read the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import let, words

WINDOW = 8

# Rule name -> condition under which a document fails it, over the measurement columns. The position is
# the rule's bit: append new rules, never reorder them, or stored ledgers change their meaning.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_distinct_words": "n_distinct_words * n_distinct_words < 4 * n_words",
}
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
                "n_distinct_words")


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept when it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(r) for r in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_passages"))
STRICT = Policy("strict-1", tuple(RULES))


def _repeated_words(w: Column) -> Column:
    """Words lying in a window of eight words that occurs at least twice in the text."""
    grams = F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW))))

    def covered(g: Column) -> Column:
        # Equal windows stand side by side once sorted; each repeated window then covers the words up to
        # the next repeated one, eight at most.
        order = F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        hits = let(order, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]).eqNullSafe(True)
                     | (x["h"] == F.get(s, k + 1)["h"]).eqNullSafe(True)),
            lambda x: x["i"])))
        return let(hits, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, x: a + x))

    return F.coalesce(let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0))
                          .otherwise(covered(g))), F.lit(0))


def measure(text: Column) -> Column:
    """All measurements of a text as one struct of longs; NULL counts as a text without words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"),
            F.char_length(F.array_join(w, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            F.size(F.array_distinct(w)).alias("n_distinct_words"))

    return let(words(text), of_words).cast("struct<" + ",".join(f"{m}:bigint" for m in MEASUREMENTS) + ">")


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``fail_bits``, one bit per failed rule.

    NULL and empty texts have zero words and fail ``too_few_words``. Repeated rows each get their row.
    """
    measured = (docs.select(F.col(id_column), measure(F.col(text_column)).alias("m"))
                .select(id_column, "m.*"))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(RULES.values())]
    return measured.withColumn("fail_bits", sum(bits[1:], bits[0]))


def passes(policy: Policy) -> Column:
    """Whether a ledger row meets ``policy``."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: documents failing it, and documents that only it rejects.

    ``only_this`` is what the corpus would regain if the rule were dropped. The ledger is reduced to one
    count per combination of bits before the rules are laid out, so no text or document row is shuffled.
    """
    combos = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    names = list(RULES)
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                                for r in policy.rules])).alias("r")
    return (combos.select("bits", "count", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))),
                            F.lit(0)).alias("failing"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))),
                            F.lit(0)).alias("only_this")))


def keep_good(docs: DataFrame, policy: Policy = STRICT, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that meet ``policy``, with their own columns only."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    ledger = rule_ledger(rows.select("row", F.col("row")[text_column].alias("text")), "row", "text")
    return ledger.filter(passes(policy)).select("row.*")
