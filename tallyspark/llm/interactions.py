"""How corpus filters overlap: what each removes in every order, and its fair share of all removals.

A document's failures are one bit per filter, so a part of the corpus (its documents of one source) is fully
described by how many documents fail exactly each combination. From these 32 counts follows what every
*coalition* of filters removes together. The Hart-Mas-Colell potential of that removal game is computed
recursively over the coalitions; a filter's Shapley value is the potential of all filters minus the potential
of all others. What a filter removes at a given place of an order is the difference of two coalitions.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import let, stored, words

# Letter of each filter and the condition under which a document fails it. A document fails the last filter,
# COPIES, if its text is the same as that of a document with a smaller id.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_symbols",
}
COPIES = "E"
LETTERS = "".join(FILTERS) + COPIES
ALL = (1 << len(LETTERS)) - 1
COPY_BIT = 1 << LETTERS.index(COPIES)

REPORT = ("part string, filter_order string, step int, filter string, kept long, removed long, redundant long,"
          " unique_fails long, good_lost long, toxic_lost long, shapley long")


def _failed(docs: DataFrame) -> DataFrame:
    """``docs`` (id, part, text) with a digest in place of the text and the bits of the failed text filters."""
    text = F.col("text")
    measured = docs.select("id", "part", F.unhex(F.sha2(text, 256)).alias("digest"), let(words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"), F.char_length(text).alias("n_chars"),
        text.rlike(r"[#$%&*|]").alias("has_symbols"))).alias("m")).select("id", "part", "digest", "m.*")
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(FILTERS.values())]
    return measured.select("id", "part", "digest", sum(bits[1:], bits[0]).alias("fails"))


def failure_counts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   part_column: str = "source") -> DataFrame:
    """(part, fails, docs, good, toxic): documents that fail exactly the filters in the bits ``fails``.

    Documents are counted per text first, which shrinks any number of copies to one row a task. All of a text
    count as copies; its first document is then moved back to those that are none. NULL texts are empty texts
    and a NULL part is the part ''. An id of NULL is smaller than any other, and of rows repeated with the same
    id one counts as the first. Labels of several rows for one id add up: one ``quality`` of 1 makes it good.
    """
    rows = _failed(docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"),
                               F.coalesce(F.col(text_column), F.lit("")).alias("text")))
    marks = (labels.select(F.col(id_column).alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
             .filter("good OR toxic").groupBy("id").agg(*[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(c) for c in ("good", "toxic")]))
    rows = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    kinds = ["part", "fails", "good", "toxic"]
    texts = stored(rows.groupBy("digest", *kinds).agg(F.min("id").alias("id"), F.count("*").alias("n")), "filter-texts")
    first = texts.groupBy("digest").agg(F.min(F.struct("id", *kinds)).alias("first")).select("first.*")
    copies = texts.select(*kinds, F.lit(COPY_BIT).alias("copy"), "n")
    moved = F.explode(F.array(*[F.struct(F.lit(bit).alias("copy"), F.lit(n).cast("long").alias("n")) for bit, n in ((COPY_BIT, -1), (0, 1))]))
    return (copies.unionByName(first.select(*kinds, moved.alias("m")).select(*kinds, "m.*"))
            .groupBy("part", F.col("fails").bitwiseOR(F.col("copy")).alias("fails"))
            .agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def potentials(worth: np.ndarray) -> list[int]:
    """The potential of every coalition of a game, multiplied by the number of orders of all players.

    ``worth`` has a coalition's value at the place given by its bits. P(none) = 0, and the marginal
    contributions P(S) - P(S without i) of a coalition's members add up to its value.
    """
    players = len(worth).bit_length() - 1
    scale, out = factorial(players), [0] * len(worth)
    for members in range(1, len(worth)):
        without = [out[members ^ 1 << i] for i in range(players) if members >> i & 1]
        out[members] = (scale * int(worth[members]) + sum(without)) // len(without)
    return out


def order_report(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from its row for each occurring combination of failures."""
    exact = np.zeros((3, ALL + 1), np.int64)
    exact[:, counts["fails"]] = counts[["docs", "good", "toxic"]].to_numpy().T
    sets = np.arange(ALL + 1)
    lost = exact.sum(axis=1, keepdims=True) - exact @ ((sets[:, None] & sets) == 0)  # by each coalition
    potential, total = potentials(lost[0]), int(exact[0].sum())
    rows = []
    for order in permutations(range(len(LETTERS))):
        done = 0
        for step, i in enumerate(order, 1):
            before, done = done, done | 1 << i
            removed, good, toxic = (lost[:, done] - lost[:, before]).tolist()
            rows.append((counts["part"].iloc[0], "".join(LETTERS[k] for k in order), step, LETTERS[i], total - int(lost[0, done]),
                         removed, int(lost[0, 1 << i]) - removed, int(exact[0, 1 << i]), good, toxic,
                         potential[ALL] - potential[ALL ^ 1 << i]))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in REPORT.split(",")])


def filter_interactions(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        part_column: str = "source") -> DataFrame:
    """For each part, order of the filters and step: what the step's ``filter`` removes and what that costs.

    ``shapley`` is the sum of what the filter removes over all orders, the same in each of its rows. A part is
    32 counts by the time a task sees it, whatever its size. Without documents there are no rows.
    """
    counts = failure_counts(docs, labels, id_column, text_column, part_column)
    return counts.groupBy("part").applyInPandas(order_report, REPORT)
