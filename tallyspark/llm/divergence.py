"""How the sources of each language differ in their vocabulary.

Every source of a language gives each common term a share, in parts per billion and smoothed by one occurrence
per term. The divergence of a share p from a share q is (p - q)^2 / q, in whole numbers throughout.

Comparing two sources means summing over all terms, yet most terms occur in few sources. So a pair's sum starts
from the value that it would have if no term occurred at all, and is corrected for the terms that do. What a
term adds because it occurs in one source is summed by share. What it adds because it occurs in both comes from
a frequent-pattern tree: a term is the path of its sources and shares in a fixed order, equal paths are one path
with a multiplicity, and paths share their beginnings. Each node then corrects the pairs of its source and its
ancestors' once, for all terms below it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import stored

MIN_DOCS = 3         # documents of a language that must hold a term
TOP_TERMS = 200      # terms reported for a source
BILLION = 1_000_000_000
RUN_BYTES = 1 << 20  # bytes of a text whose terms are counted at a time
HELD_TERMS = 200_000  # counts a task holds before it passes them on
TREE_CELLS = 1 << 20  # path cells compared at a time

# A term is a run of ASCII letters, in lower case, and of all characters beyond ASCII.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _runs(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in runs of bounded size."""
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + RUN_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, occurrences, documents), summed over what a task has read since its last output.

    Each group also gets a row for the empty term, so that groups without terms are known.
    """
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> pa.RecordBatch:
        rows = [(lang, source, term, n, docs[term]) for (lang, source), (seen, docs) in held.items() for term, n in seen.items()]
        rows += [(lang, source, b"", 0, 0) for lang, source in held]
        types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                          ["lang", "source", "term", "n", "docs"])

    size = 0
    for batch in batches:
        for lang, source, text in zip(*[batch.column(c).to_pylist() for c in ("lang", "source", "text")]):
            seen, docs = held.setdefault((lang, source), (Counter(), Counter()))
            before, terms = len(seen), set()
            for run in _runs(text):
                seen.update(run)
                terms.update(run)
            docs.update(terms)
            size += len(seen) - before
            if size > HELD_TERMS:
                yield counted()
                held, size = {}, 0
    if held:
        yield counted()


def term_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """(lang, source, term, n, docs) for every term of every source; NULL reads as '' in all columns."""
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"))],
                       F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    return (rows.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
            .groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: str, total: str) -> Column:
    """Parts per billion of ``n`` occurrences among ``total``, which includes one for each term."""
    return F.expr(f"cast(1 + cast({BILLION} as decimal(10,0)) * cast({n} + 1 as decimal(19,0)) div {total} as long)")


def _apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair corrections of sorted paths: (a, b, a_from_b, b_from_a) summed for each pair of a slice of rows.

    A tree may be cut between any two paths, since a node's corrections are proportional to its multiplicity.
    """
    apart = lambda p, q: (p - q) ** 2 // q
    for batch in batches:
        paths = batch.column("path")
        length = paths.value_lengths().to_numpy()
        step = max(1, TREE_CELLS // max(1, int(length.max(initial=0))))
        for first in range(0, len(paths), step):
            part, size = paths.slice(first, step), length[first:first + step]
            times = batch.column("terms").slice(first, step).to_numpy()
            inside = np.arange(size.max()) < size[:, None]
            cells = np.zeros((3, *inside.shape), np.int64)  # of each path: source, share, share without occurrences
            for k, field in enumerate(part.flatten().flatten()):
                cells[k][inside] = field.to_numpy()
            source, share, zero = cells
            # A path begins a new node at every depth from where it leaves the path before it.
            same = np.zeros(inside.shape, bool)
            same[1:] = (cells[:, 1:] == cells[:, :-1]).all(axis=0) & inside[1:]
            shared = np.logical_and.accumulate(same, axis=1).sum(axis=1)
            found = []
            for depth in range(1, inside.shape[1]):
                rows = np.flatnonzero(size > depth)
                new = shared[rows] <= depth
                new[0] = True
                n = np.add.reduceat(times[rows], np.flatnonzero(new))[:, None]
                rows = rows[new]
                p, p0, q, q0 = share[rows, :depth], zero[rows, :depth], share[rows, depth, None], zero[rows, depth, None]
                found.append((source[rows, :depth].ravel(), np.repeat(source[rows, depth], depth),
                              (n * (apart(p, q) - apart(p, q0) - apart(p0, q) + apart(p0, q0))).ravel(),
                              (n * (apart(q, p) - apart(q, p0) - apart(q0, p) + apart(q0, p0))).ravel()))
            if found:
                a, b, ab, ba = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((b, a))
                a, b = a[order], b[order]
                begins = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    a[begins], b[begins], np.add.reduceat(ab[order], begins), np.add.reduceat(ba[order], begins))], ["a", "b", "ab", "ba"])


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how far a source is from the others, and by which terms.

    Part ``pair`` has every other source of the language with the divergence from it, summed over all terms.
    Part ``term`` has the ``top_terms`` terms that the source uses more than its language does, with their
    divergence from it. Ranks count from 1 by falling value, then by item.

    Terms count if ``min_docs`` documents of the language hold them; a repeated row counts as a document of its
    own. NULL and empty texts add no terms, but their source appears, with value 0 if its language has no terms.
    """
    counts = stored(term_counts(docs, text_column, lang_column, source_column), "term-counts")
    terms = stored(counts.filter("term != ''").groupBy("lang", "term")
                   .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
                   .filter(F.col("docs") >= min_docs).select("lang", "term", "lang_n", "sources"), "common-terms")
    uses = terms.select("lang", "term", "lang_n", F.inline("sources"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "n_terms", "lang_total"]).withColumn("key", F.xxhash64("lang", "source"))
              .withColumns({c: F.greatest(F.col(c) + F.col("n_terms"), F.lit(1)) for c in ("total", "lang_total")}))
    groups = stored(groups.withColumn("zero", _share("0", "total")), "source-totals")

    shares = uses.join(groups, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})
    by_term = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value"))

    # What terms add by occurring in one source, whatever the other: shares with their number of terms.
    other = groups.select("lang", F.col("source").alias("item"), F.col("key").alias("item_key"), F.col("zero").alias("item_zero"))
    single = (shares.groupBy("lang", "key", "zero", "p").agg(F.count("*").alias("terms")).join(other, "lang").filter("key != item_key"))
    there = single.select(F.col("key").alias("a"), F.col("item_key").alias("b"),
                          F.expr(f"terms * ({_apart('p', 'item_zero')} - {_apart('zero', 'item_zero')})").alias("more"))
    back = single.select(F.col("item_key").alias("a"), F.col("key").alias("b"),
                         F.expr(f"terms * ({_apart('item_zero', 'p')} - {_apart('item_zero', 'zero')})").alias("more"))

    # What they add by occurring in both.
    paths = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("key", "p", "zero"))).alias("path"))
             .filter(F.size("path") > 1).groupBy("path").agg(F.count("*").alias("terms")))
    both = (paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_tree_corrections, "a long, b long, ab long, ba long"))
    both = both.select(F.inline(F.array(F.struct("a", "b", F.col("ab").alias("more")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("ba").alias("more")))))

    more = there.unionByName(back).unionByName(both).groupBy("a", "b").agg(F.sum("more").alias("more"))
    pairs = (groups.join(other, "lang").filter("key != item_key")
             .join(more, (F.col("key") == F.col("a")) & (F.col("item_key") == F.col("b")), "left")
             .select("lang", "source", "item", F.expr(f"n_terms * {_apart('zero', 'item_zero')} + coalesce(more, 0)").alias("value")))
    return _ranked(pairs, "pair").unionByName(_ranked(by_term, "term").filter(F.col("rank") <= top_terms))
