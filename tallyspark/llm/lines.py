"""Lines that repeat an earlier line of the corpus, word for word or with one word changed.

Two lines are within one edit when deleting one word makes them equal: the same word from both (a changed
word), or one word from the longer line only (an added word). So each line emits a hashed key for every such
deletion, and lines with equal keys are near-copies. The first line under a key stands for all of them:
the keys are reduced to their earliest line, and no pairs are built.

Emitting every deletion of every line would multiply the corpus, so two cheaper steps come first. Lines
with equal words are reduced to their first one. And as one edit leaves the first or the last half of a line
as it is, only lines that share a half with a different line emit deletions, and only those of the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.bloom import filter_table, mark, matching
from tallyspark.llm.common import stored
from tallyspark.llm.hashing import mix, powers, text_chunks, word_hashes

EDIT_WORDS = 8  # words of the longer of two lines one edit apart; in shorter ones a word changes too much

_BASE = powers(2)[1]
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))


def _back_powers(n: int) -> np.ndarray:
    out = np.full(n + 1, _BACK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line of a run of texts: its first byte, the index of its text, and its number in that text."""
    feeds = np.flatnonzero(data == 10)
    count = 1 + np.bincount(np.searchsorted(offsets, feeds, "right") - 1, minlength=len(offsets) - 1)
    opening = np.cumsum(count) - count
    starts = np.empty(int(count.sum()), np.int64)
    follows = np.ones(len(starts), bool)
    follows[opening] = False
    starts[opening], starts[follows] = offsets[:-1], feeds + 1
    return starts, np.repeat(np.arange(len(count)), count), np.arange(len(starts)) - np.repeat(opening, count)


def _halves(batches: Iterator[pa.RecordBatch], edit_words: int) -> Iterator[pa.RecordBatch]:
    """For each line with a word: a hash of its words (node) and four hashed halves, or none if it is too short for an edit.

    A line of n words meets lines of n, n - 1 and n + 1 words. Halves are cut for the shorter of the two
    lengths, so each line gives a first and a last half for the length n, then for n - 1.
    """
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            starts, text, no = _line_starts(data, offsets)
            words, bounds = word_hashes(data, np.append(starts, len(data)))
            size = np.diff(bounds)
            rows = np.flatnonzero(size)
            if not len(rows):
                continue
            start, size = bounds[:-1][rows], size[rows]
            place = np.arange(len(words)) - np.repeat(start, size)
            power = powers(int(size.max()) + 1)
            node = mix(np.add.reduceat(words * (mix(power[1:]) | np.uint64(1))[place], start) + size.astype(np.uint64))
            total = np.append(np.uint64(0), np.cumsum(words * power[place], dtype=np.uint64))
            back = _back_powers(int(size.max()))
            editable = size >= edit_words - 1
            ends = np.append(0, np.cumsum(4 * editable))
            start, size, keys = start[editable], size[editable], []
            for length in (size, size - 1):
                half = length // 2
                cut = size - (length - half)
                head = total[start + half] - total[start]
                tail = (total[start + size] - total[start + cut]) * back[cut]
                tag = length.astype(np.uint64) * np.uint64(4)
                keys += [mix(mix(head) + tag + np.uint64(1)), mix(mix(tail) + tag + np.uint64(2))]
            halves = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.stack(keys, 1).ravel().view(np.int64)))
            source = pa.array(first + text[rows])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(source), batch.column("digest").take(source), pa.array(no[rows].astype(np.int32)),
                 pa.array(node.view(np.int64)), halves], ["id", "digest", "no", "node", "halves"])


def _deletions(batches: Iterator[pa.RecordBatch], edit_words: int) -> Iterator[pa.RecordBatch]:
    """(node, first, key, role): role 0 for a changed word, 1 for the longer and 2 for the shorter line of an added one.

    ``meets`` says which halves a line shares (see ``_meetings``); words are deleted from the other half only.
    Lines of fewer than ``edit_words`` words can only be the shorter one.
    """
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("line")):
            words, bounds = word_hashes(data, offsets)
            start, size = bounds[:-1], np.diff(bounds)
            line = np.repeat(np.arange(len(size)), size)
            place, n = np.arange(len(words)) - start[line], size[line]
            total = np.append(np.uint64(0), np.cumsum(words * powers(int(size.max()))[place], dtype=np.uint64))
            without = mix(total[:-1] - total[start][line] + (total[bounds[1:]][line] - total[1:]) * _BACK)
            whole = mix(mix(total[bounds[1:]] - total[start]) + size.astype(np.uint64))
            meets = batch.column("meets").slice(first, len(size)).to_numpy()
            shares = [meets & bit != 0 for bit in (1, 2, 4, 8, 16)]
            half, less = n // 2, (n - 1) // 2
            changed = np.flatnonzero((n >= edit_words) & np.where(place >= half, shares[0][line], shares[1][line]))
            added = np.flatnonzero((n >= edit_words) & (
                (place >= less) & shares[2][line] | (place <= less) & shares[3][line]))
            shorter = np.flatnonzero(shares[4])
            tag = (place[changed] + 1).astype(np.uint64) * np.uint64(1 << 32) + n[changed].astype(np.uint64)
            keys = np.concatenate([mix(without[changed] + tag), mix(without[added] + (n[added] - 1).astype(np.uint64)), whole[shorter]])
            source = pa.array(first + np.concatenate([line[changed], line[added], shorter]))
            role = np.repeat(np.array([0, 1, 2], np.int32), [len(changed), len(added), len(shorter)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(source), batch.column("first").take(source), pa.array(keys.view(np.int64)), pa.array(role)],
                ["node", "first", "key", "role"])


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    """Whether two lists of words differ by at most one changed, added or missing word."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[k + 1:] == b[k + (len(a) == len(b)):]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = [[bytes(x).split() for x in batch.column(c).to_pylist()] for c in ("line", "first_line")]
        yield batch.select(["node", "first"]).filter(pa.array([one_edit_apart(a, b) for a, b in zip(*text)], pa.bool_()))


def _meetings(worded: DataFrame) -> DataFrame:
    """(node, meets): lines that share a half with a line they may be one edit apart from.

    The bits of ``meets``: 1 and 2, another line of as many words has the same first or last half; 4 and 8, a line
    of one word less has it; 16, a line of one word more has either.
    """
    halves = worded.select("node", F.posexplode("halves").alias("cut", "half"))
    own = F.when(F.col("cut") < 2, F.col("node"))
    shared = stored(halves.groupBy("half").agg(F.min(own).alias("low"), F.max(own).alias("high"), F.max("cut").alias("cut"))
                    .select("half", (F.col("low") != F.col("high")).alias("equal"), (F.col("cut") > 1).alias("longer"))
                    .filter("equal OR low IS NOT NULL AND longer"), "halves")
    bits = F.expr("CASE WHEN cut > 1 THEN int(longer) * shiftleft(1, cut) ELSE int(equal) * shiftleft(1, cut) + int(longer) * 16 END")
    return (matching(halves, "half", shared).join(shared, "half").groupBy("node").agg(F.bit_or(bits).alias("meets"))
            .filter("meets > 0"))


def _with_text(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``lines`` with the text at their place ``first`` as ``line``; only documents that hold such a place are split."""
    document, place = ["id", "digest"], ["id", "digest", "no"]
    within = lambda names: lines.select(F.xxhash64(*[f"first.{c}" for c in names]).alias("at"))
    holding = matching(docs.withColumn("at", F.xxhash64(*document)), "at", within(document))
    split = holding.select(*document, F.posexplode(F.split("text", "\n")).alias("no", "line"))
    split = matching(split.withColumn("at", F.xxhash64(*place)), "at", within(place))
    same = [F.col(f"first.{c}").eqNullSafe(F.col(c)) for c in place]
    return (lines.join(split, same).select(*lines.columns, F.col("line").cast("binary").alias("line"))
            .dropDuplicates(["node"]))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   edit_words: int = EDIT_WORDS) -> DataFrame:
    """(id, digest, no): lines, numbered from 0, that repeat a line earlier in the order of id and number.

    ``digest`` hashes the text, because an id may stand for several texts; rows that repeat id and text count
    as one document. Lines without a word never count, and an edit counts if the longer line has ``edit_words``
    words or more (1: at any length).
    """
    docs = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("digest"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    worded = stored(docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        partial(_halves, edit_words=edit_words), f"id {id_type}, digest long, no int, node long, halves array<long>"), "lines")
    place = F.struct("id", "digest", "no")

    # The first place of each distinct line that occurs again or may be one edit from another.
    firsts = stored(worded.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                    .join(_meetings(worded), "node", "left").filter("n > 1 OR meets IS NOT NULL"), "first-lines")
    near = stored(_with_text(firsts.filter("meets IS NOT NULL").select("node", "first", "meets"), docs), "near-texts")

    first_type = near.schema["first"].dataType.simpleString()
    keyed = stored(near.mapInArrow(partial(_deletions, edit_words=edit_words),
                                   f"node long, first {first_type}, key long, role int"), "deletions")
    earliest = keyed.groupBy("key").agg(*[
        F.min(F.when(F.col("role") == role, F.struct("first", "node"))).alias(f"role{role}") for role in (0, 1, 2)])
    partner = (F.when(F.col("role") == 0, F.col("role0")).when(F.col("role") == 1, F.col("role2")).otherwise(F.col("role1")))
    before = (keyed.join(earliest, "key").withColumn("other", partner).filter("other.first < first")
              .groupBy("node", "first").agg(F.min("other").alias("other")))
    checked = (before.select("node", "first", F.col("other.node").alias("other"))
               .join(near.select("node", "line"), "node")
               .join(near.select(F.col("node").alias("other"), F.col("line").alias("first_line")), "other"))
    edited = checked.select("node", "first", "line", "first_line").mapInArrow(_verified, f"node long, first {first_type}")

    again = firsts.filter("n > 1").select("node", "first")
    later = (matching(worded.select("node", place.alias("place")), "node", again)
             .join(again, "node").filter("place > first").select("place.*"))
    return later.unionByName(edited.select("first.*")).distinct()


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        edit_words: int = EDIT_WORDS) -> DataFrame:
    """``docs`` without repeated lines, with ``n_lines`` before and the numbers of ``dropped_lines``.

    ``edit_words`` is the length from which lines with one word changed count as repeats, too.
    NULL texts stay NULL and have no lines. Existing columns of these two names are replaced.
    """
    docs = docs.drop("n_lines", "dropped_lines")
    dropped = stored(repeated_lines(docs, id_column, text_column, edit_words).groupBy("id", "digest")
                     .agg(F.sort_array(F.collect_list("no")).alias("dropped_lines")), "dropped-lines")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row")[text_column]
    rows = rows.withColumn("digest", F.xxhash64(text))
    marked = mark(rows.withColumn("h", F.xxhash64("digest")), filter_table(dropped.select(F.xxhash64("digest").alias("h"))))
    same = (F.col("marked.digest") == F.col("dropped.digest")) & F.col("row")[id_column].eqNullSafe(F.col("id"))
    joined = marked.filter("maybe").alias("marked").join(dropped.alias("dropped"), same, "left").select("row", "dropped_lines")
    none = F.array().cast("array<int>")
    both = marked.filter("NOT maybe").select("row", none.alias("dropped_lines")).unionByName(
        joined.withColumn("dropped_lines", F.coalesce("dropped_lines", none)))
    kept = F.when(F.size("dropped_lines") == 0, text).otherwise(F.array_join(
        F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("dropped_lines", i)), "\n"))
    columns = [(kept if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns]
    n_lines = F.coalesce(F.when(text.isNotNull(), F.size(F.split(text, "\n"))), F.lit(0))
    return both.select(*columns, n_lines.alias("n_lines"), "dropped_lines")
