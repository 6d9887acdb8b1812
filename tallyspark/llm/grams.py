"""Hashed character n-grams of many texts at once, as features of the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = 32
RUN_BYTES = 500_000
# Letters of A-Z fold to lower case, bytes of other alphabets stay, everything else separates words.
_FOLD = np.full(256, _BLANK, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def runs(texts: list[bytes | None], limit: int = RUN_BYTES) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in runs of about ``limit`` bytes, each with its place in the list; NULL reads as empty.

    A longer text comes in several pieces, cut before a blank, so memory doesn't grow with the length of texts.
    """
    places, held, size = [], [], 0
    for place, text in enumerate(texts):
        text, at = text or b"", 0
        while at < len(text) or not at:
            end = text.find(b" ", at + limit)
            end = len(text) if end < 0 else end
            places.append(place)
            held.append(text[at:end])
            size += end - at
            at = end or 1
            if size >= limit:
                yield places, held
                places, held, size = [], [], 0
    if held:
        yield places, held


class Grams:
    """The n-grams of a list of UTF-8 texts, NULL reading as empty.

    ``index[k, p]`` is the bucket of the n-gram of the k-th size that begins at byte ``p``; 0 stands for none.
    N-grams lie within a word or take in one blank beside it. ``begins`` has where each text begins: at a
    blank of its own, so that no n-gram sees a neighbouring text.
    """

    def __init__(self, texts: list[bytes | None], sizes: range, buckets: int):
        texts = [t or b"" for t in texts]
        self.bytes = _FOLD[np.frombuffer(b" " + b" ".join(texts) + b" " * sizes.stop, np.uint8)]
        self.begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        n = len(self.bytes) - sizes.stop + 1
        letter = self.bytes != _BLANK
        value = self.bytes[:n].astype(np.uint32)
        inner, some = np.ones(n, bool), letter[:n].copy()
        self.index = np.zeros((len(sizes), n), np.int32)
        for size in range(1, sizes.stop):
            if size > 1:
                value = value * np.uint32(0x01000193) + self.bytes[size - 1:size - 1 + n]
                some |= letter[size - 1:size - 1 + n]
            if size > 2:
                inner &= letter[size - 2:size - 2 + n]
            if size in sizes:
                mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)
                spread = (mixed >> np.uint32(8)) % np.uint32(buckets - 1) + 1
                self.index[size - sizes.start] = np.where(inner & some, spread, 0)

    def word_begins(self) -> np.ndarray:
        """Positions of the blanks before each word."""
        letter = self.bytes[:self.index.shape[1]] != _BLANK
        return np.flatnonzero(letter[1:] & ~letter[:-1])


def is_learned(id_column: str) -> Column:
    """Whether a row may be learned from; the other quarter is held out to measure accuracy."""
    return F.crc32(F.col(id_column).cast("string")) % 4 != 2


def labelled_sample(labels: DataFrame, id_column: str, label: str, rows: int) -> DataFrame:
    """About ``rows`` ids for each value of ``label``, chosen by hash: (id, label), without NULLs."""
    known = labels.filter(F.col(id_column).isNotNull() & F.col(label).isNotNull()).groupBy(id_column).agg(
        F.max(label).alias(label))
    counts = known.groupBy(label).count()
    chance = F.pmod(F.xxhash64(F.lit(3), id_column), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return known.join(F.broadcast(counts), label).filter(chance * F.col("count") < rows).select(id_column, label)
