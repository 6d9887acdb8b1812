"""Vectorised word and shingle hashes over Arrow batches of texts.

A word is a run of bytes other than space and \\x09-\\x0D; those bytes never occur inside a UTF-8
sequence, so words can be cut on the raw bytes. All hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000

_rng = np.random.default_rng(20_011)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_NO_CASE = _BYTE.copy()
_BYTE_NO_CASE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant modulo 2**64."""
    out = np.full(n, _STEP, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of whole texts of about ``limit`` bytes.

    Yields the index of the first row, the bytes of the run, and the offsets of its texts within them.
    NULL reads as empty; a text longer than ``limit`` gets a run of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and for each text the index of its first word (plus the end)."""
    inside = ~_SEPARATOR[data]
    begins = inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        edge = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    letters = data[inside]
    first = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    value = (_BYTE_NO_CASE if lower else _BYTE)[letters] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(value, first)), bounds


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text of a run, its sorted distinct ``size``-word shingles, ignoring the case of A-Z.

    A text with fewer words is one shingle as a whole; a text without words has none.
    """
    words, bounds = word_hashes(data, offsets, lower=True)
    weight = mix(powers(size + 1)[1:])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k in range(size):
        grams += padded[k:k + len(words)] * weight[k]
    grams = mix(grams)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            yield np.unique(grams[a:b - size + 1])
        elif b > a:
            yield mix((words[a:b] * weight[:b - a]).sum(keepdims=True, dtype=np.uint64))
        else:
            yield words[:0]
