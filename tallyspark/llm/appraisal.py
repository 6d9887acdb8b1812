"""Text quality scores from a support vector machine over Naive Bayes features.

A text is the set of its n-grams, of words and of word shapes (case, digits, punctuation, whether a word repeats
the one before it), so layout counts as well as vocabulary. Each n-gram is scaled by its log-count ratio: how much
more often good texts hold it than poor ones. The ratios are counted over all labelled texts, on the executors.
A linear hinge-loss model is then fitted to the scaled sets of a bounded sample by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.grams import labelled_sample
from tallyspark.llm.hashing import mix, word_hashes

BUCKETS = 1 << 18
SAMPLE_ROWS = 2000     # labelled texts collected per class, the bound of the training set; each is a set of buckets
SLICE_BYTES = 1 << 20  # bytes of a text that are hashed at a time
BROADCAST_LABELS = 2_000_000  # labels that every executor may hold; more of them meet their texts in an ordinary join
PENALTY = 1.0          # weight of a text's hinge loss against the size of the model

# Word shapes: A for capitals, a for other letters, 0 for digits; punctuation and blanks stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = 65, 97, 97, 48


def _slices(text: bytes) -> Iterator[bytes]:
    """A text in pieces of bounded size, cut before a blank."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _shapes(data: np.ndarray) -> np.ndarray:
    """Hashes of the shapes of all words; repeated characters of a shape count once."""
    shape = _SHAPE[data]
    shape = shape[np.append(True, shape[1:] != shape[:-1])]
    return word_hashes(shape, np.array([0, len(shape)]))[0]


def ngrams(text: bytes | None) -> np.ndarray:
    """The buckets of all n-grams of a text, sorted, each once; none for NULL and texts without words."""
    found = [np.empty(0, np.int32)]
    for part in _slices(text or b""):
        data = np.frombuffer(part, np.uint8)
        words = word_hashes(data, np.array([0, len(data)]), lower=True)[0]
        if len(words):
            shapes = _shapes(data)
            shapes[1:] += words[1:] == words[:-1]
            grams = [words, mix(words[1:] + np.uint64(3) * words[:-1])]
            for size in range(1, 4):
                n = max(0, len(shapes) - size + 1)
                grams.append(mix(sum((np.uint64(2 * k + 5) * shapes[k:k + n] for k in range(size)), np.uint64(size))))
            found.append(np.unique((np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int32)))
    return found[-1] if len(found) < 3 else np.unique(np.concatenate(found))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, poor, good): how many texts of either class hold each n-gram, one row a task and bucket."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, good in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[good, ngrams(text)] += 1
    some = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(some), *[pa.array(c[some]) for c in counts]], ["bucket", "poor", "good"])


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """For (poor, good) counts per n-gram: the logarithm of its smoothed share in good texts over that in poor ones."""
    share = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0]).astype(np.float32)


def scaled(grams: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The ratios of a text's n-grams, as a vector of length 1."""
    x = ratios[grams]
    return x / max(float(np.sqrt(x @ x)), 1e-9)


def descend(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: np.ndarray, rounds: int = 30, seed: int = 3) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model with the least hinge loss, by dual coordinate descent.

    Text i has ``values[i]`` at the places ``rows[i]`` and y of -1 or 1. Its dual variable lies between 0 and
    ``cost[i]``; each step solves for one variable and moves the weights with it.
    """
    rng = np.random.default_rng(seed)
    weights, bias, dual = np.zeros(BUCKETS, np.float32), 0.0, np.zeros(len(y))
    norm = np.array([v @ v for v in values]) + 1  # the bias is the weight of a feature that is always 1
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(y)):
            slope = y[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / norm[i], 0.0), cost[i])
            step, dual[i] = (new - dual[i]) * y[i], new
            if step:
                weights[rows[i]] += np.float32(step) * values[i]
                bias += step
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def _curve(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities, by Newton's method."""
    x = np.stack([margin, np.ones(len(margin))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -30, 30)))
        pull = x @ (weight * (p - y)) + [1e-3 * (curve[0] - 1), 0]
        bend = (x * (weight * p * (1 - p))) @ x.T + np.diag([1e-3, 1e-6])
        curve -= np.clip(np.linalg.solve(bend, pull), -1, 1)
    return float(curve[0]), float(curve[1])


def fit(sets: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, share: float) -> dict:
    """The model for labelled n-gram sets; ``share`` is the share of good texts among all.

    Classes weigh the same in the machine. A fifth of the sets is left out of it, to scale its margins to
    probabilities. With labels of one class only, or none, every text scores ``share``.
    """
    held = np.arange(len(good)) % 5 == 0
    if min(len(set(good[held])), len(set(good[~held]))) < 2:
        share = min(max(share, 1e-6), 1 - 1e-6)
        return {"ratios": ratios, "weights": np.zeros(BUCKETS, np.float32), "bias": 0.0, "curve": (0.0, float(np.log(share / (1 - share))))}
    values = [scaled(s, ratios) for s in sets]
    kept = np.flatnonzero(~held)
    y = np.where(good[kept] == 1, 1.0, -1.0)
    cost = PENALTY * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    weights, bias = descend([sets[i] for i in kept], [values[i] for i in kept], y, cost)
    rest = np.flatnonzero(held)
    margin = np.array([weights[sets[i]] @ values[i] + bias for i in rest])
    y = good[rest]
    curve = _curve(margin, y, np.where(y == 1, share / (y == 1).sum(), (1 - share) / (y == 0).sum()) * len(y))
    return {"ratios": ratios, "weights": weights, "bias": bias, "curve": curve}


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", rows: int = SAMPLE_ROWS) -> dict:
    """Count the ratios over all labelled texts, and fit the machine on about ``rows`` of either class.

    Labels of NULL don't count, and of several labels for one id the highest does. NULL texts are empty ones. The
    driver gets one row per bucket and the sampled n-gram sets, each at most BUCKETS long however long its text.
    """
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
             .filter("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    every = F.broadcast(known) if known.count() <= BROADCAST_LABELS else known
    counts = np.zeros((2, BUCKETS), np.int64)
    for r in (texts.join(every, "id").select("text", "label").mapInArrow(_class_counts, "bucket long, poor long, good long")
              .groupBy("bucket").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).collect()):
        counts[:, r.bucket] = r.poor, r.good

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(i, 1), pa.array([ngrams(text).tobytes()], pa.binary())], ["label", "grams"])

    chosen = F.broadcast(labelled_sample(known, "id", "label", rows))
    sample = texts.join(chosen, "id").select("text", "label").mapInArrow(sets, "label int, grams binary").orderBy(F.xxhash64("grams"), "label").collect()
    share = known.agg(F.avg("label")).first()[0]
    return fit([np.frombuffer(bytes(r.grams), np.int32) for r in sample], np.array([r.label for r in sample], int), log_count_ratios(counts),
               0.5 if share is None else share)


def score(docs: DataFrame, model: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``score`` (0 to 1), the probability that the text is good.

    NULL and empty texts and texts without words have no n-grams; all of them get the same score.
    """
    ratios, weights, bias, (slope, offset) = (model[k] for k in ("ratios", "weights", "bias", "curve"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = np.full(batch.num_rows, bias)
            for i, text in enumerate(batch.column("text")):
                grams = ngrams(text.as_py())
                margin[i] += weights[grams] @ scaled(grams, ratios)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30))))], ["id", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_column)
