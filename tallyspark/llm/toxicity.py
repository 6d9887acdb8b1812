"""Toxicity scores from subword embeddings averaged into a linear softmax.

A passage of PASSAGE words is the average of the vectors of its character n-grams; a softmax layer on top
gives its log-odds of being toxic. Vectors and layer are trained together in numpy. A misspelt or inflected
insult shares most n-grams, and so most of its vector, with forms that were seen. A document scores as high as
its worst passage, so one insult counts the same in a long text as in a short one. Scored passages overlap by
half, so insults that stand close together count together wherever the text begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.grams import Grams, labelled_sample, runs

SIZES = range(3, 7)
BUCKETS = 1 << 18
WIDTH = 8            # length of an n-gram's vector
PASSAGE = 16         # words
SAMPLE_ROWS = 2000   # labelled documents collected per class, the bound of the training set


def passages(texts: list[bytes | None], size: int = PASSAGE) -> tuple[Grams, np.ndarray, np.ndarray]:
    """N-grams, where each passage of ``size`` words begins, and each text's first one; every text has at least one."""
    grams = Grams(texts, SIZES, BUCKETS)
    words = grams.word_begins()
    first = np.searchsorted(words, grams.begins)
    place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
    begins = np.union1d(words[(place % size == 0) & (place > 0)], grams.begins)
    return grams, begins, np.searchsorted(begins, grams.begins)


class Network:
    """N-gram vectors and the softmax layer over their average."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
        self.layer = rng.normal(0, 1, (WIDTH, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.seen = np.full(BUCKETS, 1e-6, np.float32)

    def step(self, bags: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
        """One Adagrad step on a batch of passages, for vectors and layer together."""
        sizes = np.array([len(b) for b in bags])
        owner = np.repeat(np.arange(len(bags)), sizes)
        used, place = np.unique(np.concatenate(bags), return_inverse=True)
        own = self.vectors[used]
        mean = np.stack([np.bincount(owner, own[place, d], len(bags)) for d in range(WIDTH)], 1) / sizes[:, None]
        odds = mean @ self.layer + self.bias
        p = np.exp(odds - odds.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(bags)), toxic] -= 1
        back = (p @ self.layer.T) / sizes[:, None]
        pull = np.stack([np.bincount(place, back[owner, d], len(used)) for d in range(WIDTH)], 1)
        self.seen[used] += (pull ** 2).mean(axis=1)
        self.vectors[used] = own - rate * pull / np.sqrt(self.seen[used])[:, None]
        self.layer -= (0.1 * rate * mean.T @ p).astype(np.float32)
        self.bias -= 0.1 * rate * p.sum(axis=0).astype(np.float32)

    def log_odds(self) -> np.ndarray:
        """What each n-gram adds to a passage's log-odds before averaging; bucket 0 stands for none."""
        table = self.vectors @ (self.layer[:, 1] - self.layer[:, 0])
        table[0] = 0
        return table.astype(np.float32)


def worst_passages(texts: list[bytes | None], table: np.ndarray) -> np.ndarray:
    """Each text's highest average of ``table`` over a passage, where a new passage begins every half passage."""
    grams, begins, first = passages(texts, PASSAGE // 2)
    total = np.add.reduceat(table[grams.index].sum(axis=0, dtype=np.float64), begins)
    count = np.add.reduceat((grams.index > 0).sum(axis=0), begins)
    last = np.append(first[1:], len(begins)) - 1
    goes_on = np.ones(len(begins), bool)
    goes_on[last] = False
    mean = (total + np.where(goes_on, np.roll(total, -1), 0)) / np.maximum(1, count + np.where(goes_on, np.roll(count, -1), 0))
    mean[last[last > first]] = -np.inf  # the passage before it holds these words
    return np.maximum.reduceat(mean, first)


def worst_of_all(texts: list[bytes | None], table: np.ndarray) -> np.ndarray:
    """Each text's highest passage average, with the texts taken in runs of bounded size."""
    worst = np.full(len(texts), -np.inf)
    for places, part in runs(texts):
        np.maximum.at(worst, places, worst_passages(part, table))
    return worst


def fit(texts: list[bytes], toxic: list[int], share: float, seed: int = 5) -> dict:
    """Train on labelled texts; ``share`` is the share of toxic texts in the corpus.

    Only some passages of a toxic text are toxic, so after a first fit the toxic texts keep just the passages
    that stand out from all clean ones, and the network is fitted again. A fifth of the texts is left out of
    both fits and sets the scale between a text's worst passage and its probability.
    """
    rng = np.random.default_rng(seed)
    toxic = np.array(toxic, int)
    held = np.arange(len(texts)) % 5 == 0
    bags, labels = [], []
    for text, y in ((t, y) for t, y, h in zip(texts, toxic, held) if not h):
        grams, begins, _ = passages([text])
        for part in np.split(grams.index, begins[1:], axis=1):
            part = part[part > 0]
            if len(part):
                bags.append(part)
                labels.append(y)
    labels = np.array(labels, int)
    table = np.zeros(BUCKETS, np.float32)
    for _ in range(2):
        rows = np.arange(len(bags))
        if table.any():
            value = np.array([table[b].mean() for b in bags])
            limit = np.quantile(value[labels == 0], 0.999) if (labels == 0).any() else 0
            rows = rows[(labels == 0) | (value > limit)]
        network = Network(seed)
        rows = rng.permutation(rows)
        for epoch in range(3):
            rng.shuffle(rows)
            for a in range(0, len(rows), 256):
                batch = rows[a:a + 256]
                network.step([bags[i] for i in batch], labels[batch], 0.3 / (1 + epoch))
        table = network.log_odds()
    value = worst_of_all(texts, table)
    return {"table": table, "scale": _scale(value[held], toxic[held], share)}


def _scale(value: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float, float]:
    """(centre, slope, offset) of the logistic curve from a worst passage's average to a probability."""
    if len(set(toxic)) < 2:
        return 0.0, 0.0, float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    centre, spread = float(value.mean()), float(value.std()) or 1.0
    z = (value - centre) / spread
    weight = np.where(toxic == 1, share / toxic.sum(), (1 - share) / (1 - toxic).sum())
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * z + offset, -30, 30)))
        g = np.array([(weight * (p - toxic) * z).sum() + 1e-3 * slope, (weight * (p - toxic)).sum()])
        c = weight * p * (1 - p) + 1e-9
        h = np.array([[(c * z * z).sum() + 1e-3, (c * z).sum()], [(c * z).sum(), c.sum() + 1e-6]])
        slope, offset = np.array([slope, offset]) - np.clip(np.linalg.solve(h, g), -1, 1)
    return centre, float(slope / spread), float(offset)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", rows: int = SAMPLE_ROWS) -> dict:
    """Fit on about ``rows`` labelled documents of either class, chosen by the hash of their id.

    NULL texts and labels teach nothing; of several labels for one id the highest counts.
    """
    chosen = labelled_sample(labels, id_column, label_column, rows)
    sample = (docs.select(id_column, F.col(text_column).cast("binary").alias("text"))
              .join(F.broadcast(chosen), id_column).filter("text IS NOT NULL")
              .select("text", F.col(label_column).cast("int").alias("toxic")).orderBy(F.xxhash64("text")).collect())
    share = labels.agg(F.avg(F.col(label_column).cast("double"))).first()[0]
    return fit([bytes(r.text) for r in sample], [r.toxic for r in sample], share or 0.0)


def score(docs: DataFrame, model: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``score`` (0 to 1), the probability that the text is toxic.

    NULL and empty texts, and texts without letters, score as a passage without any known n-gram.
    """
    table, (centre, slope, offset) = model["table"], model["scale"]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = slope * (worst_of_all(batch.column("text").to_pylist(), table) - centre) + offset
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], ["id", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_column)
