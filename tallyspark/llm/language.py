"""Language identification in two steps: the language family, then the language within the family.

Both steps vote among one-versus-one linear support vector machines over character n-gram frequencies, so
the machines that part closely related languages are trained on those languages alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.grams import Grams, runs

SIZES = range(1, 4)
BUCKETS = 4096
SAMPLE_ROWS = 800  # distinct labelled texts collected per language, the bound of the training set

# Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "bg", "sr"),
}


def frequencies(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: the share of each n-gram bucket."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for i, text in enumerate(texts):
        counts = np.bincount(Grams([text], SIZES, BUCKETS).index.ravel(), minlength=BUCKETS)
        counts[0] = 0
        out[i] = counts / max(1, counts.sum())
    return out


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (bias last) of a linear SVM with squared hinge loss for y of -1 and 1; classes weigh the same."""
    x = np.hstack([x, np.full((len(x), 1), 0.1, np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 0.5 / (penalty + (share * (x * x).sum(axis=1)).sum())
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (share * slack * y) @ x)
        ahead, w = new + step / (step + 3) * (new - w), new
    w[-1] *= 0.1
    return w


def one_versus_one(x: np.ndarray, labels: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """A machine for each pair of labels; positive values speak for the second."""
    machines = {}
    for a, b in combinations(sorted(set(labels)), 2):
        rows = (labels == a) | (labels == b)
        machines[a, b] = fit_machine(x[rows] * 30, np.where(labels[rows] == b, 1, -1).astype(np.float32))
        machines[a, b][:-1] *= 30
    return machines


def fit(texts: list[bytes], langs: list[str]) -> dict:
    """The hierarchy: machines between families, and for each family those between its languages."""
    family = {lang: name for name, members in FAMILIES.items() for lang in members}
    langs = np.array(langs, object)
    families = np.array([family.get(lang, lang) for lang in langs], object)
    x = frequencies(texts)
    return {"": one_versus_one(x, families), "families": sorted(set(families)),
            **{("in", f): one_versus_one(x[families == f], langs[families == f]) for f in set(families)},
            **{("of", f): sorted(set(langs[families == f])) for f in set(families)}}


def _vote(machines: dict, values: dict, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the winning name per text, by votes and then by margin, and its mean probability."""
    n = len(next(iter(values.values()))) if values else 0
    total = np.zeros((n, len(names)))
    for a, b in machines:
        p = 1 / (1 + np.exp(-4 * np.clip(values[a, b], -8, 8)))
        total[:, names.index(a)] += 1 - p
        total[:, names.index(b)] += p
    best = total.argmax(axis=1)
    return best, total.max(axis=1) / max(1, len(names) - 1)


def _predict(model: dict):
    machines = {("", *k): w for k, w in model[""].items()}
    for f in model["families"]:
        machines |= {(f, *k): w for k, w in model["in", f].items()}
    tables = {key: np.append(0, w[1:-1]).astype(np.float32) for key, w in machines.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            some, value = np.zeros(n), {key: np.zeros(n) for key in machines}
            for places, texts in runs(batch.column("text").to_pylist()):
                grams = Grams(texts, SIZES, BUCKETS)
                np.add.at(some, places, np.add.reduceat((grams.index > 0).sum(axis=0), grams.begins))
                for key, table in tables.items():
                    np.add.at(value[key], places, np.add.reduceat(table[grams.index].sum(axis=0), grams.begins))
            value = {key: v / np.maximum(1, some) + machines[key][-1] for key, v in value.items()}

            def decide(level: str, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
                own = {k[1:]: v for k, v in value.items() if k[0] == level}
                return _vote(own, own, names) if own else (np.zeros(n, int), np.ones(n))

            family, sure = decide("", model["families"])
            lang, score = np.empty(n, object), np.zeros(n)
            for i, f in enumerate(model["families"]):
                inner, p = decide(f, model["of", f])
                rows = family == i
                lang[rows] = np.array(model["of", f], object)[inner[rows]]
                score[rows] = (sure * p)[rows]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lettered"), pa.array(lang, pa.string()),
                                              pa.array(np.clip(score, 0, 1))], ["id", "lettered", "lang", "score"])
    return run


def train(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", rows: int = SAMPLE_ROWS) -> dict:
    """Fit the machines on about ``rows`` distinct texts per language, chosen by their hash.

    Rows without a language or without a letter teach nothing, and repeated rows count once.
    """
    known = (docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
             .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    counts = known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    chance = F.pmod(F.xxhash64(F.lit(3), "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = (known.join(F.broadcast(counts), "lang").filter(chance * F.col("count") < rows)
              .select(F.col("text").cast("binary").alias("text"), "lang")
              .distinct().orderBy(F.xxhash64("text")).collect())
    return fit([bytes(r.text) for r in sample], [r.lang for r in sample])


def predict(docs: DataFrame, model: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred`` and ``score`` (0 to 1).

    Texts that are NULL or hold no letter are ``und`` with score 0, as is every text if the model has seen
    no language.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"),
                       F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    id_type = rows.schema["id"].dataType.simpleString()
    if model["families"]:
        rows = rows.mapInArrow(_predict(model), f"id {id_type}, lettered boolean, lang string, score double")
    else:
        rows = rows.select("id", F.lit(False).alias("lettered"), F.lit("").alias("lang"), F.lit(0.0).alias("score"))
    return rows.select(F.col("id").alias(id_column), F.when(F.col("lettered"), F.col("lang")).otherwise("und").alias("lang_pred"),
                       F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
