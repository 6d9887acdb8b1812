"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact verification.

1. Every text becomes its set of word shingles, a MinHash signature and band keys. Texts with the same
   set are one *node* from here on, however many copies there are.
2. Nodes that share a band key are candidates. Their signatures are compared batch by batch; after each
   batch a pair is dropped once the posterior probability that its similarity reaches the threshold is
   below ``MISS``. Each bucket reports a spanning forest of the surviving pairs, never the pairs, and the
   forests join into clusters.
3. Within a cluster the full shingle sets are intersected and pairs at or above the threshold become
   links, again reported as a spanning forest. Components of these links are the result.

In large buckets and clusters every node first meets one leader. Nodes like it need no comparison among each
other; the rest is compared with all nodes, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.bloom import filter_table, mark, matching
from tallyspark.llm.common import stored
from tallyspark.llm.components import connected_components
from tallyspark.llm.hashing import mix, powers, shingle_sets, text_chunks

SHINGLE = 5
PERCENT = 85       # similarity that links two documents, in hundredths, unless the caller sets another
UNSEEN = 5e-5      # chance that a pair at the threshold shares no band
VALUES = 126       # signature values that the bands may use
BATCH = 18         # signature values compared between two looks at the posterior
MISS = 1e-4        # chance of pruning a pair that does reach the threshold, per look
BLOCK_NODES = 1024
BLOCK_SHINGLES = 1_000_000


def banding(percent: int) -> tuple[int, int]:
    """(bands, rows): the most rows a band for which VALUES suffice to find pairs at the threshold."""
    t = min(percent, 99) / 100
    choices = [(math.ceil(math.log(UNSEEN) / math.log1p(-t**rows)), rows) for rows in range(1, 21)]
    return max((c for c in choices if c[0] * c[1] <= VALUES), key=lambda c: c[1], default=choices[0])


def _functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    scale = mix(powers(count + 1)[1:]) | np.uint64(1)
    return scale, mix(scale)


def signature(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The minimum of each hash function over a set."""
    scale, shift = functions
    out = np.full(len(scale), 2**64 - 1, np.uint64)
    for a in range(0, len(shingles), 4096):
        part = shingles[a:a + 4096]
        np.minimum(out, (part * scale[:, None] + shift[:, None]).min(axis=1), out=out)
    return out


def _features(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    bands, rows = banding(percent)
    row_weight, functions = _functions(rows)[0], _functions(bands * rows)
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            sets = list(shingle_sets(data, offsets, SHINGLE))
            sizes = np.array([len(s) for s in sets], np.int64)
            nodes = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            minima = np.array([signature(s, functions) for s in sets], np.uint64)
            keys = mix((minima.reshape(len(sets), bands, rows) * row_weight).sum(axis=2, dtype=np.uint64)
                       + np.arange(bands, dtype=np.uint64))
            short = mix(minima).astype(np.uint16)
            ends = np.arange(0, len(sets) * bands + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(sets)), batch.column(2).slice(first, len(sets)), pa.array(sizes), pa.array(nodes.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel())),
                pa.array([x.tobytes() for x in short], pa.binary())],
                ["id", "digest", "n_shingles", "node", "bands", "signature"])


def needed_matches(compared: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """Fewest matches among ``compared`` signature values that keep a pair.

    With a uniform prior the similarity's posterior is Beta(matches + 1, misses + 1), and its tail above
    the threshold t equals P(Binomial(compared + 1, t) <= matches).
    """
    t, tail = percent / 100, 0.0
    for matches in range(compared + 1):
        tail += math.comb(compared + 1, matches) * t**matches * (1 - t)**(compared + 1 - matches)
        if tail >= miss:
            return matches
    return compared


def match_limits(percent: int) -> dict[int, int]:
    """The fewest matches that keep a pair, for each number of signature values at which pairs are looked at."""
    bands, rows = banding(percent)
    return {n: needed_matches(n, percent) for n in [*range(BATCH, bands * rows, BATCH), bands * rows]}


def surviving_pairs(marks: np.ndarray, limits: dict[int, int], split: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signatures that are never pruned: all pairs of rows, or only those across ``split``.

    The first batch is compared for every pair, each later one only for the pairs still in.
    """
    left, right = (marks[:split], marks[split:]) if split else (marks, marks)
    matches = np.zeros((len(left), len(right)), np.uint8)
    first = min(BATCH, left.shape[1])
    for k in range(first):
        matches += left[:, k, None] == right[None, :, k]
    possible = matches >= limits[first]
    i, j = np.nonzero(possible if split else np.triu(possible, 1))
    count = matches[i, j].astype(np.int16)
    for done in range(BATCH, left.shape[1], BATCH):
        for a in range(0, len(i), 100_000):
            part = slice(a, a + 100_000)
            count[part] += (left[i[part], done:done + BATCH] == right[j[part], done:done + BATCH]).sum(axis=1)
        keep = count >= limits[min(done + BATCH, left.shape[1])]
        i, j, count = i[keep], j[keep], count[keep]
    return i, j + split


def _survive(marks: np.ndarray, others: np.ndarray, limits: dict[int, int]) -> list[bool]:
    """Whether the pair of each row's signatures is never pruned."""
    same = np.cumsum(marks == others, axis=1)
    return np.all([same[:, n - 1] >= least for n, least in limits.items()], axis=0).tolist()


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked_pairs(sets: list[np.ndarray], split: int, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets at or above the threshold, by exact intersection: all, or those across ``split``."""
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))], [0, 0]])
        common += common.T
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        values, place, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen[place] > 1
        owner, place = owner[shared], (np.cumsum(seen > 1) - 1)[place[shared]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        total = int((seen > 1).sum())
        for a in range(0, total, 4096):
            lo, hi = np.searchsorted(place, [a, a + 4096])
            has = np.zeros((len(sets), min(4096, total - a)), np.float32)
            has[owner[lo:hi], place[lo:hi] - a] = 1
            common += has @ has.T
    common = np.rint(common).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if split:
        linked[:split, :split] = linked[split:, split:] = False
    return np.nonzero(np.triu(linked, 1))


def forest(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """(node, smallest node of its component) for the pairs, without the roots themselves."""
    order = np.argsort(nodes, kind="stable")
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    label = np.arange(len(nodes))
    a, b = rank[i], rank[j]
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    ranked = nodes[order]
    return [(int(ranked[x]), int(ranked[y])) for x, y in enumerate(label) if x != y]


def _by_group(work: Callable[[pa.Table], list[tuple[int, int]]]) -> Callable:
    """Run ``work`` on each run of equal ``part`` values of a partition sorted by it, yielding its links."""

    def links(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["x", "y"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        found: list[tuple[int, int]] = []
        for batch in batches:
            part = batch.column("part").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if held and held[-1].column("part")[0].as_py() != part[a]:
                    found += work(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
            if len(found) > 10_000:
                yield links(found)
                found = []
        if held:
            found += work(pa.Table.from_batches(held))
        yield links(found)

    return run


def _halves(table: pa.Table) -> tuple[pa.Table, int]:
    """Rows ordered by block, and where the second block begins (0 if there is one block only)."""
    if table["block"][0].as_py() == table["block"][-1].as_py() and table.num_rows < 3:
        return table, 0
    table = table.sort_by("block")
    block = table["block"].to_numpy()
    return table, int(np.searchsorted(block, block[0], "right")) % len(block)


def _marks(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _sets(column: pa.Array) -> list[np.ndarray]:
    return [s for _, data, offsets in text_chunks(column) for s in shingle_sets(data, offsets, SHINGLE)]


def _candidate_links(table: pa.Table, limits: dict[int, int]) -> list[tuple[int, int]]:
    table, split = _halves(table)
    nodes = table["node"].to_numpy()
    return forest(nodes, *surviving_pairs(_marks(table["signature"]), limits, split))


def _exact_links(table: pa.Table, percent: int) -> list[tuple[int, int]]:
    table, split = _halves(table)
    nodes = table["node"].to_numpy()
    return forest(nodes, *linked_pairs(_sets(table["text"].combine_chunks()), split, percent))


def _beside_leader(close: Callable[[pa.Table], list[bool]]) -> Callable:
    """Add to each row of a batch whether it is linked with its group's leader."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(close(part), pa.bool_())], [*part.schema.names[:-1], "close"])
    return run


def _links(rows: DataFrame, group: str, weight: str, limit: int, item: str, close: Callable[[pa.Table], list[bool]],
           work: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """(x, y): links that join the similar nodes of each group into components.

    A group whose ``weight`` stays below ``limit`` is compared as a whole. In a larger one every node is first
    compared with one leader. Those linked with it are in one component, so only pairs with at least one of the
    others are left; both are dealt out in blocks. A group of near copies thus costs one comparison a node.
    """
    def linked(dealt: DataFrame) -> DataFrame:
        return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(_by_group(work), "x long, y long")

    rows = stored(rows.select(group, "node", item, F.expr(weight).cast("long").alias("weight")), "group-members")
    large = stored(rows.groupBy(group).agg(F.sum("weight").alias("total"), F.min("node").alias("leader"), F.min_by(item, "node").alias("led_by"))
                   .filter(F.col("total") > limit), "large-groups")
    small = rows.join(large.select(group), group, "left_anti").select("node", item, F.lit(0).alias("block"), F.xxhash64(group).alias("part"))
    if large.isEmpty():
        return linked(small)
    met = rows.join(large, group).select(group, "node", item, "weight", "leader", F.ceil(F.col("total") / limit).alias("blocks"), "led_by")
    kind = met.schema["led_by"].dataType.simpleString()
    met = stored(met.mapInArrow(_beside_leader(close), f"{group} long, node long, {item} {kind}, weight long, leader long, blocks long, close boolean"), "met-leaders")
    others = met.filter("NOT close")
    turns = others.groupBy(group).agg(F.ceil(F.sum("weight") / limit).alias("turns"))
    place = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    everyone = met.join(turns, group).select("*", place("blocks").alias("a"), F.explode(F.expr("sequence(0L, turns - 1)")).alias("b"), F.lit(0).alias("block"))
    against = others.join(turns, group).select("*", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("a"), place("turns").alias("b"), F.lit(1).alias("block"))
    dealt = everyone.unionByName(against).select("node", item, "block", F.xxhash64(group, "a", "b").alias("part"))
    return linked(small.unionByName(dealt)).unionByName(met.filter("close").select(F.col("leader").alias("x"), F.col("node").alias("y")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links of similarity ``percent`` / 100 or more, and
    ``kept`` marks that document. NULL texts and texts without words have no shingles, link with nothing
    and are kept. Rows repeated with the same id fall into the same component.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"),
                        F.xxhash64(text_column).alias("digest"))
    id_type = texts.schema["id"].dataType.simpleString()
    features = stored(texts.mapInArrow(
        lambda batches: _features(batches, percent), f"id {id_type}, digest long, n_shingles long, node long, bands array<long>, signature binary"), "shingles")
    some = features.filter("n_shingles > 0")

    # Band keys shared by different nodes; of keys with the same members one is enough.
    banded = some.select(F.explode("bands").alias("key"), "node")
    buckets = stored(
        banded.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                  F.sum(F.pmod(F.xxhash64("node"), F.lit(1 << 28))).alias("all"))
        .filter("low != high").groupBy("low", "high", "all").agg(F.min("key").alias("key")).select("key"), "buckets")
    members = stored(matching(banded, "key", buckets).join(buckets, "key").distinct(), "members")
    marks = matching(some, "node", members).groupBy("node").agg(F.first("signature").alias("signature"))
    limits = match_limits(percent)
    clusters = connected_components(
        _links(members.join(marks, "node"), "key", "1", BLOCK_NODES, "signature",
               lambda rows: _survive(_marks(rows["signature"]), _marks(rows["led_by"]), limits),
               lambda table: _candidate_links(table, limits)))

    # One text for each node of a cluster; an id alone may stand for several texts.
    one = stored(some.join(clusters, "node").groupBy("node", "root", "n_shingles")
                 .agg(F.min(F.struct("digest", "id")).alias("one"))
                 .select("node", "root", "n_shingles", "one.digest", F.col("one.id").alias("one_id")), "clusters")
    full = (matching(texts, "digest", one).join(one, "digest").filter(F.col("id").eqNullSafe(F.col("one_id")))
            .groupBy("node", "root", "n_shingles").agg(F.first("text").alias("text")))
    links = _links(full, "root", "n_shingles", BLOCK_SHINGLES, "text",
                   lambda rows: [_similar(a, b, percent) for a, b in zip(_sets(rows["text"]), _sets(rows["led_by"]))],
                   lambda table: _exact_links(table, percent))
    roots = connected_components(links)

    rooted = (features.select("id", "n_shingles", "node").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    first = rooted.filter("n_shingles > 0").groupBy("root").agg(F.min("id").alias("first_id"))
    joined = rooted.join(first, "root", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                         F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a smaller id.

    Rows repeated with the same id stay together: remove exact duplicates first.
    """
    dropped = stored(near_duplicates(docs, id_column, text_column, percent).filter("NOT kept")
                     .select(F.col(id_column).alias("dropped_id")).distinct(), "dropped")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    hashed = rows.withColumn("h", F.xxhash64(F.col("row")[id_column]))
    marked = mark(hashed, filter_table(dropped.select(F.xxhash64("dropped_id").alias("h"))))
    checked = marked.filter("maybe").join(dropped, F.col("row")[id_column] == F.col("dropped_id"), "left_anti")
    return marked.filter("NOT maybe").select("row.*").unionByName(checked.select("row.*"))
