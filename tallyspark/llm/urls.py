"""URL filter rules applied by a sort-merge range join.

A host is keyed by its labels in reverse (``com.example.www.``), so a host and all its subdomains lie side
by side in sort order and a rule covers one interval. Rules and urls are sorted together; each task sweeps
its range once and keeps a stack of the rule hosts whose intervals are open. Intervals are nested or apart,
so the stack is never deeper than a host has labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import ascii_lower, stored


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a dot; empty for an empty host."""
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    return F.when(host == "", F.lit("")).otherwise(key)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, stack = None, []
    for batch in batches:
        found = []
        for row in batch.select(["part", "key", "path", "rule", "verdict"]).to_pylist():
            if row["part"] != part:
                part, stack = row["part"], []
            key, path = row["key"], row["path"]
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if row["rule"] is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                stack[-1][1][path] = (row["rule"], row["verdict"])
                stack[-1][2].add(len(path))
                found.append((None, None))
                continue
            best = max(((len(rules[path[:n]][0]), rules[path[:n]]) for _, rules, lengths in stack
                        for n in lengths if path[:n] in rules), default=(0, (None, None)))
            found.append(best[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array([f[k] for f in found], pa.string()) for k in (0, 1)),
             batch.column("rule").is_valid()], ["row", "rule", "verdict", "is_rule"])


def apply_rules(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits urls of its host and all
    subdomains whose path begins with the rule's path; of several the longest wins. Urls that no rule fits,
    NULL and malformed ones included, get a NULL rule and the verdict ``default``. Of rules with the same
    host and path the alphabetically last verdict counts. Existing columns of these four names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"))
    url = F.col("row")[url_column]
    urls = rows.select("row", host_key(host_of(url)).alias("key"), path_of(url).alias("path"),
                       F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    host = ascii_lower(F.col("host"))
    ruled = (rules.groupBy(host.alias("host"), F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
             .select(F.lit(None).cast(urls.schema["row"].dataType).alias("row"), host_key(F.col("host")).alias("key"),
                     "path", F.concat("host", "path").alias("rule"), "verdict"))

    # Equal keys and paths may be many; the hash lets range bounds fall between them, but never before their rule.
    ranged = stored(urls.unionByName(ruled).repartitionByRange("key", "path", F.col("rule").isNull(), F.xxhash64("row"))
                    .withColumn("part", F.spark_partition_id()), "urls")
    # Rules of earlier ranges that are still open where a range begins: those of its first key's parents.
    first = ranged.groupBy("part").agg(F.min("key").alias("first"))
    labels = F.split("first", r"\.")
    parents = first.select("part", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("key"))
    carried = ruled.join(parents.distinct(), "key").select(ranged.columns)
    swept = (ranged.unionByName(carried).repartition("part")
             .sortWithinPartitions("part", "key", F.col("rule").isNull())
             .mapInArrow(_sweep, f"row {urls.schema['row'].dataType.simpleString()}, rule string, verdict string,"
                                 " is_rule boolean").filter("NOT is_rule"))
    return swept.select("row.*", host_of(url).alias("host"), path_of(url).alias("path"), "rule",
                        F.coalesce("verdict", F.lit(default)).alias("verdict"))
