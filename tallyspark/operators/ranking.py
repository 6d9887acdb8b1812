"""Latest row per key without a window.

A window ``row_number() = 1`` sends every row of a key to one task; a key holding a third of all
rows then becomes a third of the job in one task. Taking ``max(struct(order keys..., payload...))``
instead is an ordinary aggregate: each map task reduces its rows to one per key before the shuffle,
so a hot key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order`` (all descending).

    ``order`` columns are compared left to right, NULL lowest; ``payload`` columns travel with the
    winning row. Output columns: ``keys``, then ``order`` and ``payload`` (each once).
    """
    fields = list(dict.fromkeys([*order, *payload]))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])
