"""Document operators: current header version, de-duplicated lines, lines of live documents.

Headers arrive as change records: every row is a version of a document and the one with the
latest ``updated_at`` is its current state. Lines repeat exactly; a ``(doc_id, line_num)`` pair
identifies a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_COLUMNS = ["doc_id", "obj_type", "doc_num", "series", "doc_date", "canceled", "doc_status",
                  "indicator", "partner_code", "partner_name", "comments", "created_at", "updated_at"]

DELIVERY, RECEIPT, ISSUE = 15, 59, 60


# Types an aggregation buffer holds in place; aggregates over only these can run as hash aggregates.
_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FIXED_WIDTH) or (isinstance(dtype, T.DecimalType) and dtype.precision <= 18)


def current_headers(headers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``doc_id``: the version with the greatest ``updated_at``.

    An aggregate rather than a window, so each map task keeps only its newest version per document
    before the shuffle (a partial aggregate). When every wanted column has a fixed-width type, each
    is taken with ``max_by(column, updated_at)``, which Spark runs as a hash aggregate; versions that
    share ``updated_at`` are copies, so all columns come from the same version. Otherwise the
    columns travel in a ``max`` over a struct led by ``updated_at`` (a sort-based aggregate).
    """
    cols = [c for c in (columns or HEADER_COLUMNS) if c not in ("doc_id", "updated_at")]
    types = {f.name: f.dataType for f in headers.schema.fields}
    if all(_fixed_width(types[c]) for c in cols):
        return headers.groupBy("doc_id").agg(*[F.max_by(c, "updated_at").alias(c) for c in cols],
                                             F.max("updated_at").alias("updated_at"))
    latest = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in cols])).alias("v")
    return (headers.groupBy("doc_id").agg(latest)
            .select("doc_id", *[F.col(f"v.{c}").alias(c) for c in cols],
                    F.col("v.updated_at").alias("updated_at")))


def live_headers(headers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current versions that are not cancelled (``canceled = 'N'``), without the ``canceled`` column.

    The flag is reduced to a boolean before the aggregate, so it does not force the sort-based one.
    """
    cols = [c for c in (columns or HEADER_COLUMNS) if c not in ("doc_id", "updated_at", "canceled")]
    flagged = headers.withColumn("_live", F.col("canceled") == "N")
    return current_headers(flagged, [*cols, "_live"]).filter(F.col("_live")).drop("_live")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop exact repeats; rows sharing ``(doc_id, line_num)`` are copies of one line."""
    return lines.dropDuplicates(["doc_id", "line_num"])


def live_lines(headers: DataFrame, lines: DataFrame, obj_types: Sequence[int] | None = None,
               header_columns: Sequence[str] = ("doc_num", "doc_date"),
               header_filter=None, filter_columns: Sequence[str] = (),
               line_columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct lines of the given types whose current header exists and is not cancelled.

    ``header_filter`` is applied to the current header version (for example a date range), which
    is the version a report must judge; ``filter_columns`` are header columns it needs that are
    not carried into the result. Lines without a header drop out in the inner join.

    With ``line_columns`` only those line columns (plus the key and type) are kept, and repeats are
    removed with ``distinct()`` on that projection -- a hash aggregate over just the needed columns,
    valid because rows sharing ``(doc_id, line_num)`` are copies. Without it every column is kept.
    """
    # Gathered by document first, the lines meet both the removal of repeats and the join below.
    ln = lines
    if obj_types is not None:
        ln = ln.filter(F.col("obj_type").isin(list(obj_types)))
    if line_columns is not None:
        ln = ln.select(*dict.fromkeys(["doc_id", "line_num", "obj_type", *line_columns]))
        ln = ln.repartition("doc_id").distinct()
    else:
        ln = distinct_lines(ln.repartition("doc_id"))
    hdr = live_headers(headers, list(dict.fromkeys([*header_columns, *filter_columns])))
    if header_filter is not None:
        hdr = hdr.filter(header_filter)
    hdr = hdr.select("doc_id", *header_columns)
    return ln.join(hdr, "doc_id", "inner")
