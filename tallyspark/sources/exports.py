"""Delimited text exports of the critical-stock report: decode, split, repair and type.

An export file holds one header line of 23 ``~``-separated names, a ruler of dashes, the data rows,
blank lines and a ``(N rows affected)`` footer, in Latin-1. Item names may contain the delimiter
(too many fields), rows may be short, and numbers may carry thousands commas, padding, ``-`` or the
word ``NULL``. Everything here is a per-row expression on Spark columns: files are read in
parallel and never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform, parse_spec

SEPARATOR = "~"
ENCODING = "ISO-8859-1"
# Column names of the export header, in file order.
EXPORT_HEADER = [
    "codigo", "codigo_secundario", "articulo", "cliente", "UIO_MP", "UIO_PT", "UIO_PROD", "GYE_PT",
    "GYE_MP", "UIO_CONS", "UIO_MAT", "uio_total", "gye_total", "stock", "consumo", "consumo_diario",
    "tiempo_entrega", "nivel_minimo", "cantidad_reorden", "dias_inventario", "dias_objetivo", "cumple",
    "estado",
]
WIDTH = len(EXPORT_HEADER)
TEXT_INDEX = 2  # the item name, the one free-text field that may contain the delimiter
TEXT_COLUMNS = [(0, "item_code"), (1, "secondary_code"), (2, "item_name"), (3, "customer"), (22, "status")]
NUMERIC_COLUMNS = [(i, name.lower()) for i, name in enumerate(EXPORT_HEADER[4:21], start=4)]
FLAG_INDEX, FLAG_COLUMN = 21, "meets_target"

TYPED_SPEC = ("file_name string, line_no bigint, item_code string, secondary_code string, item_name string, "
              "customer string, " + ", ".join(f"{n} double" for _, n in NUMERIC_COLUMNS)
              + ", meets_target int, status string, parse_errors array<string>")


def read_export_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Export files as ``(file_name, line_no, raw)`` rows, one per line, bytes kept undecoded.

    ``line_no`` counts from 1 within each file. The whole-file reader keeps the line order a
    text reader would lose; each file is one row, so this suits report-sized files.
    """
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    # Latin-1 maps every byte to one character, so splitting the decoded text and encoding each
    # line again gives back the line's exact bytes.
    lines = F.split(F.decode(F.col("content"), ENCODING), r"\r?\n", -1)
    rows = files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.posexplode(lines).alias("pos", "text"))
    rows = rows.filter(~((F.col("text") == "") & (F.col("pos") == F.size(lines) - 1)))
    return rows.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                       F.encode("text", ENCODING).alias("raw"))


def decoded(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text", F.decode(F.col("raw"), ENCODING))


def is_noise(text: Column, header: Sequence[str] = EXPORT_HEADER, sep: str = SEPARATOR) -> Column:
    """Blank lines, rulers, ``(N rows affected)`` footers and repeated header lines."""
    return (F.regexp_like(text, F.lit(r"^\s*$"))
            | F.regexp_like(text, F.lit(r"^[-~ ]+$"))
            | F.regexp_like(text, F.lit(r"^\s*\(\d+ rows? affected\)\s*$"))
            | (text == F.lit(sep.join(header))))


def read_delimited_export(lines: DataFrame, header: Sequence[str] = EXPORT_HEADER,
                          sep: str = SEPARATOR) -> DataFrame:
    """Data lines split on every separator (empty fields kept, no trimming, no quoting)."""
    d = decoded(lines)
    out = d.filter(~is_noise(F.col("text"), header, sep)).withColumn(
        "fields", F.split(F.col("text"), _regex_literal(sep), -1))
    return out.select("file_name", "line_no", "fields")


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def repair_split_rows(rows: DataFrame, width: int = WIDTH, text_index: int = TEXT_INDEX) -> DataFrame:
    """Give every row exactly ``width`` fields.

    A row with too many fields keeps its first ``text_index`` fields, joins all middle fragments
    with one space into the text field, and keeps its last ``width - text_index - 1`` fields. A
    short row is padded with empty strings.
    """
    f, n = F.col("fields"), F.size("fields")
    tail = width - text_index - 1
    middle = F.array_join(F.slice(f, text_index + 1, n - text_index - tail), " ")
    joined = F.concat(F.slice(f, 1, text_index), F.array(middle), F.slice(f, n - tail + 1, tail))
    padded = F.concat(f, F.array_repeat(F.lit(""), F.lit(width) - n))
    return rows.withColumn("fields", F.when(n > width, joined).when(n < width, padded).otherwise(f))


# What counts as a number; a cast alone would also take "5d", "NaN" and hexadecimal.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(cell: Column) -> tuple[Column, Column]:
    """(value, unreadable) of a numeric cell: white space and commas removed, empty or '-' is 0."""
    clean = F.regexp_replace(cell, r"[\s,]", "")
    blank = (clean == "") | (clean == "-")
    value = F.when(blank, F.lit(0.0)).when(clean.rlike(DECIMAL), clean.try_cast("double"))
    return value, value.isNull()


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def coerce_export_columns(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed export rows; unreadable cells become NULL and are listed as ``column:text``.

    ``keep`` names extra input columns to carry through unchanged.
    """
    f = F.col("fields")
    cols, errors = [], []
    for i, name in TEXT_COLUMNS:
        cols.append(_strip(f[i]).alias(name))
    for i, name in NUMERIC_COLUMNS:
        value, bad = _number(f[i])
        cols.append(value.alias(name))
        errors.append(F.when(bad, F.concat(F.lit(name + ":"), f[i])))
    flag, bad_flag = _number(f[FLAG_INDEX])
    cols.append(F.when(~bad_flag, F.when(F.floor(flag) == 1, 1).otherwise(0)).alias(FLAG_COLUMN))
    errors.append(F.when(bad_flag, F.concat(F.lit(FLAG_COLUMN + ":"), f[FLAG_INDEX])))
    parse_errors = F.filter(F.array(*errors), lambda e: e.isNotNull()).alias("parse_errors")
    typed = rows.select("file_name", "line_no", *cols, parse_errors, *keep)
    return typed.select(*[F.col(n).cast(t).alias(n) for n, t in parse_spec(TYPED_SPEC)], *keep)


def typed_export(lines: DataFrame) -> DataFrame:
    """Decode, drop noise, repair and type export lines in one pass."""
    return coerce_export_columns(repair_split_rows(read_delimited_export(lines)))


def export_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: data rows, repaired rows, rows with bad cells and traffic-light counts."""
    rows = read_delimited_export(lines).withColumn("_repaired", F.size("fields") != WIDTH)
    per_row = coerce_export_columns(repair_split_rows(rows), keep=["_repaired"])
    status = F.lower(F.col("status"))
    stats = per_row.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if("_repaired").alias("repaired"),
        F.count_if(F.size("parse_errors") > 0).alias("bad_rows"),
        F.count_if(status == "verde").alias("verde"), F.count_if(status == "amarillo").alias("amarillo"),
        F.count_if(status == "rojo").alias("rojo"))
    files = lines.select("file_name").distinct()
    out = files.join(stats, "file_name", "left").fillna(0, ["data_rows", "repaired", "bad_rows", "verde",
                                                             "amarillo", "rojo"])
    return conform(out, "file_name string, data_rows bigint, repaired bigint, bad_rows bigint, verde bigint, "
                        "amarillo bigint, rojo bigint")
