"""Column expressions shared by the reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence type labels of the user reports: S is a professional licence, H a limited one.
LICENSE_LABELS = {"S": "Professional", "H": "Limited"}
# Longer labels of the per-code licence summary.
LICENSE_SUMMARY_LABELS = {"S": "Professional (Completa)", "H": "Limited (Limitada)"}
OTHER_LICENSE = "Otro"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(code: Column | str, labels: dict, default: str | None) -> Column:
    """Map exact code values to labels, anything else (NULL included) to ``default``."""
    code = col_or_name(code)
    expr = None
    for value, label in labels.items():
        expr = (F.when(code == F.lit(value), F.lit(label)) if expr is None
                else expr.when(code == F.lit(value), F.lit(label)))
    return expr.otherwise(F.lit(default))


def license_label(code: Column | str = "license_code") -> Column:
    return decode(code, LICENSE_LABELS, OTHER_LICENSE)


def superuser_label(flag: Column | str = "superuser") -> Column:
    return F.when(col_or_name(flag) == "Y", F.lit("Sí")).otherwise(F.lit("No"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (positive when ``end`` is later)."""
    return F.datediff(col_or_name(end), col_or_name(start))


def branch_of(warehouse: Column | str = "warehouse") -> Column:
    """Branch code: the first three letters of a warehouse code."""
    return F.substring(col_or_name(warehouse), 1, 3)


def first_match(text: Column | str, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label of the first ``(label, LIKE pattern)`` rule whose pattern matches ``text``.

    ``LIKE`` keeps SQL semantics: case-sensitive, ``%`` any run, ``_`` any one character, and it
    matches across newlines. A NULL text matches nothing and gets ``default``.
    """
    text = col_or_name(text)
    expr = None
    for label, pattern in rules:
        cond = text.like(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def any_like(text: Column | str, patterns: Iterable[str]) -> Column:
    """True when ``text`` matches any of the ``LIKE`` patterns."""
    text = col_or_name(text)
    cond = None
    for p in patterns:
        cond = text.like(p) if cond is None else (cond | text.like(p))
    return cond if cond is not None else F.lit(False)


_SPEC = re.compile(r"\s*(\w+)\s+(decimal\(\d+,\s*\d+\)|array<[^>]+>|\w+)\s*(?:,|$)")


def parse_spec(spec: str) -> list[tuple[str, str]]:
    """``"a int, b decimal(38,6)"`` -> ``[("a", "int"), ("b", "decimal(38,6)")]``."""
    out, pos = [], 0
    spec = spec.strip()
    while pos < len(spec):
        m = _SPEC.match(spec, pos)
        if not m:
            raise ValueError(f"cannot parse column spec near: {spec[pos:]!r}")
        out.append((m.group(1), m.group(2)))
        pos = m.end()
    return out


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select the columns of ``spec`` in its order, cast to its types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in parse_spec(spec)])


def exact_ratio(num: Column, den: Column, scale: int = 2, den_scale: int = 6) -> Column:
    """``round(num / den, scale)`` computed at a high intermediate scale, NULL when ``den`` is 0.

    A plain division of two ``decimal(38,6)`` values keeps only 6 fractional digits and so could
    round twice. Here the numerator gets 20 integer digits and the denominator ``den_scale``
    fractional ones, which leaves ``18 - den_scale`` fractional digits before the final rounding.
    """
    n = num.cast("decimal(32,12)")
    d = den.cast(f"decimal({20 + den_scale},{den_scale})")
    return F.when(d != 0, F.round(F.try_divide(n, d), scale))


def grams_to_kg(quantity: Column, grams_per_unit: Column) -> Column:
    """``quantity * grams / 1000`` exactly: the product keeps its 12 fractional digits and the
    scaling by 0.001 adds three, so a later cast to 6 digits rounds only once."""
    return (quantity * grams_per_unit).cast("decimal(34,12)") * F.lit(Decimal("0.001"))
