"""Text expressions: keyword tests, code cleaning, percent parsing, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any_ci(c: Column | str, keywords: Sequence[str]) -> Column:
    """True when the text contains any keyword in any letter case.

    NULL text gives NULL, so callers decide explicitly where such rows go.
    Written as ``lower(text) LIKE '%kw%'`` disjunctions, which Spark evaluates
    in generated code without regular expressions.
    """
    if not keywords:
        raise ValueError("at least one keyword is needed")
    lowered = F.lower(_col(c))
    cond = None
    for kw in keywords:
        test = lowered.contains(kw.lower())
        cond = test if cond is None else (cond | test)
    return cond


def clean_code(c: Column | str, width: int = 3) -> Column:
    """Upper-case, trim, drop dots, keep the first ``width`` characters - in that order."""
    return F.left(F.replace(F.trim(F.upper(_col(c))), F.lit("."), F.lit("")), F.lit(width))


#: A decimal number followed by '%', surrounding spaces allowed.
PERCENT_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*%\s*$"


def parse_percent(c: Column | str, dtype: str | DataType = "double") -> Column:
    """'41.27%' -> 41.27 (a double unless ``dtype`` says otherwise); anything else
    ('N/a', '', NULL, or a number too large for ``dtype``) -> NULL."""
    text = _col(c)
    matched = F.regexp_extract(text, PERCENT_PATTERN, 1)
    return F.when(text.rlike(PERCENT_PATTERN), matched.try_cast(dtype))


def is_not_applicable(c: Column | str) -> Column:
    """True for the 'N/a' marker in any letter case (surrounding spaces ignored)."""
    return F.lower(F.trim(_col(c))) == F.lit("n/a")


def label_bands(c: Column | str, bounds: Sequence[float], labels: Sequence[str],
                null_label: str | None = None) -> Column:
    """Label a value by exclusive upper bounds; values past the last bound get the last label.

    ``labels`` has one more entry than ``bounds``.  A NULL value falls through
    every comparison and so receives the last label unless ``null_label`` is given,
    which is how a CASE chain with an ELSE behaves.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one entry more than bounds")
    x = _col(c)
    expr = None
    if null_label is not None:
        expr = F.when(x.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        expr = F.when(x < bound, F.lit(label)) if expr is None else expr.when(x < bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points, trailing spaces included."""
    return F.char_length(_col(c))
