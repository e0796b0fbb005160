"""Helpers that spell exact arithmetic in the SQL kept beside each analysis.

Each analysis keeps a SQL statement stating the same result over the source
tables; the test suite runs it in DuckDB as an independent check.  DuckDB
divides decimals in floating point, so rounded ratios are written here with
integer arithmetic: ``round_half_away(n / d) = sign(n) * ((2|n| + d) div 2d)``.
"""

from __future__ import annotations


def rounded_ratio(num: str, den: str, places: int, num_scale: int = 0,
                  out: str = "double") -> str:
    """SQL for ``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` is exact with ``num_scale`` decimals, ``den`` a positive whole number.
    ``out`` is ``"double"`` or ``"decimal"`` (``DECIMAL(38, places)``).
    """
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"(CAST(({den}) AS HUGEINT) * {10 ** num_scale})"
    k = f"(sign({n}) * ((2 * abs({n}) * {10 ** places} + {d}) // (2 * {d})))"
    if out == "double":
        return f"(CAST({k} AS DOUBLE) / {10 ** places})"
    return f"CAST(CAST({k} AS DECIMAL(38,0)) * {1 / 10 ** places:.{places}f} AS DECIMAL(38,{places}))"


def month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


def week(col: str) -> str:
    return f"CAST(date_trunc('week', {col}) AS DATE)"
