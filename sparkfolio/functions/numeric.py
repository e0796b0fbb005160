"""Exact numeric expressions.

Spark rounds decimals half away from zero (``HALF_UP``) and keeps them exact,
so every ratio that is reported rounded is a decimal quotient, rounded as its exact
value would be.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

COUNT_DECIMAL = DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_round(numer: Column | str, denom: Column | str, places: int,
              integral: bool = False) -> Column:
    """``numer / denom`` computed exactly and rounded half away from zero.

    Pass ``integral=True`` when both sides are whole numbers (counts) so they
    are widened to decimals first; decimal sums are divided as they are.
    A zero denominator raises under ANSI mode, as a division should.
    """
    n, d = _col(numer), _col(denom)
    if integral:
        n, d = n.cast(COUNT_DECIMAL), d.cast(COUNT_DECIMAL)
    else:
        d = d.cast(COUNT_DECIMAL) if isinstance(denom, str) else d
    # A quotient is cut to a few decimals, which may lift it to the half that is rounded up.
    # Comparing with the dividend tells, without a remainder of its own.
    half = F.lit(Decimal(5).scaleb(-places - 1))
    above = F.round(F.abs(n) / F.abs(d), places)
    size = F.when((above - half) * F.abs(d) > F.abs(n), above - 2 * half).otherwise(above)
    return F.round(F.when((n < 0) != (d < 0), -size).otherwise(size), places)


def round_half_even_int(c: Column | str) -> Column:
    """Round a floating value to an integer, halves to even (2.5 -> 2, 3.5 -> 4).

    A plain cast to int truncates (7.9 -> 7), which is not rounding.
    """
    return F.bround(_col(c), 0).cast("int")


def round_to_multiple(c: Column | str, step_exponent: int) -> Column:
    """Nearest multiple of ``10**step_exponent``, halves away from zero (150 -> 200)."""
    return F.round(_col(c), -step_exponent)


def floor_to_multiple(c: Column | str, width: int) -> Column:
    """Truncate a non-negative integer down to a multiple of ``width`` (149 -> 100)."""
    x = _col(c)
    return (x - x % F.lit(width)).cast("int")
