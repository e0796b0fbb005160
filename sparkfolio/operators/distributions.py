"""Distributions: histograms, exact percentiles, percentile bands.

Exact percentiles at scale
--------------------------
Spark's exact ``percentile`` merges every distinct value into one buffer in a
single task.  :func:`exact_quantiles` counts the rows per value, deals the
values into ranges, adds up the rows of each range, and reads a rank from the
range that holds it.  Every size of input takes this way, ties collapse before
the first shuffle, and no task sees more than one range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkfolio.functions import floor_to_multiple, round_to_multiple
from sparkfolio.session import checkpointed

def histogram(df: DataFrame, value: str, width_exponent: int = 2, mode: str = "nearest",
              out: str = "bin", aggs: Sequence[Column] | None = None) -> DataFrame:
    """Group rows into bins of ``10**width_exponent``.

    ``mode="nearest"`` rounds half away from zero (150 -> 200); ``"floor"``
    truncates a non-negative value down (149 -> 100).  NULL values form their
    own bin.  ``aggs`` defaults to a row count named ``count``.
    """
    if mode == "nearest":
        b = round_to_multiple(value, width_exponent)
    elif mode == "floor":
        b = floor_to_multiple(value, 10 ** width_exponent)
    else:
        raise ValueError("mode is 'nearest' or 'floor'")
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("count")]
    return df.groupBy(b.alias(out)).agg(*aggs)


def _target_ranks(q: float, n: int, kind: str) -> tuple[int, int, Decimal]:
    """1-based ranks to read and the interpolation weight, computed exactly."""
    fq = Fraction(str(q))
    if kind == "disc":
        r = max(math.ceil(fq * n), 1)
        return r, r, Decimal(0)
    h = 1 + fq * (n - 1)
    lo, hi = math.floor(h), math.ceil(h)
    frac = h - lo
    return lo, hi, Decimal(frac.numerator) / Decimal(frac.denominator)


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], kind: str = "cont") -> DataFrame:
    """Exact percentiles of a column over its non-NULL values, as one row.

    ``kind="cont"`` interpolates linearly between the two nearest ranks
    (``percentile_cont``); ``kind="disc"`` returns the smallest observed value
    whose cumulative share reaches q (``percentile_disc``).  Columns are ``n``
    (the number of values) and ``q0, q1, ...`` in the order of ``qs``; with no
    values every quantile is NULL.
    """
    if kind not in ("cont", "disc"):
        raise ValueError("kind is 'cont' or 'disc'")
    vtype = df.schema[value].dataType
    counts = (df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
              .groupBy("_v").agg(F.count(F.lit(1)).alias("_c")))
    # Ranges are drawn from a sample, so they are fixed before they are counted.
    counts = checkpointed(counts.repartitionByRange("_v").withColumn("_range", F.spark_partition_id()))
    ranges = counts.groupBy("_range").agg(F.sum("_c").alias("_rows"))
    n = ranges.agg(F.sum("_rows")).first()[0] or 0
    before = ranges.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows"))
                           .alias("_before"))
    within = Window.partitionBy("_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.join(before, "_range")
              .withColumn("_cum", F.col("_before") + F.sum("_c").over(within)))
    picks, outs = [], []
    for i, q in enumerate(qs):
        lo_rank, hi_rank, frac = _target_ranks(q, max(n, 1), kind)
        picks.append(F.min(F.when(F.col("_cum") >= lo_rank, F.col("_v"))).alias(f"_lo{i}"))
        picks.append(F.min(F.when(F.col("_cum") >= hi_rank, F.col("_v"))).alias(f"_hi{i}"))
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        if kind == "disc":
            outs.append(lo_v.alias(f"q{i}"))
            continue
        if not isinstance(vtype, DecimalType):
            lo_v, hi_v = lo_v.cast("double"), hi_v.cast("double")
            weight = F.lit(float(frac))
        else:
            weight = F.lit(frac)
        outs.append((lo_v + weight * (hi_v - lo_v)).alias(f"q{i}"))
    return ranked.agg(*picks).select(F.lit(n).cast("bigint").alias("n"), *outs)


def within_percentiles(df: DataFrame, value: str, lo: float = 0.25, hi: float = 0.75,
                       places: int | None = 2) -> DataFrame:
    """Rows whose value lies between two exact continuous percentiles (inclusive).

    The percentiles are rounded to ``places`` decimals (half away from zero)
    before the comparison when ``places`` is given; the values are compared
    unrounded.  Rows with a NULL value are never inside.  The bounds form a
    one-row DataFrame joined by broadcast.
    """
    q = exact_quantiles(df, value, [lo, hi], kind="cont")
    lo_c, hi_c = F.col("q0"), F.col("q1")
    if places is not None:
        lo_c, hi_c = F.round(lo_c, places), F.round(hi_c, places)
    bounds = q.select(lo_c.alias("_lo"), hi_c.alias("_hi"))
    return (df.crossJoin(F.broadcast(bounds))
            .where(F.col(value).between(F.col("_lo"), F.col("_hi")))
            .drop("_lo", "_hi"))


def discrete_percentile(df: DataFrame, value: str, p: float = 0.5) -> DataFrame:
    """One row: ``n`` non-NULL values and ``percentile``, the smallest observed value
    whose cumulative share reaches ``p`` (of 1, 2, 3, 4 the median is 2)."""
    return exact_quantiles(df, value, [p], kind="disc") \
        .select("n", F.col("q0").alias("percentile"))
