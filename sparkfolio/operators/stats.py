"""Bivariate statistics: Pearson correlation and least-squares line, NULL when undefined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _moments(x: str, y: str):
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    xx = F.when(pair, F.col(x).cast("double"))
    yy = F.when(pair, F.col(y).cast("double"))
    return xx, yy


def correlation(df: DataFrame, x: str, y: str, out: str = "corr") -> DataFrame:
    """Pearson r over complete pairs as one row; NULL with < 2 pairs or a constant side.

    Built from the ``regr_*`` aggregates, which ignore incomplete pairs and
    merge partially on every executor; the final ratio is a safe division.
    """
    xx, yy = _moments(x, y)
    return (df.agg(F.regr_sxy(yy, xx).alias("_sxy"), F.regr_sxx(yy, xx).alias("_sxx"),
                   F.regr_syy(yy, xx).alias("_syy"))
            .select(F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
                    .alias(out)))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` over complete pairs.

    One row: n, slope, intercept, r2 (squared Pearson correlation).  The
    coefficients are NULL with fewer than two pairs or a constant ``x``.
    """
    xx, yy = _moments(x, y)
    agg = df.agg(F.regr_count(yy, xx).alias("n"), F.regr_sxy(yy, xx).alias("_sxy"),
                 F.regr_sxx(yy, xx).alias("_sxx"), F.regr_syy(yy, xx).alias("_syy"),
                 F.regr_avgx(yy, xx).alias("_mx"), F.regr_avgy(yy, xx).alias("_my"))
    defined = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(defined, F.col("_sxy") / F.col("_sxx"))
    return agg.select(
        F.col("n"),
        slope.alias("slope"),
        F.when(defined, F.col("_my") - F.col("_sxy") / F.col("_sxx") * F.col("_mx"))
        .alias("intercept"),
        F.when(defined, F.try_divide(F.col("_sxy") * F.col("_sxy"),
                                     F.col("_sxx") * F.col("_syy"))).alias("r2"))
