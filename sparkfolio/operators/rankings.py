"""Rankings: leaderboards, best rows per group, shares of a total, list comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leaderboard(df: DataFrame, order: Sequence[Column], k: int,
                min_support: Column | None = None) -> DataFrame:
    """The first ``k`` rows of an aggregated table in ``order``, after a support filter.

    ``order`` must end in columns that make it total (for example the group
    key), so the same rows come back under any partitioning.  Spark plans the
    sort-then-limit as a per-partition top-k (``TakeOrderedAndProject``); it
    never sorts the whole input.
    """
    if min_support is not None:
        df = df.where(min_support)
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                  rank: str = "rank") -> DataFrame:
    """The best ``n`` rows of each group, numbered 1..n in ``order``.

    Spark inserts a per-partition group limit before the shuffle
    (``WindowGroupLimit``), so only ``n`` rows per group and map task move.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def share_of_total(df: DataFrame, value: str, by: Sequence[str] = (),
                   out: str = "share") -> DataFrame:
    """Each row's fraction of the total of ``value`` (within ``by`` groups when given).

    A global total is one aggregate row joined back by broadcast, so the rows
    stay spread over the cluster; per-group totals use a window on ``by``.
    The share is a double, NULL when the value is NULL or the total is zero.
    """
    if by:
        total = F.sum(value).over(Window.partitionBy(*by))
        return df.withColumn(out, F.try_divide(F.col(value).cast("double"),
                                               total.cast("double")))
    totals = df.agg(F.sum(value).alias("_total"))
    return (df.crossJoin(F.broadcast(totals))
            .withColumn(out, F.try_divide(F.col(value).cast("double"),
                                          F.col("_total").cast("double")))
            .drop("_total"))


def restrict_to_top(df: DataFrame, key: str, top: DataFrame) -> DataFrame:
    """Detail rows whose ``key`` is among the keys of a top-k result.

    ``top`` has at most k rows (a leaderboard), so broadcasting it is safe.
    """
    return df.join(F.broadcast(top.select(key)), key, "left_semi")


def dropped_entries(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b``, comparing ``cols`` (NULL equals NULL)."""
    return a.select(*cols).subtract(b.select(*cols))


def shared_entries(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows present in both lists, comparing ``cols`` (NULL equals NULL)."""
    return a.select(*cols).intersect(b.select(*cols))
