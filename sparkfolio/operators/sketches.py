"""Mergeable sketches for fast approximate answers.

Heavy hitters
-------------
:func:`heavy_hitters` finds the keys holding at least a ``support`` share of
all rows with a Misra-Gries summary kept per partition.  Each Arrow batch is
counted with pandas (vectorised); whenever a partition's summary grows past
``k`` keys, every counter is lowered by the ``(k+1)``-th largest count and
non-positive counters are dropped.  Each lowering by ``d`` removes at least
``d * (k + 1)`` units of count, so a partition of ``n_p`` rows undercounts any
key by at most ``n_p / (k + 1)``.  Summaries (at most ``k`` rows per partition)
are summed per key on the cluster, so the estimate of every key is never above
its true count and at most ``N / (k + 1)`` below it.  With
``k + 1 >= 1 / error`` every key at or above ``support * N`` is reported, and
no key below ``(support - error) * N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summaries(key: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            keys = batch[key].dropna()
            if keys.empty:
                continue
            counts = counts.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({key: counts.index.astype("int64"),
                            "estimate": counts.to_numpy(dtype="int64")})
    return run


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01,
                  error: float = 0.005, out: str = "estimate") -> DataFrame:
    """Keys whose row share may reach ``support``, with never-over-counted estimates.

    Every key with at least ``support * N`` rows is returned, together possibly
    with keys of at least ``(support - error) * N`` rows; each estimate lies
    within ``error * N`` below the true count.  ``key`` must be a bigint column.
    NULL keys are counted in ``N`` but never reported.
    """
    if not 0 < error <= support:
        raise ValueError("need 0 < error <= support")
    k = math.ceil(1.0 / error)
    schema = f"{key} bigint, estimate bigint"
    per_key = (df.select(F.col(key).cast("bigint").alias(key))
               .mapInPandas(_summaries(key, k), schema)
               .groupBy(key).agg(F.sum("estimate").alias(out)))
    # N is a plain row count: Parquet answers it from file footers, so the
    # sketch's Python pass runs once.
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    threshold = F.lit(support - error) * F.col("_n")
    return (per_key.crossJoin(F.broadcast(total))
            .where((F.col(out) > 0) & (F.col(out) >= threshold))
            .select(key, out))
