"""Segments: keyword segments and the NULL-aware NOT IN anti join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.functions import contains_any_ci


def keyword_segment(df: DataFrame, text: str, keywords: Sequence[str],
                    matching: str = "match", other: str = "other",
                    missing: str = "missing", out: str = "segment") -> DataFrame:
    """Label each row: ``missing`` for NULL text, ``matching`` if any keyword occurs
    (any letter case), else ``other``."""
    hit = contains_any_ci(text, keywords)
    label = (F.when(F.col(text).isNull(), F.lit(missing))
             .when(hit, F.lit(matching)).otherwise(F.lit(other)))
    return df.withColumn(out, label)


def not_in(df: DataFrame, probe: str, excluded: DataFrame, key: str) -> DataFrame:
    """SQL ``probe NOT IN (SELECT key FROM excluded)`` with its NULL rules.

    An empty exclusion list keeps every row; a NULL in the list keeps none;
    otherwise rows with a NULL probe are dropped.  Implemented as a
    shuffle-able ``left_anti`` join plus a one-row summary of the list (its
    size and NULL count), instead of the broadcast that SQL ``NOT IN`` forces.
    """
    summary = excluded.agg(F.count(F.lit(1)).alias("_n"),
                           F.count_if(F.col(key).isNull()).alias("_z"))
    kept = df.where(F.col(probe).isNotNull()).join(excluded.where(F.col(key).isNotNull())
                   .select(F.col(key).alias("_k")).distinct(),
                   F.col(probe) == F.col("_k"), "left_anti").union(df.where(F.col(probe).isNull()))
    return (kept.crossJoin(F.broadcast(summary))
            .where((F.col("_n") == 0) | ((F.col("_z") == 0) & F.col(probe).isNotNull()))
            .drop("_n", "_z"))
