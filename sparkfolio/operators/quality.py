"""Data-quality operators: completeness, key and length violations, repeats, orphans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.functions import code_point_length


def completeness(df: DataFrame, cols: Sequence[str], total: str = "total_rows",
                 prefix: str = "count_") -> DataFrame:
    """One row: the row count and the number of non-NULL values of each column."""
    return df.agg(F.count(F.lit(1)).alias(total),
                  *[F.count(c).alias(f"{prefix}{c}") for c in cols])


def key_violations(df: DataFrame, table_name: str, key: str,
                   max_lengths: Mapping[str, int], key_out: str | None = None) -> DataFrame:
    """Rows breaking a table's key or text length limits, one row per violation.

    Rules: ``null_key`` for each row with a NULL key, ``duplicate_key`` once per
    key value held by more than one row, and ``too_long:<column>`` per row and
    column whose text is longer than its limit (Unicode code points).  The
    table itself is never filtered or changed.
    """
    key_out = key_out or key
    k = F.col(key)
    # One pass over the rows: an array of the rules each row breaks, exploded.
    rules = [F.when(k.isNull(), F.lit("null_key"))]
    rules += [F.when(code_point_length(c) > limit, F.lit(f"too_long:{c}"))
              for c, limit in max_lengths.items()]
    per_row = (df.select(k.alias(key_out), F.array_compact(F.array(*rules)).alias("_rules"))
               .where(F.size("_rules") > 0)
               .select(F.lit(table_name).alias("table_name"), key_out,
                       F.explode("_rules").alias("rule")))
    dups = (df.where(k.isNotNull()).groupBy(k.alias(key_out))
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(F.lit(table_name).alias("table_name"), key_out,
                    F.lit("duplicate_key").alias("rule")))
    return per_row.unionByName(dups)


def repeated_rows(df: DataFrame, cols: Sequence[str] | None = None,
                  copies: str = "copies") -> DataFrame:
    """Groups of rows equal in every listed column (NULL equals NULL) held twice or more."""
    cols = list(cols or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))
            .where(F.col(copies) > 1))


def one_sided_keys(a: DataFrame, b: DataFrame, key: str, a_name: str, b_name: str,
                   out: str = "missing_from") -> DataFrame:
    """Keys present in exactly one of two tables, labelled with the table lacking them.

    A full outer join of the distinct non-NULL keys keeps orphans of both sides.
    """
    ka = a.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_a", F.lit(True))
    kb = b.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_b", F.lit(True))
    both = ka.join(kb, key, "full")
    return (both.where(F.col("_a").isNull() | F.col("_b").isNull())
            .select(key, F.when(F.col("_b").isNull(), F.lit(b_name))
                    .otherwise(F.lit(a_name)).alias(out)))


def missing_matches(left: DataFrame, right: DataFrame, key: str,
                    cols: list[str]) -> DataFrame:
    """Rows of ``left`` with no matching ``right`` row, or whose match has every one
    of ``cols`` NULL (a LEFT JOIN followed by ``cols IS NULL`` tests)."""
    marked = right.select(key, F.lit(True).alias("_matched"), *cols)
    joined = left.join(marked, key, "left")
    all_null = None
    for c in cols:
        test = F.col(c).isNull()
        all_null = test if all_null is None else all_null & test
    return joined.where(F.col("_matched").isNull() | all_null).drop("_matched", *cols)
