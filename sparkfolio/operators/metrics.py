"""Period metrics: profit, registrations, active entities, growth, retention, ARPU, cohorts.

All operators take a DataFrame of events and return a lazy DataFrame.  Per
period results are small (one row per month or week), so the only ordered,
unpartitioned window (``period_growth``) runs after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkfolio.functions import (
    div_round,
    months_between_starts,
    period_start,
    shift_period,
)


def period_profit(revenue: DataFrame, cost: DataFrame, out: str = "period",
                  profit: str = "profit") -> DataFrame:
    """Revenue minus cost per period, for periods present on both sides.

    ``revenue`` and ``cost`` are amounts per period (columns ``out``
    and ``amount``); an inner join keeps only periods with both.
    """
    r = revenue.withColumnRenamed("amount", "_revenue")
    c = cost.withColumnRenamed("amount", "_cost")
    return (r.join(c, out, "inner")
            .select(out, (F.col("_revenue") - F.col("_cost")).alias(profit)))


def new_entities(df: DataFrame, entity: str, date: str, period: str = "month",
                 out: str = "period", name: str = "new") -> DataFrame:
    """Entities counted in the period of their first (non-NULL) date."""
    first = (df.where(F.col(date).isNotNull())
             .groupBy(entity).agg(F.min(date).alias("_first")))
    return (first.groupBy(period_start("_first", period).alias(out))
            .agg(F.count(F.lit(1)).alias(name)))


def distinct_numbers(df: DataFrame, key: str, number: str, out: str) -> DataFrame:
    """Distinct values of the whole-number column ``number`` per ``key``, exactly.

    Bitmaps of 32,768 neighbouring numbers are filled before the shuffle and merged after it, so
    that only they travel.  Meant for numbers given in sequence, as ids are; random ones fill a bitmap each.
    """
    near = df.where(F.col(number).isNotNull()).groupBy(key, F.bitmap_bucket_number(number).alias("_bucket"))
    maps = near.agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(number))).alias("_n"))
    return maps.groupBy(key).agg(F.sum("_n").alias(out))


def active_entities(df: DataFrame, entity: str, date: str, period: str = "month",
                    out: str = "period", name: str = "active") -> DataFrame:
    """Distinct entities per period of a non-NULL date."""
    return (df.where(F.col(date).isNotNull())
            .groupBy(period_start(date, period).alias(out))
            .agg(F.count_distinct(entity).alias(name)))


def period_growth(series: DataFrame, period: str, value: str, out: str = "growth",
                  first_base: int | None = 1, floor: int | None = 1,
                  places: int = 2) -> DataFrame:
    """Relative change from the previous row of a per-period series.

    The base is the previous row's value (even across gaps in periods),
    ``first_base`` for the first row (``None`` makes the first growth NULL) and
    at least ``floor``.  The quotient is exact and rounded half away from zero.
    ``series`` must already be aggregated: the ordered window runs in one task.
    """
    prev = F.lag(value).over(Window.orderBy(period))
    if first_base is not None:
        prev = F.coalesce(prev, F.lit(first_base))
    if floor is not None:
        prev = F.greatest(prev, F.lit(floor))
    return (series.withColumn("_base", prev)
            .select(period, div_round(F.col(value) - F.col("_base"), "_base", places,
                                      integral=True).alias(out)))


def retention(df: DataFrame, entity: str, date: str, period: str = "month",
              out: str = "period", name: str = "retention_rate",
              places: int = 2) -> DataFrame:
    """Share of each period's active entities that are active again in the next period.

    Each activity row is emitted twice - once for its own period and once
    marking the period before it - and one aggregation on (period, entity)
    finds who came back.  No self-join is needed and the shuffle is keyed on
    (period, entity), so a single very active entity cannot skew it.
    """
    act = (df.where(F.col(date).isNotNull())
           .select(period_start(date, period).alias(out), F.col(entity).alias("_e")))
    mark = lambda start, cur, following: F.struct(start.alias(out), F.lit(cur).alias("_cur"),
                                                  F.lit(following).alias("_next"))
    marks = act.select("_e", F.inline(F.array(mark(F.col(out), 1, 0),
                                              mark(shift_period(out, -1, period), 0, 1))))
    per = (marks.groupBy(out, "_e")
           .agg(F.max("_cur").alias("_cur"), F.max("_next").alias("_next"))
           .where(F.col("_cur") == 1))
    return (per.groupBy(out)
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("_next").alias("_kept"))
            .select(out, div_round("_kept", "_n", places, integral=True).alias(name)))


def value_per_entity(df: DataFrame, entity: str, date: str, amount: Column,
                     period: str = "month", out: str = "period", name: str = "arpu",
                     places: int = 2) -> DataFrame:
    """Per period: total ``amount`` over distinct entities (at least 1), rounded exactly."""
    agg = (df.where(F.col(date).isNotNull())
           .groupBy(period_start(date, period).alias(out))
           .agg(F.sum(amount).alias("_total"), F.count_distinct(entity).alias("_n")))
    return agg.select(out, div_round(F.col("_total"), F.greatest("_n", F.lit(1)),
                                     places).alias(name))


def cohort_activity(df: DataFrame, entity: str, date: str) -> DataFrame:
    """Cohort matrix: members of each first-month cohort active k months later.

    One aggregation per entity gathers its set of active months (bounded by
    the number of calendar months in the data, whatever the entity's volume);
    the cohort is the earliest of them.
    """
    months = (df.where(F.col(date).isNotNull())
              .groupBy(entity)
              .agg(F.collect_set(period_start(date, "month")).alias("_months")))
    per = (months.select(F.array_min("_months").alias("cohort_month"),
                         F.explode("_months").alias("_m"))
           .select("cohort_month",
                   months_between_starts("_m", "cohort_month").alias("months_since")))
    counts = per.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


def net_amount(df: DataFrame, keys: list[Column], gross: str, fee_rate: str,
               out: str = "net", places: int = 2) -> DataFrame:
    """Per group: sum of ``gross * (1 - fee_rate)`` over rows with both values.

    The fee is a fraction of the gross amount.  Each row's amount is fixed to
    10 decimals and summed exactly, so the total does not depend on how rows
    are partitioned; it is rounded once, half away from zero, and returned as
    a double (NULL when no row counts).
    """
    amount = (F.col(gross) * (F.lit(1) - F.col(fee_rate))).cast(DecimalType(38, 10))
    return df.groupBy(*keys).agg(F.round(F.sum(amount), places).cast("double").alias(out))


def per_capita(facts: DataFrame, stats: DataFrame, on: list[tuple[Column, Column]],
               keys: list[str], value: Column, population: str,
               out_total: str = "total", out_rate: str = "per_capita") -> DataFrame:
    """Total of ``value`` per group divided by the population of the matching stats row.

    ``on`` pairs fact columns with stats columns (for example country and
    year); stats rows without a population are dropped before the join.  The
    population may be text; it is cast to a double, so a malformed value fails
    the job rather than silently becoming NULL.
    """
    cond = None
    for f_col, s_col in on:
        test = f_col == s_col
        cond = test if cond is None else cond & test
    joined = facts.join(stats.where(F.col(population).isNotNull()), cond, "inner")
    return (joined.groupBy(*keys).agg(F.sum(value).alias(out_total))
            .withColumn(out_rate, F.col(out_total) / F.col(population).cast("double")))
