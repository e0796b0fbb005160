"""Delivery metrics kept current over the arriving order-line stream.

Order lines arrive as Parquet files.  Late lines (dated before lines already
seen) simply update their own month: the aggregates have no watermark, so
nothing is dropped for lateness, and the state holds one entry per month -
plus, for active users, one per distinct (month, user) pair, which is exactly
what an exact distinct count needs.  For large state, run the session with
the RocksDB state store provider.  A stream that runs for years can bound
that state instead by passing ``lateness`` to the active-users stream: months
far enough behind the newest one are then closed and their users forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkfolio.functions import period_start
from sparkfolio.sources import read_table
from sparkfolio.sources.schemas import MEAL_ORDERS
from sparkfolio.streaming.runner import file_stream, run_until_caught_up


def monthly_active(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Distinct users per month of a (streaming) order-line DataFrame.

    Without ``lateness`` (for example ``"40 days"``) every (month, user) pair
    stays in the deduplication state, so late lines are always counted.  With
    it, the month start is the event time of a watermark: once lines of a
    month at least ``lateness`` after month M have arrived, M is closed, its
    pairs leave the state and lines of M arriving from the micro-batch after
    next on are ignored (Spark filters late rows by the previous batch's
    watermark).  Counts of open
    months are exact either way; on a batch DataFrame ``lateness`` changes
    nothing.
    """
    dated = (lines.where(F.col("order_date").isNotNull())
             .select(period_start("order_date", "month").alias("delivr_month"), "user_id"))
    if lateness is None:
        pairs = dated.dropDuplicates(["delivr_month", "user_id"])
    else:
        pairs = (dated.withColumn("_month_start", F.col("delivr_month").cast("timestamp"))
                 .withWatermark("_month_start", lateness)
                 .dropDuplicates(["_month_start", "user_id"]))
    return pairs.groupBy("delivr_month").agg(F.count(F.lit(1)).alias("mau"))


def monthly_revenue(lines: DataFrame, meals: DataFrame) -> DataFrame:
    """Revenue and matched line count per month; each line pairs with every menu row of its meal."""
    pairs = lines.where(F.col("order_date").isNotNull()).join(
        meals.select("meal_id", "meal_price"), "meal_id", "inner")
    return (pairs.groupBy(period_start("order_date", "month").alias("delivr_month"))
            .agg(F.sum(F.col("meal_price") * F.col("order_quantity")).cast(DecimalType(38, 2))
                 .alias("revenue"),
                 F.count(F.lit(1)).alias("lines")))


def active_users_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = None,
                        lateness: str | None = None) -> DataFrame:
    """Run the monthly-active-users stream over ``folder`` until caught up; return the result.

    ``lateness`` bounds the state as in :func:`monthly_active`; it is part of
    the stream's identity, so exact and bounded runs never share a checkpoint.
    """
    lines = file_stream(spark, folder, MEAL_ORDERS.schema, pattern, max_files_per_trigger)
    return run_until_caught_up(spark, monthly_active(lines, lateness), "monthly_active",
                               f"{folder}|{pattern}|{lateness}")


def revenue_stream(spark: SparkSession, folder: str, meals: DataFrame,
                   pattern: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the monthly-revenue stream over ``folder`` until caught up; return the result."""
    lines = file_stream(spark, folder, MEAL_ORDERS.schema, pattern, max_files_per_trigger)
    return run_until_caught_up(spark, monthly_revenue(lines, meals), "monthly_revenue",
                               f"{folder}|{pattern}")


def delivery_monthly_active_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active users maintained over the meal_orders stream."""
    result = active_users_stream(spark, data_dir, "meal_orders.parquet")
    return result.orderBy("delivr_month")


def delivery_monthly_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and line count kept current as order lines arrive."""
    meals = read_table(spark, data_dir, "meals")
    result = revenue_stream(spark, data_dir, meals, "meal_orders.parquet")
    return result.orderBy("delivr_month")


MONTHLY_ACTIVE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS delivr_month, count(DISTINCT user_id) AS mau
FROM meal_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS delivr_month,
       CAST(sum(m.meal_price * o.order_quantity) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM meal_orders o JOIN meals m ON m.meal_id = o.meal_id
WHERE o.order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

