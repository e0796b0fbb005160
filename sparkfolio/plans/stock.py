"""Stock levels of meals, from deliveries and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.sources import read_table


def stock_runouts(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per meal and stretch of days on which more was ordered than stocked so far: first day, refill and largest shortage.

    Stock starts at 0.  Lines are added up per meal and day before any window, so a
    meal has at most one row a day there, however often it is ordered.
    """
    delivered = stock.select("meal_id", F.col("stocking_date").alias("day"), F.col("stocked_quantity").cast("bigint").alias("units"))
    ordered = orders.select("meal_id", F.col("order_date").alias("day"), (-F.col("order_quantity").cast("bigint")).alias("units"))
    changes = delivered.unionByName(ordered).dropna().groupBy("meal_id", "day").agg(F.sum("units").alias("units"))

    by_day = Window.partitionBy("meal_id").orderBy("day")
    levels = changes.select("meal_id", "day", F.sum("units").over(by_day).alias("level"))
    below = F.col("level") < 0
    turns = below != F.lag(below, 1, False).over(by_day)
    stretches = (levels.withColumn("turns", turns).withColumn("stretch", F.count_if("turns").over(by_day))
                 .groupBy("meal_id", "stretch").agg(F.min("day").alias("first_day"), F.max(-F.col("level")).alias("shortage")))
    refilled = F.lead("first_day").over(Window.partitionBy("meal_id").orderBy("stretch"))
    return (stretches.withColumn("refilled", refilled).where(F.col("shortage") > 0)
            .select("meal_id", "first_day", "refilled", "shortage"))


def delivery_stock_runouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each meal's stock ran out, until when and by how much, to time deliveries better."""
    return stock_runouts(read_table(spark, data_dir, "meal_orders"), read_table(spark, data_dir, "meal_stock"))


STOCK_RUNOUTS_SQL = """
WITH changes AS (
  SELECT meal_id, stocking_date AS day, stocked_quantity AS units FROM meal_stock
  UNION ALL SELECT meal_id, order_date, -order_quantity FROM meal_orders),
levels AS (
  SELECT meal_id, day, sum(sum(units)) OVER (PARTITION BY meal_id ORDER BY day) AS level FROM changes
  WHERE meal_id IS NOT NULL AND day IS NOT NULL AND units IS NOT NULL GROUP BY meal_id, day),
missing AS (
  SELECT *, min(day) FILTER (WHERE level >= 0) OVER (
    PARTITION BY meal_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS refilled FROM levels)
SELECT meal_id, min(day) AS first_day, refilled, CAST(max(-level) AS BIGINT) AS shortage
FROM missing WHERE level < 0 GROUP BY meal_id, refilled
"""
