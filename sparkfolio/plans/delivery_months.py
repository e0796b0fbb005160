"""Monthly sales figures that stay right as batches of new and late order lines arrive.

Every batch is stored twice over: its lines, by month, and the figures of the months
that it touches, computed from the lines of all batches so far.  Other months are neither
read nor written.  A month's current figures are those of the latest batch that touched it.

A batch counts once its figures are stored, which happens in one step.  So a job that stops
leaves the figures of the batches before, a rerun goes on from there, and a batch that
has been loaded before changes nothing.
"""

from __future__ import annotations

import hashlib
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions import period_start
from sparkfolio.plans.delivery import MONEY, order_revenue
from sparkfolio.sources import TableStore, read_table
from sparkfolio.sources.schemas import MEAL_ORDERS, MEALS

FIGURES = "month date, lines long, orders long, users long, revenue decimal(38,2)"


def monthly_figures(meals: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and users, and revenue per ``month`` of ``lines``; NULL products are skipped."""
    revenue = order_revenue(meals, lines, [F.col("month")]).groupBy("month").agg(F.sum("amount").cast(MONEY).alias("revenue"))
    # One row per order and user first: two distinct counts in one step would multiply the lines.
    orders = lines.groupBy("month", "order_id").agg(F.count("*").alias("lines")).groupBy("month").agg(F.sum("lines").alias("lines"), F.count("*").alias("orders"))
    users = lines.select("month", "user_id").distinct().groupBy("month").agg(F.count("*").alias("users"))
    return orders.join(users, "month").join(revenue, "month", "left").select("month", "lines", "orders", "users", "revenue")


class MonthlySales:
    """Monthly figures of all batches loaded into ``store`` so far, in the order of ``history``."""

    def __init__(self, store: TableStore, history: list[str] | None = None):
        self.store = store
        self.history = list(history or [])

    def name(self, kind: str, batch: str) -> str:
        """A batch's table.  Its figures rest on the batches before it, so these are part of its name."""
        history = self.history[: self.history.index(batch) + 1]
        return f"{kind}/{hashlib.sha256(repr(history).encode()).hexdigest()}"

    def load(self, batch: str, lines: DataFrame, meals: DataFrame) -> bool:
        """Add a batch of order lines; False if it was loaded before, which changes nothing.

        ``batch`` names the batch and its content.  Lines without a date belong to no month.
        """
        if batch in self.history:
            return False
        self.history.append(batch)
        figures = self.name("figures", batch)
        if self.store.exists(figures):
            return False
        dated = lines.where(F.col("order_date").isNotNull()).withColumn("month", period_start("order_date", "month"))
        stored = self.store.save(dated.repartition("month", F.pmod(F.xxhash64("order_id"), F.lit(8))), self.name("lines", batch), ["month"])
        # The stored folders tell the months, so that the lines are not read for them.
        touched = sorted({date.fromisoformat(m) for f in stored.inputFiles() for m in re.findall(r"/month=([^/]+)/[^/]+$", f)})
        everything = stored
        for earlier in self.history[:-1]:
            everything = everything.unionByName(self.store.load(self.name("lines", earlier), stored.schema))
        self.store.save(monthly_figures(meals, everything.where(F.col("month").isin(touched))).coalesce(1), figures)
        return True

    def table(self) -> DataFrame:
        """The current figures, one row per month."""
        rows = self.store.spark.createDataFrame([], f"{FIGURES}, number int")
        for number, batch in enumerate(self.history):
            rows = rows.unionByName(self.store.load(self.name("figures", batch)).withColumn("number", F.lit(number)))
        latest = rows.groupBy("month").agg(F.max_by(F.struct("lines", "orders", "users", "revenue"), "number").alias("last"))
        return latest.select("month", "last.*")


def delivery_late_lines_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order lines in three batches, one per year and one of late lines of both, and return the monthly figures."""
    meals, orders = read_table(spark, data_dir, MEALS), read_table(spark, data_dir, MEAL_ORDERS)
    late = F.pmod(F.xxhash64("order_id"), F.lit(20)) == 0
    part = F.when(late, "late").when(F.year("order_date") <= 2023, "first").otherwise("second")
    lines = orders.withColumn("part", part)
    # A sum over hashes of all lines, and of the menu, tells the same batch of other data apart.
    content = lambda df: F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string")
    menu = meals.agg(content(meals).alias("c")).first()["c"]
    seen = {r["part"]: r["c"] for r in lines.groupBy("part").agg(content(orders).alias("c")).collect()}
    sales = MonthlySales(TableStore.for_session(spark, "delivery_months"))
    for name in ("first", "second", "late"):
        sales.load(f"{name}_{seen.get(name)}_{menu}", lines.where(F.col("part") == name).drop("part"), meals)
    return sales.table()


MONTHLY_SALES_SQL = """
WITH l AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM meal_orders WHERE order_date IS NOT NULL),
r AS (SELECT month, CAST(sum(meal_price * order_quantity) AS DECIMAL(38,2)) AS revenue FROM l JOIN meals USING (meal_id) GROUP BY month)
SELECT month, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users, any_value(revenue) AS revenue
FROM l LEFT JOIN r USING (month) GROUP BY month
"""
