"""Food-delivery analyses: profit, users, growth, retention, revenue per user, data checks.

Inputs are ``meals`` (the menu; a meal may be listed twice), ``meal_orders``
(one row per order line; the largest table, skewed towards one corporate
account and a few popular meals) and ``meal_stock`` (deliveries to kitchens).

Revenue joins order lines to every menu row of the same meal.  The menu is a
dimension table: Spark broadcasts it when its measured size is under the
broadcast threshold and otherwise shuffles both sides, with adaptive execution
splitting the partitions of very popular meals.  Aggregations are partial
(map-side) first, so the corporate account's lines collapse before any shuffle.

Every analysis ``f(meals, orders, ...)`` takes DataFrames; the matching
``kpi_*``/``delivery_*`` function takes ``(spark, data_dir)`` and reads the
tables stored as ``<data_dir>/<table>.parquet``.  The ``*_SQL`` constants state
the same results in SQL over tables named as in the data folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkfolio.functions import div_round, label_bands, period_start, shift_period
from sparkfolio.operators import (
    active_entities,
    cohort_activity,
    completeness,
    discrete_percentile,
    distinct_numbers,
    heavy_hitters,
    histogram,
    new_entities,
    period_growth,
    period_profit,
    repeated_rows,
    retention,
    share_of_total,
    top_per_group,
    value_per_entity,
    within_percentiles,
)
from sparkfolio.plans.sqltext import month, rounded_ratio, week
from sparkfolio.session import checkpointed
from sparkfolio.sources import TableStore, read_table
from sparkfolio.sources.schemas import DELIVERY_TABLES

MONEY = DecimalType(38, 2)


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """meals, meal_orders and meal_stock with their declared types."""
    return (read_table(spark, data_dir, "meals"), read_table(spark, data_dir, "meal_orders"),
            read_table(spark, data_dir, "meal_stock"))


def priced_groups(meals: DataFrame, lines: DataFrame, keys: list[Column],
                  quantity: str, price: str) -> DataFrame:
    """Quantities summed per (keys, meal), then priced by every menu row of the meal.

    Returns the key columns, ``meal_id`` and ``amount`` = price * summed
    quantity, one row per group, meal and menu row.  Summing over these rows
    equals summing price * quantity over every (line, menu row) pair - exactly,
    in decimal arithmetic, with NULL products skipped alike - but the join
    sees one row per group and meal instead of one per line, so the heaviest
    customer or the most popular meal collapses map-side before any shuffle.
    Lines with a NULL meal never match and are dropped first.
    """
    per = (lines.where(F.col("meal_id").isNotNull())
           .groupBy(*keys, "meal_id").agg(F.sum(quantity).alias("_qty")))
    return (per.join(meals.select("meal_id", price), "meal_id", "inner")
            .withColumn("amount", F.col(price) * F.col("_qty"))
            .drop("_qty", price))


def priced_lines(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with ``amount`` = meal_price * order_quantity, once for every menu row of the meal.

    For results per user: a user orders most meals only once, so grouping lines
    by user and meal first, as :func:`priced_groups` does, would save nothing.
    """
    return (orders.where(F.col("meal_id").isNotNull())
            .join(meals.select("meal_id", "meal_price"), "meal_id", "inner")
            .withColumn("amount", F.col("meal_price") * F.col("order_quantity")))


def order_revenue(meals: DataFrame, orders: DataFrame, keys: list[Column]) -> DataFrame:
    """Revenue (meal_price * order_quantity) per keys and meal, priced by every menu row."""
    return priced_groups(meals, orders, keys, "order_quantity", "meal_price")


def user_revenue(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime revenue per user over all of their matched lines (NULL if every product is NULL)."""
    return priced_lines(meals, orders).groupBy("user_id").agg(F.sum("amount").alias("revenue"))


# -- profit -------------------------------------------------------------------------------

def profit(meals: DataFrame, orders: DataFrame, stock: DataFrame,
           period: str = "month", out: str = "delivr_month") -> DataFrame:
    """Revenue of order lines minus cost of stock deliveries per period, both present."""
    dated = orders.where(F.col("order_date").isNotNull())
    revenue = (order_revenue(meals, dated, [period_start("order_date", period).alias(out)])
               .groupBy(out).agg(F.sum("amount").alias("amount")))
    stocked = stock.where(F.col("stocking_date").isNotNull())
    cost = (priced_groups(meals, stocked, [period_start("stocking_date", period).alias(out)],
                          "stocked_quantity", "meal_cost")
            .groupBy(out).agg(F.sum("amount").alias("amount")))
    return (period_profit(revenue, cost, out)
            .select(out, F.col("profit").cast(MONEY).alias("profit"))
            .orderBy(out))


def kpi_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit: meal revenue from order lines minus meal cost of stock deliveries."""
    return profit(*load(spark, data_dir), period="month", out="delivr_month")


def delivery_weekly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) profit: revenue of order lines minus cost of stock delivered."""
    return profit(*load(spark, data_dir), period="week", out="delivr_week")


def _profit_sql(trunc, out: str) -> str:
    return f"""
WITH revenue AS (
  SELECT {trunc('o.order_date')} AS p, sum(m.meal_price * o.order_quantity) AS revenue
  FROM meal_orders o JOIN meals m ON m.meal_id = o.meal_id
  WHERE o.order_date IS NOT NULL GROUP BY 1),
cost AS (
  SELECT {trunc('s.stocking_date')} AS p, sum(m.meal_cost * s.stocked_quantity) AS cost
  FROM meal_stock s JOIN meals m ON m.meal_id = s.meal_id
  WHERE s.stocking_date IS NOT NULL GROUP BY 1)
SELECT r.p AS {out}, CAST(r.revenue - c.cost AS DECIMAL(38,2)) AS profit
FROM revenue r JOIN cost c ON r.p = c.p
ORDER BY 1
"""


MONTHLY_PROFIT_SQL = _profit_sql(month, "delivr_month")
WEEKLY_PROFIT_SQL = _profit_sql(week, "delivr_week")


def meal_profit(meals: DataFrame, orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per month and meal: revenue of its order lines, cost of its stock deliveries, profit.

    Unlike the period profit, a meal that was only sold or only stocked in a
    month still appears, with NULL on the missing side and a profit that
    counts that side as 0.  Both sides are aggregated on (month, meal) first,
    so they arrive hash-partitioned on the join keys and the full join adds
    no shuffle.
    """
    key = "delivr_month"
    revenue = (order_revenue(meals, orders.where(F.col("order_date").isNotNull()),
                             [period_start("order_date", "month").alias(key)])
               .groupBy(key, "meal_id").agg(F.sum("amount").alias("revenue")))
    cost = (priced_groups(meals, stock.where(F.col("stocking_date").isNotNull()),
                          [period_start("stocking_date", "month").alias(key)],
                          "stocked_quantity", "meal_cost")
            .groupBy(key, "meal_id").agg(F.sum("amount").alias("cost")))
    both = revenue.join(cost, [key, "meal_id"], "full")
    profit = F.coalesce("revenue", F.lit(0)) - F.coalesce("cost", F.lit(0))
    return both.select(key, "meal_id", F.col("revenue").cast(MONEY), F.col("cost").cast(MONEY),
                       profit.cast(MONEY).alias("profit"))


def delivery_meal_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, stock cost and profit of each meal."""
    return meal_profit(*load(spark, data_dir))


MEAL_PROFIT_SQL = f"""
WITH r AS (SELECT {month('o.order_date')} AS delivr_month, o.meal_id,
                  sum(m.meal_price * o.order_quantity) AS revenue
           FROM meal_orders o JOIN meals m ON m.meal_id = o.meal_id
           WHERE o.order_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT {month('s.stocking_date')} AS delivr_month, s.meal_id,
             sum(m.meal_cost * s.stocked_quantity) AS cost
      FROM meal_stock s JOIN meals m ON m.meal_id = s.meal_id
      WHERE s.stocking_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(r.delivr_month, c.delivr_month) AS delivr_month,
       coalesce(r.meal_id, c.meal_id) AS meal_id,
       CAST(r.revenue AS DECIMAL(38,2)) AS revenue, CAST(c.cost AS DECIMAL(38,2)) AS cost,
       CAST(coalesce(r.revenue, 0) - coalesce(c.cost, 0) AS DECIMAL(38,2)) AS profit
FROM r FULL JOIN c ON r.delivr_month = c.delivr_month AND r.meal_id = c.meal_id
"""


def meal_margin_trend(meals: DataFrame, orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Each meal's monthly profit beside its profit in the calendar month before.

    ``previous_profit`` is NULL when the meal has no row for the month
    before (it was neither sold nor stocked then); ``profit_change`` is
    profit minus previous profit.  The window runs per meal over its
    aggregated months - a handful of rows per meal, however many lines.
    """
    per = meal_profit(meals, orders, stock)
    w = Window.partitionBy("meal_id").orderBy("delivr_month")
    prev_month, prev_profit = F.lag("delivr_month").over(w), F.lag("profit").over(w)
    previous = F.when(prev_month == shift_period("delivr_month", -1, "month"), prev_profit)
    return (per.select("delivr_month", "meal_id", "profit", previous.alias("previous_profit"))
            .withColumn("profit_change", F.col("profit") - F.col("previous_profit")))


def delivery_meal_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month change of each meal's profit."""
    return meal_margin_trend(*load(spark, data_dir))


MEAL_MARGIN_TREND_SQL = """
WITH mp AS ({meal_profit}),
l AS (SELECT delivr_month, meal_id, profit,
             lag(delivr_month) OVER (PARTITION BY meal_id ORDER BY delivr_month) AS pm,
             lag(profit) OVER (PARTITION BY meal_id ORDER BY delivr_month) AS pp
      FROM mp)
SELECT delivr_month, meal_id, profit,
       CASE WHEN pm = CAST(delivr_month - INTERVAL 1 MONTH AS DATE) THEN pp END AS previous_profit,
       profit - CASE WHEN pm = CAST(delivr_month - INTERVAL 1 MONTH AS DATE) THEN pp END
         AS profit_change
FROM l
""".replace("{meal_profit}", MEAL_PROFIT_SQL)


# -- users ----------------------------------------------------------------------------------

def monthly_activity(orders: DataFrame) -> DataFrame:
    """One row per (month, user) with a dated order: ``user_id`` and that month's first ``order_date``.

    Registrations, monthly active users and retention depend only on which
    users were active in which month and on each user's earliest date, so
    this table can stand in for the order lines in those analyses.  It has at
    most users x months rows however many lines there are, and the heaviest
    account collapses map-side while it is built.
    """
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(period_start("order_date", "month").alias("_month"), "user_id")
            .agg(F.min("order_date").alias("order_date"))
            .drop("_month"))


def registrations(orders: DataFrame) -> DataFrame:
    """New users per month, a user's registration being their first dated order."""
    return (new_entities(orders, "user_id", "order_date", "month", "delivr_month", "regs")
            .orderBy("delivr_month"))


def kpi_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per month."""
    return registrations(read_table(spark, data_dir, "meal_orders"))


REGISTRATIONS_SQL = f"""
WITH reg AS (SELECT user_id, min(order_date) AS d FROM meal_orders
             WHERE order_date IS NOT NULL GROUP BY user_id)
SELECT {month('d')} AS delivr_month, count(*) AS regs FROM reg GROUP BY 1 ORDER BY 1
"""


def growth(orders: DataFrame, entity: str) -> DataFrame:
    """Month-on-month growth of distinct ``entity`` values, 2 decimals, first base 1."""
    series = active_entities(orders, entity, "order_date", "month", "delivr_month", "n")
    return (period_growth(series, "delivr_month", "n", "growth", first_base=1, floor=1)
            .select("delivr_month", F.col("growth").cast("double"))
            .orderBy("delivr_month"))


def kpi_mau_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month growth rate of monthly active users."""
    return growth(read_table(spark, data_dir, "meal_orders"), "user_id")


def kpi_order_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month growth rate of distinct orders."""
    return growth(read_table(spark, data_dir, "meal_orders"), "order_id")


def _growth_sql(entity: str) -> str:
    return f"""
WITH s AS (SELECT {month('order_date')} AS m, count(DISTINCT {entity}) AS n
           FROM meal_orders WHERE order_date IS NOT NULL GROUP BY 1),
l AS (SELECT m, n, greatest(coalesce(lag(n) OVER (ORDER BY m), 1), 1) AS last FROM s)
SELECT m AS delivr_month, {rounded_ratio('n - last', 'last', 2)} AS growth FROM l ORDER BY 1
"""


MAU_GROWTH_SQL = _growth_sql("user_id")
ORDER_GROWTH_SQL = _growth_sql("order_id")


def monthly_retention(orders: DataFrame) -> DataFrame:
    """Share of each month's active users active again in the next calendar month."""
    return (retention(orders, "user_id", "order_date", "month", "delivr_month",
                      "retention_rate", 2)
            .select("delivr_month", F.col("retention_rate").cast("double"))
            .orderBy("delivr_month"))


def kpi_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month user retention rate."""
    return monthly_retention(read_table(spark, data_dir, "meal_orders"))


RETENTION_SQL = f"""
WITH act AS (SELECT DISTINCT {month('order_date')} AS m, user_id FROM meal_orders
             WHERE order_date IS NOT NULL),
r AS (SELECT a.m, count(*) AS n, count(b.user_id) AS kept
      FROM act a LEFT JOIN act b
        ON b.user_id = a.user_id AND b.m = CAST(a.m + INTERVAL 1 MONTH AS DATE)
      GROUP BY a.m)
SELECT m AS delivr_month, {rounded_ratio('kept', 'n', 2)} AS retention_rate FROM r ORDER BY 1
"""


def arpu(meals: DataFrame, orders: DataFrame, period: str, out: str) -> DataFrame:
    """Revenue per distinct user per period, rounded exactly to cents."""
    dated = orders.where(F.col("order_date").isNotNull())
    priced = (priced_lines(meals, dated).groupBy(period_start("order_date", period).alias(out), "user_id")
              .agg(F.sum("amount").alias("amount")))
    return (value_per_entity(priced, "user_id", out, F.col("amount"), period, out, "arpu", 2)
            .select(out, F.col("arpu").cast(MONEY))
            .orderBy(out))


def kpi_weekly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly average revenue per user."""
    meals, orders, _ = load(spark, data_dir)
    return arpu(meals, orders, "week", "delivr_week")


def kpi_monthly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average revenue per active user."""
    meals, orders, _ = load(spark, data_dir)
    return arpu(meals, orders, "month", "delivr_month")


def _arpu_sql(trunc, out: str) -> str:
    return f"""
WITH p AS (
  SELECT {trunc('o.order_date')} AS p, sum(m.meal_price * o.order_quantity) AS revenue,
         count(DISTINCT o.user_id) AS users
  FROM meal_orders o JOIN meals m ON m.meal_id = o.meal_id
  WHERE o.order_date IS NOT NULL GROUP BY 1)
SELECT p AS {out}, {rounded_ratio('revenue', 'greatest(users, 1)', 2, 2, 'decimal')} AS arpu
FROM p ORDER BY 1
"""


WEEKLY_ARPU_SQL = _arpu_sql(week, "delivr_week")
MONTHLY_ARPU_SQL = _arpu_sql(month, "delivr_month")


# -- revenue distribution ---------------------------------------------------------------

def revenue_histogram(meals: DataFrame, orders: DataFrame,
                      revenue: DataFrame | None = None) -> DataFrame:
    """Users by lifetime revenue rounded to the nearest 100 (NULL revenue is its own bin).

    ``revenue`` may pass :func:`user_revenue` already computed (and stored).
    """
    if revenue is None:
        revenue = user_revenue(meals, orders)
    return (histogram(revenue, "revenue", 2, "nearest", "revenue_100",
                      [F.count(F.lit(1)).alias("users")])
            .select(F.col("revenue_100").cast(DecimalType(38, 0)), "users")
            .orderBy(F.asc_nulls_last("revenue_100")))


def kpi_revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of users by lifetime revenue, in bins of 100."""
    meals, orders, _ = load(spark, data_dir)
    return revenue_histogram(meals, orders)


_USER_REVENUE_SQL = """
user_revenue AS (
  SELECT o.user_id, sum(m.meal_price * o.order_quantity) AS revenue
  FROM meal_orders o JOIN meals m ON m.meal_id = o.meal_id GROUP BY o.user_id)"""

REVENUE_HISTOGRAM_SQL = f"""
WITH {_USER_REVENUE_SQL}
SELECT CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + 10000) // 20000)
            AS HUGEINT) * 100 AS DECIMAL(38,0)) AS revenue_100,
       count(*) AS users
FROM user_revenue GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def order_buckets(orders: DataFrame) -> DataFrame:
    """Users by number of distinct orders: < 8 low, < 15 mid, otherwise high."""
    per_user = orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"))
    group = label_bands("orders", [8, 15],
                        ["Low-orders users", "Mid-orders users", "High-orders users"])
    return per_user.groupBy(group.alias("order_group")).agg(F.count(F.lit(1)).alias("users"))


def kpi_order_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users bucketed by how many distinct orders they placed."""
    return order_buckets(read_table(spark, data_dir, "meal_orders"))


ORDER_BUCKETS_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT order_id) AS n FROM meal_orders GROUP BY user_id)
SELECT CASE WHEN n < 8 THEN 'Low-orders users' WHEN n < 15 THEN 'Mid-orders users'
            ELSE 'High-orders users' END AS order_group,
       count(*) AS users
FROM u GROUP BY 1
"""


def revenue_iqr(meals: DataFrame, orders: DataFrame,
                revenue: DataFrame | None = None) -> DataFrame:
    """Number of users whose lifetime revenue lies within the rounded quartiles.

    ``revenue`` may pass :func:`user_revenue` already computed (and stored).
    """
    if revenue is None:
        revenue = user_revenue(meals, orders)
    rev = revenue.where(F.col("revenue").isNotNull())
    inside = within_percentiles(rev, "revenue", 0.25, 0.75, places=2)
    return inside.agg(F.count(F.lit(1)).alias("users"))


def kpi_revenue_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users whose lifetime revenue lies within the interquartile range."""
    meals, orders, _ = load(spark, data_dir)
    return revenue_iqr(meals, orders)


REVENUE_IQR_SQL = f"""
WITH {_USER_REVENUE_SQL},
r AS (SELECT revenue FROM user_revenue WHERE revenue IS NOT NULL),
b AS (SELECT round(quantile_cont(CAST(revenue AS DECIMAL(38,6)), 0.25), 2) AS p25,
             round(quantile_cont(CAST(revenue AS DECIMAL(38,6)), 0.75), 2) AS p75 FROM r)
SELECT count(*) AS users FROM r, b WHERE r.revenue BETWEEN b.p25 AND b.p75
"""


def user_revenue_median(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """Number of users with revenue and the discrete median of their revenue."""
    med = discrete_percentile(user_revenue(meals, orders), "revenue", 0.5)
    return med.select(F.col("n").alias("users"),
                      F.col("percentile").cast(MONEY).alias("median_revenue"))


def delivery_user_revenue_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median lifetime revenue per user, as an observed value."""
    meals, orders, _ = load(spark, data_dir)
    return user_revenue_median(meals, orders)


USER_REVENUE_MEDIAN_SQL = f"""
WITH {_USER_REVENUE_SQL}
SELECT count(revenue) AS users,
       CAST(quantile_disc(revenue, 0.5) AS DECIMAL(38,2)) AS median_revenue
FROM user_revenue WHERE revenue IS NOT NULL
"""


# -- cohorts, top meals, shares -------------------------------------------------------------

def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order cohort active k months after its cohort month."""
    m = cohort_activity(orders, "user_id", "order_date")
    return m.select("cohort_month", "months_since", "cohort_size", "active_users",
                    div_round("active_users", "cohort_size", 4, integral=True)
                    .cast("double").alias("share"))


def delivery_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention matrix of registration cohorts by months since registration."""
    return cohort_retention(read_table(spark, data_dir, "meal_orders"))


COHORT_RETENTION_SQL = f"""
WITH act AS (SELECT DISTINCT user_id, {month('order_date')} AS m FROM meal_orders
             WHERE order_date IS NOT NULL),
coh AS (SELECT user_id, min(m) AS c FROM act GROUP BY user_id),
x AS (SELECT coh.c AS cohort_month, CAST(date_diff('month', coh.c, act.m) AS INTEGER) AS k,
             count(*) AS active_users
      FROM act JOIN coh USING (user_id) GROUP BY 1, 2),
s AS (SELECT c AS cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT x.cohort_month, x.k AS months_since, s.cohort_size, x.active_users,
       {rounded_ratio('x.active_users', 's.cohort_size', 4)} AS share
FROM x JOIN s USING (cohort_month)
"""


def top_meals_per_month(meals: DataFrame, orders: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue meals of each month (ties: smaller meal_id first)."""
    dated = orders.where(F.col("order_date").isNotNull())
    per = (order_revenue(meals, dated, [period_start("order_date", "month").alias("delivr_month")])
           .groupBy("delivr_month", "meal_id")
           .agg(F.sum("amount").alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    ranked = top_per_group(per, ["delivr_month"], [F.desc("revenue"), F.asc("meal_id")], n)
    return ranked.select("delivr_month", F.col("rank").cast("int"), "meal_id",
                         F.col("revenue").cast(MONEY))


def delivery_top_meals_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue meals in each month."""
    meals, orders, _ = load(spark, data_dir)
    return top_meals_per_month(meals, orders)


TOP_MEALS_PER_MONTH_SQL = f"""
WITH p AS (
  SELECT {month('o.order_date')} AS delivr_month, o.meal_id,
         sum(m.meal_price * o.order_quantity) AS revenue
  FROM meal_orders o JOIN meals m ON m.meal_id = o.meal_id
  WHERE o.order_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY delivr_month ORDER BY revenue DESC, meal_id)
             AS rank FROM p WHERE revenue IS NOT NULL)
SELECT delivr_month, CAST(rank AS INTEGER) AS rank, meal_id,
       CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM r WHERE rank <= 3
"""


def meal_revenue_share(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """Each meal's revenue and its share of total revenue over the whole period."""
    per = order_revenue(meals, orders, []).groupBy("meal_id").agg(
        F.sum("amount").cast(MONEY).alias("revenue"))
    return share_of_total(per, "revenue").select("meal_id", "revenue", "share")


def delivery_meal_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meal's share of total revenue."""
    meals, orders, _ = load(spark, data_dir)
    return meal_revenue_share(meals, orders)


MEAL_REVENUE_SHARE_SQL = """
WITH p AS (
  SELECT o.meal_id, CAST(sum(m.meal_price * o.order_quantity) AS DECIMAL(38,2)) AS revenue
  FROM meal_orders o JOIN meals m ON m.meal_id = o.meal_id GROUP BY 1),
t AS (SELECT sum(revenue) AS total FROM p)
SELECT meal_id, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS share
FROM p, t
"""


# -- activity ---------------------------------------------------------------------------------

def weekly_active_users(orders: DataFrame) -> DataFrame:
    """Distinct users, distinct orders and lines per Monday-start week."""
    week = "delivr_week"
    dated = orders.where(F.col("order_date").isNotNull()).withColumn(week, period_start("order_date", "week"))
    lines = dated.groupBy(week).agg(F.count(F.lit(1)).alias("lines"))
    users, placed = distinct_numbers(dated, week, "user_id", "active_users"), distinct_numbers(dated, week, "order_id", "orders")
    return lines.join(users, week).join(placed, week).select(week, "active_users", "orders", "lines").orderBy(week)


def delivery_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and orders per week."""
    return weekly_active_users(read_table(spark, data_dir, "meal_orders"))


WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT {week('order_date')} AS delivr_week, count(DISTINCT user_id) AS active_users,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM meal_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


# -- planning and suggestions -----------------------------------------------------------------

def demand_forecast(orders: DataFrame, start: date, months: int = 3, history: int = 12) -> DataFrame:
    """Forecast and actual quantity of every meal in each of the ``months`` from ``start`` on.

    A straight line through the total quantities of the last ``history`` months
    predicts the coming totals, and each meal gets the share that it had of them:
    single meals sell too few a month to have a trend of their own.  Only lines dated
    before ``start`` shape the forecast, and only meals ordered by then have one.
    """
    ahead = F.year("order_date") * 12 + F.month("order_date") - (start.year * 12 + start.month)
    monthly = (orders.where(F.col("meal_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_quantity") > 0))
               .groupBy("meal_id", ahead.alias("ahead")).agg(F.sum("order_quantity").alias("quantity")))
    recent = F.when(F.col("ahead").between(-history, -1), F.col("quantity"))
    line = (monthly.groupBy("ahead").agg(F.sum("quantity").alias("quantity"))
            .agg(F.regr_slope(recent, F.col("ahead")).alias("slope"), F.regr_intercept(recent, F.col("ahead")).alias("level"),
                 F.avg(recent).alias("mean"), F.sum(recent).alias("all_recent")))
    per_meal = (monthly.groupBy("meal_id")
                .agg(F.coalesce(F.sum(recent), F.lit(0)).alias("recent"), F.min("ahead").alias("first"),
                     F.array(*[F.coalesce(F.sum(F.when(F.col("ahead") == k, F.col("quantity"))), F.lit(0))
                               for k in range(months)]).alias("actuals"))
                .where(F.col("first") < 0))
    total = F.greatest(F.coalesce(F.col("level") + F.col("slope") * F.col("k"), "mean", F.lit(0.0)), F.lit(0.0))
    share = F.coalesce(F.try_divide("recent", "all_recent"), F.lit(0.0))
    return (per_meal.crossJoin(F.broadcast(line)).select("*", F.posexplode("actuals").alias("k", "actual"))
            .select("meal_id", F.add_months(F.lit(start), F.col("k")).alias("month"), (share * total).alias("forecast"), "actual"))


def delivery_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity of each meal forecast for the last quarter of 2024, to plan stock, beside what was ordered."""
    return demand_forecast(read_table(spark, data_dir, "meal_orders"), date(2024, 10, 1))


def meal_companions(orders: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` meals that share most orders with each meal, and their share of its orders.

    An order has a handful of lines, so its pairs are few.  Each meal is also paired with
    itself, which counts its orders in the same pass.  Two meals are counted as one pair and
    seen from both sides only then.  No companion shares more orders with a meal than it has,
    so a meal's pair with itself goes first and is ranked along: all other pairs than the best
    are dropped before anything is gathered per meal.
    """
    baskets = (orders.where(F.col("order_id").isNotNull() & F.col("meal_id").isNotNull())
               .groupBy("order_id").agg(F.collect_set("meal_id").alias("meals")))
    pairs = (baskets.select(F.explode("meals").alias("one"), "meals").select("one", F.explode("meals").alias("other"))
             .where(F.col("one") <= F.col("other"))
             .groupBy("one", "other").agg(F.count(F.lit(1)).alias("shared_orders")))
    side = lambda meal, companion: F.struct(F.col(meal).alias("meal_id"), F.col(companion).alias("companion_id"))
    sides = pairs.select(F.inline(F.array_distinct(F.array(side("one", "other"), side("other", "one")))), "shared_orders")
    itself = F.col("meal_id") == F.col("companion_id")
    best = top_per_group(sides, ["meal_id"], [F.desc(itself), F.desc("shared_orders"), F.asc("companion_id")], n + 1)
    own = F.max(F.when(itself, F.col("shared_orders"))).over(Window.partitionBy("meal_id"))
    return (best.withColumn("orders", own).where(~itself)
            .select("meal_id", "companion_id", "shared_orders", (F.col("shared_orders") / F.col("orders")).alias("share")))


def delivery_meal_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three meals most often ordered together with each meal, to suggest at checkout."""
    return meal_companions(read_table(spark, data_dir, "meal_orders"))


MEAL_COMPANIONS_SQL = """
WITH held AS (SELECT DISTINCT order_id, meal_id FROM meal_orders WHERE order_id IS NOT NULL AND meal_id IS NOT NULL),
pairs AS (SELECT a.meal_id, b.meal_id AS companion_id, count(*) AS shared_orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.meal_id <> b.meal_id GROUP BY ALL),
orders AS (SELECT meal_id, count(*) AS n FROM held GROUP BY meal_id)
SELECT meal_id, companion_id, shared_orders, shared_orders / n AS share FROM pairs JOIN orders USING (meal_id)
QUALIFY row_number() OVER (PARTITION BY meal_id ORDER BY shared_orders DESC, companion_id) <= 3
"""


# -- data checks ------------------------------------------------------------------------------

def unmatched_lines(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month (NULL month included): order lines whose meal is NULL or not on the menu."""
    menu = meals.select("meal_id").where(F.col("meal_id").isNotNull()).distinct()
    missing = orders.join(menu, "meal_id", "left_anti")   # NULL meal_id never matches
    return (missing.groupBy(period_start("order_date", "month").alias("delivr_month"))
            .agg(F.count(F.lit(1)).alias("unmatched_lines"),
                 F.count_if(F.col("meal_id").isNull()).alias("null_meal_lines")))


def delivery_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose meal is missing from the menu, counted per month."""
    meals, orders, _ = load(spark, data_dir)
    return unmatched_lines(meals, orders)


UNMATCHED_LINES_SQL = f"""
SELECT {month('order_date')} AS delivr_month, count(*) AS unmatched_lines,
       count(*) FILTER (WHERE meal_id IS NULL) AS null_meal_lines
FROM meal_orders o
WHERE o.meal_id IS NULL OR NOT EXISTS (SELECT 1 FROM meals m WHERE m.meal_id = o.meal_id)
GROUP BY 1
"""


def order_line_completeness(orders: DataFrame) -> DataFrame:
    """Row count and non-NULL counts of every order-line column."""
    return completeness(orders, ["order_id", "user_id", "order_date", "meal_id",
                                 "order_quantity"])


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and non-missing counts of every order-line column."""
    return order_line_completeness(read_table(spark, data_dir, "meal_orders"))


COMPLETENESS_SQL = """
SELECT count(*) AS total_rows, count(order_id) AS count_order_id, count(user_id) AS count_user_id,
       count(order_date) AS count_order_date, count(meal_id) AS count_meal_id,
       count(order_quantity) AS count_order_quantity
FROM meal_orders
"""


def repeated_lines(orders: DataFrame) -> DataFrame:
    """Order lines stored more than once, identical in every column."""
    return repeated_rows(orders, ["order_id", "user_id", "order_date", "meal_id",
                                  "order_quantity"], "copies")


def delivery_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines stored more than once."""
    return repeated_lines(read_table(spark, data_dir, "meal_orders"))


REPEATED_LINES_SQL = """
SELECT order_id, user_id, order_date, meal_id, order_quantity, count(*) AS copies
FROM meal_orders GROUP BY ALL HAVING count(*) > 1
"""


# -- approximate answers for dashboards -------------------------------------------------------

def mau_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of monthly active users (relative standard error ``rsd``)."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(period_start("order_date", "month").alias("delivr_month"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("mau_estimate")))


def delivery_mau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly active users."""
    return mau_approx(read_table(spark, data_dir, "meal_orders"))


def revenue_quartiles_approx(meals: DataFrame, orders: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of lifetime revenue per user (rank error <= N / accuracy)."""
    rev = user_revenue(meals, orders).where(F.col("revenue").isNotNull())
    q = rev.agg(F.percentile_approx("revenue", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(*[F.col("q")[i].cast(MONEY).alias(name)
                      for i, name in enumerate(["p25", "p50", "p75"])])


def delivery_revenue_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of lifetime revenue per user."""
    meals, orders, _ = load(spark, data_dir)
    return revenue_quartiles_approx(meals, orders)


def hot_users_approx(orders: DataFrame, support: float = 0.01,
                     error: float = 0.005) -> DataFrame:
    """Users holding at least ``support`` of all order lines, by a mergeable summary."""
    return (heavy_hitters(orders, "user_id", support, error, "lines_estimate")
            .select(F.col("user_id").cast("bigint"), "lines_estimate"))


def delivery_hot_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate list of the users with the most order lines."""
    return hot_users_approx(read_table(spark, data_dir, "meal_orders"))


# -- loading and the whole job ------------------------------------------------------------------

def load_tables(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Read meals, meal_orders and meal_stock with declared types and store each unchanged.

    Every column is read and written, so a value that does not fit its type
    fails the load.  Returns table_name and row_count counted from the stored copies.
    """
    stored = store.save_all({spec.name: read_table(spark, data_dir, spec, strict=True)
                             for spec in DELIVERY_TABLES})
    out = None
    for name, df in stored.items():
        row = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out


def delivery_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three delivery sources with declared types and store them as tables."""
    return load_tables(spark, data_dir, TableStore.for_session(spark, "delivery"))


LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("meals", "meal_orders", "meal_stock"))


def kpi_report(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Whole delivery-metrics job: load the sources, compute the nine KPIs, store each one.

    The KPIs read the stored copies, so all nine describe exactly the loaded
    data.  Two intermediates are computed once and stored: monthly user
    activity (for registrations, MAU growth and retention) and lifetime
    revenue per user (for the histogram and the interquartile count), so the
    order lines are scanned and joined five times rather than nine.  Returns
    one row per stored KPI table with its row count.
    """
    load_tables(spark, data_dir, store)
    meals, orders, stock = (store.load(s.name, s.schema) for s in DELIVERY_TABLES)
    activity = checkpointed(monthly_activity(orders))
    revenue = checkpointed(user_revenue(meals, orders))
    results = {
        "monthly_profit": profit(meals, orders, stock, "month", "delivr_month"),
        "registrations": registrations(activity),
        "mau_growth": growth(activity, "user_id"),
        "order_growth": growth(orders, "order_id"),
        "retention": monthly_retention(activity),
        "weekly_arpu": arpu(meals, orders, "week", "delivr_week"),
        "revenue_histogram": revenue_histogram(meals, orders, revenue),
        "order_buckets": order_buckets(orders),
        "revenue_iqr": revenue_iqr(meals, orders, revenue),
    }
    stored = store.save_all({f"kpi_{name}": df for name, df in results.items()})
    out = None
    for name in results:
        row = stored[f"kpi_{name}"].agg(F.lit(name).alias("kpi"), F.count(F.lit(1)).alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out


def delivery_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole delivery-metrics job: load, compute the nine KPI results and store each one."""
    return kpi_report(spark, data_dir, TableStore.for_session(spark, "delivery"))


# -- stock planning ---------------------------------------------------------------------------

def stock_coverage(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per month and meal: units ordered, units stocked and stocked / ordered.

    Both sides are aggregated on (month, meal_id) before a full outer join, so
    meals that were ordered but never stocked (or stocked but never ordered)
    appear with NULL on the missing side.  Both aggregates are hash-partitioned
    on the join keys, so the join itself adds no shuffle.
    """
    ordered = (orders.where(F.col("order_date").isNotNull() & F.col("meal_id").isNotNull())
               .groupBy(period_start("order_date", "month").alias("delivr_month"), "meal_id")
               .agg(F.sum("order_quantity").cast("bigint").alias("ordered_units")))
    stocked = (stock.where(F.col("stocking_date").isNotNull() & F.col("meal_id").isNotNull())
               .groupBy(period_start("stocking_date", "month").alias("delivr_month"), "meal_id")
               .agg(F.sum("stocked_quantity").cast("bigint").alias("stocked_units")))
    both = ordered.join(stocked, ["delivr_month", "meal_id"], "full")
    coverage = F.when(F.col("ordered_units") > 0,
                      F.col("stocked_units").cast("double") / F.col("ordered_units"))
    return both.select("delivr_month", "meal_id", "ordered_units", "stocked_units",
                       coverage.alias("coverage"))


def delivery_stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units stocked against units ordered per meal and month."""
    return stock_coverage(read_table(spark, data_dir, "meal_orders"),
                          read_table(spark, data_dir, "meal_stock"))


STOCK_COVERAGE_SQL = f"""
WITH o AS (SELECT {month('order_date')} AS delivr_month, meal_id,
                  CAST(sum(order_quantity) AS BIGINT) AS ordered_units
           FROM meal_orders WHERE order_date IS NOT NULL AND meal_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT {month('stocking_date')} AS delivr_month, meal_id,
             CAST(sum(stocked_quantity) AS BIGINT) AS stocked_units
      FROM meal_stock WHERE stocking_date IS NOT NULL AND meal_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(o.delivr_month, s.delivr_month) AS delivr_month,
       coalesce(o.meal_id, s.meal_id) AS meal_id, o.ordered_units, s.stocked_units,
       CASE WHEN o.ordered_units > 0 THEN CAST(s.stocked_units AS DOUBLE) / o.ordered_units END
         AS coverage
FROM o FULL JOIN s ON o.delivr_month = s.delivr_month AND o.meal_id = s.meal_id
"""
