"""Motorcycle part-sales analyses: wholesale net revenue, payment fees, loading.

``part_sales`` holds one row per order (June to August 2021) with warehouse,
client type, product line, total and the payment fee as a fraction of the
total.  Money is summed as exact decimals (each row's double amount is fixed
to 10 decimal places first), so totals do not depend on how rows are
partitioned, and each total is rounded once at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkfolio.functions import period_start, summer_month_name
from sparkfolio.operators import net_amount
from sparkfolio.sources import TableStore, read_table
from sparkfolio.sources.schemas import PART_SALES

EXACT = DecimalType(38, 10)
WHOLESALE = "Wholesale"
#: The sales period the table is meant to cover.
PERIOD_START, PERIOD_END = dt.date(2021, 6, 1), dt.date(2021, 8, 31)


def money_sum(amount: Column, places: int = 2) -> Column:
    """Exact decimal sum of double amounts, rounded half away from zero, as a double."""
    return F.round(F.sum(amount.cast(EXACT)), places).cast("double")


def wholesale_groups(sales: DataFrame) -> DataFrame:
    """Wholesale net revenue per product line, summer month name and warehouse, unsorted.

    Works on batch and streaming DataFrames alike; only ``client_type`` equal
    to ``Wholesale`` exactly counts, and months other than June to August (or
    a NULL date) give a NULL month.
    """
    wholesale = sales.where(F.col("client_type") == WHOLESALE)
    return net_amount(wholesale, [F.col("product_line"), summer_month_name("date").alias("month"),
                                  F.col("warehouse")], "total", "payment_fee", "net_revenue")


def report_order(df: DataFrame) -> DataFrame:
    """Product line, then month name as text (NULL last), then revenue descending."""
    return df.orderBy(F.asc_nulls_last("product_line"), F.asc_nulls_last("month"),
                      F.desc_nulls_first("net_revenue"), F.asc_nulls_last("warehouse"))


def wholesale_net_revenue(sales: DataFrame) -> DataFrame:
    """Wholesale net revenue after fees per product line, summer month name and warehouse."""
    return report_order(wholesale_groups(sales))


def moto_wholesale_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale net revenue after payment fees by product line, month and warehouse."""
    return wholesale_net_revenue(read_table(spark, data_dir, "part_sales"))


WHOLESALE_NET_REVENUE_SQL = """
SELECT product_line,
       CASE month(date) WHEN 6 THEN 'June' WHEN 7 THEN 'July' WHEN 8 THEN 'August' END AS month,
       warehouse,
       CAST(round(sum(CAST(total * (1 - payment_fee) AS DECIMAL(38,10))), 2) AS DOUBLE)
         AS net_revenue
FROM part_sales WHERE client_type = 'Wholesale'
GROUP BY 1, 2, 3
ORDER BY product_line NULLS LAST, month NULLS LAST, net_revenue DESC NULLS FIRST
"""


def preview(sales: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the table, unchanged (a limit without sorting reads only a few rows)."""
    return sales.limit(n)


def moto_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of any five order rows of the part sales table."""
    return preview(read_table(spark, data_dir, "part_sales"))


def payment_fees(sales: DataFrame) -> DataFrame:
    """Orders, gross total and fees per month, payment method and client type."""
    return (sales.where(F.col("date").isNotNull())
            .groupBy(period_start("date", "month").alias("month_start"), "payment", "client_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_sum(F.col("total")).alias("gross"),
                 money_sum(F.col("total") * F.col("payment_fee")).alias("fees")))


def moto_payment_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees paid per payment method and client type each month."""
    return payment_fees(read_table(spark, data_dir, "part_sales"))


PAYMENT_FEES_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, payment, client_type,
       count(*) AS orders,
       CAST(round(sum(CAST(total AS DECIMAL(38,10))), 2) AS DOUBLE) AS gross,
       CAST(round(sum(CAST(total * payment_fee AS DECIMAL(38,10))), 2) AS DOUBLE) AS fees
FROM part_sales WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""


def sales_checks(sales: DataFrame) -> DataFrame:
    """Row count, NULL and repeated order numbers, and rows dated outside the period."""
    repeats = (sales.where(F.col("order_number").isNotNull()).groupBy("order_number")
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
               .agg(F.count(F.lit(1)).alias("repeated_order_numbers")))
    outside = F.col("date").isNull() | ~F.col("date").between(F.lit(PERIOD_START),
                                                              F.lit(PERIOD_END))
    base = sales.agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_if(F.col("order_number").isNull()).alias("null_order_numbers"),
                     F.count_if(outside).alias("rows_outside_period"))
    return base.crossJoin(repeats).select("row_count", "null_order_numbers",
                                          "repeated_order_numbers", "rows_outside_period")


def load_sales(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Read part_sales with its declared types and store it, replacing any earlier copy."""
    return store.save(read_table(spark, data_dir, PART_SALES, strict=True), "part_sales")


def moto_load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the part sales source with declared types, check order numbers, store the table."""
    return sales_checks(load_sales(spark, data_dir, TableStore.for_session(spark, "part_sales")))


LOAD_SALES_SQL = """
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE order_number IS NULL) AS null_order_numbers,
       (SELECT count(*) FROM (SELECT order_number FROM part_sales WHERE order_number IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_order_numbers,
       count(*) FILTER (WHERE date IS NULL OR date < DATE '2021-06-01'
                        OR date > DATE '2021-08-31') AS rows_outside_period
FROM part_sales
"""


def sales_report(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Whole part-sales job: load, store a preview, then store wholesale net revenue and return it.

    The preview (a few rows of the loaded table) is kept as its own small
    table, so it can be inspected after the job without reading the sales.
    """
    sales = load_sales(spark, data_dir, store)
    store.save(preview(sales), "preview")
    return store.save(wholesale_net_revenue(sales), "wholesale_net_revenue")


def part_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole part-sales job: load the table and store wholesale net revenue."""
    return sales_report(spark, data_dir, TableStore.for_session(spark, "part_sales"))


#: Values that a clean table may hold.
ALLOWED = {"warehouse": ("North", "Central", "West"), "client_type": ("Retail", WHOLESALE), "payment": ("Credit card", "Transfer", "Cash")}


def repaired(column: str, allowed: tuple[str, ...]) -> Column:
    """The allowed value that differs only in the case of A to Z or in spaces at the ends, else the value itself."""
    plain = lambda text: F.translate(F.trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(*(F.when(plain(F.col(column)) == plain(F.lit(value)), value) for value in allowed), F.col(column))


def clean_sales(sales: DataFrame) -> DataFrame:
    """All rows with misspelt values repaired, and ``problem``: the first column that is missing or impossible.

    Prices are compared as decimals, as the nearest doubles of two amounts that are a
    cent apart can differ by more.  Cleaning the rows without a problem again changes nothing.
    """
    rows = sales.withColumns({name: repaired(name, allowed) for name, allowed in ALLOWED.items()})
    missing = {f.name: F.col(f.name).isNull() | (F.isnan(f.name) if f.dataType.typeName() in ("double", "float") else F.lit(False))
               for f in sales.schema}
    exact = F.abs(F.col("total").try_cast("decimal(27,8)") - F.col("quantity") * F.col("unit_price").try_cast("decimal(25,8)"))
    rough = F.abs(F.col("total") - F.col("quantity") * F.col("unit_price"))  # for amounts too large for a decimal
    impossible = {name: ~F.col(name).isin(*allowed) for name, allowed in ALLOWED.items()} | {
        "date": ~F.col("date").between(F.lit(PERIOD_START), F.lit(PERIOD_END)),
        "total": ~missing["quantity"] & ~missing["unit_price"] & F.coalesce(exact > F.lit("0.01").cast("decimal(3,2)"), rough > 0.01)}
    problems = [F.when(missing[name] | impossible.get(name, F.lit(False)), name) for name in sales.columns]
    return rows.withColumn("problem", F.coalesce(*problems))


def moto_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the part sales, store clean rows and those set aside as two tables, and return both."""
    checked = clean_sales(read_table(spark, data_dir, PART_SALES, strict=True))
    stored = TableStore.for_session(spark, "part_sales").save_all({
        "clean": checked.where(F.col("problem").isNull()), "quarantine": checked.where(F.col("problem").isNotNull())})
    return stored["clean"].unionByName(stored["quarantine"])


CLEAN_SALES_SQL = """
WITH r AS (
  SELECT order_number, date,
    coalesce(map {'north': 'North', 'central': 'Central', 'west': 'West'}[lower(trim(warehouse, ' '))], warehouse) AS warehouse,
    coalesce(map {'retail': 'Retail', 'wholesale': 'Wholesale'}[lower(trim(client_type, ' '))], client_type) AS client_type,
    product_line, quantity, unit_price, total,
    coalesce(map {'credit card': 'Credit card', 'transfer': 'Transfer', 'cash': 'Cash'}[lower(trim(payment, ' '))], payment) AS payment,
    payment_fee FROM part_sales)
SELECT *, CASE
  WHEN order_number IS NULL THEN 'order_number'
  WHEN date IS NULL OR date NOT BETWEEN DATE '2021-06-01' AND DATE '2021-08-31' THEN 'date'
  WHEN warehouse IS NULL OR warehouse NOT IN ('North', 'Central', 'West') THEN 'warehouse'
  WHEN client_type IS NULL OR client_type NOT IN ('Retail', 'Wholesale') THEN 'client_type'
  WHEN product_line IS NULL THEN 'product_line'
  WHEN quantity IS NULL THEN 'quantity'
  WHEN unit_price IS NULL OR isnan(unit_price) THEN 'unit_price'
  WHEN total IS NULL OR isnan(total) OR round(abs(total - quantity * unit_price), 6) > 0.01 THEN 'total'
  WHEN payment IS NULL OR payment NOT IN ('Credit card', 'Transfer', 'Cash') THEN 'payment'
  WHEN payment_fee IS NULL OR isnan(payment_fee) THEN 'payment_fee' END AS problem
FROM r
"""
