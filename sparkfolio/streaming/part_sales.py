"""Wholesale net revenue kept current as part-sales orders arrive.

The streaming aggregate is the batch analysis itself
(:func:`sparkfolio.plans.part_sales.wholesale_groups`): exact decimal sums
per product line, month and warehouse, rounded as they are emitted.  Rows
dated outside June to August count under a NULL month; nothing is dropped
for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.plans.part_sales import report_order, wholesale_groups
from sparkfolio.sources.schemas import PART_SALES
from sparkfolio.streaming.runner import file_stream, run_until_caught_up


def net_revenue_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the wholesale net-revenue stream over ``folder`` until caught up; return the result."""
    sales = file_stream(spark, folder, PART_SALES.schema, pattern, max_files_per_trigger)
    return run_until_caught_up(spark, wholesale_groups(sales), "wholesale_net_revenue",
                               f"{folder}|{pattern}")


def moto_net_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale net revenue by product line, month and warehouse over the part_sales stream."""
    return report_order(net_revenue_stream(spark, data_dir, "part_sales.parquet"))
