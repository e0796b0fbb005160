"""Typed loading, idempotent stores, load jobs and stream restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sparkfolio.plans import delivery as D
from sparkfolio.plans import part_sales as P
from sparkfolio.sources import SchemaMismatch, TableStore, load_csv, read_table
from sparkfolio.sources.schemas import MEAL_ORDERS, PART_SALES
from sparkfolio.streaming.delivery import (
    MONTHLY_ACTIVE_SQL,
    MONTHLY_REVENUE_SQL,
    active_users_stream,
    revenue_stream,
)
from sparkfolio.streaming.part_sales import net_revenue_stream
from support import assert_same, duck


def test_csv_quotes_and_empty_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.csv")
    with open(path, "wb") as fh:
        # Made-up rows: a doubled quote, a quoted empty field and a bare empty field.
        fh.write(b'id,name,note\r\n1,"say ""hi""",""\r\n2,plain,\r\n')
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("note", StringType())])
    rows = load_csv(spark, path, schema).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 'say "hi"', ""), (2, "plain", None)]


def test_malformed_csv_value_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as fh:
        fh.write("id\nnot-a-number\n")
    schema = StructType([StructField("id", IntegerType())])
    with pytest.raises(Exception):
        load_csv(spark, path, schema).collect()


def test_strict_read_rejects_wrong_types(spark, data_dirs, scratch_dir):
    wrong = os.path.join(scratch_dir, "meal_orders.parquet")
    spark.read.parquet(f"{data_dirs['sf0.001']}/meal_orders.parquet") \
        .withColumn("order_quantity", F.col("order_quantity").cast("string")) \
        .write.parquet(wrong)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "meal_orders", strict=True)


def test_store_keeps_one_copy(spark, data_dirs, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    for _ in range(2):
        out = D.load_tables(spark, data_dirs["odd"], store)
    counts = {r.table_name: r.row_count for r in out.collect()}
    for name in ("meals", "meal_orders", "meal_stock"):
        source = spark.read.parquet(f"{data_dirs['odd']}/{name}.parquet").count()
        assert counts[name] == source == store.load(name).count()


def _landing(spark, data_dir, table, schema, folder, parts):
    """Split a table into ``parts`` files written one after another into ``folder``."""
    df = spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet") \
        .withColumn("_part", F.monotonically_increasing_id() % parts)
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"batch={i}"))
    return [os.path.join(folder, f"batch={i}") for i in range(parts)]


def _copy_into(spark, src, dest, schema):
    spark.read.schema(schema).parquet(src).coalesce(1).write.mode("append").parquet(dest)


def test_delivery_streams_restart_without_loss(spark, data_dirs, scratch_dir):
    data = data_dirs["odd"]
    staged = _landing(spark, data, "meal_orders", MEAL_ORDERS.schema,
                      os.path.join(scratch_dir, "staged"), 4)
    landing = os.path.join(scratch_dir, "landing")
    meals = read_table(spark, data, "meals")
    _copy_into(spark, staged[0], landing, MEAL_ORDERS.schema)
    _copy_into(spark, staged[1], landing, MEAL_ORDERS.schema)
    active_users_stream(spark, landing, "*.parquet", max_files_per_trigger=1).collect()
    revenue_stream(spark, landing, meals, "*.parquet", max_files_per_trigger=1).collect()
    # The stream stops here; more files arrive and it is started again.
    _copy_into(spark, staged[2], landing, MEAL_ORDERS.schema)
    _copy_into(spark, staged[3], landing, MEAL_ORDERS.schema)
    active = active_users_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
    revenue = revenue_stream(spark, landing, meals, "*.parquet", max_files_per_trigger=1)
    con = duck(data)
    assert_same(active, con, MONTHLY_ACTIVE_SQL)
    assert_same(revenue, con, MONTHLY_REVENUE_SQL)
    # Running again with nothing new changes nothing.
    assert_same(active_users_stream(spark, landing, "*.parquet"), con, MONTHLY_ACTIVE_SQL)


def test_part_sales_stream_matches_batch(spark, data_dirs, scratch_dir):
    data = data_dirs["odd"]
    staged = _landing(spark, data, "part_sales", PART_SALES.schema,
                      os.path.join(scratch_dir, "staged"), 3)
    landing = os.path.join(scratch_dir, "landing")
    _copy_into(spark, staged[0], landing, PART_SALES.schema)
    net_revenue_stream(spark, landing, "*.parquet").collect()
    for part in staged[1:]:
        _copy_into(spark, part, landing, PART_SALES.schema)
    got = net_revenue_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
    assert_same(got, duck(data), P.WHOLESALE_NET_REVENUE_SQL.replace(
        "ORDER BY product_line NULLS LAST, month NULLS LAST, net_revenue DESC NULLS FIRST", ""))


def test_failed_save_keeps_the_earlier_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.save(spark.range(3), "case")
    with pytest.raises(Exception, match="made to fail"):
        store.save(spark.range(9).selectExpr("if(id < 8, id, raise_error('made to fail')) AS id"), "case")
    assert store.load("case").count() == 3
    assert os.listdir(scratch_dir) == ["case"]


@pytest.mark.parametrize("lateness,january", [(None, 3), ("40 days", 2)])
def test_active_users_lateness_closes_old_months(spark, scratch_dir, lateness, january):
    # Files arrive in order: January lines, two April lines, then a late
    # January line together with a March line.  Spark drops late rows by the
    # watermark of the batch before, hence the second April file.
    batches = [[(1, 1, dt.date(2024, 1, 5)), (2, 2, dt.date(2024, 1, 9))],
               [(3, 1, dt.date(2024, 4, 2))],
               [(4, 1, dt.date(2024, 4, 8))],
               [(5, 3, dt.date(2024, 1, 20)), (6, 4, dt.date(2024, 3, 3))]]
    landing = os.path.join(scratch_dir, "landing")
    for rows in batches:
        df = spark.createDataFrame([(o, u, d, 7, 1) for o, u, d in rows], MEAL_ORDERS.schema)
        df.coalesce(1).write.mode("append").parquet(landing)
    got = {r.delivr_month: r.mau for r in active_users_stream(
        spark, landing, "*.parquet", max_files_per_trigger=1, lateness=lateness).collect()}
    assert got == {dt.date(2024, 1, 1): january, dt.date(2024, 3, 1): 1,
                   dt.date(2024, 4, 1): 1}
