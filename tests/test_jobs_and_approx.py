"""Queries without a fixed result: approximate answers, previews and whole jobs."""

from __future__ import annotations

import math
import os

import pytest

from sparkfolio.plans import carbon as K
from sparkfolio.plans import delivery as D
from sparkfolio.plans import games as G
from sparkfolio.plans import part_sales as P
from sparkfolio.sources import TableStore


def _same_rows(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_preview_rows_come_from_the_table(spark, data_dirs):
    d = data_dirs["odd"]
    rows = P.moto_preview(spark, d).collect()
    table = spark.read.parquet(f"{d}/part_sales.parquet").collect()
    assert len(rows) == min(5, len(table))
    for r in rows:
        assert sum(1 for t in table if t == r) >= sum(1 for x in rows if x == r)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_kpi_report_stores_each_kpi(spark, data_dirs, scratch_dir, folder):
    d = data_dirs[folder]
    store = TableStore(spark, os.path.join(scratch_dir, "delivery"))
    summary = {r.kpi: r.rows for r in D.kpi_report(spark, d, store).collect()}
    assert len(summary) == 9
    meals, orders, _ = D.load(spark, d)
    direct = {
        "registrations": D.registrations(orders),
        "mau_growth": D.growth(orders, "user_id"),
        "retention": D.monthly_retention(orders),
        "revenue_histogram": D.revenue_histogram(meals, orders),
        "order_buckets": D.order_buckets(orders),
        "revenue_iqr": D.revenue_iqr(meals, orders),
    }
    for name, df in direct.items():
        assert _same_rows(store.load(f"kpi_{name}"), df), name
    assert summary["monthly_profit"] == D.kpi_monthly_profit(spark, d).count()


def test_golden_age_job_matches_direct_query(spark, data_dirs, scratch_dir):
    d = data_dirs["odd"]
    store = TableStore(spark, os.path.join(scratch_dir, "games"))
    for _ in range(2):
        got = G.golden_age_report(spark, d, store)
    assert got.collect() == G.games_consensus_sales(spark, d).collect()
    assert store.load("top_critic_years").count() <= 10


def test_part_sales_and_carbon_jobs(spark, data_dirs, scratch_dir):
    d = data_dirs["odd"]
    store = TableStore(spark, os.path.join(scratch_dir, "jobs"))
    assert _same_rows(P.sales_report(spark, d, store), P.moto_wholesale_net_revenue(spark, d))
    loaded = store.load("part_sales").collect()
    shown = store.load("preview").collect()
    assert len(shown) == min(5, len(loaded)) and all(r in loaded for r in shown)
    assert _same_rows(K.emissions_report(spark, d, store), K.carbon_industry_footprint(spark, d))
    source = spark.read.parquet(f"{d}/product_emissions.parquet")
    assert _same_rows(store.load("product_emissions"), source)
