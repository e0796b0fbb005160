"""Physical plans: filters reach the scan, no Python in SQL plans, no unbounded cross joins."""

from __future__ import annotations

import pytest

from sparkfolio.plans import carbon, delivery, games, part_sales

QUERIES = [
    delivery.kpi_monthly_profit, delivery.kpi_retention, delivery.kpi_weekly_arpu,
    delivery.kpi_revenue_iqr, delivery.delivery_cohort_retention,
    delivery.delivery_top_meals_per_month, delivery.delivery_meal_revenue_share,
    
    games.games_consensus_sales, games.games_top_critic_years, games.games_platform_share,
    part_sales.moto_wholesale_net_revenue, carbon.carbon_top_products_per_industry,
    carbon.carbon_stage_shares,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian_product(spark, data_dirs, fn):
    plan = _plan(fn(spark, data_dirs["sf0.001"]))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "MapInPandas"):
        assert node not in plan


def test_filters_reach_the_scan(spark, data_dirs):
    plan = _plan(carbon.carbon_industry_footprint(spark, data_dirs["sf0.001"]))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2017)]" in plan
    plan = _plan(part_sales.moto_wholesale_net_revenue(spark, data_dirs["sf0.001"]))
    assert "EqualTo(client_type,Wholesale)" in plan


def test_scans_read_only_needed_columns(spark, data_dirs):
    plan = _plan(games.games_missing_reviews(spark, data_dirs["sf0.001"]))
    assert "ReadSchema: struct<game:string>" in plan
    assert "platform" not in plan


def test_top_k_is_not_a_full_sort(spark, data_dirs):
    plan = _plan(games.games_best_sellers(spark, data_dirs["sf0.001"]))
    assert "TakeOrderedAndProject" in plan
