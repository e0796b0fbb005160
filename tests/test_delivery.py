"""Delivery analyses: agreement with SQL on real tables and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkfolio.functions import div_round
from sparkfolio.operators import histogram
from sparkfolio.plans import delivery as D
from support import assert_same, duck, make_df

PAIRS = [
    ("kpi_monthly_profit", "MONTHLY_PROFIT_SQL", True),
    ("delivery_weekly_profit", "WEEKLY_PROFIT_SQL", True),
    ("kpi_registrations", "REGISTRATIONS_SQL", True),
    ("kpi_mau_growth", "MAU_GROWTH_SQL", True),
    ("kpi_order_growth", "ORDER_GROWTH_SQL", True),
    ("kpi_retention", "RETENTION_SQL", True),
    ("kpi_weekly_arpu", "WEEKLY_ARPU_SQL", True),
    ("kpi_monthly_arpu", "MONTHLY_ARPU_SQL", True),
    ("kpi_revenue_histogram", "REVENUE_HISTOGRAM_SQL", True),
    ("kpi_order_buckets", "ORDER_BUCKETS_SQL", False),
    ("kpi_revenue_iqr", "REVENUE_IQR_SQL", False),
    ("delivery_user_revenue_median", "USER_REVENUE_MEDIAN_SQL", False),
    ("delivery_cohort_retention", "COHORT_RETENTION_SQL", False),
    ("delivery_top_meals_per_month", "TOP_MEALS_PER_MONTH_SQL", False),
    ("delivery_meal_revenue_share", "MEAL_REVENUE_SHARE_SQL", False),
    ("delivery_weekly_active_users", "WEEKLY_ACTIVE_USERS_SQL", True),
    ("delivery_unmatched_lines", "UNMATCHED_LINES_SQL", False),
    ("delivery_completeness", "COMPLETENESS_SQL", False),
    ("delivery_repeated_lines", "REPEATED_LINES_SQL", False),
    ("delivery_stock_coverage", "STOCK_COVERAGE_SQL", False),
    ("delivery_meal_profit", "MEAL_PROFIT_SQL", False),
    ("delivery_meal_margin_trend", "MEAL_MARGIN_TREND_SQL", False),
]

ORDERS = "order_id long, user_id long, order_date date, meal_id long, order_quantity int"
MEALS = "meal_id long, meal_price decimal(8,2), meal_cost decimal(8,2)"
STOCK = "stocking_date date, meal_id long, stocked_quantity int"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", PAIRS)
def test_matches_sql(spark, data_dirs, folder, name, sql, ordered):
    d = data_dirs[folder]
    assert_same(getattr(D, name)(spark, d), duck(d), getattr(D, sql), ordered)


def _d(m, day=1):
    return dt.date(2024, m, day)


def test_profit_needs_both_sides(spark):
    meals = make_df(spark, [(1, Decimal("2.00"), Decimal("1.00"))], MEALS)
    orders = make_df(spark, [(1, 1, _d(1), 1, 3), (2, 1, _d(2), 1, 1)], ORDERS)
    stock = make_df(spark, [(_d(2), 1, 1), (_d(3), 1, 5)], STOCK)
    rows = D.profit(meals, orders, stock).collect()
    assert [(r.delivr_month, r.profit) for r in rows] == [(_d(2), Decimal("1.00"))]


def _users(spark):
    rows = [(1, "a", _d(1)), (2, "b", _d(1)), (3, "c", _d(1)), (4, "a", _d(2)),
            (5, "a", _d(4)), (6, "b", _d(4))]
    ids = {"a": 1, "b": 2, "c": 3}
    return make_df(spark, [(o, ids[u], d, 1, 1) for o, u, d in rows], ORDERS)


def test_growth_and_retention(spark):
    orders = _users(spark)
    growth = [r.growth for r in D.growth(orders, "user_id").collect()]
    assert growth == [2.0, -0.67, 1.0]
    kept = [r.retention_rate for r in D.monthly_retention(orders).collect()]
    assert kept == [0.33, 0.0, 0.0]


def test_exact_ratio_rounding(spark):
    df = spark.range(1).select(F.lit(29).alias("n"), F.lit(200).alias("d"))
    assert df.select(div_round("n", "d", 2, integral=True)).first()[0] == Decimal("0.15")
    exact = spark.sql("SELECT 100.00BD AS n, 20001BD AS d, 1004999999BD AS v, 1000000000BD AS b, -1005000000BD AS w")
    row = exact.select(div_round("n", "d", 2), div_round("v", "b", 2), div_round("w", "b", 2)).first()
    assert tuple(row) == (Decimal("0.00"), Decimal("1.00"), Decimal("-1.01"))


def test_histogram_and_buckets(spark):
    df = make_df(spark, [(Decimal("149"),), (Decimal("150"),), (Decimal("250"),)],
                 "v decimal(10,0)")
    near = sorted(r.bin for r in histogram(df, "v", 2, "nearest").collect())
    assert [int(b) for b in near] == [100, 200, 300]
    ints = df.select(F.col("v").cast("int").alias("v"))
    counts = {r.bin: r["count"] for r in histogram(ints, "v", 2, "floor").collect()}
    assert counts == {100: 2, 200: 1}


def test_order_bucket_law(spark, data_dirs):
    orders = D.load(spark, data_dirs["odd"])[1]
    total = sum(r.users for r in D.order_buckets(orders).collect())
    assert total == orders.select("user_id").distinct().count()


def test_revenue_iqr_small_case(spark):
    meals = make_df(spark, [(1, Decimal("1.00"), Decimal("0"))], MEALS)
    orders = make_df(spark, [(i, i, _d(1), 1, i) for i in (1, 2, 3, 4)]
                     + [(5, 5, _d(1), None, 1)], ORDERS)
    assert D.revenue_iqr(meals, orders).first().users == 2
    med = D.user_revenue_median(meals, orders).first()
    assert (med.users, med.median_revenue) == (4, Decimal("2.00"))


def test_cohort_shares(spark):
    rows = D.cohort_retention(_users(spark)).collect()
    got = {(r.cohort_month, r.months_since): (r.cohort_size, r.active_users, r.share)
           for r in rows}
    assert got[(_d(1), 0)] == (3, 3, 1.0)
    assert got[(_d(1), 1)] == (3, 1, 0.3333)
    assert got[(_d(1), 3)] == (3, 2, 0.6667)


def test_top_meals_ties_break_by_id(spark):
    meals = make_df(spark, [(m, Decimal("1.00"), Decimal("0")) for m in (1, 2, 3, 4)], MEALS)
    orders = make_df(spark, [(m, 1, _d(1), m, 5) for m in (4, 3, 2, 1)], ORDERS)
    rows = D.top_meals_per_month(meals, orders).orderBy("rank").collect()
    assert [r.meal_id for r in rows] == [1, 2, 3]


def test_shares_sum_to_one(spark, data_dirs):
    meals, orders, _ = D.load(spark, data_dirs["sf0.001"])
    total = D.meal_revenue_share(meals, orders).agg(F.sum("share")).first()[0]
    assert math.isclose(total, 1.0, rel_tol=1e-9)


def test_mau_estimate_within_five_percent(spark, data_dirs):
    orders = D.load(spark, data_dirs["sf0.01"])[1]
    exact = {r.delivr_month: r.n for r in
             orders.where(F.col("order_date").isNotNull())
             .groupBy(F.trunc("order_date", "month").alias("delivr_month"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.delivr_month: r.mau_estimate for r in D.mau_approx(orders).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_quartile_ranks_within_one_percent(spark, data_dirs):
    meals, orders, _ = D.load(spark, data_dirs["sf0.01"])
    values = sorted(r.revenue for r in D.user_revenue(meals, orders).collect()
                    if r.revenue is not None)
    n = len(values)
    got = D.revenue_quartiles_approx(meals, orders).first()
    for q, v in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
    assert got.p25 <= got.p50 <= got.p75


def test_hot_users_against_brute_force(spark, data_dirs):
    orders = D.load(spark, data_dirs["sf0.01"])[1].repartition(7)
    n = orders.count()
    exact = {r.user_id: r["count"] for r in orders.groupBy("user_id").count().collect()}
    got = {r.user_id: r.lines_estimate for r in D.hot_users_approx(orders).collect()}
    for user, c in exact.items():
        if c >= 0.01 * n:
            assert user in got
    for user, est in got.items():
        assert exact[user] >= 0.005 * n
        assert exact[user] - 0.005 * n <= est <= exact[user]


def test_meal_profit_keeps_one_sided_meals(spark):
    # Meal 1 is listed twice on the menu; meal 2 is only sold, meal 3 only stocked.
    meals = make_df(spark, [(1, Decimal("2.00"), Decimal("1.00")),
                            (1, Decimal("3.00"), Decimal("1.50")),
                            (2, Decimal("5.00"), Decimal("4.00")),
                            (3, Decimal("9.00"), Decimal("6.00"))], MEALS)
    orders = make_df(spark, [(1, 1, _d(1), 1, 2), (2, 1, _d(1, 9), 1, None),
                             (3, 2, _d(1), 2, 1), (4, 2, None, 2, 7)], ORDERS)
    stock = make_df(spark, [(_d(1, 3), 1, 4), (_d(1, 3), 3, 1)], STOCK)
    got = {(r.delivr_month, r.meal_id): (r.revenue, r.cost, r.profit)
           for r in D.meal_profit(meals, orders, stock).collect()}
    assert got == {
        (_d(1), 1): (Decimal("10.00"), Decimal("10.00"), Decimal("0.00")),
        (_d(1), 2): (Decimal("5.00"), None, Decimal("5.00")),
        (_d(1), 3): (None, Decimal("6.00"), Decimal("-6.00")),
    }


def test_meal_margin_trend_compares_calendar_months(spark):
    meals = make_df(spark, [(1, Decimal("2.00"), Decimal("1.00"))], MEALS)
    orders = make_df(spark, [(1, 1, _d(1), 1, 5), (2, 1, _d(2), 1, 3), (3, 1, _d(4), 1, 1)],
                     ORDERS)
    stock = make_df(spark, [(_d(2), 1, 2)], STOCK)
    got = {r.delivr_month: (r.profit, r.previous_profit, r.profit_change)
           for r in D.meal_margin_trend(meals, orders, stock).collect()}
    assert got == {_d(1): (Decimal("10.00"), None, None),
                   _d(2): (Decimal("4.00"), Decimal("10.00"), Decimal("-6.00")),
                   _d(4): (Decimal("2.00"), None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_last_month(spark, data_dirs, folder):
    if folder not in data_dirs:
        pytest.skip(f"no {folder} tables")
    rows = D.delivery_demand_forecast(spark, data_dirs[folder]).toPandas()
    september = dict(duck(data_dirs[folder]).sql("""
        SELECT meal_id, sum(order_quantity) FROM meal_orders
        WHERE order_quantity > 0 AND order_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30' GROUP BY meal_id""").fetchall())
    naive = (rows.meal_id.map(september).fillna(0).astype(float) - rows.actual).abs().sum()
    assert (rows.forecast - rows.actual).abs().sum() <= 0.9 * naive
    assert (rows.groupby("meal_id").size() == 3).all() and (rows.forecast >= 0).all()


def test_forecast_ignores_later_lines(spark):
    # Made-up lines: the meal grows by one a month; what follows the start must not matter.
    lines = [(m + 1, 1, dt.date(2024, m, 5), m) for m in range(1, 10)] + [(90, None, dt.date(2024, 1, 1), 5), (91, 2, dt.date(2024, 11, 1), 5)]
    schema = "order_id long, meal_id long, order_date date, order_quantity int"
    later = [(99, 1, dt.date(2024, 10, 3), 1000)]
    one, other = (sorted(D.demand_forecast(spark.createDataFrame(x, schema), dt.date(2024, 10, 1)).collect()) for x in (lines, lines + later))
    assert [round(r.forecast, 6) for r in one] == [round(r.forecast, 6) for r in other] == [10, 11, 12]
    assert [r.actual for r in one] == [0, 0, 0] and [r.actual for r in other] == [1000, 0, 0]


def test_companions_are_ranked_before_they_are_gathered(spark):
    """Made-up orders: 1 and 2 always come together, 9 comes alone; repeated lines and missing ids change nothing."""
    held = {10: (1, 2, 3, 4, 5), 11: (1, 2, 5), 12: (2, 1), 13: (9,), 14: (5, 4), None: (1, 9)}
    lines = [(order, meal) for order, meals in held.items() for meal in meals] + [(12, 1), (12, None), (13, None)]
    companions = D.meal_companions(spark.createDataFrame(lines, "order_id long, meal_id long"))
    expected = {1: [(2, 3, 1.0), (5, 2, 2 / 3), (3, 1, 1 / 3)], 2: [(1, 3, 1.0), (5, 2, 2 / 3), (3, 1, 1 / 3)], 3: [(1, 1, 1.0), (2, 1, 1.0), (4, 1, 1.0)],
                4: [(5, 2, 1.0), (1, 1, 0.5), (2, 1, 0.5)], 5: [(1, 2, 2 / 3), (2, 2, 2 / 3), (4, 2, 2 / 3)]}
    assert sorted(map(tuple, companions.collect())) == sorted((meal, *row) for meal, rows in expected.items() for row in rows)
    plan = companions._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit.*Partial", plan), plan
