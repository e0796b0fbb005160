"""Operators checked against brute-force answers on inputs built by the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from sparkfolio.operators import exact_quantiles, heavy_hitters, linear_fit, retention
from support import make_df


def _disc(values, q):
    s = sorted(values)
    return s[max(math.ceil(q * len(s)), 1) - 1]


def _cont(values, q):
    return float(np.quantile(np.array(sorted(values), dtype=float), q))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    # Made-up values with heavy ties and a long tail, plus NULLs.
    values = [float(rng.choice([0, 0, 0, 5, 7])) if rng.random() < 0.3
              else round(rng.expovariate(0.01), 2)
              for _ in range(900)]
    df = make_df(spark, [(v,) for v in values] + [(None,)] * 7, "v double").repartition(5)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    disc = exact_quantiles(df, "v", qs, kind="disc").first()
    cont = exact_quantiles(df, "v", qs, kind="cont").first()
    assert disc.n == cont.n == len(values)
    for i, q in enumerate(qs):
        assert disc[f"q{i}"] == _disc(values, q)
        assert math.isclose(cont[f"q{i}"], _cont(values, q), rel_tol=1e-12, abs_tol=1e-9)


@pytest.mark.parametrize("seed", [4, 5])
def test_exact_quantiles_with_a_hot_value(spark, seed):
    rng = random.Random(seed)
    # Made-up values: one value holds a third of the rows, the rest tie often.
    values = [42.0] * 2000 + [round(rng.uniform(-500, 500), 1) for _ in range(4000)]
    rng.shuffle(values)
    df = make_df(spark, [(v,) for v in values] + [(None,)] * 5, "v double").repartition(7)
    qs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.9, 1.0]
    disc = exact_quantiles(df, "v", qs, kind="disc").first()
    cont = exact_quantiles(df, "v", qs, kind="cont").first()
    assert disc.n == cont.n == len(values)
    for i, q in enumerate(qs):
        assert disc[f"q{i}"] == _disc(values, q)
        assert math.isclose(cont[f"q{i}"], _cont(values, q), rel_tol=1e-12, abs_tol=1e-9)


def test_exact_quantiles_of_decimals(spark):
    from decimal import Decimal
    rng = random.Random(9)
    # Made-up money amounts with many repeats.
    values = [Decimal(rng.randint(0, 3000)) / 100 for _ in range(5000)]
    df = make_df(spark, [(v,) for v in values], "v decimal(12,2)").repartition(4)
    row = exact_quantiles(df, "v", [0.25, 0.5], kind="disc").first()
    assert (row.q0, row.q1) == (_disc(values, 0.25), _disc(values, 0.5))


def test_exact_quantiles_of_nothing(spark):
    df = make_df(spark, [(None,)], "v double")
    row = exact_quantiles(df, "v", [0.5]).first()
    assert (row.n, row.q0) == (0, None)


def test_heavy_hitters_with_a_hot_key(spark):
    rng = random.Random(7)
    # Made-up keys: one key holds a third of all rows, a few others are warm.
    keys = [1] * 3000 + [2] * 200 + [3] * 95 + [4] * 40
    keys += [rng.randint(100, 5000) for _ in range(5665)]
    rng.shuffle(keys)
    df = make_df(spark, [(k,) for k in keys] + [(None,)] * 10, "k long").repartition(6)
    n = len(keys) + 10
    got = {r.k: r.estimate for r in heavy_hitters(df, "k", 0.01, 0.005).collect()}
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n and exact[k] - 0.005 * n <= est <= exact[k]


def test_retention_is_a_share(spark, data_dirs):
    orders = spark.read.parquet(f"{data_dirs['odd']}/meal_orders.parquet")
    rates = [r.retention_rate for r in retention(orders, "user_id", "order_date").collect()]
    assert rates and all(0 <= float(r) <= 1 for r in rates)


def test_results_do_not_depend_on_partitioning(spark, data_dirs):
    orders = spark.read.parquet(f"{data_dirs['sf0.001']}/meal_orders.parquet")
    base = sorted(retention(orders, "user_id", "order_date").collect())
    for n in (1, 3, 9):
        assert sorted(retention(orders.repartition(n), "user_id", "order_date").collect()) == base


def test_linear_fit_recovers_a_line(spark):
    df = make_df(spark, [(float(x), 3.0 + 2.0 * x) for x in range(10)] + [(None, 1.0)],
                 "x double, y double")
    row = linear_fit(df, "x", "y").first()
    assert row.n == 10
    assert math.isclose(row.slope, 2.0) and math.isclose(row.intercept, 3.0)
    assert math.isclose(row.r2, 1.0)
    flat = make_df(spark, [(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    row = linear_fit(flat, "x", "y").first()
    assert (row.slope, row.intercept, row.r2) == (None, None, None)


def test_distinct_numbers_are_exact(spark):
    """Repeats, NULLs, negative and very large numbers, made up for the test."""
    from sparkfolio.operators import distinct_numbers
    rows = [("a", n) for n in [0, 0, 1, -1, -40_000, 32_767, 32_768, 2**62, 2**62, None]] + [("b", 5)]
    df = spark.createDataFrame(rows, "k string, n long").repartition(3)
    assert sorted(map(tuple, distinct_numbers(df, "k", "n", "found").collect())) == [("a", 7), ("b", 1)]
