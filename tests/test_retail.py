"""Retail analyses: agreement with SQL and hand-built edge cases."""

from __future__ import annotations

import pytest

from sparkfolio.operators import correlation, not_in
from support import assert_same, duck, make_df

BRANDS = "product_id string, brand string"
FINANCE = ("product_id string, listing_price double, sale_price double, discount double, "
           "revenue double")
INFO = "product_name string, product_id string, description string"


def test_not_in_follows_sql(spark):
    probes = make_df(spark, [(1,), (2,), (None,)], "x long")
    def run(values):
        ex = make_df(spark, [(v,) for v in values], "k long")
        return sorted((r.x for r in not_in(probes, "x", ex, "k").collect()),
                      key=lambda v: -1 if v is None else v)
    assert run([1]) == [2]
    assert run([1, None]) == []
    assert run([]) == [None, 1, 2]


def test_constant_column_correlation_is_null(spark):
    df = make_df(spark, [(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert correlation(df, "x", "y").first()[0] is None
