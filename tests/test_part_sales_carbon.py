"""Part-sales and carbon analyses: agreement with SQL and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sparkfolio.functions import parse_percent
from sparkfolio.plans import carbon as K
from sparkfolio.plans import part_sales as P
from sparkfolio.sources.schemas import PART_SALES, PRODUCT_EMISSIONS
from support import assert_same, duck, make_df

PAIRS = [
    (P, "moto_wholesale_net_revenue", "WHOLESALE_NET_REVENUE_SQL", True),
    (P, "moto_payment_fees", "PAYMENT_FEES_SQL", False),
    (K, "carbon_recent", "RECENT_SQL", False),
    (K, "carbon_industry_footprint", "INDUSTRY_FOOTPRINT_SQL", True),
    (K, "carbon_stage_shares", "STAGE_SHARES_SQL", False),
    (K, "carbon_stage_shares_by_year", "STAGE_SHARES_BY_YEAR_SQL", False),
    (K, "carbon_top_products_per_industry", "TOP_PRODUCTS_PER_INDUSTRY_SQL", False),
    (K, "carbon_footprint_intensity", "FOOTPRINT_INTENSITY_SQL", False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql,ordered", PAIRS)
def test_matches_sql(spark, data_dirs, folder, module, name, sql, ordered):
    d = data_dirs[folder]
    assert_same(getattr(module, name)(spark, d), duck(d), getattr(module, sql), ordered)


def test_recent_puts_newest_year_first(spark, data_dirs):
    years = [r.year for r in K.carbon_recent(spark, data_dirs["odd"]).collect()]
    nulls = [y for y in years if y is None]
    rest = [y for y in years if y is not None]
    assert years[:len(nulls)] == nulls and rest == sorted(rest, reverse=True)


def test_month_names_sort_as_text(spark):
    rows = [(f"o{m}", dt.date(2021, m, 1), "North", "Wholesale", "Engine", 1, 1.0, 100.0,
             "Cash", 0.0) for m in (6, 7, 8, 9)]
    rows.append(("x", dt.date(2021, 6, 2), "North", "wholesale", "Engine", 1, 1.0, 100.0,
                 "Cash", 0.0))
    sales = make_df(spark, rows, PART_SALES.schema)
    got = [r.month for r in P.wholesale_net_revenue(sales).collect()]
    assert got == ["August", "July", "June", None]


def test_net_revenue_applies_fee_fraction(spark):
    rows = [("a", dt.date(2021, 7, 1), "West", "Wholesale", "Brakes", 1, 1.0, 200.0,
             "Transfer", 0.01), ("b", dt.date(2021, 7, 2), "West", "Wholesale", "Brakes", 1,
                                 1.0, 100.0, "Cash", None)]
    sales = make_df(spark, rows, PART_SALES.schema)
    assert P.wholesale_net_revenue(sales).first().net_revenue == 198.0


def _emission(i, year, company, pcf):
    return (i, year, "thing", company, "X", "Tech", Decimal("1.000"), Decimal(pcf),
            "41.27%", " 3.5 % ", "N/a")


def test_industry_count_counts_rows_with_company(spark):
    rows = [_emission("a", 2017, "C", "1.250"), _emission("b", 2017, "C", "2.000"),
            _emission("c", 2017, None, "1.000"), _emission("d", 2016, "C", "9.000")]
    df = make_df(spark, rows, PRODUCT_EMISSIONS.schema)
    row = K.industry_footprint(df).first()
    assert (row.count_industry, row.total_industry_footprint) == (2, Decimal("4.3"))


def test_percent_parsing(spark):
    df = make_df(spark, [("41.27%",), (" 3.5 % ",), ("N/a",), ("",), (None,), ("abc%",)],
                 "v string")
    got = [r[0] for r in df.select(parse_percent("v")).collect()]
    assert got == [41.27, 3.5, None, None, None, None]
    shares = K.stage_shares(make_df(spark, [_emission("a", 2017, "C", "1.000")] * 2,
                                    PRODUCT_EMISSIONS.schema)).first()
    assert (shares.products, shares.upstream, shares.operations, shares.downstream) == \
        (1, 41.27, 3.5, None)


def test_load_checks_count_bad_values(spark):
    rows = [_emission("a", 2017, "C", "1.000"), _emission("a", 2017, "C", "1.000")]
    bad = list(_emission(None, 2017, "C", "1.000"))
    bad[8] = "forty"
    df = make_df(spark, rows + [tuple(bad)], PRODUCT_EMISSIONS.schema)
    row = K.emission_checks(df).first()
    assert (row.row_count, row.distinct_rows, row.null_ids, row.bad_percent_values) == (3, 2, 1, 1)
