"""Businesses, Olympics and unicorn analyses on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from sparkfolio.functions import add_years_clamped, clean_code
from sparkfolio.plans import businesses as B
from sparkfolio.plans import olympics as O
from sparkfolio.plans import unicorns as U
from support import make_df

BIZ = "business string, year_founded int, category_code string, country_code string"
CAT = "category_code string, category string"
CTRY = "country_code string, country string, continent string"
GAMES = ("sport string, event string, year date, athlete_id int, country_id int, "
         "bronze double, silver double, gold double")
ATH = "id int, name string, gender string, age int, height int, weight int"
COUNTRIES = "id int, country string, region string"
STATS = ("year string, country_id int, gdp double, pop_in_millions string, "
         "nobel_prize_winners int")


def _biz(spark):
    b = make_df(spark, [("Old Mill", 578, "MAN", "JPN"), ("Bank", 900, "BNK", "ITA"),
                        ("Brewery", 1040, "BRW", "DEU"), ("Shop", 1999, "BNK", "XXX")], BIZ)
    c = make_df(spark, [("MAN", "Manufacturing"), ("BNK", "Banking"), ("BRW", "Brewing")], CAT)
    k = make_df(spark, [("JPN", "Japan", "Asia"), ("ITA", "Italy", "Europe"),
                        ("DEU", "Germany", "Europe")], CTRY)
    return b, c, k


def test_business_summaries(spark):
    b, c, k = _biz(spark)
    assert tuple(B.founding_range(b).first()) == (578, 1999)
    assert B.ancient_count(b).first().n == 2
    assert [r.business for r in B.ancient_list(b).collect()] == ["Old Mill", "Bank"]
    assert [r.category for r in B.ancient_categories(b, c).collect()] == \
        ["Manufacturing", "Banking"]
    assert [(r.category, r.n) for r in B.top_categories(b, c).collect()][0] == ("Banking", 2)
    assert [(r.oldest, r.continent) for r in B.oldest_by_continent(b, k).collect()] == \
        [(578, "Asia"), (900, "Europe")]
    assert B.denormalized(b, c, k).count() == 3
    assert sum(r.n for r in B.continent_categories(b, c, k).collect()) == 3
    assert B.frequent_categories(b, c, k, more_than=0).first().n == 1


def test_business_validation(spark):
    b, c, k = _biz(spark)
    b = b.unionByName(make_df(spark, [("Bank", 901, "TOOLONG", "ITA"), (None, 1, "X", "Y")], BIZ))
    rules = sorted((r.table_name, r.key or "", r.rule) for r in
                   B.validation_report(b, c, k).collect())
    assert rules == [("businesses", "", "null_key"), ("businesses", "Bank", "duplicate_key"),
                     ("businesses", "Bank", "too_long:category_code")]


def test_gold_medals_merge_by_name(spark):
    entries = [("S", "E", dt.date(2000, 1, 1), i, 1, None, None, 1.0) for i in (1, 1, 2)]
    entries.append(("S", "E", dt.date(2000, 1, 1), 2, 1, None, None, None))
    summer = make_df(spark, entries, GAMES)
    athletes = make_df(spark, [(1, "Kim", "F", 20, 170, 60), (2, "Kim", "F", 21, 171, 61)], ATH)
    rows = O.top_gold_athletes(summer, athletes).collect()
    assert [(r.athlete_name, r.gold_medals) for r in rows] == [("Kim", 3)]


def test_events_without_women_are_male(spark):
    summer = make_df(spark, [("S", "Mixed Relay", dt.date(2000, 1, 1), 1, 7, None, None, None)],
                     GAMES)
    stats = make_df(spark, [("2000-01-01", 7, 1.0, "1", 1)], STATS)
    rows = O.nobel_country_events(summer, summer, stats).collect()
    assert [(r.event, r.gender, r.athletes) for r in rows] == [("Mixed Relay", "male", 1)]


def test_events_of_both_seasons_count_together(spark):
    entry = lambda athlete: ("S", "Women's Relay", dt.date(2000, 1, 1), athlete, 7, None, None, None)
    summer, winter = make_df(spark, [entry(1), entry(2)], GAMES), make_df(spark, [entry(2), entry(3)], GAMES)
    stats = make_df(spark, [("2000-01-01", 7, 1.0, "1", 1)], STATS)
    rows = O.nobel_country_events(summer, winter, stats).collect()
    assert [(r.event, r.gender, r.athletes) for r in rows] == [("Women's Relay", "female", 3)]


def test_country_labels_clean_to_codes(spark):
    df = make_df(spark, [("a.bc - x",), ("ABC - y",)], "c string")
    assert [r[0] for r in df.select(clean_code("c", 3)).collect()] == ["ABC", "ABC"]
    summer = make_df(spark, [("S", "E", dt.date(2000, 1, 1), 1, 1, 1.0, None, None),
                             ("S", "E", dt.date(2000, 1, 1), 2, 2, None, None, 1.0)], GAMES)
    countries = make_df(spark, [(1, " a.bc - x", "R"), (2, "ABC - y", "R")], COUNTRIES)
    stats = make_df(spark, [("2000-01-01", 1, 1.0, "2", 0), ("2000-01-01", 2, 1.0, "4", 0)],
                    STATS)
    rows = O.medals_per_million(summer, countries, stats).collect()
    assert [(r.country_code, r.medals_per_million) for r in rows] == [("ABC", 0.5), ("ABC", 0.25)]


def test_unmeasured_athletes_do_not_hide_their_country(spark):
    winter = make_df(spark, [("S", "E", dt.date(1998, 1, 1), i, c, None, None, None)
                             for i, c in ((1, 1), (2, 1), (3, 1), (4, 2))], GAMES)
    athletes = make_df(spark, [(1, "a", "M", 1, 180, 1), (2, "b", "M", 1, None, 1),
                               (3, "c", "M", 1, 190, 1), (4, "d", "M", 1, 170, 1)], ATH)
    countries = make_df(spark, [(1, "x", "R"), (2, "y", "R")], COUNTRIES)
    stats = make_df(spark, [("1998-01-01", 1, 3.0, "1", 0), ("1998-01-01", 2, 1.0, "1", 0)],
                    STATS)
    row = O.region_height_gdp(countries, winter, athletes, stats).first()
    assert (row.region, row.avg_tallest, row.perc_world_gdp) == ("R", 180.0, 1.0)


def test_unicorn_dates_and_trends(spark):
    df = make_df(spark, [(dt.date(2000, 2, 29),)], "d date")
    assert df.select(add_years_clamped("d", 21)).first()[0] == dt.date(2021, 2, 28)
    dates = make_df(spark, [(i, dt.date(2019 + i % 3, 5, 1), 2000) for i in range(12)],
                    "company_id long, date_joined date, year_founded int")
    ind = make_df(spark, [(i, "Fintech" if i < 6 else "AI" if i < 9 else f"I{i}")
                          for i in range(12)], "company_id long, industry string")
    fund = make_df(spark, [(i, Decimal(1_500_000_000 + i), None, None) for i in range(12)],
                   "company_id long, valuation decimal(24,2), funding long, select_investors string")
    assert [r.industry for r in U.top_industries(ind, dates).collect()] == ["Fintech", "AI", "I10"]
    rows = U.industry_trends(ind, fund, dates).collect()
    assert rows[0].industry == "AI" and rows[0].year == 2021
    assert all(r.average_valuation_billions == Decimal("1.50") for r in rows)
    assert sum(r.num_unicorns for r in rows) == 10
