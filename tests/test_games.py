"""Games analyses: agreement with SQL and hand-built edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from sparkfolio.plans import games as G
from support import assert_same, duck, make_df

PAIRS = [
    ("games_top_critic_years", "TOP_CRITIC_YEARS_SQL", True),
    ("games_top_critic_years_supported", "TOP_CRITIC_YEARS_SUPPORTED_SQL", True),
    ("games_top_user_years_supported", "TOP_USER_YEARS_SUPPORTED_SQL", True),
    ("games_dropped_years", "DROPPED_YEARS_SQL", True),
    ("games_consensus_years", "CONSENSUS_YEARS_SQL", False),
    ("games_consensus_sales", "CONSENSUS_SALES_SQL", True),
    ("games_best_sellers", "BEST_SELLERS_SQL", True),
    ("games_missing_reviews", "MISSING_REVIEWS_SQL", False),
    ("games_top_publishers", "TOP_PUBLISHERS_SQL", True),
    ("games_best_per_platform", "BEST_PER_PLATFORM_SQL", False),
    ("games_platform_share", "PLATFORM_SHARE_SQL", False),
    ("games_review_coverage", "REVIEW_COVERAGE_SQL", True),
    ("games_key_violations", "KEY_VIOLATIONS_SQL", False),
    ("games_publisher_platforms", "PUBLISHER_PLATFORMS_SQL", False),
]

SALES = ("game string, platform string, publisher string, developer string, "
         "games_sold decimal(5,2), year int")
REVIEWS = "game string, critic_score decimal(4,2), user_score decimal(4,2)"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", PAIRS)
def test_matches_sql(spark, data_dirs, folder, name, sql, ordered):
    d = data_dirs[folder]
    assert_same(getattr(G, name)(spark, d), duck(d), getattr(G, sql), ordered)


def _sale(game, year, sold="1.00"):
    return (game, "P", "Pub", "Dev", Decimal(sold), year)


def test_missing_reviews_counts_unscored_rows(spark):
    sales = make_df(spark, [_sale("a", 2000), _sale("b", 2000), _sale("c", 2000)], SALES)
    reviews = make_df(spark, [("b", None, None), ("c", Decimal("5.00"), None)], REVIEWS)
    assert G.missing_reviews(sales, reviews).first().num_games == 2


def test_supported_years_count_unscored_pairs(spark):
    sales = make_df(spark, [_sale(f"x{i}", 2001) for i in range(4)]
                    + [_sale(f"y{i}", 2002) for i in range(5)], SALES)
    reviews = make_df(spark, [(f"x{i}", Decimal("9.00"), None) for i in range(4)]
                      + [(f"y{i}", Decimal("7.00"), None) for i in range(4)]
                      + [("y4", None, None)], REVIEWS)
    rows = G.top_critic_years_supported(sales, reviews).collect()
    assert [(r.year, r.avg_critic_score, r.num_games) for r in rows] == \
        [(2002, Decimal("7.00"), 5)]


def test_rounded_mean_is_exact(spark):
    sales = make_df(spark, [_sale("a", 1990), _sale("b", 1990)], SALES)
    reviews = make_df(spark, [("a", Decimal("8.00"), None), ("b", Decimal("8.01"), None)],
                      REVIEWS)
    assert G.top_critic_years(sales, reviews).first().avg_critic_score == Decimal("8.01")


def test_trailing_space_prevents_match(spark):
    sales = make_df(spark, [_sale("a", 1990)], SALES)
    reviews = make_df(spark, [("a ", Decimal("8.00"), Decimal("8.00"))], REVIEWS)
    assert G.missing_reviews(sales, reviews).first().num_games == 1


def test_ties_give_same_rows_under_any_partitioning(spark, data_dirs):
    sales, reviews = G.load(spark, data_dirs["sf0.01"])
    base = G.top_user_years_supported(sales, reviews).collect()
    for n in (1, 3, 11):
        again = G.top_user_years_supported(sales.repartition(n), reviews.repartition(n))
        assert again.collect() == base


def test_publisher_platforms_covers_only_top_publishers(spark):
    rows = ([("a1", "P1", "Big", "D", Decimal("3.00"), 2000),
             ("a2", "P1", "Big", "D", Decimal("1.00"), 2001),
             ("a3", None, "Big", "D", None, 2001),
             ("b1", "P1", "Small", "D", Decimal("9.00"), 2000)])
    sales = make_df(spark, rows, SALES)
    got = {(r.publisher, r.platform): (r.num_games, r.sold, r.share)
           for r in G.publisher_platforms(sales, k=1, min_games=3).collect()}
    assert got == {("Big", "P1"): (2, Decimal("4.00"), 1.0), ("Big", None): (1, None, None)}
