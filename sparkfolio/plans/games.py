"""Video-game analyses: best sellers, review coverage and the "golden age" years.

``game_sales`` holds one row per title with platform, publisher, developer,
copies sold (millions) and release year; ``game_reviews`` holds critic and user
scores per title.  Titles are matched by exact text, so a trailing space or a
different letter case means no match.

Rounded means are computed as exact decimal sum over count and rounded once,
and every ranking ends in the group key, so a top-10 list is the same under
any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkfolio.functions import div_round
from sparkfolio.operators import (
    dropped_entries,
    key_violations,
    leaderboard,
    missing_matches,
    restrict_to_top,
    share_of_total,
    shared_entries,
    top_per_group,
)
from sparkfolio.plans.sqltext import rounded_ratio
from sparkfolio.session import checkpointed
from sparkfolio.sources import TableStore, read_table
from sparkfolio.sources.schemas import (
    GAMES_TABLES,
    TOP_CRITIC_YEARS,
    TOP_CRITIC_YEARS_SUPPORTED,
    TOP_USER_YEARS_SUPPORTED,
)

SCORE = DecimalType(4, 2)
SOLD_TOTAL = DecimalType(15, 2)


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """game_sales and game_reviews with their declared types."""
    return read_table(spark, data_dir, "game_sales"), read_table(spark, data_dir, "game_reviews")


def _rounded_mean(c: str) -> Column:
    total, n = F.sum(c), F.count(c)
    return F.when(n > 0, div_round(total, n, 2)).cast(SCORE)


def _year_order(score: str) -> list[Column]:
    return [F.desc_nulls_first(score), F.asc_nulls_last("year")]


# -- lists of years ----------------------------------------------------------------------------

def year_scores(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per release year of reviewed games: rounded mean critic and user score and pair count."""
    pairs = sales.select("game", "year").join(reviews, "game", "inner")
    return pairs.groupBy("year").agg(_rounded_mean("critic_score").alias("avg_critic_score"),
                                     _rounded_mean("user_score").alias("avg_user_score"),
                                     F.count(F.lit(1)).alias("num_games"))


def top_critic_years(sales: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` years with the highest mean critic score."""
    return leaderboard(year_scores(sales, reviews), _year_order("avg_critic_score"), k) \
        .select("year", "avg_critic_score")


def top_critic_years_supported(sales: DataFrame, reviews: DataFrame, k: int = 10,
                               min_games: int = 5) -> DataFrame:
    """The ``k`` best years by critic score among years with at least ``min_games`` reviews."""
    return leaderboard(year_scores(sales, reviews), _year_order("avg_critic_score"), k,
                       F.col("num_games") >= min_games) \
        .select("year", "avg_critic_score", "num_games")


def top_user_years_supported(sales: DataFrame, reviews: DataFrame, k: int = 10,
                             min_games: int = 5) -> DataFrame:
    """The ``k`` best years by user score among years with at least ``min_games`` reviews."""
    return leaderboard(year_scores(sales, reviews), _year_order("avg_user_score"), k,
                       F.col("num_games") >= min_games) \
        .select("year", "avg_user_score", "num_games")


def games_top_critic_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten release years with the highest average critic score."""
    return top_critic_years(*load(spark, data_dir))


def games_top_critic_years_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten years by critic score among years with more than four reviewed games."""
    return top_critic_years_supported(*load(spark, data_dir))


def games_top_user_years_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten years by user score among years with more than four reviewed games."""
    return top_user_years_supported(*load(spark, data_dir))


def _year_scores_sql(score: str) -> str:
    return f"""SELECT s.year,
       CAST({rounded_ratio(f'sum(r.{score})', f'NULLIF(count(r.{score}), 0)', 2, 2, 'decimal')}
            AS DECIMAL(4,2)) AS avg_score,
       count(*) AS num_games
FROM game_sales s JOIN game_reviews r ON r.game = s.game GROUP BY s.year"""


TOP_CRITIC_YEARS_SQL = f"""
WITH y AS ({_year_scores_sql('critic_score')})
SELECT year, avg_score AS avg_critic_score FROM y
ORDER BY avg_score DESC NULLS FIRST, year ASC NULLS LAST LIMIT 10
"""

TOP_CRITIC_YEARS_SUPPORTED_SQL = f"""
WITH y AS ({_year_scores_sql('critic_score')})
SELECT year, avg_score AS avg_critic_score, num_games FROM y WHERE num_games > 4
ORDER BY avg_score DESC NULLS FIRST, year ASC NULLS LAST LIMIT 10
"""

TOP_USER_YEARS_SUPPORTED_SQL = f"""
WITH y AS ({_year_scores_sql('user_score')})
SELECT year, avg_score AS avg_user_score, num_games FROM y WHERE num_games > 4
ORDER BY avg_score DESC NULLS FIRST, year ASC NULLS LAST LIMIT 10
"""


def dropped_years(critic: DataFrame, critic_supported: DataFrame) -> DataFrame:
    """Rows of the plain critic list missing from the supported one, best score first."""
    return (dropped_entries(critic, critic_supported, ["year", "avg_critic_score"])
            .orderBy(F.desc_nulls_first("avg_critic_score"), F.asc_nulls_last("year")))


def consensus_years(critic_supported: DataFrame, user_supported: DataFrame) -> DataFrame:
    """Years on both supported lists (NULL equals NULL)."""
    return shared_entries(critic_supported, user_supported, ["year"])


def consensus_sales(sales: DataFrame, years: DataFrame) -> DataFrame:
    """Copies sold per consensus year, reviewed or not, largest first.

    ``years`` has at most ten rows (it comes from two top-10 lists), so it is
    broadcast to the sales scan.
    """
    return (sales.join(F.broadcast(years.where(F.col("year").isNotNull())), "year", "left_semi")
            .groupBy("year").agg(F.sum("games_sold").cast(SOLD_TOTAL).alias("total_games_sold"))
            .orderBy(F.desc_nulls_first("total_games_sold"), "year"))


def year_lists(sales: DataFrame, reviews: DataFrame, k: int = 10, min_games: int = 5) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The lists of the three functions above from scores that are computed once; there is one row per year."""
    scores = checkpointed(year_scores(sales, reviews))
    critic, user, supported = "avg_critic_score", "avg_user_score", F.col("num_games") >= min_games
    return (leaderboard(scores, _year_order(critic), k).select("year", critic),
            leaderboard(scores, _year_order(critic), k, supported).select("year", critic, "num_games"),
            leaderboard(scores, _year_order(user), k, supported).select("year", user, "num_games"))


def games_dropped_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critic top-ten years that drop off once years need more than four reviewed games."""
    critic, critic_supported, _ = year_lists(*load(spark, data_dir))
    return dropped_years(critic, critic_supported)


def games_consensus_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years on both the critic and the user supported top-ten lists."""
    return consensus_years(*year_lists(*load(spark, data_dir))[1:])


def games_consensus_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies sold in the years both critics and users favour."""
    sales, reviews = load(spark, data_dir)
    return consensus_sales(sales, consensus_years(*year_lists(sales, reviews)[1:]))


_LISTS_SQL = f"""
c AS ({TOP_CRITIC_YEARS_SQL}),
cs AS ({TOP_CRITIC_YEARS_SUPPORTED_SQL}),
us AS ({TOP_USER_YEARS_SUPPORTED_SQL})"""

DROPPED_YEARS_SQL = f"""
WITH {_LISTS_SQL},
d AS (SELECT year, avg_critic_score FROM c EXCEPT SELECT year, avg_critic_score FROM cs)
SELECT * FROM d ORDER BY avg_critic_score DESC NULLS FIRST, year
"""

CONSENSUS_YEARS_SQL = f"""
WITH {_LISTS_SQL}
SELECT year FROM cs INTERSECT SELECT year FROM us
"""

CONSENSUS_SALES_SQL = f"""
WITH {_LISTS_SQL},
y AS (SELECT year FROM cs INTERSECT SELECT year FROM us)
SELECT year, CAST(sum(games_sold) AS DECIMAL(15,2)) AS total_games_sold
FROM game_sales WHERE year IN (SELECT year FROM y WHERE year IS NOT NULL)
GROUP BY year ORDER BY total_games_sold DESC NULLS FIRST
"""


# -- sales ------------------------------------------------------------------------------------

def best_sellers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling games with every sales column (NULL sales first, then by title)."""
    return leaderboard(sales, [F.desc_nulls_first("games_sold"), F.asc("game")], k)


def games_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling games with all their sales attributes."""
    return best_sellers(read_table(spark, data_dir, "game_sales"))


BEST_SELLERS_SQL = """
SELECT * FROM game_sales ORDER BY games_sold DESC NULLS FIRST, game LIMIT 10
"""


def missing_reviews(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sold games with no review row, or whose review row has neither score."""
    missing = missing_matches(sales.select("game"), reviews, "game",
                              ["critic_score", "user_score"])
    return missing.agg(F.count(F.lit(1)).alias("num_games"))


def games_missing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sold games that lack both a critic and a user score."""
    return missing_reviews(*load(spark, data_dir))


MISSING_REVIEWS_SQL = """
SELECT count(*) AS num_games
FROM game_sales s LEFT JOIN game_reviews r ON r.game = s.game
WHERE r.critic_score IS NULL AND r.user_score IS NULL
"""


def top_publishers(sales: DataFrame, k: int = 10, min_games: int = 10) -> DataFrame:
    """The ``k`` publishers with most copies sold among those with ``min_games`` titles."""
    per = (sales.where(F.col("publisher").isNotNull()).groupBy("publisher")
           .agg(F.count(F.lit(1)).alias("num_games"),
                F.sum("games_sold").cast(SOLD_TOTAL).alias("total_sold")))
    return leaderboard(per, [F.desc_nulls_first("total_sold"), F.asc("publisher")], k,
                       F.col("num_games") >= min_games)


def games_top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten publishers by copies sold among those with at least ten games."""
    return top_publishers(read_table(spark, data_dir, "game_sales"))


TOP_PUBLISHERS_SQL = """
SELECT publisher, count(*) AS num_games, CAST(sum(games_sold) AS DECIMAL(15,2)) AS total_sold
FROM game_sales WHERE publisher IS NOT NULL GROUP BY publisher HAVING count(*) >= 10
ORDER BY total_sold DESC NULLS FIRST, publisher LIMIT 10
"""


def publisher_platforms(sales: DataFrame, k: int = 10, min_games: int = 10) -> DataFrame:
    """Games and copies sold per platform for each publisher of :func:`top_publishers`.

    ``share`` is the platform's fraction of the publisher's copies sold.  The
    leaderboard has at most ``k`` rows, so the detail rows meet it through a
    broadcast semi-join and the per-(publisher, platform) aggregation combines
    map-side; the share is a window over those few aggregated rows.
    """
    top = top_publishers(sales, k, min_games)
    per = (restrict_to_top(sales, "publisher", top)
           .groupBy("publisher", "platform")
           .agg(F.count(F.lit(1)).alias("num_games"),
                F.sum("games_sold").cast(SOLD_TOTAL).alias("sold")))
    return (share_of_total(per, "sold", by=["publisher"])
            .select("publisher", "platform", "num_games", "sold", "share"))


def games_publisher_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform mix of the ten best-selling publishers with at least ten games."""
    return publisher_platforms(read_table(spark, data_dir, "game_sales"))


PUBLISHER_PLATFORMS_SQL = """
WITH pub AS (SELECT publisher FROM game_sales WHERE publisher IS NOT NULL GROUP BY publisher
             HAVING count(*) >= 10
             ORDER BY CAST(sum(games_sold) AS DECIMAL(15,2)) DESC NULLS FIRST, publisher
             LIMIT 10),
p AS (SELECT publisher, platform, count(*) AS num_games,
             CAST(sum(games_sold) AS DECIMAL(15,2)) AS sold
      FROM game_sales WHERE publisher IN (SELECT publisher FROM pub)
      GROUP BY publisher, platform)
SELECT publisher, platform, num_games, sold,
       CAST(sold AS DOUBLE) / NULLIF(CAST(sum(sold) OVER (PARTITION BY publisher) AS DOUBLE), 0)
         AS share
FROM p
"""


def best_per_platform(sales: DataFrame) -> DataFrame:
    """The best-selling game on each platform (ties by title)."""
    ranked = top_per_group(sales.where(F.col("games_sold").isNotNull()), ["platform"],
                           [F.desc("games_sold"), F.asc("game")], 1)
    return ranked.select("platform", "game", "games_sold", "year")


def games_best_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling game on each platform."""
    return best_per_platform(read_table(spark, data_dir, "game_sales"))


BEST_PER_PLATFORM_SQL = """
SELECT platform, game, games_sold, year FROM (
  SELECT *, row_number() OVER (PARTITION BY platform ORDER BY games_sold DESC, game) AS rn
  FROM game_sales WHERE games_sold IS NOT NULL) WHERE rn = 1
"""


def platform_share(sales: DataFrame) -> DataFrame:
    """Copies sold per year and platform and the platform's share of its year."""
    per = (sales.where(F.col("year").isNotNull() & F.col("games_sold").isNotNull())
           .groupBy("year", "platform")
           .agg(F.sum("games_sold").cast(SOLD_TOTAL).alias("sold")))
    return share_of_total(per, "sold", by=["year"]).select("year", "platform", "sold", "share")


def games_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each platform's share of copies sold per release year."""
    return platform_share(read_table(spark, data_dir, "game_sales"))


PLATFORM_SHARE_SQL = """
WITH p AS (SELECT year, platform, CAST(sum(games_sold) AS DECIMAL(15,2)) AS sold
           FROM game_sales WHERE year IS NOT NULL AND games_sold IS NOT NULL
           GROUP BY year, platform)
SELECT year, platform, sold,
       CAST(sold AS DOUBLE) / NULLIF(CAST(sum(sold) OVER (PARTITION BY year) AS DOUBLE), 0)
         AS share
FROM p
"""


def review_coverage(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per release year: games, games with a critic score, with a user score, and unreviewed."""
    joined = sales.select("game", "year").join(
        reviews.select("game", F.lit(True).alias("_reviewed"), "critic_score", "user_score"),
        "game", "left")
    return (joined.groupBy("year")
            .agg(F.count(F.lit(1)).alias("games"), F.count("critic_score").alias("with_critic"),
                 F.count("user_score").alias("with_user"),
                 F.count_if(F.col("_reviewed").isNull()).alias("unreviewed"))
            .orderBy(F.asc_nulls_last("year")))


def games_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year, how many sold games have a critic score, a user score, or no review."""
    return review_coverage(*load(spark, data_dir))


REVIEW_COVERAGE_SQL = """
SELECT s.year, count(*) AS games, count(r.critic_score) AS with_critic,
       count(r.user_score) AS with_user, count(*) FILTER (WHERE r.game IS NULL) AS unreviewed
FROM game_sales s LEFT JOIN game_reviews r ON r.game = s.game
GROUP BY s.year ORDER BY s.year NULLS LAST
"""


# -- validation and the whole job --------------------------------------------------------------

def key_report(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Missing or repeated titles and over-long text in both game tables."""
    by_name = {"game_sales": sales, "game_reviews": reviews}
    out = None
    for spec in GAMES_TABLES:
        v = key_violations(by_name[spec.name], spec.name, "game", spec.max_lengths)
        out = v if out is None else out.unionByName(v)
    return out


def games_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of game_sales and game_reviews."""
    return key_report(read_table(spark, data_dir, "game_sales", strict=True),
                      read_table(spark, data_dir, "game_reviews", strict=True))


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"""
SELECT '{t}' AS table_name, game, 'null_key' AS rule FROM {t} WHERE game IS NULL
UNION ALL
SELECT '{t}', game, 'duplicate_key' FROM {t} WHERE game IS NOT NULL
GROUP BY game HAVING count(*) > 1""" for t in ("game_sales", "game_reviews")]
    + [f"SELECT '{t}', game, 'too_long:{c}' FROM {t} WHERE length({c}) > {n}"
       for t, c, n in (("game_sales", "game", 100), ("game_sales", "platform", 64),
                       ("game_sales", "publisher", 64), ("game_sales", "developer", 64),
                       ("game_reviews", "game", 100))])


def golden_age_report(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Whole games job: store the three top-year lists, then report consensus-year sales.

    The consensus is computed from the stored lists, as a later reader of those
    tables would see them; every write replaces the previous version.
    """
    sales = read_table(spark, data_dir, "game_sales", strict=True)
    reviews = read_table(spark, data_dir, "game_reviews", strict=True)
    critic, critic_supported, user_supported = year_lists(sales, reviews)
    stored = store.save_all({
        "top_critic_years": critic,
        "top_critic_years_more_than_four_games": critic_supported,
        "top_user_years_more_than_four_games": user_supported,
    })
    return consensus_sales(sales, consensus_years(stored["top_critic_years_more_than_four_games"],
                                                  stored["top_user_years_more_than_four_games"]))


def games_golden_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole games job: build and store the top-year lists, report consensus-year sales."""
    return golden_age_report(spark, data_dir, TableStore.for_session(spark, "games"))
