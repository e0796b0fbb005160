"""Olympics analyses: gold medallists, Nobel-country events, medals per capita, height and GDP.

Inputs:

* ``summer_games`` / ``winter_games`` - sport, event, year (date), athlete_id,
  country_id, bronze, silver, gold (1 or NULL per entry)
* ``athletes`` - id, name, gender, age, height, weight
* ``countries`` - id, country (a free-text label), region
* ``country_stats`` - year (text date), country_id, gdp, pop_in_millions (text),
  nobel_prize_winners

Entry tables are facts; athletes, countries and stats are dimensions.  The dashboard
job reads ``olympic_entries``, which has both seasons and the athletes' data, and
``countries``, which holds its yearly stats.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions import clean_code
from sparkfolio.operators import leaderboard, per_capita, share_of_total
from sparkfolio.sources import TableStore, read_table
from sparkfolio.sources.schemas import COUNTRY_STATS, LOCATIONS, OLYMPIC_ENTRIES


def top_gold_athletes(entries: DataFrame, athletes: DataFrame, min_golds: int = 3) -> DataFrame:
    """Athlete names with at least ``min_golds`` entries holding a gold value.

    ``entries`` is one season's table (summer or winter games).  Entries are
    grouped by name, so two athletes sharing a name merge.
    """
    return top_gold_names(entries.join(athletes.select(F.col("id").alias("athlete_id"), "name"), "athlete_id", "inner"), min_golds)


def top_gold_names(entries: DataFrame, min_golds: int = 3) -> DataFrame:
    """:func:`top_gold_athletes` of entries that hold the athletes' names."""
    return (entries.groupBy(F.col("name").alias("athlete_name"))
            .agg(F.count("gold").alias("gold_medals"))
            .where(F.col("gold_medals") >= min_golds)
            .orderBy(F.desc("gold_medals"), F.asc_nulls_last("athlete_name")))


def oly_top_gold_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes with at least three gold entries at summer games, most first."""
    return top_gold_names(read_table(spark, data_dir, OLYMPIC_ENTRIES).where("season = 'summer'"))


TOP_GOLD_ATHLETES_SQL = """
SELECT name AS athlete_name, count(gold) AS gold_medals FROM olympic_entries WHERE season = 'summer'
GROUP BY name HAVING count(gold) >= 3 ORDER BY gold_medals DESC, athlete_name
"""


def medal_table(entries: DataFrame, countries: DataFrame) -> DataFrame:
    """Events with a gold, silver and bronze medal per country and games (season and year), with its rank.

    A team's medal counts once: entries are reduced to events first.  Countries with equal
    medals share a rank, and the ranks after it are skipped.
    """
    games, kinds = ["season", "year"], ["gold", "silver", "bronze"]
    won = {k: F.coalesce(F.col(k) > 0, F.lit(False)) for k in kinds}
    events = (entries.where(won["gold"] | won["silver"] | won["bronze"]).groupBy(*games, "country_id", "sport", "event")
              .agg(*(F.max(won[k]).cast("long").alias(k) for k in kinds)))
    table = events.groupBy(*games, "country_id").agg(*(F.sum(k).alias(k) for k in kinds))
    rank = F.rank().over(Window.partitionBy(*games).orderBy(*map(F.desc, kinds)))
    return (table.withColumn("rank", rank).join(countries.select("country_id", "country"), "country_id", "left")
            .select(*games, "rank", "country_id", "country", *kinds))


def oly_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal table of every Olympic games."""
    return medal_table(read_table(spark, data_dir, OLYMPIC_ENTRIES), read_table(spark, data_dir, LOCATIONS))


MEDAL_TABLE_SQL = """
WITH medals AS (
  SELECT season, year, country_id, count(DISTINCT CASE WHEN gold > 0 THEN (sport, event) END) AS gold,
         count(DISTINCT CASE WHEN silver > 0 THEN (sport, event) END) AS silver,
         count(DISTINCT CASE WHEN bronze > 0 THEN (sport, event) END) AS bronze
  FROM olympic_entries WHERE gold > 0 OR silver > 0 OR bronze > 0 GROUP BY ALL)
SELECT season, year, rank() OVER (PARTITION BY season, year ORDER BY gold DESC, silver DESC, bronze DESC) AS rank,
       country_id, country, gold, silver, bronze
FROM medals LEFT JOIN countries USING (country_id)
"""


def nobel_country_events(first: DataFrame, second: DataFrame, country_stats: DataFrame,
                         k: int = 10) -> DataFrame:
    """Top ``k`` events by distinct athletes from countries that ever had a Nobel laureate.

    The entries of both tables count together, so an event and an athlete that are in
    both count once.  An event whose name lacks ``Women`` is labelled male.
    """
    nobel = country_stats.where(F.col("nobel_prize_winners") > 0).select("country_id").distinct()
    entries = first.select("event", "country_id", "athlete_id").union(
        second.select("event", "country_id", "athlete_id"))
    gender = F.when(F.col("event").contains("Women"), "female").otherwise("male")
    events = (entries.join(nobel, "country_id", "left_semi")
              .groupBy("event").agg(F.count_distinct("athlete_id").alias("athletes"))
              .select("event", gender.alias("gender"), "athletes"))
    return leaderboard(events, [F.desc("athletes"), F.asc_nulls_last("event")], k)


def oly_nobel_country_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten summer events with most athletes from countries that ever had a Nobel laureate."""
    summer = read_table(spark, data_dir, OLYMPIC_ENTRIES).where("season = 'summer'")
    stats = read_table(spark, data_dir, COUNTRY_STATS).select("country_id", F.inline("stats"))
    return nobel_country_events(summer, summer.where(F.lit(False)), stats)


NOBEL_COUNTRY_EVENTS_SQL = """
SELECT event, CASE WHEN contains(event, 'Women') THEN 'female' ELSE 'male' END AS gender, count(DISTINCT athlete_id) AS athletes
FROM olympic_entries
WHERE season = 'summer' AND country_id IN (
  SELECT country_id FROM (SELECT country_id, unnest(stats) AS s FROM countries) WHERE s.nobel_prize_winners > 0)
GROUP BY event ORDER BY athletes DESC, event LIMIT 10
"""


def medals_per_million(summer: DataFrame, countries: DataFrame, country_stats: DataFrame,
                       k: int = 25) -> DataFrame:
    """Top ``k`` countries by summer medals over the same year's population in millions.

    Entries meet stats on country and year (the stats year is text cast to a
    date); missing medal values count as 0 and rows without a population are
    dropped.  Groups are the raw country label and population text.
    """
    medals = (F.coalesce("bronze", F.lit(0)) + F.coalesce("silver", F.lit(0))
              + F.coalesce("gold", F.lit(0)))
    stats = country_stats.select(F.col("country_id").alias("_cid"),
                                 F.col("year").cast("date").alias("_year"), "pop_in_millions")
    facts = summer.join(countries.select(F.col("id").alias("country_id"), "country"),
                        "country_id", "inner")
    per = (per_capita(facts, stats, [(F.col("country_id"), F.col("_cid")),
                                     (F.col("year"), F.col("_year"))],
                      ["country", "pop_in_millions"], medals, "pop_in_millions",
                      "medals", "medals_per_million")
           .select(clean_code("country", 3).alias("country_code"), "pop_in_millions", "medals",
                   "medals_per_million", "country"))
    return (leaderboard(per, [F.desc_nulls_first("medals_per_million"),
                              F.asc_nulls_last("country"), "pop_in_millions"], k)
            .drop("country"))


def region_height_gdp(countries: DataFrame, winter: DataFrame, athletes: DataFrame,
                      country_stats: DataFrame) -> DataFrame:
    """Per region: mean of each country's tallest winter athlete and share of world GDP.

    Athletes without a height are left out.  GDP is summed over all years of the
    countries with winter athletes; the share is a fraction of their total.  A
    NULL region is its own group.
    """
    heights = (winter.join(athletes.select(F.col("id").alias("athlete_id"), "height"),
                           "athlete_id", "inner")
               .groupBy("country_id").agg(F.max("height").alias("height")))
    return compare_regions(countries.select(F.col("id").alias("country_id"), "region"), heights, country_stats)


def compare_regions(countries: DataFrame, heights: DataFrame, country_stats: DataFrame) -> DataFrame:
    """Mean ``height`` and share of GDP per region, over the countries in ``heights``."""
    gdp = country_stats.groupBy("country_id").agg(F.sum("gdp").alias("gdp"))
    per = (countries.select("country_id", "region")
           .join(heights, "country_id", "inner").join(gdp, "country_id", "left")
           .groupBy("region").agg(F.avg("height").alias("avg_tallest"), F.sum("gdp").alias("_gdp")))
    return (share_of_total(per, "_gdp", out="perc_world_gdp")
            .select("region", "avg_tallest", "perc_world_gdp"))


def dashboard(entries: DataFrame, countries: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's reports by name, each with a label and a value (double) per line.

    ``gold``: names with at least three gold medals.  ``nobel``: the ten events with most
    athletes from countries that ever had a Nobel laureate.  ``medals``: the 25 best
    countries and years by medals per million people.  These are about summer games,
    the others about winter games: ``height`` is the mean of the tallest athletes of a
    region's countries, and ``gdp`` the region's share of the product of all regions.
    """
    summer, winter = (entries.where(F.col("season") == s) for s in ("summer", "winter"))
    stats = countries.select("country_id", "olympic_name", F.inline("stats"))
    best = [F.desc("value"), F.asc("label")]

    gold = (summer.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("label"))
            .agg(F.count("gold").alias("value")).where(F.col("value") >= 3))
    laureates = stats.where(F.col("nobel_prize_winners") > 0).select("country_id").distinct()
    nobel = (summer.where(F.col("event").isNotNull()).join(laureates, "country_id", "left_semi")
             .groupBy(F.col("event").alias("label")).agg(F.count_distinct("athlete_id").alias("value")))

    people = F.col("pop_in_millions").try_cast("double")
    peopled = (stats.where((people > 0) & (people < math.inf))
               .select("country_id", F.col("year").try_cast("date").alias("year"), "olympic_name", "pop_in_millions"))
    won = sum((F.coalesce(c, F.lit(0.0)) for c in ("silver", "gold")), F.coalesce("bronze", F.lit(0.0)))
    medals = (summer.join(peopled, ["country_id", "year"]).groupBy("olympic_name", "pop_in_millions").agg(F.sum(won).alias("won"))
              .select(clean_code("olympic_name", 3).alias("label"), (F.col("won") / people).alias("value")))

    regions = compare_regions(countries, winter.groupBy("country_id").agg(F.max("height").alias("height")), stats)
    reports = {"gold": gold, "nobel": leaderboard(nobel, best, 10), "medals": leaderboard(medals, best, 25),
               "height": regions.select(F.col("region").alias("label"), F.col("avg_tallest").alias("value")),
               "gdp": regions.select(F.col("region").alias("label"), F.col("perc_world_gdp").alias("value"))}
    return {name: df.select("label", F.col("value").cast("double").alias("value")) for name, df in reports.items()}


def oly_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load entries and countries, store every report of the dashboard as a table, and return their lines."""
    reports = dashboard(read_table(spark, data_dir, OLYMPIC_ENTRIES, strict=True), read_table(spark, data_dir, COUNTRY_STATS, strict=True))
    stored = TableStore.for_session(spark, "olympics").save_all(reports)
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("report"), "label", "value") for name, df in stored.items()])


DASHBOARD_SQL = """
WITH summer AS (SELECT * FROM olympic_entries WHERE season = 'summer'),
stats AS (SELECT country_id, olympic_name, s.* FROM (SELECT *, unnest(stats) AS s FROM countries)),
tallest AS (SELECT country_id, max(height) AS height FROM olympic_entries WHERE season = 'winter' GROUP BY country_id),
product AS (SELECT country_id, sum(gdp) AS gdp FROM stats GROUP BY country_id),
regions AS (SELECT region, avg(height) AS height, sum(gdp) AS gdp
            FROM countries JOIN tallest USING (country_id) LEFT JOIN product USING (country_id) GROUP BY region)
SELECT 'gold' AS report, name AS label, CAST(count(gold) AS DOUBLE) AS value
FROM summer WHERE name IS NOT NULL GROUP BY name HAVING count(gold) >= 3
UNION ALL
(SELECT 'nobel', event, count(DISTINCT athlete_id) AS n FROM summer
 WHERE event IS NOT NULL AND country_id IN (SELECT country_id FROM stats WHERE nobel_prize_winners > 0)
 GROUP BY event ORDER BY n DESC, event LIMIT 10)
UNION ALL
(SELECT 'medals', left(replace(trim(upper(olympic_name)), '.', ''), 3) AS code,
        sum(coalesce(bronze, 0) + coalesce(silver, 0) + coalesce(gold, 0)) / TRY_CAST(pop_in_millions AS DOUBLE) AS rate
 FROM summer JOIN stats ON summer.country_id = stats.country_id AND summer.year = TRY_CAST(stats.year AS DATE)
 WHERE TRY_CAST(pop_in_millions AS DOUBLE) > 0
 GROUP BY olympic_name, pop_in_millions ORDER BY rate DESC, code LIMIT 25)
UNION ALL SELECT 'height', region, height FROM regions
UNION ALL SELECT 'gdp', region, gdp / (SELECT sum(gdp) FROM regions) FROM regions
"""
