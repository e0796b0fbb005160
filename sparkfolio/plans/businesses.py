"""Oldest-businesses analyses: founding years, categories and continents.

Inputs are three tables:

* ``businesses`` - business, year_founded, category_code, country_code
* ``categories`` - category_code, category (the category's name)
* ``countries`` - country_code, country, continent

``businesses`` is the fact table; the other two are small dimensions joined
on their codes (Spark broadcasts them when their measured size allows).  The
functions accept any DataFrames with these columns, whatever the code types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.operators import key_violations, leaderboard
from sparkfolio.sources import TableStore, read_table
from sparkfolio.sources.schemas import BUSINESSES, CATEGORIES, COUNTRIES, DATED_BUSINESSES, LOCATIONS

#: Businesses founded before this year count as ancient.
ANCIENT_BEFORE = 1000


def founding_range(businesses: DataFrame) -> DataFrame:
    """Earliest and latest founding year (both NULL for no rows)."""
    return businesses.agg(F.min("year_founded").alias("min_year"),
                          F.max("year_founded").alias("max_year"))


def biz_founding_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest founding year of all businesses."""
    return founding_range(read_table(spark, data_dir, DATED_BUSINESSES))


FOUNDING_RANGE_SQL = "SELECT min(year_founded) AS min_year, max(year_founded) AS max_year FROM businesses"


def ancient_count(businesses: DataFrame, before: int = ANCIENT_BEFORE) -> DataFrame:
    """Number of businesses founded before ``before``."""
    return businesses.where(F.col("year_founded") < before).agg(F.count(F.lit(1)).alias("n"))


def ancient_list(businesses: DataFrame, before: int = ANCIENT_BEFORE) -> DataFrame:
    """Businesses founded before ``before``, oldest first."""
    return (businesses.where(F.col("year_founded") < before)
            .select("business", "year_founded", "category_code", "country_code")
            .orderBy("year_founded", "business"))


def ancient_categories(businesses: DataFrame, categories: DataFrame,
                       before: int = ANCIENT_BEFORE) -> DataFrame:
    """Ancient businesses with their category names (NULL if they have none), oldest first."""
    return (businesses.where(F.col("year_founded") < before)
            .join(categories, "category_code", "left")
            .select("business", "year_founded", "country_code", "category")
            .orderBy("year_founded", "business"))


def top_categories(businesses: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common categories (ties by name)."""
    per = (businesses.join(categories, "category_code", "inner")
           .groupBy("category").agg(F.count(F.lit(1)).alias("n")))
    return leaderboard(per, [F.desc("n"), F.asc_nulls_last("category")], k)


def oldest_by_continent(businesses: DataFrame, countries: DataFrame) -> DataFrame:
    """Earliest founding year per continent, oldest first."""
    return (businesses.join(countries.where(F.col("continent").isNotNull()),
                            "country_code", "inner")
            .groupBy("continent").agg(F.min("year_founded").alias("oldest"))
            .select("oldest", "continent")
            .orderBy(F.asc_nulls_last("oldest"), "continent"))


def denormalized(businesses: DataFrame, categories: DataFrame, countries: DataFrame) -> DataFrame:
    """One wide row per business with category name, country and continent."""
    return (businesses.join(categories, "category_code", "left")
            .join(countries.where(F.col("continent").isNotNull()), "country_code", "inner")
            .select("business", "year_founded", "category", "country", "continent"))


def continent_categories(businesses: DataFrame, categories: DataFrame,
                         countries: DataFrame) -> DataFrame:
    """Businesses per continent and category."""
    return (denormalized(businesses, categories, countries)
            .groupBy("continent", "category").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("continent", "category"))


def frequent_categories(businesses: DataFrame, categories: DataFrame, countries: DataFrame,
                        more_than: int = 5) -> DataFrame:
    """Continent and category pairs holding more than ``more_than`` businesses."""
    return (continent_categories(businesses, categories, countries)
            .where(F.col("n") > more_than)
            .orderBy(F.desc("n"), "continent", "category"))


def validation_report(businesses: DataFrame, categories: DataFrame,
                      countries: DataFrame) -> DataFrame:
    """Key and text-length violations of the three tables (table_name, key, rule).

    Codes are compared as text, so the report is the same whatever type a
    source uses for its codes.
    """
    out = None
    for spec, df in ((BUSINESSES, businesses), (CATEGORIES, categories), (COUNTRIES, countries)):
        cols = [F.col(f.name).cast("string").alias(f.name) for f in spec.schema.fields]
        v = key_violations(df.select(*cols), spec.name, spec.key, spec.max_lengths, "key")
        out = v if out is None else out.unionByName(v)
    return out


def load_and_validate(store, businesses: DataFrame, categories: DataFrame,
                      countries: DataFrame) -> DataFrame:
    """Cast the three tables to their declared types, store them and report violations.

    A value that cannot take its declared type fails the job (ANSI casts);
    stored copies replace earlier ones, so a rerun leaves one copy of each.
    """
    typed = {spec.name: df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                    for f in spec.schema.fields])
             for spec, df in ((BUSINESSES, businesses), (CATEGORIES, categories),
                              (COUNTRIES, countries))}
    stored = store.save_all(typed)
    return validation_report(stored["businesses"], stored["categories"], stored["countries"])


def oldest_per_country(located: DataFrame) -> DataFrame:
    """The businesses with the earliest founding year of their country, all of them if several share it."""
    oldest = located.groupBy("country_id").agg(F.min("year_founded").alias("year_founded"))
    return located.join(oldest, ["country_id", "year_founded"], "left_semi")


def biz_oldest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store businesses joined with their countries, and report the oldest business of every country."""
    located = (read_table(spark, data_dir, DATED_BUSINESSES, strict=True)
               .join(read_table(spark, data_dir, LOCATIONS, strict=True), "country_id"))
    columns = ["business_id", "business", "year_founded", "category", "country", "continent"]
    store = TableStore.for_session(spark, "businesses")
    stored = store.save(located.select(*columns, "country_id"), "located_businesses")
    return oldest_per_country(stored).select(columns)


OLDEST_REPORT_SQL = """
SELECT business_id, business, year_founded, category, country, continent
FROM businesses JOIN countries USING (country_id)
QUALIFY year_founded = min(year_founded) OVER (PARTITION BY country_id)
"""
