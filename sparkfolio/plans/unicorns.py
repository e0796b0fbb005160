"""Unicorn-company analyses: listings, newest unicorns and leading industries.

Inputs are four 1:1 tables on ``company_id``:

* ``companies`` - company_id, company, city, country, continent
* ``dates`` - company_id, date_joined (the day it reached unicorn status), year_founded
* ``funding`` - company_id, valuation (exact decimal or integer), funding, select_investors
* ``industries`` - company_id, industry

The years of interest are applied as a date range on ``date_joined`` rather
than through ``year()``, so the filter reaches the scan of stored data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkfolio.functions import div_round
from sparkfolio.operators import leaderboard, restrict_to_top
from sparkfolio.sources import TableStore, read_table
from sparkfolio.sources.schemas import COMPANIES

#: First and last year of the period whose new unicorns are compared.
FIRST_YEAR, LAST_YEAR = 2019, 2021


def _joined_in(first: int, last: int):
    return F.col("date_joined").between(F.lit(dt.date(first, 1, 1)), F.lit(dt.date(last, 12, 31)))


def listing(companies: DataFrame) -> DataFrame:
    """The full company listing."""
    return companies.select("company_id", "company", "city", "country", "continent")


def unicorn_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unicorn company with its place."""
    return listing(read_table(spark, data_dir, COMPANIES))


COMPANIES_SQL = "SELECT company_id, company, city, country, continent FROM companies"


def recent(dates: DataFrame) -> DataFrame:
    """Companies by the date they reached unicorn status, newest first."""
    return dates.select("company_id", "date_joined", "year_founded") \
        .orderBy(F.desc_nulls_first("date_joined"), "company_id")


def top_industries(industries: DataFrame, dates: DataFrame, k: int = 3,
                   first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """The ``k`` industries with most new unicorns in [first, last] (ties by name)."""
    new = dates.where(_joined_in(first, last)).select("company_id")
    per = (industries.join(new, "company_id", "inner")
           .groupBy("industry").agg(F.count(F.lit(1)).alias("_n")))
    return leaderboard(per, [F.desc("_n"), F.asc_nulls_last("industry")], k).select("industry")


def industry_trends(industries: DataFrame, funding: DataFrame, dates: DataFrame, k: int = 3,
                    first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Per leading industry and year: new unicorns and mean valuation in billions (2 decimals)."""
    top = top_industries(industries, dates, k, first, last)
    rows = (restrict_to_top(industries, "industry", top)
            .join(dates.where(_joined_in(first, last)), "company_id", "inner")
            .join(funding.select("company_id", "valuation"), "company_id", "inner"))
    return yearly_valuation(rows)


def yearly_valuation(rows: DataFrame) -> DataFrame:
    """Companies and their mean valuation in billions per industry and year of ``date_joined``."""
    total = F.sum(F.col("valuation").cast(DecimalType(30, 2)))
    billions = (F.count("valuation") * F.lit(1_000_000_000)).cast(DecimalType(20, 0))
    return (rows.groupBy("industry", F.year("date_joined").alias("year"))
            .agg(F.count(F.lit(1)).alias("num_unicorns"),
                 F.when(F.count("valuation") > 0, div_round(total, billions, 2))
                 .cast(DecimalType(20, 2)).alias("average_valuation_billions"))
            .orderBy("industry", F.desc("year")))


def company_trends(companies: DataFrame, k: int = 3, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """:func:`industry_trends` of one table that holds industry, date and valuation of each company."""
    new = companies.where(_joined_in(first, last) & F.col("industry").isNotNull())
    top = leaderboard(new.groupBy("industry").agg(F.count("*").alias("n")), [F.desc("n"), F.asc("industry")], k)
    return yearly_valuation(restrict_to_top(new, "industry", top))


def unicorn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the companies and store yearly count and mean valuation of new unicorns in the leading industries."""
    trends = company_trends(read_table(spark, data_dir, COMPANIES, strict=True))
    stored = TableStore.for_session(spark, "unicorns").save(trends, "industry_trends")
    return stored.orderBy("industry", F.desc("year"))


UNICORN_REPORT_SQL = """
WITH c AS (SELECT industry, year(date_joined) AS year, valuation FROM companies
           WHERE industry IS NOT NULL AND year(date_joined) BETWEEN 2019 AND 2021),
top AS (SELECT industry FROM c GROUP BY industry ORDER BY count(*) DESC, industry LIMIT 3)
SELECT industry, year, count(*) AS num_unicorns,
       CAST((2 * sum(valuation) + count(valuation) * 10000000)
            // (count(valuation) * 20000000) AS DECIMAL(20,0)) / 100 AS average_valuation_billions
FROM c WHERE industry IN (SELECT industry FROM top) GROUP BY industry, year
ORDER BY industry, year DESC
"""


def investor_portfolios(companies: DataFrame) -> DataFrame:
    """Per investor: companies backed, their combined valuation, industries, countries and the newest one.

    An investor named twice for one company backs it once.  Industries and countries
    are few, so their sets combine before the shuffle and one investor in
    many companies is no hot key.
    """
    backed = companies.withColumn("investor", F.explode(F.array_distinct("select_investors")))
    return (backed.where(F.col("investor").isNotNull()).groupBy("investor")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.sum(F.col("valuation").cast("decimal(28,0)")).cast("decimal(38,0)").alias("total_valuation"),
                 F.size(F.collect_set("industry")).cast("bigint").alias("industries"),
                 F.size(F.collect_set("country")).cast("bigint").alias("countries"),
                 F.max("date_joined").alias("latest_joined")))


def unicorn_investor_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare investors by the unicorn companies that they back."""
    return investor_portfolios(read_table(spark, data_dir, COMPANIES))


INVESTOR_PORTFOLIOS_SQL = """
WITH b AS (SELECT DISTINCT company_id, unnest(select_investors) AS investor FROM companies)
SELECT investor, count(*) AS companies, CAST(sum(valuation) AS DECIMAL(38,0)) AS total_valuation,
       count(DISTINCT industry) AS industries, count(DISTINCT country) AS countries,
       max(date_joined) AS latest_joined
FROM b JOIN companies USING (company_id) WHERE investor IS NOT NULL GROUP BY investor
"""
