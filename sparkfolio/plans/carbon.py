"""Product carbon-footprint analyses: industry totals, stage shares, largest products.

``product_emissions`` holds one record per product and year with the product's
footprint (very skewed) and the share of it from upstream, operations and
downstream stages as text such as ``41.27%`` or ``N/a``.  Some records are
stored twice; analyses say whether repeats count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkfolio.functions import PERCENT_PATTERN, div_round, is_not_applicable, parse_percent
from sparkfolio.operators import top_per_group
from sparkfolio.plans.sqltext import rounded_ratio
from sparkfolio.sources import TableStore, read_table
from sparkfolio.sources.schemas import PRODUCT_EMISSIONS

STAGES = ("upstream", "operations", "downstream")
STAGE_COLUMNS = tuple(f"{s}_percent_total_pcf" for s in STAGES)
SHARE = DecimalType(30, 10)


def _load(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_EMISSIONS, strict=strict)


def recent(emissions: DataFrame) -> DataFrame:
    """Every record, newest year first (NULL years first)."""
    return emissions.orderBy(F.desc_nulls_first("year"), "id", "product_name")


def carbon_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product footprint records, newest year first."""
    return recent(_load(spark, data_dir))


RECENT_SQL = "SELECT * FROM product_emissions ORDER BY year DESC NULLS FIRST"


def industry_footprint(emissions: DataFrame, year: int = 2017) -> DataFrame:
    """Per industry group in ``year``: records with a company and total footprint (1 decimal)."""
    return (emissions.where(F.col("year") == year)
            .groupBy("industry_group")
            .agg(F.count("company").alias("count_industry"),
                 F.round(F.sum("carbon_footprint_pcf"), 1).cast(DecimalType(38, 1))
                 .alias("total_industry_footprint"))
            .orderBy(F.desc_nulls_first("total_industry_footprint"),
                     F.asc_nulls_last("industry_group")))


def carbon_industry_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total 2017 carbon footprint and record count per industry group."""
    return industry_footprint(_load(spark, data_dir))


INDUSTRY_FOOTPRINT_SQL = """
SELECT industry_group, count(company) AS count_industry,
       CAST(round(sum(carbon_footprint_pcf), 1) AS DECIMAL(38,1)) AS total_industry_footprint
FROM product_emissions WHERE year = 2017
GROUP BY industry_group ORDER BY total_industry_footprint DESC NULLS FIRST
"""


def stage_shares(emissions: DataFrame, by: tuple[str, ...] = ("industry_group",)) -> DataFrame:
    """Per ``by`` group over distinct records: mean parsed share of each stage (2 decimals)."""
    distinct = emissions.distinct()
    parsed = distinct.select(*by, *[
        parse_percent(c, SHARE).alias(s) for s, c in zip(STAGES, STAGE_COLUMNS)])
    aggs = [F.count(F.lit(1)).alias("products")]
    for s in STAGES:
        aggs.append(F.when(F.count(s) > 0, div_round(F.sum(s), F.count(s), 2))
                    .cast("double").alias(s))
    return parsed.groupBy(*by).agg(*aggs)


def carbon_stage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average share of footprint from each stage per industry group."""
    return stage_shares(_load(spark, data_dir))


def carbon_stage_shares_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average stage shares per industry group and year, to follow them over time."""
    return stage_shares(_load(spark, data_dir), ("industry_group", "year"))


def _stage_sql(col: str) -> str:
    return (f"CAST(CASE WHEN regexp_matches({col}, '{PERCENT_PATTERN}') "
            f"THEN regexp_extract({col}, '{PERCENT_PATTERN}', 1) END AS DECIMAL(30,10))")


def _stage_shares_sql(keys: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM product_emissions),
p AS (SELECT {keys}, {', '.join(f'{_stage_sql(c)} AS {s}' for s, c in zip(STAGES, STAGE_COLUMNS))}
      FROM d)
SELECT {keys}, count(*) AS products,
       {', '.join(f"{rounded_ratio(f'sum({s})', f'NULLIF(count({s}), 0)', 2, 10)} AS {s}" for s in STAGES)}
FROM p GROUP BY {keys}
"""


STAGE_SHARES_SQL = _stage_shares_sql("industry_group")
STAGE_SHARES_BY_YEAR_SQL = _stage_shares_sql("industry_group, year")


def top_products_per_industry(emissions: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest-footprint distinct records of each industry group and year."""
    rows = (emissions.where(F.col("carbon_footprint_pcf").isNotNull() & F.col("year").isNotNull())
            .distinct())
    ranked = top_per_group(rows, ["industry_group", "year"],
                           [F.desc("carbon_footprint_pcf"), F.asc_nulls_last("id"),
                            F.asc_nulls_last("product_name")], n)
    return ranked.select("industry_group", "year", F.col("rank").cast("int"), "id",
                         "product_name", "company", "carbon_footprint_pcf")


def carbon_top_products_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three products with the largest footprint in each industry group and year."""
    return top_products_per_industry(_load(spark, data_dir))


TOP_PRODUCTS_PER_INDUSTRY_SQL = """
WITH d AS (SELECT DISTINCT * FROM product_emissions
           WHERE carbon_footprint_pcf IS NOT NULL AND year IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY industry_group, year
                                   ORDER BY carbon_footprint_pcf DESC, id, product_name) AS rank
      FROM d)
SELECT industry_group, year, CAST(rank AS INTEGER) AS rank, id, product_name, company,
       carbon_footprint_pcf
FROM r WHERE rank <= 3
"""


def emission_checks(emissions: DataFrame) -> DataFrame:
    """Row count, distinct rows, NULL ids and malformed stage values of the stored table."""
    bad = sum((F.when(F.col(c).isNotNull() & ~F.col(c).rlike(PERCENT_PATTERN)
                      & ~is_not_applicable(c), 1).otherwise(0) for c in STAGE_COLUMNS),
              F.lit(0))
    base = emissions.agg(F.count(F.lit(1)).alias("row_count"),
                         F.count_if(F.col("id").isNull()).alias("null_ids"),
                         F.sum(bad).cast("bigint").alias("bad_percent_values"))
    distinct = emissions.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return base.crossJoin(distinct).select("row_count", "distinct_rows", "null_ids",
                                           F.coalesce("bad_percent_values", F.lit(0))
                                           .cast("bigint").alias("bad_percent_values"))


def load_emissions(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Read product_emissions with its declared types and store it, replacing any old copy."""
    return store.save(_load(spark, data_dir, strict=True), "product_emissions")


def carbon_load_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load footprint records with declared types, report exact repeats, store the table."""
    return emission_checks(load_emissions(spark, data_dir, TableStore.for_session(spark, "carbon")))


LOAD_EMISSIONS_SQL = f"""
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM product_emissions)) AS distinct_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       CAST({' + '.join(
           f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '{PERCENT_PATTERN}') "
           f"AND lower(trim({c})) <> 'n/a')" for c in STAGE_COLUMNS)} AS BIGINT) AS bad_percent_values
FROM product_emissions
"""


def emissions_report(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Whole emissions job: load the records, store the 2017 industry summary and return it."""
    emissions = load_emissions(spark, data_dir, store)
    return store.save(industry_footprint(emissions), "industry_footprint_2017")


def carbon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole emissions job: load footprints and store the 2017 industry footprint summary."""
    return emissions_report(spark, data_dir, TableStore.for_session(spark, "carbon"))


def footprint_intensity(emissions: DataFrame) -> DataFrame:
    """Footprint per kilogram by industry group and year over distinct records.

    Records need a footprint and a positive weight.  intensity = total
    footprint / total weight, exact and rounded half away from zero to 3 decimals.
    """
    rows = (emissions.where(F.col("carbon_footprint_pcf").isNotNull()
                            & (F.col("weight_kg") > 0) & F.col("year").isNotNull())
            .distinct())
    agg = rows.groupBy("industry_group", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("carbon_footprint_pcf").alias("total_footprint"),
        F.sum("weight_kg").alias("total_weight_kg"))
    return agg.select("industry_group", "year", "records",
                      F.col("total_footprint").cast(DecimalType(38, 3)),
                      F.col("total_weight_kg").cast(DecimalType(38, 3)),
                      div_round(F.col("total_footprint"), F.col("total_weight_kg"), 3)
                      .cast(DecimalType(38, 3)).alias("intensity"))


def carbon_footprint_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon footprint per kilogram of product by industry group and year."""
    return footprint_intensity(_load(spark, data_dir))


FOOTPRINT_INTENSITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM product_emissions
           WHERE carbon_footprint_pcf IS NOT NULL AND weight_kg > 0 AND year IS NOT NULL),
a AS (SELECT industry_group, year, count(*) AS records,
             sum(carbon_footprint_pcf) AS f, sum(weight_kg) AS w FROM d GROUP BY 1, 2)
SELECT industry_group, year, records, CAST(f AS DECIMAL(38,3)) AS total_footprint,
       CAST(w AS DECIMAL(38,3)) AS total_weight_kg,
       {rounded_ratio('f * 1000', 'w * 1000', 3, 0, 'decimal')} AS intensity
FROM a
"""
