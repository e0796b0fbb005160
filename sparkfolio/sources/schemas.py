"""Declared schemas of every source table, with keys and text length limits.

Types are never inferred: each table is read with the schema below, so a file
whose columns do not fit fails the load instead of being silently coerced.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """A source table: its schema, its key column and text length limits."""

    name: str
    schema: StructType
    key: str | None = None
    max_lengths: dict[str, int] = field(default_factory=dict)


S, L, I, D, DT = StringType(), LongType(), IntegerType(), DoubleType(), DateType()

# Food delivery ------------------------------------------------------------------
MEALS = TableSpec("meals", _schema(
    ("meal_id", L), ("meal_price", DecimalType(8, 2)), ("meal_cost", DecimalType(8, 2))))
MEAL_ORDERS = TableSpec("meal_orders", _schema(
    ("order_id", L), ("user_id", L), ("order_date", DT), ("meal_id", L),
    ("order_quantity", I)))
MEAL_STOCK = TableSpec("meal_stock", _schema(
    ("stocking_date", DT), ("meal_id", L), ("stocked_quantity", I)))

# Sports retail: one product per row, 1:1 tables on product_id -----------------
PRODUCT_INFO = TableSpec("product_info", _schema(
    ("product_name", S), ("product_id", S), ("description", S)),
    key="product_id", max_lengths={"product_id": 11, "product_name": 100, "description": 700})
PRODUCT_FINANCE = TableSpec("product_finance", _schema(
    ("product_id", S), ("listing_price", D), ("sale_price", D), ("discount", D), ("revenue", D)),
    key="product_id", max_lengths={"product_id": 11})
PRODUCT_REVIEWS = TableSpec("product_reviews", _schema(
    ("product_id", S), ("rating", D), ("reviews", D)),
    key="product_id", max_lengths={"product_id": 11})
PRODUCT_TRAFFIC = TableSpec("product_traffic", _schema(
    ("product_id", S), ("last_visited", TimestampNTZType())),
    key="product_id", max_lengths={"product_id": 11})
PRODUCT_BRANDS = TableSpec("product_brands", _schema(
    ("product_id", S), ("brand", S)),
    key="product_id", max_lengths={"product_id": 11, "brand": 7})

# Motorcycle part sales ------------------------------------------------------------
PART_SALES = TableSpec("part_sales", _schema(
    ("order_number", S), ("date", DT), ("warehouse", S), ("client_type", S),
    ("product_line", S), ("quantity", I), ("unit_price", D), ("total", D),
    ("payment", S), ("payment_fee", D)),
    key="order_number")

# Product carbon footprints ----------------------------------------------------
PRODUCT_EMISSIONS = TableSpec("product_emissions", _schema(
    ("id", S), ("year", I), ("product_name", S), ("company", S), ("country", S),
    ("industry_group", S), ("weight_kg", DecimalType(18, 3)),
    ("carbon_footprint_pcf", DecimalType(18, 3)), ("upstream_percent_total_pcf", S),
    ("operations_percent_total_pcf", S), ("downstream_percent_total_pcf", S)))

# Video games -----------------------------------------------------------------------
GAME_SALES = TableSpec("game_sales", _schema(
    ("game", S), ("platform", S), ("publisher", S), ("developer", S),
    ("games_sold", DecimalType(5, 2)), ("year", I)),
    key="game", max_lengths={"game": 100, "platform": 64, "publisher": 64, "developer": 64})
GAME_REVIEWS = TableSpec("game_reviews", _schema(
    ("game", S), ("critic_score", DecimalType(4, 2)), ("user_score", DecimalType(4, 2))),
    key="game", max_lengths={"game": 100})

# Saved top-year lists of the games job
TOP_CRITIC_YEARS = _schema(("year", I), ("avg_critic_score", DecimalType(4, 2)))
TOP_CRITIC_YEARS_SUPPORTED = _schema(
    ("year", I), ("avg_critic_score", DecimalType(4, 2)), ("num_games", L))
TOP_USER_YEARS_SUPPORTED = _schema(
    ("year", I), ("avg_user_score", DecimalType(4, 2)), ("num_games", L))

# Oldest businesses: declared shapes of the three input tables -----------------
BUSINESSES = TableSpec("businesses", _schema(
    ("business", S), ("year_founded", I), ("category_code", S), ("country_code", S)),
    key="business", max_lengths={"business": 64, "category_code": 5, "country_code": 3})
CATEGORIES = TableSpec("categories", _schema(("category_code", S), ("category", S)),
                       key="category_code", max_lengths={"category_code": 5, "category": 50})
COUNTRIES = TableSpec("countries", _schema(
    ("country_code", S), ("country", S), ("continent", S)),
    key="country_code", max_lengths={"country_code": 3, "country": 50, "continent": 20})

#: One row per business; its country is a key of LOCATIONS.
DATED_BUSINESSES = TableSpec("businesses", _schema(
    ("business_id", L), ("business", S), ("year_founded", I), ("category", S), ("country_id", L)), "business_id")
#: The columns of countries that locate a business.
LOCATIONS = TableSpec("countries", _schema(("country_id", L), ("country", S), ("continent", S)), "country_id")
#: The columns of countries that describe them at the Olympic games, with a struct per year.
COUNTRY_STATS = TableSpec("countries", _schema(
    ("country_id", L), ("olympic_name", S), ("region", S),
    ("stats", ArrayType(_schema(("year", S), ("gdp", D), ("pop_in_millions", S), ("nobel_prize_winners", I))))), "country_id")
#: One row per athlete's entry in an event of summer or winter games.
OLYMPIC_ENTRIES = TableSpec("olympic_entries", _schema(
    ("season", S), ("sport", S), ("event", S), ("year", DT), ("athlete_id", L), ("name", S), ("height", I), ("country_id", L),
    ("bronze", D), ("silver", D), ("gold", D)), None)
#: One row per unicorn company.
COMPANIES = TableSpec("companies", _schema(
    ("company_id", L), ("company", S), ("city", S), ("country", S), ("continent", S), ("date_joined", DT),
    ("year_founded", I), ("valuation", L), ("funding", L), ("select_investors", ArrayType(S)), ("industry", S)), "company_id")

DELIVERY_TABLES = (MEALS, MEAL_ORDERS, MEAL_STOCK)
RETAIL_TABLES = (PRODUCT_INFO, PRODUCT_FINANCE, PRODUCT_REVIEWS, PRODUCT_TRAFFIC, PRODUCT_BRANDS)
GAMES_TABLES = (GAME_SALES, GAME_REVIEWS)

ALL_TABLES = {spec.name: spec for spec in (
    *DELIVERY_TABLES, *RETAIL_TABLES, *GAMES_TABLES, PART_SALES, PRODUCT_EMISSIONS)}
