"""Builders for the five dimension tables.

A dimension is built in two steps. First, source rows are conformed to its schema to form its *members*,
with ``feed_seq`` as a provisional key. This is sufficient for queries and needs no shuffle.
For persisted tables, those keys are then replaced with sequential surrogate keys (1, 2, 3, ...).

Customers and products have two load policies: *staged* keeps every row unchanged, and *clean* keeps
active rows with a non-null ID and name and standardizes their values.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import labels
from tillhouse.functions.dates import (
    DEFAULT_CALENDAR,
    OPEN_END_DATE,
    Calendar,
    date_key,
    day,
)
from tillhouse.functions.exact import percent
from tillhouse.operators.dedupe import earliest_by
from tillhouse.operators.keys import dense_keys
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_STORE,
    conform_to_schema,
)
from tillhouse.sources.feeds import Feeds


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's name, its natural key and the staged sales column that references it."""

    name: str
    natural_id: str
    sale_column: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"


DATE = DimensionSpec("date", "full_date", "sale_date")
CUSTOMER = DimensionSpec("customer", "customer_id", "src_customer_id")
PRODUCT = DimensionSpec("product", "product_id", "src_product_id")
STORE = DimensionSpec("store", "store_id", "src_store_id")
PROMOTION = DimensionSpec("promotion", "promotion_name", "promotion_name")

SOURCE_DIMENSIONS = (CUSTOMER, PRODUCT, STORE, PROMOTION)

DimensionTables = Mapping[DimensionSpec, DataFrame]


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the date dimension with ISO weeks. Fiscal years start in April and are named for their starting year."""
    dates = spark.range(0, calendar.days, 1, 1).selectExpr(
        f"date_add(DATE '{calendar.first_day}', CAST(id AS INT)) AS full_date"
    )
    return dates.withColumn("date_key", date_key(F.col("full_date"))).selectExpr(
        "date_key",
        "full_date",
        "date_format(full_date, 'EEEE') AS day_of_week",
        "weekday(full_date) + 1 AS day_of_week_num",
        "day(full_date) AS day_of_month",
        "dayofyear(full_date) AS day_of_year",
        "weekofyear(full_date) AS week_of_year",
        "month(full_date) AS month_num",
        "date_format(full_date, 'MMMM') AS month_name",
        "date_format(full_date, 'MMM') AS month_short",
        "'Q' || quarter(full_date) AS quarter",
        "quarter(full_date) AS quarter_num",
        "year(full_date) AS year",
        "date_format(full_date, 'yyyy-MM') AS year_month",
        "int(weekday(full_date) >= 5) AS is_weekend",
        "int(day(full_date) = 1) AS is_month_start",
        "int(full_date = last_day(full_date)) AS is_month_end",
        "year(add_months(full_date, -3)) AS fiscal_year",
        "'FQ' || quarter(add_months(full_date, -3)) AS fiscal_quarter",
        "elt(quarter(add_months(full_date, 1)), 'Winter', 'Spring', 'Summer', 'Autumn') AS season",
        "int(month(full_date) IN (10, 11)) AS is_festival_month",
    )


def _build_customer_members(feed: DataFrame, age: Column) -> DataFrame:
    enriched = feed.withColumn("age", age).withColumns(
        {
            "age_group": labels.age_group(F.col("age")),
            "registration_year": F.year("registration_date"),
            "scd_end_date": day(OPEN_END_DATE),
            "is_current": F.lit(1),
        }
    )
    renames = {
        "feed_seq": "customer_key",
        "src_customer_id": "customer_id",
        "annual_income_bracket": "income_bracket",
        "registration_date": "scd_start_date",
    }
    return conform_to_schema(enriched.withColumnsRenamed(renames), DIM_CUSTOMER)


def staged_customers(
    feed: DataFrame, as_of: date = DEFAULT_CALENDAR.last_day
) -> DataFrame:
    """Return all customer rows without cleaning. Age is the number of full 365-day years from birth to ``as_of``."""
    return _build_customer_members(feed, F.floor(F.datediff(day(as_of), "dob") / 365))


def clean_customers(feed: DataFrame, run_date: date) -> DataFrame:
    """Return active customers with an ID and name, standardizing text and defaulting null tiers and income brackets.

    Age is the year of ``run_date`` minus the birth year.
    """
    cleaned = feed.filter(
        "is_active = 1 AND src_customer_id IS NOT NULL AND full_name IS NOT NULL"
    ).withColumns(
        {
            **{name: F.trim(name) for name in ("full_name", "city", "state")},
            "gender": F.upper("gender"),
            "loyalty_tier": F.coalesce("loyalty_tier", F.lit(labels.ENTRY_TIER)),
            "annual_income_bracket": F.coalesce(
                "annual_income_bracket", F.lit("Unknown")
            ),
        }
    )
    return _build_customer_members(cleaned, run_date.year - F.year("dob"))


def staged_products(feed: DataFrame) -> DataFrame:
    """Return all product rows without cleaning, adding the list-price margin and price band."""
    enriched = feed.withColumns(
        {
            "standard_margin_pct": percent("mrp - standard_cost", "mrp"),
            "price_band": labels.price_band(F.col("mrp")),
            "launch_year": F.year("launch_date"),
        }
    )
    renames = {"feed_seq": "product_key", "src_product_id": "product_id"}
    return conform_to_schema(enriched.withColumnsRenamed(renames), DIM_PRODUCT)


def clean_products(feed: DataFrame) -> DataFrame:
    """Return active products with an ID and name, trimming their descriptive columns."""
    valid_products = feed.filter(
        "is_active = 1 AND src_product_id IS NOT NULL AND product_name IS NOT NULL"
    )
    trimmed = {
        name: F.trim(name)
        for name in ("product_name", "category", "subcategory", "brand")
    }
    return staged_products(valid_products.withColumns(trimmed))


def stores(feed: DataFrame) -> DataFrame:
    """Return all store rows with their sales region."""
    enriched = feed.withColumns(
        {
            "region": labels.region(F.col("state")),
            "opening_year": F.year("opening_date"),
        }
    )
    return conform_to_schema(
        enriched.withColumnsRenamed(
            {"feed_seq": "store_key", "src_store_id": "store_id"}
        ),
        DIM_STORE,
    )


def promotions(feed: DataFrame) -> DataFrame:
    """Deduplicate promotions by name, keeping the first row in feed order."""
    deduplicated = earliest_by(feed, ["promotion_name"], "feed_seq").withColumnRenamed(
        "feed_seq", "promotion_key"
    )
    is_active = F.col("promotion_name") != labels.NO_PROMOTION
    return conform_to_schema(
        deduplicated.withColumn("is_active_promo", is_active), DIM_PROMOTION
    )


def staged_members(
    feeds: Feeds, dimension: DimensionSpec, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one dimension's members under the staged policy, without cleaning."""
    builders = {
        DATE: lambda: build_date_dimension(feeds.spark, calendar),
        CUSTOMER: lambda: staged_customers(feeds.customers, calendar.last_day),
        PRODUCT: lambda: staged_products(feeds.products),
        STORE: lambda: stores(feeds.stores),
        PROMOTION: lambda: promotions(feeds.promotions),
    }
    return builders[dimension]()


def clean_members(feeds: Feeds, run_date: date) -> DimensionTables:
    """Return the members of the four source dimensions, with customers and products cleaned."""
    return {
        CUSTOMER: clean_customers(feeds.customers, run_date),
        PRODUCT: clean_products(feeds.products),
        STORE: stores(feeds.stores),
        PROMOTION: promotions(feeds.promotions),
    }


def numbered(
    members: DataFrame,
    dimension: DimensionSpec,
    by_id: bool = False,
    keys_only: bool = False,
) -> DataFrame:
    """Assign sequential surrogate keys in feed order, sorting by natural key first if ``by_id`` is set.

    ``keys_only`` drops the attribute columns so that jobs that only load sales avoid sorting them.
    """
    if keys_only:
        members = members.select(dimension.key, dimension.natural_id)
    return dense_keys(
        members,
        dimension.key,
        [dimension.natural_id, dimension.key] if by_id else [dimension.key],
    )


def staged_dimensions(
    feeds: Feeds, calendar: Calendar = DEFAULT_CALENDAR, keys_only: bool = False
) -> DimensionTables:
    """Build the four source dimensions from all staged rows, assigning surrogate keys in feed order."""

    def build_dimension(dimension: DimensionSpec) -> DataFrame:
        return numbered(
            staged_members(feeds, dimension, calendar), dimension, keys_only=keys_only
        )

    return run_in_parallel(feeds.spark, SOURCE_DIMENSIONS, build_dimension)


def clean_dimensions(
    feeds: Feeds, run_date: date, keys_only: bool = False
) -> DimensionTables:
    """Build the four source dimensions, with customers and products cleaned and keyed in natural key order."""
    members = clean_members(feeds, run_date)

    def build_dimension(dimension: DimensionSpec) -> DataFrame:
        return numbered(
            members[dimension], dimension, dimension in (CUSTOMER, PRODUCT), keys_only
        )

    return run_in_parallel(feeds.spark, SOURCE_DIMENSIONS, build_dimension)
