"""Sales by store and region.

Store reports group by display attributes rather than by store key, so stores with the same name,
location and format are combined into one row.
"""

from pyspark.sql import DataFrame

from tillhouse.analytics.measures import revenue_sort_order, revenue_rank, summarize
from tillhouse.functions.exact import ratio
from tillhouse.warehouse.star import SalesModel

_STORE_COLUMNS = ("store_name", "city", "state", "store_format")


def store_rank_in_region(star: SalesModel) -> DataFrame:
    """Rank stores by revenue within their region, and include revenue per square foot."""
    group_cols = ("state", "city", "store_format", "store_tier", "area_sqft")
    return (
        summarize(star, "region", *group_cols, distinct=["transactions", "customers"])
        .withColumns(
            {
                "revenue_per_sqft": ratio("revenue", "area_sqft", 0),
                "rank_in_region": revenue_rank("region"),
            }
        )
        .orderBy("region", *revenue_sort_order(*group_cols))
        .selectExpr(
            "region",
            *group_cols,
            "transactions",
            "customers AS unique_customers",
            "revenue_crore",
            "profit_crore",
            "avg_margin",
            "revenue_per_sqft",
            "rank_in_region",
        )
    )


def top_stores(star: SalesModel, count: int = 10) -> DataFrame:
    """Return the top ``count`` stores by revenue, with their rank and distinct customer count."""
    return (
        summarize(star, *_STORE_COLUMNS, distinct=["customers"])
        .orderBy(*revenue_sort_order(*_STORE_COLUMNS))
        .limit(count)
        .select(
            *_STORE_COLUMNS,
            "revenue_crore",
            "customers",
            "avg_margin",
            revenue_rank().alias("rank"),
        )
    )


def top_stores_report(star: SalesModel, count: int = 20) -> DataFrame:
    """Return the top ``count`` stores by revenue, with their regions."""
    top_df = (
        summarize(star, *_STORE_COLUMNS, "region")
        .orderBy(*revenue_sort_order(*_STORE_COLUMNS))
        .limit(count)
    )
    return top_df.select(*_STORE_COLUMNS, "region", "revenue_crore", "avg_margin")


def region_performance(star: SalesModel) -> DataFrame:
    """Return revenue, margin and active store count by region."""
    regions_df = summarize(star, "region", distinct=["stores"]).orderBy(
        *revenue_sort_order("region")
    )
    return regions_df.select("region", "revenue_crore", "avg_margin", "stores")


def region_format_rank(star: SalesModel) -> DataFrame:
    """Rank combinations of region and store format by revenue."""
    return (
        summarize(star, "region", "store_format", distinct=["stores"])
        .withColumn("rank", revenue_rank())
        .orderBy(*revenue_sort_order("region", "store_format"))
        .select(
            "region", "store_format", "stores", "revenue_crore", "avg_margin", "rank"
        )
    )


def store_geo_rollup(star: SalesModel) -> DataFrame:
    """Roll up sales by city, state and region, with a grand total.

    ``level`` distinguishes subtotal rows from rows with an unknown location.
    """
    geo_cols = ("region", "state", "city")
    grouping_sets = [geo_cols[:depth] for depth in range(len(geo_cols) + 1)]
    return summarize(
        star, *geo_cols, distinct=["transactions"], subtotals=grouping_sets
    ).selectExpr(
        "elt(bit_count(rolled_up) + 1, 'city', 'state', 'region', 'total') AS level",
        *geo_cols,
        "transactions",
        "revenue_crore",
        "profit_crore",
    )
