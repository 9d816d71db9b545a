"""Approximate aggregations using mergeable sketches, for metrics that need a large shuffle to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.warehouse.star import NET_SALES_FILTER, SalesModel

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

# A percentile's rank error is at most 1 / 1,000 of the group size.
_PERCENTILE_ACCURACY = 1_000
_PERCENTILES = {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def reach_sketches(
    sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate staged net sales by store ID and year into a row count and a HyperLogLog sketch of customer IDs."""
    valid_sales_df = sales.filter(NET_SALES_FILTER).dropna(
        subset=["src_customer_id", "src_store_id"]
    )
    return valid_sales_df.groupBy(
        "src_store_id", F.year(calendar.booking_day("sale_date")).alias("year")
    ).agg(
        F.count("*").alias("sale_rows"),
        F.hll_sketch_agg("src_customer_id", _REGISTER_BITS).alias("buyers"),
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by store and year, with all rollups, by merging :func:`reach_sketches` output."""
    return (
        sketches.cube("src_store_id", "year")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'store_year', 'store', 'year', 'total')"
            ).alias("level"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
        .select("level", "src_store_id", "year", "sale_rows", "approx_customers")
    )


def basket_percentiles(star: SalesModel) -> DataFrame:
    """Return the approximate median and upper percentiles of revenue per sale, by category and year."""
    estimates = F.percentile_approx(
        "gross_revenue", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        star.sales("category", "year", net=True)
        .dropna(subset="gross_revenue")
        .groupBy("category", "year")
        .agg(F.count("*").alias("sale_rows"), estimates.alias("estimates"))
        .selectExpr(
            "category",
            "year",
            "sale_rows",
            *(f"estimates[{i}] AS {p}" for i, p in enumerate(_PERCENTILES)),
        )
    )
