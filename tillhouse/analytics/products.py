"""Sales by product, category and price band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import (
    revenue_sort_order,
    revenue_share_pct,
    summarize,
)
from tillhouse.functions.exact import percent, total
from tillhouse.functions.labels import first_matching_label, traffic_light
from tillhouse.operators.dedupe import latest_by
from tillhouse.operators.keys import dense_keys, running_total
from tillhouse.warehouse.star import NET_SALES_FILTER, SalesModel

# Average margin thresholds, in percent, for a category's yellow and green bands.
FAIR_MARGIN, GOOD_MARGIN = 20, 30


def category_quarter_revenue(star: SalesModel) -> DataFrame:
    """Return sales by year, quarter and category, with each row's share of that year's revenue."""
    return (
        summarize(star, "year", "quarter", "category", distinct=["transactions"])
        .withColumn("revenue_share_pct", revenue_share_pct("year"))
        .orderBy("year", "quarter", *revenue_sort_order("category"))
        .selectExpr(
            "year",
            "quarter",
            "category",
            "transactions",
            "units_sold",
            "revenue_crore",
            "profit_crore",
            "avg_margin AS avg_margin_pct",
            "revenue_share_pct",
        )
    )


def category_yoy(star: SalesModel) -> DataFrame:
    """Return year-over-year growth by category, computed from rounded revenue.

    Each year is compared with the category's most recent prior year with sales.
    """
    return (
        summarize(star, "year", "category")
        .select("year", "category", "revenue_crore", "profit_crore")
        .withColumn(
            "prev_year",
            F.lag("revenue_crore").over(Window.partitionBy("category").orderBy("year")),
        )
        .withColumn("yoy_growth", percent("revenue_crore - prev_year", "prev_year"))
        .orderBy(F.asc_nulls_last("category"), "year")
    )


def category_yoy_summary(star: SalesModel, rows: int = 20) -> DataFrame:
    """Return the first ``rows`` rows of :func:`category_yoy`, with revenue and growth only."""
    return (
        category_yoy(star)
        .select("year", "category", "revenue_crore", "yoy_growth")
        .limit(rows)
    )


def category_performance(star: SalesModel) -> DataFrame:
    """Return revenue, margin and return rate by category, including returns."""
    categories_df = summarize(star, "category", net=False).orderBy(
        *revenue_sort_order("category")
    )
    return categories_df.select(
        "category", "revenue_crore", "avg_margin", "return_rate"
    )


def category_margin_bands(star: SalesModel) -> DataFrame:
    """:func:`category_performance` with a traffic light on the rounded margin."""
    return category_performance(star).withColumn(
        "band", traffic_light(F.col("avg_margin"), FAIR_MARGIN, GOOD_MARGIN)
    )


def price_band_performance(star: SalesModel) -> DataFrame:
    """Return revenue, margin and sales row count by price band."""
    bands_df = summarize(star, "price_band").orderBy(*revenue_sort_order("price_band"))
    return bands_df.selectExpr(
        "price_band", "revenue_crore", "avg_margin", "sale_rows AS txns"
    )


def price_band_category(star: SalesModel) -> DataFrame:
    """Return revenue, margin and return rate by price band and category, including returns."""
    return (
        summarize(star, "price_band", "category", net=False, distinct=["transactions"])
        .orderBy("price_band", *revenue_sort_order("category"))
        .selectExpr(
            "price_band",
            "category",
            "transactions",
            "avg_basket_size AS avg_revenue",
            "revenue_crore",
            "avg_margin",
            "return_rate",
        )
    )


def abc_classes(
    sales: DataFrame, products: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank every product in the feed by staged net revenue, and add its cumulative share and ABC class.

    A product is ``A`` if higher-ranked products account for less than ``a_pct`` percent of total revenue,
    ``B`` if less than ``b_pct``, and ``C`` otherwise or if unsold. Both the ranking and the running
    total avoid a single-partition window.
    """
    positive_sales_df = sales.filter(f"{NET_SALES_FILTER} AND gross_revenue > 0")
    sales_totals_df = positive_sales_df.groupBy("src_product_id").agg(
        total("gross_revenue").alias("sum")
    )
    latest_products_df = latest_by(
        products.dropna(subset="src_product_id"), ["src_product_id"], "feed_seq"
    )
    revenue_df = latest_products_df.join(sales_totals_df, "src_product_id", "left")
    revenue_df = revenue_df.selectExpr(
        "src_product_id AS product_id", "category", "coalesce(sum, 0) AS revenue"
    )
    ranked_df = dense_keys(revenue_df, "position", [F.desc("revenue"), "product_id"])

    total_literal = f"{ranked_df.agg(F.sum('revenue')).first()[0] or 0:f}BD"
    cutoffs = {"A": a_pct, "B": b_pct}
    conditions = {
        name: F.expr(f"100 * (so_far - revenue) < {pct} * {total_literal}")
        for name, pct in cutoffs.items()
    }
    return running_total(ranked_df, "revenue", "position", "so_far").select(
        *ranked_df.columns,
        percent("so_far", total_literal).alias("cumulative_share_pct"),
        first_matching_label(conditions, "C").alias("abc_class"),
    )
