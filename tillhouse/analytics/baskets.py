"""Market basket analysis: co-occurrence of categories per store-day, and of products and subcategories per visit."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.measures import summarize
from tillhouse.functions.exact import ratio
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.joins import lookup
from tillhouse.operators.pairs import frequent_pairs, explode_pairs
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.dimensions import PRODUCT
from tillhouse.warehouse.star import NET_SALES_FILTER, SalesModel, join_dimensions

# Staging columns that together identify a shopping visit.
VISIT_KEY = ("src_store_id", "src_customer_id", "sale_date", "sale_time")

# The unit of ``avg_combined_rev_lac``. Despite the column's name it is a tenth of a lakh.
_COMBINED_REVENUE_UNIT = 10_000


def category_affinity(star: SalesModel, count: int = 15) -> DataFrame:
    """Return the top ``count`` category pairs by the number of store-days on which both were sold.

    Sales are pre-aggregated by store, day and category, so pair generation does not grow with sales volume.
    """
    daily_sales = summarize(star, "store_key", "date_key", "category").dropna(
        subset="category"
    )
    category_revenues = F.expr(
        "sort_array(collect_list(struct(category, revenue))) AS sold"
    )
    pair_revenue = "a.revenue + b.revenue"
    return (
        explode_pairs(
            daily_sales.groupBy("store_key", "date_key").agg(category_revenues), "sold"
        )
        .groupBy(F.expr("a.category AS category_a"), F.expr("b.category AS category_b"))
        .agg(
            F.count("*").alias("co_occurrence_days"),
            ratio(
                f"sum({pair_revenue})",
                f"count({pair_revenue}) * {_COMBINED_REVENUE_UNIT}",
            ).alias("avg_combined_rev_lac"),
        )
        .orderBy(F.desc("co_occurrence_days"), "category_a", "category_b")
        .limit(count)
    )


def basket_product_affinity(sales: DataFrame, min_visits: int = 3) -> DataFrame:
    """Return product pairs bought together in at least ``min_visits`` visits, with confidence and lift."""
    line_items = (
        sales.filter(NET_SALES_FILTER)
        .dropna(subset=[*VISIT_KEY, "src_product_id"])
        .select(*VISIT_KEY, "src_product_id")
    )
    line_items = materialize(line_items.distinct(), "visit-products")
    visit_count = line_items.select(*VISIT_KEY).distinct().count()
    basket_items = line_items.select(F.struct(*VISIT_KEY), "src_product_id").toDF(
        "basket", "item"
    )
    pairs = materialize(frequent_pairs(basket_items, min_visits), "product-pairs")
    visits_per_product = line_items.groupBy("src_product_id").count()
    return lookup(
        pairs, {side: visits_per_product.toDF(side, f"visits_{side}") for side in "ab"}
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "count AS pair_visits",
        "visits_a",
        "visits_b",
        "count / visits_a AS confidence_a_to_b",
        "count / visits_b AS confidence_b_to_a",
        f"double(count) * {visit_count}L / (double(visits_a) * visits_b) AS lift",
    )


def frequent_subcategory_sets(
    sales: DataFrame,
    products: DataFrame,
    min_support: Decimal = Decimal("0.002"),
    min_visits: int = 5,
) -> DataFrame:
    """Return subcategory itemsets that meet both ``min_support`` (a fraction of all visits) and ``min_visits``.

    ``products`` contains the product dimension members. Basket size is bounded by the number of subcategories,
    regardless of a visit's line count, and visits with the same subcategories are merged into one weighted basket.
    """
    line_items = join_dimensions(
        sales.filter(NET_SALES_FILTER).dropna(subset=list(VISIT_KEY)),
        {PRODUCT: products},
        {PRODUCT: ["subcategory"]},
    )
    subcategories = F.sort_array(F.collect_set("subcategory")).alias("items")
    visits = (
        line_items.dropna(subset="subcategory").groupBy(*VISIT_KEY).agg(subcategories)
    )
    baskets = materialize(
        visits.groupBy("items").agg(F.count("*").alias("weight")), "visit-subcategories"
    )
    visit_count = baskets.agg(F.sum("weight")).first()[0] or 0
    return frequent_sets(
        baskets, max(math.ceil(min_support * visit_count), min_visits)
    ).selectExpr(
        "members AS subcategories",
        "size(members) AS set_size",
        "count AS visits",
        f"try_divide(count, {visit_count}) AS support",
    )
