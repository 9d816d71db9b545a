"""Promotion impact on volume, margin and returns."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import revenue_sort_order, summarize
from tillhouse.functions.exact import percent, ratio, round_fraction
from tillhouse.functions.labels import NO_PROMOTION, traffic_light
from tillhouse.warehouse.star import SalesModel

# Discount thresholds, in percent, for a promotion's yellow and red bands.
DEEP_DISCOUNT, STEEP_DISCOUNT = 20, 40


def promotion_effectiveness(star: SalesModel) -> DataFrame:
    """Return volume, revenue, margin and return rate by promotion, including returns.

    ``basket_index`` compares a promotion's mean revenue with the unweighted mean of all promotions'
    means, indexed to 100. For a comparison with full-price sales see :func:`promotion_lift_by_category`.
    """
    promotion_cols = ("promotion_name", "promotion_type", "promotion_discount_pct")
    summary_df = summarize(
        star, *promotion_cols, net=False, distinct=["transactions"]
    ).selectExpr(
        "promotion_name",
        "promotion_type",
        "promotion_discount_pct AS discount_pct",
        "transactions",
        "units_sold",
        "revenue_crore",
        "avg_basket_size",
        "avg_margin AS avg_margin_pct",
        "return_rate AS return_rate_pct",
        "revenue",
        "revenue_rows",
    )
    return _with_basket_index(summary_df).drop("revenue", "revenue_rows")


def _with_basket_index(summary_df: DataFrame) -> DataFrame:
    """Sort promotions by revenue and add ``basket_index``.

    There are few promotions, so this runs on the driver, where ``Fraction`` keeps the mean of means exact.
    """
    table = summary_df.toArrow().sort_by(
        [("revenue", "descending"), ("promotion_name", "ascending")]
    )
    revenues_and_counts = zip(
        table["revenue"].to_pylist(), table["revenue_rows"].to_pylist()
    )
    means = [
        Fraction(revenue) / count if count else None
        for revenue, count in revenues_and_counts
    ]
    non_null_means = [mean for mean in means if mean is not None]
    baseline = sum(non_null_means) / len(non_null_means) if non_null_means else 0
    indexes = [
        (
            round_fraction(100 * mean / baseline, 1)
            if baseline and mean is not None
            else None
        )
        for mean in means
    ]
    result_table = table.append_column(
        "basket_index", pa.array(indexes, pa.decimal128(18, 1))
    )
    return summary_df.sparkSession.createDataFrame(result_table)


def promotion_performance(star: SalesModel) -> DataFrame:
    """Return advertised discount, revenue, margin and sales row count by promotion, including returns."""
    return (
        summarize(star, "promotion_name", "promotion_discount_pct", net=False)
        .orderBy(*revenue_sort_order("promotion_name"))
        .selectExpr(
            "promotion_name",
            "promotion_discount_pct AS discount_pct",
            "revenue_crore",
            "avg_margin",
            "sale_rows AS txns",
        )
    )


def promotion_discount_bands(star: SalesModel) -> DataFrame:
    """Return :func:`promotion_performance` with a traffic-light band based on discount depth."""
    band = traffic_light(
        F.col("discount_pct"), DEEP_DISCOUNT, STEEP_DISCOUNT, high_is_good=False
    )
    return promotion_performance(star).withColumn("band", band)


def promotion_lift_by_category(star: SalesModel) -> DataFrame:
    """Return each promotion's lift in revenue and units per sale over full-price sales in the same category."""
    is_baseline = F.col("promotion_name") == NO_PROMOTION
    totals = F.struct("revenue", "revenue_rows", "units", "quantity_rows")

    def compute_lift(sum_col: str, count_col: str) -> Column:
        """Return the percentage lift over the baseline mean, cross-multiplying to avoid rounding either mean."""
        return percent(
            f"{sum_col} * base.{count_col} - base.{sum_col} * {count_col}",
            f"base.{sum_col} * {count_col}",
        )

    return (
        summarize(star, "category", "promotion_name")
        .selectExpr("*", "CAST(units_sold AS DECIMAL(19, 0)) AS units")
        .withColumn(
            "base",
            F.first(F.when(is_baseline, totals), ignorenulls=True).over(
                Window.partitionBy("category")
            ),
        )
        .filter(~is_baseline)
        .select(
            "category",
            "promotion_name",
            "sale_rows",
            ratio("revenue", "revenue_rows").alias("avg_revenue"),
            ratio("base.revenue", "base.revenue_rows").alias("baseline_avg_revenue"),
            compute_lift("revenue", "revenue_rows").alias("revenue_lift_pct"),
            compute_lift("units", "quantity_rows").alias("units_lift_pct"),
        )
    )
