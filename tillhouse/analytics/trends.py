"""Sales trends by year, month, weekday and festival season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import revenue_sort_order, revenue_rank, summarize
from tillhouse.functions.exact import CRORE, ratio, ratio_sql
from tillhouse.functions.labels import traffic_light
from tillhouse.warehouse.star import SalesModel


def yearly_performance(star: SalesModel) -> DataFrame:
    """Return revenue, profit, margin and distinct customer count per calendar year."""
    yearly_df = summarize(star, "year", distinct=["customers"])
    return yearly_df.select(
        "year", "revenue_crore", "profit_crore", "avg_margin", "customers"
    ).orderBy("year")


def _monthly_revenue(star: SalesModel) -> DataFrame:
    month_cols = ("year_month", "year", "month_num")
    return summarize(star, *month_cols).select(
        *month_cols, ratio("revenue", CRORE, 3).alias("revenue_crore")
    )


def monthly_trend(star: SalesModel) -> DataFrame:
    """Return monthly revenue in crore, rounded to three decimal places."""
    return _monthly_revenue(star).orderBy("year_month")


def monthly_rolling_ytd(star: SalesModel) -> DataFrame:
    """Return monthly revenue with its three-month rolling average and year-to-date total.

    Both are computed from the rounded monthly revenue. The average skips months with no sales.
    """
    rolling_window = "OVER (ORDER BY year_month ROWS 2 PRECEDING)"
    rolling_mean = ratio_sql(
        f"sum(revenue_crore) {rolling_window}",
        f"count(revenue_crore) {rolling_window}",
        3,
    )
    year_to_date = ratio_sql(
        "sum(revenue_crore) OVER (PARTITION BY year ORDER BY month_num)", 1
    )
    return (
        _monthly_revenue(star)
        .selectExpr(
            "year_month",
            "revenue_crore AS monthly_revenue",
            f"{rolling_mean} AS rolling_3m_avg",
            f"{year_to_date} AS ytd_revenue",
        )
        .orderBy("year_month")
    )


def monthly_revenue_bands(star: SalesModel) -> DataFrame:
    """Band monthly revenue: red below the median, green at or above the upper quartile, otherwise yellow."""
    # Scale to integers: percentiles are returned as doubles, which represent multiples of 0.25 exactly.
    scaled_revenue = (F.col("revenue_crore") * 1000).cast("long")
    median, upper_quartile = (
        F.percentile(scaled_revenue, p).over(Window.partitionBy()) for p in (0.5, 0.75)
    )
    banded_df = _monthly_revenue(star).withColumn(
        "band", traffic_light(scaled_revenue, median, upper_quartile)
    )
    return banded_df.orderBy("year_month")


def weekday_performance(star: SalesModel) -> DataFrame:
    """Rank the days of the week by revenue."""
    return (
        summarize(star, "day_of_week", "is_weekend", distinct=["transactions"])
        .withColumn("day_rank", revenue_rank())
        .orderBy(*revenue_sort_order("day_of_week"))
        .select(
            "day_of_week",
            "is_weekend",
            "transactions",
            "avg_basket_size",
            "revenue_crore",
            "avg_margin",
            "day_rank",
        )
    )


def _summarize_periods(star: SalesModel, *distinct: str) -> DataFrame:
    periods_df = summarize(star, "is_festival_month", distinct=distinct)
    return periods_df.selectExpr(
        "*", "IF(is_festival_month = 1, 'Festival', 'Regular') AS period"
    ).orderBy("period")


def festival_uplift(star: SalesModel) -> DataFrame:
    """Compare the festival months (October and November) with the rest of the year."""
    return _summarize_periods(star, "transactions", "customers").selectExpr(
        "is_festival_month",
        "period || ' Month' AS period_type",
        "transactions",
        "customers AS unique_customers",
        "avg_basket_size",
        "revenue_crore",
        "avg_margin",
        "avg_discount",
    )


def festival_summary(star: SalesModel) -> DataFrame:
    """Return a condensed :func:`festival_uplift` that counts sales rows instead of distinct IDs."""
    return _summarize_periods(star).selectExpr(
        "period || ' Month' AS period",
        "sale_rows AS txns",
        "avg_basket_size AS avg_basket",
        "revenue_crore",
        "avg_discount",
    )


def festival_basket(star: SalesModel) -> DataFrame:
    """Return basket size, revenue and discount for festival and regular months, with chart labels."""
    return _summarize_periods(star).selectExpr(
        "period", "avg_basket_size AS avg_basket", "revenue_crore", "avg_discount"
    )
