"""Sales by customer segment and cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.measures import (
    revenue_sort_order,
    revenue_share_pct,
    summarize,
)
from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.exact import percent, ratio_sql, total
from tillhouse.warehouse.star import NET_SALES_FILTER, SalesModel


def customer_segments(star: SalesModel) -> DataFrame:
    """Return sales by loyalty tier, age group and income bracket.

    Revenue per customer is derived from the rounded ``revenue_crore``.
    """
    segment_cols = ("loyalty_tier", "age_group", "income_bracket")
    return (
        summarize(star, *segment_cols, distinct=["customers", "transactions"])
        .withColumn("revenue_share_pct", revenue_share_pct())
        .orderBy(*revenue_sort_order(*segment_cols))
        .selectExpr(
            *segment_cols,
            "customers",
            "transactions",
            "avg_basket_size",
            "revenue_crore",
            "try_divide(double(revenue_crore), customers) AS revenue_per_customer_crore",
            "avg_margin",
            "revenue_share_pct",
        )
    )


def loyalty_revenue_share(star: SalesModel) -> DataFrame:
    """Return customer count, revenue, revenue share and basket size by loyalty tier.

    ``share_pct`` is the tier's share of unrounded revenue. ``mix_pct`` is its share of the rounded
    ``revenue_crore``, for use in the pie chart.
    """
    mix_pct = percent("revenue_crore", "sum(revenue_crore) OVER ()", 1)
    return (
        summarize(star, "loyalty_tier", distinct=["customers"])
        .withColumns({"share_pct": revenue_share_pct(), "mix_pct": mix_pct})
        .withColumnRenamed("avg_basket_size", "avg_basket")
        .orderBy(*revenue_sort_order("loyalty_tier"))
        .select(
            "loyalty_tier",
            "customers",
            "revenue_crore",
            "share_pct",
            "mix_pct",
            "avg_basket",
        )
    )


def loyalty_performance(star: SalesModel) -> DataFrame:
    """Return :func:`loyalty_revenue_share` without the share columns."""
    return loyalty_revenue_share(star).drop("share_pct", "mix_pct")


def loyalty_mix(star: SalesModel) -> DataFrame:
    """Return the revenue mix by tier for the loyalty pie chart."""
    return loyalty_revenue_share(star).select(
        "loyalty_tier", "revenue_crore", "mix_pct"
    )


def cohort_retention(
    sales: DataFrame, customers: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return monthly retention and revenue for each cohort, defined by month of first purchase.

    Uses staged net sales within the calendar range whose customer exists in ``customers``. Sales are
    pre-aggregated to one row per customer and month, which limits skew from high-volume customers.
    """
    cohort_activity_df = (
        sales.filter(NET_SALES_FILTER)
        .filter(calendar.covers("sale_date"))
        .groupBy("src_customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(total("gross_revenue").alias("revenue"))
        .join(customers, "src_customer_id", "left_semi")
        .withColumn("cohort", F.expr("min(month) OVER (PARTITION BY src_customer_id)"))
        .groupBy("cohort", "month")
        .agg(F.expr("struct(count(*) AS customers, sum(revenue) AS revenue) AS bought"))
    )
    return (
        cohort_activity_df.groupBy("cohort")
        .agg(F.expr("map_from_entries(collect_list(struct(month, bought))) AS months"))
        .selectExpr(
            "*",
            f"posexplode(sequence(cohort, DATE '{calendar.last_day}', INTERVAL 1 MONTH)) AS (age, month)",
        )
        .selectExpr(
            "date_format(cohort, 'yyyy-MM') AS cohort_month",
            "age AS months_since",
            "months[cohort].customers AS cohort_size",
            "coalesce(months[month].customers, 0) AS active_customers",
            f"{ratio_sql('100 * active_customers', 'cohort_size')} AS retention_pct",
            "CAST(coalesce(months[month].revenue, 0) AS DECIMAL(24, 2)) AS revenue",
        )
        .orderBy("cohort_month", "months_since")
    )
