"""Twelve-month revenue forecast per category.

A single category's monthly revenue is too noisy to estimate seasonality, so the forecast is top-down:
growth and seasonality are estimated from total revenue, which is then allocated to categories by
historical share. Every estimate is a median, which makes the forecast robust to outlier orders.
"""

from collections.abc import Mapping
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_years_sql
from tillhouse.functions.exact import total_or_zero
from tillhouse.sources.scratch import materialize, store
from tillhouse.warehouse.star import SalesModel

_MONTHS = range(1, 13)


def monthly_revenue(star: SalesModel, first_year: int, last_year: int) -> DataFrame:
    """Aggregate net revenue by category, year and month, omitting months with no sales."""
    return (
        star.sales("category", net=True, where=in_years_sql(first_year, last_year))
        .groupBy(
            "category",
            F.year("sale_date").alias("year"),
            F.month("sale_date").alias("month"),
        )
        .agg(total_or_zero("gross_revenue").alias("revenue"))
    )


def forecast_monthly_totals(
    totals: Mapping[tuple[int, int], float], year: int
) -> list[float]:
    """Forecast the twelve monthly totals for ``year`` from positive totals keyed by ``(year, month)``."""
    by_month = {
        m: sorted((y, total) for (y, month), total in totals.items() if month == m)
        for m in _MONTHS
    }
    growth_rates = [
        (later_total / earlier_total) ** (1 / (later_year - earlier_year))
        for history in by_month.values()
        for (earlier_year, earlier_total), (later_year, later_total) in combinations(
            history, 2
        )
    ]
    growth = median(growth_rates or [1.0])
    return [
        median([total * growth ** (year - y) for y, total in by_month[month]] or [0.0])
        for month in _MONTHS
    ]


def forecast(monthly_df: DataFrame, year: int) -> DataFrame:
    """Return actual, prior-year and forecast monthly revenue for ``year``, per category with earlier sales."""
    # One row per month of history.
    history = (
        monthly_df.filter(f"year < {year}")
        .groupBy("year", "month")
        .agg(F.sum("revenue").alias("total"))
    )
    totals = {
        (row.year, row.month): float(row.total)
        for row in history.filter("total > 0").collect()
    }
    forecast_totals_sql = ", ".join(
        f"{total!r}D" for total in forecast_monthly_totals(totals, year)
    )

    def revenue_sql(revenue_year: int) -> str:
        return f"coalesce(try_element_at(revenues, {revenue_year} * 100 + month), 0)"

    # Months in which a category had no sales count as a share of 0.
    padded_shares_sql = f"sort_array(concat(shares, array_repeat(0D, {max(len(totals), 1)} - size(shares))))"
    median_share_sql = (
        "(shares[(size(shares) - 1) div 2] + shares[size(shares) div 2]) / 2"
    )
    return (
        monthly_df.withColumn(
            "total", F.expr("sum(revenue) OVER (PARTITION BY year, month)")
        )
        .groupBy("category")
        .agg(
            F.min("year").alias("first_year"),
            F.expr(
                f"collect_list(IF(year < {year} AND total > 0, double(revenue) / total, NULL)) AS shares"
            ),
            F.expr(
                "map_from_entries(collect_list(struct(year * 100 + month, revenue))) AS revenues"
            ),
        )
        .filter(f"first_year < {year}")
        .withColumn("shares", F.expr(padded_shares_sql))
        .withColumn("month", F.expr("explode(sequence(1, 12))"))
        .selectExpr(
            "category",
            f"format_string('%04d-%02d', {year}, month) AS year_month",
            f"{revenue_sql(year)} AS actual_revenue",
            f"{revenue_sql(year - 1)} AS baseline_revenue",
            f"greatest({median_share_sql}, 0) * element_at(array({forecast_totals_sql}), month) AS forecast_revenue",
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the seasonal naive (prior-year) baseline."""
    return forecasts.selectExpr(
        "sum(abs(forecast_revenue - actual_revenue)) AS forecast_error",
        "double(sum(abs(baseline_revenue - actual_revenue))) AS baseline_error",
    )


def run(
    star: SalesModel, output_dir: str, first_year: int, forecast_year: int
) -> DataFrame:
    """Forecast a year from the preceding years and write the ``forecast`` and ``errors`` tables."""
    monthly_df = materialize(
        monthly_revenue(star, first_year, forecast_year), "monthly-revenue"
    )
    forecasts = store(
        forecast(monthly_df, forecast_year), f"{output_dir}/forecast.parquet"
    )
    store(compute_forecast_errors(forecasts), f"{output_dir}/errors.parquet")
    return forecasts
