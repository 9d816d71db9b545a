"""Company-wide KPIs and the sales cube for BI tools."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import summarize
from tillhouse.functions.exact import CRORE, ratio, total_sql
from tillhouse.operators.reshape import explode_records
from tillhouse.warehouse.star import SalesModel

# Maps each dashboard banner card to its KPI column, in left-to-right display order.
KPI_CARDS = {
    "Total GMV": "gmv_crore",
    "Total Profit": "profit_crore",
    "Avg Margin": "avg_margin",
    "Customers": "customers",
    "Transactions": "txns",
    "Avg Basket": "avg_basket",
    "Return Rate": "return_rate",
}


def executive_kpis(star: SalesModel) -> DataFrame:
    """Return company-wide KPIs as a single row.

    The KPIs are computed over net sales, so ``total_returns`` and ``return_rate_pct`` are always
    0. ``all_returns`` and ``all_return_rate_pct`` are computed over all sales.
    """
    overall_returns = (
        summarize(star, net=False).select(F.struct("returns", "return_rate")).scalar()
    )
    return (
        summarize(star, distinct=["stores", "transactions", "customers", "products"])
        .withColumn("overall", overall_returns)
        .selectExpr(
            "transactions AS total_transactions",
            "customers AS unique_customers",
            "stores AS active_stores",
            "products AS products_sold",
            "revenue_crore AS total_gmv_crore",
            "profit_crore AS total_profit_crore",
            "avg_margin AS avg_margin_pct",
            "avg_basket_size",
            "returns AS total_returns",
            "return_rate AS return_rate_pct",
            "overall.returns AS all_returns",
            "overall.return_rate AS all_return_rate_pct",
        )
    )


def report_kpis(star: SalesModel) -> DataFrame:
    """Return the management report's headline KPIs. These use net sales, so the return rate is always 0."""
    return summarize(star, distinct=["transactions", "customers"]).selectExpr(
        "transactions AS txns",
        "customers",
        "revenue_crore AS gmv_crore",
        "profit_crore",
        "avg_margin",
        "avg_basket_size AS avg_basket",
        "return_rate",
    )


def kpi_summary(star: SalesModel) -> DataFrame:
    """Return :func:`report_kpis` without the return rate."""
    return report_kpis(star).drop("return_rate")


def kpi_cards(star: SalesModel) -> DataFrame:
    """Unpivot :func:`report_kpis` to one row per dashboard banner card."""
    cards = [
        {
            "position": position,
            "label": f"'{label}'",
            "value": f"CAST({kpi_col} AS DECIMAL(18, 2))",
        }
        for position, (label, kpi_col) in enumerate(KPI_CARDS.items(), start=1)
    ]
    return explode_records(report_kpis(star), cards)


def load_totals(star: SalesModel, *measures: str) -> DataFrame:
    """Return control totals over all loaded sales: revenue, profit and average margin, to one decimal place.

    Any additional ``measures`` from :func:`summarize` are computed in the same pass.
    """
    return summarize(star, net=False).select(
        ratio("revenue", CRORE, 1).alias("gmv_crore"),
        ratio("profit", CRORE, 1).alias("profit_crore"),
        ratio("margin", "margin_rows", 1).alias("avg_margin"),
        *measures,
    )


def batch_lineage(star: SalesModel) -> DataFrame:
    """Return row count, revenue, date range and return count by monthly load batch, including returns."""
    batches_df = (
        star.sales()
        .groupBy("etl_batch_id")
        .agg(
            F.count("*").alias("records_loaded"),
            ratio(total_sql("gross_revenue"), CRORE).alias("revenue_crore"),
            F.min("sale_date").alias("earliest_sale"),
            F.max("sale_date").alias("latest_sale"),
            F.expr("count_if(return_flag = 1)").alias("returns"),
        )
    )
    batch_no = F.row_number().over(Window.orderBy("etl_batch_id"))
    return batches_df.select(
        "etl_batch_id", batch_no.alias("batch_no"), *batches_df.columns[1:]
    )


def sales_cube(star: SalesModel) -> DataFrame:
    """Build a cube of exact sales totals and customer counts over fiscal year, category, store format and channel.

    ``rolled_up`` is a grouping ID bitmask: 8, 4, 2 and 1 mark the respective columns as rolled up.
    """
    cube_cols = ("fiscal_year", "category", "store_format", "channel")
    grouping_sets = [
        subset
        for size in range(len(cube_cols) + 1)
        for subset in combinations(cube_cols, size)
    ]
    return summarize(
        star, *cube_cols, distinct=["customers"], subtotals=grouping_sets
    ).selectExpr(
        "rolled_up",
        *cube_cols,
        "sale_rows",
        "customers",
        "units_sold",
        "revenue AS gross_revenue",
        "profit AS gross_profit",
    )
