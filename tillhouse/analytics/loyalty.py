"""Loyalty tier history reports. ``history`` is an SCD Type 2 table, and ``sales`` holds staged sales."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import OPEN_END_DATE, day
from tillhouse.functions.exact import percent, total_or_zero
from tillhouse.functions.loads import arrived_between
from tillhouse.operators.joins import as_of
from tillhouse.operators.reshape import explode_records
from tillhouse.warehouse.history import build_tier_history
from tillhouse.warehouse.star import NET_SALES_FILTER


def scd_version_history(history: DataFrame) -> DataFrame:
    """Return every SCD version along with the customer's total version count."""
    return history.select(
        "customer_id",
        "full_name",
        "loyalty_tier",
        "scd_start_date",
        "scd_end_date",
        "is_current",
        F.count("*").over(Window.partitionBy("customer_id")).alias("version_count"),
    )


def scd_audit(history: DataFrame) -> DataFrame:
    """Count versions, current customers and open-ended records by tier. The last two counts should match."""
    return (
        history.groupBy("loyalty_tier")
        .agg(
            F.count("*").alias("customer_versions"),
            F.count_if(F.col("is_current") == 1).alias("current_customers"),
            F.count_if(F.col("scd_end_date") == day(OPEN_END_DATE)).alias(
                "active_records"
            ),
        )
        .orderBy(F.desc("customer_versions"), "loyalty_tier")
    )


def tier_transition_matrix(history: DataFrame) -> DataFrame:
    """Count tier transitions by year, with each pair's share of that year's transitions from the same tier."""
    return (
        history.selectExpr(
            "customer_id",
            "year(scd_start_date) AS year",
            "lag(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY scd_start_date) AS from_tier",
            "loyalty_tier AS to_tier",
        )
        .filter("from_tier IS NOT NULL")
        .groupBy("year", "from_tier", "to_tier")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn(
            "share_pct",
            percent("moves", "sum(moves) OVER (PARTITION BY year, from_tier)"),
        )
    )


def tier_revenue_attribution(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Return net sales by the customer's tier at the time of sale and their current tier.

    Rows where the two differ show the revenue that an SCD Type 1 overwrite would misattribute.
    """
    # Each version takes effect on its start date. The current version is also emitted with a null
    # effective date, so that it applies to all of the customer's sales.
    changes_df = explode_records(
        history,
        [
            {
                "id": "customer_id",
                "since": "scd_start_date",
                "then": "loyalty_tier",
                "now": "NULL",
            },
            {
                "id": "IF(is_current = 1, customer_id, NULL)",
                "since": "NULL",
                "then": "NULL",
                "now": "loyalty_tier",
            },
        ],
    ).toDF("src_customer_id", "since", "tier_at_sale", "current_tier")
    return (
        as_of(
            sales.filter(NET_SALES_FILTER),
            changes_df,
            "src_customer_id",
            at="sale_date",
            since="since",
        )
        .groupBy("tier_at_sale", "current_tier")
        .agg(
            F.count("*").alias("sale_rows"),
            F.count_distinct("src_customer_id").alias("customers"),
            total_or_zero("gross_revenue").alias("revenue"),
        )
    )


def late_change_restatement(
    sales: DataFrame, customers: DataFrame, tier_changes: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return sales reported by ``cutoff_date`` whose tier is restated by changes that arrived after it."""

    def build_tier_versions(changes_df: DataFrame, tier_col: str) -> DataFrame:
        versions_df = build_tier_history(customers, changes_df).select(
            "customer_id", "scd_start_date", "loyalty_tier"
        )
        return versions_df.toDF("src_customer_id", "since", tier_col)

    arrived_by_cutoff = arrived_between(None, cutoff_date)
    combined_versions_df = build_tier_versions(
        tier_changes.filter(arrived_by_cutoff), "old_tier"
    ).unionByName(
        build_tier_versions(tier_changes, "new_tier"), allowMissingColumns=True
    )
    reported_sales_df = sales.filter(
        arrived_by_cutoff & (F.col("sale_date") <= day(cutoff_date))
    )
    return (
        as_of(
            reported_sales_df,
            combined_versions_df,
            "src_customer_id",
            at="sale_date",
            since="since",
        )
        .filter("old_tier <> new_tier")
        .withColumnsRenamed(
            {"src_txn_id": "sales_key", "src_customer_id": "customer_id"}
        )
        .select(
            "sales_key",
            "customer_id",
            "sale_date",
            "gross_revenue",
            "old_tier",
            "new_tier",
        )
    )
