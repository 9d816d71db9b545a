"""Loyalty tiers as a type 2 slowly changing dimension.

A *version* records a customer's tier from ``scd_start_date`` (inclusive) to ``scd_end_date``
(exclusive). A customer's versions have no gaps or overlaps, and the latest is open-ended.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import OPEN_END_DATE, day
from tillhouse.functions.labels import ENTRY_TIER
from tillhouse.operators.dedupe import earliest_by, latest_by
from tillhouse.operators.joins import as_of

# Default start date for customers without a registration date.
UNKNOWN_START = date(1900, 1, 1)


def get_initial_versions(customers: DataFrame) -> DataFrame:
    """Return each customer's name, tier and start date from the first feed row with their ID."""
    return earliest_by(
        customers.dropna(subset="src_customer_id"), ["src_customer_id"], "feed_seq"
    ).selectExpr(
        "src_customer_id AS customer_id",
        "full_name",
        f"coalesce(loyalty_tier, '{ENTRY_TIER}') AS loyalty_tier",
        f"coalesce(registration_date, DATE '{UNKNOWN_START}') AS scd_start_date",
    )


def filter_valid_tier_changes(tier_changes: DataFrame) -> DataFrame:
    """Drop change events with a null customer ID, tier or effective date."""
    return tier_changes.dropna(
        subset=["src_customer_id", "loyalty_tier", "effective_date"]
    )


def get_latest_daily_changes(tier_changes: DataFrame) -> DataFrame:
    """Return the latest valid change event for each customer and effective date."""
    return latest_by(
        filter_valid_tier_changes(tier_changes),
        ["src_customer_id", "effective_date"],
        "feed_seq",
    )


def apply_tier_changes(
    initial_versions: DataFrame, tier_changes: DataFrame
) -> DataFrame:
    """Apply tier changes to ``initial_versions`` and return all versions, forward-filling the other columns.

    Only the latest change per customer and day applies. A change is ignored if it repeats the current
    tier, its customer has no initial version, or it is effective on or before the initial start date.

    Changes are deduplicated by customer and day before windowing, so each window partition
    is bounded by the number of days regardless of event volume.
    """
    fill_columns = [
        c
        for c in initial_versions.columns
        if c not in ("customer_id", "loyalty_tier", "scd_start_date")
    ]
    changes = get_latest_daily_changes(tier_changes).selectExpr(
        "src_customer_id AS customer_id",
        "loyalty_tier",
        "effective_date AS scd_start_date",
        "false AS is_opening",
    )
    events = initial_versions.withColumn("is_opening", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )

    customer_window = Window.partitionBy("customer_id").orderBy(
        "scd_start_date", "is_opening"
    )
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_start = F.lead("scd_start_date").over(customer_window)
    return (
        events.withColumns(
            {
                c: F.last(c, ignorenulls=True).over(cumulative_window)
                for c in fill_columns
            }
        )
        .withColumn("has_opened", F.max("is_opening").over(cumulative_window))
        .filter("has_opened")
        .withColumn("tier_before", F.lag("loyalty_tier").over(customer_window))
        .filter("is_opening OR loyalty_tier <> tier_before")
        .select(
            *initial_versions.columns,
            F.coalesce(next_start, day(OPEN_END_DATE)).alias("scd_end_date"),
            F.isnull(next_start).cast("int").alias("is_current"),
        )
    )


def build_tier_history(customers: DataFrame, tier_changes: DataFrame) -> DataFrame:
    """Build the SCD type 2 history from the full customer and tier change feeds."""
    return apply_tier_changes(get_initial_versions(customers), tier_changes)


def with_version_at_sale(
    sales: DataFrame, history: DataFrame, *columns: str
) -> DataFrame:
    """Add the SCD dates and ``columns`` from the version in effect on each sale date, or nulls if there is none."""
    versions = history.selectExpr(
        "customer_id AS src_customer_id",
        "scd_start_date AS since",
        *columns,
        "scd_start_date",
        "scd_end_date",
    )
    joined = as_of(sales, versions, "src_customer_id", at="sale_date", since="since")
    version_columns = [*columns, "scd_start_date", "scd_end_date"]
    return joined.withColumns(
        {
            name: F.expr(f"IF(sale_date < scd_end_date, {name}, NULL)")
            for name in version_columns
        }
    )
