"""Report-only data quality checks on the staged feeds; :mod:`tillhouse.plans.strict_load` can enforce them."""

import logging
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.operators.dedupe import find_duplicate_keys
from tillhouse.operators.reshape import measure, union_by_name, explode_records
from tillhouse.operators.totals import DistinctCount, aggregate_totals
from tillhouse.sources.feeds import Feeds
from tillhouse.warehouse.dimensions import (
    DATE,
    SOURCE_DIMENSIONS,
    DimensionSpec,
    staged_members,
)

DEFAULT_TOLERANCE = Decimal("0.01")

# Maximum length, in characters, of each staged string column.
MAX_COLUMN_LENGTHS = {
    "stg_sales": {"promotion_name": 50, "payment_method": 30, "channel": 20},
    "stg_customers": {
        "full_name": 100,
        "email": 100,
        "phone": 20,
        "gender": 1,
        "city": 50,
        "state": 50,
        "loyalty_tier": 20,
        "annual_income_bracket": 10,
    },
    "stg_products": {
        "product_name": 200,
        "category": 50,
        "subcategory": 50,
        "brand": 50,
        "supplier_code": 20,
    },
    "stg_stores": {
        "store_name": 100,
        "store_format": 30,
        "city": 50,
        "state": 50,
        "store_tier": 10,
        "manager_name": 100,
    },
}

# Consistency rules for a sale's amounts, each written as a difference that should be zero.
AMOUNT_RULES = {
    "revenue": "gross_revenue - unit_price * quantity",
    "profit": "gross_profit - (gross_revenue - standard_cost)",
}


def invalid_sale_conditions(calendar: Calendar = DEFAULT_CALENDAR) -> dict[str, str]:
    """Return the row-level SQL conditions that flag an invalid staged sale, keyed by check name."""
    return {
        "null_txn_id": "src_txn_id IS NULL",
        "null_revenue": "gross_revenue IS NULL",
        "null_sale_date": "sale_date IS NULL",
        "negative_revenue": "gross_revenue < 0",
        "date_out_of_range": f"sale_date NOT BETWEEN DATE '{calendar.first_day}' AND DATE '{calendar.last_day}'",
    }


def null_counts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the nulls in each required column."""

    def build_null_checks(table: str, *columns: str) -> list[dict[str, str]]:
        return [
            {
                "table_name": f"'{table}'",
                "column_name": f"'{column}'",
                "null_count": f"count_if({column} IS NULL)",
            }
            for column in columns
        ]

    sales_null_counts = measure(
        sales,
        build_null_checks("stg_sales", "src_txn_id", "gross_revenue", "sale_date"),
    )
    return sales_null_counts.unionByName(
        measure(customers, build_null_checks("stg_customers", "src_customer_id"))
    )


def duplicate_keys(sales: DataFrame) -> DataFrame:
    """Return the duplicated transaction ids. Null ids are grouped as one id."""
    return find_duplicate_keys(sales, "src_txn_id", "duplicate_count")


def negative_revenue(sales: DataFrame) -> DataFrame:
    """Count the sales with negative revenue."""
    return sales.filter("gross_revenue < 0").agg(
        F.count("*").alias("negative_revenue_count")
    )


def count_orphan_rows(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return one row of counts: ``all_rows``, ``nulls`` (null id) and ``unlisted`` (id missing from the parent).

    Both sides are reduced to one row per id before the join, so hot keys cause no skew. They are then
    already partitioned by the join key, so a sort-merge join is used and no task holds all parent ids.
    """
    parent_keys = parent_df.selectExpr(
        f"{parent_column} AS {column}", "true AS is_listed"
    ).distinct()
    return (
        child_df.groupBy(column)
        .count()
        .join(parent_keys.hint("merge"), column, "left")
        .selectExpr(
            "coalesce(sum(count), 0) AS all_rows",
            f"coalesce(sum(count) FILTER (WHERE {column} IS NULL), 0) AS nulls",
            f"coalesce(sum(count) FILTER (WHERE {column} IS NOT NULL AND is_listed IS NULL), 0) AS unlisted",
        )
    )


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the sales whose customer id is null or missing from the customer feed."""
    counts = count_orphan_rows(sales, "src_customer_id", customers, "src_customer_id")
    return counts.selectExpr("nulls + unlisted AS orphan_sales")


def date_range(sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Summarize the sale date range and count the sales dated before and after the calendar."""
    return sales.selectExpr(
        "min(sale_date) AS earliest_sale",
        "max(sale_date) AS latest_sale",
        "count(DISTINCT sale_date) AS distinct_dates",
        "count(*) AS total_records",
        f"count_if(sale_date < DATE '{calendar.first_day}') AS pre_range_records",
        f"count_if(sale_date > DATE '{calendar.last_day}') AS post_range_records",
    )


def report_out_of_range_sales(
    sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> tuple[int, int]:
    """Count and log the sales before and after the calendar. Loads default them to its first day or reject them."""
    before, after = (
        date_range(sales, calendar)
        .select("pre_range_records", "post_range_records")
        .first()
    )
    logging.getLogger(__name__).log(
        logging.WARNING if before or after else logging.INFO,
        f"{before} staged sales lie before the calendar's first day, {calendar.first_day}, "
        f"and {after} after its last, {calendar.last_day}",
    )
    return before, after


def run_staging_checks(
    feeds: Feeds, calendar: Calendar = DEFAULT_CALENDAR
) -> dict[str, DataFrame]:
    """Return the results of the five checks that precede every strict load, keyed by check name."""
    return {
        "null_counts": null_counts(feeds.sales, feeds.customers),
        "duplicate_keys": duplicate_keys(feeds.sales),
        "negative_revenue": negative_revenue(feeds.sales),
        "orphan_sales": orphan_sales(feeds.sales, feeds.customers),
        "date_range": date_range(feeds.sales, calendar),
    }


def check_foreign_keys(
    feeds: Feeds, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the unmatched and null references in staged sales for each foreign key of the fact table."""

    def check_dimension(dimension: DimensionSpec) -> DataFrame:
        members = staged_members(feeds, dimension, calendar)
        return count_orphan_rows(
            feeds.sales, dimension.sale_column, members, dimension.natural_id
        ).selectExpr(
            f"'{dimension.key}' AS column_name",
            f"'{dimension.table}' AS parent_table",
            "unlisted AS violations",
            "nulls AS null_references",
        )

    return union_by_name(
        check_dimension(dimension) for dimension in (DATE, *SOURCE_DIMENSIONS)
    )


def check_column_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the maximum length and the number of over-length values per string column of the staging tables."""

    def build_length_check(
        table: str, column: str, max_length: int
    ) -> dict[str, object]:
        return {
            "table_name": f"'{table}'",
            "column_name": f"'{column}'",
            "declared_length": max_length,
            "longest": f"max(length({column}))",
            "violations": f"count_if(length({column}) > {max_length})",
        }

    return union_by_name(
        measure(
            df,
            [
                build_length_check(table, column, max_length)
                for column, max_length in MAX_COLUMN_LENGTHS[table].items()
            ],
        )
        for table, df in tables.items()
    )


def check_amount_consistency(sales: DataFrame) -> DataFrame:
    """Report the violation count and total discrepancy for each store and rule in :data:`AMOUNT_RULES`."""
    checks = [
        {
            "rule": f"'{rule}'",
            "checked": f"count({rule})",
            "unchecked": f"count(*) - count({rule})",
            "violations": f"count_if({rule} > 0)",
            "total_gap": f"CAST(coalesce(sum({rule}) FILTER (WHERE {rule} > 0), 0) AS DECIMAL(38, 2))",
        }
        for rule in AMOUNT_RULES
    ]
    discrepancies = sales.selectExpr(
        "src_store_id",
        *(f"abs({expr}) AS {rule}" for rule, expr in AMOUNT_RULES.items()),
    )
    return measure(discrepancies, checks, by=["src_store_id"])


def gate(
    sales: DataFrame,
    customers: DataFrame,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    calendar: Calendar = DEFAULT_CALENDAR,
    extra_checks: Sequence[DataFrame] = (),
) -> DataFrame:
    """Evaluate eight staging checks. Each passes if the fraction of violating rows is at most ``tolerance``.

    The same threshold applies to ``extra_checks``: rows of ``check_name``, ``violations`` and ``rows_checked``.
    """

    def build_check(
        name: str, violations: str, rows_checked: str = "count(*)"
    ) -> dict[str, str]:
        return {
            "check_name": f"'{name}'",
            "violations": violations,
            "rows_checked": rows_checked,
        }

    row_counts = {"all_rows": "1", "with_id": "int(src_txn_id IS NOT NULL)"}
    id_counts = aggregate_totals(
        sales, [], row_counts, {"ids": DistinctCount("src_txn_id")}
    )
    orphan_counts = count_orphan_rows(
        sales, "src_customer_id", customers, "src_customer_id"
    )
    results = [
        measure(
            sales,
            [
                build_check(name, f"count_if({condition})")
                for name, condition in invalid_sale_conditions(calendar).items()
            ],
        ),
        explode_records(
            id_counts.fillna(0),
            [build_check("duplicate_txn_id", "with_id - ids", "all_rows")],
        ),
        explode_records(
            orphan_counts, [build_check("orphan_sales", "nulls + unlisted", "all_rows")]
        ),
        measure(
            customers,
            [build_check("null_customer_id", "count_if(src_customer_id IS NULL)")],
        ),
    ]
    evaluated = union_by_name([*results, *extra_checks]).selectExpr(
        "*", f"violations <= {tolerance:f} * rows_checked AS passed"
    )
    return evaluated.selectExpr("*", "min(passed) OVER () AS load_allowed")
