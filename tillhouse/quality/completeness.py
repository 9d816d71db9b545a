"""Completeness and timeliness checks on the feeds: days without sales, orphan ids and arrival lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.exact import percent, total_or_zero
from tillhouse.operators.reshape import union_by_name
from tillhouse.operators.totals import DistinctCount, aggregate_totals
from tillhouse.warehouse.dimensions import (
    DimensionSpec,
    DimensionTables,
    build_date_dimension,
)


def check_calendar_coverage(
    sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the date dimension with daily sale and reporting store counts. A drop suggests a missed delivery."""
    daily_counts = aggregate_totals(
        sales,
        ["sale_date"],
        {"sale_rows": "1"},
        {"reporting_stores": DistinctCount("src_store_id")},
    )
    dim_date = build_date_dimension(sales.sparkSession, calendar)
    return (
        dim_date.join(daily_counts, F.expr("full_date = sale_date"), "left")
        .drop("sale_date")
        .fillna(0)
    )


def find_orphan_ids(sales: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Return the ids referenced by sales but missing from their dimension, for follow-up in the source systems.

    The strict load rejects these sales, and the defaulted load assigns them to another dimension member.
    """

    def find_dimension_orphans(dimension: DimensionSpec) -> DataFrame:
        column = dimension.sale_column
        return (
            sales.dropna(subset=column)
            .groupBy(column)
            .agg(
                F.count("*").alias("sale_rows"),
                total_or_zero("gross_revenue").alias("revenue"),
                F.min("sale_date").alias("first_sale"),
                F.max("sale_date").alias("last_sale"),
            )
            .join(
                dimensions[dimension]
                .select(dimension.natural_id)
                .toDF(column)
                .distinct(),
                column,
                "left_anti",
            )
            .selectExpr(
                f"'{dimension.table}' AS parent_table",
                f"string({column}) AS source_id",
                "*",
            )
            .drop(column)
        )

    return union_by_name(map(find_dimension_orphans, dimensions))


def compute_arrival_lag(
    sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate sales by the days they took to reach staging, with the cumulative percentage arrived.

    This shows how long a monthly batch has to stay open before it is complete enough to close.
    """
    dated_sales = sales.filter(calendar.covers("sale_date")).dropna(
        subset="etl_load_date"
    )
    return (
        dated_sales.groupBy(F.datediff("etl_load_date", "sale_date").alias("lag_days"))
        .agg(
            F.count("*").alias("sale_rows"),
            total_or_zero("gross_revenue").alias("revenue"),
        )
        .withColumn(
            "arrived_pct",
            percent(
                "sum(sale_rows) OVER (ORDER BY lag_days)", "sum(sale_rows) OVER ()"
            ),
        )
    )
