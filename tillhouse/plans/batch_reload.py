"""Reload individual monthly batches of the fact table to pick up late-arriving sales."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar, in_batches
from tillhouse.functions.exact import total_or_zero
from tillhouse.plans.audit import AuditLog
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.dimensions import DimensionTables
from tillhouse.warehouse.facts import build_fact_with_default_keys
from tillhouse.warehouse.storage import changing_fact, read_fact, replace_batches


def _batch_totals(fact_df: DataFrame, suffix: str) -> DataFrame:
    totals_df = fact_df.groupBy("etl_batch_id").agg(
        F.count("*"), total_or_zero("gross_revenue")
    )
    return totals_df.toDF("etl_batch_id", f"rows_{suffix}", f"revenue_{suffix}")


def reload_batches(
    sales_df: DataFrame,
    dimensions: DimensionTables,
    warehouse_dir: str,
    batch_ids: Collection[str],
    run_date: date,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Overwrite the given batches with all their staged sales and log the reload. Other batches are unchanged.

    If the star schema was also published as CSV, the CSV fact table is refreshed too. Returns the
    row count and revenue of every stored batch before and after the reload.
    """
    spark = sales_df.sparkSession
    audit_log = AuditLog(spark, warehouse_dir)
    is_reloaded = F.col("etl_batch_id").isin(*batch_ids)
    staged_df = sales_df.filter(in_batches(batch_ids))
    with changing_fact(spark, warehouse_dir) as path:
        totals_before_df = materialize(
            _batch_totals(read_fact(spark, path).filter(is_reloaded), "before"),
            "batch-totals",
        )
        replace_batches(
            build_fact_with_default_keys(staged_df, dimensions, calendar),
            path,
            batch_ids,
        )
    fact_df = read_fact(spark, path)
    audit_log.record(
        "batch-reload", run_date, staged_df.count(), fact_df.filter(is_reloaded).count()
    )

    return (
        _batch_totals(fact_df, "after")
        .join(totals_before_df, "etl_batch_id", "left")
        .withColumn("reloaded", is_reloaded)
        .selectExpr(
            "etl_batch_id",
            "reloaded",
            "IF(reloaded, coalesce(rows_before, 0), rows_after) AS rows_before",
            "rows_after",
            "IF(reloaded, coalesce(revenue_before, 0), revenue_after) AS revenue_before",
            "revenue_after",
        )
    )
