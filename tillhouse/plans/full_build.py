"""Fully rebuild the star schema from the source feeds without dropping any rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.kpis import load_totals
from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.reshape import union_by_name
from tillhouse.schemas import LAYER_BY_TABLE, STAGING_TABLES
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.scratch import store
from tillhouse.warehouse.star import Star, build_staged_star
from tillhouse.warehouse.storage import write_star, write_table


def build_table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name, layer and row count of each given warehouse table."""
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"'{LAYER_BY_TABLE[name]}' AS layer",
            "count(*) AS row_count",
        )
        for name, df in tables.items()
    )


def build_warehouse(
    feeds: Feeds,
    warehouse_dir: str,
    formats: Sequence[str] = ("csv",),
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Overwrite the staging tables and star schema, and return the written row counts and fact table totals.

    The star schema is written in all of ``formats``, and the staging tables only in the last.
    """

    def publish(target: str) -> Mapping[str, DataFrame]:
        if target in STAGING_TABLES:
            return {
                target: write_table(
                    feeds.table(target), warehouse_dir, target, formats[-1]
                )
            }
        star = build_staged_star(feeds, calendar, for_writing=formats[0] == "parquet")
        return write_star(star, warehouse_dir, formats).tables

    tables_by_target = run_in_parallel(feeds.spark, [*STAGING_TABLES, "star"], publish)
    non_fact_tables = {
        name: df
        for tables in tables_by_target.values()
        for name, df in tables.items()
        if name != "fact_sales"
    }
    fact_totals_df = (
        load_totals(Star(tables_by_target["star"]), "sale_rows")
        .withColumns(
            {
                "table_name": F.lit("fact_sales"),
                "layer": F.lit(LAYER_BY_TABLE["fact_sales"]),
            }
        )
        .withColumnRenamed("sale_rows", "row_count")
        .fillna({"row_count": 0})
    )
    report_df = build_table_inventory(non_fact_tables).unionByName(
        fact_totals_df, allowMissingColumns=True
    )
    return store(report_df, f"{warehouse_dir}/build_report.parquet")
