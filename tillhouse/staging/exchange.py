"""CSV export and import of the staging feeds, with checksums to detect data loss."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

from tillhouse.functions.exact import total_sql
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.reshape import measure, union_by_name
from tillhouse.schemas import FEED_SCHEMAS, STAGING_TABLES
from tillhouse.sources.csv import read_csv, write_csv
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.scratch import store


def export_feeds(feeds: Feeds, csv_dir: str) -> None:
    """Overwrite one CSV directory per staging table. Columns are sorted alphabetically; readers match by name."""

    def export_table(name: str) -> None:
        write_csv(
            feeds.table(name).select(*sorted(FEED_SCHEMAS[name].names)),
            f"{csv_dir}/{name}.csv",
        )

    run_in_parallel(feeds.spark, STAGING_TABLES, export_table)


def land_feeds(
    spark: SparkSession, csv_dir: str, staging_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the typed staging tables from CSV files, rejecting any file that is missing a declared column."""
    csv_dfs = run_in_parallel(
        spark,
        STAGING_TABLES,
        lambda name: read_csv(spark, f"{csv_dir}/{name}.csv", FEED_SCHEMAS[name]),
    )
    return run_in_parallel(
        spark,
        csv_dfs,
        lambda name: store(csv_dfs[name], f"{staging_dir}/{name}.parquet"),
    )


def _checksum_sql(field: StructField) -> str:
    sum_sql_by_type = {
        StringType: f"sum(length({field.name}))",
        DateType: f"sum(unix_date({field.name}))",
        IntegerType: f"sum({field.name})",
        LongType: f"sum(CAST({field.name} AS DECIMAL(28, 0)))",
        DecimalType: total_sql(field.name),
    }
    return (
        f"CAST(coalesce({sum_sql_by_type[type(field.dataType)]}, 0) AS DECIMAL(38, 2))"
    )


def compute_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count and exact sum of numeric values, string lengths or epoch days."""

    def build_metrics(table_name: str, field: StructField) -> dict[str, str]:
        return {
            "table_name": f"'{table_name}'",
            "column_name": f"'{field.name}'",
            "row_count": "count(*)",
            "null_count": f"count_if({field.name} IS NULL)",
            "checksum": _checksum_sql(field),
        }

    return union_by_name(
        measure(df, [build_metrics(name, field) for field in df.schema])
        for name, df in tables.items()
    )
