"""Register the warehouse in the Spark catalog, one database per layer, so that analysts can query it in SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.analytics.views import VIEWS
from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.reshape import union_by_name
from tillhouse.plans.audit import AUDIT_LOG_SCHEMA, AuditLog
from tillhouse.schemas import (
    FEED_SCHEMAS,
    LAYER_BY_TABLE,
    STAGING_TABLES,
    STAR_TABLE_SCHEMAS,
    build_schema,
)
from tillhouse.sources import files
from tillhouse.sources.feeds import Feeds
from tillhouse.warehouse.star import Star, build_staged_star
from tillhouse.warehouse.storage import partition_for_batch_write

LAYERS = ("staging", "dimensions", "facts", "analytics")

TABLE_SCHEMAS: dict[str, StructType] = {
    **{
        name: build_schema(
            *(field for field in FEED_SCHEMAS[name] if field.name != "feed_seq")
        )
        for name in STAGING_TABLES
    },
    **STAR_TABLE_SCHEMAS,
}


class Catalog:
    """The databases of the four warehouse layers. ``prefix`` is prepended to each name to isolate multiple warehouses."""

    def __init__(self, spark: SparkSession, prefix: str = "") -> None:
        self._spark = spark
        self._databases = {layer: f"`{prefix}{layer}`" for layer in LAYERS}
        self.names = {
            table: f"{self._databases[layer]}.{table}"
            for table, layer in LAYER_BY_TABLE.items()
        }
        self._audit_database = f"`{prefix}audit`"

    def create(self, warehouse_dir: str) -> None:
        """Create any missing databases and tables, and create or replace the views."""
        root = files.qualify_path(self._spark, warehouse_dir)
        for layer, database in self._databases.items():
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{path}}",
                path=f"{root}/{layer}",
            )
        for table, schema in TABLE_SCHEMAS.items():
            partition_clause = (
                "PARTITIONED BY (etl_batch_id)" if table == "fact_sales" else ""
            )
            # An explicit location lets a new catalog reuse the data files of an earlier run.
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.names[table]} ({schema.toDDL()}) "
                f"USING parquet OPTIONS (partitionOverwriteMode 'static') {partition_clause} LOCATION {{path}}",
                path=f"{root}/{LAYER_BY_TABLE[table]}/{table}",
            )
        for view in VIEWS:
            name = f"{self._databases['analytics']}.{view.name}"
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {view.definition(self.names)}"
            )

    def insert(self, table: str, df: DataFrame, overwrite: bool = False) -> None:
        """Append to or overwrite a table, matching columns by name rather than position."""
        output_df = partition_for_batch_write(df) if table == "fact_sales" else df
        aligned_df = output_df.select(*self._spark.table(self.names[table]).columns)
        aligned_df.write.insertInto(self.names[table], overwrite)

    def fill(self, tables: Mapping[str, DataFrame]) -> Star:
        """Overwrite the given tables and return the catalog's star schema."""
        run_in_parallel(
            self._spark,
            tables,
            lambda table: self.insert(table, tables[table], overwrite=True),
        )
        return self.star()

    def publish_audit_log(self, log_dir: str) -> None:
        """Register the audit log under ``log_dir`` as an external table in a separate audit database."""
        name = f"{self._audit_database}.etl_audit_log"
        path = files.qualify_path(self._spark, AuditLog(self._spark, log_dir).folder)
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._audit_database}")
        columns_ddl = AUDIT_LOG_SCHEMA.toDDL()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING json LOCATION {{path}}",
            path=path,
        )
        self._spark.sql(f"ALTER TABLE {name} SET LOCATION {{path}}", path=path)
        self._spark.catalog.refreshTable(name)

    def audit_log(self) -> DataFrame:
        """Return the runs in the catalog's audit log table, oldest first."""
        return self._spark.table(f"{self._audit_database}.etl_audit_log").orderBy(
            "log_id"
        )

    def star(self) -> Star:
        """Return the catalog's star schema, for use by the reports in :mod:`tillhouse.analytics`."""
        return Star(
            {
                table: self._spark.table(self.names[table])
                for table in STAR_TABLE_SCHEMAS
            }
        )

    def objects(self) -> DataFrame:
        """List every table and view in the layer databases, with its column and row counts."""

        def describe(layer: str, name: str) -> DataFrame:
            qualified_name = f"{self._databases[layer]}.{name}"
            df = self._spark.table(qualified_name)
            object_type = (
                "view"
                if self._spark.catalog.getTable(qualified_name).tableType == "VIEW"
                else "table"
            )
            return df.selectExpr(
                f"'{layer}' AS layer",
                f"'{name}' AS object_name",
                f"'{object_type}' AS object_type",
                f"{len(df.columns)} AS column_count",
                "count(*) AS row_count",
            )

        return union_by_name(
            describe(layer, table_info.tableName)
            for layer, database in self._databases.items()
            for table_info in self._spark.sql(f"SHOW TABLES IN {database}").collect()
            if not table_info.isTemporary
        )


def set_up_catalog(
    feeds: Feeds,
    warehouse_dir: str,
    prefix: str = "",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Create the catalog objects, overwrite the tables from the feeds, and return an inventory of the objects."""
    catalog = Catalog(feeds.spark, prefix)
    catalog.create(warehouse_dir)
    catalog.fill(
        {**build_staged_star(feeds, calendar, for_writing=True).tables, **feeds.staging}
    )
    return catalog.objects()
