"""Warehouse job entry points. Each reads a feed directory and writes to a new working directory.

Incremental jobs replay the feeds in arrival order. Every function returns the output
that its job wrote.
"""

import uuid
from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schedule
from tillhouse.analytics.questions import run_sql
from tillhouse.functions.exact import total
from tillhouse.functions.loads import loads
from tillhouse.operators.reshape import union_by_name
from tillhouse.plans import reports
from tillhouse.plans.batch_reload import reload_batches
from tillhouse.plans.catalog import set_up_catalog
from tillhouse.plans.compaction import compact_fact
from tillhouse.plans.customer_history import CustomerHistory
from tillhouse.plans.daily_summary import DailySummary
from tillhouse.plans.end_to_end import run_end_to_end
from tillhouse.plans.full_build import build_warehouse, build_table_inventory
from tillhouse.plans.incremental import IncrementalFact, open_fact_table, load_increment
from tillhouse.plans.nightly import LiveWarehouse, NightlyRefresh
from tillhouse.plans.strict_load import (
    QualityGateError,
    run_gated_load,
    run_strict_catalog_load,
    run_strict_load,
)
from tillhouse.plans.upserts import SalesUpsertTable, Scd1Dimension
from tillhouse.schemas import DIM_PRODUCT, build_schema
from tillhouse.sources.feeds import Feeds, read_feeds
from tillhouse.sources.scratch import materialize, new_folder
from tillhouse.warehouse.dimensions import PRODUCT, staged_dimensions, staged_products
from tillhouse.warehouse.facts import (
    DEFAULT_KEY,
    build_fact_with_default_keys,
    partition_sales_by_date,
    with_fact_columns,
    with_keys,
)
from tillhouse.warehouse.star import build_staged_star, build_star_without_lookups
from tillhouse.warehouse.storage import (
    partition_for_batch_write,
    write_star,
    write_table,
)

_SALES_ACROSS_ALL_DIMENSIONS = """
    SELECT fiscal_year, region, category, loyalty_tier, promotion_type,
        count(*) AS sale_rows,
        count(DISTINCT customer_key) AS customers,
        sum(gross_revenue) AS gross_revenue,
        sum(gross_profit) AS gross_profit
    FROM fact_sales
    JOIN dim_customer USING (customer_key)
    JOIN dim_product USING (product_key)
    JOIN dim_date USING (date_key)
    JOIN dim_store USING (store_key)
    JOIN dim_promotion USING (promotion_key)
    WHERE return_flag = 0
    GROUP BY ALL
"""


def _catalog_dir(spark: SparkSession) -> str:
    """Return the catalog location. Its tables outlive the run, so they go in the session's warehouse directory."""
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/tillhouse"


def _build_and_write_star(
    spark: SparkSession, feed_dir: str, file_format: str = "parquet"
) -> str:
    output_dir = new_folder(spark, "warehouse")
    write_star(
        build_staged_star(
            read_feeds(spark, feed_dir), for_writing=file_format == "parquet"
        ),
        output_dir,
        [file_format],
    )
    return output_dir


def warehouse_full_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the staging tables and the full star schema as CSV, and report table sizes and load totals."""
    return build_warehouse(read_feeds(spark, feed_dir), new_folder(spark, "warehouse"))


def table_inventory(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the expected row count of each of the ten warehouse tables without publishing them."""
    feeds = read_feeds(spark, feed_dir)
    return build_table_inventory(
        {**feeds.staging, **build_star_without_lookups(feeds).tables}
    )


def warehouse_catalog_setup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Create and populate the four layers in the session catalog, and list their tables and views."""
    return set_up_catalog(read_feeds(spark, feed_dir), _catalog_dir(spark))


def strict_etl_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the staging checks, load the cleaned dimensions and the strict fact table, and return the audit log."""
    return run_strict_load(
        read_feeds(spark, feed_dir), new_folder(spark, "warehouse"), schedule.RUN_DATE
    )


def strict_catalog_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the strict catalog load twice, and return the audit log with daily sales view totals on the last run."""
    feeds = read_feeds(spark, feed_dir)
    log_dir = f"{_catalog_dir(spark)}/replays/{uuid.uuid4().hex}"
    year_end_filter, _ = loads([schedule.YEAR_END_CLOSE])
    year_end_feeds = Feeds(
        spark,
        lambda name: (
            feeds.sales.filter(year_end_filter)
            if name == "stg_sales"
            else feeds.table(name)
        ),
    )
    run_strict_catalog_load(
        year_end_feeds,
        _catalog_dir(spark),
        schedule.YEAR_END_CLOSE + timedelta(days=1),
        log_dir=log_dir,
    )
    audit_log = run_strict_catalog_load(
        feeds, _catalog_dir(spark), schedule.RUN_DATE, log_dir=log_dir
    )

    view_totals = spark.table("analytics.v_daily_sales").selectExpr(
        "coalesce(sum(transactions), 0) AS view_transactions",
        "CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(24, 2)) AS view_revenue",
    )
    last_run_totals = F.when(
        F.col("log_id") == 2,
        view_totals.select(F.struct(*view_totals.columns)).scalar(),
    )
    return materialize(
        audit_log.withColumn("shown", last_run_totals).select(
            *audit_log.columns, "shown.*"
        ),
        "audit",
    )


def stored_star_query(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the star schema, then run a SQL query joining all five dimensions using only the stored tables."""
    return run_sql(
        spark, _build_and_write_star(spark, feed_dir), _SALES_ACROSS_ALL_DIMENSIONS
    )


def dq_gate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the strict load if staging passes the quality gate, and return the check results either way."""
    try:
        return run_gated_load(
            read_feeds(spark, feed_dir),
            new_folder(spark, "warehouse"),
            schedule.RUN_DATE,
        )
    except QualityGateError as error:
        return error.verdicts


def analytics_suite_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the warehouse once, write the sixteen standard reports, and return their control totals."""
    return reports.run_analytics_suite(
        read_feeds(spark, feed_dir), new_folder(spark, "warehouse")
    )


def summary_report_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the star schema as CSV, and compute the six summaries from those files using schema inference."""
    return reports.run_summaries(
        spark,
        _build_and_write_star(spark, feed_dir, "csv"),
        new_folder(spark, "summaries"),
    )


def dashboard_datasets_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the star schema, then derive the datasets for the dashboard's KPI cards and eight charts."""
    return reports.refresh_dashboard(
        spark, _build_and_write_star(spark, feed_dir), new_folder(spark, "panels")
    )


def bi_report_export(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the star schema, export the five sheets of the management report, and return their control totals."""
    return reports.export_report(
        spark, _build_and_write_star(spark, feed_dir), new_folder(spark, "report")
    )


def warehouse_end_to_end(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the star schema, resume with the three reporting stages in a second attempt, and return the run log."""
    output_dir = new_folder(spark, "end-to-end")
    run_end_to_end(
        read_feeds(spark, feed_dir), output_dir, stop_after="warehouse_full_build"
    )
    return run_end_to_end(read_feeds(spark, feed_dir), output_dir)


def nightly_warehouse_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the nightly refresh at the year-end close and after the last load, and return both run logs."""
    feeds = read_feeds(spark, feed_dir)
    warehouse = LiveWarehouse(spark, new_folder(spark, "warehouse"))
    refreshes = [
        NightlyRefresh(feeds, warehouse, run_date)
        for run_date in (schedule.YEAR_END_CLOSE, schedule.RUN_DATE)
    ]
    for refresh in refreshes:
        # A quality gate failure is recorded in the run log, and the next run picks up the unloaded sales.
        with suppress(QualityGateError):
            refresh.run()
    return union_by_name(refresh.log() for refresh in refreshes)


def fact_incremental_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the fact table in three runs, each reading only rows that arrived after the stored high-water mark."""
    feeds = read_feeds(spark, feed_dir)
    output_dir = new_folder(spark, "warehouse")
    dimensions = staged_dimensions(feeds, keys_only=True)
    for cutoff_date in (
        schedule.YEAR_END_CLOSE,
        schedule.HALF_YEAR_CLOSE,
        schedule.RUN_DATE,
    ):
        load_increment(feeds.sales, dimensions, output_dir, cutoff_date)
    key_cols = ("date_key", "customer_key", "product_key", "store_key", "promotion_key")
    fact = IncrementalFact(spark, output_dir).read()
    return fact.select(
        "sales_key", "run_no", *key_cols, "quantity", "gross_revenue", "etl_load_date"
    )


def fact_batch_reload(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the fact table as of the festival freeze, then reload that quarter's batches with late-arriving sales."""
    feeds = read_feeds(spark, feed_dir)
    output_dir = new_folder(spark, "warehouse")
    dimensions = staged_dimensions(feeds, keys_only=True)
    pre_freeze_filter, _ = loads([schedule.FESTIVAL_FREEZE])
    write_table(
        build_fact_with_default_keys(feeds.sales.filter(pre_freeze_filter), dimensions),
        output_dir,
        "fact_sales",
    )
    return reload_batches(
        feeds.sales,
        dimensions,
        output_dir,
        schedule.FESTIVAL_QUARTER_BATCHES,
        schedule.RUN_DATE,
    )


def fact_compaction(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Append yearly loads to the fact table, compact its small files, and report row and file counts per batch."""
    feeds = read_feeds(spark, feed_dir)
    output_dir = new_folder(spark, "fact")
    dimensions = staged_dimensions(feeds, keys_only=True)
    table = open_fact_table(spark, output_dir)
    for run_no, load_filter in enumerate(loads(schedule.YEAR_ENDS), start=1):
        partitions = partition_sales_by_date(feeds.sales.filter(load_filter))
        fact = with_fact_columns(
            with_keys(partitions.rows, dimensions, DEFAULT_KEY, partitions)
        )
        table.append(
            partition_for_batch_write(fact.withColumn("run_no", F.lit(run_no)))
        )
    file_counts = compact_fact(spark, output_dir)
    batch_totals = (
        table.read()
        .groupBy("etl_batch_id")
        .agg(
            F.count_distinct("run_no").cast("int").alias("loads"),
            F.count("*").alias("row_count"),
            total("gross_revenue").alias("gross_revenue"),
        )
    )
    return batch_totals.join(file_counts, "etl_batch_id")


def fact_corrections_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Upsert sales in two loads, keeping only the latest record for each transaction."""
    sales = read_feeds(spark, feed_dir).sales
    target = SalesUpsertTable(spark, new_folder(spark, "corrected-sales"))
    for load_no, load_filter in enumerate(loads([schedule.YEAR_END_CLOSE]), start=1):
        target.merge(sales.filter(load_filter), load_no)
    measures = ("quantity", "gross_revenue", "gross_profit", "return_flag")
    return target.read().selectExpr(
        "src_txn_id AS sales_key",
        "sale_date",
        *measures,
        "etl_load_date",
        "etl_batch_id",
        "merge_action",
    )


def dim_product_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Upsert products in two loads, overwriting attributes (SCD1) and keeping surrogate keys stable and contiguous."""
    products = read_feeds(spark, feed_dir).products
    output_cols = (
        "product_key",
        "product_id",
        "product_name",
        "category",
        "mrp",
        "is_active",
        "price_band",
    )
    target = Scd1Dimension(
        spark,
        new_folder(spark, "products"),
        PRODUCT,
        build_schema(*(DIM_PRODUCT[c] for c in output_cols)),
    )
    for load_filter in loads([schedule.CATALOGUE_CLOSE]):
        target.merge(staged_products(products.filter(load_filter)))
    return target.read()


def scd2_apply(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write each customer's initial version, then merge tier changes into the SCD2 history in two loads."""
    feeds = read_feeds(spark, feed_dir)
    history = CustomerHistory(spark, new_folder(spark, "customer-history"))
    history.merge(customers=feeds.customers)
    for load_filter in loads([schedule.YEAR_END_CLOSE], undated_last=True):
        history.merge(tier_changes=feeds.tier_changes.filter(load_filter))
    return history.read()


def daily_sales_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Incrementally refresh the daily sales summary over three loads, updating past dates for late-arriving sales."""
    sales = read_feeds(spark, feed_dir).sales
    summary = DailySummary(spark, new_folder(spark, "daily-sales"))
    for load_no, load_filter in enumerate(
        loads([schedule.YEAR_END_CLOSE, schedule.HALF_YEAR_CLOSE]), start=1
    ):
        summary.add(with_fact_columns(sales.filter(load_filter)), load_no)
    return summary.read()
