"""Entry points that build each warehouse table from a feed directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.exact import total
from tillhouse.quality.checks import report_out_of_range_sales
from tillhouse.schedule import RUN_DATE
from tillhouse.sources.feeds import read_feeds
from tillhouse.sources.scratch import new_folder, store
from tillhouse.warehouse import dimensions as dims
from tillhouse.warehouse import facts, history, storage


def dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the date dimension with fiscal periods, seasons and festival months, and log out-of-range staged sales."""
    report_out_of_range_sales(read_feeds(spark, feed_dir).sales)
    return dims.build_date_dimension(spark)


def dim_customer_all(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the customer dimension from all staged rows without cleaning, keyed in feed order."""
    return dims.numbered(
        dims.staged_customers(read_feeds(spark, feed_dir).customers), dims.CUSTOMER
    )


def dim_customer_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the cleaned customer dimension from active customers with an ID and name, keyed in ID order."""
    members = dims.clean_customers(read_feeds(spark, feed_dir).customers, RUN_DATE)
    return dims.numbered(members, dims.CUSTOMER, by_id=True)


def dim_product_all(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the product dimension from all staged rows, with margin and price band, keyed in feed order."""
    return dims.numbered(
        dims.staged_products(read_feeds(spark, feed_dir).products), dims.PRODUCT
    )


def dim_product_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the cleaned product dimension from active products with an ID and name, keyed in ID order."""
    return dims.numbered(
        dims.clean_products(read_feeds(spark, feed_dir).products),
        dims.PRODUCT,
        by_id=True,
    )


def dim_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the store dimension, including each store's sales region."""
    return dims.numbered(dims.stores(read_feeds(spark, feed_dir).stores), dims.STORE)


def dim_promotion(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the promotion dimension, keeping the first row for each promotion name."""
    return dims.numbered(
        dims.promotions(read_feeds(spark, feed_dir).promotions), dims.PROMOTION
    )


def fact_sales_defaulted(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the fact table from all staged sales, using a default key for failed lookups."""
    feeds = read_feeds(spark, feed_dir)
    return facts.build_fact_with_default_keys(
        feeds.sales, dims.staged_dimensions(feeds, keys_only=True)
    )


def fact_sales_strict(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the fact table with one valid sale per transaction ID, matching all five cleaned dimensions."""
    feeds = read_feeds(spark, feed_dir)
    return facts.build_strict_fact(
        feeds.sales, dims.clean_dimensions(feeds, RUN_DATE, keys_only=True), RUN_DATE
    )


def sales_reject_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the strict load's rejected sales and their reject reasons to a quarantine table, and return it."""
    feeds = read_feeds(spark, feed_dir)
    rejected = facts.rejected_sales(feeds.sales, dims.clean_members(feeds, RUN_DATE))
    return store(rejected, new_folder(spark, "rejected-sales"))


def load_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the strict load's staged, loaded and rejected row counts and revenue per monthly batch."""
    feeds = read_feeds(spark, feed_dir)
    return facts.reconcile(
        feeds.sales,
        facts.build_strict_fact(
            feeds.sales, dims.clean_members(feeds, RUN_DATE), RUN_DATE
        ),
    )


def fact_partitioned_write(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the fact table partitioned by monthly batch, then read back control totals per batch and store."""
    stored = storage.write_table(
        fact_sales_defaulted(spark, feed_dir),
        new_folder(spark, "warehouse"),
        "fact_sales",
    )
    return stored.groupBy("etl_batch_id", "store_key").agg(
        F.count("*").alias("row_count"),
        F.min("date_key").alias("min_date_key"),
        F.max("date_key").alias("max_date_key"),
        total("gross_revenue").alias("gross_revenue"),
    )


def fact_point_in_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Join each sale to the customer version in effect on its sale date, so later changes do not restate history."""
    feeds = read_feeds(spark, feed_dir)
    versions = history.build_tier_history(feeds.customers, feeds.tier_changes)
    return history.with_version_at_sale(
        feeds.sales, versions, "loyalty_tier"
    ).selectExpr(
        "src_txn_id AS sales_key",
        "src_customer_id AS customer_id",
        "sale_date",
        "gross_revenue",
        "loyalty_tier",
        "scd_start_date",
        "scd_end_date",
    )
