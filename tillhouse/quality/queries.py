"""Data quality reports, each run against a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import checks, completeness, constraints, duplicates, profile
from tillhouse.sources.feeds import read_feeds
from tillhouse.warehouse.dimensions import SOURCE_DIMENSIONS, staged_members
from tillhouse.warehouse.facts import enrich_sales_without_defaults
from tillhouse.warehouse.star import build_star_without_lookups


def dq_null_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the nulls in each required staging column."""
    feeds = read_feeds(spark, feed_dir)
    return checks.null_counts(feeds.sales, feeds.customers)


def dq_duplicate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the transaction ids that were staged more than once."""
    return checks.duplicate_keys(read_feeds(spark, feed_dir).sales)


def dq_negative_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the staged sales with negative revenue."""
    return checks.negative_revenue(read_feeds(spark, feed_dir).sales)


def dq_orphan_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the staged sales with no matching customer."""
    feeds = read_feeds(spark, feed_dir)
    return checks.orphan_sales(feeds.sales, feeds.customers)


def dq_date_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Summarize the staged sale date range and count the sales outside the calendar."""
    return checks.date_range(read_feeds(spark, feed_dir).sales)


def dq_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the sales with no matching dimension row for each foreign key of the fact table."""
    return checks.check_foreign_keys(read_feeds(spark, feed_dir))


def dq_declared_lengths(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the staged strings that exceed their column's declared length."""
    return checks.check_column_lengths(read_feeds(spark, feed_dir).staging)


def dq_amount_consistency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the sales per store whose revenue or profit does not reconcile."""
    return checks.check_amount_consistency(read_feeds(spark, feed_dir).sales)


def dq_calendar_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the date dimension with daily sale and reporting store counts, to detect missed deliveries."""
    return completeness.check_calendar_coverage(read_feeds(spark, feed_dir).sales)


def dq_unlisted_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the customers, products, stores and promotions referenced by sales but missing from their feeds."""
    feeds = read_feeds(spark, feed_dir)
    return completeness.find_orphan_ids(
        feeds.sales, {d: staged_members(feeds, d) for d in SOURCE_DIMENSIONS}
    )


def dq_arrival_lag(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report how many days sales take to reach staging, which shows how long a batch must stay open."""
    return completeness.compute_arrival_lag(read_feeds(spark, feed_dir).sales)


def dq_key_constraints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the star schema and count its primary key and NOT NULL violations."""
    return constraints.check_key_constraints(
        build_star_without_lookups(read_feeds(spark, feed_dir))
    )


def fact_quality_scorecard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report the fact table's invalid amounts, large losses and null keys before default keys are applied."""
    feeds = read_feeds(spark, feed_dir)
    return constraints.staged_scorecard(feeds.sales, feeds.customers)


def quality_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the fact table's quality score and the three violation counts that contribute to it."""
    return constraints.quality_summary(
        enrich_sales_without_defaults(read_feeds(spark, feed_dir).sales, {})
    )


def staging_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute exact counts and min and max values for every column of the four staging feeds."""
    return profile.profile_tables(read_feeds(spark, feed_dir).staging)


def approx_staging_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute an approximate profile of the sales feed, with heavy hitters that indicate skew or placeholders."""
    return profile.compute_approx_profile(read_feeds(spark, feed_dir).sales)


def customer_duplicate_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster the customer ids that are transitively linked by shared email addresses or phone numbers."""
    return duplicates.find_duplicate_clusters(read_feeds(spark, feed_dir).customers)
