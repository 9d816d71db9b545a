"""Streaming job entry points. Each backfills from a feed directory in three loads, restarting before each load."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.loads import loads
from tillhouse.schedule import HALF_YEAR_CLOSE, YEAR_END_CLOSE
from tillhouse.sources.feeds import read_feeds
from tillhouse.sources.scratch import new_folder
from tillhouse.streaming.base import StreamJob
from tillhouse.streaming.jobs import (
    CurrentTierStream,
    DailySalesStream,
    FactLoadStream,
    QualityMonitor,
)
from tillhouse.warehouse.dimensions import staged_dimensions, stores


def _backfill(job: StreamJob, feed: DataFrame) -> DataFrame:
    return job.replay(
        feed, loads([YEAR_END_CLOSE, HALF_YEAR_CLOSE]), new_folder(job.spark, "landing")
    )


def stream_fact_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream sales into the fact table, resolving surrogate keys and deduplicating retries."""
    feeds = read_feeds(spark, feed_dir)
    job = FactLoadStream(
        spark,
        new_folder(spark, "fact-stream"),
        staged_dimensions(feeds, keys_only=True),
    )
    keys = (
        "sales_key",
        "date_key",
        "customer_key",
        "product_key",
        "store_key",
        "promotion_key",
    )
    measures = ("quantity", "gross_revenue", "gross_profit", "return_flag")
    return _backfill(job, feeds.sales).select(
        *keys, "sale_date", *measures, "etl_batch_id"
    )


def stream_daily_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Maintain sales totals by day and region, updating past days for late-arriving sales."""
    feeds = read_feeds(spark, feed_dir)
    return _backfill(
        DailySalesStream(
            spark, new_folder(spark, "daily-stream"), stores(feeds.stores)
        ),
        feeds.sales,
    )


def stream_quality_monitor(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run data quality checks on incoming sales and maintain a scorecard per load date."""
    feeds = read_feeds(spark, feed_dir)
    return _backfill(
        QualityMonitor(spark, new_folder(spark, "quality-monitor"), feeds.customers),
        feeds.sales,
    )


def stream_current_tier(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Maintain each customer's current loyalty tier, handling late and out-of-order change events."""
    job = CurrentTierStream(spark, new_folder(spark, "tier-stream"))
    return _backfill(job, read_feeds(spark, feed_dir).tier_changes).drop("feed_seq")
