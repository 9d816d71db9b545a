"""Staging jobs. Each reads a feed directory and writes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.feeds import read_feeds
from tillhouse.sources.scratch import new_folder
from tillhouse.staging import exchange, till


def pos_feed_landing(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land POS lines as typed sales without repairs, quarantining every malformed line."""
    return till.land_lines(
        read_feeds(spark, feed_dir).till_lines, new_folder(spark, "till-landing")
    )


def staging_cleanse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage POS lines after normalising encodings, padding and date formats and deduplicating retries."""
    return till.stage_cleansed(
        read_feeds(spark, feed_dir).till_lines, new_folder(spark, "till-cleansing")
    )


def staging_csv_exchange(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Round-trip the four staging feeds through CSV and return the checksums of the reloaded tables."""
    scratch_dir = new_folder(spark, "csv-exchange")
    exchange.export_feeds(read_feeds(spark, feed_dir), f"{scratch_dir}/export")
    return exchange.compute_checksums(
        exchange.land_feeds(spark, f"{scratch_dir}/export", f"{scratch_dir}/staging")
    )
