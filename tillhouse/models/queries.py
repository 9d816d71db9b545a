"""Model entry points. Each trains on a feed directory and writes its output to a new working directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import DEFAULT_CALENDAR
from tillhouse.models import forecast, return_risk, value_segments
from tillhouse.sources.feeds import read_feeds
from tillhouse.sources.scratch import new_folder
from tillhouse.warehouse.star import read_feed_star

_FIRST_YEAR = DEFAULT_CALENDAR.first_day.year
_LAST_YEAR = DEFAULT_CALENDAR.last_day.year


def return_risk_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Train the return risk model on earlier years and score each sale in the final year."""
    return return_risk.run(
        read_feed_star(spark, feed_dir),
        new_folder(spark, "return-risk"),
        _FIRST_YEAR,
        _LAST_YEAR,
    )


def category_revenue_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Forecast the final year's monthly revenue per category from earlier years, alongside actuals."""
    return forecast.run(
        read_feed_star(spark, feed_dir),
        new_folder(spark, "forecast"),
        _FIRST_YEAR,
        _LAST_YEAR,
    )


def customer_value_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Assign every paying customer to one of four segments by recency, frequency and monetary value (RFM)."""
    return value_segments.run(
        read_feeds(spark, feed_dir).sales, new_folder(spark, "value-segments")
    )
