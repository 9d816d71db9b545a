"""Raw source feeds of the retail chain, read with their declared schemas."""

from collections.abc import Callable
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keys import dense_keys
from tillhouse.schemas import FEED_SCHEMAS, STAGING_TABLES
from tillhouse.sources import files
from tillhouse.sources.csv import read_csv
from tillhouse.sources.literal import empty


class Feeds:
    """Access to source feeds by name. Feeds load lazily, so a job only requires the ones it reads.

    ``loader`` maps a feed name in :data:`tillhouse.schemas.FEED_SCHEMAS` to a DataFrame. For feeds
    registered in a catalog, use ``Feeds(spark, spark.table)``.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self.table = cache(loader)

    @property
    def sales(self) -> DataFrame:
        return self.table("stg_sales")

    @property
    def customers(self) -> DataFrame:
        return self.table("stg_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("stg_products")

    @property
    def stores(self) -> DataFrame:
        return self.table("stg_stores")

    @property
    def promotions(self) -> DataFrame:
        return self.table("stg_promotions")

    @property
    def tier_changes(self) -> DataFrame:
        return self.table("stg_tier_changes")

    @property
    def till_lines(self) -> DataFrame:
        return self.table("pos_export_lines")

    @property
    def till_arrivals(self) -> DataFrame:
        """The POS file arrival log. Not every chain keeps one, so a missing log is treated as empty."""
        try:
            return self.table("pos_file_arrivals")
        except (FileNotFoundError, AnalysisException):
            return empty(self.spark, FEED_SCHEMAS["pos_file_arrivals"])

    @property
    def staging(self) -> dict[str, DataFrame]:
        """The four staging tables, keyed by name."""
        return {name: self.table(name) for name in STAGING_TABLES}


def read_feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    """Return the feeds in ``feed_dir``, each a file or directory named ``<name>.parquet`` or ``<name>.csv``."""

    def load_feed(name: str) -> DataFrame:
        parquet_path = f"{feed_dir}/{name}.parquet"
        csv_path = f"{feed_dir}/{name}.csv"
        if files.exists(spark, parquet_path):
            return spark.read.schema(FEED_SCHEMAS[name]).parquet(parquet_path)
        if files.exists(spark, csv_path):
            return _read_csv_feed(spark, csv_path, name)
        raise FileNotFoundError(f"{feed_dir} holds no feed {name}")

    return Feeds(spark, load_feed)


def _read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV feed. If ``feed_seq`` is missing, generate it in order of file name and row position."""
    schema = FEED_SCHEMAS[name]
    df = read_csv(spark, path, schema, optional=["feed_seq"])
    if df.columns == schema.names:
        return df
    indexed_df = df.withColumns(
        {"_file": F.input_file_name(), "_row": F.monotonically_increasing_id()}
    )
    return dense_keys(indexed_df, "feed_seq", ["_file", "_row"]).select(*schema.names)
