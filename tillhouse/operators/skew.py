"""Mitigate data skew by salting hot keys, such as a walk-in customer account."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALT_COL = "_salt"

# Fraction of the key column sampled to detect hot keys. The estimate only affects how rows are distributed.
_PROBE_FRACTION = 0.01

# Keys are salted so that no bucket exceeds a quarter of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """The skewed values of ``key`` and the number of salt buckets for each.

    Salt one side with :meth:`spread`, expand the other with :meth:`replicate`, and join on ``(key, SALT_COL)``
    to preserve every match. Keys share a budget of four buckets per shuffle partition, so the
    hot key list and the replication factor are bounded regardless of data size.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        spark = df.sparkSession
        self.key = key
        self._budget = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(spark)
        sample_counts_df = (
            df.select(key).sample(_PROBE_FRACTION, seed=0).groupBy(key).count()
        )
        num_buckets = F.ceil(
            F.col("count")
            * self._budget
            / sample_counts_df.agg(F.sum("count")).scalar()
        )
        hot_keys_df = (
            sample_counts_df.select(key, num_buckets.cast("int").alias("_slices"))
            .filter("_slices > 1")
            .dropna()
        )
        # Collect once so that both sides of a join and any retried tasks use the same bucket counts.
        hot_keys_arrow = hot_keys_df.toArrow()
        self.found = hot_keys_arrow.num_rows > 0
        self._slices = F.broadcast(
            spark.createDataFrame(hot_keys_arrow, hot_keys_df.schema)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets. Null keys never match, so they can use any bucket.

        The salt is derived from the input partition id. Unlike a hash, this also separates
        identical rows, and unlike a random salt, it is stable across task retries.
        """
        num_buckets = F.when(F.isnull(self.key), self._budget).otherwise(
            F.coalesce("_slices", F.lit(1))
        )
        return (
            self._with_slices(df)
            .withColumn(SALT_COL, F.pmod(F.spark_partition_id(), num_buckets))
            .drop("_slices")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salts = F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
        return self._with_slices(df).withColumn(SALT_COL, salts).drop("_slices")

    def drop_uncut(self, df: DataFrame, condition: Column) -> DataFrame:
        """Drop rows matching ``condition``, except those with hot or null keys, which :meth:`spread` salts."""
        return (
            self._with_slices(df)
            .filter(F.isnull(self.key) | F.isnotnull("_slices") | ~condition)
            .drop("_slices")
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        return df.join(self._slices, self.key, "left")
