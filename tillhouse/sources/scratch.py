"""Working folders under ``spark.checkpoint.dir``, which every executor can reach and none can lose."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _local_root()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. An application's paths share a parent so they can be cleaned up together."""
    return f"{_shared_root(spark)}/tillhouse-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Evaluate ``df`` once by writing it to a scratch table and reading it back.

    Unlike caching, this survives executor loss, truncates the lineage and provides actual size statistics.
    """
    return store(df, new_folder(df.sparkSession, label))
