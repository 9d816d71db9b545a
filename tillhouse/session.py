"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set before the session starts.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs with many small stages reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression costs more than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply only when neither the cluster nor the caller sets a value.
DEFAULTS = {
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Let AQE use a shuffled hash join when a dimension's partitions fit in memory, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULTS.items():
        if not spark.sparkContext.getConf().contains(name):
            spark.conf.set(name, value)
    return spark
