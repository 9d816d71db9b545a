"""Compact the small files that frequent loads and late-arriving sales leave in a fact table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.incremental import open_fact_table
from tillhouse.sources.versioned import SMALL_FILE_BYTES

_REPORT_SCHEMA = pa.schema(
    {"etl_batch_id": pa.string(), "files_before": pa.int64(), "files_after": pa.int64()}
)


def compact_fact(
    spark: SparkSession, table_dir: str, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact an incremental fact table to at most one file under ``small_bytes`` per batch, and return file counts.

    The data is unchanged, and batches with fewer than two small files are skipped. Old files are swapped
    for their replacements in one atomic commit, so an interruption cannot lose or duplicate rows.
    They remain on disk for in-flight readers until a retention job expires them.
    """
    table = open_fact_table(spark, table_dir)
    if not table.changes:
        raise FileNotFoundError(
            f"{table_dir} holds no fact that loads were appended to"
        )
    sizes_before = table.file_sizes()
    table.compact(small_bytes)
    file_counts = [
        (batch_id, len(sizes_before[batch_id]), len(sizes_after))
        for batch_id, sizes_after in sorted(table.file_sizes().items())
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_REPORT_SCHEMA.names, row)) for row in file_counts],
            _REPORT_SCHEMA,
        )
    )
