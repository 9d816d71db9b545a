"""Star schema storage at ``<folder>/<layer>/<table>.<format>``, as Parquet for queries or CSV for data exchange."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from tillhouse.functions.dates import BATCH_PREFIX
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.parts import PARTITION_COL
from tillhouse.schemas import FACT_SALES, LAYER_BY_TABLE, STAR_TABLE_SCHEMAS
from tillhouse.sources import files
from tillhouse.sources.csv import read_csv, read_csv_inferred, write_and_read_csv
from tillhouse.sources.literal import empty
from tillhouse.sources.scratch import store
from tillhouse.warehouse.star import Star

FORMATS = ("parquet", "csv")

_WRITE_LOG = "star_writes"

# Tables with one row per sale account for nearly all warehouse storage, so their CSV files are gzipped.
_COMPRESSED_CSV_TABLES = ("stg_sales", "fact_sales")

# Sort order within a batch. The last column limits skew by splitting a high-volume store and day across tasks.
FACT_SORT_COLUMNS = ("sale_date", "store_key", "sales_key")

# Files are sorted by date and store, so min/max statistics support data skipping on those columns.
# Customer and product keys are spread across all files, so they use Bloom filters instead.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#customer_key": "true",
    "parquet.bloom.filter.enabled#product_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def table_path(folder: str, table: str, file_format: str = "parquet") -> str:
    """Return the path of a table in a warehouse directory."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format}; use one of {', '.join(FORMATS)}"
        )
    return f"{folder}/{LAYER_BY_TABLE[table]}/{table}.{file_format}"


def partition_for_batch_write(
    sales: DataFrame, sort_columns: Sequence[str] = FACT_SORT_COLUMNS
) -> DataFrame:
    """Range-partition and sort sales by batch and ``sort_columns``, for balanced tasks and one key range per file.

    Input that already has ``PARTITION_COL`` is only sorted. In that case, a day spanning several
    partitions is split by transaction ID.
    """
    partitioned = (
        sales.drop(PARTITION_COL)
        if PARTITION_COL in sales.columns
        else sales.repartitionByRange("etl_batch_id", *sort_columns)
    )
    return partitioned.sortWithinPartitions("etl_batch_id", *sort_columns)


def _fact_writer(fact: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    sorted_fact = partition_for_batch_write(fact).select(*FACT_SALES.names)
    options = {**_BLOOM_FILTER_OPTIONS, "partitionOverwriteMode": overwrite_mode}
    return (
        sorted_fact.write.mode("overwrite")
        .options(**options)
        .partitionBy("etl_batch_id")
    )


def write_fact(fact: DataFrame, path: str) -> None:
    """Overwrite the fact table, partitioned by monthly batch so :func:`filter_by_sale_date` can prune partitions."""
    _fact_writer(fact, "static").parquet(path)


def replace_batches(fact: DataFrame, path: str, batches: Collection[str]) -> None:
    """Overwrite the given batch partitions with their rows from ``fact``, leaving other partitions unchanged.

    The operation is idempotent and safe to retry after an interruption.
    """
    spark = fact.sparkSession
    batch_rows = fact.filter(F.col("etl_batch_id").isin(*batches))
    non_empty_batches = {
        row.etl_batch_id
        for row in batch_rows.select("etl_batch_id").distinct().collect()
    }
    _fact_writer(batch_rows, "dynamic").parquet(path)

    # Dynamic partition overwrite skips partitions that receive no rows, so clear those explicitly.
    empty_partitions = {
        f"etl_batch_id={batch}" for batch in set(batches) - non_empty_batches
    }
    for folder in empty_partitions.intersection(files.list_names(spark, path)):
        store(empty(spark, FACT_SALES).drop("etl_batch_id"), f"{path}/{folder}")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table written by :func:`write_fact`."""
    return spark.read.schema(FACT_SALES).parquet(path).select(*FACT_SALES.names)


def filter_by_sale_date(fact: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter sales to an inclusive date range, pruning monthly partitions when reading a stored fact table."""
    first_batch, last_batch = (
        BATCH_PREFIX + bound.isoformat()[:7] for bound in (start_date, end_date)
    )
    in_batches = F.col("etl_batch_id").between(first_batch, last_batch)
    return fact.filter(in_batches).filter(
        f"sale_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )


def write_table(
    df: DataFrame, folder: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite one table in a warehouse directory and read it back."""
    path = table_path(folder, table, file_format)
    if file_format == "csv":
        return write_and_read_csv(
            df.drop(PARTITION_COL), path, compressed=table in _COMPRESSED_CSV_TABLES
        )
    if table == "fact_sales":
        write_fact(df, path)
        return read_fact(df.sparkSession, path)
    return store(df, path)


def write_star(star: Star, folder: str, formats: Sequence[str] = ("parquet",)) -> Star:
    """Overwrite all six tables in a warehouse directory and return the stored star schema.

    Each table is computed once, written in the first of ``formats`` and copied to the others. The tables
    cannot be replaced atomically, so the write is logged and readers reject an unfinished write.
    """
    spark = star.fact.sparkSession

    def write_all_formats(table: str) -> DataFrame:
        stored = write_table(star.tables[table], folder, table, formats[0])
        for file_format in formats[1:]:
            write_table(stored, folder, table, file_format)
        return stored

    _log_write(spark, folder, "started", current=[])
    stored_star = Star(run_in_parallel(spark, STAR_TABLE_SCHEMAS, write_all_formats))
    _log_write(spark, folder, "finished", formats)
    return stored_star


@contextmanager
def changing_fact(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the Parquet fact table's path for an update, then refresh its CSV copy if there is one.

    Readers reject the CSV until it is refreshed, even if the update is interrupted, so they never see
    inconsistent copies.
    """
    log_dir = f"{folder}/{_WRITE_LOG}"
    path = table_path(folder, "fact_sales")
    formats = _current_formats(spark, folder, ["parquet"])
    if finished_entries := [
        entry
        for entry in files.list_names(spark, log_dir)
        if entry.endswith("finished")
    ]:
        formats = files.read_text(spark, f"{log_dir}/{finished_entries[-1]}").split()
    _log_write(spark, folder, "changing", current=["parquet"])
    yield path
    if "csv" in formats:
        write_table(read_fact(spark, path), folder, "fact_sales", "csv")
    _log_write(spark, folder, "finished", formats)


def _log_write(
    spark: SparkSession, folder: str, event: str, current: Sequence[str]
) -> None:
    log_dir = f"{folder}/{_WRITE_LOG}"
    files.publish_text(
        spark,
        log_dir,
        f"{len(files.list_names(spark, log_dir)):010d}-{event}",
        " ".join(current),
    )


def _current_formats(
    spark: SparkSession, folder: str, formats: Sequence[str]
) -> Sequence[str]:
    """Return the ``formats`` that the latest write log entry marks as current.

    Tables written by other tools have no log, so all ``formats`` are assumed current.
    """
    if not (entries := files.list_names(spark, f"{folder}/{_WRITE_LOG}")):
        return formats
    current = files.read_text(spark, f"{folder}/{_WRITE_LOG}/{entries[-1]}").split()
    if not set(current) & set(formats):
        raise FileNotFoundError(
            f"The last build in {folder} finished no star as {' or '.join(formats)}"
        )
    return [file_format for file_format in formats if file_format in current]


def _find_complete_format(
    spark: SparkSession, folder: str, formats: Sequence[str]
) -> str:
    """Return the first of ``formats`` that is current and has all six tables."""
    formats = _current_formats(spark, folder, formats)
    missing = {
        f: [
            t
            for t in STAR_TABLE_SCHEMAS
            if not files.exists(spark, table_path(folder, t, f))
        ]
        for f in formats
    }
    best_format = min(formats, key=lambda file_format: len(missing[file_format]))
    if missing[best_format]:
        raise FileNotFoundError(
            f"The star in {folder} lacks {', '.join(missing[best_format])}"
        )
    return best_format


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the stored tables with their declared schemas, preferring Parquet and falling back to CSV."""
    file_format = _find_complete_format(spark, folder, FORMATS)

    def read_table(table: str) -> DataFrame:
        path = table_path(folder, table, file_format)
        if file_format == "csv":
            return read_csv(spark, path, STAR_TABLE_SCHEMAS[table])
        return (
            spark.read.schema(STAR_TABLE_SCHEMAS[table])
            .parquet(path)
            .select(*STAR_TABLE_SCHEMAS[table].names)
        )

    return Star(run_in_parallel(spark, STAR_TABLE_SCHEMAS, read_table))


def read_star_inferred(spark: SparkSession, folder: str) -> Star:
    """Read the CSV tables with schema inference, keeping the declared types of string and decimal columns."""
    _find_complete_format(spark, folder, ["csv"])

    def read_table(table: str) -> DataFrame:
        type_overrides = {
            f.name: f.dataType
            for f in STAR_TABLE_SCHEMAS[table]
            if isinstance(f.dataType, (StringType, DecimalType))
        }
        return read_csv_inferred(
            spark, table_path(folder, table, "csv"), type_overrides
        )

    return Star(run_in_parallel(spark, STAR_TABLE_SCHEMAS, read_table))
