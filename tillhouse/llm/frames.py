"""Shared DataFrame helpers for the corpus operators. None of them runs Python on executors."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_or_empty(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def lot(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def sample_at_most(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``sample_key``, a value from :func:`lot`.

    Rows that are very unlikely to be selected are filtered out during the scan, before sorting.
    """
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def with_working_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns, renaming the input columns by position to avoid name collisions."""
    positional_names = [f"_{position}" for position in range(len(df.columns))]
    return df.select(
        "*", *(column.alias(name) for name, column in working_columns.items())
    ).toDF(*positional_names, *working_columns)


def restore_columns(
    working_df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Restore the columns of ``original_df`` after :func:`with_working_columns` and append ``added_columns``.

    Added columns replace any original columns with the same name.
    """
    original_names = {
        f"_{position}": name
        for position, name in enumerate(original_df.columns)
        if name.lower() not in added_columns
    }
    return working_df.select(*original_names, *added_columns).toDF(
        *original_names.values(), *added_columns
    )


def literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame whose records are embedded in the query plan as a literal."""
    parsed = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
