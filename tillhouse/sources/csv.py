"""Lossless reading and writing of UTF-8 CSV files with a header row.

Files follow RFC 4180. A null is an empty field and an empty string is ``""``. Whitespace, quotes,
commas, backslashes and line breaks inside values all survive a round trip.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, StructType

from tillhouse.schemas import TEXT, build_schema

# Multiline CSV files are not splittable, so each must be small enough for one task.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# This level compresses nearly as well as the default and is much faster.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Spark reads empty fields and values equal to ``nullValue`` as null, so the default would also turn
# ``""`` into null. The sentinel uses Unicode noncharacters, which are reserved for internal use.
_NULL_SENTINEL = "\ufdd0null\ufdd1"


class MissingColumnsError(ValueError):
    """Raised when a CSV header is missing columns required by the schema."""


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite the CSV directory at ``path``, using ``.csv.gz`` if ``compressed``. The readers here accept both."""
    options = _DIALECT | _GZIP_OPTIONS if compressed else _DIALECT
    df.write.mode("overwrite").options(**options, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_DIALECT,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema, matching columns by header name.

    Undeclared columns are ignored, and ``optional`` ones may be absent. The read fails if a value
    cannot be parsed as its type or if headers differ between files.
    """
    header = _reader(spark).csv(path).columns
    missing = [
        name for name in schema.names if name not in header and name not in optional
    ]
    if missing:
        raise MissingColumnsError(f"The header of {path} lacks {', '.join(missing)}")
    read_schema = build_schema(
        **{
            name: schema[name].dataType if name in schema.names else TEXT
            for name in header
        }
    )
    return (
        _reader(spark)
        .schema(read_schema)
        .csv(path)
        .select(*(name for name in schema.names if name in header))
    )


def read_csv_inferred(
    spark: SparkSession, path: str, type_overrides: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Read a CSV file or directory with an inferred schema.

    Inference reads monetary amounts as floating-point numbers and a label like ``007`` as an integer.
    Use ``type_overrides`` to set explicit types for such columns.
    """
    # A full timestamp format prevents a time-only value from being inferred as a timestamp on today's date.
    inferred_schema = (
        _reader(spark)
        .csv(path, inferSchema=True, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .schema
    )
    read_schema = build_schema(
        **{
            field.name: (type_overrides or {}).get(field.name, field.dataType)
            for field in inferred_schema
        }
    )
    return _reader(spark).schema(read_schema).csv(path)


def write_and_read_csv(df: DataFrame, path: str, compressed: bool = False) -> DataFrame:
    """Overwrite the CSV directory at ``path`` and read it back."""
    write_csv(df, path, compressed)
    return _reader(df.sparkSession).schema(df.schema).csv(path)
