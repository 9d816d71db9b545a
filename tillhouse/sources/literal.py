"""Single-row and empty DataFrames, built without starting a Python worker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).select()


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser prunes from query plans."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return single_row_df(spark).selectExpr(*null_exprs).filter("false")
