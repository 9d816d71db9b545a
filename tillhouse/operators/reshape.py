"""Union DataFrames and unpivot wide rows of aggregates into result tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _records_sql(records: Iterable[Mapping[str, object]]) -> str:
    structs = (
        ", ".join(f"{value} AS `{name}`" for name, value in record.items())
        for record in records
    )
    return f"array({', '.join(f'struct({fields})' for fields in structs)})"


def explode_records(
    df: DataFrame, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return one row per input row and record. Each record maps column names to SQL expressions."""
    return df.selectExpr(f"inline({_records_sql(records)})")


def measure(
    df: DataFrame, records: Iterable[Mapping[str, object]], by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`explode_records` for aggregate expressions: return one row per group and record in a single pass."""
    aggregated_df = df.groupBy(*by).agg(F.expr(f"{_records_sql(records)} AS _records"))
    return aggregated_df.select(*by, F.inline("_records"))
