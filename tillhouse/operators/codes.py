"""Encode a combination of label columns as one integer while aggregating a large table.

Grouping and shuffling on a hash code costs about half as much as on several strings. The labels are
joined back onto the small aggregated result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_sql(label_columns: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of the label columns that is sensitive to which of them are null."""
    return (
        f"xxhash64({', '.join(f'{label}, isnull({label})' for label in label_columns)})"
    )


def decode(encoded_df: DataFrame, code: str, labels: DataFrame) -> DataFrame:
    """Replace column ``code`` with the matching row of ``labels``, or with nulls if the code is null.

    Fails on a hash collision instead of reporting two label combinations as one group.
    """
    collision_check = "IF(size(found) = 1, found[0], raise_error('Two label combinations have the same code'))"
    codebook = (
        labels.distinct()
        .groupBy(F.expr(code_sql(labels.columns)).alias(code))
        .agg(F.collect_list(F.struct(*labels.columns)).alias("found"))
        .withColumn("found", F.expr(collision_check))
        .select(code, "found.*")
    )
    return encoded_df.join(codebook, code, "left").drop(code)
