"""Dense surrogate keys and running totals without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def dense_keys(
    df: DataFrame, key: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Set column ``key`` to ``after + 1``, ``after + 2``, ... in the given order, which must have no ties.

    Rows are range-partitioned, numbered within each partition, and offset by the row counts of the
    preceding partitions. The sorted rows are materialized first, because recomputing the sort could
    produce different partition boundaries.
    """
    index_columns = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(index_columns), key)
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )

    offsets, next_key = {}, after + 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_key - first_position
        next_key += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        key, F.expr(f"_position + array({offsets_sql})[_range]")
    ).drop(*index_columns)


def running_total(
    df: DataFrame,
    amount_col: str,
    order_col: str,
    output_col: str,
    block_rows: int = 1 << 18,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount_col`` ordered by ``order_col``, which must be a dense key."""
    blocked = df.withColumn("_block", F.expr(f"{order_col} div {block_rows}"))
    block_sums = blocked.groupBy("_block").agg(F.sum(amount_col).alias("_sum"))
    offsets = block_sums.selectExpr(
        "_block", "sum(_sum) OVER (ORDER BY _block) - _sum AS _before"
    )
    local_sum = F.sum(amount_col).over(Window.partitionBy("_block").orderBy(order_col))
    return (
        blocked.join(offsets, "_block")
        .withColumn(output_col, F.col("_before") + local_sum)
        .drop("_block", "_before")
    )
