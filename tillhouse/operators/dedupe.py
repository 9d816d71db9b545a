"""Skew-tolerant duplicate key detection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.parts import required_partition_count
from tillhouse.operators.skew import SALT_COL, HotKeys


def find_duplicate_keys(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the duplicated values of ``key``, including null, with their row counts in ``count_col``.

    When most keys are unique, a plain count holds nearly every key of an input split in one task.
    To avoid this, keys are first repartitioned into bounded partitions, with hot keys salted, and
    unique keys are dropped at that stage.
    """
    keys = df.select(key)
    if (num_tasks := required_partition_count(keys)) > 1:
        hot_keys = HotKeys(keys, key)
        partial_counts = (
            hot_keys.spread(keys)
            .repartition(num_tasks, key, SALT_COL)
            .groupBy(key, SALT_COL)
            .agg(F.count("*").alias(count_col))
        )
        counts = (
            hot_keys.drop_uncut(partial_counts, F.col(count_col) == 1)
            .groupBy(key)
            .agg(F.sum(count_col).alias(count_col))
        )
    else:
        counts = keys.groupBy(key).agg(F.count("*").alias(count_col))
    return counts.filter(F.col(count_col) > 1)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so a hot key
    shuffles at most ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {limit}").drop("_place")
    )


def earliest_by(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row per key with the lowest ``order_col``, which must be unique and non-null."""
    return _select_row_per_key(df, keys, order_col, "min_by")


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row per key with the highest ``order_col``, which must be unique and non-null."""
    return _select_row_per_key(df, keys, order_col, "max_by")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, agg_func: str
) -> DataFrame:
    agg_exprs = (
        F.expr(f"{agg_func}(`{c}`, `{order_col}`) AS `{c}`")
        for c in df.columns
        if c not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def flag_first(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column | str],
    among: Column,
    flag: str,
) -> DataFrame:
    """Keep every row and set ``flag`` on the first row per ``hot_keys.key`` that satisfies ``among``.

    Rows with a null key are never flagged.

    Unflagged rows stay in the output, so they cannot be dropped before the shuffle. Hot keys are
    therefore ranked in two stages: first within each salt bucket, then across the buckets' top rows,
    so only those rows are sent to a single task.
    """
    salted_window = Window.partitionBy(hot_keys.key, flag, SALT_COL).orderBy(*order_by)
    final_window = Window.partitionBy(
        hot_keys.key, F.when(~F.col(flag), F.col(SALT_COL))
    ).orderBy(*order_by)
    flagged = hot_keys.spread(df).withColumn(
        flag, F.coalesce(among & F.isnotnull(hot_keys.key), F.lit(False))
    )
    for window in (salted_window, final_window) if hot_keys.found else (salted_window,):
        flagged = flagged.withColumn(
            flag, F.col(flag) & (F.row_number().over(window) == 1)
        )
    return flagged.select(*df.columns, flag)
