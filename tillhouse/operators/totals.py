"""Compute grouped sums and exact distinct counts with far less shuffle than ``COUNT(DISTINCT)``.

``COUNT(DISTINCT id)`` shuffles one row per group and id. This module first packs each group's ids into
bitmap words (see :mod:`tillhouse.operators.id_sets`). Bitmaps can also be rolled up into
coarser groups, so subtotals do not rescan the input.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.id_sets import bit_mask_sql, build_bitmap, word_index_sql
from tillhouse.operators.reshape import union_by_name


@dataclass(frozen=True)
class DistinctCount:
    """A count of the distinct non-null values of an integer column.

    If ``listed``, a single-column DataFrame of known ids, is given, all unknown ids and nulls count as one value.
    Membership is checked on the bitmaps, which avoids a row-level join with the input.
    """

    column: str
    listed: DataFrame | None = None


def aggregate_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    sums: Mapping[str, str],
    distinct: Mapping[str, DistinctCount] | None = None,
    subtotals: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per group, with named sums of SQL expressions and named distinct counts.

    ``subtotals`` lists grouping sets, each a subset of ``group_cols``. If given, the result has one row per group of
    each set, and ``rolled_up`` is a bitmask of the omitted columns, with the last of ``group_cols`` as its lowest bit.
    """
    counters = list((distinct or {}).values())
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in sums]
    id_exprs = [
        f"bigint({counter.column}) AS _id_{index}"
        for index, counter in enumerate(counters)
    ]
    partial_df = df.selectExpr(
        *group_cols, *id_exprs, *(f"{expr} AS {name}" for name, expr in sums.items())
    )
    bitmap_keys = []
    merge_exprs = sum_exprs
    count_exprs = []
    if distinct:
        bitmap_keys = ["_counter", "_word"]
        merge_exprs = [*sum_exprs, F.expr("bit_or(_bits) AS _bits")]
        count_exprs = [
            _count(index, distinct[name]).alias(name)
            for index, name in enumerate(distinct)
        ]
        partial_df = (
            _with_bitmap_words(partial_df, group_cols, list(sums), len(counters))
            .groupBy(*group_cols, *bitmap_keys)
            .agg(*merge_exprs)
        )
        if subtotals:
            # Co-locate all groups of a bitmap word so that every rollup level is built without another shuffle.
            partial_df = partial_df.repartition(*bitmap_keys)
        if any(counter.listed is not None for counter in counters):
            partial_df = partial_df.join(
                _build_known_id_bitmaps(counters), bitmap_keys, "left"
            )
            bitmap_keys.append("_listed")
    if subtotals:
        partial_df = _expand_grouping_sets(partial_df, group_cols, subtotals)
        group_cols = ["rolled_up", *group_cols]
        partial_df = partial_df.groupBy(*group_cols, *bitmap_keys).agg(*merge_exprs)
    return partial_df.groupBy(*group_cols).agg(*sum_exprs, *count_exprs)


def _expand_grouping_sets(
    df: DataFrame, group_cols: Sequence[str], subtotals: Sequence[Sequence[str]]
) -> DataFrame:
    """Replicate each row per grouping set, nulling omitted columns. Unlike ``GROUPING SETS``, this preserves partitioning."""
    bits = {name: 1 << position for position, name in enumerate(reversed(group_cols))}
    grouping_ids = ", ".join(
        str(sum(bit for name, bit in bits.items() if name not in grouping_set))
        for grouping_set in subtotals
    )
    expanded_df = df.selectExpr("*", f"explode(array({grouping_ids})) AS rolled_up")
    masked_cols = {
        name: F.expr(f"IF(rolled_up & {bit} = 0, {name}, NULL)")
        for name, bit in bits.items()
    }
    return expanded_df.withColumns(masked_cols)


def _with_bitmap_words(
    df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str], num_counters: int
) -> DataFrame:
    """Emit a bitmap word per input row and counter. Only the first counter keeps ``sum_cols``, to avoid double counting."""
    if num_counters == 1:
        expanded_df = df.selectExpr("*", "0 AS _counter", "_id_0 AS _id")
    else:
        ids_sql = ", ".join(f"_id_{index}" for index in range(num_counters))
        expanded_df = df.selectExpr(
            "*", f"posexplode(array({ids_sql})) AS (_counter, _id)"
        )
    return expanded_df.selectExpr(
        *group_cols,
        "_counter",
        f"{word_index_sql('_id')} AS _word",
        f"{bit_mask_sql('_id')} AS _bits",
        *(f"IF(_counter = 0, {name}, NULL) AS {name}" for name in sum_cols),
    )


def _build_known_id_bitmaps(counters: Sequence[DistinctCount]) -> DataFrame:
    known_ids_df = union_by_name(
        counter.listed.toDF("_id").selectExpr(f"{index} AS _counter", "_id")
        for index, counter in enumerate(counters)
        if counter.listed is not None
    )
    return build_bitmap(known_ids_df, "_id", ["_counter"]).toDF(
        "_counter", "_word", "_listed"
    )


def _count(index: int, counter: DistinctCount) -> Column:
    def aggregate_bitmap(agg_sql: str) -> Column:
        return F.expr(f"coalesce({agg_sql} FILTER (WHERE _counter = {index}), 0)")

    if counter.listed is None:
        return aggregate_bitmap("sum(bit_count(_bits))")
    return aggregate_bitmap("sum(bit_count(_bits & _listed))") + aggregate_bitmap(
        "max(IF(_bits & ~_listed = 0, 0, 1))"
    )
