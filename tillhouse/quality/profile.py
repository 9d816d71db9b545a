"""Column profiling: exact profiles shuffle every distinct value, while approximate ones shuffle very little."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.reshape import measure, union_by_name, explode_records
from tillhouse.sources.literal import single_row_df

# Minimum estimated share of rows for a value to be reported as a heavy hitter. The error is below
# 0.2% of the rows, so values in at least 5% of rows are always reported and those under 4% never are.
DOMINANT_SHARE = 0.045
_TRACKED_VALUES = 1_500
_REPORTED_VALUES = 25

_REGISTER_BITS = 14

# Per-task sketches are merged in this many groups first, so that no task receives them all.
_MERGE_GROUPS = 256


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute the row, null and distinct counts and the min and max of every column in a single scan.

    Values are unpivoted into narrow rows with one column per data type, so each is compared in its own type.
    """
    slot_by_dtype = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtype for _, dtype in df.dtypes))
    }
    value_records = [
        {
            "position": position,
            **{
                slot: f"`{name}`" if slot_by_dtype[dtype] == slot else "NULL"
                for slot in slot_by_dtype.values()
            },
        }
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    is_null = " AND ".join(f"{slot} IS NULL" for slot in slot_by_dtype.values())

    def build_min_max_sql(agg_func: str) -> str:
        return f"coalesce({', '.join(f'string({agg_func}({slot}))' for slot in slot_by_dtype.values())})"

    column_stats = (
        explode_records(df, value_records)
        .groupBy("position", *slot_by_dtype.values())
        .count()
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(count) FILTER (WHERE {is_null}) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            F.expr(f"{build_min_max_sql('min')} AS min_value"),
            F.expr(f"{build_min_max_sql('max')} AS max_value"),
        )
    )
    name_records = [
        {"position": position, "column_name": f"'{name}'"}
        for position, name in enumerate(df.columns, start=1)
    ]
    return (
        explode_records(single_row_df(df.sparkSession), name_records)
        .join(column_stats, "position", "left")
        .drop("position")
        .fillna(0)
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`compute_exact_profile` on each table and union the results with a ``table_name`` column."""
    return union_by_name(
        compute_exact_profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts, an approximate distinct count and the heavy hitters of every column.

    Heavy hitters indicate skew or placeholder values. The estimates come from fixed-size sketches
    built in a single scan.
    """
    sketch_aggs = [F.count("_counts").alias("all_rows")]
    column_metrics = []
    for index, name in enumerate(df.columns):
        sketch_aggs += [
            F.expr(f"count(`{name}`) AS filled_{index}"),
            F.expr(
                f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {_REGISTER_BITS}) AS seen_{index}"
            ),
            F.expr(
                f"approx_top_k_accumulate(`{name}`, {_TRACKED_VALUES}) AS frequent_{index}"
            ),
        ]
        top_k_sketch = f"approx_top_k_combine(frequent_{index}, {_TRACKED_VALUES})"
        top_values = f"approx_top_k_estimate({top_k_sketch}, {_REPORTED_VALUES})"
        is_heavy_hitter = f"value.item IS NOT NULL AND value.count >= {DOMINANT_SHARE} * sum(all_rows)"
        column_metrics.append(
            {
                "column_name": f"'{name}'",
                "row_count": "coalesce(sum(all_rows), 0)",
                "null_count": f"coalesce(sum(all_rows - filled_{index}), 0)",
                "approx_distinct": f"hll_sketch_estimate(hll_union_agg(seen_{index}))",
                "heavy_values": f"sort_array(CAST(filter({top_values}, value -> {is_heavy_hitter}).item AS ARRAY<STRING>))",
            }
        )

    # Spark cannot combine zero sketches. Grouping avoids this in empty tasks, and a dummy row
    # excluded from the counts ensures that even an empty table produces a sketch.
    padded_df = df.withColumn("_counts", F.lit(1)).unionByName(
        single_row_df(df.sparkSession), allowMissingColumns=True
    )
    partial_sketches = (
        padded_df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(*sketch_aggs)
    )
    return measure(
        partial_sketches.withColumn("_group", F.lit(0)), column_metrics, by=["_group"]
    ).drop("_group")
