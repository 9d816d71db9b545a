"""The sales fact table, at line-item grain, and its two load policies.

The *defaulted* load keeps every staged row and assigns a default key when a lookup fails. The
*strict* load keeps one valid row per transaction ID and can report a reject reason for every other row.

A fact table built for writing is partitioned with :func:`partition_sales_by_date`. Its rows are shuffled
once, directly to the writer tasks, and carry an extra ``PARTITION_COL`` column until they are written.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    batch_id,
    date_key,
    day,
)
from tillhouse.functions.exact import hundredths_sql, ratio_sql, total_or_zero
from tillhouse.functions.labels import first_matching_label
from tillhouse.operators.dedupe import flag_first, keep_first
from tillhouse.operators.joins import lookup
from tillhouse.operators.parts import PARTITION_COL, DateRangePartitions
from tillhouse.operators.skew import HotKeys
from tillhouse.schemas import FACT_SALES, STG_SALES
from tillhouse.warehouse.dimensions import SOURCE_DIMENSIONS, DimensionTables

DEFAULT_KEY = 1

# Deduplication key: a retry matches the original sale on every column except the load date.
SALE_DEDUP_COLUMNS = [name for name in STG_SALES.names if name != "etl_load_date"]


def partition_sales_by_date(sales: DataFrame) -> DateRangePartitions:
    """Partition sales into the date ranges used for storage. Rows with the same ID and sale date share a partition."""
    return DateRangePartitions(sales, "sale_date", "src_txn_id")


def _partition_columns(sales: DataFrame) -> list[str]:
    return [PARTITION_COL] if PARTITION_COL in sales.columns else []


def deduplicate_retries(sales: DataFrame) -> DataFrame:
    """Deduplicate retries, keeping the earliest load date. Rows that share an ID but differ otherwise are all kept."""
    return sales.groupBy(*SALE_DEDUP_COLUMNS, *_partition_columns(sales)).agg(
        F.min("etl_load_date").alias("etl_load_date")
    )


def tie_break_order() -> list[Column]:
    """Return a deterministic sort order to break ties between staged sales with the same ID and load date."""
    return [
        F.asc_nulls_last(name)
        for name in STG_SALES.names
        if name not in ("src_txn_id", "etl_load_date")
    ]


def arrival_order() -> list[Column]:
    """Return the sort order for staged sales: load date ascending with nulls last, then the tie-breakers."""
    return [F.asc_nulls_last("etl_load_date"), *tie_break_order()]


def keep_earliest_arrivals(sales: DataFrame) -> DataFrame:
    """Keep the earliest arrival of each transaction ID, per partition if partitioned. Drop rows with a null ID."""
    return keep_first(
        sales.dropna(subset="src_txn_id"),
        ["src_txn_id", *_partition_columns(sales)],
        arrival_order(),
    )


def find_earliest_arrival_partitions(sales: DataFrame) -> DataFrame:
    """Return each transaction ID with the ``PARTITION_COL`` value of its earliest arrival.

    :func:`arrival_order` sorts by load date and sale date first, and rows that tie on both share a partition.
    No other column needs to be sorted or shuffled here: :func:`keep_earliest_arrivals` breaks the remaining
    ties within each partition.
    """
    date_columns = ("etl_load_date", "sale_date")
    arrivals = sales.select("src_txn_id", PARTITION_COL, *date_columns).dropna(
        subset="src_txn_id"
    )
    return keep_first(
        arrivals, ["src_txn_id"], [F.asc_nulls_last(name) for name in date_columns]
    ).drop(*date_columns)


def with_fact_columns(
    sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add the fact columns that need no lookup. A sale's margin is 0 unless its revenue is positive."""
    margin = ratio_sql(
        f"100 * {hundredths_sql('gross_profit')}", hundredths_sql("gross_revenue")
    )
    return sales.withColumns(
        {
            "sales_key": F.col("src_txn_id"),
            "date_key": date_key(calendar.booking_day("sale_date")),
            "profit_margin_pct": F.expr(f"IF(gross_revenue > 0, {margin}, 0)"),
            "etl_batch_id": batch_id(),
        }
    )


def with_keys(
    sales: DataFrame,
    dimensions: DimensionTables,
    default_key: int | None = None,
    parts: DateRangePartitions | None = None,
) -> DataFrame:
    """Add each dimension's surrogate key: the highest one matching the natural key, or ``default_key`` if unmatched.

    If ``sales`` comes from ``parts``, its partitioning is preserved and only the join keys are shuffled
    for lookups against large dimensions.
    """
    key_lookups = {
        dimension.sale_column: members.groupBy(dimension.natural_id)
        .agg(F.max(dimension.key))
        .toDF(dimension.sale_column, dimension.key)
        for dimension, members in dimensions.items()
    }
    keyed = parts.lookup(sales, key_lookups) if parts else lookup(sales, key_lookups)
    return (
        keyed
        if default_key is None
        else keyed.fillna(default_key, [dimension.key for dimension in dimensions])
    )


def build_fact_with_default_keys(
    sales: DataFrame,
    dimensions: DimensionTables,
    calendar: Calendar = DEFAULT_CALENDAR,
    default_key: int = DEFAULT_KEY,
    for_writing: bool = False,
) -> DataFrame:
    """Build the fact table from all staged sales, using ``default_key`` for failed lookups.

    The default key refers to a real member, by default each feed's first row, so sales with a null or
    unmatched ID are attributed to that member. With ``for_writing``, the result is partitioned by date range.
    """
    parts = partition_sales_by_date(sales) if for_writing else None
    keyed = with_keys(parts.rows if parts else sales, dimensions, default_key, parts)
    return with_fact_columns(keyed, calendar).select(
        *FACT_SALES.names, *_partition_columns(keyed)
    )


def enrich_sales_without_defaults(
    sales: DataFrame, dimensions: DimensionTables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add the fact columns to every sale, leaving unmatched keys null so that failed lookups can be counted."""
    enriched = with_fact_columns(with_keys(sales, dimensions), calendar)
    return enriched.withColumn(
        "date_key", F.when(calendar.covers("sale_date"), F.col("date_key"))
    )


def _row_validation_rules(calendar: Calendar) -> dict[str, Column]:
    """Return the row-level conditions a sale must satisfy in the strict load, keyed by reject reason."""
    return {
        "null_id": F.isnotnull("src_txn_id"),
        "bad_revenue": F.expr("gross_revenue > 0"),
        "bad_quantity": F.expr("quantity > 0"),
        "bad_date": calendar.covers("sale_date"),
    }


def build_strict_fact(
    sales: DataFrame,
    dimensions: DimensionTables,
    run_date: date,
    calendar: Calendar = DEFAULT_CALENDAR,
    for_writing: bool = False,
) -> DataFrame:
    """Build the fact table from valid sales that match every dimension, keeping the earliest arrival of each ID.

    Full rows are joined and sorted only within size-bounded partitions. ``for_writing`` retains ``PARTITION_COL``.
    """
    for rule in _row_validation_rules(calendar).values():
        sales = sales.filter(rule)
    parts = partition_sales_by_date(sales)
    keys = [dimension.key for dimension in SOURCE_DIMENSIONS]
    matched = with_keys(parts.rows, dimensions, parts=parts).dropna(subset=keys)
    candidates = matched.join(
        parts.beside(find_earliest_arrival_partitions(matched)),
        ["src_txn_id", PARTITION_COL],
    )
    fact = with_fact_columns(keep_earliest_arrivals(candidates), calendar).withColumn(
        "etl_load_date", day(run_date)
    )
    return fact.select(*FACT_SALES.names, *([PARTITION_COL] if for_writing else []))


def rejected_sales(
    sales: DataFrame, dimensions: DimensionTables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return exactly the staged rows that :func:`build_strict_fact` excludes, each with its first ``reject_reason``."""
    rules = _row_validation_rules(calendar) | {
        f"no_{d.name}": F.isnotnull(d.key) for d in SOURCE_DIMENSIONS
    }
    reject_reason = first_matching_label(
        {reason: ~rule.eqNullSafe(True) for reason, rule in rules.items()}
    )
    validated = with_keys(sales, dimensions).select(
        *STG_SALES.names, reject_reason.alias("reject_reason")
    )
    hot_keys = HotKeys(sales, "src_txn_id")
    flagged = flag_first(
        validated,
        hot_keys,
        arrival_order(),
        among=F.isnull("reject_reason"),
        flag="is_loaded",
    )
    return (
        flagged.filter("NOT is_loaded")
        .drop("is_loaded")
        .fillna({"reject_reason": "repeat"})
    )


def reconcile(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare staged and loaded row counts and revenue per monthly batch, reporting the difference as rejected."""

    def aggregate_by_batch(df: DataFrame, prefix: str) -> DataFrame:
        totals = df.groupBy("etl_batch_id").agg(
            F.count("*"), total_or_zero("gross_revenue")
        )
        return totals.toDF("etl_batch_id", f"{prefix}_rows", f"{prefix}_revenue")

    staged = aggregate_by_batch(sales.withColumn("etl_batch_id", batch_id()), "staged")
    return (
        staged.join(aggregate_by_batch(fact, "loaded"), "etl_batch_id", "full")
        .fillna(0)
        .selectExpr(
            "etl_batch_id",
            "staged_rows",
            "loaded_rows",
            "staged_rows - loaded_rows AS rejected_rows",
            "staged_revenue",
            "loaded_revenue",
            "CAST(staged_revenue - loaded_revenue AS DECIMAL(24, 2)) AS rejected_revenue",
        )
    )
