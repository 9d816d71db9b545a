"""Streaming jobs for the fact load, daily sales, data quality monitoring and current loyalty tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar, batch_id
from tillhouse.functions.exact import total
from tillhouse.operators.id_sets import prefiltered_semi_join, bloom_prefilter
from tillhouse.operators.joins import lookup
from tillhouse.plans.incremental import INCREMENTAL_FACT_SCHEMA
from tillhouse.quality.checks import invalid_sale_conditions
from tillhouse.schemas import (
    BIGINT,
    DATE,
    INT,
    STG_SALES,
    STG_TIER_CHANGES,
    TEXT,
    TOTAL,
    build_schema,
)
from tillhouse.sources.revisions import SeenIds
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.base import StreamJob
from tillhouse.warehouse.dimensions import STORE, DimensionTables
from tillhouse.warehouse.facts import (
    DEFAULT_KEY,
    SALE_DEDUP_COLUMNS,
    partition_sales_by_date,
    with_fact_columns,
    with_keys,
    deduplicate_retries,
)
from tillhouse.warehouse.history import filter_valid_tier_changes
from tillhouse.warehouse.star import join_dimensions
from tillhouse.warehouse.storage import FACT_SORT_COLUMNS, partition_for_batch_write


class FactLoadStream(StreamJob):
    """Appends incoming sales to the fact table, resolving dimension keys and deduplicating retries.

    A retry matches a loaded sale on everything but its load date, and can arrive arbitrarily late.
    Streaming state would have to hold every sale ever seen, so the job deduplicates against the fact
    table instead. Only rows with a null or previously seen id can be retries, so only those are compared
    with existing sales on the same dates. Each micro-batch is shuffled once, to the tasks that write it.
    """

    feed_schema = STG_SALES
    table_schema = INCREMENTAL_FACT_SCHEMA
    partition_by = "etl_batch_id"
    order = FACT_SORT_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        dimensions: DimensionTables,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        super().__init__(spark, job_dir)
        self._seen = SeenIds(spark, f"{job_dir}/seen_ids")
        self._dimensions = dimensions
        self._calendar = calendar

    def merge(self, batch_df: DataFrame, **state: int) -> None:
        sales_with_id = batch_df.dropna(subset="src_txn_id")
        repeated_ids = materialize(
            self._seen.offer(batch_df, "src_txn_id"), "repeated-ids"
        )
        retry_candidates = prefiltered_semi_join(
            sales_with_id, repeated_ids, "src_txn_id"
        ).union(batch_df.filter("src_txn_id IS NULL"))
        retry_candidates = materialize(retry_candidates, "possible-retries")
        existing_sales = bloom_prefilter(
            self._stored_on_days_of(retry_candidates).select(*SALE_DEDUP_COLUMNS),
            retry_candidates,
            SALE_DEDUP_COLUMNS,
        )

        partitioned = partition_sales_by_date(batch_df)
        new_sales = partitioned.without(
            deduplicate_retries(partitioned.rows), existing_sales, SALE_DEDUP_COLUMNS
        )
        fact_df = with_fact_columns(
            with_keys(new_sales, self._dimensions, DEFAULT_KEY, partitioned),
            self._calendar,
        )
        self.table.append(
            partition_for_batch_write(
                fact_df.withColumn("run_no", F.lit(state["batch_id"] + 1))
            ),
            **state,
        )

    def _stored_on_days_of(self, sales: DataFrame) -> DataFrame:
        """Read existing fact rows for the dates in ``sales``. Dates are inlined so pushdown can skip other files."""
        months_by_day = dict(
            sales.select(F.unix_date("sale_date"), batch_id()).distinct().collect()
        )
        dates_sql = ", ".join(
            [
                "NULL",
                *(
                    f"date_from_unix_date({day})"
                    for day in months_by_day
                    if day is not None
                ),
            ]
        )
        return self.table.read(set(months_by_day.values())).filter(
            f"sale_date IS NULL OR sale_date IN ({dates_sql})"
        )


class DailySalesStream(StreamJob):
    """Maintains sales totals per day and region. Streaming state is bounded by the calendar and the four regions."""

    feed_schema = STG_SALES
    table_schema = build_schema(
        full_date=DATE,
        region=TEXT,
        sale_rows=BIGINT,
        units_sold=BIGINT,
        gross_revenue=TOTAL,
        gross_profit=TOTAL,
        returns=BIGINT,
    )
    output_mode = "complete"

    # Spark opens one state store per shuffle partition, and this small state only needs a few.
    stream_settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        stores: DataFrame,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        """``stores`` holds the rows of the store dimension."""
        super().__init__(spark, job_dir)
        self._stores = stores
        self._calendar = calendar

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales_with_region = join_dimensions(
            stream_df, {STORE: self._stores}, {STORE: ["region"]}
        )
        return sales_with_region.groupBy(
            self._calendar.booking_day("sale_date").alias("full_date"), "region"
        ).agg(
            F.count("*").alias("sale_rows"),
            F.sum("quantity").alias("units_sold"),
            total("gross_revenue").alias("gross_revenue"),
            total("gross_profit").alias("gross_profit"),
            F.sum("return_flag").alias("returns"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write every micro-batch, including replays.

        Overwriting with complete-mode totals is idempotent, and streaming state only advances if the batch is consumed.
        """
        self.merge(batch_df, batch_id=batch_id)

    def merge(self, batch_df: DataFrame, **state: int) -> None:
        self.table.replace(batch_df, **state)


class QualityMonitor(StreamJob):
    """Runs the staging quality checks on incoming sales and maintains a scorecard per load date."""

    feed_schema = STG_SALES
    table_schema = build_schema(
        etl_load_date=DATE,
        total_records=BIGINT,
        null_txn_id=BIGINT,
        null_revenue=BIGINT,
        null_sale_date=BIGINT,
        negative_revenue=BIGINT,
        orphan_sales=BIGINT,
        date_out_of_range=BIGINT,
        max_lag_days=INT,
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        customers: DataFrame,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        """``customers`` is the customer feed."""
        super().__init__(spark, job_dir)
        self._listed = customers.selectExpr(
            "src_customer_id", "true AS is_listed"
        ).distinct()
        self._calendar = calendar

    def merge(self, batch_df: DataFrame, **state: int) -> None:
        conditions = {
            "total_records": "true",
            "orphan_sales": "is_listed IS NULL",
            **invalid_sale_conditions(self._calendar),
        }
        lag_days = F.when(
            self._calendar.covers("sale_date"), F.datediff("etl_load_date", "sale_date")
        )
        row_metrics = lookup(batch_df, {"src_customer_id": self._listed}).select(
            "etl_load_date",
            *(
                F.expr(f"IF({condition}, 1L, 0L) AS {name}")
                for name, condition in conditions.items()
            ),
            lag_days.alias("max_lag_days"),
        )
        scorecard = (
            row_metrics.unionByName(self.table.read())
            .groupBy("etl_load_date")
            .agg(
                *(F.sum(name).alias(name) for name in conditions),
                F.max("max_lag_days").alias("max_lag_days"),
            )
        )
        self.table.replace(scorecard, **state)


class CurrentTierStream(StreamJob):
    """Maintains each customer's latest loyalty tier from late and out-of-order tier changes.

    Each micro-batch appends one row per customer it contains, with the effective date and feed sequence
    of that customer's latest change. These rows are merged on read and periodically compacted.
    """

    feed_schema = STG_TIER_CHANGES
    table_schema = build_schema(
        customer_id=BIGINT,
        loyalty_tier=TEXT,
        effective_date=DATE,
        notices=BIGINT,
        feed_seq=BIGINT,
    )

    def merge(self, batch_df: DataFrame, **state: int) -> None:
        tier_changes = filter_valid_tier_changes(batch_df).selectExpr(
            "src_customer_id AS customer_id",
            "loyalty_tier",
            "effective_date",
            "1L AS notices",
            "feed_seq",
        )
        self.table.append(self._fold(tier_changes), **state)

    def read(self) -> DataFrame:
        return self._fold(self.table.read())

    def tidy(self) -> None:
        self.table.tidy(self.read)

    def _fold(self, tier_changes: DataFrame) -> DataFrame:
        latest_change = F.max(
            F.struct("effective_date", "feed_seq", "loyalty_tier")
        ).alias("newest")
        current_tiers = tier_changes.groupBy("customer_id").agg(
            latest_change, F.sum("notices").alias("notices")
        )
        return current_tiers.select("customer_id", "newest.*", "notices").select(
            *self.table_schema.names
        )
