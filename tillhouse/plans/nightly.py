"""Nightly incremental refresh of all data received since the last successful run, from raw files to the audit log."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar, day
from tillhouse.functions.loads import arrived_between
from tillhouse.operators.id_sets import prefiltered_semi_join, bloom_prefilter
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.parts import PARTITION_COL, DateRangePartitions
from tillhouse.operators.totals import DistinctCount
from tillhouse.plans.audit import AuditLog
from tillhouse.plans.customer_history import CustomerHistory
from tillhouse.plans.daily_summary import DailySummary
from tillhouse.plans.incremental import IncrementalFact
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.strict_load import QualityGateError, enforce_quality_gate
from tillhouse.plans.upserts import Scd1Dimension
from tillhouse.quality import checks
from tillhouse.quality.profile import compute_approx_profile
from tillhouse.schemas import STAR_TABLE_SCHEMAS, STG_SALES, conform_to_schema
from tillhouse.sources.feeds import Feeds, read_feeds
from tillhouse.sources.scratch import materialize, store
from tillhouse.staging.intake import TillDelivery, PosFileIngestor
from tillhouse.staging.till import LOADED
from tillhouse.warehouse import dimensions as dims
from tillhouse.warehouse.facts import (
    partition_sales_by_date,
    with_fact_columns,
    with_keys,
    deduplicate_retries,
)
from tillhouse.warehouse.history import with_version_at_sale
from tillhouse.warehouse.star import Star
from tillhouse.warehouse.storage import (
    partition_for_batch_write,
    table_path,
    write_table,
)

# Nightly batches are small and their error rates vary, so this threshold targets broken feeds rather than noise.
NIGHTLY_TOLERANCE = Decimal("0.10")

_DIMENSION_KEYS = [dimension.key for dimension in dims.SOURCE_DIMENSIONS]


class _Scd2Star(Star):
    """Star schema with an SCD2 customer dimension, where distinct customers are counted by natural key."""

    def distinct_members(
        self, dimension: dims.DimensionSpec, sales: DataFrame
    ) -> DistinctCount:
        if dimension == dims.CUSTOMER:
            return DistinctCount("nvl2(customer_key, src_customer_id, NULL)")
        return super().distinct_members(dimension, sales)


class LiveWarehouse:
    """Warehouse tables maintained by the nightly refresh under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder
        self.fact = IncrementalFact(spark, folder)
        self.tiers = CustomerHistory(spark, f"{folder}/dimensions/customer_history")
        self.members = {
            dimension: Scd1Dimension(
                spark,
                f"{folder}/dimensions/{dimension.table}",
                dimension,
                STAR_TABLE_SCHEMAS[dimension.table],
            )
            for dimension in dims.SOURCE_DIMENSIONS
        }
        self.daily_sales = DailySummary(spark, f"{folder}/analytics/daily_sales")
        self.tills = PosFileIngestor(spark, f"{folder}/staging")

    @property
    def last_night(self) -> date | None:
        """Run date of the last completed refresh."""
        iso_date = self.tills.taken.state.get("night")
        return date.fromisoformat(iso_date) if iso_date else None

    def star(self) -> Star:
        """Return the tables as a star schema for reporting.

        Each customer row is an SCD2 tier version joined to the customer's latest other attributes. Reports
        therefore attribute sales to the tier at the time of sale, but count each customer only once.
        """
        tables = {
            dimension.table: dim_table.read()
            for dimension, dim_table in self.members.items()
        }
        versions = self.tiers.read(with_voided=True)
        attributes = tables["dim_customer"].drop(
            *(name for name in versions.columns if name != "customer_id")
        )
        tables |= {
            "dim_customer": versions.join(attributes, "customer_id", "left"),
            "dim_date": self._spark.read.parquet(table_path(self.folder, "dim_date")),
        }
        dimensions = {
            name: conform_to_schema(df, STAR_TABLE_SCHEMAS[name])
            for name, df in tables.items()
        }
        return _Scd2Star(dimensions | {"fact_sales": self.fact.read()})

    def with_keys(
        self, sales: DataFrame, parts: DateRangePartitions | None = None
    ) -> DataFrame:
        """Add surrogate keys to sales, using the customer version as of the sale date. Unmatched keys are null.

        If ``sales`` comes from ``parts``, its partitioning is preserved and the version lookup runs
        once per customer and date.
        """
        other_dimensions = {
            dimension: dim_table.read()
            for dimension, dim_table in self.members.items()
            if dimension != dims.CUSTOMER
        }
        if parts is None:
            # This join order lets hot key detection scan the sales directly instead of recomputing the lookups.
            return with_keys(
                with_version_at_sale(
                    sales.drop(*_DIMENSION_KEYS), self.tiers.read(), "customer_key"
                ),
                other_dimensions,
            )
        join_keys = [PARTITION_COL, "src_customer_id", "sale_date"]
        customer_dates = materialize(
            parts.source.select(*join_keys).dropna().distinct(), "visits"
        )
        versions = with_version_at_sale(
            customer_dates, self.tiers.read(), "customer_key"
        ).select(*join_keys, "customer_key")
        return with_keys(
            sales.drop(*_DIMENSION_KEYS).join(
                parts.beside(versions), join_keys, "left"
            ),
            other_dimensions,
            parts=parts,
        )

    def repair_keys(self, customer_ids: DataFrame) -> int:
        """Backfill fact keys affected by late-arriving dimension rows or by these customers' SCD2 changes.

        Only files containing a changed key are rewritten, in a single commit. Their unaffected rows are
        copied without a lookup. Returns the number of files replaced.
        """
        table = self.fact.table
        if (
            not table.changes
            or (key_updates := self._changed_keys(customer_ids)).isEmpty()
        ):
            return 0
        affected_files = table.files_holding(
            lambda fact: prefiltered_semi_join(fact, key_updates, "sales_key")
        )
        partitions = DateRangePartitions(
            table.read_files(affected_files), "sale_date", "sales_key"
        )
        corrected_keys = partitions.numbered(key_updates).select(
            PARTITION_COL, "sales_key", F.struct(*_DIMENSION_KEYS).alias("new")
        )
        joined = partitions.rows.join(
            partitions.beside(corrected_keys), [PARTITION_COL, "sales_key"], "left"
        )
        repaired = joined.withColumns(
            {key: F.nvl2("new", f"new.{key}", key) for key in _DIMENSION_KEYS}
        )
        table.replace_files(
            partition_for_batch_write(repaired.drop("new")), affected_files
        )
        return len(affected_files)

    def _changed_keys(self, customer_ids: DataFrame) -> DataFrame:
        """Return the sales key, sale date and corrected dimension keys of each fact row with a stale key."""
        unresolved_predicate = " OR ".join(
            f"{d.key} IS NULL AND {d.sale_column} IS NOT NULL"
            for d in dims.SOURCE_DIMENSIONS
            if d != dims.CUSTOMER
        )
        natural_key_cols = (
            dimension.sale_column for dimension in dims.SOURCE_DIMENSIONS
        )
        fact = self.fact.table.read().select(
            "sales_key",
            "sale_date",
            *natural_key_cols,
            *_DIMENSION_KEYS,
            F.struct(*_DIMENSION_KEYS).alias("old"),
        )
        customer_sales = bloom_prefilter(
            fact.filter(f"NOT ({unresolved_predicate})"),
            customer_ids,
            ["src_customer_id"],
        )
        rekeyed = self.with_keys(
            materialize(
                fact.filter(unresolved_predicate).union(customer_sales), "doubtful"
            )
        )
        changed = rekeyed.filter(~F.col("old").eqNullSafe(F.struct(*_DIMENSION_KEYS)))
        return materialize(
            changed.select("sales_key", "sale_date", *_DIMENSION_KEYS), "repairs"
        )


class NightlyRefresh:
    """A single nightly refresh of a :class:`LiveWarehouse`.

    Only the quarantine and the logs are modified until the quality gate passes, and every later stage
    is idempotent. An interrupted run can therefore be resumed, or its data left for the next run to
    pick up. Rows with a null load date cannot be filtered by watermark and are included in every run.

    A POS file that is mostly malformed is rejected individually, and the audit log marks the run as
    partial. If too many lines are malformed across all POS files, the quality gate fails the whole run.
    """

    def __init__(
        self,
        feeds: Feeds,
        warehouse: LiveWarehouse,
        night: date,
        tolerance: Decimal = NIGHTLY_TOLERANCE,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        self._feeds = feeds
        self._warehouse = warehouse
        self._night = night
        self._tolerance = tolerance
        self._calendar = calendar
        self._run_name = f"night-{night}"
        self._folder = f"{warehouse.folder}/nights/{night}"
        self._log = RunLog(feeds.spark, f"{self._folder}/run_log")
        self._audit = AuditLog(feeds.spark, warehouse.folder)

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the pending stages and return :meth:`log`. Raises ``QualityGateError`` if the quality gate fails."""
        last_run_date = self._warehouse.last_night
        if last_run_date and last_run_date > self._night:
            if self._audit.has(self._run_name):
                return self.log()
            raise ValueError(
                f"The night of {self._night} never finished, and that of {last_run_date} took its rows along"
            )
        stages = {
            "cleanse_till_files": self._cleanse_till_files,
            "stage_sales": self._stage_sales,
            "profile_sales": self._profile_sales,
            "gate": self._gate,
            "merge_customer_history": self._merge_customer_history,
            "merge_dimensions": self._merge_dimensions,
            "repair_keys": self._repair_keys,
            "load_sales": self._load_sales,
            "refresh_aggregates": self._refresh_aggregates,
            "audit_and_close": self._audit_and_close,
        }
        self._log.resume(stages, stop_after)
        return self.log()

    def log(self) -> DataFrame:
        """Return the run log so far, with each stage's output row count (file count for ``repair_keys``)."""
        return self._log.read().select(day(self._night).alias("night"), "*")

    def _arrivals(self, since: date | None) -> Feeds:
        """Filter the feeds to rows that arrived after ``since``, up to and including the run date.

        Rows with a null load date are kept. The promotions feed has no load date and is not filtered.
        """

        def load_table(name: str) -> DataFrame:
            df = self._feeds.table(name)
            load_filter = arrived_between(since, self._night) | F.isnull(
                "etl_load_date"
            )
            return df.filter(load_filter) if "etl_load_date" in df.columns else df

        return Feeds(self._feeds.spark, load_table)

    def _new(self) -> Feeds:
        return self._arrivals(self._warehouse.last_night)

    def _till_delivery(self) -> TillDelivery:
        return TillDelivery(self._feeds.spark, f"{self._folder}/till")

    def _extracted(self) -> int:
        return self._new().sales.count() + self._till_delivery().lines.count()

    def _staged_sales(self) -> DataFrame:
        return read_feeds(self._feeds.spark, self._folder).sales

    def _loaded_tonight(self) -> DataFrame:
        return self._warehouse.fact.read(after_run=self._warehouse.fact.runs - 1)

    def _cleanse_till_files(self) -> int:
        return self._warehouse.tills.screen(
            self._feeds, self._night, f"{self._folder}/till"
        ).lines.count()

    def _stage_sales(self) -> int:
        """Stage sales, dropping routine exact retries. Conflicting duplicates and null IDs go to the quality gate."""
        pos_sales = self._till_delivery().lines.filter(F.col("status") == LOADED)
        incoming = (
            self._new()
            .sales.select(*STG_SALES.names)
            .union(pos_sales.select(*STG_SALES.names))
        )
        deduplicated = deduplicate_retries(
            partition_sales_by_date(incoming.dropna(subset="src_txn_id")).rows
        ).drop(PARTITION_COL)
        staged = deduplicated.union(incoming.filter("src_txn_id IS NULL"))
        return store(staged, f"{self._folder}/stg_sales.parquet").count()

    def _profile_sales(self) -> int:
        return store(
            compute_approx_profile(self._staged_sales()),
            f"{self._folder}/profile.parquet",
        ).count()

    def _gate(self) -> int:
        if self._log.has_failed("gate"):
            # Rerun staging, as the rejected data may have been redelivered since the failed attempt.
            for stage in (
                self._cleanse_till_files,
                self._stage_sales,
                self._profile_sales,
            ):
                stage()
        pos_delivery = self._till_delivery()
        customers = self._arrivals(None).customers
        check_results = checks.gate(
            self._staged_sales(),
            customers,
            self._tolerance,
            self._calendar,
            [pos_delivery.check()],
        )
        try:
            stored_results = enforce_quality_gate(
                check_results,
                f"{self._folder}/gate.parquet",
                self._audit,
                self._night,
                self._extracted(),
            )
        except QualityGateError:
            self._warehouse.tills.hold_back(pos_delivery, self._night)
            raise
        return stored_results.count()

    def _merge_customer_history(self) -> int:
        self._warehouse.tiers.merge(self._new().customers, self._new().tier_changes)
        return self._warehouse.tiers.read().count()

    def _merge_dimensions(self) -> int:
        incremental_feeds = self._new()

        def merge_dimension(dimension: dims.DimensionSpec) -> int:
            staged = dims.staged_members(incremental_feeds, dimension, self._calendar)
            if dimension == dims.DATE:
                return write_table(
                    staged, self._warehouse.folder, dimension.table
                ).count()
            self._warehouse.members[dimension].merge(staged, by_feed_order=True)
            return staged.count()

        return sum(
            run_in_parallel(
                self._feeds.spark,
                [dims.DATE, *self._warehouse.members],
                merge_dimension,
            ).values()
        )

    def _repair_keys(self) -> int:
        incremental_feeds = self._new()
        customer_ids = incremental_feeds.customers.select("src_customer_id").union(
            incremental_feeds.tier_changes.select("src_customer_id")
        )
        return self._warehouse.repair_keys(customer_ids)

    def _load_sales(self) -> int:
        """Append the earliest record for each new transaction ID. Unmatched keys stay null until backfilled."""
        fact = self._warehouse.fact
        if fact.mark != self._night:
            partitions = partition_sales_by_date(
                self._staged_sales().dropna(subset="src_txn_id")
            )
            keyed_sales = self._warehouse.with_keys(
                fact.new_sales(partitions), partitions
            )
            fact.append(with_fact_columns(keyed_sales, self._calendar), self._night)
        return self._loaded_tonight().count()

    def _refresh_aggregates(self) -> int:
        fact = self._warehouse.fact
        summary = self._warehouse.daily_sales
        summary.add(fact.read(after_run=summary.last_load), fact.runs)
        return summary.read().count()

    def _audit_and_close(self) -> int:
        """Write the audit record, then mark the POS files as ingested. That last write also marks the run complete."""
        pos_delivery = self._till_delivery()
        if not self._audit.has(self._run_name):
            rejected_count, example_file = (
                pos_delivery.files.filter("NOT passed")
                .agg(F.count("*"), F.min("file_name"))
                .first()
            )
            error = (
                f"Refused till files: {rejected_count}, such as {example_file}"
                if rejected_count
                else None
            )
            loaded_count = self._loaded_tonight().count()
            self._audit.record(
                self._run_name,
                self._night,
                self._extracted(),
                loaded_count,
                error=error,
            )
        if self._warehouse.last_night != self._night:
            self._warehouse.tills.close(pos_delivery, self._night)
        return self._audit.read().count()
