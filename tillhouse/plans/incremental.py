"""Incrementally load the sales that arrived since the last run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.loads import arrived_between
from tillhouse.operators.id_sets import intersect_bitmaps, build_bitmap
from tillhouse.operators.parts import PARTITION_COL, DateRangePartitions
from tillhouse.plans.audit import AuditLog
from tillhouse.schemas import BIGINT, INT, TRACEABLE_FACT, build_schema
from tillhouse.sources.versioned import VersionedTable
from tillhouse.warehouse.dimensions import DimensionTables
from tillhouse.warehouse.facts import (
    DEFAULT_KEY,
    keep_earliest_arrivals,
    find_earliest_arrival_partitions,
    partition_sales_by_date,
    with_fact_columns,
    with_keys,
)
from tillhouse.warehouse.storage import FACT_SORT_COLUMNS, partition_for_batch_write

INCREMENTAL_FACT_SCHEMA = build_schema(*TRACEABLE_FACT, run_no=INT)


def open_fact_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Open an incremental fact table, in which each sale retains its source ids and the number of the run that loaded it."""
    return VersionedTable(
        spark, table_dir, INCREMENTAL_FACT_SCHEMA, "etl_batch_id", FACT_SORT_COLUMNS
    )


class IncrementalFact:
    """An incrementally loaded fact table, deduplicated by transaction id, with a load date watermark.

    The watermark, :attr:`mark`, is committed atomically with each run's rows, so an interruption cannot
    skip or duplicate any. To detect new ids without shuffling the whole fact table, loaded ids are
    also stored in a bitmap index that is updated lazily.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        facts_dir = f"{warehouse_dir}/facts"
        self.table = open_fact_table(spark, f"{facts_dir}/fact_sales")
        self._ids = VersionedTable(
            spark, f"{facts_dir}/loaded_ids", build_schema(word=BIGINT, bits=BIGINT)
        )

    @property
    def runs(self) -> int:
        """The number of committed runs."""
        return self.table.state.get("runs", 0)

    @property
    def mark(self) -> date | None:
        """The current watermark: the last load date covered by the latest run."""
        return self._stored_date("mark")

    @property
    def previous_mark(self) -> date | None:
        """The watermark at the start of the latest run."""
        return self._stored_date("previous_mark")

    def read(self, after_run: int = 0) -> DataFrame:
        """Return the rows whose ``run_no`` is greater than ``after_run`` (all rows by default)."""
        return self.table.read(after_change=after_run).filter(f"run_no > {after_run}")

    def loaded_ids(self, sales_df: DataFrame) -> DataFrame:
        """Return the ``src_txn_id`` values of staged sales that already exist in the fact table."""
        last_indexed_run = self._ids.state.get("runs", 0)
        if last_indexed_run < self.runs:
            self._ids.append(
                build_bitmap(self.read(after_run=last_indexed_run), "sales_key"),
                runs=self.runs,
            )
            self._ids.tidy()
        return intersect_bitmaps(
            self._ids.read(), build_bitmap(sales_df, "src_txn_id"), "src_txn_id"
        )

    def new_sales(self, partitions: DateRangePartitions) -> DataFrame:
        """Return the earliest arrival of each id not yet in the fact table, preserving the partitioning."""
        new_ids_df = find_earliest_arrival_partitions(partitions.source).join(
            self.loaded_ids(partitions.source), "src_txn_id", "left_anti"
        )
        return keep_earliest_arrivals(
            partitions.rows.join(
                partitions.beside(new_ids_df), ["src_txn_id", PARTITION_COL]
            )
        )

    def append(self, fact: DataFrame, mark: date) -> None:
        """Append fact rows as the next run and advance the watermark to ``mark``."""
        run_no = self.runs + 1
        partitioned_df = partition_for_batch_write(
            fact.withColumn("run_no", F.lit(run_no))
        )
        self.table.append(
            partitioned_df,
            runs=run_no,
            previous_mark=self.table.state.get("mark"),
            mark=mark.isoformat(),
        )
        self.table.tidy()

    def _stored_date(self, state_key: str) -> date | None:
        iso_date = self.table.state.get(state_key)
        return date.fromisoformat(iso_date) if iso_date else None


def load_increment(
    sales_df: DataFrame,
    dimensions: DimensionTables,
    warehouse_dir: str,
    end_date: date,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Load new transactions that arrived after the watermark and on or before ``end_date``, which must be a completed day.

    The watermark tracks the arrival date rather than the sale date, so late-arriving sales are still loaded.
    """
    fact = IncrementalFact(sales_df.sparkSession, warehouse_dir)
    audit_log = AuditLog(sales_df.sparkSession, warehouse_dir)

    def audit_latest_run() -> None:
        if fact.runs and not audit_log.has(run_name := f"increment-{fact.runs}"):
            extracted_count = sales_df.filter(
                arrived_between(fact.previous_mark, fact.mark)
            ).count()
            audit_log.record(
                run_name,
                fact.mark,
                extracted_count,
                fact.read(after_run=fact.runs - 1).count(),
            )

    # The previous run may have been interrupted after committing its data but before writing its audit entry.
    audit_latest_run()
    if fact.mark is None or fact.mark < end_date:
        partitions = partition_sales_by_date(
            sales_df.filter(arrived_between(fact.mark, end_date)).dropna(
                subset="src_txn_id"
            )
        )
        new_sales_df = with_keys(
            fact.new_sales(partitions), dimensions, DEFAULT_KEY, partitions
        )
        fact.append(with_fact_columns(new_sales_df, calendar), end_date)
        audit_latest_run()
