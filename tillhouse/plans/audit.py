"""The ETL audit log: one row per load, with its record counts and final status."""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import BATCH_PREFIX
from tillhouse.schemas import BIGINT, DATE, INT, TEXT, build_schema
from tillhouse.sources.journal import Journal

AUDIT_LOG_SCHEMA = build_schema(
    log_id=BIGINT,
    batch_id=TEXT,
    table_name=TEXT,
    run_date=DATE,
    records_extracted=BIGINT,
    records_loaded=BIGINT,
    records_rejected=BIGINT,
    status=TEXT,
    error_message=TEXT,
    duration_seconds=INT,
)


class AuditLog:
    """A warehouse's audit log. Instantiate it at the start of a run, as durations are measured from that point."""

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self.folder = f"{warehouse_dir}/etl_audit_log"
        self._journal = Journal(spark, self.folder, AUDIT_LOG_SCHEMA)
        self._opened = time.monotonic()

    def has(self, run_name: str) -> bool:
        """Return whether ``run_name`` is already logged, so that a resumed run can avoid a duplicate entry."""
        return any(name.partition("-")[2] == run_name for name in self._journal.names())

    def record(
        self,
        run_name: str,
        run_date: date,
        extracted_count: int,
        loaded_count: int,
        succeeded: bool = True,
        error: str | None = None,
    ) -> None:
        """Log a fact table load under the next ``log_id``. A failed load that still wrote rows is marked ``PARTIAL``."""
        log_id = len(self._journal.names()) + 1
        entry = {
            "log_id": log_id,
            "batch_id": f"{BATCH_PREFIX}{run_date}",
            "table_name": "fact_sales",
            "run_date": run_date,
            "records_extracted": extracted_count,
            "records_loaded": loaded_count,
            "records_rejected": extracted_count - loaded_count,
            "status": (
                "SUCCESS"
                if succeeded and error is None
                else "PARTIAL" if loaded_count else "FAILED"
            ),
            "error_message": error,
            "duration_seconds": round(time.monotonic() - self._opened),
        }
        self._journal.append(f"{log_id:010d}-{run_name}", entry)

    def read(self) -> DataFrame:
        """Return all logged runs, oldest first."""
        return self._journal.read().orderBy("log_id")
