"""Nightly incremental ingestion of POS files, in which every line is either loaded or quarantined."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day
from tillhouse.operators.id_sets import bloom_prefilter
from tillhouse.operators.joins import lookup, exclude_existing_keys
from tillhouse.schemas import BIGINT, DATE, POS_EXPORT_LINES, TEXT, build_schema
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.scratch import materialize, store
from tillhouse.sources.versioned import VersionedTable
from tillhouse.staging.till import LOADED, repair_lines

# The status of a valid line whose entire file was rejected.
REJECTED_FILE = "refused_file"

# A file with a higher fraction of malformed lines is considered corrupt and is rejected.
FILE_TOLERANCE = 0.5

_FILE_OFFSETS_SCHEMA = build_schema(file_name=TEXT, last_line_id=BIGINT, taken_on=DATE)
_QUARANTINE_SCHEMA = build_schema(*POS_EXPORT_LINES, status=TEXT, quarantined_on=DATE)


class PosFileIngestor:
    """Tracks the ingested offset of each file and quarantines lines that could not be loaded.

    A rejected file's offset does not advance. When it is resent, it is revalidated on its new lines only.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.taken = VersionedTable(
            spark, f"{state_dir}/taken_files", _FILE_OFFSETS_SCHEMA
        )
        self.quarantine = VersionedTable(
            spark, f"{state_dir}/quarantine", _QUARANTINE_SCHEMA
        )

    def screen(self, feeds: Feeds, run_date: date, batch_dir: str) -> "TillDelivery":
        """Repair and validate pending lines into ``batch_dir``, without updating the offsets or the quarantine."""
        quarantined = self.quarantine.read().select(
            *POS_EXPORT_LINES.names, "quarantined_on"
        )
        lines = repair_lines(
            self._due_lines(feeds, run_date).join(
                quarantined, POS_EXPORT_LINES.names, "left"
            )
        )
        lines = store(lines, f"{batch_dir}/lines.parquet")
        file_stats = lines.groupBy("file_name").agg(
            F.max("line_id").alias("last_line_id"),
            F.expr("count_if(quarantined_on IS NULL) AS new_lines"),
            F.expr(
                f"count_if(quarantined_on IS NULL AND status <> '{LOADED}') AS unreadable"
            ),
        )
        file_results = file_stats.filter("new_lines > 0").selectExpr(
            "*", f"unreadable <= {FILE_TOLERANCE} * new_lines AS passed"
        )
        store(file_results, f"{batch_dir}/files.parquet")
        return TillDelivery(feeds.spark, batch_dir)

    def hold_back(self, batch: "TillDelivery", run_date: date) -> None:
        """Quarantine the batch's malformed lines and rejected files. This is idempotent."""
        rejected_lines = batch.lines.filter(F.col("status") != LOADED).withColumn(
            "quarantined_on", day(run_date)
        )
        self.quarantine.append(
            exclude_existing_keys(
                rejected_lines, self.quarantine.read(), POS_EXPORT_LINES.names
            )
        )
        self.quarantine.tidy()

    def close(self, batch: "TillDelivery", run_date: date) -> None:
        """Quarantine rejected lines, then commit the offsets of accepted files, marking ``run_date`` complete."""
        self.hold_back(batch, run_date)
        self.taken.append(
            batch.files.filter("passed").withColumn("taken_on", day(run_date)),
            night=run_date.isoformat(),
        )
        self.taken.tidy()

    def _due_lines(self, feeds: Feeds, run_date: date) -> DataFrame:
        """Return the lines not yet ingested from files that arrived by ``run_date``.

        A file's arrival date is its earliest logged arrival, falling back to the date in its name.
        """
        arrivals = feeds.till_arrivals.groupBy("file_name").agg(
            F.min("arrival_date").alias("arrival_date")
        )
        offsets = (
            self.taken.read()
            .groupBy("file_name")
            .agg(F.max("last_line_id").alias("taken_through"))
        )
        file_name_date = F.regexp_extract(
            "file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
        ).try_cast("date")
        pending_files = (
            feeds.till_lines.groupBy("file_name")
            .agg(F.max("line_id").alias("sent_through"))
            .join(arrivals, "file_name", "left")
            .join(offsets, "file_name", "left")
            .filter(
                F.coalesce("arrival_date", file_name_date, day(run_date))
                <= day(run_date)
            )
            .filter("taken_through IS NULL OR taken_through < sent_through")
        )
        pending_files = materialize(pending_files, "due-files")
        lines = lookup(
            bloom_prefilter(feeds.till_lines, pending_files, ["file_name"]),
            {"file_name": pending_files},
        ).dropna(subset="sent_through")
        return lines.filter("taken_through IS NULL OR taken_through < line_id").select(
            *POS_EXPORT_LINES.names
        )


class TillDelivery:
    """A batch written by :meth:`PosFileIngestor.screen`: per-file validation results and those files' lines."""

    def __init__(self, spark: SparkSession, batch_dir: str) -> None:
        self.files = spark.read.parquet(f"{batch_dir}/files.parquet")
        self._repaired = spark.read.parquet(f"{batch_dir}/lines.parquet")

    @cached_property
    def lines(self) -> DataFrame:
        """The lines of files with new data. Only valid lines in accepted files keep the ``LOADED`` status."""
        status = F.expr(
            f"IF(passed OR status <> '{LOADED}', status, '{REJECTED_FILE}')"
        )
        return (
            lookup(self._repaired, {"file_name": self.files})
            .dropna(subset="passed")
            .withColumn("status", status)
        )

    def check(self) -> DataFrame:
        """Count the new lines that are malformed, as an extra check for :func:`tillhouse.quality.checks.gate`."""
        return self.files.selectExpr(
            "'unreadable_till_lines' AS check_name",
            "coalesce(sum(unreadable), 0) AS violations",
            "coalesce(sum(new_lines), 0) AS rows_checked",
        )
