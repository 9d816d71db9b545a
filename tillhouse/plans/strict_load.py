"""Full load under the strict policy, with an optional pre-load quality gate."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.plans.audit import AuditLog
from tillhouse.plans.catalog import Catalog
from tillhouse.quality import checks
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.scratch import store
from tillhouse.warehouse.star import Star, build_strict_star
from tillhouse.warehouse.storage import write_star


class QualityGateError(RuntimeError):
    """Raised when staging fails the quality gate, before any data is loaded. ``verdicts`` holds all check results."""

    def __init__(self, message: str, check_results: DataFrame) -> None:
        super().__init__(message)
        self.verdicts = check_results


def run_strict_load(
    feeds: Feeds,
    warehouse_dir: str,
    run_date: date,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write the staging check results, overwrite the star schema under the strict policy, and return the audit log.

    The checks are non-blocking. The run is marked as failed if it loads no sales or raises an error.
    """
    return _run_audited_load(
        feeds,
        warehouse_dir,
        run_date,
        calendar,
        lambda star: write_star(star, warehouse_dir),
    )


def run_strict_catalog_load(
    feeds: Feeds,
    warehouse_dir: str,
    run_date: date,
    prefix: str = "",
    calendar: Calendar = DEFAULT_CALENDAR,
    log_dir: str | None = None,
) -> DataFrame:
    """Like :func:`run_strict_load`, but write to catalog tables and return ``audit.etl_audit_log``.

    Missing layers, tables and views are created first. Check results and audit log files are written
    to ``log_dir``, which defaults to ``warehouse_dir``.
    """
    catalog = Catalog(feeds.spark, prefix)
    log_dir = log_dir or warehouse_dir
    catalog.create(warehouse_dir)
    try:
        _run_audited_load(
            feeds, log_dir, run_date, calendar, lambda star: catalog.fill(star.tables)
        )
    finally:
        catalog.publish_audit_log(log_dir)
    return catalog.audit_log()


def _run_audited_load(
    feeds: Feeds,
    log_dir: str,
    run_date: date,
    calendar: Calendar,
    write_fn: Callable[[Star], Star],
) -> DataFrame:
    audit = AuditLog(feeds.spark, log_dir)
    extracted_count = feeds.sales.count()
    try:
        reports = checks.run_staging_checks(feeds, calendar)
        run_in_parallel(
            feeds.spark,
            reports,
            lambda name: store(reports[name], f"{log_dir}/quality/{name}.parquet"),
        )
        loaded_count = write_fn(
            build_strict_star(feeds, run_date, calendar, for_writing=True)
        ).fact.count()
    except Exception as error:
        audit.record(
            "strict-load",
            run_date,
            extracted_count,
            0,
            error=f"{type(error).__name__}: {error}",
        )
        raise
    audit.record(
        "strict-load",
        run_date,
        extracted_count,
        loaded_count,
        succeeded=loaded_count > 0,
    )
    return audit.read()


def enforce_quality_gate(
    check_results: DataFrame,
    path: str,
    audit: AuditLog,
    run_date: date,
    extracted_count: int,
) -> DataFrame:
    """Write the results of :func:`tillhouse.quality.checks.gate`. On any failure, add an audit record and raise."""
    stored_results = store(check_results, path)
    failed_checks = sorted(
        result.check_name for result in stored_results.collect() if not result.passed
    )
    if failed_checks:
        message = f"Failed checks: {', '.join(failed_checks)}"
        audit.record("gate", run_date, extracted_count, 0, error=message)
        raise QualityGateError(message, stored_results)
    return stored_results


def run_gated_load(
    feeds: Feeds,
    warehouse_dir: str,
    run_date: date,
    tolerance: Decimal = checks.DEFAULT_TOLERANCE,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run the strict load only if staging passes the quality gate, and return the check results.

    Raises :class:`QualityGateError` otherwise, before any star schema table is modified.
    """
    check_results = checks.gate(feeds.sales, feeds.customers, tolerance, calendar)
    audit = AuditLog(feeds.spark, warehouse_dir)
    stored_results = enforce_quality_gate(
        check_results,
        f"{warehouse_dir}/quality/gate.parquet",
        audit,
        run_date,
        feeds.sales.count(),
    )
    run_strict_load(feeds, warehouse_dir, run_date, calendar)
    return stored_results
