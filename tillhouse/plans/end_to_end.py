"""A resumable end-to-end pipeline from the source feeds to the management report."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.plans.full_build import build_warehouse
from tillhouse.plans.reports import export_report, refresh_dashboard, run_summaries
from tillhouse.plans.run_log import RunLog
from tillhouse.sources.feeds import Feeds
from tillhouse.warehouse.storage import FORMATS


def run_end_to_end(
    feeds: Feeds,
    output_dir: str,
    stop_after: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build the star schema, summaries, dashboard datasets and report, and return the run log.

    Rerunning with the same ``output_dir`` skips stages that have already completed.
    """
    spark = feeds.spark
    warehouse_dir = f"{output_dir}/warehouse"
    stages = {
        "warehouse_full_build": lambda: build_warehouse(
            feeds, warehouse_dir, FORMATS, calendar
        ).count(),
        "summary_report_run": lambda: run_summaries(
            spark, warehouse_dir, output_dir
        ).count(),
        "dashboard_datasets_refresh": lambda: refresh_dashboard(
            spark, warehouse_dir, f"{output_dir}/panels"
        ).count(),
        "bi_report_export": lambda: export_report(
            spark, warehouse_dir, f"{output_dir}/report"
        ).count(),
    }
    run_log = RunLog(spark, f"{output_dir}/run_log")
    run_log.resume(stages, stop_after)
    return run_log.read()
