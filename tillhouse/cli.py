"""CLI with one subcommand per job. Each function's parameters after ``spark`` become its options."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse import registry
from tillhouse.analytics.questions import run_report, run_sql
from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.plans import reports
from tillhouse.plans.audit import AuditLog
from tillhouse.plans.batch_reload import reload_batches
from tillhouse.plans.catalog import set_up_catalog
from tillhouse.plans.compaction import compact_fact
from tillhouse.plans.end_to_end import run_end_to_end
from tillhouse.plans.full_build import build_warehouse
from tillhouse.plans.incremental import load_increment
from tillhouse.plans.nightly import NIGHTLY_TOLERANCE, LiveWarehouse, NightlyRefresh
from tillhouse.plans.strict_load import (
    QualityGateError,
    run_gated_load,
    run_strict_catalog_load,
    run_strict_load,
)
from tillhouse.quality.checks import DEFAULT_TOLERANCE
from tillhouse.session import start_session
from tillhouse.sources.feeds import read_feeds
from tillhouse.sources.versioned import SMALL_FILE_BYTES
from tillhouse.staging import till
from tillhouse.streaming import jobs
from tillhouse.warehouse.dimensions import staged_dimensions, stores
from tillhouse.warehouse.storage import FORMATS, read_star

EXIT_GATE_FAILED = 3


class UsageError(ValueError):
    """Raised when a command receives an invalid combination of options."""


def query(
    spark: SparkSession,
    name: str | None = None,
    sql: str | None = None,
    feeds: str | None = None,
    warehouse: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Run a predefined query on a feeds directory, or a report or SQL query on an existing warehouse."""
    if bool(name) == bool(sql) or bool(feeds) == bool(warehouse) or (sql and feeds):
        raise UsageError(
            "query takes --name with either --feeds or --warehouse, or --sql with --warehouse"
        )
    if feeds:
        result_df = registry.queries()[name](spark, feeds)
    else:
        result_df = (
            run_sql(spark, warehouse, sql)
            if sql
            else run_report(spark, warehouse, name)
        )
    if save_to is None:
        return result_df
    result_df.write.parquet(save_to)
    return spark.read.parquet(save_to)


def land_till(spark: SparkSession, feeds: str, output: str) -> DataFrame:
    """Ingest raw till lines without cleansing and quarantine invalid records."""
    return (
        till.land_lines(read_feeds(spark, feeds).till_lines, output)
        .groupBy("status")
        .count()
    )


def cleanse_till(spark: SparkSession, feeds: str, output: str) -> DataFrame:
    """Cleanse till lines and stage one sale per transaction."""
    return till.stage_cleansed(read_feeds(spark, feeds).till_lines, output)


def build(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    calendar: Calendar,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Rebuild the star schema, keeping every staged row."""
    return build_warehouse(read_feeds(spark, feeds), warehouse, formats, calendar)


def strict_load(
    spark: SparkSession, feeds: str, warehouse: str, calendar: Calendar, run_date: date
) -> DataFrame:
    """Rebuild the star schema from cleansed dimensions and valid sales."""
    return run_strict_load(read_feeds(spark, feeds), warehouse, run_date, calendar)


def gated_load(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    calendar: Calendar,
    run_date: date,
    tolerance: Decimal = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Run the strict load only if the staged data passes its quality checks."""
    return run_gated_load(
        read_feeds(spark, feeds), warehouse, run_date, tolerance, calendar
    )


def catalog(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    calendar: Calendar,
    prefix: str = "",
) -> DataFrame:
    """Create and populate the warehouse tables and views in the catalog."""
    return set_up_catalog(read_feeds(spark, feeds), warehouse, prefix, calendar)


def strict_catalog(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    calendar: Calendar,
    run_date: date,
    prefix: str = "",
) -> DataFrame:
    """Run the strict load into catalog tables, including an audit log table."""
    return run_strict_catalog_load(
        read_feeds(spark, feeds), warehouse, run_date, prefix, calendar
    )


def increment(
    spark: SparkSession, feeds: str, warehouse: str, calendar: Calendar, through: date
) -> DataFrame:
    """Append the sales that arrived since the last run."""
    staged_feeds = read_feeds(spark, feeds)
    dimensions = staged_dimensions(staged_feeds, calendar, keys_only=True)
    load_increment(staged_feeds.sales, dimensions, warehouse, through, calendar)
    return AuditLog(spark, warehouse).read()


def reload(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    batches: Sequence[str],
    calendar: Calendar,
    run_date: date,
) -> DataFrame:
    """Reload monthly batches of an existing fact table."""
    dimensions = read_star(spark, warehouse).dimensions
    return reload_batches(
        read_feeds(spark, feeds).sales,
        dimensions,
        warehouse,
        batches,
        run_date,
        calendar,
    )


def compact(
    spark: SparkSession, fact: str, small_mb: int = SMALL_FILE_BYTES >> 20
) -> DataFrame:
    """Compact small files in an incrementally loaded fact table."""
    return compact_fact(spark, fact, small_mb << 20)


def nightly(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    calendar: Calendar,
    through: date,
    tolerance: Decimal = NIGHTLY_TOLERANCE,
) -> DataFrame:
    """Run or resume a nightly refresh."""
    return NightlyRefresh(
        read_feeds(spark, feeds),
        LiveWarehouse(spark, warehouse),
        through,
        tolerance,
        calendar,
    ).run()


def suite(
    spark: SparkSession, feeds: str, warehouse: str, calendar: Calendar
) -> DataFrame:
    """Build the star schema and write the sixteen standard reports."""
    return reports.run_analytics_suite(read_feeds(spark, feeds), warehouse, calendar)


def summaries(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Compute the six summaries from a star schema published as CSV."""
    return reports.run_summaries(spark, warehouse, output)


def dashboard(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Refresh the dashboard datasets from an existing warehouse."""
    return reports.refresh_dashboard(spark, warehouse, output)


def export(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Export the management report datasets from an existing warehouse."""
    return reports.export_report(spark, warehouse, output)


def end_to_end(
    spark: SparkSession, feeds: str, output: str, calendar: Calendar
) -> DataFrame:
    """Run or resume the full pipeline: build, summaries, dashboard and export."""
    return run_end_to_end(read_feeds(spark, feeds), output, calendar=calendar)


def stream(
    spark: SparkSession,
    job: str,
    feeds: str,
    landing: str,
    output: str,
    calendar: Calendar,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job that updates a table from files in a landing directory."""
    static_feeds = read_feeds(spark, feeds)
    streaming_job = {
        "fact": lambda: jobs.FactLoadStream(
            spark,
            output,
            staged_dimensions(static_feeds, calendar, keys_only=True),
            calendar,
        ),
        "daily-sales": lambda: jobs.DailySalesStream(
            spark, output, stores(static_feeds.stores), calendar
        ),
        "quality": lambda: jobs.QualityMonitor(
            spark, output, static_feeds.customers, calendar
        ),
        "tiers": lambda: jobs.CurrentTierStream(spark, output),
    }[job]()
    streaming_job.start(landing, interval).awaitTermination()
    return streaming_job.read()


COMMANDS = (
    query,
    land_till,
    cleanse_till,
    build,
    strict_load,
    gated_load,
    catalog,
    strict_catalog,
    increment,
    reload,
    compact,
    nightly,
    suite,
    summaries,
    dashboard,
    export,
    end_to_end,
    stream,
)


def _calendar(text: str) -> Calendar:
    first_day, last_day = text.split(":")
    return Calendar(date.fromisoformat(first_day), date.fromisoformat(last_day))


def _option_specs() -> dict[str, dict[str, object]]:
    today = date.today()
    return {
        "name": {
            "choices": registry.queries(),
            "metavar": "NAME",
            "help": "a query from the list command",
        },
        "sql": {"help": "a query over fact_sales and the five dim_ tables"},
        "fact": {
            "help": "the fact's folder: WAREHOUSE/facts/fact_sales, or OUTPUT/table of the fact stream"
        },
        "small_mb": {
            "type": int,
            "help": "files below this size are merged (default %(default)s)",
        },
        "job": {"choices": ("fact", "daily-sales", "quality", "tiers")},
        "feeds": {"help": "folder with the feeds, as <name>.parquet or <name>.csv"},
        "warehouse": {"help": "the warehouse's folder"},
        "output": {"help": "folder for this job's output"},
        "landing": {"help": "folder in which Parquet files arrive"},
        "save_to": {"help": "a new folder for the whole result, as Parquet"},
        "formats": {"nargs": "+", "choices": FORMATS},
        "prefix": {"help": "text to put before the four database names"},
        "batches": {"nargs": "+", "help": "batch ids like BATCH_2024-10"},
        "tolerance": {
            "type": Decimal,
            "help": "share of the rows that may fail a check (default %(default)s)",
        },
        "interval": {
            "help": "keep running and look for files this often, like '1 minute'"
        },
        "calendar": {
            "type": _calendar,
            "default": DEFAULT_CALENDAR,
            "help": "first and last day, as DATE:DATE",
        },
        "run_date": {
            "type": date.fromisoformat,
            "default": today,
            "help": "default: today",
        },
        "through": {
            "type": date.fromisoformat,
            "default": today - timedelta(days=1),
            "help": "last load date to take; no more rows may arrive for it (default: yesterday)",
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail star-schema warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    option_specs = _option_specs()
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (default 20)"
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            default = (
                {}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            settings = option_specs[parameter.name] | default
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, required="default" not in settings, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in registry.queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return 0

    num_rows = options.pop("show")
    if (
        "through" in options
        and options["through"] > (calendar := options["calendar"]).last_day
    ):
        warning = f"Sales after {calendar.last_day} will be booked on {calendar.first_day}; extend --calendar"
        print(warning, file=sys.stderr)
    try:
        command(start_session(), **options).show(num_rows, truncate=False)
    except UsageError as error:
        _build_parser().error(str(error))
    except QualityGateError as gate_error:
        gate_error.verdicts.show(truncate=False)
        print(gate_error, file=sys.stderr)
        return EXIT_GATE_FAILED
    return 0
