"""Tests for full loads of the star schema: persisted output, reporting and rerun behaviour."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.rows import row_multiset, connect_duckdb, make_feeds, values
from tillhouse import registry
from tillhouse.plans import queries
from tillhouse.plans.audit import AuditLog
from tillhouse.plans.catalog import Catalog
from tillhouse.plans.full_build import build_warehouse
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.strict_load import (
    QualityGateError,
    run_gated_load,
    run_strict_load,
)
from tillhouse.schemas import FACT_SALES
from tillhouse.sources.feeds import Feeds, read_feeds
from tillhouse.warehouse.storage import read_star

RUN_DATE = date(2025, 3, 1)
STATEMENTS = registry.load_duckdb_statements()


def expected(feed_dir, query_name):
    return row_multiset(connect_duckdb(feed_dir).sql(STATEMENTS[query_name]).fetchall())


def file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_rebuild_overwrites_existing_warehouse(spark, folder):
    build_warehouse(make_feeds(spark, stg_sales=[{}, {}, {}]), folder)
    report = build_warehouse(make_feeds(spark), folder)
    assert dict(values(report, "table_name", "row_count"))["stg_sales"] == 1
    assert read_star(spark, folder).fact.count() == 1


def test_strict_load_records_row_counts_in_audit_log(spark, odd_dir):
    [(*entry, duration)] = values(queries.strict_etl_run(spark, odd_dir))
    staged_count = read_feeds(spark, odd_dir).sales.count()
    loaded_count = expected(odd_dir, "fact_sales_strict").total()
    assert entry[:4] == [1, "BATCH_2025-03-01", "fact_sales", "2025-03-01"]
    assert entry[4:] == [
        staged_count,
        loaded_count,
        staged_count - loaded_count,
        "SUCCESS",
        None,
    ]
    assert duration >= 0


def test_strict_load_overwrites_warehouse_and_appends_to_audit_log(spark, folder):
    feeds = make_feeds(spark, stg_sales=[{}, {"gross_revenue": -1}])
    run_strict_load(feeds, folder, RUN_DATE)
    assert values(spark.read.parquet(f"{folder}/quality/negative_revenue.parquet")) == [
        (1,)
    ]
    run_strict_load(make_feeds(spark, stg_sales=[{"quantity": 0}]), folder, RUN_DATE)
    assert read_star(spark, folder).fact.count() == 0
    with pytest.raises(KeyError):
        run_strict_load(
            Feeds(spark, {"stg_sales": feeds.sales}.__getitem__), folder, RUN_DATE
        )

    log = AuditLog(spark, folder).read()
    assert values(log, "log_id", "records_loaded", "status", "error_message") == [
        (1, 1, "SUCCESS", None),
        (2, 0, "FAILED", None),
        (3, 0, "FAILED", "KeyError: 'stg_customers'"),
    ]


def test_gated_load_accepts_valid_feeds_and_leaves_tables_unchanged_on_failure(
    spark, folder
):
    assert all(
        values(run_gated_load(make_feeds(spark), folder, RUN_DATE), "load_allowed")
    )
    mtimes_before = file_mtimes(f"{folder}/facts") | file_mtimes(f"{folder}/dimensions")
    assert mtimes_before

    invalid_feeds = make_feeds(
        spark, stg_sales=[{}, {"gross_revenue": -1, "src_customer_id": 9}]
    )
    with pytest.raises(QualityGateError) as exc_info:
        run_gated_load(invalid_feeds, folder, RUN_DATE, Decimal("0.1"))
    assert (
        file_mtimes(f"{folder}/facts") | file_mtimes(f"{folder}/dimensions")
        == mtimes_before
    )
    assert row_multiset(exc_info.value.verdicts) == row_multiset(
        spark.read.parquet(f"{folder}/quality/gate.parquet")
    )
    assert values(AuditLog(spark, folder).read(), "status", "error_message") == [
        ("SUCCESS", None),
        ("FAILED", "Failed checks: negative_revenue, orphan_sales"),
    ]


def test_strict_load_populates_catalog_and_audit_log_table(spark, odd_dir):
    first, second = sorted(queries.strict_catalog_load(spark, odd_dir).collect())
    expected_rows = expected(odd_dir, "fact_sales_strict")
    assert (
        row_multiset(spark.table("facts.fact_sales").select(*FACT_SALES.names))
        == expected_rows
    )
    assert (first.batch_id, first.status, first.view_transactions) == (
        "BATCH_2024-01-01",
        "SUCCESS",
        None,
    )
    assert (
        0
        < first.records_loaded
        < second.records_loaded
        == second.view_transactions
        == expected_rows.total()
    )
    assert values(
        spark.sql("SELECT log_id FROM audit.etl_audit_log ORDER BY 1"), "log_id"
    ) == [1, 2]
    assert Catalog(spark).objects().count() == 13


def test_run_log_records_partial_runs_and_failures(spark, folder):
    log = RunLog(spark, folder)
    divisors = iter([0, 2])
    stages = {"first": lambda: 1, "second": lambda: 4 // next(divisors)}
    log.resume(stages, stop_after="first")
    with pytest.raises(ZeroDivisionError):
        log.resume(stages)
    log.resume(stages)
    assert row_multiset(log.read()) == row_multiset(
        [
            (1, "first", 1, "SUCCESS", 1),
            (2, "second", 2, "FAILED", None),
            (2, "second", 3, "SUCCESS", 2),
        ]
    )
    with pytest.raises(ValueError, match="Unknown stage"):
        log.resume(stages, stop_after="third")
