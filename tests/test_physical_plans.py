"""Tests for physical plan properties that affect scalability but are not visible in results on small data."""

import re

import pytest

from tests.rows import explain_plan, shuffle_write_counts
from tillhouse import registry
from tillhouse.models.forecast import monthly_revenue
from tillhouse.plans.incremental import keep_earliest_arrivals
from tillhouse.plans.reports import refresh_dashboard
from tillhouse.sources.feeds import read_feeds
from tillhouse.warehouse.star import read_feed_star, build_staged_star
from tillhouse.warehouse.storage import write_star

QUERIES = registry.queries()

# Fully lazy queries: the returned plan covers the entire computation.
LAZY_QUERIES = [
    "category_quarter_revenue",
    "customer_segments",
    "executive_kpis",
    "monthly_revenue_bands",
    "promotion_lift_by_category",
    "store_geo_rollup",
    "dq_foreign_keys",
    "staging_profile",
    "load_reconciliation",
    "fact_point_in_time",
    "late_change_restatement",
]


@pytest.fixture
def plan(spark, small_dir, capsys):
    return lambda name, session=spark: explain_plan(
        QUERIES[name](session, small_dir), capsys
    )


def sales_scans(plan):
    return [node for node in plan.split("\n\n") if "stg_sales.parquet" in node]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udfs_or_keyless_joins(plan, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan(name))


def test_report_uses_column_pruning_and_predicate_pushdown(plan):
    [scan] = sales_scans(plan("category_yoy"))
    assert (
        "struct<sale_date:date,src_product_id:bigint,gross_revenue:decimal(14,2),gross_profit:decimal(14,2),"
        in scan
    )
    assert "EqualTo(return_flag,0)" in scan


@pytest.mark.parametrize(
    "name",
    ["store_rank_in_region", "store_geo_rollup", "staging_profile", "dq_null_counts"],
)
def test_sales_are_scanned_once(plan, name):
    assert len(sales_scans(plan(name))) == 1


def test_dimension_too_large_to_broadcast_uses_salted_join(plan, shuffling_spark):
    salted_shuffle_pattern = r"hashpartitioning\(src_customer_id#\d+L, _salt"
    assert re.search(salted_shuffle_pattern, plan("customer_segments", shuffling_spark))
    assert not re.search(salted_shuffle_pattern, plan("customer_segments"))


@pytest.mark.parametrize("name", ["executive_kpis", "yearly_performance"])
def test_customer_count_does_not_shuffle_sales_by_customer(plan, shuffling_spark, name):
    assert "hashpartitioning(src_" not in plan(name, shuffling_spark)


def test_model_date_filters_are_pushed_down_through_salted_join(
    plan, shuffling_spark, small_dir, capsys
):
    [return_risk_scan] = sales_scans(plan("return_risk_model", shuffling_spark))
    [revenue_scan] = sales_scans(
        explain_plan(
            monthly_revenue(read_feed_star(shuffling_spark, small_dir), 2024, 2024),
            capsys,
        )
    )
    assert all(
        "GreaterThanOrEqual(sale_date,2024-01-01)" in scan
        for scan in (return_risk_scan, revenue_scan)
    )


@pytest.mark.parametrize(
    "name", ["table_inventory", "dq_key_constraints", "fact_quality_scorecard"]
)
def test_counts_and_checks_avoid_salted_joins(plan, shuffling_spark, name):
    assert "_salt" not in plan(name, shuffling_spark)


def test_dashboard_refresh_shuffles_fact_once_per_large_dimension(
    shuffling_spark, small_dir, folder
):
    def fake_fits_broadcast(df):
        return df.columns[0] not in ("customer_key", "product_key")

    star = write_star(build_staged_star(read_feeds(shuffling_spark, small_dir)), folder)
    with pytest.MonkeyPatch.context() as patch:
        for module in ("operators.joins", "warehouse.star"):
            patch.setattr(f"tillhouse.{module}.fits_broadcast", fake_fits_broadcast)
        shuffle_counts = shuffle_write_counts(
            shuffling_spark,
            lambda: refresh_dashboard(shuffling_spark, folder, f"{folder}/out"),
        )
    net_sales_count = star.sales(net=True).count()
    assert sum(row_count >= net_sales_count for row_count in shuffle_counts) == 2


def test_partial_deduplication_runs_before_shuffle(plan):
    assert re.search(r"row_number\(\), 1, Partial", plan("fact_sales_strict"))


def test_anti_join_reuses_deduplication_shuffle(shuffling_spark, small_dir, capsys):
    deduplicated = keep_earliest_arrivals(read_feeds(shuffling_spark, small_dir).sales)
    new_sales = deduplicated.join(
        shuffling_spark.range(1000).toDF("src_txn_id"), "src_txn_id", "left_anti"
    )
    operators = re.findall(
        "SortMergeJoin|WindowGroupLimit|Exchange",
        explain_plan(new_sales, capsys).split("\n\n")[0],
    )
    assert operators == [
        "SortMergeJoin",
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
        "Exchange",
    ]


@pytest.mark.parametrize(
    "name", ["dim_customer_clean", "fact_sales_defaulted", "fact_point_in_time"]
)
def test_large_results_avoid_single_partition_exchange(plan, name):
    assert "SinglePartition" not in plan(name)


def test_scd_history_windows_share_one_shuffle(plan):
    assert (
        len(
            re.findall(
                r"hashpartitioning\(customer_id#\d+L, \d+\)",
                plan("scd_version_history"),
            )
        )
        == 1
    )
