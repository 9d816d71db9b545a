"""Tests for incremental load jobs: late-arriving data, idempotent reruns and recovery from mid-load failures."""

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import row_multiset, make_feeds, values
from tests.stops import stopped_before_publishing
from tillhouse.plans import queries
from tillhouse.plans.audit import AuditLog
from tillhouse.plans.batch_reload import reload_batches
from tillhouse.plans.compaction import compact_fact
from tillhouse.plans.customer_history import CustomerHistory
from tillhouse.plans.daily_summary import DailySummary
from tillhouse.plans.incremental import IncrementalFact, load_increment
from tillhouse.plans.upserts import SalesUpsertTable, Scd1Dimension
from tillhouse.schemas import DIM_PRODUCT
from tillhouse.sources.feeds import read_feeds
from tillhouse.warehouse.dimensions import PRODUCT, staged_dimensions, staged_products
from tillhouse.warehouse.facts import build_fact_with_default_keys, with_fact_columns
from tillhouse.warehouse.history import build_tier_history
from tillhouse.warehouse.star import build_staged_star
from tillhouse.warehouse.storage import (
    FORMATS,
    read_fact,
    read_star_inferred,
    table_path,
    write_star,
    write_table,
)


@pytest.fixture(scope="module")
def dimensions(spark):
    return staged_dimensions(make_feeds(spark), keys_only=True)


def make_sales(spark, *overrides):
    return make_feeds(spark, stg_sales=overrides).sales


def read_audit_counts(spark, warehouse_dir):
    audit_df = AuditLog(spark, warehouse_dir).read()
    return values(audit_df, "records_extracted", "records_loaded", "records_rejected")


@pytest.mark.parametrize(
    "stop_at", ["loaded_ids/versions", "fact_sales/versions", "etl_audit_log"]
)
def test_incremental_load_writes_late_sales_exactly_once_after_failure(
    spark, dimensions, folder, stop_at
):
    late_arrival = {"etl_load_date": "2024-04-02"}
    sales_df = make_sales(
        spark,
        {"src_txn_id": 1},
        late_arrival | {"src_txn_id": 1, "quantity": 9},
        late_arrival | {"src_txn_id": 2, "sale_date": "2021-01-01"},
        late_arrival | {"src_txn_id": None},
        {"src_txn_id": 3, "etl_load_date": "2024-05-01"},
    )
    load_increment(sales_df, dimensions, folder, date(2024, 3, 31))
    fact = IncrementalFact(spark, folder)
    fact.table.compact()
    with stopped_before_publishing(stop_at):
        load_increment(sales_df, dimensions, folder, date(2024, 4, 30))
    for _ in range(2):
        load_increment(sales_df, dimensions, folder, date(2024, 4, 30))

    assert sorted(values(fact.read(), "sales_key", "quantity", "run_no")) == [
        (1, 1, 1),
        (2, 1, 2),
    ]
    assert fact.mark == date(2024, 4, 30)
    assert read_audit_counts(spark, folder) == [(1, 1, 0), (3, 1, 2)]


def test_reload_overwrites_or_clears_only_requested_batches(spark, dimensions, folder):
    january, february, march = (
        {"sale_date": f"2024-0{month}-10"} for month in (1, 2, 3)
    )
    initial_df = write_table(
        build_fact_with_default_keys(
            make_sales(spark, january, february, march), dimensions
        ),
        folder,
        "fact_sales",
    )
    [january_file] = [
        path for path in initial_df.inputFiles() if "BATCH_2024-01" in path
    ]
    reload_args = (
        make_sales(spark, january, january, march, march),
        dimensions,
        folder,
    )

    report_df = reload_batches(
        *reload_args, ["BATCH_2024-02", "BATCH_2024-03"], date(2024, 4, 1)
    )
    assert row_multiset(report_df) == row_multiset(
        [
            ("BATCH_2024-01", False, 1, 1, 100, 100),
            ("BATCH_2024-03", True, 1, 2, 100, 200),
        ]
    )
    first_reload_rows = row_multiset(read_fact(spark, table_path(folder, "fact_sales")))
    with stopped_before_publishing("etl_audit_log"):
        reload_batches(
            *reload_args, ["BATCH_2024-02", "BATCH_2024-03"], date(2024, 4, 2)
        )
    reload_batches(*reload_args, ["BATCH_2024-02", "BATCH_2024-03"], date(2024, 4, 2))
    second_reload_df = read_fact(spark, table_path(folder, "fact_sales"))
    assert row_multiset(second_reload_df) == first_reload_rows
    assert january_file in second_reload_df.inputFiles()
    assert read_audit_counts(spark, folder) == [(2, 2, 0)] * 2


def test_reload_invalidates_stale_csv_fact(spark, dimensions, folder):
    write_star(build_staged_star(make_feeds(spark)), folder, FORMATS)
    reload_args = (
        make_sales(spark, {}, {}, {}),
        dimensions,
        folder,
        ["BATCH_2024-03"],
        date(2024, 4, 1),
    )
    with stopped_before_publishing("finished"):
        reload_batches(*reload_args)
    with pytest.raises(FileNotFoundError, match="no star as csv"):
        read_star_inferred(spark, folder)
    reload_batches(*reload_args)
    assert read_star_inferred(spark, folder).fact.count() == 3


def test_compaction_rewrites_only_fragmented_batches_and_recovers_from_failure(
    spark, dimensions, folder
):
    sales_df = make_sales(
        spark,
        {"sale_date": "2021-01-01"},
        *({"etl_load_date": f"2024-03-{day}"} for day in (16, 17, 18)),
    )
    fact = IncrementalFact(spark, folder)
    fact_dir = f"{folder}/facts/fact_sales"
    for day in (16, 17):
        load_increment(sales_df, dimensions, folder, date(2024, 3, day))
    rows_before = row_multiset(fact.read())
    january_files = fact.table.read(["BATCH_2021-01"]).inputFiles()
    with stopped_before_publishing("versions"):
        compact_fact(spark, fact_dir)
    assert values(compact_fact(spark, fact_dir, small_bytes=1), "files_after") == [1, 2]
    assert values(compact_fact(spark, fact_dir)) == [
        ("BATCH_2021-01", 1, 1),
        ("BATCH_2024-03", 2, 1),
    ]
    assert (
        row_multiset(fact.read()) == rows_before
        and fact.table.read(["BATCH_2021-01"]).inputFiles() == january_files
    )

    changes_before = fact.table.changes
    compact_fact(spark, fact_dir)
    assert fact.table.changes == changes_before
    load_increment(sales_df, dimensions, folder, date(2024, 3, 18))
    assert sorted(values(fact.read(), "sales_key")) == [1, 2, 3, 4]


def test_compaction_after_replay_preserves_row_count(spark, odd_dir):
    report_rows = queries.fact_compaction(spark, odd_dir).collect()
    assert (
        sum(batch.row_count for batch in report_rows)
        == read_feeds(spark, odd_dir).sales.count()
    )
    assert all(
        1 == batch.files_after <= batch.loads <= batch.files_before
        for batch in report_rows
    )


def test_upsert_appends_new_ids_and_rewrites_only_files_with_updates(
    either_spark, folder
):
    table = SalesUpsertTable(either_spark, folder)
    files_per_load = []
    correction = {"src_txn_id": 2, "quantity": 5, "etl_load_date": "2024-06-01"}
    for load_no, sale in enumerate(
        [{"src_txn_id": 1}, {"src_txn_id": 2}, correction], start=1
    ):
        table.merge(make_sales(either_spark, sale), load_no)
        files_per_load.append(set(table.read().inputFiles()))
    assert (
        files_per_load[0] < files_per_load[1]
        and files_per_load[1] & files_per_load[2] == files_per_load[0]
    )
    assert sorted(values(table.read(), "src_txn_id", "quantity")) == [(1, 1), (2, 5)]


def test_upsert_moves_corrected_sale_to_new_partition(spark, folder):
    table = SalesUpsertTable(spark, folder)
    initial_df = make_sales(
        spark, {"src_txn_id": 1}, {"src_txn_id": 2, "sale_date": "2023-01-01"}
    )
    updates_df = make_sales(
        spark,
        {"src_txn_id": 1, "sale_date": None, "etl_load_date": "2024-06-01"},
        {"src_txn_id": 3},
    )
    table.merge(initial_df, 1)
    rows_before = row_multiset(table.read())
    files_before = set(table.read().inputFiles())
    with stopped_before_publishing("versions"):
        table.merge(updates_df, 2)
    assert row_multiset(table.read()) == rows_before

    expected = [
        (1, "BATCH_", "updated"),
        (2, "BATCH_2023-01", "kept"),
        (3, "BATCH_2024-03", "inserted"),
    ]
    table.merge(updates_df, 2)
    assert len(files_before & set(table.read().inputFiles())) == 1
    for load_no, sales_df in [(2, updates_df), (1, initial_df)]:
        table.merge(sales_df, load_no)
        assert (
            sorted(values(table.read(), "src_txn_id", "etl_batch_id", "merge_action"))
            == expected
        )


def test_scd1_upsert_preserves_surrogate_keys(spark, folder):
    def make_products(*overrides):
        return staged_products(make_feeds(spark, stg_products=overrides).products)

    dimension = Scd1Dimension(spark, folder, PRODUCT, DIM_PRODUCT)
    dimension.merge(
        make_products(
            {"src_product_id": 30}, {"src_product_id": 20}, {"src_product_id": 40}
        )
    )
    updates_df = make_products(
        {"src_product_id": 30, "mrp": None},
        {"src_product_id": 10},
        {"src_product_id": 20},
    )
    files_before = set(dimension.read().inputFiles())
    dimension.merge(updates_df)
    assert files_before < set(dimension.read().inputFiles())
    assert sorted(
        values(dimension.read(), "product_key", "product_id", "mrp", "merge_action")
    ) == [
        (1, 20, 100, "unchanged"),
        (2, 30, None, "updated"),
        (3, 40, 100, "unchanged"),
        (4, 10, 100, "inserted"),
    ]
    merged_rows = row_multiset(dimension.read().drop("merge_action"))
    dimension.merge(updates_df)
    assert row_multiset(dimension.read().drop("merge_action")) == merged_rows
    dimension.merge(make_products({"src_product_id": 20, "mrp": 1}), by_feed_order=True)
    assert row_multiset(dimension.read().drop("merge_action")) == merged_rows


def test_incremental_scd2_merge_matches_full_rebuild(either_spark, odd_dir):
    merged_df = queries.scd2_apply(either_spark, odd_dir)
    feeds = read_feeds(either_spark, odd_dir)
    assert row_multiset(merged_df.drop("customer_key")) == row_multiset(
        build_tier_history(feeds.customers, feeds.tier_changes).drop("full_name")
    )
    keys = values(merged_df, "customer_key")
    assert len(set(keys) - {None}) == len(keys)


def test_late_tier_changes_split_void_and_restore_scd2_versions_with_stable_keys(
    spark, folder
):
    def make_tier_changes(*changes):
        rows = [
            {"feed_seq": feed_seq, "loyalty_tier": tier, "effective_date": day}
            for feed_seq, tier, day in changes
        ]
        return make_feeds(spark, stg_tier_changes=rows).tier_changes

    def read_versions():
        return sorted(
            values(history.read(), "scd_start_date", "loyalty_tier", "customer_key")
        )

    history = CustomerHistory(spark, folder)
    history.merge(
        make_feeds(spark).customers,
        make_tier_changes((1, "Gold", "2021-01-01"), (2, "Gold", "2023-01-01")),
    )
    late_changes_df = make_tier_changes(
        (3, "Gold", "2020-01-01"), (4, "Bronze", "2022-01-01")
    )
    with stopped_before_publishing("history/versions"):
        history.merge(tier_changes=late_changes_df)
    assert read_versions() == [("2019-01-01", "Silver", 1), ("2021-01-01", "Gold", 2)]

    reexported_df = make_feeds(
        spark, stg_customers=[{"registration_date": "2015-01-01"}]
    ).customers
    for customers_df in (None, reexported_df):
        history.merge(customers_df, late_changes_df)
        assert read_versions() == [
            ("2019-01-01", "Silver", 1),
            ("2020-01-01", "Gold", 3),
            ("2022-01-01", "Bronze", 4),
            ("2023-01-01", "Gold", 5),
        ]
    assert sorted(values(history.read(with_voided=True), "customer_key")) == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("stop_at", ["counted_ids/versions", "days/versions"])
def test_daily_summary_deduplicates_redelivered_transactions(spark, folder, stop_at):
    summary = DailySummary(spark, folder)
    summary.add(
        with_fact_columns(
            make_sales(
                spark, {"src_txn_id": 1}, {"src_txn_id": None, "sale_date": None}
            )
        ),
        1,
    )
    second_load_df = with_fact_columns(
        make_sales(spark, {"src_txn_id": 1}, {"src_txn_id": 2, "gross_profit": 55})
    )
    with stopped_before_publishing(stop_at):
        summary.add(second_load_df, 2)
    for _ in range(2):
        summary.add(second_load_df, 2)
    assert sorted(values(summary.read())) == [
        ("2020-01-01", 0, 1, 100, 25, 0, 25, 1),
        ("2024-03-15", 2, 3, 300, 105, 0, 35, 2),
    ]


def test_daily_summary_preserves_decimal_precision_for_extreme_margin(spark, folder):
    summary = DailySummary(spark, folder)
    summary.add(
        with_fact_columns(
            make_sales(
                spark, {"gross_revenue": "0.03", "gross_profit": "-99999999999.98"}
            )
        ),
        1,
    )
    assert values(summary.read(), "avg_margin_pct") == [Decimal("-333333333333266.67")]
