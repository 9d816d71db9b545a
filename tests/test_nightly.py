from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.rows import row_multiset, make_feeds, shuffle_write_counts, values
from tests.stops import stopped_before_publishing
from tillhouse.analytics.customers import customer_segments
from tillhouse.analytics.kpis import executive_kpis
from tillhouse.functions.dates import DEFAULT_CALENDAR
from tillhouse.plans import queries
from tillhouse.plans.audit import AuditLog
from tillhouse.plans.nightly import LiveWarehouse, NightlyRefresh
from tillhouse.plans.strict_load import QualityGateError
from tillhouse.sources.feeds import read_feeds
from tillhouse.staging.till import cleanse_lines
from tillhouse.warehouse import dimensions as dims
from tillhouse.warehouse.facts import with_fact_columns
from tillhouse.warehouse.history import build_tier_history

FIRST_NIGHT = date(2024, 3, 16)
SECOND_NIGHT = date(2024, 3, 17)


def make_till_line(file_suffix, txn_id):
    line = f" {txn_id} ,15/03/2024,10:00:00,1,1,1,No Promotion,1,100,0,100,75,25,Cash,Web,0,2024-03-16\r"
    return {"file_name": f"till_{file_suffix}.csv", "raw_line": line.encode()}


def read_audit_rows(spark, warehouse_dir):
    audit_df = AuditLog(spark, warehouse_dir).read()
    return values(audit_df, "run_date", "records_extracted", "records_loaded", "status")


def test_nightly_refresh_resumes_after_failure_at_each_write_stage(spark, folder):
    second_day = {"etl_load_date": SECOND_NIGHT}
    feeds = make_feeds(
        spark,
        stg_sales=[
            {"src_txn_id": 1},
            second_day | {"src_txn_id": 1},
            second_day
            | {"src_txn_id": 2, "sale_date": "2024-03-17", "src_product_id": 0},
            second_day
            | {"src_txn_id": 3, "sale_date": "2024-03-15", "src_product_id": 99},
        ],
        stg_products=[{}, second_day | {"src_product_id": 0}],
        stg_tier_changes=[
            second_day | {"loyalty_tier": "Gold", "effective_date": "2024-03-16"}
        ],
        pos_export_lines=[
            make_till_line(FIRST_NIGHT, 10),
            make_till_line(SECOND_NIGHT, 10),
            make_till_line(SECOND_NIGHT, 11),
        ],
    )
    warehouse = LiveWarehouse(spark, folder)
    NightlyRefresh(feeds, warehouse, FIRST_NIGHT).run()
    assert sorted(values(warehouse.fact.read(), "sales_key")) == [1, 10]

    for stage in [
        "merge_customer",
        "merge_dimensions",
        "repair_keys",
        "load_sales",
        "refresh_aggregates",
        "audit",
    ]:
        with stopped_before_publishing(f"stages/{stage}"):
            NightlyRefresh(feeds, warehouse, SECOND_NIGHT).run()
    stage_log_df = NightlyRefresh(feeds, warehouse, SECOND_NIGHT).run()
    assert values(stage_log_df, "attempt") == [1, 1, 1, 1, 2, 3, 4, 5, 6, 7]
    assert row_multiset(
        NightlyRefresh(feeds, warehouse, SECOND_NIGHT).run()
    ) == row_multiset(stage_log_df)

    enriched_df = warehouse.star().sales("loyalty_tier")
    assert sorted(values(enriched_df, "sales_key", "loyalty_tier", "product_key")) == [
        (1, "Silver", 1),
        (2, "Gold", 2),
        (3, "Silver", None),
        (10, "Silver", 1),
        (11, "Silver", 1),
    ]
    segments = values(
        customer_segments(warehouse.star()), "loyalty_tier", "age_group", "transactions"
    )
    assert segments == [("Silver", "35-44", 4), ("Gold", "35-44", 1)]
    daily_totals = values(
        warehouse.daily_sales.read(), "full_date", "transactions", "gross_revenue"
    )
    assert sorted(daily_totals) == [("2024-03-15", 4, 400), ("2024-03-17", 1, 100)]
    assert read_audit_rows(spark, folder) == [
        ("2024-03-16", 2, 2, "SUCCESS"),
        ("2024-03-17", 5, 3, "SUCCESS"),
    ]


def test_quality_gate_failure_loads_nothing_and_next_run_catches_up(spark, folder):
    feeds = make_feeds(
        spark,
        stg_customers=[{"etl_load_date": SECOND_NIGHT}],
        pos_export_lines=[make_till_line("x", 10)],
    )
    warehouse = LiveWarehouse(spark, folder)
    failed_refresh = NightlyRefresh(feeds, warehouse, FIRST_NIGHT)
    with pytest.raises(QualityGateError, match="orphan_sales"):
        failed_refresh.run()
    assert values(failed_refresh.log().filter("status = 'FAILED'"), "stage") == ["gate"]
    assert warehouse.last_night is None and warehouse.fact.read().isEmpty()

    NightlyRefresh(feeds, warehouse, SECOND_NIGHT).run()
    assert sorted(values(warehouse.fact.read(), "sales_key")) == [1, 10]
    assert read_audit_rows(spark, folder) == [
        ("2024-03-16", 2, 0, "FAILED"),
        ("2024-03-17", 2, 2, "SUCCESS"),
    ]


def test_malformed_file_is_quarantined_fails_quality_gate_and_loads_on_redelivery(
    spark, folder
):
    valid_lines = [make_till_line(FIRST_NIGHT, txn_id) for txn_id in range(10, 15)]
    # Corrupt the lines to simulate a till configured with the wrong delimiter.
    malformed_lines = [
        line | {"raw_line": line["raw_line"].replace(b",", b";")}
        for line in valid_lines
    ]
    warehouse = LiveWarehouse(spark, folder)
    with pytest.raises(QualityGateError, match="unreadable_till_lines"):
        NightlyRefresh(
            make_feeds(spark, pos_export_lines=malformed_lines), warehouse, FIRST_NIGHT
        ).run()
    assert sorted(
        map(bytes, values(warehouse.tills.quarantine.read(), "raw_line"))
    ) == [line["raw_line"] for line in malformed_lines]
    assert warehouse.tills.taken.read().isEmpty()

    other_lines = [make_till_line("other", txn_id) for txn_id in range(20, 30)]
    lines = [
        *malformed_lines,
        *valid_lines,
        *other_lines,
        malformed_lines[0] | {"file_name": "small.csv"},
    ]
    NightlyRefresh(
        make_feeds(spark, pos_export_lines=lines), warehouse, FIRST_NIGHT
    ).run()
    assert sorted(values(warehouse.fact.read(), "sales_key")) == [
        1,
        *range(10, 15),
        *range(20, 30),
    ]
    assert warehouse.tills.quarantine.read().count() == 6
    assert "small.csv" not in values(warehouse.tills.taken.read(), "file_name")
    assert read_audit_rows(spark, folder) == [
        ("2024-03-16", 6, 0, "FAILED"),
        ("2024-03-16", 22, 16, "PARTIAL"),
    ]
    with pytest.raises(ValueError, match="never finished"):
        NightlyRefresh(make_feeds(spark), warehouse, date(2024, 3, 15)).run()


def test_till_ingestion_respects_arrival_dates_and_reads_appended_lines(spark, folder):
    lines = [
        make_till_line(FIRST_NIGHT, 10),
        make_till_line("2024-03-01", 11),
        make_till_line(FIRST_NIGHT, 12),
    ]
    arrival_log = [{"file_name": "till_2024-03-01.csv", "arrival_date": SECOND_NIGHT}]
    tills = LiveWarehouse(spark, folder).tills
    for run_date, export_lines, expected_ids in [
        (FIRST_NIGHT, lines[:2], [10]),
        (SECOND_NIGHT, lines, [11, 12]),
    ]:
        feeds = make_feeds(
            spark, pos_export_lines=export_lines, pos_file_arrivals=arrival_log
        )
        batch = tills.screen(feeds, run_date, f"{folder}/{run_date}")
        assert sorted(values(batch.lines, "src_txn_id")) == expected_ids
        tills.close(batch, run_date)


def test_quality_gate_fails_on_conflicting_duplicates_and_ignores_exact_duplicates(
    spark, folder
):
    feeds = make_feeds(
        spark,
        stg_sales=[{"src_txn_id": 1, "quantity": quantity} for quantity in range(50)]
        * 2,
    )
    with pytest.raises(QualityGateError) as exc_info:
        NightlyRefresh(feeds, LiveWarehouse(spark, folder), FIRST_NIGHT).run()
    failed_checks_df = exc_info.value.verdicts.filter("NOT passed")
    assert values(failed_checks_df, "check_name", "violations", "rows_checked") == [
        ("duplicate_txn_id", 49, 50)
    ]


def test_late_arriving_dimensions_and_tier_changes_update_fact_keys_after_failure(
    spark, folder
):
    late_arrival = {"etl_load_date": SECOND_NIGHT}
    feeds = make_feeds(
        spark,
        stg_sales=[
            {"sale_date": "2022-01-01"},
            {"sale_date": "2023-01-01", "src_product_id": 2},
            {},
        ],
        stg_products=[{}, late_arrival | {"src_product_id": 2}],
        stg_tier_changes=[
            late_arrival | {"loyalty_tier": "Gold", "effective_date": "2024-01-01"}
        ],
    )
    warehouse = LiveWarehouse(spark, folder)
    NightlyRefresh(feeds, warehouse, FIRST_NIGHT).run()
    rows_before = row_multiset(warehouse.fact.read())
    files_before = set(warehouse.fact.read().inputFiles())
    with stopped_before_publishing("fact_sales/versions"):
        NightlyRefresh(feeds, warehouse, SECOND_NIGHT).run()
    assert row_multiset(warehouse.fact.read()) == rows_before

    NightlyRefresh(feeds, warehouse, SECOND_NIGHT).run(stop_after="repair_keys")
    enriched_rows = values(
        warehouse.star().sales("loyalty_tier"),
        "sales_key",
        "loyalty_tier",
        "product_key",
    )
    assert sorted(enriched_rows) == [(1, "Silver", 1), (2, "Silver", 2), (3, "Gold", 1)]
    assert len(files_before & set(warehouse.fact.read().inputFiles())) == 1
    assert values(executive_kpis(warehouse.star()), "unique_customers") == [1]


def test_key_repair_shuffles_unaffected_rows_only_for_file_rewrite(
    shuffling_spark, folder
):
    feeds = make_feeds(shuffling_spark, stg_sales=[{}] * 500)
    warehouse = LiveWarehouse(shuffling_spark, folder)
    key_exprs = {
        dimension.key: F.expr("IF(sales_key = 7, NULL, 1L)")
        for dimension in dims.SOURCE_DIMENSIONS
    }
    warehouse.fact.append(
        with_fact_columns(feeds.sales).withColumns(key_exprs), FIRST_NIGHT
    )
    warehouse.members[dims.PRODUCT].merge(
        dims.staged_members(feeds, dims.PRODUCT, DEFAULT_CALENDAR)
    )

    shuffle_counts = shuffle_write_counts(
        shuffling_spark, lambda: warehouse.repair_keys(feeds.customers.limit(0))
    )
    assert [row_count for row_count in shuffle_counts if row_count > 20] == [500]
    assert values(warehouse.fact.read(), "product_key") == [1] * 500


def test_nightly_replay_loads_transactions_exactly_once_with_consistent_dimension_keys(
    spark, small_dir, folder, monkeypatch
):
    monkeypatch.setattr(queries, "new_folder", lambda *_: folder)
    stage_log_df = queries.nightly_warehouse_refresh(spark, small_dir)
    feeds = read_feeds(spark, small_dir)
    txn_ids = {
        *values(feeds.sales, "src_txn_id"),
        *values(cleanse_lines(feeds.till_lines), "src_txn_id"),
    } - {None}
    assert values(stage_log_df, "status") == ["SUCCESS"] * 20
    assert sum(
        values(stage_log_df.filter("stage = 'load_sales'"), "result_rows")
    ) == len(txn_ids)
    *_, version_count = values(
        stage_log_df.filter("stage = 'merge_customer_history'"), "result_rows"
    )
    assert (
        version_count == build_tier_history(feeds.customers, feeds.tier_changes).count()
    )

    warehouse = LiveWarehouse(spark, folder)
    product_ids = set(values(feeds.products, "src_product_id")) - {None}
    versions_by_customer = (
        warehouse.tiers.read().groupBy("customer_id").agg(F.collect_list(F.struct("*")))
    )
    versions_by_customer = dict(versions_by_customer.collect())
    for sale in warehouse.fact.read().collect():
        versions = (
            versions_by_customer.get(sale.src_customer_id, []) if sale.sale_date else []
        )
        valid_keys = [
            version.customer_key
            for version in versions
            if version.scd_start_date <= sale.sale_date < version.scd_end_date
        ]
        assert [sale.customer_key] == (valid_keys or [None])
        assert (sale.product_key is not None) == (sale.src_product_id in product_ids)
