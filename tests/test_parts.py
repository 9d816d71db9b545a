"""Tests that loads shuffle full sales rows once into bounded partitions, with results independent of partitioning."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.rows import (
    row_multiset,
    make_feeds,
    explain_plan,
    shuffle_write_counts,
    collect_task_metrics,
    values,
    write_feeds,
)
from tillhouse.operators import parts as day_parts
from tillhouse.operators.parts import PARTITION_COL
from tillhouse.plans import queries, reports
from tillhouse.plans.full_build import build_warehouse
from tillhouse.plans.incremental import IncrementalFact, load_increment
from tillhouse.plans.nightly import LiveWarehouse, NightlyRefresh
from tillhouse.plans.strict_load import run_strict_catalog_load, run_strict_load
from tillhouse.quality import checks
from tillhouse.schemas import FACT_SALES
from tillhouse.sources.csv import read_csv
from tillhouse.sources.feeds import read_feeds
from tillhouse.streaming.jobs import FactLoadStream
from tillhouse.warehouse import facts
from tillhouse.warehouse.dimensions import clean_dimensions, staged_dimensions
from tillhouse.warehouse.storage import FORMATS, read_star, table_path

RUN_DATE = date(2025, 3, 1)


@pytest.fixture(autouse=True)
def large_customers_and_products(monkeypatch):
    def fake_fits_broadcast(df):
        return {"customer_key", "product_key"}.isdisjoint(df.columns)

    for module in ("operators.joins", "operators.parts", "warehouse.star"):
        monkeypatch.setattr(f"tillhouse.{module}.fits_broadcast", fake_fits_broadcast)


@pytest.fixture
def tiny_parts(monkeypatch):
    monkeypatch.setattr(day_parts, "MAX_PART_ROWS", 40)


@pytest.fixture
def sale_shuffles(monkeypatch):
    """Record shuffles of full sales rows from the physical plan of every Parquet and catalog write."""
    shuffles = []

    def record_shuffles(write_method):
        def wrapper(writer, *args, **kwargs):
            df = writer._df
            plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
            shuffles.extend(
                re.findall(
                    r"\) Exchange\nInput .*payment_method.*\nArguments: (\w+)", plan
                )
            )
            return write_method(writer, *args, **kwargs)

        return wrapper

    for method_name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            record_shuffles(getattr(DataFrameWriter, method_name)),
        )
    return shuffles


def test_skewed_date_is_split_across_partitions_without_losing_rows(spark, tiny_parts):
    low_volume_sales = [{"sale_date": f"2024-04-{day:02d}"} for day in range(1, 31)] * 4
    sales_df = make_feeds(
        spark,
        stg_sales=[
            *[{}] * 400,
            *low_volume_sales,
            {"sale_date": None, "src_txn_id": None},
        ],
    ).sales
    partitioned_df = facts.partition_sales_by_date(sales_df).rows
    assert row_multiset(partitioned_df.drop(PARTITION_COL)) == row_multiset(sales_df)
    assert (
        max(values(partitioned_df.groupBy(F.spark_partition_id()).count(), "count"))
        <= 60
    )


def test_partitioned_deduplication_and_key_lookup_match_plain_joins(
    shuffling_spark, odd_dir, folder, tiny_parts
):
    feeds = read_feeds(shuffling_spark, odd_dir)
    dimensions = staged_dimensions(feeds, keys_only=True)
    partitions = facts.partition_sales_by_date(feeds.sales)
    expected_df = facts.with_keys(facts.keep_earliest_arrivals(feeds.sales), dimensions)
    actual_df = facts.with_keys(
        IncrementalFact(shuffling_spark, folder).new_sales(partitions),
        dimensions,
        parts=partitions,
    )
    assert row_multiset(actual_df.select(*expected_df.columns)) == row_multiset(
        expected_df
    )


def test_nightly_refresh_shuffles_sales_once_to_stage_and_once_to_load(
    shuffling_spark, folder, sale_shuffles
):
    warehouse = LiveWarehouse(shuffling_spark, folder)
    NightlyRefresh(make_feeds(shuffling_spark), warehouse, RUN_DATE).run(
        stop_after="load_sales"
    )
    assert values(
        warehouse.fact.read(), "sales_key", "customer_key", "product_key"
    ) == [(1, 1, 1)]
    assert len(sale_shuffles) == 2


def test_full_build_shuffles_sales_once_and_writes_gzipped_csv(
    shuffling_spark, folder, sale_shuffles
):
    build_warehouse(
        make_feeds(shuffling_spark, stg_sales=[{}, {"channel": 'a,"b"\nc'}]),
        folder,
        FORMATS,
    )
    assert len(sale_shuffles) == 1
    for table in ("stg_sales", "fact_sales"):
        assert {
            file.suffix
            for file in Path(table_path(folder, table, "csv")).glob("part-*")
        } == {".gz"}
    csv_df = read_csv(
        shuffling_spark, table_path(folder, "fact_sales", "csv"), FACT_SALES
    )
    assert csv_df.count() == 2 and row_multiset(csv_df) == row_multiset(
        read_star(shuffling_spark, folder).fact
    )


def test_fact_stream_shuffles_micro_batch_once(shuffling_spark, folder):
    feeds = make_feeds(shuffling_spark, stg_sales=[*[{}] * 500, {"src_txn_id": 1}])
    job = FactLoadStream(
        shuffling_spark, folder, staged_dimensions(feeds, keys_only=True)
    )
    shuffle_counts = shuffle_write_counts(
        shuffling_spark, lambda: job.write_batch(feeds.sales, 0)
    )
    assert job.read().count() == 500
    assert sum(row_count >= 500 for row_count in shuffle_counts) == 1


def test_analytics_suite_colocates_sales_by_date(
    shuffling_spark, folder, sale_shuffles, monkeypatch
):
    def get_date_file_pairs(star):
        enriched_df = star.sales("category", "loyalty_tier")
        return enriched_df.select(
            "date_key", F.input_file_name().alias("file")
        ).distinct()

    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(
        reports,
        "standing_questions",
        lambda history, scorecard: {"days": get_date_file_pairs},
    )
    feeds = make_feeds(
        session,
        stg_sales=[{"src_product_id": n} for n in range(1, 51)],
        stg_products=[{}] * 50,
    )
    assert values(reports.run_analytics_suite(feeds, folder), "row_count") == [1]
    assert len(sale_shuffles) == 1


def test_catalog_load_sorts_full_sales_rows_only_within_partitions(
    spark, folder, sale_shuffles
):
    feeds = make_feeds(
        spark, stg_sales=[{}, {"src_txn_id": 1, "sale_date": "2021-01-01"}]
    )
    run_strict_catalog_load(feeds, folder, RUN_DATE, prefix="parts_")
    assert values(spark.table("parts_facts.fact_sales"), "sale_date") == ["2021-01-01"]
    assert sale_shuffles == ["shufflepartitionidpassthrough"]


def test_strict_load_keeps_earliest_valid_record_across_partitions(
    spark, folder, sale_shuffles, tiny_parts
):
    orphan_sale = {
        "src_txn_id": 1,
        "sale_date": "2021-01-01",
        "etl_load_date": "2021-01-02",
        "src_product_id": 9,
    }
    undated_arrival = {
        "src_txn_id": 2,
        "sale_date": "2021-01-01",
        "etl_load_date": None,
    }
    earlier_arrival = {
        "src_txn_id": 3,
        "sale_date": "2024-12-01",
        "etl_load_date": "2024-01-01",
    }
    run_strict_load(
        make_feeds(
            spark,
            stg_sales=[*[{}] * 100, orphan_sale, undated_arrival, earlier_arrival],
        ),
        folder,
        RUN_DATE,
    )
    loaded_rows = values(read_star(spark, folder).fact, "sales_key", "sale_date")
    assert sorted(loaded_rows) == [
        (n, "2024-12-01" if n == 3 else "2024-03-15") for n in range(1, 101)
    ]
    assert len(sale_shuffles) == 1


def test_duplicate_check_bounds_shuffle_reads_per_task(spark, tmp_path, tiny_parts):
    sales_df = read_feeds(
        spark, write_feeds(tmp_path, stg_sales=[*[{}] * 600, {"src_txn_id": 7}])
    ).sales
    duplicates = []
    task_metrics = collect_task_metrics(
        spark, lambda: duplicates.extend(values(checks.duplicate_keys(sales_df)))
    )
    assert duplicates == [(7, 2)]
    records_read = [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for _, metrics in task_metrics
    ]
    assert max(records_read) <= 4 * day_parts.MAX_PART_ROWS


def test_strict_load_does_not_broadcast_large_dimensions_despite_small_file_size(
    spark, tmp_path, capsys
):
    feeds = read_feeds(
        spark, write_feeds(tmp_path, stg_sales=[{}, {"src_customer_id": 2}])
    )
    fact_df = facts.build_strict_fact(
        feeds.sales, clean_dimensions(feeds, RUN_DATE), RUN_DATE
    )
    for result_df in (fact_df, checks.orphan_sales(feeds.sales, feeds.customers)):
        assert len(result_df.collect()) == 1
        assert not re.search(
            r"\) BroadcastExchange\nInput .*(customer|product)_id",
            explain_plan(result_df, capsys),
        )


def test_duplicate_check_counts_all_occurrences_across_partitions(
    spark, tiny_parts, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.skew._PROBE_FRACTION", 1.0)
    # The first of eight partitions contains only the hot key. The others each have one hot-key row and one null.
    id_expr = "CASE WHEN id < 50 OR id % 50 = 0 THEN 0 WHEN id % 50 = 1 THEN NULL WHEN id = 399 THEN 52 ELSE id END"
    sales_df = spark.range(0, 400, 1, 8).selectExpr(f"{id_expr} AS src_txn_id")
    assert row_multiset(checks.duplicate_keys(sales_df)) == row_multiset(
        [(0, 57), (None, 7), (52, 2)]
    )


def test_each_load_and_compaction_shuffles_sales_once(
    shuffling_spark, tmp_path, sale_shuffles
):
    feed_dir = write_feeds(tmp_path, stg_sales=[{}, {"etl_load_date": "2025-01-05"}])
    report_df = queries.fact_compaction(shuffling_spark, feed_dir)
    assert values(report_df, "loads", "row_count", "files_before", "files_after") == [
        (2, 2, 2, 1)
    ]
    assert len(sale_shuffles) == 3


def test_incremental_load_shuffles_sales_once(shuffling_spark, folder, sale_shuffles):
    feeds = make_feeds(
        shuffling_spark,
        stg_sales=[{"quantity": 2}, {"src_txn_id": 1}, {"sale_date": None}],
    )
    load_increment(
        feeds.sales, staged_dimensions(feeds, keys_only=True), folder, RUN_DATE
    )
    assert sorted(
        values(IncrementalFact(shuffling_spark, folder).read(), "sales_key", "quantity")
    ) == [(1, 1), (3, 1)]
    assert len(sale_shuffles) == 1
