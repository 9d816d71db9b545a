"""Streaming tests. Each job is interrupted between writing and checkpointing a micro-batch, then restarted."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import row_multiset, make_feeds, shuffle_write_counts, values
from tillhouse.sources import versioned
from tillhouse.streaming import jobs
from tillhouse.warehouse.dimensions import staged_dimensions, stores


def run_with_restart(job, folder, first_batch, second_batch):
    landing_dir = f"{folder}/landing"
    first_batch.write.parquet(landing_dir)
    job.catch_up(landing_dir)
    second_batch.write.mode("append").parquet(landing_dir)
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(job, "write_batch", write_then_fail)
        job.catch_up(landing_dir)
    return job.catch_up(landing_dir)


def make_sales(spark, *overrides):
    return make_feeds(spark, stg_sales=overrides).sales


def test_fact_stream_deduplicates_retries_but_keeps_distinct_rows(spark, folder):
    sale = {"src_txn_id": 1}
    null_id_sale = {"src_txn_id": None, "sale_date": None}
    late_arrival = {"etl_load_date": "2026-01-01"}
    fact = run_with_restart(
        jobs.FactLoadStream(
            spark, folder, staged_dimensions(make_feeds(spark), keys_only=True)
        ),
        folder,
        make_sales(spark, sale, sale, null_id_sale),
        make_sales(
            spark,
            sale | late_arrival,
            null_id_sale | late_arrival,
            sale | {"src_store_id": 99},
        ),
    )
    assert row_multiset(fact.select("sales_key", "store_key")) == row_multiset(
        [(1, 1), (1, 1), (None, 1)]
    )


def test_daily_totals_are_updated_for_late_arriving_sales(spark, folder):
    totals = run_with_restart(
        jobs.DailySalesStream(spark, folder, stores(make_feeds(spark).stores)),
        folder,
        make_sales(
            spark,
            {"sale_date": "2020-06-01"},
            {"sale_date": "2024-12-31", "gross_revenue": None},
        ),
        make_sales(
            spark, {"sale_date": "2020-06-01", "src_store_id": None, "return_flag": 1}
        ),
    )
    assert row_multiset(totals) == row_multiset(
        [
            ("2020-06-01", "South", 2, 2, 200, 50, 1),
            ("2024-12-31", "South", 1, 1, None, 25, 0),
        ]
    )


def test_quality_monitor_aggregates_batches_by_load_date(spark, folder):
    scorecard = run_with_restart(
        jobs.QualityMonitor(
            spark, folder, make_feeds(spark, stg_customers=[{}, {}]).customers
        ),
        folder,
        make_sales(spark, {}, {"sale_date": "2019-01-01"}),
        make_sales(
            spark,
            {"src_customer_id": 9, "gross_revenue": -1, "sale_date": "2024-03-06"},
        ),
    )
    assert values(scorecard) == [("2024-03-16", 3, 0, 0, 0, 1, 1, 1, 10)]


def test_out_of_order_change_does_not_overwrite_current_tier(spark, folder):
    newer = {"feed_seq": 1, "loyalty_tier": "Gold", "effective_date": "2024-02-01"}
    older = {"feed_seq": 2, "loyalty_tier": "Silver", "effective_date": "2024-01-01"}
    batches = (
        make_feeds(spark, stg_tier_changes=[change]).tier_changes
        for change in (newer, older)
    )
    tiers = run_with_restart(jobs.CurrentTierStream(spark, folder), folder, *batches)
    assert values(tiers.drop("feed_seq")) == [(1, "Gold", "2024-02-01", 2)]


def test_small_batch_does_not_shuffle_stored_sales(shuffling_spark, folder):
    job = jobs.FactLoadStream(
        shuffling_spark,
        folder,
        staged_dimensions(make_feeds(shuffling_spark), keys_only=True),
    )
    job.write_batch(make_sales(shuffling_spark, *[{}] * 3000), 0)
    batch_df = make_sales(
        shuffling_spark,
        {"src_txn_id": 7},
        {"src_txn_id": 8, "quantity": 2},
        {"src_txn_id": 9000},
    )
    assert (
        shuffle_write_counts(shuffling_spark, lambda: job.write_batch(batch_df, 1))[0]
        < 100
    )
    assert job.read().count() == 3002


def test_tier_batches_are_append_only_with_bounded_file_count(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "TIDY_EVERY", 3)
    job = jobs.CurrentTierStream(spark, folder)
    file_sets = []
    for batch_id in range(9):
        change = {
            "feed_seq": batch_id,
            "src_customer_id": batch_id % 2,
            "loyalty_tier": f"tier {batch_id}",
        }
        feeds = make_feeds(
            spark, stg_tier_changes=[change | {"effective_date": "2024-01-01"}]
        )
        job.write_batch(feeds.tier_changes, batch_id)
        file_sets.append(set(job.table.read().inputFiles()))
    assert file_sets[0] < file_sets[1] and max(map(len, file_sets)) <= 3
    assert row_multiset(
        job.read().select("customer_id", "loyalty_tier", "notices")
    ) == row_multiset([(0, "tier 8", 5), (1, "tier 7", 4)])


def test_starting_stream_does_not_modify_caller_session_config(
    spark, folder, monkeypatch
):
    job = jobs.DailySalesStream(spark, folder, stores(make_feeds(spark).stores))
    shuffle_partitions = []
    transform = job.transform

    def transform_spy(stream):
        shuffle_partitions.extend(
            session.conf.get("spark.sql.shuffle.partitions")
            for session in (spark, stream.sparkSession)
        )
        return transform(stream)

    monkeypatch.setattr(job, "transform", transform_spy)
    make_sales(spark, {}).write.parquet(f"{folder}/landing")
    job.catch_up(f"{folder}/landing")
    assert shuffle_partitions == ["8", "4"]
