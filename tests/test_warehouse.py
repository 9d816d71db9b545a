"""Tests for dimensions, facts and SCD history against hand-computed expected results."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.rows import row_multiset, make_feeds, explain_plan, values
from tests.stops import stopped_before_publishing
from tillhouse.functions.dates import Calendar, batch_id, in_batches
from tillhouse.functions.loads import loads
from tillhouse.schemas import STAR_TABLE_SCHEMAS
from tillhouse.sources.feeds import read_feeds
from tillhouse.warehouse import dimensions as dims
from tillhouse.warehouse import facts, history, storage
from tillhouse.warehouse.star import FeedStar, build_staged_star

RUN_DATE = date(2025, 1, 1)


def test_date_dimension_matches_python_datetime(spark):
    dim_date = dims.build_date_dimension(spark)
    assert dim_date.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in STAR_TABLE_SCHEMAS["dim_date"]
    ]
    rows = dim_date.collect()
    assert len({row.full_date for row in rows}) == len(rows) == 1827
    for row in rows:
        day = row.full_date
        assert (
            str(row.date_key),
            row.day_of_week,
            row.month_name,
            row.month_short,
            row.year_month,
        ) == tuple(day.strftime("%Y%m%d %A %B %b %Y-%m").split())
        assert (row.week_of_year, row.day_of_week_num) == day.isocalendar()[1:]
        assert (row.year, row.month_num, row.day_of_month, row.day_of_year) == (
            *day.timetuple()[:3],
            int(f"{day:%j}"),
        )


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        (date(2020, 2, 29), (1, 0, 1, "Q1", 2019, "FQ4", "Winter", 0)),
        (date(2024, 3, 31), (1, 0, 1, "Q1", 2023, "FQ4", "Spring", 0)),
        (date(2024, 4, 1), (0, 1, 0, "Q2", 2024, "FQ1", "Spring", 0)),
        (date(2024, 8, 30), (0, 0, 0, "Q3", 2024, "FQ2", "Summer", 0)),
        (date(2024, 11, 30), (1, 0, 1, "Q4", 2024, "FQ3", "Autumn", 1)),
        (date(2024, 12, 1), (1, 1, 0, "Q4", 2024, "FQ3", "Winter", 0)),
    ],
)
def test_calendar_flags_and_fiscal_periods(spark, day, expected):
    flags = ("is_weekend", "is_month_start", "is_month_end")
    periods = (
        "quarter",
        "fiscal_year",
        "fiscal_quarter",
        "season",
        "is_festival_month",
    )
    assert values(
        dims.build_date_dimension(spark, Calendar(day, day)), *flags, *periods
    ) == [expected]


def test_staged_and_clean_customers_compute_age_differently(spark):
    feed = make_feeds(
        spark,
        stg_customers=[{"dob": "2000-12-31"}, {"dob": "2025-01-02"}, {"dob": None}],
    ).customers
    staged = dims.staged_customers(feed, RUN_DATE)
    clean = dims.clean_customers(feed, RUN_DATE)
    assert values(staged, "age", "age_group") == [
        (24, "18-24"),
        (-1, "18-24"),
        (None, "55+"),
    ]
    assert values(clean, "age", "age_group") == [
        (25, "25-34"),
        (0, "18-24"),
        (None, "55+"),
    ]


def test_clean_customers_filters_rows_fills_nulls_and_trims_only_spaces(spark):
    valid_customer = {"full_name": " \tName ", "gender": "f", "loyalty_tier": None}
    feed = make_feeds(
        spark,
        stg_customers=[
            {"is_active": 0},
            {"full_name": None},
            {"src_customer_id": None},
            valid_customer,
        ],
    )
    cleaned = dims.clean_customers(feed.customers, RUN_DATE)
    assert values(cleaned, "full_name", "gender", "loyalty_tier", "income_bracket") == [
        ("\tName", "F", "Bronze", "Unknown")
    ]


def test_price_bands_and_standard_margins(spark):
    feed = make_feeds(
        spark,
        stg_products=[{"mrp": mrp} for mrp in ("499.99", 500, 5000, 25000, 0, None)],
    ).products
    assert values(dims.staged_products(feed), "price_band", "standard_margin_pct") == [
        ("Budget", 85),
        ("Mid-Range", 85),
        ("Premium", Decimal("98.5")),
        ("Luxury", Decimal("99.7")),
        ("Budget", None),
        ("Luxury", None),
    ]


def test_region_mapping_requires_exact_state_match(spark):
    feed = make_feeds(
        spark,
        stg_stores=[
            {"state": s} for s in ("Rajasthan", "Kerala", "Delhi", "delhi", None)
        ],
    ).stores
    assert values(dims.stores(feed), "region") == [
        "West",
        "South",
        "North",
        "East",
        "East",
    ]


def test_promotion_deduplication_keeps_first_record(spark):
    records = [
        {"promotion_name": "Z", "discount_pct": 5},
        {},
        {"promotion_name": "Z", "discount_pct": 9},
        {},
    ]
    promotions = dims.numbered(
        dims.promotions(make_feeds(spark, stg_promotions=records).promotions),
        dims.PROMOTION,
    )
    assert row_multiset(promotions) == row_multiset(
        [(1, "Z", "NA", 5, 1, "Any"), (2, "No Promotion", "NA", 0, 0, "Any")]
    )


def test_fact_with_default_keys_keeps_all_sales(spark):
    sales = [
        {},
        {"src_customer_id": 9, "gross_revenue": 0},
        {"sale_date": None, "gross_profit": None},
    ]
    feeds = make_feeds(
        spark, stg_sales=[*sales, {"sale_date": "2030-05-01"}], stg_customers=[{}, {}]
    )
    fact = facts.build_fact_with_default_keys(
        feeds.sales, dims.staged_dimensions(feeds)
    ).orderBy("sales_key")
    assert values(
        fact, "date_key", "customer_key", "profit_margin_pct", "etl_batch_id"
    ) == [
        (20240315, 2, 25, "BATCH_2024-03"),
        (20240315, 1, 0, "BATCH_2024-03"),
        (20200101, 2, None, "BATCH_"),
        (20200101, 2, 25, "BATCH_2030-05"),
    ]


def test_strict_load_reports_first_reject_reason_and_keeps_earliest_valid_row(spark):
    rejects_by_reason = {
        "null_id": {"src_txn_id": None, "quantity": 0},
        "bad_revenue": {
            "src_txn_id": 50,
            "gross_revenue": None,
            "etl_load_date": "2020-01-01",
        },
        "bad_quantity": {"quantity": 0, "sale_date": None},
        "bad_date": {"sale_date": "2025-01-01"},
        "no_customer": {"src_customer_id": 2},
        "no_product": {"src_product_id": None},
        "no_store": {"src_store_id": 9},
        "no_promotion": {"promotion_name": "no promotion"},
        "repeat": {"src_txn_id": 50, "etl_load_date": None},
    }
    customers = [{}, {"src_customer_id": 2, "is_active": 0}]
    feeds = make_feeds(
        spark,
        stg_sales=[*rejects_by_reason.values(), {"src_txn_id": 50, "quantity": 7}],
        stg_customers=customers,
    )
    members = dims.clean_members(feeds, RUN_DATE)
    assert sorted(
        values(facts.rejected_sales(feeds.sales, members), "reject_reason")
    ) == sorted(rejects_by_reason)
    fact = facts.build_strict_fact(feeds.sales, members, RUN_DATE)
    assert values(fact, "sales_key", "quantity", "etl_load_date") == [
        (50, 7, "2025-01-01")
    ]


def test_tier_history_ignores_redundant_changes_and_supports_point_in_time_join(spark):
    tier_changes = [
        {"loyalty_tier": "Gold", "effective_date": "2019-01-01"},
        {"loyalty_tier": "Platinum", "effective_date": "2022-06-01"},
        {"loyalty_tier": "Gold", "effective_date": "2022-06-01"},
        {"loyalty_tier": None, "effective_date": "2022-06-01"},
        {"loyalty_tier": "Gold", "effective_date": "2023-01-01"},
        {"loyalty_tier": "Gold", "effective_date": "2023-01-01", "src_customer_id": 9},
    ]
    sale_dates = ["2018-12-31", "2022-05-31", "2022-06-01", "9999-12-31", None]
    feeds = make_feeds(
        spark,
        stg_tier_changes=tier_changes,
        stg_sales=[{"sale_date": day} for day in sale_dates],
    )
    versions = history.build_tier_history(feeds.customers, feeds.tier_changes)
    assert row_multiset(versions.drop("full_name")) == row_multiset(
        [
            (1, "Silver", "2019-01-01", "2022-06-01", 0),
            (1, "Gold", "2022-06-01", "9999-12-31", 1),
        ]
    )
    sales_with_tier = history.with_version_at_sale(
        feeds.sales, versions, "loyalty_tier"
    ).orderBy("src_txn_id")
    assert values(sales_with_tier, "loyalty_tier") == [
        None,
        "Silver",
        "Gold",
        None,
        None,
    ]


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return build_staged_star(read_feeds(spark, odd_dir))


@pytest.mark.parametrize("file_format", storage.FORMATS)
def test_star_round_trip_preserves_schema_and_rows(spark, star, folder, file_format):
    storage.write_star(star, folder, [file_format])
    for name, stored in storage.read_star(spark, folder).tables.items():
        assert stored.schema == STAR_TABLE_SCHEMAS[name]
        assert row_multiset(stored) == row_multiset(star.tables[name])


def test_missing_star_table_error_includes_table_names(spark, star, folder):
    storage.write_table(star.tables["dim_date"], folder, "dim_date", "csv")
    for reader in (storage.read_star, storage.read_star_inferred):
        with pytest.raises(FileNotFoundError, match="lacks dim_customer, .*fact_sales"):
            reader(spark, folder)


def test_read_star_rejects_incomplete_write_and_ignores_stale_format(
    spark, star, folder
):
    storage.write_star(build_staged_star(make_feeds(spark)), folder)
    with stopped_before_publishing("finished"):
        storage.write_star(star, folder, ["csv"])
    with pytest.raises(FileNotFoundError, match="finished no star"):
        storage.read_star(spark, folder)
    storage.write_star(star, folder, ["csv"])
    assert storage.read_star(spark, folder).fact.count() == star.fact.count()


def test_feed_star_matches_staged_star(spark, star, odd_dir):
    columns = (
        "sales_key",
        "season",
        "city",
        "customer_city",
        "product_standard_cost",
        "promotion_discount_pct",
    )
    feed_star = FeedStar(read_feeds(spark, odd_dir))
    assert row_multiset(feed_star.sales(*columns).select(*columns)) == row_multiset(
        star.sales(*columns).select(*columns)
    )
    with pytest.raises(ValueError, match="no column colour"):
        star.sales("colour")


def test_date_filter_prunes_partitions_and_overwrite_removes_stale_partitions(
    spark, star, folder, capsys
):
    storage.write_fact(star.fact, folder)
    for file in Path(folder, "etl_batch_id=BATCH_2020-01").glob("*.parquet"):
        # Corrupt the file so that the read fails unless this partition is pruned.
        file.write_bytes(b"not a Parquet file")
    in_range = storage.filter_by_sale_date(
        storage.read_fact(spark, folder), date(2023, 12, 31), date(2024, 1, 1)
    )
    assert row_multiset(in_range) == row_multiset(
        star.fact.filter("sale_date BETWEEN '2023-12-31' AND '2024-01-01'")
    )
    assert "GreaterThanOrEqual(sale_date,2023-12-31)" in explain_plan(in_range, capsys)

    storage.write_fact(star.fact.filter("sale_date IS NULL"), folder)
    assert [path.name for path in Path(folder).glob("etl_*")] == ["etl_batch_id=BATCH_"]


@pytest.mark.parametrize("partitions", [200, 4000])
def test_fact_layout_is_independent_of_shuffle_partition_count(
    spark, odd_dir, folder, capsys, partitions
):
    session = spark.newSession()
    fact = build_staged_star(read_feeds(session, odd_dir)).fact
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    assert re.search(
        "rangepartitioning.etl_batch_id#.*sale_date#.*store_key#",
        explain_plan(storage.partition_for_batch_write(fact), capsys),
    )
    assert row_multiset(
        storage.write_table(fact, folder, "fact_sales")
    ) == row_multiset(fact)


def test_batch_filter_selects_exactly_the_specified_batches(spark, odd_dir):
    sales = read_feeds(spark, odd_dir).sales
    batches = ["BATCH_", "BATCH_2024-06", "BATCH_2019-12"]
    assert row_multiset(sales.filter(in_batches(batches))) == row_multiset(
        sales.filter(batch_id().isin(batches))
    )
    with pytest.raises(ValueError, match="not a batch id"):
        in_batches(["2024-06"])


@pytest.mark.parametrize(
    ("undated_last", "expected"),
    [(False, [[1, 2], [3], [4]]), (True, [[2], [3], [1, 4]])],
)
def test_each_row_matches_exactly_one_load_filter(spark, undated_last, expected):
    load_dates = [None, "2023-12-31", "2024-01-01", "2024-01-02"]
    sales = make_feeds(
        spark, stg_sales=[{"etl_load_date": day} for day in load_dates]
    ).sales
    filters = loads([date(2023, 12, 31), date(2024, 1, 1)], undated_last)
    assert [
        values(sales.filter(load_filter), "src_txn_id") for load_filter in filters
    ] == expected
