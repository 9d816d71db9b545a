"""Test reports against hand-calculated results, and approximate aggregates against exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.rows import CRORE, row_multiset, make_feeds, values
from tillhouse.analytics import (
    baskets,
    kpis,
    products,
    promotions,
    queries,
    stores,
    trends,
)
from tillhouse.sources.feeds import read_feeds
from tillhouse.warehouse.dimensions import staged_products
from tillhouse.warehouse.star import FeedStar, read_feed_star


def make_star(spark, sales, **feeds):
    return FeedStar(make_feeds(spark, stg_sales=sales, **feeds))


def make_sales_in_crore(revenue_by_day):
    return [
        {"sale_date": day, "gross_revenue": Decimal(crore) * CRORE}
        for day, crore in revenue_by_day.items()
    ]


def make_products(*categories):
    return [
        {"src_product_id": product_id, "category": category}
        for product_id, category in enumerate(categories, 1)
    ]


def test_yoy_growth_skips_missing_years_and_uses_rounded_revenue(spark):
    star = make_star(
        spark, make_sales_in_crore({"2020-05-01": "1.004", "2022-05-01": "1.506"})
    )
    assert values(products.category_yoy(star), "year", "prev_year", "yoy_growth") == [
        (2020, None, None),
        (2022, 1, 51),
    ]


def test_rolling_average_spans_years_and_ytd_resets(spark):
    star = make_star(
        spark,
        make_sales_in_crore(
            {"2022-11-01": 1, "2022-12-01": 2, "2023-01-01": 3, "2023-03-01": 4}
        ),
    )
    actual = values(trends.monthly_rolling_ytd(star), "rolling_3m_avg", "ytd_revenue")
    assert actual == [(1, 1), (Decimal("1.5"), 3), (2, 3), (3, 7)]


def test_months_are_banded_by_interpolated_quartiles(spark):
    star = make_star(
        spark,
        make_sales_in_crore(
            {"2024-01-01": 1, "2024-02-01": 2, "2024-03-01": 3, "2024-04-01": 10}
        ),
    )
    assert values(trends.monthly_revenue_bands(star), "band") == [
        "red",
        "red",
        "yellow",
        "green",
    ]


def test_basket_index_uses_mean_of_means_and_lift_uses_full_price_baseline(spark):
    sales = [{}, {}, {"promotion_name": "Sale", "gross_revenue": 400, "quantity": 3}]
    star = make_star(spark, sales, stg_promotions=[{}, {"promotion_name": "Sale"}])
    assert values(promotions.promotion_effectiveness(star), "basket_index") == [160, 40]
    assert values(promotions.promotion_lift_by_category(star)) == [
        ("Toys", "Sale", 1, 400, 100, 300, 200)
    ]


def test_margin_and_discount_bands_change_at_thresholds(spark):
    profits = enumerate(("19.99", 20, 30), 1)
    sales = [
        {"src_product_id": n, "gross_profit": profit, "promotion_name": str(n)}
        for n, profit in profits
    ]
    promotion_rows = [
        {"promotion_name": str(n), "discount_pct": discount}
        for n, discount in enumerate((15, 20, 40), 1)
    ]
    star = make_star(
        spark,
        sales,
        stg_products=make_products("A", "B", "C"),
        stg_promotions=promotion_rows,
    )
    assert values(products.category_margin_bands(star), "band") == [
        "red",
        "yellow",
        "green",
    ]
    assert values(promotions.promotion_discount_bands(star), "band") == [
        "green",
        "yellow",
        "red",
    ]


def test_net_kpis_exclude_returns_and_overall_kpis_include_them(spark):
    kpis_df = kpis.executive_kpis(make_star(spark, [{}, {}, {}, {"return_flag": 1}]))
    assert values(
        kpis_df, "total_transactions", "return_rate_pct", "all_return_rate_pct"
    ) == [(3, 0, 25)]


@pytest.mark.parametrize(
    ("listed", "expected"), [([1, 2], 2), ([1, 2, 1], 3), ([None, 1, 2], 3), ([3], 1)]
)
def test_null_and_unmatched_customer_ids_default_to_first_customer_row(
    spark, listed, expected
):
    sales, customers = (
        [{"src_customer_id": n} for n in ids] for ids in ([1, 2, 9, None], listed)
    )
    feeds = make_feeds(spark, stg_sales=sales, stg_customers=customers)
    assert values(kpis.kpi_summary(FeedStar(feeds)), "customers") == [expected]


def test_stores_with_identical_attributes_are_grouped_and_ties_share_rank(spark):
    store_rows = [
        {"src_store_id": n, "store_name": name}
        for n, name in enumerate(["A", "A", None, "B", "C"], 1)
    ]
    star = make_star(
        spark, [{"src_store_id": n} for n in range(1, 6)], stg_stores=store_rows
    )
    assert values(stores.top_stores(star, count=3), "store_name", "rank") == [
        ("A", 1),
        ("B", 2),
        ("C", 2),
    ]


def test_category_affinity_aggregates_by_store_day_before_pairing(spark):
    sales = [
        {"gross_revenue": 10_000},
        {"gross_revenue": 5_000},
        {"gross_revenue": 5_000, "src_product_id": 2},
    ]
    star = make_star(spark, sales, stg_products=make_products("A", "B"))
    assert values(baskets.category_affinity(star)) == [("A", "B", 1, 2)]


def test_top_pair_need_not_include_most_frequent_categories(spark):
    days = {
        1: range(1, 7),
        2: range(6, 12),
        3: range(20, 23),
        4: range(20, 23),
        5: range(24, 29),
    }
    sales = [
        {"src_product_id": n, "sale_date": f"2024-01-{day:02d}"}
        for n in days
        for day in days[n]
    ]
    star = make_star(spark, sales, stg_products=make_products(*"ABCDE"))
    assert values(baskets.category_affinity(star, 1), "category_a", "category_b") == [
        ("C", "D")
    ]


def test_store_day_totals_are_exact_beyond_double_precision(spark):
    sales = [{"gross_revenue": "999999999999.99"}] * 700 + [
        {"gross_revenue": "56.99", "src_product_id": 2}
    ]
    star = make_star(
        spark, [*sales, {"gross_revenue": "0.01"}], stg_products=make_products("A", "B")
    )
    assert values(baskets.category_affinity(star), "avg_combined_rev_lac") == [
        Decimal("70000000000.01")
    ]


def test_basket_index_rounds_half_away_from_zero(spark):
    revenues = {
        "Sale": [285] * 6 + [291],
        "No Promotion": [285] * 6 + [289],
        "Unpriced": [None],
    }
    sales = [
        {"promotion_name": name, "gross_revenue": amount}
        for name, amounts in revenues.items()
        for amount in amounts
    ]
    star = make_star(
        spark, sales, stg_promotions=[{"promotion_name": name} for name in revenues]
    )
    assert values(promotions.promotion_effectiveness(star), "basket_index") == [
        Decimal("100.1"),
        100,
        None,
    ]


def test_zero_total_revenue_gives_null_share_and_class_c(spark):
    feeds = make_feeds(
        spark, stg_sales=[{"return_flag": 1}], stg_products=make_products("A", "B")
    )
    classes = products.abc_classes(feeds.sales, feeds.products)
    assert row_multiset(classes) == row_multiset(
        [(1, "A", 0, 1, None, "C"), (2, "B", 0, 2, None, "C")]
    )


def test_itemset_at_exactly_min_support_is_frequent(spark):
    visits = [[1, 2]] * 3 + [[1]] * 25 + [[3]] * 2
    sales = [
        {"src_customer_id": n, "src_product_id": product}
        for n, visit in enumerate(visits)
        for product in visit
    ]
    product_rows = [{"src_product_id": n, "subcategory": str(n)} for n in (1, 2, 3)]
    feeds = make_feeds(spark, stg_sales=sales, stg_products=product_rows)
    itemsets = baskets.frequent_subcategory_sets(
        feeds.sales, staged_products(feeds.products), Decimal("0.1"), 1
    )
    assert row_multiset(itemsets.select("subcategories", "visits")) == row_multiset(
        [(["1"], 28), (["2"], 3), (["1", "2"], 3)]
    )


def test_published_view_is_queryable_by_name(spark, small_dir):
    view_df = queries.v_category_performance(spark, small_dir)
    assert row_multiset(
        spark.sql("SELECT * FROM v_category_performance")
    ) == row_multiset(view_df)


def test_approx_customer_reach_is_within_tolerance_at_every_grouping_level(
    spark, medium_dir
):
    customers_by_group = defaultdict(list)
    for sale in read_feeds(spark, medium_dir).sales.collect():
        if sale.return_flag == 0 and None not in (
            sale.src_customer_id,
            sale.src_store_id,
        ):
            year = (
                sale.sale_date.year
                if sale.sale_date and 2020 <= sale.sale_date.year <= 2024
                else 2020
            )
            store = sale.src_store_id
            group_keys = [
                ("store_year", store, year),
                ("store", store, None),
                ("year", None, year),
                ("total", None, None),
            ]
            for group in group_keys:
                customers_by_group[group].append(sale.src_customer_id)

    estimates = {
        row[:3]: row[3:]
        for row in values(queries.approx_customer_reach(spark, medium_dir))
    }
    assert estimates.keys() == customers_by_group.keys()
    for group, (sale_count, estimate) in estimates.items():
        exact = len(set(customers_by_group[group]))
        assert sale_count == len(customers_by_group[group])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, medium_dir
):
    revenues = defaultdict(list)
    sales = (
        read_feed_star(spark, medium_dir)
        .sales("category", "year", net=True)
        .dropna(subset="gross_revenue")
    )
    for category, year, revenue in values(
        sales.orderBy("gross_revenue"), "category", "year", "gross_revenue"
    ):
        revenues[category, year].append(revenue)

    estimates = values(queries.approx_basket_percentiles(spark, medium_dir))
    assert {row[:2] for row in estimates} == revenues.keys()
    for category, year, count, *percentiles in estimates:
        group = revenues[category, year]
        assert count == len(group)
        for quantile, estimate in zip(
            (0.5, 0.75, 0.95, 0.99), percentiles, strict=True
        ):
            assert estimate in group
            assert bisect_left(group, estimate) <= (quantile + 0.005) * count
            assert bisect_right(group, estimate) >= (quantile - 0.005) * count
