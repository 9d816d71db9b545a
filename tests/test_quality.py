from collections import Counter
from decimal import Decimal

import pytest

from tests.rows import row_multiset, make_df, make_feeds, values
from tillhouse.quality import checks, constraints, duplicates, profile, queries
from tillhouse.sources.feeds import read_feeds
from tillhouse.warehouse.facts import enrich_sales_without_defaults
from tillhouse.warehouse.star import Star, build_staged_star


def column_contents(df):
    """Return the row count and non-null values for each column."""
    rows = df.collect()
    return {
        name: (len(rows), [row[name] for row in rows if row[name] is not None])
        for name in df.columns
    }


def test_null_ids_count_as_one_duplicate_key(spark):
    sales = make_feeds(
        spark, stg_sales=[{"src_txn_id": txn_id} for txn_id in (1, 1, 2, None, None)]
    ).sales
    assert row_multiset(checks.duplicate_keys(sales)) == row_multiset(
        [(1, 2), (None, 2)]
    )


def test_sale_with_null_customer_is_orphan_but_not_foreign_key_violation(spark):
    feeds = make_feeds(
        spark,
        stg_sales=[{"src_customer_id": None}],
        stg_customers=[{"src_customer_id": None}],
    )
    assert values(checks.orphan_sales(feeds.sales, feeds.customers)) == [(1,)]
    assert ("customer_key", "dim_customer", 0, 1) in values(
        checks.check_foreign_keys(feeds)
    )


def test_null_revenue_lowers_quality_score_without_counting_as_zero(spark):
    feeds = make_feeds(spark, stg_sales=[{}, {"gross_revenue": None}])
    scorecard = constraints.fact_scorecard(
        enrich_sales_without_defaults(feeds.sales, build_staged_star(feeds).dimensions)
    )
    assert values(scorecard, "zero_revenue", "data_quality_score_pct") == [(0, 50)]


def test_key_constraint_check_detects_duplicate_primary_key(spark):
    tables = build_staged_star(make_feeds(spark)).tables
    invalid_star = Star(
        {**tables, "dim_store": tables["dim_store"].union(tables["dim_store"])}
    )
    violations = constraints.check_key_constraints(invalid_star).filter(
        "violations > 0"
    )
    assert values(violations) == [("dim_store", "store_key", "primary_key", 1)]


@pytest.mark.parametrize(("tolerance", "allowed"), [("0.25", True), ("0.249", False)])
def test_quality_gate_tolerance_is_inclusive(spark, tolerance, allowed):
    feeds = make_feeds(spark, stg_sales=[{}, {}, {}, {"gross_revenue": -1}])
    assert (
        values(
            checks.gate(feeds.sales, feeds.customers, Decimal(tolerance)),
            "load_allowed",
        )
        == [allowed] * 8
    )


def test_lengths_are_counted_in_code_points(spark, odd_dir):
    expected = []
    for name, df in read_feeds(spark, odd_dir).staging.items():
        columns = column_contents(df)
        for column, limit in checks.MAX_COLUMN_LENGTHS[name].items():
            lengths = [len(text) for text in columns[column][1]]
            expected.append(
                (
                    name,
                    column,
                    limit,
                    max(lengths, default=None),
                    sum(n > limit for n in lengths),
                )
            )
    assert len(expected) == 22 and any(row[-1] for row in expected)
    assert row_multiset(queries.dq_declared_lengths(spark, odd_dir)) == row_multiset(
        expected
    )


def test_exact_profile_matches_python_reference(spark, odd_dir):
    expected = []
    for name, df in read_feeds(spark, odd_dir).staging.items():
        for column, (row_count, non_nulls) in column_contents(df).items():
            min_max = (
                (str(min(non_nulls)), str(max(non_nulls)))
                if non_nulls
                else (None, None)
            )
            expected.append(
                (
                    name,
                    column,
                    row_count,
                    row_count - len(non_nulls),
                    len(set(non_nulls)),
                    *min_max,
                )
            )
    assert row_multiset(queries.staging_profile(spark, odd_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("feeds", ["odd_dir", "medium_dir"])
def test_approx_profile_is_within_error_bounds(spark, request, feeds):
    feed_dir = request.getfixturevalue(feeds)
    columns = column_contents(read_feeds(spark, feed_dir).sales)
    estimates = queries.approx_staging_profile(spark, feed_dir).collect()
    assert [row.column_name for row in estimates] == list(columns)
    for row in estimates:
        row_count, non_nulls = columns[row.column_name]
        counts = Counter(map(str, non_nulls))
        assert (row.row_count, row.null_count) == (
            row_count,
            row_count - len(non_nulls),
        )
        assert abs(row.approx_distinct - len(counts)) <= max(2, 0.05 * len(counts))
        assert row.heavy_values == sorted(set(row.heavy_values))
        assert all(counts[value] >= 0.04 * row_count for value in row.heavy_values)
        assert all(
            value in row.heavy_values
            for value, count in counts.items()
            if count >= 0.05 * row_count
        )


def test_profiles_handle_empty_table(spark):
    df = make_df(spark, "id long", [])
    assert values(profile.compute_exact_profile(df)) == [("id", 0, 0, 0, None, None)]
    assert values(profile.compute_approx_profile(df)) == [("id", 0, 0, 0, ())]


def test_duplicate_clusters_are_transitive_and_ignore_placeholders(spark):
    # Synthetic contacts. IDs 1 to 3 match transitively; the rest share only values that must not match.
    contacts = [
        (3, " A@example.invalid", None),
        (2, "a@example.invalid", "0-000"),
        (2, None, "+1 23"),
        (1, "", "123"),
        (4, "123", "0000"),
        (5, "É@example.invalid", "0000"),
        (6, "é@example.invalid", "none"),
        (7, " ", "none"),
    ]
    rows = [
        {"src_customer_id": customer_id, "email": email, "phone": phone}
        for customer_id, email, phone in contacts
    ]
    clusters = duplicates.find_duplicate_clusters(
        make_feeds(spark, stg_customers=rows).customers, max_ids_per_contact=2
    )
    assert row_multiset(clusters) == row_multiset(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), *((n, n, 1) for n in range(4, 8))]
    )
