"""Tests that evaluate each model against a simple baseline on held-out sales."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import row_multiset, make_feeds, values
from tillhouse.models import forecast, return_risk, value_segments
from tillhouse.sources.feeds import Feeds, read_feeds
from tillhouse.warehouse.star import FeedStar, read_feed_star


def with_last_year_changed(spark, feed_dir, column, expression):
    feeds = read_feeds(spark, feed_dir)
    sales_df = feeds.sales.withColumn(
        column, F.expr(f"IF(year(sale_date) = 2024, {expression}, {column})")
    )
    return FeedStar(
        Feeds(
            spark, lambda name: sales_df if name == "stg_sales" else feeds.table(name)
        )
    )


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_return_risk_outperforms_category_channel_baseline_on_holdout_year(
    spark, medium_dir, folder
):
    scored_pdf = return_risk.run(
        read_feed_star(spark, medium_dir), folder, 2020, 2024
    ).toPandas()
    metrics_by_scorer = {
        row.scorer: row
        for row in spark.read.parquet(f"{folder}/quality.parquet").collect()
    }
    model = metrics_by_scorer["model"]
    baseline = metrics_by_scorer["baseline"]

    sales_df = read_feeds(spark, medium_dir).sales
    assert (
        len(scored_pdf)
        == sales_df.where("year(sale_date) = 2024 AND return_flag IN (0, 1)").count()
    )
    assert scored_pdf.return_probability.between(0, 1).all()
    assert model.area_under_roc == pytest.approx(
        area_under_roc(scored_pdf.return_probability, scored_pdf.return_flag)
    )
    assert model.squared_error == pytest.approx(
        ((scored_pdf.return_probability - scored_pdf.return_flag) ** 2).mean()
    )
    assert model.area_under_roc > baseline.area_under_roc > 0.6
    assert model.squared_error < baseline.squared_error


def test_return_risk_has_no_label_leakage(spark, odd_dir, folder):
    def predict_probabilities(star):
        scored_df = return_risk.run(star, folder, 2020, 2024)
        return sorted(values(scored_df, "return_probability"))

    flipped_star = with_last_year_changed(
        spark, odd_dir, "return_flag", "1 - return_flag"
    )
    assert predict_probabilities(flipped_star) == pytest.approx(
        predict_probabilities(read_feed_star(spark, odd_dir)), abs=1e-6
    )


def test_return_risk_defaults_to_even_odds_without_training_data(spark, folder):
    star = FeedStar(
        make_feeds(spark, stg_sales=[{"channel": None, "discount_pct": None}])
    )
    assert values(return_risk.run(star, folder, 2020, 2024), "return_probability") == [
        0.5
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir, folder):
    forecast_df = forecast.run(read_feed_star(spark, medium_dir), folder, 2020, 2024)
    assert set(values(forecast_df.groupBy("category").count(), "count")) == {12}
    assert min(values(forecast_df, "forecast_revenue")) >= 0
    [(forecast_error, baseline_error)] = values(
        spark.read.parquet(f"{folder}/errors.parquet")
    )
    assert forecast_error < baseline_error


def test_actual_and_baseline_revenue_match_monthly_totals(spark, odd_dir, folder):
    monthly_totals = Counter()
    sales_df = (
        read_feed_star(spark, odd_dir)
        .sales("category", net=True)
        .where("year(sale_date) BETWEEN 2020 AND 2024")
    )
    for category, sale_date, revenue in values(
        sales_df, "category", "sale_date", "gross_revenue"
    ):
        monthly_totals[category, sale_date[:7]] += revenue or 0
    expected = [
        (
            category,
            f"2024-{month:02d}",
            monthly_totals[category, f"2024-{month:02d}"],
            monthly_totals[category, f"2023-{month:02d}"],
        )
        for category in {
            category for category, year_month in monthly_totals if year_month < "2024"
        }
        for month in range(1, 13)
    ]
    assert row_multiset(
        forecast.run(read_feed_star(spark, odd_dir), folder, 2020, 2024).drop(
            "forecast_revenue"
        )
    ) == row_multiset(expected)


def test_forecast_has_no_leakage_from_holdout_year(spark, odd_dir, folder):
    def run_forecast(star):
        return row_multiset(
            forecast.run(star, folder, 2020, 2024).drop("actual_revenue")
        )

    modified_star = with_last_year_changed(spark, odd_dir, "gross_revenue", "1")
    assert run_forecast(modified_star) == run_forecast(read_feed_star(spark, odd_dir))


def test_forecast_extrapolates_trend_and_seasonality_despite_outlier_month(
    spark, folder
):
    sales = [
        {
            "sale_date": f"{year}-{month:02d}-01",
            "gross_revenue": 2 ** (year - 2020) * (300 if month == 10 else 100),
        }
        for year in range(2020, 2024)
        for month in range(1, 13)
    ]
    star = FeedStar(
        make_feeds(
            spark,
            stg_sales=[*sales, {"sale_date": "2022-05-05", "gross_revenue": 10**9}],
        )
    )
    rows = values(forecast.run(star, folder, 2020, 2024).orderBy("year_month"))
    assert [row[-1] for row in rows] == pytest.approx([1600] * 9 + [4800] + [1600] * 2)
    assert rows[9][:4] == ("Toys", "2024-10", 0, 2400)


def test_value_segments_have_lower_inertia_than_revenue_quartiles(
    spark, medium_dir, folder
):
    assignments_df = value_segments.run(read_feeds(spark, medium_dir).sales, folder)
    customers_pdf = assignments_df.orderBy("revenue", "customer_id").toPandas()
    features = np.log1p(customers_pdf[list(value_segments.FEATURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = [
        features[customers_pdf.segment == segment_id] for segment_id in (1, 2, 3, 4)
    ]
    centroids = np.array([segment.mean(axis=0) for segment in segments])

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert (nearest_segment == customers_pdf.segment).mean() >= 0.97
    assert compute_inertia(segments) < compute_inertia(np.array_split(features, 4))
    assert (
        customers_pdf.revenue.astype(float)
        .groupby(customers_pdf.segment)
        .mean()
        .is_monotonic_increasing
    )
    segments_df = spark.read.parquet(f"{folder}/segments.parquet").orderBy("segment")
    assert np.allclose(
        values(segments_df, *(f"scaled_{name}" for name in value_segments.FEATURES)),
        centroids,
    )


def test_value_segments_handle_single_customer_and_no_customers(spark, folder):
    overrides = [
        {},
        {},
        {"sale_date": "2024-12-30"},
        {"gross_revenue": 0},
        {"return_flag": 1},
    ]
    sales_df = make_feeds(spark, stg_sales=overrides).sales
    assert values(value_segments.run(sales_df, folder)) == [(1, 1, 2, 300, 1)]
    assert values(value_segments.run(sales_df.where("return_flag = 1"), folder)) == []
