"""Jobs that run a set of reports against a stored star schema and write the results.

All reports in a job share one file listing of the star schema and run in parallel.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    kpis,
    loyalty,
    products,
    promotions,
    stores,
    trends,
)
from tillhouse.analytics.measures import MEASURE_INPUT_COLUMNS
from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.reshape import union_by_name, explode_records
from tillhouse.plans.full_build import build_table_inventory
from tillhouse.quality.constraints import fact_scorecard, staged_scorecard
from tillhouse.sources.csv import write_and_read_csv
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.scratch import materialize, store
from tillhouse.warehouse.history import build_tier_history
from tillhouse.warehouse.star import PrejoinedStar, Star, build_staged_star
from tillhouse.warehouse.storage import read_star, read_star_inferred, write_star

Report = Callable[[Star], DataFrame]


def _prejoin_dimensions(star: Star) -> Star:
    """Pre-join the product and customer attributes that the standard reports group by, so the joins run once."""
    attribute_cols = (
        "category",
        "price_band",
        "loyalty_tier",
        "age_group",
        "income_bracket",
    )
    key_cols = ("sales_key", "date_key", "customer_key", "store_key")
    return PrejoinedStar(
        star, attribute_cols, [*key_cols, *MEASURE_INPUT_COLUMNS], by_day=True
    )


def _control_totals(df: DataFrame, *label_exprs: str) -> DataFrame:
    """Return a result's labels, row count and ``revenue_crore`` total for downstream reconciliation."""
    total_expr = "sum(revenue_crore)" if "revenue_crore" in df.columns else "NULL"
    return df.selectExpr(
        *label_exprs,
        "count(*) AS row_count",
        f"CAST({total_expr} AS DECIMAL(18, 2)) AS control_total",
    )


def standing_questions(history: DataFrame, scorecard: DataFrame) -> dict[str, Report]:
    """Return the sixteen standard business reports that run after every load, in reporting order.

    ``scorecard`` is computed from staged sales, because default keys in the star schema mask the issues it counts.
    """
    return {
        "category_quarter_revenue": products.category_quarter_revenue,
        "store_rank_in_region": stores.store_rank_in_region,
        "customer_segments": customers.customer_segments,
        "promotion_effectiveness": promotions.promotion_effectiveness,
        "category_yoy": products.category_yoy,
        "monthly_rolling_ytd": trends.monthly_rolling_ytd,
        "category_affinity": baskets.category_affinity,
        "festival_uplift": trends.festival_uplift,
        "weekday_performance": trends.weekday_performance,
        "scd_version_history": lambda _: loyalty.scd_version_history(history),
        "scd_audit": lambda _: loyalty.scd_audit(history),
        "batch_lineage": kpis.batch_lineage,
        "fact_quality_scorecard": lambda _: scorecard,
        "executive_kpis": kpis.executive_kpis,
        "top_stores": stores.top_stores,
        "price_band_category": products.price_band_category,
    }


def run_analytics_suite(
    feeds: Feeds, warehouse_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write the star schema, customer history and :func:`standing_questions` reports, and return control totals."""
    star = _prejoin_dimensions(
        write_star(build_staged_star(feeds, calendar, for_writing=True), warehouse_dir)
    )
    tier_history = build_tier_history(feeds.customers, feeds.tier_changes)
    reports = standing_questions(
        history=store(
            tier_history, f"{warehouse_dir}/dimensions/customer_history.parquet"
        ),
        scorecard=staged_scorecard(feeds.sales, feeds.customers, calendar),
    )
    results = run_in_parallel(
        feeds.spark,
        reports,
        lambda name: store(
            reports[name](star), f"{warehouse_dir}/analytics/{name}.parquet"
        ),
    )
    return union_by_name(
        _control_totals(result, f"{position} AS position", f"'{name}' AS result_name")
        for position, (name, result) in enumerate(results.items(), start=1)
    )


@dataclass(frozen=True)
class Summary:
    """Summary definition: a report, up to two label columns, and the measures to unpivot."""

    report: Report
    labels: tuple[str, ...]
    measures: tuple[str, ...]


SUMMARIES = {
    "category_yoy": Summary(
        products.category_yoy_summary,
        ("category", "year"),
        ("revenue_crore", "yoy_growth"),
    ),
    "region_format_rank": Summary(
        stores.region_format_rank,
        ("region", "store_format"),
        ("stores", "revenue_crore", "avg_margin", "rank"),
    ),
    "festival_uplift": Summary(
        trends.festival_uplift,
        ("period_type",),
        ("transactions", "avg_basket_size", "revenue_crore", "avg_discount"),
    ),
    "loyalty_revenue_share": Summary(
        customers.loyalty_revenue_share,
        ("loyalty_tier",),
        ("customers", "revenue_crore", "share_pct", "avg_basket"),
    ),
    "fact_quality_scorecard": Summary(
        lambda star: fact_scorecard(star.fact),
        (),
        (
            "total_records",
            "zero_revenue",
            "zero_quantity",
            "null_date_key",
            "data_quality_score_pct",
        ),
    ),
    "executive_kpis": Summary(
        kpis.executive_kpis,
        (),
        (
            "total_transactions",
            "unique_customers",
            "total_gmv_crore",
            "total_profit_crore",
            "avg_margin_pct",
            "avg_basket_size",
        ),
    ),
}


def run_summaries(spark: SparkSession, star_dir: str, output_dir: str) -> DataFrame:
    """Read a CSV star schema with inferred types and write :data:`SUMMARIES` in long format, one row per value."""
    csv_star = read_star_inferred(spark, star_dir)
    # Every CSV scan reads the files in full, so materialize the fact table once and share it across reports.
    projected_fact = csv_star.fact.select(
        csv_star.fact.colRegex("`.*_key`"), *MEASURE_INPUT_COLUMNS
    )
    star = Star(
        {**csv_star.tables, "fact_sales": materialize(projected_fact, "parsed-fact")}
    )

    def unpivot_summary(name: str) -> DataFrame:
        summary = SUMMARIES[name]
        first_label, second_label, *_ = *summary.labels, "NULL", "NULL"
        label_exprs = {
            "report": f"'{name}'",
            "label_1": f"string({first_label})",
            "label_2": f"string({second_label})",
        }
        records = [
            label_exprs | {"measure": f"'{m}'", "value": f"CAST({m} AS DECIMAL(18, 2))"}
            for m in summary.measures
        ]
        return explode_records(summary.report(star), records)

    return store(
        union_by_name(run_in_parallel(spark, SUMMARIES, unpivot_summary).values()),
        f"{output_dir}/summaries.parquet",
    )


@dataclass(frozen=True)
class Panel:
    """Dashboard panel definition: a report and the SQL expressions that select its chart data points."""

    report: Report
    label: str
    value: str = "revenue_crore"
    band: str = "NULL"
    avg_margin: str = "NULL"


PANELS = {
    "kpi_cards": Panel(kpis.kpi_cards, "label", "value"),
    "yearly_performance": Panel(
        trends.yearly_performance, "year", avg_margin="avg_margin"
    ),
    "category_margin_bands": Panel(
        products.category_margin_bands, "category", band="band", avg_margin="avg_margin"
    ),
    "monthly_revenue_bands": Panel(
        trends.monthly_revenue_bands, "year_month", band="band"
    ),
    "region_performance": Panel(stores.region_performance, "region"),
    "promotion_discount_bands": Panel(
        promotions.promotion_discount_bands, "promotion_name", band="band"
    ),
    "loyalty_revenue_share": Panel(customers.loyalty_mix, "loyalty_tier", "mix_pct"),
    "price_band_performance": Panel(products.price_band_performance, "price_band"),
    "festival_uplift": Panel(trends.festival_basket, "period", "avg_basket"),
}


def refresh_dashboard(spark: SparkSession, star_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the dataset for each panel in :data:`PANELS`, and return the union of their data points."""
    # Only one panel needs a customer attribute, and a separate join for it shuffles fewer columns than a shared one.
    star = PrejoinedStar(
        read_star(spark, star_dir), ("category", "price_band"), MEASURE_INPUT_COLUMNS
    )

    def refresh_panel(name: str) -> DataFrame:
        panel = PANELS[name]
        chart_data = panel.report(star).selectExpr(
            f"'{name}' AS panel",
            f"string({panel.label}) AS label",
            f"CAST({panel.value} AS DECIMAL(18, 3)) AS value",
            f"string({panel.band}) AS band",
            f"CAST({panel.avg_margin} AS DECIMAL(18, 2)) AS avg_margin",
        )
        return store(chart_data, f"{output_dir}/{name}.parquet")

    return union_by_name(run_in_parallel(spark, PANELS, refresh_panel).values())


# Management report datasets, grouped by sheet.
SHEETS: Mapping[str, Mapping[str, Report]] = {
    "Executive Summary": {
        "kpi_cards": kpis.kpi_cards,
        "yearly_performance": trends.yearly_performance,
    },
    "Category Analytics": {"category_margin_bands": products.category_margin_bands},
    "Region and Store": {
        "region_performance": stores.region_performance,
        "top_stores_report": stores.top_stores_report,
    },
    "Promotion Analytics": {
        "promotion_discount_bands": promotions.promotion_discount_bands
    },
    "DWH Schema Info": {
        "schema_info": lambda star: build_table_inventory(star.tables).repartition(1)
    },
}


def export_report(spark: SparkSession, star_dir: str, output_dir: str) -> DataFrame:
    """Overwrite ``<sheet>/<dataset>.csv`` for each dataset in :data:`SHEETS`, and return control totals."""
    star = read_star(spark, star_dir)

    def export_dataset(dataset_key: tuple[str, str]) -> DataFrame:
        sheet, dataset = dataset_key
        exported = write_and_read_csv(
            SHEETS[sheet][dataset](star), f"{output_dir}/{sheet}/{dataset}.csv"
        )
        return _control_totals(
            exported, f"'{sheet}' AS sheet", f"'{dataset}' AS dataset"
        )

    dataset_keys = [
        (sheet, dataset) for sheet, datasets in SHEETS.items() for dataset in datasets
    ]
    return union_by_name(run_in_parallel(spark, dataset_keys, export_dataset).values())
