"""The three views that BI tools query. All of them include returns."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.analytics.measures import DISTINCT_COUNTS, summarize
from tillhouse.functions.exact import CRORE, ratio_sql, total_sql
from tillhouse.warehouse.star import SalesModel, select_attributes

# Each view column as a measure of ``summarize``, and as plain SQL, which is all that a catalog can keep.
_COLUMNS = {
    "transactions": ("transactions", "count(DISTINCT sales_key)"),
    "unique_customers": ("customers", "count(DISTINCT customer_key)"),
    "units_sold": ("units_sold", "sum(quantity)"),
    "returns": ("returns", "sum(return_flag)"),
    "gross_revenue": ("revenue", total_sql("gross_revenue")),
    "gross_profit": ("profit", total_sql("gross_profit")),
    "revenue_crore": ("revenue_crore", ratio_sql(total_sql("gross_revenue"), CRORE)),
    "profit_crore": ("profit_crore", ratio_sql(total_sql("gross_profit"), CRORE)),
    "avg_margin_pct": (
        "avg_margin",
        ratio_sql(
            total_sql("profit_margin_pct", wide=True), "count(profit_margin_pct)"
        ),
    ),
}


@dataclass(frozen=True)
class View:
    """Sales grouped by dimension attributes."""

    name: str
    by: tuple[str, ...]
    measures: tuple[str, ...]

    def publish(self, star: SalesModel) -> DataFrame:
        """Make the view available under its name in the star's session, and return its rows."""
        sources = [_COLUMNS[name][0] for name in self.measures]
        summary = summarize(
            star,
            *self.by,
            net=False,
            distinct=[name for name in sources if name in DISTINCT_COUNTS],
        )
        summary.select(*self.by, *sources).toDF(
            *self.by, *self.measures
        ).createOrReplaceTempView(self.name)
        return summary.sparkSession.table(self.name)

    def definition(self, tables: Mapping[str, str]) -> str:
        """The view's query over a star in the catalog, given each table's qualified name."""
        groups = ", ".join(self.by)
        measures = ", ".join(f"{_COLUMNS[name][1]} AS {name}" for name in self.measures)
        joins = " ".join(
            f"JOIN (SELECT {d.key}, {', '.join(selected)} FROM {tables[d.table]}) USING ({d.key})"
            for d, selected in select_attributes(self.by).items()
        )
        return f"SELECT {groups}, {measures} FROM {tables['fact_sales']} {joins} GROUP BY {groups}"


DAILY_SALES = View(
    "v_daily_sales",
    by=(
        "full_date",
        "year",
        "month_name",
        "quarter",
        "is_weekend",
        "is_festival_month",
    ),
    measures=(
        "transactions",
        "units_sold",
        "gross_revenue",
        "gross_profit",
        "avg_margin_pct",
        "returns",
    ),
)

CATEGORY_PERFORMANCE = View(
    "v_category_performance",
    by=("category", "subcategory", "year", "quarter"),
    measures=("transactions", "revenue_crore", "profit_crore", "avg_margin_pct"),
)

STORE_PERFORMANCE = View(
    "v_store_performance",
    by=("store_name", "city", "state", "region", "store_format", "store_tier", "year"),
    measures=(
        "transactions",
        "revenue_crore",
        "profit_crore",
        "avg_margin_pct",
        "unique_customers",
    ),
)

VIEWS = (DAILY_SALES, CATEGORY_PERFORMANCE, STORE_PERFORMANCE)
