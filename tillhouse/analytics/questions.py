"""Run a named report or an ad hoc SQL query against a persisted star schema."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    kpis,
    products,
    promotions,
    sketches,
    stores,
    trends,
)
from tillhouse.analytics.views import VIEWS
from tillhouse.warehouse.star import SalesModel
from tillhouse.warehouse.storage import read_star

# Registry of reports whose only required input is the star schema.
REPORTS: dict[str, Callable[[SalesModel], DataFrame]] = {
    view.name: view.publish for view in VIEWS
} | {
    name: function
    for module in (
        baskets,
        customers,
        kpis,
        products,
        promotions,
        sketches,
        stores,
        trends,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "star" in function.__annotations__
}
REPORTS["approx_basket_percentiles"] = REPORTS.pop("basket_percentiles")


def run_report(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    """Run the named report from :data:`REPORTS` using only the persisted tables."""
    if name not in REPORTS:
        raise ValueError(
            f"A star has no report {name}; it has {', '.join(sorted(REPORTS))}"
        )
    return REPORTS[name](read_star(spark, star_dir))


def run_sql(spark: SparkSession, star_dir: str, query: str) -> DataFrame:
    """Register the six persisted tables as temp views and run ``query``. Non-query statements are rejected."""
    spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    for name, table_df in read_star(spark, star_dir).tables.items():
        table_df.createOrReplaceTempView(name)
    return spark.sql(query)
