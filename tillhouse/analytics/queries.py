"""Business reports computed directly from a feed directory.

To query a persisted star schema, see :mod:`tillhouse.analytics.questions`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    kpis,
    loyalty,
    products,
    promotions,
    sketches,
    stores,
    trends,
    views,
)
from tillhouse.schedule import YEAR_END_CLOSE
from tillhouse.sources.feeds import Feeds, read_feeds
from tillhouse.sources.scratch import new_folder, store
from tillhouse.warehouse.dimensions import staged_products
from tillhouse.warehouse.history import build_tier_history
from tillhouse.warehouse.star import read_feed_star


def _build_tier_history(feeds: Feeds) -> DataFrame:
    return build_tier_history(feeds.customers, feeds.tier_changes)


def v_daily_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the view of sales by calendar day."""
    return views.DAILY_SALES.publish(read_feed_star(spark, feed_dir))


def v_category_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the view of sales by category, subcategory and quarter."""
    return views.CATEGORY_PERFORMANCE.publish(read_feed_star(spark, feed_dir))


def v_store_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the view of yearly sales and customers by store."""
    return views.STORE_PERFORMANCE.publish(read_feed_star(spark, feed_dir))


def yearly_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue, profit, margin and active customer count by year."""
    return trends.yearly_performance(read_feed_star(spark, feed_dir))


def monthly_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue by month."""
    return trends.monthly_trend(read_feed_star(spark, feed_dir))


def monthly_rolling_ytd(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return monthly revenue with its three-month rolling average and year-to-date total."""
    return trends.monthly_rolling_ytd(read_feed_star(spark, feed_dir))


def monthly_revenue_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return monthly revenue with a colour band relative to all other months."""
    return trends.monthly_revenue_bands(read_feed_star(spark, feed_dir))


def weekday_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank the days of the week by revenue."""
    return trends.weekday_performance(read_feed_star(spark, feed_dir))


def festival_uplift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare sales in festival months with the rest of the year."""
    return trends.festival_uplift(read_feed_star(spark, feed_dir))


def festival_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return sales row count, basket size, revenue and discount for festival and regular months."""
    return trends.festival_summary(read_feed_star(spark, feed_dir))


def festival_basket(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return chart data comparing baskets in festival and regular months."""
    return trends.festival_basket(read_feed_star(spark, feed_dir))


def category_quarter_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return sales by year, quarter and category, with each row's share of that year's revenue."""
    return products.category_quarter_revenue(read_feed_star(spark, feed_dir))


def category_yoy(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return year-over-year revenue growth by category."""
    return products.category_yoy(read_feed_star(spark, feed_dir))


def category_yoy_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the first 20 rows of year-over-year category growth for the summary report."""
    return products.category_yoy_summary(read_feed_star(spark, feed_dir))


def category_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue, margin and return rate by category."""
    return products.category_performance(read_feed_star(spark, feed_dir))


def category_margin_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return category performance with a traffic-light band based on margin."""
    return products.category_margin_bands(read_feed_star(spark, feed_dir))


def price_band_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue, margin and volume by price band."""
    return products.price_band_performance(read_feed_star(spark, feed_dir))


def price_band_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue, margin and return rate by price band and category."""
    return products.price_band_category(read_feed_star(spark, feed_dir))


def store_rank_in_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank stores by revenue within their region, and include revenue per square foot."""
    return stores.store_rank_in_region(read_feed_star(spark, feed_dir))


def top_stores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top 10 stores by revenue."""
    return stores.top_stores(read_feed_star(spark, feed_dir))


def top_stores_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top 20 stores by revenue, with their regions."""
    return stores.top_stores_report(read_feed_star(spark, feed_dir))


def region_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue, margin and active store count by region."""
    return stores.region_performance(read_feed_star(spark, feed_dir))


def region_format_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank combinations of region and store format by revenue."""
    return stores.region_format_rank(read_feed_star(spark, feed_dir))


def store_geo_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roll up sales by city, state and region, with a grand total, for drill-down reporting."""
    return stores.store_geo_rollup(read_feed_star(spark, feed_dir))


def promotion_effectiveness(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare promotions by volume, revenue, margin, returns and relative basket size."""
    return promotions.promotion_effectiveness(read_feed_star(spark, feed_dir))


def promotion_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue, margin and volume by promotion."""
    return promotions.promotion_performance(read_feed_star(spark, feed_dir))


def promotion_discount_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return promotion performance with a traffic-light band based on discount depth."""
    return promotions.promotion_discount_bands(read_feed_star(spark, feed_dir))


def promotion_lift_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each promotion's lift over full-price sales in the same category."""
    return promotions.promotion_lift_by_category(read_feed_star(spark, feed_dir))


def customer_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return sales by loyalty tier, age group and income bracket."""
    return customers.customer_segments(read_feed_star(spark, feed_dir))


def loyalty_revenue_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return customer count, basket size and revenue share by loyalty tier."""
    return customers.loyalty_revenue_share(read_feed_star(spark, feed_dir))


def loyalty_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return customer count, revenue and basket size by loyalty tier."""
    return customers.loyalty_performance(read_feed_star(spark, feed_dir))


def loyalty_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the revenue mix by tier for the loyalty pie chart."""
    return customers.loyalty_mix(read_feed_star(spark, feed_dir))


def executive_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return company-wide KPIs as a single row."""
    return kpis.executive_kpis(read_feed_star(spark, feed_dir))


def report_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the management report's headline KPIs."""
    return kpis.report_kpis(read_feed_star(spark, feed_dir))


def kpi_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the six KPIs shown at the end of the summary report."""
    return kpis.kpi_summary(read_feed_star(spark, feed_dir))


def kpi_cards(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the seven labelled KPI cards for the dashboard banner."""
    return kpis.kpi_cards(read_feed_star(spark, feed_dir))


def load_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the control totals expected from a full load: revenue, profit and average margin."""
    return kpis.load_totals(read_feed_star(spark, feed_dir))


def batch_lineage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the fact table's row count, revenue and date range by monthly load batch."""
    return kpis.batch_lineage(read_feed_star(spark, feed_dir))


def sales_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Materialize the sales cube over fiscal year, category, store format and channel."""
    return store(
        kpis.sales_cube(read_feed_star(spark, feed_dir)),
        new_folder(spark, "sales-cube"),
    )


def scd_version_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each customer's SCD Type 2 loyalty tier history."""
    return loyalty.scd_version_history(_build_tier_history(read_feeds(spark, feed_dir)))


def scd_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count versions, current customers and open-ended records by loyalty tier."""
    return loyalty.scd_audit(_build_tier_history(read_feeds(spark, feed_dir)))


def tier_transition_matrix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count transitions between loyalty tiers by year."""
    return loyalty.tier_transition_matrix(
        _build_tier_history(read_feeds(spark, feed_dir))
    )


def tier_revenue_attribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return revenue by the customer's tier at the time of sale and their current tier."""
    feeds = read_feeds(spark, feed_dir)
    return loyalty.tier_revenue_attribution(feeds.sales, _build_tier_history(feeds))


def late_change_restatement(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return sales reported at the year-end close whose tier is restated by late-arriving changes."""
    feeds = read_feeds(spark, feed_dir)
    return loyalty.late_change_restatement(
        feeds.sales, feeds.customers, feeds.tier_changes, YEAR_END_CLOSE
    )


def customer_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each cohort, defined by month of first purchase."""
    feeds = read_feeds(spark, feed_dir)
    return customers.cohort_retention(feeds.sales, feeds.customers)


def product_abc_classes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    feeds = read_feeds(spark, feed_dir)
    return products.abc_classes(feeds.sales, feeds.products)


def category_affinity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the 15 category pairs most often sold in the same store on the same day."""
    return baskets.category_affinity(read_feed_star(spark, feed_dir))


def basket_product_affinity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return products bought in the same basket, with confidence and lift."""
    return baskets.basket_product_affinity(read_feeds(spark, feed_dir).sales)


def frequent_subcategory_sets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return frequent itemsets, of any size, of subcategories bought in the same basket."""
    feeds = read_feeds(spark, feed_dir)
    return baskets.frequent_subcategory_sets(
        feeds.sales, staged_products(feeds.products)
    )


def approx_customer_reach(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Materialize a customer HyperLogLog sketch per store and year, and merge them to estimate all rollups."""
    sketches_df = store(
        sketches.reach_sketches(read_feeds(spark, feed_dir).sales),
        new_folder(spark, "reach-sketches"),
    )
    return sketches.customer_reach(sketches_df)


def approx_basket_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return approximate percentiles of revenue per sale, by category and year."""
    return sketches.basket_percentiles(read_feed_star(spark, feed_dir))
