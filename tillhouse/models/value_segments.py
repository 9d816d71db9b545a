"""K-means customer segmentation on recency, frequency and monetary value (RFM), to compare with loyalty tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar, day
from tillhouse.functions.exact import total, total_sql
from tillhouse.operators.joins import lookup
from tillhouse.operators.reshape import measure
from tillhouse.sources.scratch import materialize, store
from tillhouse.warehouse.star import NET_SALES_FILTER

FEATURES = ("recency_days", "purchase_days", "revenue")


def customer_activity(
    sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute days since last purchase, distinct purchase days and revenue per paying customer in staged sales."""
    purchases = sales.filter(NET_SALES_FILTER).filter(
        "gross_revenue > 0 AND src_customer_id IS NOT NULL"
    )
    return (
        purchases.filter(calendar.covers("sale_date"))
        .groupBy(F.col("src_customer_id").alias("customer_id"))
        .agg(
            F.datediff(day(calendar.last_day), F.max("sale_date")).alias(
                "recency_days"
            ),
            F.count_distinct("sale_date").alias("purchase_days"),
            total("gross_revenue").alias("revenue"),
        )
    )


def compute_scaling_stats(activity: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of ``ln(1 + x)`` per feature. The log transform reduces skew."""
    moments = [
        {
            "feature": f"'{name}'",
            "mean": f"avg(log1p({name}))",
            "deviation": f"stddev_pop(log1p({name}))",
        }
        for name in FEATURES
    ]
    return measure(activity, moments)


def run(
    sales: DataFrame,
    output_dir: str,
    num_segments: int = 4,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return each customer's activity and ``segment``, numbered from 1 by ascending mean revenue.

    Also writes the ``scaling`` statistics and the ``segments`` with their centroids, which are
    sufficient to assign a new customer to a segment.
    """
    activity = materialize(customer_activity(sales, calendar), "customer-activity")
    scaling_stats = store(
        compute_scaling_stats(activity), f"{output_dir}/scaling.parquet"
    ).collect()
    scaled = {
        feature: F.expr(
            f"(log1p({feature}) - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        )
        for feature, mean, stddev in scaling_stats
    }
    if any(row.deviation for row in scaling_stats):
        features_df = activity.withColumn(
            "features", array_to_vector(F.array(*(scaled[name] for name in FEATURES)))
        )
        clustered = (
            KMeans(k=num_segments, seed=1, maxIter=100, tol=0.005)
            .fit(features_df)
            .transform(features_df)
        )
    else:
        clustered = activity.withColumn("prediction", F.lit(0))

    centroids = (
        clustered.groupBy("prediction")
        .agg(
            F.count("*").alias("customers"),
            F.expr(f"{total_sql('revenue')} / count(*)").alias("mean_revenue"),
            *(F.avg(scaled[name]).alias(f"scaled_{name}") for name in FEATURES),
        )
        .withColumn(
            "segment", F.expr("row_number() OVER (ORDER BY mean_revenue, prediction)")
        )
    )
    segment_mapping = store(centroids, f"{output_dir}/segments.parquet").select(
        "prediction", "segment"
    )
    return lookup(clustered, {"prediction": segment_mapping}).select(
        *activity.columns, "segment"
    )
