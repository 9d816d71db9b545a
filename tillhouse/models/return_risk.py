"""Predict the probability that a sold item is returned.

The model is a logistic regression on category, channel and discount. Sales with identical features
and label are pre-aggregated into one weighted row, so each optimiser iteration reads only a few
thousand rows and the sales are scanned once.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_years_sql
from tillhouse.operators.reshape import explode_records
from tillhouse.sources.scratch import materialize, store
from tillhouse.warehouse.star import SalesModel

FEATURES = ["category", "channel", "discount"]

# Feature hashing needs no fitted vocabulary and handles null and unseen categorical values.
_HASHED_FEATURES = 2**14

# Precision of the Gaussian prior (L2 penalty) on each coefficient, which shrinks rare values toward the average.
_PRIOR_PRECISION = 1.0


def _build_labeled_examples(
    star: SalesModel, first_year: int, last_year: int
) -> DataFrame:
    """Return labeled sales, with the discount rounded to whole percent and scaled to match the other features."""
    discount = F.expr("double(round(least(greatest(discount_pct, 0), 100))) / 25")
    labeled_filter = f"return_flag IN (0, 1) AND {in_years_sql(first_year, last_year)}"
    return star.sales("category", where=labeled_filter).withColumn("discount", discount)


def count_outcomes(star: SalesModel, first_year: int, holdout_year: int) -> DataFrame:
    """Count sales per feature and label combination as ``weight``, separately for training and holdout."""
    examples = _build_labeled_examples(star, first_year, holdout_year)
    is_training = F.expr(f"year(sale_date) < {holdout_year} AS is_training")
    return examples.groupBy(is_training, *FEATURES, "return_flag").agg(
        F.count("*").cast("double").alias("weight")
    )


def train(outcomes: DataFrame) -> PipelineModel:
    """Fit the model on the training split of :func:`count_outcomes`."""
    # A pseudocount of 0.5 per class keeps the fit finite when one class is absent.
    prior = outcomes.sparkSession.range(0, 2, 1, 1).selectExpr(
        "int(id) AS return_flag", "0.5D AS weight"
    )
    train_df = outcomes.filter("is_training").unionByName(
        prior, allowMissingColumns=True
    )
    n_sales = train_df.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        labelCol="return_flag",
        weightCol="weight",
        regParam=_PRIOR_PRECISION / n_sales,
        standardization=False,
        tol=1e-5,
    )
    # Sort the rows so that the fit is exactly reproducible.
    return Pipeline(stages=[hasher, regression]).fit(
        train_df.orderBy(*FEATURES, "return_flag")
    )


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("return_probability")
    )


def score(model: PipelineModel, star: SalesModel, year: int) -> DataFrame:
    """Predict ``return_probability`` for each sale in ``year``."""
    return _predict(model, _build_labeled_examples(star, year, year)).selectExpr(
        "sales_key AS src_txn_id",
        "sale_date",
        "channel",
        "category",
        "return_flag",
        "return_probability",
    )


def evaluate(model: PipelineModel, outcomes: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error (Brier score) on the holdout year for the model and a baseline.

    The baseline predicts the training return rate of the sale's category and channel.
    """

    def training_rate_sql(window: str) -> str:
        train_weight = "IF(is_training, weight, NULL)"
        return f"sum({train_weight} * return_flag) OVER ({window}) / sum({train_weight}) OVER ({window})"

    baseline = F.expr(
        f"coalesce({training_rate_sql('PARTITION BY category, channel')}, {training_rate_sql('')})"
    )
    holdout_df = (
        _predict(model, outcomes)
        .withColumn("baseline", baseline)
        .filter("NOT is_training")
    )
    scorers = [
        {
            "scorer": f"'{name}'",
            "score": column,
            "returned": "weight * return_flag",
            "sales": "weight",
        }
        for name, column in {
            "model": "return_probability",
            "baseline": "baseline",
        }.items()
    ]
    return (
        explode_records(holdout_df, scorers)
        .groupBy("scorer", "score")
        .agg(
            F.sum("returned").alias("returned"), F.expr("sum(sales - returned) AS kept")
        )
        .withColumn(
            "kept_below",
            F.expr("sum(kept) OVER (PARTITION BY scorer ORDER BY score) - kept / 2"),
        )
        .groupBy("scorer")
        .agg(
            F.expr(
                "try_divide(sum(returned * kept_below), sum(returned) * sum(kept)) AS area_under_roc"
            ),
            F.expr(
                "sum(returned * pow(1 - score, 2) + kept * pow(score, 2)) / sum(returned + kept) AS squared_error"
            ),
        )
    )


def run(
    star: SalesModel, output_dir: str, first_year: int, holdout_year: int
) -> DataFrame:
    """Train on the years before ``holdout_year``, save ``model`` and ``quality``, and score with the saved model."""
    outcomes = materialize(
        count_outcomes(star, first_year, holdout_year), "return-outcomes"
    )
    train(outcomes).write().overwrite().save(f"{output_dir}/model")
    model = PipelineModel.load(f"{output_dir}/model")
    store(evaluate(model, outcomes), f"{output_dir}/quality.parquet")
    return score(model, star, holdout_year)
