"""Post-load checks on the star schema, for constraints that a database would enforce but files do not."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.exact import ratio_sql
from tillhouse.operators.reshape import union_by_name, explode_records
from tillhouse.operators.totals import DistinctCount, aggregate_totals
from tillhouse.quality.checks import orphan_sales
from tillhouse.schemas import STAR_TABLE_SCHEMAS
from tillhouse.warehouse.facts import enrich_sales_without_defaults
from tillhouse.warehouse.star import Star

# Each of these tables has one NOT NULL column in addition to its primary key (its first column).
MANDATORY_COLUMNS = {
    "dim_date": "full_date",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_store": "store_id",
}

# A margin below this percentage is more likely a pricing error than a loss leader.
DEEP_LOSS_MARGIN = -10

_VALID_SALE_CONDITION = "gross_revenue > 0 AND quantity > 0 AND date_key IS NOT NULL"
_SCORECARD_METRICS = {
    "total_records": "count(*)",
    "zero_revenue": "count_if(gross_revenue <= 0)",
    "zero_quantity": "count_if(quantity <= 0)",
    "negative_margin": f"count_if(profit_margin_pct < {DEEP_LOSS_MARGIN})",
    "null_date_key": "count_if(date_key IS NULL)",
    "null_customer_key": "count_if(customer_key IS NULL)",
    "data_quality_score_pct": ratio_sql(
        f"100 * count_if({_VALID_SALE_CONDITION})", "count(*)"
    ),
}


def check_key_constraints(star: Star) -> DataFrame:
    """Count each table's primary key violations (nulls and duplicates) and NOT NULL violations."""

    def check_table(table: str) -> DataFrame:
        primary_key = STAR_TABLE_SCHEMAS[table].names[0]
        sum_exprs = {"all_rows": "1"}
        rules = [(primary_key, "primary_key", "all_rows - distinct_keys")]
        if mandatory_column := MANDATORY_COLUMNS.get(table):
            sum_exprs["nulls"] = f"int({mandatory_column} IS NULL)"
            rules.append((mandatory_column, "not_null", "nulls"))
        results = [
            {
                "table_name": f"'{table}'",
                "column_name": f"'{column}'",
                "rule": f"'{rule}'",
                "violations": violations,
            }
            for column, rule, violations in rules
        ]
        return explode_records(
            aggregate_totals(
                star.tables[table],
                [],
                sum_exprs,
                {"distinct_keys": DistinctCount(primary_key)},
            ).fillna(0),
            results,
        )

    return union_by_name(check_table(table) for table in STAR_TABLE_SCHEMAS)


def fact_scorecard(fact: DataFrame) -> DataFrame:
    """Report invalid amounts, large losses, null keys and the percentage of dated sales with positive amounts."""
    return fact.selectExpr(
        *(f"{expr} AS {name}" for name, expr in _SCORECARD_METRICS.items())
    )


def staged_scorecard(
    sales: DataFrame, customers: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute :func:`fact_scorecard` before default keys mask nulls. Customers are looked up per id, not per sale."""
    metric_exprs = (
        f"{expr} AS {name}"
        for name, expr in _SCORECARD_METRICS.items()
        if name != "null_customer_key"
    )
    scorecard = enrich_sales_without_defaults(sales, {}, calendar).selectExpr(
        *metric_exprs
    )
    return scorecard.withColumn(
        "null_customer_key", orphan_sales(sales, customers).scalar()
    ).select(*_SCORECARD_METRICS)


def quality_summary(fact: DataFrame) -> DataFrame:
    """Return the quality score and the :func:`fact_scorecard` metrics that contribute to it."""
    metric_names = (
        "total_records",
        "zero_revenue",
        "zero_quantity",
        "null_date_key",
        "data_quality_score_pct",
    )
    summary = fact.selectExpr(*(_SCORECARD_METRICS[name] for name in metric_names))
    return summary.toDF(
        "total_records",
        "bad_revenue",
        "bad_quantity",
        "null_date_key",
        "quality_score_pct",
    )
