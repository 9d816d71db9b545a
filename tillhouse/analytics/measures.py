"""Measure definitions shared by all reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.exact import (
    CRORE,
    join_amount_sql,
    percent,
    ratio_sql,
    split_amount_sql,
)
from tillhouse.operators.codes import code_sql, decode
from tillhouse.operators.totals import DistinctCount, aggregate_totals
from tillhouse.warehouse.dimensions import (
    CUSTOMER,
    SOURCE_DIMENSIONS,
    PRODUCT,
    STORE,
    DimensionSpec,
)
from tillhouse.warehouse.star import (
    ALL_SALES_FILTER,
    ATTRIBUTES,
    NET_SALES_FILTER,
    SalesModel,
    select_attributes,
)

_DISTINCT_COUNT_DIMENSIONS = {
    "customers": CUSTOMER,
    "stores": STORE,
    "products": PRODUCT,
}

# Exact distinct counts, computed only on request.
DISTINCT_COUNTS = ("transactions", *_DISTINCT_COUNT_DIMENSIONS)

_AMOUNT_COLUMNS = {
    "revenue": "gross_revenue",
    "profit": "gross_profit",
    "margin": "profit_margin_pct",
    "discount": "discount_pct",
}

# Non-key fact table columns that the measures read.
MEASURE_INPUT_COLUMNS = ("quantity", "return_flag", *_AMOUNT_COLUMNS.values())

# The average margin is a simple average over sales, not weighted by revenue.
_ROUNDED_MEASURES = {
    "revenue_crore": ratio_sql("revenue", CRORE),
    "profit_crore": ratio_sql("profit", CRORE),
    "avg_basket_size": ratio_sql("revenue", "revenue_rows", 0),
    "avg_margin": ratio_sql("margin", "margin_rows"),
    "avg_discount": ratio_sql("discount", "discount_rows"),
    "return_rate": ratio_sql("100 * returns", "sale_rows"),
}


def _sum_terms() -> dict[str, str]:
    terms = {
        "sale_rows": "1",
        "units_sold": "int(quantity)",
        "quantity_rows": "int(quantity IS NOT NULL)",
        "returns": "int(return_flag)",
    }
    for name, column in _AMOUNT_COLUMNS.items():
        terms[f"_{name}_high"], terms[f"_{name}_low"] = split_amount_sql(
            column, wide=name == "margin"
        )
        terms[f"{name}_rows"] = f"int({column} IS NOT NULL)"
    return terms


_SUMS = _sum_terms()


@dataclass(frozen=True)
class _LabelCode:
    """Attributes of one dimension, encoded as a single grouping key during aggregation."""

    dimension: DimensionSpec
    labels: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.labels[0]}_code"

    @property
    def columns(self) -> list[str]:
        return [ATTRIBUTES[label][1] for label in self.labels]


def _label_codes(group_cols: Sequence[str], one_each: bool) -> list[_LabelCode]:
    """Return one label code per source dimension in ``group_cols``.

    With ``one_each``, return one per attribute instead, so subtotals can roll up attributes individually.
    """
    codes = []
    for dimension in SOURCE_DIMENSIONS:
        labels = tuple(
            name
            for name in group_cols
            if name in ATTRIBUTES and ATTRIBUTES[name][0] == dimension
        )
        groups = [(label,) for label in labels] if one_each else [labels]
        codes += [_LabelCode(dimension, group) for group in groups if group]
    return codes


def _counter(star: SalesModel, name: str, sales: DataFrame) -> DistinctCount:
    return (
        DistinctCount("sales_key")
        if name == "transactions"
        else star.distinct_members(_DISTINCT_COUNT_DIMENSIONS[name], sales)
    )


def summarize(
    star: SalesModel,
    *group_cols: str,
    net: bool = True,
    distinct: Sequence[str] = (),
    subtotals: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate all standard measures by ``group_cols``. Spark prunes any that the caller does not select.

    The result has the grouping columns, the requested :data:`DISTINCT_COUNTS`, and:

    - ``sale_rows``, ``units_sold`` and ``returns``;
    - the exact sums ``revenue``, ``profit``, ``margin`` and ``discount``, their non-null counts
      (``revenue_rows`` and so on), and ``quantity_rows``;
    - the rounded measures ``revenue_crore``, ``profit_crore``, ``avg_basket_size``, ``avg_margin``,
      ``avg_discount`` and ``return_rate``.

    For ``subtotals`` see :func:`tillhouse.operators.totals.aggregate_totals`.
    """
    # Only distinct counts shuffle enough rows to justify the cost of encoding labels.
    codes = _label_codes(group_cols, one_each=subtotals is not None) if distinct else []
    code_col_by_label = {label: code.name for code in codes for label in code.labels}

    def to_group_keys(columns: Sequence[str]) -> list[str]:
        return list(
            dict.fromkeys(code_col_by_label.get(name, name) for name in columns)
        )

    selections = select_attributes(
        name for name in group_cols if name not in code_col_by_label
    )
    for code in codes:
        selections.setdefault(code.dimension, []).append(
            f"{code_sql(code.columns)} AS {code.name}"
        )
    sales_df = star.join(
        selections, group_cols, NET_SALES_FILTER if net else ALL_SALES_FILTER
    )
    distinct_counts = {name: _counter(star, name, sales_df) for name in distinct}
    totals_df = aggregate_totals(
        sales_df,
        to_group_keys(group_cols),
        _SUMS,
        distinct_counts,
        subtotals and [to_group_keys(level) for level in subtotals],
    )
    for code in codes:
        totals_df = decode(
            totals_df,
            code.name,
            star.members(code.dimension).select(*code.columns).toDF(*code.labels),
        )

    return totals_df.selectExpr(
        *(name for name in totals_df.columns if not name.startswith("_")),
        *(
            f"{join_amount_sql(f'_{name}_high', f'_{name}_low')} AS {name}"
            for name in _AMOUNT_COLUMNS
        ),
    ).selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in _ROUNDED_MEASURES.items())
    )


def revenue_share_pct(*partition_cols: str) -> Column:
    """Return a summary row's unrounded revenue as a percentage of its window partition's total."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return percent("revenue", f"sum(revenue) OVER ({partition_clause})")


def revenue_rank(*partition_cols: str) -> Column:
    """Rank summary rows by unrounded revenue, descending. Ties share a rank, and null revenue ranks last."""
    return F.rank().over(Window.partitionBy(*partition_cols).orderBy(F.desc("revenue")))


def revenue_sort_order(*tiebreaker_cols: str) -> list[Column]:
    """Return the sort order for a summary: revenue descending, then tiebreakers ascending, with nulls last."""
    return [F.desc("revenue"), *(F.asc_nulls_last(name) for name in tiebreaker_cols)]
