import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.rows import make_df, make_feeds, values
from tillhouse.analytics.measures import summarize
from tillhouse.functions.exact import (
    CRORE,
    hundredths_sql,
    ratio,
    total,
    total_or_zero,
    total_sql,
)
from tillhouse.warehouse.star import FeedStar

MAX_AMOUNT = Decimal("999999999999.99")
amounts = st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2)


def reference_round(quotient, places):
    unscaled = math.floor(abs(quotient) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if quotient >= 0 else -unscaled).scaleb(-places)


@given(
    st.lists(st.tuples(amounts, amounts.filter(bool)), min_size=100, max_size=100),
    st.integers(0, 3),
)
def test_ratio_rounds_exact_quotient_half_away_from_zero(spark, pairs, places):
    result = make_df(spark, "n decimal(14,2), d decimal(14,2)", pairs).select(
        ratio("n", "d", places).alias("r")
    )
    assert values(result, "r") == [
        reference_round(Fraction(n) / Fraction(d), places) for n, d in pairs
    ]


@pytest.mark.parametrize(
    ("amount", "expected"),
    [
        ("49999.99", "0.00"),
        ("50000.00", "0.01"),
        ("-50000.00", "-0.01"),
        ("-49999.99", "0.00"),
    ],
)
def test_ratio_avoids_double_rounding_at_max_decimal_precision(spark, amount, expected):
    result = make_df(spark, "n decimal(38,2)", [(amount,)]).select(
        ratio("n", CRORE).alias("r")
    )
    assert values(result, "r") == [Decimal(expected)]


def test_ratio_returns_null_for_zero_divisor_or_null_operand(spark):
    result = make_df(spark, "n int, d int", [(1, 0), (1, None), (None, 1)]).select(
        ratio("n", "d").alias("r")
    )
    assert values(result, "r") == [None, None, None]


def test_hundredths_are_exact_up_to_fifteen_digits(spark):
    rng = random.Random(1)
    hundredths = [
        rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, 15))
        for _ in range(20_000)
    ] + [10**15 - 1]
    df = make_df(
        spark, "a decimal(15,2)", [(Decimal(value).scaleb(-2),) for value in hundredths]
    )
    assert values(df.selectExpr(f"{hundredths_sql('a')} AS h"), "h") == hundredths


@given(st.lists(amounts | st.none(), min_size=50, max_size=50).filter(any))
def test_total_matches_decimal_sum(spark, terms):
    result = make_df(spark, "a decimal(14,2)", [(term,) for term in terms]).select(
        total("a").alias("t")
    )
    assert values(result, "t") == [sum(term for term in terms if term is not None)]


def test_totals_beyond_64_bits_do_not_overflow(spark):
    wide_amount = Decimal("-9999999999999999.99")
    df = spark.range(200_000).selectExpr(f"{MAX_AMOUNT} AS a", f"{wide_amount} AS b")
    assert values(df.selectExpr(total_sql("a"), total_sql("b", wide=True))) == [
        (200_000 * MAX_AMOUNT, 200_000 * wide_amount)
    ]


def test_average_margin_is_exact_at_amount_type_limits(spark):
    cent = Decimal("0.01")
    pairs = [
        (MAX_AMOUNT, cent),
        (MAX_AMOUNT, 3 * cent),
        (-MAX_AMOUNT, 7),
        (cent, 200),
        (-cent, 200),
    ]
    sales = [
        {"gross_profit": profit, "gross_revenue": revenue} for profit, revenue in pairs
    ]
    star = FeedStar(make_feeds(spark, stg_sales=sales))
    margins = [
        reference_round(100 * Fraction(profit) / Fraction(revenue), 2)
        for profit, revenue in pairs
    ]
    assert values(star.sales(), "profit_margin_pct") == margins
    assert values(summarize(star), "avg_margin") == [
        reference_round(Fraction(sum(margins)) / len(margins), 2)
    ]


def test_totals_handle_all_null_input(spark):
    assert values(
        make_df(spark, "a decimal(14,2)", [(None,)]).select(
            total("a"), total_or_zero("a")
        )
    ) == [(None, 0)]
