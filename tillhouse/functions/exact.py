"""Exact arithmetic for monetary amounts.

Arguments are SQL expressions, and the ``*_sql`` functions also return SQL, so that DataFrame code
and catalog views share one definition of every rounding rule.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

CRORE = 10_000_000

_LOW_BITS = 20


def ratio_sql(numerator: str, denominator: str | int, scale: int = 2) -> str:
    """Return SQL for the exact quotient rounded half away from zero. Division by zero yields null.

    Decimal division already rounds, so rounding again can be off by one in the last digit. Integer
    division in half-units of that digit preserves enough precision to round correctly just once.
    """
    half_units = f"(({numerator}) * {2 * 10**scale}L) div nullif({denominator}, 0)"
    half_unit = Decimal(5).scaleb(-scale - 1)
    return (
        f"CAST(round(({half_units}) * {half_unit:f}, {scale}) AS DECIMAL(18, {scale}))"
    )


def ratio(numerator: str, denominator: str | int, scale: int = 2) -> Column:
    """Return :func:`ratio_sql` as a Column."""
    return F.expr(ratio_sql(numerator, denominator, scale))


def percent(numerator: str, denominator: str, scale: int = 2) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return ratio(f"100 * ({numerator})", denominator, scale)


def round_fraction(value: Fraction, scale: int) -> Decimal:
    """Round a fraction half away from zero, for the rare case where its terms exceed decimal precision."""
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def hundredths_sql(amount: str, wide: bool = False) -> str:
    """Return SQL that converts a scale-2 decimal to a BIGINT of hundredths for much faster arithmetic.

    For up to 15 digits, the floating-point error is within 0.25, so rounding to the nearest integer is exact.
    Set ``wide`` to support up to 18 digits using slower decimal arithmetic.
    """
    return (
        f"bigint(({amount}) * 100)" if wide else f"bigint(rint(double({amount}) * 100))"
    )


def split_amount_sql(amount: str, wide: bool = False) -> tuple[str, str]:
    """Return SQL for the high and low bits of an amount in hundredths, to be summed separately.

    Spark sums wide decimals as heap objects, at several times the cost of two integer sums. A single
    integer sum could overflow; two cover the full ``DECIMAL(24, 2)`` range for 8 trillion rows.
    """
    hundredths = hundredths_sql(amount, wide)
    return (
        f"shiftright({hundredths}, {_LOW_BITS})",
        f"({hundredths} & {2**_LOW_BITS - 1})",
    )


def join_amount_sql(high: str, low: str) -> str:
    """Return SQL that recombines the summed parts from :func:`split_amount_sql` into a decimal amount."""
    return f"CAST((CAST({high} AS DECIMAL(19, 0)) * {2**_LOW_BITS} + {low}) * 0.01 AS DECIMAL(24, 2))"


def total_sql(amount: str, wide: bool = False) -> str:
    """Return SQL for the exact sum of a scale-2 decimal. It ignores nulls and yields null if there are no values."""
    high, low = split_amount_sql(amount, wide)
    return join_amount_sql(f"sum({high})", f"sum({low})")


def total(amount: str, wide: bool = False) -> Column:
    """Return :func:`total_sql` as a Column."""
    return F.expr(total_sql(amount, wide))


def total_or_zero(amount: str) -> Column:
    """Return :func:`total`, or 0 if there are no non-null values."""
    return F.expr(f"coalesce({total_sql(amount)}, 0)")
