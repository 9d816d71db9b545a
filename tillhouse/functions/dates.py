"""The warehouse calendar and helpers for date keys and batch IDs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for the current version of a dimension record.
OPEN_END_DATE = date(9999, 12, 31)

BATCH_PREFIX = "BATCH_"


def day(value: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return F.expr(f"DATE '{value.isoformat()}'")


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range that the warehouse reports on."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The calendar ends ({self.last_day}) before it starts ({self.first_day})"
            )

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def covers(self, date_col: str) -> Column:
        """Return whether the date is within the calendar range, or null for a null date."""
        return F.expr(
            f"{date_col} BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"
        )

    def booking_day(self, date_col: str) -> Column:
        """Return a sale's reporting date, falling back to ``first_day`` for null or out-of-range dates."""
        return F.when(self.covers(date_col), F.col(date_col)).otherwise(
            day(self.first_day)
        )


DEFAULT_CALENDAR = Calendar(date(2020, 1, 1), date(2024, 12, 31))


def date_key(value: Column) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return F.year(value) * 10_000 + F.month(value) * 100 + F.dayofmonth(value)


def in_years_sql(first_year: int, last_year: int) -> str:
    """Return a SQL predicate for sales in the inclusive year range, using date bounds to allow data skipping."""
    return f"sale_date BETWEEN DATE '{first_year}-01-01' AND DATE '{last_year}-12-31'"


def batch_id(date_col: str = "sale_date") -> Column:
    """The monthly load batch of a date, like ``BATCH_2024-03``; just the prefix for a null date."""
    return F.concat_ws("", F.lit(BATCH_PREFIX), F.date_format(date_col, "yyyy-MM"))


def in_batches(batches: Iterable[str], date_col: str = "sale_date") -> Column:
    """Return a predicate for dates in the given batches, using date ranges to allow data skipping."""
    conditions = ["false"]
    for batch in batches:
        if batch == BATCH_PREFIX:
            conditions.append(f"{date_col} IS NULL")
        elif batch.startswith(BATCH_PREFIX):
            month_start = date.fromisoformat(f"{batch.removeprefix(BATCH_PREFIX)}-01")
            conditions.append(
                f"{date_col} BETWEEN DATE '{month_start}' AND last_day(DATE '{month_start}')"
            )
        else:
            raise ValueError(f"{batch} is not a batch id like {BATCH_PREFIX}2024-03")
    return F.expr(" OR ".join(conditions))
