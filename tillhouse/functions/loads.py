"""Filters that split a staged feed into incremental loads by ``etl_load_date``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import day


def arrived_between(after: date | None, through: date | None) -> Column:
    """Return a predicate for non-null load dates in ``(after, through]``. ``None`` means unbounded."""
    load_date = F.col("etl_load_date")
    condition = load_date.isNotNull()
    if after is not None:
        condition &= load_date > day(after)
    if through is not None:
        condition &= load_date <= day(through)
    return condition


def loads(cutoffs: Sequence[date], undated_last: bool = False) -> list[Column]:
    """Return one load filter per inclusive cutoff date, plus one for rows after the last cutoff.

    Every row matches exactly one filter. Rows with a null load date are assigned to the first load,
    or to the last if ``undated_last`` is set.
    """
    filters = [
        arrived_between(after, through)
        for after, through in zip([None, *cutoffs], [*cutoffs, None])
    ]
    filters[-1 if undated_last else 0] |= F.col("etl_load_date").isNull()
    return filters
