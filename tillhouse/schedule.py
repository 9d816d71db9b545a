"""Dates used by the built-in queries to replay the 2020-2024 history.

They are fixed so that a replay gives the same result whenever it runs. The jobs themselves take
their dates as arguments.
"""

from datetime import date

# The day after the last historical load.
RUN_DATE = date(2025, 3, 1)

# Load date cutoff for the initial product catalogue.
CATALOGUE_CLOSE = date(2021, 12, 31)

# Load date cutoffs for the sales backfill and the load that followed it.
YEAR_END_CLOSE = date(2023, 12, 31)
HALF_YEAR_CLOSE = date(2024, 6, 30)

# The fact table was frozen midway through the last festival season, and that quarter was reloaded later.
FESTIVAL_FREEZE = date(2024, 11, 15)
FESTIVAL_QUARTER_BATCHES = ("BATCH_2024-10", "BATCH_2024-11", "BATCH_2024-12")

# Load date cutoff for each year.
YEAR_ENDS = tuple(date(year, 12, 31) for year in range(2020, 2025))
