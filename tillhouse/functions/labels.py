"""Business labels: age groups, price bands, sales regions and traffic-light statuses."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each label to its exclusive upper bound. The last bucket is unbounded and also includes nulls.
AGE_GROUPS = {"18-24": 25, "25-34": 35, "35-44": 45, "45-54": 55, "55+": None}
PRICE_BANDS = {"Budget": 500, "Mid-Range": 5_000, "Premium": 25_000, "Luxury": None}

# States by sales region. Unlisted states map to DEFAULT_REGION.
REGIONS = {
    "West": ("Maharashtra", "Gujarat", "Rajasthan"),
    "South": ("Karnataka", "Tamil Nadu", "Telangana", "Kerala"),
    "North": ("Delhi", "Uttar Pradesh"),
}
DEFAULT_REGION = "East"

# The promotion name for full-price sales and the default tier for customers without one.
NO_PROMOTION = "No Promotion"
ENTRY_TIER = "Bronze"


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def _band(value: Column, upper_bounds: Mapping[str, int | None]) -> Column:
    *bounded_labels, last_label = upper_bounds
    return first_matching_label(
        {label: value < upper_bounds[label] for label in bounded_labels}, last_label
    )


def age_group(age: Column) -> Column:
    """Map an age to its group. Minors fall in the youngest group and null ages in the oldest."""
    return _band(age, AGE_GROUPS)


def price_band(list_price: Column) -> Column:
    """Map a list price to its band. Null prices fall in the highest band."""
    return _band(list_price, PRICE_BANDS)


def region(state: Column) -> Column:
    """Map a state to its sales region by exact match."""
    return first_matching_label(
        {name: state.isin(*states) for name, states in REGIONS.items()}, DEFAULT_REGION
    )


def traffic_light(
    value: Column, lower: Column | int, upper: Column | int, high_is_good: bool = True
) -> Column:
    """Return ``green`` at or above ``upper``, ``yellow`` at or above ``lower``, otherwise ``red`` (including nulls).

    Green and red are swapped when ``high_is_good`` is false.
    """
    high_label, low_label = ("green", "red") if high_is_good else ("red", "green")
    return first_matching_label(
        {high_label: value >= upper, "yellow": value >= lower}, low_label
    )
