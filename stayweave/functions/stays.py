"""Column expressions for stay length, stay type and guests. All expect repaired dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive (min, max) nights for each stay type. Any other length is classified as erroneous.
NIGHTS_BY_TYPE = {
    "short_stay": (1, 1),
    "standard_stay": (2, 6),
    "standard_extended_stay": (7, 13),
    "long_stay": (14, 30),
}
ERRONEOUS = "erroneous_data"

# All stay types, in report order.
STAY_TYPES = (ERRONEOUS, *NIGHTS_BY_TYPE)
MAX_STAY_NIGHTS = max(max_nights for _, max_nights in NIGHTS_BY_TYPE.values())


def stay_nights() -> Column:
    """Return the number of nights between check-in and check-out, or null if either is missing."""
    return F.datediff("srch_co", "srch_ci")


def has_nights() -> Column:
    """Check whether the booking has both dates and at least one night between them."""
    return F.col("srch_co") > F.col("srch_ci")


def stay_type(nights: Column) -> Column:
    """Classify a stay by its number of nights. Never null."""
    cases = [
        F.when(nights.between(*bounds), name) for name, bounds in NIGHTS_BY_TYPE.items()
    ]
    return F.coalesce(*cases, F.lit(ERRONEOUS))


def has_children() -> Column:
    """Check whether the booking includes at least one child. False if the count is null."""
    return F.coalesce(F.col("srch_children_cnt") > 0, F.lit(False))


def night_offsets(nights: Column) -> Column:
    """Return the array `[0, nights)`, which is empty unless `nights` is a positive integer."""
    num_nights = nights.try_cast("int")
    return F.when(num_nights > 0, F.sequence(F.lit(0), num_nights - 1)).otherwise(
        F.array()
    )


def count_column(type_name: str) -> str:
    """Return the name of the report column that counts stays of the given type."""
    return f"{type_name}_cnt"
