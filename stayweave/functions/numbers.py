"""Safe numeric parsing and floating-point cleanup."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on the rounding differences caused by summing doubles in a different order.
ZERO_TOLERANCE = 1e-9

_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, returning null for any other text."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, returning null for other text such as `NaN` or `12d`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check whether `value` is finite; null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of 0 with 0 to remove rounding noise."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
