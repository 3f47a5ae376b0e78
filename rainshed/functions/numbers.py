"""Numeric parsing and decimal-exact arithmetic on double columns.

Doubles are treated as their decimal string representation. Casting a double to a decimal goes through a
string and is slow. Nearly all readings have at most two decimal places, so those are scaled to integers
and only the rest are cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, when

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Below this magnitude, 9e13 values scaled to hundredths can be summed without overflowing a bigint.
_HUNDREDTHS_LIMIT = 1_000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a plain numeric string as a double; return null for anything else, such as ``21,5`` or ``1f``."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_hundredths(value: Column) -> tuple[Column, Column]:
    """Return the value scaled to whole hundredths, and whether the conversion is lossless and within range."""
    scaled = rint(value * 100)
    return scaled, (scaled / 100 == value) & (F.abs(value) < _HUNDREDTHS_LIMIT)


def exact_distance(left: Column, right: Column) -> Column:
    """Return the double nearest to the decimal ``|left - right|``: 0.2 for 0.3 and 0.1, not 0.19999999999999998."""
    left_scaled, left_is_exact = to_hundredths(left)
    right_scaled, right_is_exact = to_hundredths(right)
    decimal_diff = left.try_cast("decimal(37,18)") - right.try_cast("decimal(37,18)")
    return F.abs(
        when(
            left_is_exact & right_is_exact, (left_scaled - right_scaled) / 100
        ).otherwise(coalesce(decimal_diff.cast("double"), left - right))
    )


def exceeds_multiple(value: Column, factor: int, unit: Column) -> Column:
    """Return whether ``value > factor * unit``, using decimal arithmetic near the threshold."""
    threshold = unit * factor
    is_near_threshold = F.abs(value - threshold) <= F.abs(threshold) * 1e-9
    decimal_comparison = (
        value.try_cast("decimal(30,18)") > unit.try_cast("decimal(30,18)") * factor
    )
    return coalesce(when(is_near_threshold, decimal_comparison), value > threshold)
