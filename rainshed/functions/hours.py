"""Bitmasks that pack a location's hours into one row per day, reducing shuffled rows by a factor of 24.

A timestamp is uniquely identified by its UTC hour of day and its ``day_origin``, the timestamp minus
those hours. For readings taken on the hour, the origin is midnight. Each (location, day origin) group
therefore has at most 24 distinct timestamps regardless of its row count, and they fit in a 24-bit mask.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    getbit,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from rainshed.functions.utc import HOUR_MICROS, utc_hour

FULL_DAY_MASK = (1 << 24) - 1


def day_origin() -> Column:
    """Shift ``observed_at`` back by whole hours into the first hour of its UTC day."""
    hours = utc_hour("observed_at").cast("bigint")
    return timestamp_micros(unix_micros("observed_at") - hours * HOUR_MICROS).alias(
        "day_origin"
    )


def hour_mask(condition: Column | None = None) -> Column:
    """Aggregate a day's rows, optionally filtered by ``condition``, into a bitmask of the UTC hours present."""
    bit = lit(1) if condition is None else condition.cast("int")
    return bit_or(call_function("shiftleft", bit, utc_hour("observed_at")))


def hour_count(condition: Column | None = None) -> Column:
    """Count the hours in :func:`hour_mask`, ignoring duplicate rows. Return null if there are no timestamps."""
    return bit_count(hour_mask(condition))


def decode_hour_mask(mask: Column) -> Column:
    """Return the hours of the day whose bits are set, in ascending order."""
    return F.filter(sequence(lit(0), lit(23)), lambda hour: getbit(mask, hour) == 1)
