"""Date and time arithmetic in UTC.

Spark's date functions depend on the session time zone. These helpers use epoch time instead, so a row
lands in the same day partition regardless of which session writes it.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    explode,
    floor,
    format_string,
    lit,
    month,
    octet_length,
    overlay,
    pmod,
    regexp_extract,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
HOUR_MICROS = HOUR_SECONDS * 1_000_000

# Matches an ISO 8601 date with an optional time (group 1) after a Z has been appended to the input.
# Group 2 captures the input's own offset if it has one, and the appended Z otherwise.
_ISO_TIMESTAMP_PATTERN = r"^\s*(\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)?)\s*(Z|[+-]\d\d(?::?\d\d)?)(?:\s*Z)?\z"


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(timestamp) / HOUR_SECONDS)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days since 1970-01-01 UTC."""
    return floor(unix_seconds(timestamp) / DAY_SECONDS)


def micros_past_hour(timestamp: Column | str) -> Column:
    """Return the number of microseconds since the start of the UTC hour."""
    return pmod(unix_micros(timestamp), lit(HOUR_MICROS))


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(hour * HOUR_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(timestamp).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(epoch_hour(timestamp), lit(24)).cast("int")


def hour_of_day_angle(timestamp: Column | str) -> Column:
    """Return the UTC hour of day as an angle in radians."""
    return utc_hour(timestamp) * (math.tau / 24)


def day_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive the ``year``, ``month`` and ``day`` partition columns from a timestamp."""
    day = utc_date(timestamp)
    return {"year": year(day), "month": month(day), "day": dayofmonth(day)}


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return format_string("%04d-%02d", year(day), month(day))


def date_sequence(start_date: date, end_date: date) -> Column:
    """Return an array of the dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last day {end_date} lies before the first day {start_date}."
        )
    return sequence(lit(start_date), lit(end_date))


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Build one row per date from ``start_date`` to ``end_date``, inclusive, in the column ``column_name``."""
    return spark.range(1, numPartitions=1).select(
        explode(date_sequence(start_date, end_date)).alias(column_name)
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null for any other string."""
    return when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if it is invalid.

    Spark accepts an offset only after the seconds, so shorter forms are padded. The source's usual format,
    ``2025-01-15T03:00``, is detected by its length and takes a fast path that skips the regex.
    """
    fast_path = when(octet_length(text) == 16, concat(text, lit(":00Z")))
    local_ts, offset = (
        regexp_extract(concat(text, lit("Z")), _ISO_TIMESTAMP_PATTERN, group)
        for group in (1, 2)
    )
    padded = overlay(lit("0000-00-00T00:00:00"), local_ts, 1)
    return coalesce(
        fast_path.try_cast("timestamp"), concat(padded, offset).try_cast("timestamp")
    )
