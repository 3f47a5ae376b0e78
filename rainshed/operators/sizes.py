"""Skew handling: separate groups that fit in one task from those that need a distributed transform.

Both transforms must produce the same result. The regular one usually needs one shuffle where the distributed
one needs several, and classifying the groups reads only their keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from rainshed.functions.utc import micros_past_hour
from rainshed.operators.joins import join_lookup
from rainshed.sources.scratch import materialize

# Over fifty years of hourly rows, which take a few megabytes in a task.
GROUP_ROWS = 500_000
_MAX_FILTER_KEYS = 200

type Method = Callable[[DataFrame], DataFrame]


def _split_and_apply(
    df: DataFrame,
    special_keys: DataFrame,
    regular_transform: Method,
    special_transform: Method,
) -> DataFrame:
    [key_column] = special_keys.columns
    key_values = [value for (value,) in special_keys.take(_MAX_FILTER_KEYS + 1)]
    if not key_values:
        return regular_transform(df)
    if len(key_values) <= _MAX_FILTER_KEYS:
        # Handle nulls explicitly: a null on either side of the comparison would drop the row from both branches.
        matches_key = col(key_column).isNotNull() & col(key_column).isin(
            [value for value in key_values if value is not None]
        )
        is_special = (
            matches_key | isnull(key_column) if None in key_values else matches_key
        )
        regular_rows = df.filter(~is_special)
        special_rows = df.filter(is_special)
    else:
        materialized_keys = materialize(special_keys)
        regular_rows, special_rows = (
            join_lookup(df, materialized_keys, [key_column], how)
            for how in ("left_anti", "left_semi")
        )
    return regular_transform(regular_rows).unionByName(special_transform(special_rows))


def apply_by_group_size(
    df: DataFrame,
    key_column: str,
    regular_transform: Method,
    oversized_transform: Method,
    limit: int = GROUP_ROWS,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply ``regular_transform`` to groups of at most ``limit`` rows and ``oversized_transform`` to the rest.

    Pass ``key_counts``, with a precomputed ``count`` per key, to avoid scanning ``df`` for the group sizes.
    """
    group_sizes = df.groupBy(key_column).count() if key_counts is None else key_counts
    return _split_and_apply(
        df,
        group_sizes.filter(col("count") > limit).select(key_column),
        regular_transform,
        oversized_transform,
    )


def total_row_count(key_counts: DataFrame) -> int:
    """Return the total number of rows by summing the ``count`` column."""
    [(row_count,)] = key_counts.agg(F.sum("count")).collect()
    return row_count or 0


def apply_by_grain(
    fact: DataFrame, hourly_transform: Method, subhourly_transform: Method
) -> DataFrame:
    """Apply ``hourly_transform`` to locations observed only on the hour, and ``subhourly_transform`` to the rest.

    Hourly locations have at most 24 distinct rows per day, whereas sub-hourly locations can have any number.
    """
    subhourly_rows = fact.filter(micros_past_hour("observed_at") > 0)
    return _split_and_apply(
        fact,
        subhourly_rows.select("location_id").distinct(),
        hourly_transform,
        subhourly_transform,
    )
