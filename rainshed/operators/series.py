"""Window calculations over time series that avoid sending a key's entire series to one task.

A window partitioned only by the key would do exactly that. These operators also partition by time block,
and use a few extra rows to carry state across block boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lag,
    lead,
    sequence,
    struct,
    unix_date,
    when,
)

from rainshed.functions.utc import epoch_hour, micros_past_hour

_BLOCK_HOURS = 7 * 24


class LookbackWindows:
    """Window frames over a location's recent rows, defined by time range rather than row offset."""

    def __init__(self, window: WindowSpec):
        self.window = window

    def between(self, earliest_hours: int, latest_hours: int) -> WindowSpec:
        """Return the frame from ``earliest_hours`` to ``latest_hours`` before the current row, inclusive."""
        return self.window.rangeBetween(-earliest_hours, -latest_hours)

    def value(self, column: str, lag_hours: int) -> Column:
        """Return ``column`` from the row exactly ``lag_hours`` earlier, or null if there is no such row."""
        return F.max(column).over(self.between(lag_hours, lag_hours))


def with_lookback_columns(
    fact: DataFrame,
    lookback_hours: int,
    build_columns: Callable[[LookbackWindows], dict[str, Column]],
) -> DataFrame:
    """Deduplicate the fact table and add columns computed over each location's preceding ``lookback_hours``.

    Only rows a whole number of hours apart share a window, so a window partition holds at most one week
    (168 hours) plus the overlap from the previous week. Collecting these into sets removes duplicates before
    the shuffle, and the window functions need no additional shuffle.
    """
    block_hours = max(_BLOCK_HOURS, 2 * lookback_hours)
    hour = epoch_hour("observed_at")
    primary_block = floor(hour / block_hours)
    blocks = explode(
        sequence(primary_block, floor((hour + lookback_hours) / block_hours))
    )
    exploded = fact.withColumns(
        {"_phase": micros_past_hour("observed_at"), "_block": blocks}
    )

    group_columns = ("location_id", "_phase", "_block")
    hours = collect_set(struct(*fact.drop("location_id").columns)).alias("hours")
    deduplicated = (
        exploded.groupBy(*group_columns)
        .agg(hours)
        .select(*group_columns, inline("hours"))
        .withColumn("_hour", hour)
    )
    enriched = deduplicated.withColumns(
        build_columns(
            LookbackWindows(Window.partitionBy(*group_columns).orderBy("_hour"))
        )
    )
    return enriched.filter(col("_block") == primary_block).drop(
        "_phase", "_block", "_hour"
    )


def with_previous_row(
    df: DataFrame, key_columns: Sequence[str], time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, regardless of the time gap.

    Timestamps must be unique within a key. The lag is first computed within each hour; only the first and
    last row of each hour then enter the window that spans all of the key's hours.
    """
    previous_row = lag(struct(*columns))
    hour_window = Window.partitionBy(*key_columns, epoch_hour(time_column)).orderBy(
        time_column
    )
    lagged = df.withColumns(
        {
            "previous": previous_row.over(hour_window),
            "_next": lead(time_column).over(hour_window),
        }
    )

    is_interior = col("previous").isNotNull() & col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        *key_columns, when(is_interior, epoch_hour(time_column))
    ).orderBy(time_column)
    return lagged.withColumn(
        "previous", coalesce("previous", previous_row.over(boundary_window))
    ).drop("_next")


def with_running_count(
    df: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    condition: Column,
    output_column: str,
) -> DataFrame:
    """Add a running count per key of the rows matching ``condition``, up to and including the current row.

    Key columns must not be null. The count is computed within each hour, then offset by the subtotals of
    the key's earlier hours.
    """
    flagged = df.withColumns(
        {"_hour": epoch_hour(time_column), "_one": condition.cast("bigint")}
    )
    hourly_counts = flagged.groupBy(*key_columns, "_hour").agg(
        F.sum("_one").alias("_subtotal")
    )
    running_total = F.sum("_subtotal").over(
        Window.partitionBy(*key_columns).orderBy("_hour")
    )
    offsets = hourly_counts.select(
        *key_columns, "_hour", (running_total - col("_subtotal")).alias("_earlier")
    )

    count_within_hour = F.sum("_one").over(
        Window.partitionBy(*key_columns, "_hour").orderBy(time_column)
    )
    joined = flagged.join(offsets, [*key_columns, "_hour"])
    return joined.select(
        *df.columns, (col("_earlier") + count_within_hour).alias(output_column)
    )


def merge_consecutive_days(
    df: DataFrame, key_columns: Sequence[str], date_column: str, *aggregates: Column
) -> DataFrame:
    """Merge consecutive days into runs (gaps and islands) with ``start_date``, ``end_date`` and ``aggregates``.

    ``df`` must have at most one row per key and date, so each window partition is bounded by the number of dates.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(date_column)
    )
    labelled = df.withColumn("_run", unix_date(date_column) - row_number)
    runs = labelled.groupBy(*key_columns, "_run").agg(
        F.min(date_column).alias("start_date"),
        F.max(date_column).alias("end_date"),
        *aggregates
    )
    return runs.drop("_run")
