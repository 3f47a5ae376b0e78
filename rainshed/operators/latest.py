"""Deduplication operators that select one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, inline, row_number, struct

from rainshed.functions.hours import day_origin
from rainshed.model import (
    ATTRIBUTES,
    KEY,
    OBSERVATION_COLUMNS,
    PRECEDENCE,
    READING_COLUMNS,
)
from rainshed.operators.quality import filter_valid_rows
from rainshed.operators.sizes import GROUP_ROWS, apply_by_group_size
from rainshed.parallel import repartition_evenly, compute_task_count


def latest_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    precedence: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return the ``precedence`` columns of the highest-precedence row per key, plus any extra aggregates.

    Nulls compare equal in the key and sort lowest in the precedence columns. Each task reduces its input to one
    row per key before the shuffle (Spark also does this for a top-1 window), so hot keys do not cause skew.
    """
    if not aggregates:
        window = Window.partitionBy(*key_columns).orderBy(*map(desc, precedence))
        ranked = df.select(
            *key_columns, *precedence, row_number().over(window).alias("_rank")
        )
        return ranked.filter("_rank = 1").drop("_rank")
    latest = df.groupBy(*key_columns).agg(
        F.max(struct(*precedence)).alias("_winner"), *aggregates
    )
    return latest.select("*", "_winner.*").drop("_winner")


def latest_by_key_bounded(
    df: DataFrame,
    key_columns: Sequence[str],
    precedence: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Run :func:`latest_by_key` with bounded task sizes on materialized input whose key includes ``location_id``.

    Reducing before the shuffle would make each task sort its entire input split. Instead, regular locations are
    first partitioned by ``location_id``, and oversized ones are spread across many tasks for partial reduction.
    """

    def deduplicate(subset: DataFrame) -> DataFrame:
        return latest_by_key(subset, key_columns, precedence, *aggregates)

    def deduplicate_regular(subset: DataFrame) -> DataFrame:
        return deduplicate(subset.repartition(task_count, "location_id"))

    def deduplicate_oversized(subset: DataFrame) -> DataFrame:
        return deduplicate(repartition_evenly(subset))

    task_count = compute_task_count(df)
    return (
        apply_by_group_size(
            df, "location_id", deduplicate_regular, deduplicate_oversized, GROUP_ROWS
        )
        if task_count > 1
        else deduplicate(df)
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return all columns of the most recently ingested reading per location and hour, valid or not."""
    return latest_by_key(readings, KEY, (*PRECEDENCE, *ATTRIBUTES)).select(
        *READING_COLUMNS
    )


def latest_valid_observations(
    readings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return a batch's candidate rows for the fact table: the latest valid reading per location and hour."""
    return latest_by_key(
        filter_valid_rows(readings), (*KEY, *scope), PRECEDENCE
    ).select(*scope, *OBSERVATION_COLUMNS)


def group_hours_by_day(fact: DataFrame, *columns: str) -> DataFrame:
    """Group a published fact table by location and day, collecting ``observed_at`` and ``columns`` into ``hours``.

    Rows sharing a key are exact duplicates, so they collapse into a set of at most 24 entries before the shuffle.
    """
    hours = collect_set(struct("observed_at", *columns)).alias("hours")
    return fact.groupBy("location_id", day_origin()).agg(hours)


def deduplicate_fact(fact: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of a published fact table, dropping duplicates from repeated commits.

    Unlike ``distinct``, this keeps each day's rows in one partition, so the next aggregation shuffles little data.
    """
    return group_hours_by_day(fact, *columns).select("location_id", inline("hours"))
