"""Overwrite and upsert strategies for loading a batch into existing tables, modifying only affected partitions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, isnull, lag, lit, struct, when

from rainshed.functions.utc import day_partition_columns
from rainshed.functions.weather import with_fact_columns
from rainshed.jobs.upsert import apply_changes, classify_changes
from rainshed.model import (
    ATTRIBUTES,
    DAY_PARTS,
    FACT_COLUMNS,
    KEY,
    LOCATION_COLUMNS,
    MEASURES,
    PRECEDENCE,
)
from rainshed.operators.joins import BROADCAST_BYTES, fits_broadcast
from rainshed.operators.latest import (
    latest_by_key,
    latest_valid_observations,
    deduplicate_fact,
)
from rainshed.operators.quality import filter_valid_rows
from rainshed.operators.sizes import (
    GROUP_ROWS,
    Method,
    apply_by_group_size,
    total_row_count,
)
from rainshed.parallel import repartition_by_columns
from rainshed.sources.scratch import materialize, staged
from rainshed.sources.stored_table import StoredTable
from rainshed.sources.versioned_table import VersionedTable

# Upper bound on broadcastable keys, however short the IDs: each row takes 8 bytes per column plus 8 of overhead.
_MOST_BROADCAST_KEYS = BROADCAST_BYTES // (8 * (len(KEY) + 1))


def _get_scope_columns(fact: StoredTable) -> list[str]:
    return [name for name in fact.partition_by if name not in DAY_PARTS]


def fact_key(fact: StoredTable) -> tuple[str, ...]:
    """Return the columns that uniquely identify a fact row."""
    return (*KEY, *_get_scope_columns(fact))


def overwrite_days(fact: StoredTable, readings: DataFrame) -> None:
    """Fully overwrite each day partition that has a valid reading with the batch's latest valid readings."""
    fact.replace_partitions(
        with_fact_columns(latest_valid_observations(readings, _get_scope_columns(fact)))
    )


def publish_version(fact: VersionedTable, readings: DataFrame, note: str = "") -> int:
    """Like :func:`overwrite_days`, but publish a new version, even if no reading is valid, and return its number."""
    return fact.publish(
        with_fact_columns(
            latest_valid_observations(readings, _get_scope_columns(fact.layout))
        ),
        note,
    )


@contextmanager
def _count_valid_readings(
    fact: StoredTable, incoming: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the ``count`` of valid readings per location and per fact partition, computed in a single scan."""
    grouping_sets = [["location_id"], fact.partition_by]
    grouped = incoming.withColumns(day_partition_columns("observed_at")).groupingSets(
        grouping_sets, "location_id", *fact.partition_by
    )
    with staged(grouped.count()) as counts:
        # Every valid reading has a location, so location_id is null only in the per-partition counts.
        is_partition = isnull("location_id")
        yield counts.filter(~is_partition).select(
            "location_id", "count"
        ), counts.filter(is_partition)


def _merge_readings(
    stored: DataFrame,
    incoming: DataFrame,
    stored_counts: DataFrame,
    incoming_counts: DataFrame,
    row_count: int,
) -> DataFrame:
    """Merge stored rows and valid incoming readings into one row per key, with its ``action``.

    A single shuffle by location selects the latest readings, compares them with the stored rows and deduplicates.
    Only skewed locations are reduced before the shuffle, so that each fits in a task. They are identified from each
    side's per-location row counts, and the combined ``row_count`` is used to size the tasks.
    """

    def reduce_skewed_locations(
        df: DataFrame, counts: DataFrame, reducer: Method
    ) -> DataFrame:
        return apply_by_group_size(
            df, "location_id", lambda unskewed: unskewed, reducer, GROUP_ROWS, counts
        )

    extra_columns = [name for name in stored.columns if name not in FACT_COLUMNS]
    stored, incoming = stored.select(
        *KEY, *PRECEDENCE, *extra_columns
    ), incoming.select(*KEY, *PRECEDENCE)
    stored = reduce_skewed_locations(stored, stored_counts, lambda df: df.distinct())
    incoming = reduce_skewed_locations(
        incoming, incoming_counts, latest_valid_observations
    )
    stored, incoming = stored.withColumn("_is_stored", lit(True)), incoming.withColumn(
        "_is_stored", lit(False)
    )
    combined = stored.unionByName(incoming, allowMissingColumns=True)

    sort_columns = ("ingested_at", "_is_stored", *MEASURES)
    version = struct(*sort_columns)
    stored_row = when(col("_is_stored"), struct("ingested_at", *extra_columns))
    precedence_window = Window.partitionBy(*KEY).orderBy(*map(desc, sort_columns))
    unbounded_window = precedence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = repartition_by_columns(
        combined, "location_id", row_count=row_count
    ).select(
        "*",
        lag(version).over(precedence_window).alias("_previous"),
        first("_is_stored").over(unbounded_window).alias("_is_kept"),
        first(stored_row, ignorenulls=True).over(unbounded_window).alias("_stored"),
    )
    is_retained_version = (
        col("_is_kept") & col("_is_stored") & (col("_previous") != version)
    )
    action = (
        when(col("_is_kept"), "kept")
        .when(isnull("_stored"), "inserted")
        .otherwise("updated")
    )
    return ranked.filter(isnull("_previous") | is_retained_version).select(
        *KEY,
        *PRECEDENCE,
        *(col("_stored")[name].alias(name) for name in extra_columns),
        action.alias("action")
    )


def _merge_in_bulk(
    fact: StoredTable,
    incoming: DataFrame,
    incoming_counts: DataFrame,
    incoming_total: int,
    affected_partitions: list[str],
) -> DataFrame:
    stored = fact.read_partitions(affected_partitions)
    with staged(stored.groupBy("location_id").count()) as stored_counts:
        row_count = total_row_count(stored_counts) + incoming_total
        merged = materialize(
            _merge_readings(stored, incoming, stored_counts, incoming_counts, row_count)
        )
    apply_changes(fact, with_fact_columns(merged), KEY)
    unchanged = deduplicate_fact(
        fact.read().filter(~fact.in_partitions(affected_partitions)),
        *MEASURES,
        "ingested_at"
    )
    return unchanged.withColumn("action", lit("kept")).unionByName(
        merged.select(*unchanged.columns, "action")
    )


def merge_newer(fact: StoredTable, readings: DataFrame) -> DataFrame:
    """Upsert valid readings that are newer than the stored rows; return the fact table with each key's ``action``.

    The action is ``inserted``, ``updated`` or ``kept``; ties on ``ingested_at`` keep the stored row. If the batch's
    keys can be broadcast, they are looked up in the fact table. Otherwise the batch is shuffled together with the
    affected day partitions.
    """
    incoming = filter_valid_rows(readings)
    with _count_valid_readings(fact, incoming) as (location_counts, partition_counts):
        incoming_total = total_row_count(location_counts)
        affected_partitions = fact.partitions_of(partition_counts)
        if incoming_total > _MOST_BROADCAST_KEYS or not fits_broadcast(
            incoming.select(*KEY)
        ):
            return _merge_in_bulk(
                fact, incoming, location_counts, incoming_total, affected_partitions
            )
    with staged(with_fact_columns(latest_valid_observations(readings))) as batch:
        changes = materialize(
            classify_changes(
                fact, batch, KEY, ["ingested_at"], affected_partitions
            ).filter("action <> 'kept'")
        )
    changed_partitions = apply_changes(fact, changes, KEY)
    in_changed_partition = fact.in_partitions(changed_partitions)
    rows = fact.read()
    changed, unchanged = (
        deduplicate_fact(rows.filter(predicate), *MEASURES, "ingested_at")
        for predicate in (in_changed_partition, ~in_changed_partition)
    )
    with_action = changed.join(changes.select(*KEY, "action"), list(KEY), "left")
    return with_action.unionByName(unchanged, allowMissingColumns=True).fillna(
        {"action": "kept"}
    )


@contextmanager
def compared_with_fact(
    fact: StoredTable, observations: DataFrame
) -> Iterator[DataFrame]:
    """Yield the latest observation per key, ranked by fetch time and then measures, with its upsert ``action``."""
    with staged(
        with_fact_columns(latest_by_key(observations, fact_key(fact), PRECEDENCE))
    ) as batch:
        with staged(
            classify_changes(fact, batch, fact_key(fact), PRECEDENCE)
        ) as classified:
            yield classified


def upsert_latest(fact: StoredTable, observations: DataFrame) -> None:
    """Upsert observations, keeping the latest stored or incoming row per key, ranked by fetch time and then measures.

    Taking the maximum per key makes the upsert idempotent and independent of batch order.
    """
    with compared_with_fact(fact, observations) as classified:
        apply_changes(fact, classified, fact_key(fact))


def upsert_locations(dimension: StoredTable, readings: DataFrame) -> DataFrame:
    """Upsert the dimension, keeping one row per location with the attributes of its latest reading, if any.

    Returns the new dimension with each location's ``action``: ``inserted``, ``updated`` or ``unchanged``.
    """
    dimension.recover()
    stored = dimension.read().withColumn("is_read", lit(False))
    incoming = readings.filter("location_id IS NOT NULL").select(
        *LOCATION_COLUMNS, "ingested_at"
    )
    combined = stored.unionByName(
        incoming.withColumn("is_read", lit(True)), allowMissingColumns=True
    )

    variants = combined.groupBy(*LOCATION_COLUMNS).agg(
        F.max("is_read").alias("is_read"),
        F.max("ingested_at").alias("ingested_at"),
        (~F.min("is_read")).alias("is_stored"),
    )
    precedence = ("is_read", "ingested_at", *ATTRIBUTES, "is_stored")
    current = latest_by_key(
        variants, ("location_id",), precedence, F.max("is_stored").alias("was_stored")
    )
    action = (
        when(col("is_stored"), "unchanged")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return dimension.rewrite(
        current.select(*LOCATION_COLUMNS, action.alias("action")), keep_journal=True
    )


def add_locations(dimension: StoredTable, readings: DataFrame) -> None:
    """Append locations missing from the dimension, so that a partial load leaves no orphaned fact rows."""
    key = ("location_id", *dimension.partition_by)
    variants = readings.groupBy(*key, *ATTRIBUTES).agg(
        F.max("ingested_at").alias("ingested_at")
    )
    dimension.recover()
    latest = latest_by_key(variants, key, ("ingested_at", *ATTRIBUTES))
    dimension.append(latest.join(dimension.read(), list(key), "left_anti"))
