"""Upserts whose cost scales with the changes in a batch rather than with table or partition size.

Existing rows are first filtered to the batch's keys. New keys are then appended, stale rows are dropped, and only
partitions that contain an update are rewritten. A batch must be materialized because it is read several times.
Its keys must be non-null and must determine their partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, isnull, lit, struct, when

from rainshed.operators.joins import fits_broadcast
from rainshed.operators.latest import latest_by_key
from rainshed.operators.sizes import GROUP_ROWS, apply_by_group_size, total_row_count
from rainshed.parallel import compute_task_count
from rainshed.sources import storage
from rainshed.sources.scratch import staged
from rainshed.sources.stored_table import StoredTable


def get_matching_rows(
    table: StoredTable,
    batch: DataFrame,
    key_columns: Sequence[str],
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Return existing rows whose key is in the batch. Other rows are shuffled only if the batch is large.

    ``partitions`` holds the batch's partition labels, if the caller has already computed them.
    """
    if not storage.exists(table.spark, table.path):
        return table.read()
    partitions = table.partitions_of(batch) if partitions is None else partitions
    existing = table.read_partitions(partitions)
    keys = batch.select(*key_columns)
    return existing.join(
        broadcast(keys) if fits_broadcast(keys) else keys.distinct(),
        list(key_columns),
        "left_semi",
    )


def append_new_keys(
    table: StoredTable, batch: DataFrame, key_columns: Sequence[str]
) -> None:
    """Deduplicate the batch by key and append the rows whose key is not yet in the table.

    Keys are checked against the table itself, so retrying a completed or partial append creates no duplicates.
    """
    existing_keys = get_matching_rows(table, batch, key_columns).select(*key_columns)
    table.append(
        batch.dropDuplicates(list(key_columns)).join(
            existing_keys, list(key_columns), "left_anti"
        )
    )


def classify_changes(
    table: StoredTable,
    batch: DataFrame,
    key_columns: Sequence[str],
    precedence: Sequence[str],
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Add an ``action`` column to a batch that has one row per key.

    The action is ``inserted`` if the key is not in the table, ``updated`` if the row is strictly greater than the
    existing one on the ``precedence`` columns (nulls sort lowest), and ``kept`` otherwise. Table columns missing
    from the batch are copied from the existing row.
    """
    inherited = [name for name in table.schema.names if name not in batch.columns]
    existing = latest_by_key(
        get_matching_rows(table, batch, key_columns, partitions),
        key_columns,
        (*precedence, *inherited),
    )
    existing = existing.select(
        *key_columns, *inherited, struct(*precedence).alias("_stored")
    )
    action = when(isnull("_stored"), "inserted").when(
        struct(*precedence) > col("_stored"), "updated"
    )
    return (
        batch.join(existing, list(key_columns), "left")
        .withColumn("action", action.otherwise("kept"))
        .drop("_stored")
    )


def _merge_rows(
    table: StoredTable,
    existing: DataFrame,
    new_rows: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Return the new rows plus unmatched existing rows. One shuffle handles both key matching and file layout."""
    sort_columns = (*table.partition_by, *key_columns)
    is_new = col("_is_new")

    def merge_by_window(df: DataFrame) -> DataFrame:
        row_count = total_row_count(group_counts.filter(col("count") <= GROUP_ROWS))
        partitioned = df.repartitionByRange(
            compute_task_count(df, row_count), *sort_columns
        )
        flagged = partitioned.withColumn(
            "_has_new", F.max(is_new).over(Window.partitionBy(*sort_columns))
        )
        return flagged.filter(is_new | ~col("_has_new")).drop("_has_new")

    def merge_by_join(df: DataFrame) -> DataFrame:
        unchanged = df.filter(~is_new).join(
            df.filter(is_new).select(*key_columns), list(key_columns), "left_anti"
        )
        return table.arranged(unchanged.unionByName(df.filter(is_new)))

    combined = existing.withColumn("_is_new", lit(False)).unionByName(
        new_rows.withColumn("_is_new", lit(True))
    )
    with staged(combined.groupBy(key_columns[0]).count()) as group_counts:
        return apply_by_group_size(
            combined,
            key_columns[0],
            merge_by_window,
            merge_by_join,
            GROUP_ROWS,
            group_counts,
        ).drop("_is_new")


def apply_changes(
    table: StoredTable, classified: DataFrame, key_columns: Sequence[str]
) -> list[str]:
    """Apply the materialized result of :func:`classify_changes` and return the labels of the changed partitions.

    To recover from an interrupted run, classify and apply the batch again.
    """
    changes = classified.filter("action <> 'kept'")
    is_update = col("action") == "updated"
    has_update = dict(
        changes.groupBy(table.partition_label()).agg(bool_or(is_update)).collect()
    )
    partitions_to_rewrite = [label for label in has_update if has_update[label]]
    if partitions_to_rewrite:
        updated_keys = changes.filter(is_update).select(*key_columns)
        new_rows = changes.filter(table.in_partitions(partitions_to_rewrite)).select(
            *table.schema.names
        )
        existing = table.read_partitions(partitions_to_rewrite)
        if fits_broadcast(updated_keys):
            unchanged = existing.join(
                broadcast(updated_keys), list(key_columns), "left_anti"
            )
            table.rewrite(
                unchanged.unionByName(table.arranged(new_rows)), keep_layout=True
            )
        else:
            table.rewrite(
                _merge_rows(table, existing, new_rows, key_columns), keep_layout=True
            )
    if len(partitions_to_rewrite) < len(has_update):
        table.append(changes.filter(~table.in_partitions(partitions_to_rewrite)))
    return list(has_update)
