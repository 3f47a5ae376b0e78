"""A directory-backed Parquet table with the write operations used by the lake's jobs.

Each table assumes a single writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import StructType

from rainshed.parallel import divided_scans, compute_task_count
from rainshed.sources import storage
from rainshed.sources.literals import create_local_df


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path``, read with a declared schema and written as evenly sized files.

    Columns listed in ``optional`` may be omitted on write and are filled with nulls.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first write. Interrupted rewrites appear as completed."""
        df = None
        for entry_path in self._pending_entries():
            journal_df = self._read_folder(storage.join(entry_path, "rows"))
            if not self.partition_by:
                return journal_df
            existing_df = self._read_folder(self.path) if df is None else df
            df = existing_df.filter(
                ~self.in_partitions(self.partitions_of(journal_df))
            ).union(journal_df)
        return self._read_folder(self.path) if df is None else df

    def partition_label(self) -> Column:
        """Return a string column that identifies each row's partition."""
        return concat_ws("/", *(col(name).cast("string") for name in self.partition_by))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition labels in ``df``: one per partition, regardless of row count."""
        labels_df = (
            df.select(*self.partition_by).distinct().select(self.partition_label())
        )
        return [label for (label,) in labels_df.collect()]

    def in_partitions(self, labels: Sequence[str]) -> Column:
        """Return a predicate matching the given partition labels, which Spark uses for partition pruning."""
        return self.partition_label().isin(list(labels))

    def read_partitions(self, labels: Sequence[str]) -> DataFrame:
        """Recover pending rewrites, then read only the given partitions as input to an update."""
        self.recover()
        return self.read().filter(self.in_partitions(labels))

    def overwrite(self, df: DataFrame, *, keep_layout: bool = False) -> None:
        """Overwrite the entire table with ``df``, which must not be derived from it.

        Set ``keep_layout`` to skip the shuffle when ``df`` is already partitioned to produce well-sized files.
        """
        self.recover()
        self._write(df if keep_layout else self.arranged(df), "overwrite", "static")

    def replace_partitions(self, df: DataFrame, *, keep_layout: bool = False) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from them.

        A failed write preserves the existing rows. Dynamic partition overwrite handles this for partitioned
        tables, but Spark truncates an unpartitioned table before writing, so those go through the journal.
        """
        self.recover()
        if self.partition_by:
            self._write(
                df if keep_layout else self.arranged(df), "overwrite", "dynamic"
            )
        else:
            self.rewrite(df, keep_layout=keep_layout)

    def append(self, df: DataFrame, *, keep_layout: bool = False) -> None:
        """Append ``df`` to the table as new files."""
        self.recover()
        self._write(df if keep_layout else self.arranged(df), "append", "static")

    def rewrite(
        self,
        df: DataFrame,
        *,
        keep_layout: bool = False,
        verify: Callable[[DataFrame], None] | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        keep_journal: bool = False,
    ) -> DataFrame | None:
        """Overwrite the partitions present in ``df``, which may be derived from them.

        Spark deletes a partition before moving its replacement in, so a crash in between would lose the
        only copy of the data. Rows are therefore written first to a write-ahead journal next to the table.
        After a crash, readers use the journal and the next writer completes the rewrite. The journal
        already has the table's layout, so copying it needs no shuffle.

        ``keep_layout`` also skips the initial shuffle, for when ``df`` already produces well-sized files.
        ``verify`` validates the journal before the table is modified and raises to abort. ``arrange``
        repartitions the journal for the final write. With ``keep_journal``, the journal is returned
        with all columns of ``df`` and retained until the application exits.
        """
        entry_dir = storage.TemporaryFolder(self.spark, self._journal_path, "rewrite")
        rows_path = storage.join(entry_dir.path, "rows")
        try:
            output_df = df if keep_layout else self.arranged(df)
            output_df.write.partitionBy(*self.partition_by).parquet(rows_path)
            journal_df = (
                self.spark.read.schema(df.schema).parquet(rows_path).select(*df.columns)
            )
            if verify:
                verify(journal_df)
        except Exception:
            entry_dir.remove()
            raise
        pending_marker = storage.TemporaryFolder(self.spark, entry_dir.path, "pending")
        self._copy(journal_df, arrange)
        pending_marker.remove()
        if keep_journal:
            entry_dir.remove_at_exit()
            return journal_df
        entry_dir.remove()
        return None

    def recover(self) -> None:
        """Complete interrupted rewrites. Their journal entries are marked as replayed and left in place."""
        for entry_path in self._pending_entries():
            self._copy(self._read_folder(storage.join(entry_path, "rows")))
            storage.write_text(self.spark, storage.join(entry_path, "replayed"), "")

    def _copy(
        self,
        journal_df: DataFrame,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        # Each write task sorts its rows and would spill if it were assigned too many journal files.
        with divided_scans(self.spark, compute_task_count(journal_df)):
            self._write(
                arrange(journal_df) if arrange else journal_df, "overwrite", "dynamic"
            )

    def _pending_entries(self) -> list[str]:
        journal_dir, pending = self._journal_path, []
        for entry in (
            storage.join(journal_dir, name)
            for name in storage.iter_child_names(self.spark, journal_dir)
        ):
            markers = list(storage.iter_child_names(self.spark, entry))
            if "replayed" not in markers and any(
                marker.startswith("pending") for marker in markers
            ):
                pending.append(entry)
        return pending

    def _read_folder(self, path: str) -> DataFrame:
        if not storage.exists(self.spark, path):
            return create_local_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    @property
    def _journal_path(self) -> str:
        parent, _, name = storage.qualify_path(self.spark, self.path).rpartition("/")
        return storage.join(parent, "_journal", name)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance to one task per table partition, splitting any that exceed Spark's advisory partition size."""
        # Without the constant key, a small unpartitioned table would be written as one tiny file per core.
        return (
            df.withColumn("_table", lit(0))
            .hint("rebalance", *self.partition_by, "_table")
            .drop("_table")
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Like :meth:`arranged`, but range-partition in the table's sort order to bound the rows per task.

        ``df`` is counted and sampled to find the range boundaries, so it should be materialized.
        """
        if (num_tasks := compute_task_count(df)) == 1:
            return self.arranged(df)
        # Salt with the scan position to spread out duplicate keys, even within a single input split.
        # The salt is shuffled with the rows, so it increments every 64 rows to compress well.
        salted = df.withColumn(
            "_position", shiftright(monotonically_increasing_id(), 6)
        )
        return salted.repartitionByRange(
            num_tasks, *self.partition_by, *self.sort_by, "_position"
        ).drop("_position")

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        for name in set(self.optional).difference(df.columns):
            df = df.withColumn(name, lit(None).cast(self.schema[name].dataType))
        df = df.select(*self.schema.names)
        sort_columns = (*self.partition_by, *self.sort_by)
        writer = (
            df.sortWithinPartitions(*sort_columns) if sort_columns else df
        ).write.mode(mode)
        writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            *self.partition_by
        ).parquet(self.path)
