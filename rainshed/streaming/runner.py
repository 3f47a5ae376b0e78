"""Run streaming jobs, either until all available data is processed or indefinitely."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rainshed.operators.latest import latest_by_key
from rainshed.sources.lake import Lake
from rainshed.sources.scratch import staged
from rainshed.sources.stored_table import StoredTable


@dataclass(frozen=True)
class StreamJob:
    """A job's named streaming queries, each of which may feed the next, and a callable that reads its result."""

    lake: Lake
    queries: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        for name in self.queries:
            self._writer(name).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries in the background, triggering a micro-batch every ``interval``."""
        return [
            self._writer(name).trigger(processingTime=interval).start()
            for name in self.queries
        ]

    def _writer(self, name: str) -> DataStreamWriter:
        return self.queries[name].option(
            "checkpointLocation", self.lake.path("checkpoints", name)
        )


def foreach_batch_writer(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Cache each micro-batch and pass it to ``handler``, which must be idempotent since restarts can replay a batch."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return df.writeStream.foreachBatch(process_cached_batch)


def overwrite_writer(agg_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Overwrite a table with the complete result of a small streaming aggregation after each batch."""
    return agg_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.overwrite(batch_df)
    )


def upsert_writer(
    agg_df: DataFrame, table: StoredTable, keys: Sequence[str], version_column: str
) -> DataStreamWriter:
    """Upsert a streaming aggregation into a table, rewriting only the partitions with changed rows.

    ``version_column`` must increase with every change, so a replayed batch never overwrites newer data. Each
    partition is written by a single task because Spark does not rebalance within a stateful stream.
    """
    value_columns = [
        name
        for name in table.schema.names
        if name not in (*keys, *table.partition_by, version_column)
    ]

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df) as updates_df:
            existing_df = table.read_partitions(table.partitions_of(updates_df))
            combined_df = existing_df.unionByName(updates_df).repartition(
                *table.partition_by
            )
            merged_df = latest_by_key(
                combined_df,
                (*table.partition_by, *keys),
                (version_column, *value_columns),
            )
            (table.append if existing_df.isEmpty() else table.rewrite)(
                merged_df, keep_layout=True
            )

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
