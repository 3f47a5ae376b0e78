"""Numeric key-value tables in Parquet, range-partitioned by hashed key, for too many keys to shuffle one per row.

A corpus has about as many distinct n-grams as tokens, so keys are shuffled in **packed rows**: one row holds all the
sorted keys that one input block has for one partition. Keys are deduplicated within a block, so hot keys cannot
skew a partition. A lookup sends the packed rows to the table's partitions and writes the results to a folder for
each requesting block. Neither the table nor the blocks are ever shuffled.

Large tables are built and queried in a few waves of partitions, which limits how many shuffle files exist at once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from rainshed.llm.arrays import from_binary, argsort_hashes, run_starts, to_binary
from rainshed.llm.batches import (
    repartition_round_robin,
    iter_single_rows,
    iter_sorted_groups,
)
from rainshed.llm.staging import (
    Workspace,
    read_batches,
    releasing_shuffles,
    split_into_waves,
)
from rainshed.sources.storage import qualify_path

# Extractors return a block's sorted distinct keys within a key range; KeyValueExtractor adds a row of values per key.
# Keys must be uniformly distributed over the 63-bit integers.
KeyValueExtractor = Callable[[pa.RecordBatch, range], tuple[np.ndarray, np.ndarray]]
KeyExtractor = Callable[[pa.RecordBatch, range], np.ndarray]

# Write options for multi-megabyte rows. By default, Parquet buffers 100 rows before checking their size.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
_PACKED_BATCH_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# The Parquet v2 writer delta-encodes the sorted keys.
_SORTED_KEY_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#key": "false",
}
_MIN_PARTITIONS_PER_WAVE = 24
_MERGE_THRESHOLD_KEYS = 4_000_000


def _sum_by_key(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = (np.concatenate(column) for column in zip(*chunks))
    order = argsort_hashes(keys)
    group_starts = run_starts(keys[order])
    return keys[order[group_starts]], np.add.reduceat(values[order], group_starts)


@dataclass(frozen=True)
class LookupResults:
    """The output folders of a lookup, one per wave."""

    uris: list[str]

    def to(self, block: pa.RecordBatch) -> np.ndarray:
        """Read the value for each key that a block requested, in key order. Called from within a task."""
        partition_dir = f"block={block['block'][0]}"
        results = pa.concat_batches(
            [
                batch
                for uri in self.uris
                for batch in read_batches(uri, 1 << 16, partition_dir)
            ]
        )
        return from_binary(results.sort_by("part")["numbers"], np.float64)[0]


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table at ``uri`` with ``key`` and ``value`` columns, partitioned by ``part`` (numbered from 0)."""

    uri: str
    partitions: int

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("key bigint, value double, part int").parquet(self.uri)

    def write_sums(
        self,
        blocks: DataFrame,
        extractor: KeyValueExtractor,
        sum_cols: list[str],
        value_expr: Column,
    ) -> None:
        """Sum the extracted values by key into ``sum_cols``, then write ``value_expr`` evaluated on those sums."""

        def sum_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part, packed_batches in iter_sorted_groups(batches, "part"):
                buffer = []
                for packed_batch in packed_batches:
                    values = from_binary(packed_batch["numbers"], np.float64)[
                        0
                    ].reshape(-1, len(sum_cols))
                    buffer.append(
                        (from_binary(packed_batch["keys"], np.int64)[0], values)
                    )
                    if sum(len(keys) for keys, _ in buffer[1:]) > _MERGE_THRESHOLD_KEYS:
                        buffer = [_sum_by_key(buffer)]
                keys, sums = _sum_by_key(buffer)
                yield pa.record_batch(
                    [np.full(len(keys), part, np.int32), keys, *sums.T],
                    ["part", "key", *sum_cols],
                )

        schema = ", ".join(
            ["part int, key bigint", *(f"{name} double" for name in sum_cols)]
        )
        for wave in self._waves():
            sums = self._parcels(blocks, extractor, wave).mapInArrow(
                sum_partitions, schema
            )
            rows = sums.select(
                "part", "key", value_expr.alias("value")
            ).sortWithinPartitions("part", "key")
            with releasing_shuffles(blocks.sparkSession):
                rows.write.options(**_SORTED_KEY_OPTIONS).partitionBy("part").mode(
                    "append"
                ).parquet(self.uri)

    def look_up(
        self,
        blocks: DataFrame,
        key_extractor: KeyExtractor,
        default: float,
        workspace: Workspace,
    ) -> LookupResults:
        """Look up the keys of each staged block, identified by ``block``. Missing keys get ``default``."""

        def build_request(
            block: pa.RecordBatch, key_range: range
        ) -> tuple[np.ndarray, np.ndarray]:
            keys = key_extractor(block, key_range)
            return keys, np.empty((len(keys), 0))

        def fetch_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, packed_batches in iter_sorted_groups(batches, "part"):
                table_batches = list(read_batches(self.uri, 1 << 20, f"part={part}"))
                keys = np.concatenate(
                    [
                        *(batch["key"] for batch in table_batches),
                        [np.iinfo(np.int64).max],
                    ]
                )
                values = np.concatenate(
                    [*(batch["value"] for batch in table_batches), [float(default)]]
                )
                for packed_batch in packed_batches:
                    lookup_keys, offsets = from_binary(packed_batch["keys"], np.int64)
                    indices = np.searchsorted(keys, lookup_keys)
                    packed_values = to_binary(
                        np.where(
                            keys[indices] == lookup_keys, values[indices], default
                        ),
                        offsets,
                    )
                    yield packed_batch.select(["block", "part"]).append_column(
                        "numbers", packed_values
                    )

        uris = [
            qualify_path(blocks.sparkSession, workspace.new_path())
            for _ in self._waves()
        ]
        for wave, uri in zip(self._waves(), uris, strict=True):
            results = self._parcels(blocks, build_request, wave).mapInArrow(
                fetch_values, "block bigint, part int, numbers binary"
            )
            with releasing_shuffles(blocks.sparkSession):
                results.repartition("block").write.options(
                    **_PACKED_BATCH_OPTIONS
                ).partitionBy("block").parquet(uri)
        return LookupResults(uris)

    def _waves(self) -> list[range]:
        return split_into_waves(self.partitions, _MIN_PARTITIONS_PER_WAVE)

    def _parcels(
        self, blocks: DataFrame, extractor: KeyValueExtractor, wave: range
    ) -> DataFrame:
        """Pack each block's keys and values into one row per partition in the wave, sorted by partition."""
        partition_width = -(-(2**63) // self.partitions)
        key_range = range(
            wave.start * partition_width, min(wave.stop * partition_width, 2**63)
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_single_rows(batches):
                keys, values = extractor(block, key_range)
                partition_ids = keys.view(np.uint64) // partition_width
                partition_starts = run_starts(partition_ids)
                offsets = np.append(partition_starts, len(keys))
                columns = {
                    "block": pa.repeat(block["block"][0], len(partition_starts)),
                    "part": partition_ids[partition_starts].astype(np.int32),
                    "keys": to_binary(keys, offsets),
                    "numbers": to_binary(values.astype(np.float64), offsets),
                }
                yield pa.record_batch(columns)

        packed_rows = blocks.mapInArrow(
            pack_blocks, "block bigint, part int, keys binary, numbers binary"
        )
        return repartition_round_robin(
            packed_rows, "part", len(wave)
        ).sortWithinPartitions("part", "block")
