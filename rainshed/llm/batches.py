"""Helpers that pass a task's Arrow batches to vectorized code in chunks sized independently of Spark's settings."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rainshed.llm.arrays import run_starts, slice_by_weight

# Small enough that the arrays derived from a chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Fixed overhead per row, which bounds the number of empty texts in a chunk.
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Measure = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary").alias(name)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already sets one. This does not affect results.

    Document batches reach Spark's default limit of 64 MiB, and a task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as binary, the types that operator tasks expect."""
    _limit_arrow_batch_bytes(documents.sparkSession)
    return documents.select(col("doc_id").cast("bigint"), text_bytes())


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES


def with_measures(
    documents: DataFrame, measure: Measure, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``measure`` to chunks of whole texts.

    Only the texts are sent to Python workers and only the computed columns are returned. No shuffle is needed.
    """
    _limit_arrow_batch_bytes(documents.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def compute_measures(texts: pa.Array) -> pa.Array:
        parts = [
            measure(texts[chunk])
            for chunk in slice_by_weight(_estimate_row_bytes(texts), chunk_bytes)
        ]
        columns = (
            pa.chunked_array(
                [pa.array(part[f.name]).cast(f.type) for part in parts], f.type
            )
            for f in fields
        )
        return pa.StructArray.from_arrays(
            [column.combine_chunks() for column in columns], fields=fields
        )

    result = compute_measures(text_bytes())
    return documents.withColumns({name: result[name] for name in return_type.names})


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, for tables in which each row is a large block."""
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _iter_label_runs(
    batches: Iterable[tuple[np.ndarray, pa.RecordBatch]],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by label, given ``(labels, batch)`` pairs with one label per row."""
    labelled_slices = (
        (int(labels[start]), batch[start:end])
        for labels, batch in batches
        for start, end in pairwise([*run_starts(labels).tolist(), len(labels)])
    )
    return (
        (label, map(itemgetter(1), run))
        for label, run in groupby(labelled_slices, itemgetter(0))
    )


def _blocks(
    batches: Iterable[pa.RecordBatch],
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    def assign_block_ids() -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        total_weight = 0
        for batch in batches:
            weights = weight_fn(batch)
            yield (total_weight + np.cumsum(weights) - weights) // limit, batch
            total_weight += weights.sum()

    return (
        pa.concat_batches(list(run)) for _, run in _iter_label_runs(assign_block_ids())
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks with at most ``block_bytes`` of text, excluding each block's last row."""
    return _blocks(
        batches, lambda batch: _estimate_row_bytes(batch["text"]), block_bytes
    )


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of ``block_rows`` rows. The last block may be smaller."""
    return _blocks(batches, lambda batch: np.ones(len(batch), np.int64), block_rows)


def repartition_round_robin(
    df: DataFrame, group_id_column: str, num_groups: int
) -> DataFrame:
    """Assign consecutively numbered groups to partitions round-robin. Unlike hashing, this spreads them evenly."""
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(max(1, num_partitions), group_id_column)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each key value with an iterator of its batches. Rows must be sorted by a non-null integer ``key``."""
    return _iter_label_runs((batch[key].to_numpy(), batch) for batch in batches)
