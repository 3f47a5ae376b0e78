"""Best-fit packing of documents into training sequences, splitting only those that exceed the sequence length.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are randomly assigned to shards,
Spark sorts each shard by descending length, and a task streams it through best-fit bin packing. Each shard is a
representative sample of the lengths, so sharding costs only about one extra sequence per shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rainshed.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_binary,
)
from rainshed.llm.batches import (
    repartition_round_robin,
    select_id_and_text,
    iter_sorted_groups,
    rebatch_by_bytes,
)
from rainshed.llm.tokens import ENCODING_BLOCK_BYTES, TokenEncoder
from rainshed.operators.joins import salt_column


class OpenBins:
    """Bins indexed by remaining capacity, with a segment tree that finds the best fit in logarithmic time.

    Leaf c stores c if some bin has exactly that capacity left, otherwise 0. Internal nodes store their subtree's max.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin, opening a new one if needed. Return the bin id and the item's offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have between 1 and {self.capacity} tokens, but one has {length}."
            )
        if self._tree[1] >= length:
            free_space = self._tightest(length)
            bin_id = self._with_room[free_space].pop()
            if not self._with_room[free_space]:
                self._set_leaf(free_space, 0)
        else:
            free_space, bin_id = self.capacity, self.count
            self.count += 1
        if remaining := free_space - length:
            self._with_room.setdefault(remaining, []).append(bin_id)
            self._set_leaf(remaining, remaining)
        return bin_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        return self._tree[node]

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def split_into_pieces(
    documents: DataFrame, encoder: TokenEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of ``capacity`` tokens. Only the first piece may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing the end token. Each row is split
    independently, even if its ``doc_id`` is null or duplicated. Other columns are dropped.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, ENCODING_BLOCK_BYTES):
            token_ids, offsets = encoder.encode(block["text"])
            full_pieces, first_lengths = np.divmod(np.diff(offsets) - 1, capacity)
            row_indices = segment_ids(lengths_to_offsets(full_pieces + 1))
            piece_indices = concat_ranges(np.zeros_like(full_pieces), full_pieces + 1)
            ends = first_lengths[row_indices] + 1 + piece_indices * capacity
            starts = np.maximum(ends - capacity, 0)
            columns = {
                "doc_id": block["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
            }
            tokens = to_binary(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(ends - starts)
            )
            yield pa.record_batch(columns | {"length": ends - starts, "ids": tokens})

    return select_id_and_text(documents).mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


@dataclass(frozen=True)
class Shards:
    """Assigns pieces to shards by hash, so reruns are deterministic. Skewed ids (``crowded``) are salted by task."""

    count: int
    crowded: tuple[int | None, ...] = ()

    @classmethod
    def sized_for(
        cls, documents: DataFrame, documents_per_shard: int = 20_000
    ) -> "Shards":
        """Compute the shard count and skewed ids. Each skewed id overflows a shard, so there are fewer than shards."""
        id_counts = documents.groupBy(col("doc_id").cast("bigint").alias("id")).count()
        skewed_agg = collect_list(
            when(col("count") > documents_per_shard, struct("id"))
        )
        [(row_count, skewed_ids)] = id_counts.agg(F.sum("count"), skewed_agg).collect()
        return cls(
            ceil((row_count or 1) / documents_per_shard),
            tuple(doc_id for (doc_id,) in skewed_ids),
        )

    def of_piece(self) -> Column:
        key_cols = ["doc_id", "piece", "length"]
        doc_id = col("doc_id")
        is_skewed = when(doc_id.isNull(), None in self.crowded).otherwise(
            doc_id.isin(*self.crowded)
        )
        hash_shard = pmod(F.hash(*key_cols), lit(self.count))
        return when(is_skewed, salt_column(key_cols, lit(self.count))).otherwise(
            hash_shard
        )


def pack_pieces(pieces: DataFrame, capacity: int, shards: Shards) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence using best-fit decreasing.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns are carried through
    the single shuffle, so drop any that are not needed. Ties on length are broken by ``doc_id`` and ``piece``,
    and duplicate rows are packed separately. A task keeps only its shard's open bins in memory.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_sorted_groups(batches, "shard"):
            bins = OpenBins(capacity)
            for batch in shard_batches:
                rows = pa.RecordBatch.from_struct_array(batch["row"])
                bin_ids, offsets = np.array(
                    [bins.place(length) for length in rows["length"].to_pylist()]
                ).T
                rows = rows.append_column(
                    "sequence_id", pa.array(bin_ids * shards.count + shard)
                )
                yield rows.append_column("offset", pa.array(offsets))

    sharded = pieces.select(shards.of_piece().alias("shard"), struct("*").alias("row"))
    sort_cols = ["shard", desc("row.length"), "row.doc_id", "row.piece"]
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return (
        repartition_round_robin(sharded, "shard", shards.count)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(pack_batches, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids,
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.length AS lengths"),
    )
