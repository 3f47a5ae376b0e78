"""Write and read binary shards of token ids, pre-shuffled into training order.

Document tokens are concatenated into one stream and split into fixed-length sequences. A keyed permutation assigns
each sequence a slot, and each slot range is written to a contiguous, headerless file. Reads are therefore sequential,
and resuming at a slot takes a single seek. The output folder contains::

    shard-000000.bin ...   little-endian ids; the last sequence of the stream is padded with end tokens
    index/                 one Parquet row per sequence
    manifest.json          the layout, written last to mark the folder as complete
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from rainshed.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    segment_ids,
    concat_ranges,
    run_starts,
    to_binary,
)
from rainshed.llm.batches import (
    repartition_round_robin,
    select_id_and_text,
    iter_sorted_groups,
    rebatch_by_bytes,
)
from rainshed.llm.feistel import FeistelPermutation
from rainshed.llm.running_totals import with_exclusive_prefix_sums
from rainshed.llm.staging import (
    Workspace,
    releasing_shuffles,
    create_output_folder,
    split_into_waves,
)
from rainshed.llm.tokens import ENCODING_BLOCK_BYTES, TokenEncoder
from rainshed.operators.joins import join_lookup
from rainshed.sources import storage
from rainshed.sources.objects import resolve_filesystem

_MANIFEST = "manifest.json"
_READ_BYTES = 8 << 20
_SPAN_SCHEMA = "shard int, slot bigint, position int, doc_id bigint, ids binary"
_INDEX_SCHEMA = (
    "slot bigint, sequence_id bigint, file string, byte_offset bigint, n_tokens bigint, ids_crc32 bigint, "
    "doc_ids array<bigint>, doc_starts array<int>"
)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot in the shard files."""

    key: str
    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def slot_of(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)


def _shard_file_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.bin"


def _tokenize_documents(
    documents: DataFrame, encoder: TokenEncoder, id_type: str
) -> DataFrame:
    """Return each document's token ``ids``, with a ``row`` id that is only stable once the result is materialized."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODING_BLOCK_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                to_binary(ids.astype(id_type), offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "tokens", "ids"])

    tokenized = select_id_and_text(documents).mapInArrow(
        encode, "doc_id bigint, tokens bigint, ids binary"
    )
    return tokenized.withColumns(
        {"checksum": xxhash64("ids"), "row": monotonically_increasing_id()}
    )


def _split_into_spans(
    tokenized: DataFrame, layout: ShardLayout, workspace: Workspace
) -> DataFrame:
    """Split the stream at document and sequence boundaries into spans, each with a slot and a position in that slot.

    Document start offsets are computed from token counts alone, so the token ids are left out of the sort.
    """

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = from_binary(batch["ids"], layout.id_type)
            starts = batch["start"].to_numpy()
            seq_len = layout.sequence_length
            span_counts = (
                (starts + np.diff(offsets) - 1) // seq_len - starts // seq_len + 1
            )
            rows = segment_ids(lengths_to_offsets(span_counts))
            seq_ids = concat_ranges(starts // seq_len, span_counts)
            span_starts = np.maximum(seq_ids * seq_len, starts[rows])
            slots = layout.slot_of(seq_ids)
            columns = {
                "shard": (slots // layout.sequences_per_shard).astype(np.int32),
                "slot": slots,
                "position": (span_starts % seq_len).astype(np.int32),
                "doc_id": batch["doc_id"].take(rows),
                "ids": to_binary(
                    ids, np.append(offsets[rows] + span_starts - starts[rows], len(ids))
                ),
            }
            yield pa.record_batch(columns)

    sort_keys = [col(name) for name in ("doc_id", "checksum", "row")]
    doc_starts = with_exclusive_prefix_sums(
        tokenized.drop("ids"), sort_keys, {"start": col("tokens")}, workspace
    )
    with_starts = join_lookup(
        tokenized, workspace.stage(doc_starts.select("row", "start")), ["row"]
    )
    return with_starts.select("doc_id", "start", "ids").mapInArrow(
        split_documents, _SPAN_SCHEMA
    )


def _write_shard(
    folder: str, layout: ShardLayout, shard_id: int, spans: pa.RecordBatch
) -> pa.RecordBatch:
    """Write a shard via a temp file and rename, so a failed task leaves no partial shard. Return its index rows."""
    first_slot = shard_id * layout.sequences_per_shard
    slots = np.arange(
        first_slot, min(first_slot + layout.sequences_per_shard, layout.sequences)
    )
    seq_ids = layout.slot_of.inverse(slots)
    lengths = np.minimum(
        layout.sequence_length, layout.tokens - seq_ids * layout.sequence_length
    )
    ids, offsets = from_binary(spans["ids"], layout.id_type)
    span_offsets = np.append(run_starts(spans["slot"].to_numpy()), len(spans))
    if not np.array_equal(offsets[span_offsets], lengths_to_offsets(lengths)):
        raise RuntimeError(
            f"Shard {shard_id} did not receive the tokens of all its sequences."
        )
    pad_indices = np.repeat(np.cumsum(lengths), layout.sequence_length - lengths)
    sequences = (
        np.insert(ids, pad_indices, layout.end_id) if len(pad_indices) else ids
    ).reshape(len(slots), -1)

    fs, path = resolve_filesystem(folder)
    temp_path = f"{path}/.unfinished-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as out:
        out.write(sequences)
    fs.move(temp_path, f"{path}/{_shard_file_name(shard_id)}")

    index = {
        "slot": slots,
        "sequence_id": seq_ids,
        "file": pa.repeat(_shard_file_name(shard_id), len(slots)),
        "byte_offset": (slots - first_slot) * layout.stride,
        "n_tokens": lengths,
        "ids_crc32": [zlib.crc32(sequence) for sequence in sequences],
        "doc_ids": pa.ListArray.from_arrays(span_offsets, spans["doc_id"]),
        "doc_starts": pa.ListArray.from_arrays(span_offsets, spans["position"]),
    }
    return pa.record_batch(index)


@dataclass(frozen=True)
class TrainingShards:
    """A reader for a fully written folder of training shards."""

    folder: str
    layout: ShardLayout

    @classmethod
    def open(cls, folder: str) -> "TrainingShards":
        """Load the manifest from a folder URI such as ``file:/data/shards``. Does not require a Spark session."""
        fs, path = resolve_filesystem(folder)
        with fs.open_input_stream(f"{path}/{_MANIFEST}") as manifest:
            return cls(folder, ShardLayout(**json.loads(manifest.read())))

    def read(
        self, start_slot: int = 0, stop_slot: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield sequences in training order starting at ``start_slot``, as matrices of a few megabytes each."""
        layout, (fs, path) = self.layout, resolve_filesystem(self.folder)
        slot = start_slot
        stop = (
            layout.sequences if stop_slot is None else min(stop_slot, layout.sequences)
        )
        while slot < stop:
            shard_id, row = divmod(slot, layout.sequences_per_shard)
            num_rows = min(
                stop - slot,
                layout.sequences_per_shard - row,
                max(1, _READ_BYTES // layout.stride),
            )
            with fs.open_input_file(
                f"{path}/{_shard_file_name(shard_id)}"
            ) as shard_file:
                buffer = shard_file.read_at(
                    num_rows * layout.stride, row * layout.stride
                )
            yield np.frombuffer(buffer, layout.id_type).reshape(
                num_rows, layout.sequence_length
            )
            slot += num_rows

    def sequences(self, spark: SparkSession, start_slot: int = 0) -> DataFrame:
        """Return each sequence's ``slot`` and binary ``ids`` starting at ``start_slot``, using one task per shard."""
        seqs_per_shard = self.layout.sequences_per_shard

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id in (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            ):
                slot = max(start_slot, shard_id * seqs_per_shard)
                for matrix in self.read(slot, (shard_id + 1) * seqs_per_shard):
                    row_offsets = np.arange(len(matrix) + 1)
                    yield pa.record_batch(
                        {
                            "slot": slot + row_offsets[:-1],
                            "ids": to_binary(matrix, row_offsets),
                        }
                    )
                    slot += len(matrix)

        shard_ids = range(start_slot // seqs_per_shard, self.layout.shards)
        shard_ids_df = spark.range(
            shard_ids.start, shard_ids.stop, numPartitions=max(1, len(shard_ids))
        )
        return shard_ids_df.mapInArrow(read_shards, "slot bigint, ids binary")

    def index(self, spark: SparkSession) -> DataFrame:
        """Return each slot's sequence id, file, byte offset, unpadded token count, checksum and documents."""
        return spark.read.schema(_INDEX_SCHEMA).parquet(
            storage.join(self.folder, "index")
        )


def write_training_order(
    documents: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> TrainingShards:
    """Tokenize all documents and write the sequences to a new or empty folder, in an order seeded by ``key``.

    Documents are concatenated in ``doc_id`` order, nulls first, with ties broken by a hash of their tokens. The
    files therefore depend only on the rows and the arguments, not on partitioning or Spark configuration.

    A null or empty text produces only the end token, duplicate rows are all written, other columns are ignored, and
    empty input produces a folder without shards. Each task holds one shard in memory.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, folder)
    storage.make_folder(spark, storage.join(folder, "index"))
    id_type = "<u2" if encoder.id_limit <= 1 << 16 else "<u4"

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in iter_sorted_groups(batches, "shard"):
            yield _write_shard(
                folder, layout, shard_id, pa.concat_batches(list(shard_batches))
            )

    with Workspace(spark, "spans") as span_workspace, releasing_shuffles(spark):
        with Workspace(spark, "tokens") as token_workspace:
            tokenized = token_workspace.stage(
                _tokenize_documents(documents, encoder, id_type)
            )
            [(num_tokens,)] = tokenized.agg(F.sum("tokens")).fillna(0).collect()
            layout = ShardLayout(
                key,
                num_tokens,
                sequence_length,
                sequences_per_shard,
                id_type,
                encoder.end_id,
            )
            spans = span_workspace.stage(
                _split_into_spans(tokenized, layout, token_workspace)
            )
        for wave in split_into_waves(
            layout.shards, least=spark.sparkContext.defaultParallelism
        ):
            # Slots are dense, so their ranges are known without the sampling pass of repartitionByRange.
            by_shard = repartition_round_robin(
                spans.filter(col("shard").between(wave[0], wave[-1])),
                "shard",
                len(wave),
            )
            index = by_shard.sortWithinPartitions("slot", "position").mapInArrow(
                write_shards, _INDEX_SCHEMA
            )
            index.write.mode("append").parquet(storage.join(folder, "index"))
    storage.write_text(
        spark, storage.join(folder, _MANIFEST), json.dumps(asdict(layout), indent=2)
    )
    return TrainingShards(folder, layout)
