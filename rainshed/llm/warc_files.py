"""Read and write WARC files, streaming on the executors so that no file has to fit in memory."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rainshed.llm.archive import RECORD_TERMINATOR, content_address, serialize_record
from rainshed.llm.staging import create_output_folder
from rainshed.sources.objects import resolve_filesystem

_RECORDS_PER_BATCH = 64
_RECORD_TYPE = pa.struct(
    {
        "header": pa.binary(),
        "payload": pa.binary(),
        "holds_payload": pa.bool_(),
        "position": pa.int64(),
    }
)
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def _parse_records(stream: BinaryIO, file_uri: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, payload)`` for each record in the stream."""
    while version_line := stream.readline():
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"{file_uri} holds something other than a WARC record.")
        header = version_line
        while (line := stream.readline()).strip():
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(RECORD_TERMINATOR)) != RECORD_TERMINATOR:
            raise ValueError(
                f"{file_uri} holds a record that is cut short or states no or a wrong length."
            )
        http_header_end = (
            _BLANK_LINE.search(block) if _HTTP_CONTENT_TYPE.search(header) else None
        )
        payload_start = http_header_end.end() if http_header_end else 0
        yield header + line + block[:payload_start], block[payload_start:]


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read records from ``.warc`` and ``.warc.gz`` files, including their ``position`` and ``file``.

    A record with invalid framing fails the query, since the rest of its file would otherwise be silently dropped.
    Revisit records are not resolved: they are returned with their own empty payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (
            unquote(uri) for batch in batches for uri in batch["file_path"].to_pylist()
        ):
            filesystem, path = resolve_filesystem(uri)
            with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
                records = (
                    (*record, True, position)
                    for position, record in enumerate(_parse_records(stream, uri))
                )
                for chunk in batched(records, _RECORDS_PER_BATCH):
                    batch = pa.RecordBatch.from_struct_array(
                        pa.array(chunk, _RECORD_TYPE)
                    )
                    yield batch.append_column("file", pa.repeat(uri, len(chunk)))

    files_df = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = "header binary, payload binary, holds_payload boolean, position bigint, file string"
    records_df = files_df.select("_metadata.file_path").mapInArrow(
        read_partition, schema
    )
    return records_df.withColumn("address", content_address(col("payload")))


def write_warc_files(records_df: DataFrame, output_dir: str) -> int:
    """Write each partition to a ``.warc.gz`` file in a new or empty directory and return the record count.

    Each record is a separate gzip member, as random-access WARC readers expect. Each file is written to a
    temporary path and renamed once complete.
    """
    output_dir = create_output_folder(records_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, path = resolve_filesystem(output_dir)
        temp_path = f"{path}/.unfinished-{uuid4().hex}"
        record_count = 0
        with filesystem.open_output_stream(temp_path) as stream:
            for batch in chain([first_batch], batches):
                stream.writelines(
                    gzip.compress(record.as_py(), 6, mtime=0)
                    for record in batch["record"]
                )
                record_count += len(batch)
        filesystem.move(
            temp_path, f"{path}/records-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield pa.record_batch({"count": [record_count]})

    counts_df = records_df.select(serialize_record().alias("record")).mapInArrow(
        write_partition, "count bigint"
    )
    return counts_df.agg(F.sum("count")).first()[0] or 0
