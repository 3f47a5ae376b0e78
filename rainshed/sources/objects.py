"""Write, list and read raw objects on the executors, with one file per object.

Spark's file sources are unsuitable here. They generate their own output file names, silently skip empty
files, and hold the entire listing in one process, whereas a raw area contains one file of a few kilobytes
per location and day. Instead, tasks use Arrow file systems (local, HDFS, S3, GCS and Azure), and Spark
distributes the folders and objects across tasks.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    split,
    try_validate_utf8,
    unhex,
)
from pyspark.sql.types import LongType, StringType

from rainshed.model import build_schema
from rainshed.parallel import spread
from rainshed.sources import storage
from rainshed.sources.key_paths import key_to_path, path_to_key
from rainshed.sources.literals import create_local_df
from rainshed.sources.scratch import materialize

_MAX_CONCURRENT_REQUESTS = 16
_FILES_PER_BATCH = 512
_BYTES_PER_TASK = 128 << 20
_ENTRY_SCHEMA = build_schema(
    "object_key", "last_modified", size_bytes=LongType(), path=StringType()
)
_BUCKET_PREFIX = "bucket-"
_OBJECT_STORES = ("s3", "gcs")
# Matches files that are still being written and Hadoop's checksum sidecars for local files.
_INTERNAL_FILE_PATTERN = re.compile(
    rf"/(?:{re.escape(storage.UNFINISHED)}[^/]*|\.[^/]*\.crc)\Z"
)
_HIDDEN_PATH_PATTERN = re.compile(r"/\.")
_URI_PATTERN = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).group(
        "scheme", "authority", "path"
    )
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(path)}")


def for_each_file(filesystem: fs.FileSystem, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item, using a thread pool on remote file systems to hide network latency."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return [func(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))


def _write_file_atomically(
    filesystem: fs.FileSystem, path: str, content: bytes
) -> None:
    """Create or overwrite a file atomically, so that a failed task never leaves a partial document."""
    folder = path.rpartition("/")[0]
    uploads_are_atomic = filesystem.type_name in _OBJECT_STORES
    target = (
        path if uploads_are_atomic else f"{folder}/{storage.UNFINISHED}{uuid4().hex}"
    )
    if not uploads_are_atomic:
        filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        target, compression=None, metadata={"Content-Type": "application/json"}
    ) as out:
        out.write(content)
    if not uploads_are_atomic:
        try:
            filesystem.move(target, path)
        except OSError:
            filesystem.delete_file(target)
            raise


def _resolve_path_conflicts(filesystem: fs.FileSystem, base: str, key: str) -> str:
    """Return the path for a key, escaping segments where a file exists in place of a folder, or vice versa."""

    def has_conflict(path: str, is_folder: bool) -> bool:
        return filesystem.get_file_info(f"{base}/{path}").type == (
            fs.FileType.File if is_folder else fs.FileType.Directory
        )

    return key_to_path(key, has_conflict)


def _write_object(
    filesystem: fs.FileSystem, base: str, key: str, content: bytes
) -> None:
    try:
        _write_file_atomically(filesystem, f"{base}/{key_to_path(key)}", content)
    except OSError:
        if filesystem.type_name in _OBJECT_STORES:
            raise
        _write_file_atomically(
            filesystem,
            f"{base}/{_resolve_path_conflicts(filesystem, base, key)}",
            content,
        )


def write_objects(objects_df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``body`` to ``root/object_key`` and return the rows without the ``body`` column.

    Only objects with matching keys are overwritten, so task retries and reruns are idempotent.
    """
    root = storage.qualify_path(objects_df.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(root)
        for batch in batches:
            keys = batch["object_key"].to_pylist()
            bodies = (
                body or b""
                for body in batch["body"].cast(pa.large_binary()).to_pylist()
            )
            for_each_file(
                filesystem,
                lambda obj: _write_object(filesystem, base, *obj),
                zip(keys, bodies, strict=True),
            )
            yield batch.drop_columns("body")

    return materialize(
        objects_df.mapInArrow(write_batches, objects_df.drop("body").schema)
    )


def list_folder(
    filesystem: fs.FileSystem, folder: str, recursive: bool, hidden: bool = False
) -> list[fs.FileInfo]:
    """List a folder, including dot-prefixed entries if ``hidden`` is set. Return an empty list if it is missing."""
    entries = filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
    )
    return [
        entry
        for entry in entries
        if not (_INTERNAL_FILE_PATTERN if hidden else _HIDDEN_PATH_PATTERN).search(
            entry.path, len(folder)
        )
    ]


def _file_info_to_record(entry: fs.FileInfo, base: str) -> dict:
    path = entry.path[len(base) + 1 :]
    if not entry.is_file:
        return {"path": path}
    mtime_micros = entry.mtime_ns // 1_000
    return {
        "path": path,
        "object_key": path_to_key(path),
        "last_modified": mtime_micros,
        "size_bytes": entry.size,
    }


def _expand_folders(
    entries_df: DataFrame, root: str, recursive: bool, hidden: bool
) -> DataFrame:
    """Replace each folder row, identified by a null ``object_key``, with the folder's contents."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(root)

        def list_entries(folder: str) -> list[fs.FileInfo]:
            return list_folder(
                filesystem, f"{base}/{folder}".rstrip("/"), recursive, hidden
            )

        for batch in batches:
            is_folder = batch["object_key"].is_null()
            yield batch.filter(pc.invert(is_folder))
            folder_chunks = batched(
                batch["path"].filter(is_folder).to_pylist(), _MAX_CONCURRENT_REQUESTS
            )
            children = (
                entry
                for chunk in folder_chunks
                for entries in for_each_file(filesystem, list_entries, chunk)
                for entry in entries
            )
            for chunk in batched(children, _FILES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [_file_info_to_record(entry, base) for entry in chunk], batch.schema
                )

    return entries_df.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def list_objects(
    spark: SparkSession,
    root: str,
    folders_df: DataFrame | None = None,
    *,
    levels: int = 2,
    hidden: bool = False,
) -> DataFrame:
    """Recursively list the files under ``root``, returning the ``lake_files`` columns plus ``path``.

    ``folders_df``, a single column of paths relative to the root, restricts the listing. Dot-prefixed names are
    skipped unless ``hidden`` is set. The first ``levels`` folder levels (periods and locations in a raw area) are
    listed one level at a time, and the results are redistributed across all tasks before the next level is listed.
    """
    root = storage.qualify_path(spark, root)
    if folders_df is None:
        folders_df = create_local_df(spark, [("",)], "path string")
    entries_df = folders_df.toDF("path").to(_ENTRY_SCHEMA)
    for _ in range(levels):
        entries_df = spread(_expand_folders(entries_df, root, False, hidden), "path")
    return _expand_folders(entries_df, root, True, hidden).filter(
        "object_key IS NOT NULL"
    )


def find_objects(keys_df: DataFrame, root: str) -> DataFrame:
    """Look up the file metadata of each ``object_key`` that exists under ``root``, without listing any folders."""
    root = storage.qualify_path(keys_df.sparkSession, root)

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(root)

        def get_object_info(key: str) -> fs.FileInfo:
            entry = filesystem.get_file_info(f"{base}/{key_to_path(key)}")
            return (
                entry
                if entry.is_file
                else filesystem.get_file_info(
                    f"{base}/{_resolve_path_conflicts(filesystem, base, key)}"
                )
            )

        for batch in batches:
            entries = for_each_file(
                filesystem, get_object_info, batch["object_key"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [_file_info_to_record(info, base) for info in entries if info.is_file],
                batch.schema,
            )

    return (
        spread(keys_df.select("object_key").dropna().distinct(), "object_key")
        .to(_ENTRY_SCHEMA)
        .mapInArrow(look_up_batches, _ENTRY_SCHEMA)
    )


def with_object_bodies(listing_df: DataFrame, root: str) -> DataFrame:
    """Add a ``body`` column with each listed file's full contents, or null if they are not valid UTF-8."""
    spark = listing_df.sparkSession
    root = storage.qualify_path(spark, root)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(root)

        def read_file(path: str) -> bytes:
            with filesystem.open_input_file(f"{base}/{path}") as source:
                return source.read()

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                files = batch.slice(start, _FILES_PER_BATCH)
                contents = for_each_file(
                    filesystem, read_file, files["path"].to_pylist()
                )
                yield files.append_column("body", pa.array(contents, pa.binary()))

    files_df = materialize(listing_df)
    [(total_bytes,)] = files_df.agg(F.sum("size_bytes")).collect()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // _BYTES_PER_TASK
    )
    objects_df = files_df.repartition(num_tasks, "path").mapInArrow(
        read_batches, f"{files_df.schema.toDDL()}, body binary"
    )
    return objects_df.withColumn(
        "body", try_validate_utf8(col("body").cast("string"))
    ).drop("path")


def read_objects(
    spark: SparkSession, root: str, folders_df: DataFrame | None = None
) -> DataFrame:
    """Read the files found by :func:`list_objects`, with their contents in a ``body`` column."""
    return with_object_bodies(list_objects(spark, root, folders_df), root)


def _bucket_folder() -> Column:
    """Build a bucket's folder name, hex-encoding ``bucket_name`` so that it needs no escaping."""
    return concat(lit(_BUCKET_PREFIX), F.hex("bucket_name"), lit("/"))


def write_buckets(objects_df: DataFrame, root: str) -> DataFrame:
    """Write objects under ``root`` in one folder per ``bucket_name`` and return the distinct bucket names."""
    prefixed_key = concat(_bucket_folder(), "object_key")
    written_df = write_objects(
        objects_df.select("bucket_name", prefixed_key.alias("object_key"), "body"), root
    )
    return written_df.select("bucket_name").distinct()


def bucket_root(root: str, bucket_name: str) -> str:
    """Return the folder where :func:`write_buckets` stores the given bucket."""
    return storage.join(root, _BUCKET_PREFIX + bucket_name.encode().hex().upper())


def split_bucket_and_key(objects_df: DataFrame) -> DataFrame:
    """Split the prefixed keys written by :func:`write_buckets` into ``bucket_name`` and ``object_key``."""
    folder, key = (split("object_key", "/", 2)[index] for index in (0, 1))
    bucket_name = unhex(replace(folder, lit(_BUCKET_PREFIX))).cast("string")
    return objects_df.withColumns({"bucket_name": bucket_name, "object_key": key})


def read_buckets(buckets_df: DataFrame, root: str, prefix: str) -> DataFrame:
    """Read the objects under ``prefix`` from the given buckets, as written to ``root`` by :func:`write_buckets`."""
    objects_df = read_objects(
        buckets_df.sparkSession,
        root,
        buckets_df.select(concat(_bucket_folder(), lit(prefix))),
    )
    return split_bucket_and_key(objects_df).select(
        "bucket_name", "object_key", "last_modified", "body"
    )
