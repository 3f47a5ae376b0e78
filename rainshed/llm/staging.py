"""Stage large intermediate results in the shared folder while limiting executor disk usage."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from rainshed.sources.objects import resolve_filesystem
from rainshed.sources.scratch import get_shared_folder
from rainshed.sources.storage import (
    TemporaryFolder,
    iter_child_names,
    join,
    make_folder,
    qualify_path,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WAVES = 3


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files on completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def split_into_waves(num_partitions: int, least: int) -> list[range]:
    """Split a large shuffle into a few partition ranges. All but the last have ``least`` or more partitions.

    Shuffling one range at a time limits how many shuffle files exist at once.
    """
    wave_size = max(ceil(num_partitions / _MAX_WAVES), least)
    return [
        range(num_partitions)[start : start + wave_size]
        for start in range(0, num_partitions, wave_size)
    ]


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` to a new Parquet table, release its shuffle files and return a DataFrame that reads the table."""
    with releasing_shuffles(df.sparkSession):
        df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an operator's output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    uri = qualify_path(spark, folder)
    if any(iter_child_names(spark, uri)):
        raise FileExistsError(f"{uri} is not empty.")
    make_folder(spark, uri)
    return uri


def read_batches(
    uri: str, batch_size: int, partition: str = ""
) -> Iterator[pa.RecordBatch]:
    """Stream a Parquet table or one of its partitions within a task, at most ``batch_size`` rows at a time.

    An empty partition has no folder and yields nothing, but the table folder must exist.
    """
    fs, path = resolve_filesystem(uri)
    files = fs.get_file_info(FileSelector(join(path, partition), allow_not_found=True))
    if not files and fs.get_file_info(path).type != FileType.Directory:
        raise FileNotFoundError(
            f"This executor does not find {uri}. Is it in a folder that all of them share?"
        )
    for file_path in sorted(file.path for file in files if file.extension == "parquet"):
        with pq.ParquetFile(file_path, filesystem=fs) as parquet_file:
            yield from parquet_file.iter_batches(batch_size, use_threads=False)


class Workspace:
    """A temporary folder for an operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = TemporaryFolder(
            spark, get_shared_folder(spark), f"rainshed-{label}"
        )
        self._tables = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return an unused table path in the workspace."""
        self._tables += 1
        return join(self._folder.path, f"table-{self._tables}")

    def stage(self, df: DataFrame, **options: str) -> DataFrame:
        """Materialize ``df`` and truncate its lineage, so that losing an executor never recomputes it."""
        return write_table(df, self.new_path(), **options)
