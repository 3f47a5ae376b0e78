"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts the lineage, survives the loss of any executor and, unlike a cache, is never
recomputed from input that has changed in the meantime.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rainshed.sources.storage import TemporaryFolder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rainshed-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new, empty folder that is deleted when the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"rainshed-{label}")
    folder.remove_at_exit()
    return folder.path


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as a temporary table that is deleted when the application exits."""
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, "rows"))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly materialize ``df`` as a temporary table that is deleted when the ``with`` block exits."""
    folder = TemporaryFolder(
        df.sparkSession, get_shared_folder(df.sparkSession), "rainshed-rows"
    )
    try:
        yield _write_and_read_back(df, folder.path)
    finally:
        folder.remove()


def iterate_until_done(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done`` is true, materializing ``df`` and each result. Only the last table is kept."""
    spark, previous_folder = df.sparkSession, None
    while True:
        folder = TemporaryFolder(spark, get_shared_folder(spark), "rainshed-rows")
        folder.remove_at_exit()
        df = _write_and_read_back(df, folder.path)
        if previous_folder:
            previous_folder.remove()
        if is_done(df):
            return df
        df, previous_folder = step(df), folder
