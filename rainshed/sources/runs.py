"""Tables partitioned by run number. A run is committed only once its completion marker is written."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainshed.sources import storage
from rainshed.sources.stored_table import StoredTable


def _run_path(table: StoredTable, run_number: int, *parts: str) -> str:
    [partition_col] = table.partition_by
    return storage.join(table.path, f"{partition_col}={run_number}", *parts)


def get_next_run_number(table: StoredTable) -> int:
    """Return the first run number, starting at 1, with no completion marker. An interrupted run's number is reused."""
    return next(
        number
        for number in count(1)
        if not storage.exists(table.spark, _run_path(table, number, "_complete"))
    )


def read_previous_runs(table: StoredTable, run_number: int) -> DataFrame:
    """Read the rows written by all runs before ``run_number``."""
    return table.read().filter(col(*table.partition_by) < run_number)


def record_run(table: StoredTable, run_number: int, df: DataFrame) -> None:
    """Overwrite a run's partition, even if ``df`` is empty, to clear any output from an interrupted attempt."""
    df.write.mode("overwrite").parquet(_run_path(table, run_number))


def complete_run(table: StoredTable, run_number: int) -> None:
    """Commit a run by writing its completion marker."""
    storage.write_text(table.spark, _run_path(table, run_number, "_complete"), "")
