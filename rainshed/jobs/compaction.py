"""Small-file compaction: rewrite a table's fragmented partitions into fewer files."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, countDistinct, make_date

from rainshed.errors import CheckFailed
from rainshed.operators.joins import salt_column
from rainshed.sources.literals import materialize_locally, create_local_df
from rainshed.sources.stored_table import StoredTable

TARGET_FILE_BYTES = 128 << 20


def _collect_partition_stats(table: StoredTable, target_bytes: int) -> DataFrame:
    """Return each partition's file count, row count and size-based target file count."""
    file_metadata = table.read().select(
        *table.partition_by, "_metadata.file_name", "_metadata.file_size"
    )
    file_stats = file_metadata.groupBy(*file_metadata.columns).count()
    return file_stats.groupBy(*table.partition_by).agg(
        count("*").cast("int").alias("file_count"),
        F.sum("count").alias("row_count"),
        ceil(F.sum("file_size") / target_bytes).alias("target_files"),
    )


def _rewrite_partitions(table: StoredTable, partitions: Sequence[Row]) -> None:
    """Rewrite the given partitions with one task per output file."""
    *offsets, num_tasks = accumulate(
        (partition["target_files"] for partition in partitions), initial=0
    )
    assignments = (
        (row["label"], offset, row["target_files"])
        for row, offset in zip(partitions, offsets, strict=True)
    )
    task_ranges = create_local_df(
        table.spark, assignments, "_label string, _first_task int, _tasks int"
    )

    def repartition_for_write(df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(task_ranges), table.partition_label() == col("_label")
        )
        return joined.repartitionById(
            num_tasks,
            col("_first_task") + salt_column(table.schema.names, col("_tasks")),
        )

    row_counts = {
        partition["label"]: partition["row_count"] for partition in partitions
    }

    def verify_row_counts(rewritten: DataFrame) -> None:
        if (
            dict(rewritten.groupBy(table.partition_label()).count().collect())
            != row_counts
        ):
            raise CheckFailed(
                f"Compacting {table.path} would change its row counts; the old files were kept."
            )

    table.rewrite(
        table.read_partitions(list(row_counts)),
        keep_layout=True,
        verify=verify_row_counts,
        arrange=repartition_for_write,
    )


def compact(
    table: StoredTable,
    target_bytes: int = TARGET_FILE_BYTES,
    files_per_pass: int = 8_192,
) -> DataFrame:
    """Rewrite partitions that exceed their target file count and return the pre-compaction statistics.

    Duplicate rows are preserved. Row counts are verified before any file is deleted, and a rerun completes
    an interrupted compaction. Partitions are processed in batches of about ``files_per_pass`` output files,
    which limits both temporary storage and the work lost to an interruption.
    """
    table.recover()
    stats_before = materialize_locally(_collect_partition_stats(table, target_bytes))
    fragmented = (
        stats_before.filter("file_count > target_files")
        .withColumn("label", table.partition_label())
        .collect()
    )
    batches = defaultdict(list)
    for partition, cumulative_files in zip(
        fragmented, accumulate(row["target_files"] for row in fragmented), strict=True
    ):
        batches[(cumulative_files - 1) // files_per_pass].append(partition)
    for partitions in batches.values():
        _rewrite_partitions(table, partitions)
    return stats_before


def compact_fact(fact: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the fact table and return per-day statistics, including file counts before and after."""
    partition_cols = list(fact.partition_by)
    stats_before = compact(fact, target_bytes).select(
        *partition_cols, col("file_count").alias("files_before")
    )
    readings = fact.read().select(
        *partition_cols, "_metadata.file_name", "location_id", "temperature_c"
    )
    partial_aggregates = readings.groupBy(
        *partition_cols, "file_name", "location_id"
    ).agg(count("*").alias("rows"), F.sum("temperature_c").alias("degrees"))
    stats_after = partial_aggregates.groupBy(*partition_cols).agg(
        countDistinct("file_name").cast("int").alias("files_after"),
        F.sum("rows").alias("row_count"),
        countDistinct("location_id").alias("location_count"),
        (F.sum("degrees") / F.sum("rows")).alias("avg_temperature_c"),
    )
    report = stats_before.join(stats_after, partition_cols)
    return report.select(
        make_date("year", "month", "day").alias("observed_date"), "*"
    ).drop("year", "month", "day")
