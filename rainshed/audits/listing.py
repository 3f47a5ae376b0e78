"""Metadata-only audits that use the data lake's object listing without reading file contents."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    try_divide,
    unix_micros,
    when,
)

from rainshed.functions.object_keys import (
    FACT_PREFIX,
    day_folder_date,
    fact_file_date,
    one_day_document_date,
)
from rainshed.functions.utc import HOUR_MICROS, build_date_spine, month_label
from rainshed.jobs.compaction import TARGET_FILE_BYTES
from rainshed.operators.quality import total
from rainshed.plans.scans import SCAN_BUDGET_BYTES
from rainshed.sources.literals import create_local_df

SMALL_FILE_BYTES = 1 << 20
RESULTS_PREFIX = "query-results/"
RETENTION = timedelta(days=7)


def _aggregate_fact_files_by_day(listing: DataFrame, *aggregates: Column) -> DataFrame:
    candidates = listing.filter(col("object_key").startswith(FACT_PREFIX))
    by_day = candidates.groupBy(
        fact_file_date(col("object_key")).alias("partition_date")
    )
    return by_day.agg(count("*").alias("file_count"), *aggregates).filter(
        "partition_date IS NOT NULL"
    )


def count_daily_files(
    objects: DataFrame, listing: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the single-day raw documents in ``objects`` and the fact files in ``listing`` for each day."""
    key = col("object_key")
    raw = objects.select(
        one_day_document_date(key).alias("run_date"), lit(True).alias("is_raw")
    )
    curated = listing.select(
        day_folder_date(key).alias("run_date"), lit(False).alias("is_raw")
    )
    date_spine = build_date_spine(
        objects.sparkSession, start_date, end_date, "run_date"
    )
    counts = (
        raw.union(curated)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            count_if("is_raw").alias("raw_count"),
            count_if(~col("is_raw")).alias("curated_count"),
        )
    )
    has_raw = col("raw_count") > 0
    has_curated = col("curated_count") > 0
    status = (
        when(has_raw & has_curated, "ok")
        .when(has_raw, "missing_curated")
        .when(has_curated, "missing_raw")
        .otherwise("missing_both")
    )
    return counts.filter(col("run_date").between(start_date, end_date)).withColumn(
        "status", status
    )


def report_fragmentation(
    listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Report the file count and size of each daily fact partition, and whether it needs compaction."""
    partition_stats = _aggregate_fact_files_by_day(
        listing,
        F.sum("size_bytes").alias("total_bytes"),
        count_if(col("size_bytes") < SMALL_FILE_BYTES).alias("small_file_count"),
        F.max("last_modified").alias("last_modified"),
    )
    target = greatest(ceil(col("total_bytes") / target_bytes), lit(1))
    return partition_stats.withColumns(
        {"target_files": target, "needs_compaction": col("file_count") > target}
    )


def check_scan_budget(
    listing: DataFrame, budget_bytes: int = SCAN_BUDGET_BYTES
) -> DataFrame:
    """Check the maximum scan size against the budget for the whole fact table, each month and each day."""
    daily_sizes = _aggregate_fact_files_by_day(
        listing, F.sum("size_bytes").alias("scan_bytes")
    )
    day = col("partition_date")
    with_scope = daily_sizes.withColumn(
        "scope", explode(array(lit("all"), month_label(day), day.cast("string")))
    )
    default_scope = create_local_df(listing.sparkSession, [("all",)], "scope string")
    by_scope = with_scope.unionByName(default_scope, allowMissingColumns=True).groupBy(
        "scope"
    )

    # The unpartitioned window is safe because aggregation leaves only one row per day and month.
    all_bytes = F.max("scan_bytes").over(Window.partitionBy())
    scanned = col("scan_bytes")
    return by_scope.agg(total("file_count"), total("scan_bytes")).withColumns(
        {
            "reduction_pct": try_divide(100.0 * (all_bytes - scanned), all_bytes),
            "allowed": scanned <= budget_bytes,
        }
    )


def find_expired_files(
    listing: DataFrame, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """List temporary files past the ``retention`` period that are eligible for cleanup. Nothing is deleted.

    ``kind`` is ``query_result``, or ``abandoned_write`` for files an interrupted job left in a ``_temporary`` folder.
    """
    key = col("object_key")
    kind = when(key.startswith(RESULTS_PREFIX), "query_result").when(
        key.contains("/_temporary/"), "abandoned_write"
    )
    age_days = floor(
        (unix_micros(lit(as_of)) - unix_micros("last_modified")) / (24 * HOUR_MICROS)
    )
    expired = listing.filter(
        (col("last_modified") <= as_of - retention) & kind.isNotNull()
    )
    return expired.select(
        "object_key",
        kind.alias("kind"),
        "size_bytes",
        age_days.cast("int").alias("age_days"),
    )
