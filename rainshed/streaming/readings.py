"""Streaming jobs over staged readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod

from rainshed.functions.utc import day_partition_columns, utc_date
from rainshed.functions.weather import temperature_band
from rainshed.jobs.upsert import append_new_keys
from rainshed.model import DAY_PARTS, KEY, OBSERVATION_COLUMNS, PRECEDENCE
from rainshed.operators.latest import latest_by_key
from rainshed.operators.quality import is_invalid, filter_valid_rows
from rainshed.sources.lake import Lake
from rainshed.streaming.runner import (
    StreamJob,
    foreach_batch_writer,
    overwrite_writer,
    upsert_writer,
)


def first_readings(readings: DataFrame, lake: Lake) -> StreamJob:
    """Deduplicate by location and hour, appending the first valid reading to a day-partitioned table."""
    valid = (
        filter_valid_rows(readings)
        .select(*OBSERVATION_COLUMNS)
        .withColumns(day_partition_columns("observed_at"))
    )
    table = lake.table("staged/first_readings", valid.schema, DAY_PARTS)
    writer = foreach_batch_writer(
        valid, lambda batch_df, _: append_new_keys(table, batch_df, KEY)
    )
    return StreamJob(
        lake, {"first_readings": writer}, lambda: table.read().drop(*DAY_PARTS)
    )


def quality_history(readings: DataFrame, lake: Lake) -> StreamJob:
    """Maintain quality metrics per UTC ingestion date. The table has one row per day, so it is fully overwritten."""
    daily_stats = readings.groupBy(utc_date("ingested_at").alias("ingested_date")).agg(
        count("*").alias("row_count"),
        count_if(is_invalid()).alias("invalid_count"),
        F.min("observed_at").alias("oldest_observed_at"),
    )
    metrics = daily_stats.withColumn(
        "invalid_share", col("invalid_count") / col("row_count")
    )
    table = lake.table("quality/history", metrics.schema)
    return StreamJob(
        lake, {"quality_history": overwrite_writer(metrics, table)}, table.read
    )


def current_conditions(readings: DataFrame, lake: Lake, buckets: int = 16) -> StreamJob:
    """Maintain a table of each location's latest valid reading. Late readings for earlier hours do not replace it.

    Locations are hash-partitioned into ``buckets`` buckets, and each batch rewrites only those it changes.
    The bucket count must stay fixed for the lifetime of the table.
    """
    latest = latest_by_key(
        filter_valid_rows(readings),
        ("location_id",),
        ("observed_at", *PRECEDENCE),
        count("*").alias("readings_seen"),
    )
    current = latest.select(
        *OBSERVATION_COLUMNS,
        temperature_band().alias("temperature_band"),
        "readings_seen"
    )
    current = current.withColumn("bucket", pmod(F.hash("location_id"), lit(buckets)))
    table = lake.table("curated/current_conditions", current.schema, ("bucket",))
    writer = upsert_writer(current, table, ["location_id"], "readings_seen")
    return StreamJob(
        lake, {"current_conditions": writer}, lambda: table.read().drop("bucket")
    )
