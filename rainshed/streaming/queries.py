"""Run streaming jobs on a snapshot. Each processes all available input into a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from rainshed.sources.lake import create_scratch_lake
from rainshed.streaming.snapshot_jobs import STREAMS


def stream_validate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation verdict for each object arriving in the store."""
    return STREAMS["validate_objects"](create_scratch_lake(spark), data_dir).catch_up()


def stream_curate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bucket's fact table by upserting raw documents as they arrive."""
    return STREAMS["curate_upsert"](create_scratch_lake(spark), data_dir).catch_up()


def stream_match_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each object to any notifications sent within five minutes of its write."""
    return STREAMS["match_notifications"](
        create_scratch_lake(spark), data_dir
    ).catch_up()


def stream_dedup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by location and hour, keeping the first valid reading to arrive."""
    return STREAMS["dedup_keys"](create_scratch_lake(spark), data_dir).catch_up()


def stream_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics per ingestion date."""
    return STREAMS["quality_history"](create_scratch_lake(spark), data_dir).catch_up()


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather conditions for each location."""
    return STREAMS["current_conditions"](
        create_scratch_lake(spark), data_dir
    ).catch_up()


def stream_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by state over 24-hour windows that slide every six hours."""
    return STREAMS["sliding_windows"](create_scratch_lake(spark), data_dir).catch_up()


def stream_rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rain spells for each location."""
    return STREAMS["rain_spells"](create_scratch_lake(spark), data_dir).catch_up()
