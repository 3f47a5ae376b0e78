"""Read lake snapshots: directories that store each input table as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from rainshed.functions.object_keys import RAW_PREFIX
from rainshed.model import (
    DIMENSION_TABLE,
    FACT_TABLE,
    LOCATION_COLUMNS,
    OBSERVATION_COLUMNS,
    READING_COLUMNS,
    build_schema,
)
from rainshed.parallel import leaves_cores_idle, spread
from rainshed.sources.storage import join

SCHEMAS: dict[str, StructType | str] = {
    "locations": build_schema(*LOCATION_COLUMNS),
    "api_responses": (
        "response_id bigint, location_id string, start_date date, end_date date, attempt int, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "raw_objects": build_schema("bucket_name", "object_key", "last_modified", "body"),
    "storage_events": (
        "event_id bigint, sent_at timestamp, "
        "records array<struct<s3 struct<bucket struct<name string>, object struct<key string>>>>"
    ),
    "hourly_readings": build_schema(*READING_COLUMNS),
    FACT_TABLE: build_schema(*OBSERVATION_COLUMNS),
    DIMENSION_TABLE: build_schema(*LOCATION_COLUMNS),
    "lake_files": build_schema("object_key", "last_modified", size_bytes=LongType()),
    "quality_rules": (
        "rule_name string, column_name string, is_required boolean, min_value double, max_value double"
    ),
    "events": "event_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        join(data_dir, f"{table_name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a snapshot table as a file stream, with about ``batch_bytes`` of input per micro-batch."""
    return (
        spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default, the file source ignores files over a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        .parquet(join(data_dir, f"{{{table_name}.parquet}}"))
    )


def filter_weather_documents(objects: DataFrame) -> DataFrame:
    """Filter objects to the weather documents under the raw prefix."""
    return objects.filter(col("object_key").startswith(RAW_PREFIX))


def repartition_for_parallelism(objects: DataFrame) -> DataFrame:
    """Repartition only if cores would be idle. JSON compresses so well that a few splits can hold work for all."""
    return spread(objects, "object_key") if leaves_cores_idle(objects) else objects


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather documents from all buckets in a snapshot, partitioned for parsing."""
    return repartition_for_parallelism(
        filter_weather_documents(read_table(spark, data_dir, "raw_objects"))
    )


def read_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the inputs to every load: the API response log and the locations table."""
    return read_table(spark, data_dir, "api_responses"), read_table(
        spark, data_dir, "locations"
    )
