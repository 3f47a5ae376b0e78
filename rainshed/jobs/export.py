"""Export the fact table with location attributes as CSV, for consumers that cannot read Parquet.

Files follow RFC 4180, with UTF-8 encoding, a header and LF line endings. Nulls are written as empty fields and
empty strings as ``""``. Timestamps are in UTC with microsecond precision.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rainshed.functions.utc import day_partition_columns
from rainshed.model import LOCATION_COLUMNS, MEASURES, READING_COLUMNS, build_schema
from rainshed.operators.joins import join_lookup
from rainshed.operators.latest import deduplicate_fact

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_PARTITION_COLUMNS = ("year", "month")


def export_csv(fact: DataFrame, locations: DataFrame, export_path: str) -> None:
    """Write one row per location and hour, partitioned by UTC year and month.

    ``locations`` must have one row per location; unmatched fact rows get null attributes. The months in ``fact``
    overwrite the matching partitions once all of them are written. Nothing else in the folder is modified.
    """
    deduplicated = deduplicate_fact(fact, *MEASURES, "ingested_at")
    denormalized = join_lookup(
        deduplicated, locations.select(*LOCATION_COLUMNS), ["location_id"], "left"
    )
    writer = (
        denormalized.withColumns(day_partition_columns("observed_at"))
        .select(*READING_COLUMNS, *_PARTITION_COLUMNS)
        .write.mode("overwrite")
    )
    writer.options(**_CSV_OPTIONS, partitionOverwriteMode="dynamic").partitionBy(
        *_PARTITION_COLUMNS
    ).csv(export_path)


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read a CSV export, returning the rows exactly as they were written."""
    # Spark reads a quoted empty string as null unless nullValue is overridden, so use a sentinel not in the data.
    reader = spark.read.schema(build_schema(*READING_COLUMNS)).options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid4().hex
    )
    return reader.csv(export_path).select(*READING_COLUMNS)
