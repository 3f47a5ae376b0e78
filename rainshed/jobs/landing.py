"""Landing: wrap source responses in a metadata envelope and store each under a deterministic object key."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    instr,
    lit,
    struct,
    substr,
    to_json,
)

from rainshed.functions.json_text import parse_permissive_object
from rainshed.functions.object_keys import document_key
from rainshed.functions.responses import is_usable
from rainshed.model import LOCATION_COLUMNS, PERIOD
from rainshed.operators.latest import latest_by_key
from rainshed.sources.objects import write_objects

SOURCE_NAME = "weather_archive"
ENVELOPE = (*LOCATION_COLUMNS, "source", *PERIOD, "fetched_at")
_ENVELOPE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def filter_by_period(
    responses: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter responses by exact request start and end date; ``None`` matches any date."""
    for column, day in zip(PERIOD, (start_date, end_date), strict=True):
        if day is not None:
            responses = responses.filter(col(column) == day)
    return responses


def build_raw_documents(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Build a raw document from the latest usable response for each known location and period.

    Returns ``object_key``, the envelope columns and ``body``. The envelope is spliced into the payload's JSON
    text, so source values are never reserialized.
    """
    request_key = ["location_id", *PERIOD]
    latest = latest_by_key(
        responses.filter(is_usable()),
        request_key,
        ("fetched_at", "response_id", "body"),
    )
    # Join locations on the request key to reuse the existing partitioning, so bodies are shuffled only once.
    request_locations = (
        responses.select(request_key).distinct().join(locations, "location_id")
    )
    enriched = latest.join(request_locations, request_key).withColumn(
        "source", lit(SOURCE_NAME)
    )

    payload_members = substr("body", instr("body", "{") + 1)
    envelope = to_json(struct(*ENVELOPE), _ENVELOPE_JSON_OPTIONS)
    return enriched.select(
        document_key(col("location_id"), col("start_date"), col("end_date")).alias(
            "object_key"
        ),
        *ENVELOPE,
        concat(lit('{"_ingestion":'), envelope, lit(","), payload_members).alias(
            "body"
        ),
    )


def land(
    responses: DataFrame,
    locations: DataFrame,
    root: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Write one document per location and period under ``root``; return their envelopes and hour counts.

    A rerun overwrites documents with the same keys. An unusable response never overwrites a document.
    """
    documents = build_raw_documents(
        filter_by_period(responses, start_date, end_date), locations
    )
    times = parse_permissive_object(col("body"), "hourly struct<time array<string>>")[
        "hourly"
    ]["time"]
    return write_objects(documents.withColumn("hour_count", array_size(times)), root)
