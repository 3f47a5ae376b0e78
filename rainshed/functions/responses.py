"""Validation of source API responses based on their ``http_status`` and ``body`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, when

from rainshed.functions.binding import evaluate_once
from rainshed.functions.json_text import is_json, member_names

OUTCOMES = ("ok", "timeout", "http_error", "bad_json", "no_hourly")


def response_outcome() -> Column:
    """Classify an API response as one of :data:`OUTCOMES`."""
    status, body = col("http_status"), col("body")
    return (
        when(status.isNull(), "timeout")
        .when(status != 200, "http_error")
        .when(~is_json(body), "bad_json")
        .when(array_contains(member_names(body), "hourly"), "ok")
        .otherwise("no_hourly")
    )


def is_usable() -> Column:
    """Return whether a response is valid for landing.

    A payload with its own ``_ingestion`` field is rejected because it could spoof another location.
    """

    def has_valid_fields(field_names: Column) -> Column:
        return array_contains(field_names, "hourly") & ~array_contains(
            field_names, "_ingestion"
        )

    body = col("body")
    is_valid_payload = evaluate_once(member_names(body), has_valid_fields).eqNullSafe(
        True
    ) & is_json(body)
    return col("http_status").eqNullSafe(200) & is_valid_payload
