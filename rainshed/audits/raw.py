"""Audits of source API responses and the raw documents landed from them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from rainshed.functions.binding import evaluate_once
from rainshed.functions.json_text import (
    is_json,
    prefix_strings,
    parse_permissive_object,
    typed_members,
)
from rainshed.functions.object_keys import document_key
from rainshed.functions.responses import OUTCOMES, is_usable, response_outcome
from rainshed.functions.utc import parse_date
from rainshed.jobs.landing import filter_by_period
from rainshed.model import HOURLY_ARRAYS, OBJECT_ID, PERIOD
from rainshed.operators.documents import missing_fields, parse_document


def _deduplicate_calls(responses: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate logged API calls. The outcome is derived first to avoid shuffling response bodies."""
    return responses.select(
        "response_id", *columns, response_outcome().alias("outcome")
    ).distinct()


def count_outcomes_by_attempt(responses: DataFrame) -> DataFrame:
    """Count call outcomes per attempt number to show whether retries are worth the delay."""
    attempts = _deduplicate_calls(responses, "attempt").groupBy("attempt")
    return attempts.agg(
        count("*").alias("call_count"),
        *(
            count_if(col("outcome") == outcome).alias(f"{outcome}_count")
            for outcome in OUTCOMES
        ),
    ).withColumn("ok_share", col("ok_count") / col("call_count"))


def count_outcomes_by_period(responses: DataFrame) -> DataFrame:
    """Count call outcomes and locations with no successful call, per requested period."""
    calls = _deduplicate_calls(responses, "location_id", *PERIOD)
    per_location = calls.groupBy(*PERIOD, "location_id").agg(
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES)
    )
    return per_location.groupBy(*PERIOD).agg(
        *(F.sum(outcome).alias(f"{outcome}_count") for outcome in OUTCOMES),
        count("*").alias("location_count"),
        count_if(col("ok") == 0).alias("failed_locations"),
    )


def unserved_locations(
    responses: DataFrame, locations: DataFrame, period: tuple[date, date] | None = None
) -> DataFrame:
    """Return the configured locations with no data for ``period``, or for each requested period if it is omitted.

    The ``reason`` is ``not_called``, ``failed`` if no response is usable, or ``no_rows`` if the latest usable one
    yields no hourly rows. Response bodies are evaluated in the scan stage and are never shuffled.
    """
    if period:
        responses = filter_by_period(responses, *period)
        periods = array(
            struct(
                *(
                    lit(day).alias(name)
                    for name, day in zip(PERIOD, period, strict=True)
                )
            )
        )
    else:
        # The number of distinct periods is bounded by the date range, not by the number of locations or calls.
        periods = (
            responses.select(*PERIOD)
            .distinct()
            .agg(collect_list(struct(*PERIOD)))
            .scalar()
        )

    arrays_ddl = ", ".join(f"{name} array<string>" for name in HOURLY_ARRAYS)
    hourly = parse_permissive_object(col("body"), f"hourly struct<{arrays_ddl}>")[
        "hourly"
    ]
    row_count = evaluate_once(
        hourly, lambda x: array_size(arrays_zip(*(x[name] for name in HOURLY_ARRAYS)))
    )
    has_rows = when(is_usable(), coalesce(row_count > 0, lit(False))).alias("has_rows")
    request_key = ["location_id", *PERIOD]
    order_cols = ["fetched_at", "response_id"]
    calls = (
        responses.select(*request_key, *order_cols, "http_status", has_rows)
        .distinct()
        .groupBy(request_key)
        .agg(
            count("*").alias("call_count"),
            F.max(struct(*order_cols, "http_status")).alias("last"),
            F.max(when(isnotnull("has_rows"), struct(*order_cols, "has_rows"))).alias(
                "usable"
            ),
        )
    )

    reason = (
        when(isnull("last"), "not_called")
        .when(isnull("usable"), "failed")
        .otherwise("no_rows")
    )
    expected = locations.select("location_id", periods.alias("periods")).select(
        "location_id", inline("periods")
    )
    return (
        expected.join(calls, request_key, "left")
        .filter("usable.has_rows IS NOT TRUE")
        .select(
            *PERIOD,
            "location_id",
            reason.alias("reason"),
            coalesce("call_count", lit(0)).alias("call_count"),
            col("last.fetched_at").alias("last_fetched_at"),
            col("last.http_status").alias("last_http_status"),
        )
    )


def find_schema_violations(documents: DataFrame) -> DataFrame:
    """Return the documents that lack required fields, with the missing field names."""

    def wrap_if_nonempty(names: Column) -> Column:
        return F.filter(array(names), lambda x: size(x) > 0)

    # Filter by exploding a zero- or one-element array, because `where` would parse invalid documents twice.
    violations = wrap_if_nonempty(
        evaluate_once(parse_document(col("body")), missing_fields)
    )
    return documents.select(*OBJECT_ID, explode(violations).alias("missing_fields"))


def build_field_inventory(documents: DataFrame) -> DataFrame:
    """Count documents per bucket, field and JSON type, with first-seen and last-seen timestamps.

    Covers all top-level fields and all direct children of ``_ingestion`` and ``hourly``, regardless of name.
    """

    def build_field(path: Column, json_type: Column) -> Column:
        return struct(path.alias("field_path"), json_type.alias("json_type"))

    def extract_fields(member: Column) -> Column:
        name = member["name"]
        parent = build_field(member["name"], member["json_type"])
        children = typed_members(member["value"])
        nested = transform(
            children,
            lambda x: build_field(concat_ws(".", name, x["name"]), x["json_type"]),
        )
        should_expand = name.isin("_ingestion", "hourly") & (
            member["json_type"] == "object"
        )
        return when(should_expand, array_append(nested, parent)).otherwise(
            array(parent)
        )

    top_level = when(
        is_json(col("body")), evaluate_once(prefix_strings(col("body")), typed_members)
    )
    # Deduplicate, because a top-level name containing a dot can collide with a nested field's path.
    distinct_fields = array_distinct(flatten(transform(top_level, extract_fields)))
    fields = documents.select("bucket_name", "last_modified", inline(distinct_fields))
    return fields.groupBy("bucket_name", "field_path", "json_type").agg(
        count("*").alias("document_count"),
        F.min("last_modified").alias("first_seen"),
        F.max("last_modified").alias("last_seen"),
    )


def audit_extracts(documents: DataFrame) -> DataFrame:
    """Check that each document's object key matches its ingestion envelope and that its arrays cover its period."""
    parsed = documents.select(*OBJECT_ID, parse_document(col("body")).alias("document"))
    envelope = col("document._ingestion")
    hourly = col("document.hourly")
    expected_key = document_key(
        envelope["location_id"], envelope["start_date"], envelope["end_date"]
    )
    days = (
        datediff(parse_date(envelope["end_date"]), parse_date(envelope["start_date"]))
        + 1
    )
    lengths = [coalesce(array_size(hourly[name]), lit(0)) for name in HOURLY_ARRAYS]
    metrics = parsed.select(
        *OBJECT_ID,
        col("object_key").eqNullSafe(expected_key).alias("key_matches"),
        when(days > 0, days * 24).alias("expected_hours"),
        least(*lengths).alias("shortest_array"),
        greatest(*lengths).alias("longest_array"),
    )
    return metrics.selectExpr(
        "*",
        "shortest_array <=> expected_hours AND longest_array <=> expected_hours AS is_complete",
    )
