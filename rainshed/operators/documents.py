"""Parse raw JSON documents into typed hourly rows."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from rainshed.functions.binding import evaluate_once
from rainshed.functions.json_text import (
    is_json,
    parse_strict_object,
    parse_permissive_object,
)
from rainshed.functions.numbers import finite_or_null, parse_number
from rainshed.functions.utc import parse_instant
from rainshed.functions.weather import temperature_band
from rainshed.model import HOURLY_ARRAYS, MEASURES, OBJECT_ID, READING_COLUMNS

_NUMBER_ARRAYS = tuple(name for name in HOURLY_ARRAYS if name != "time")
_INTEGER_COLUMNS = ("humidity_pct", "weather_code")
_ENVELOPE_STRING_FIELDS = (
    "location_id",
    "city",
    "state",
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "fetched_at",
)


def _document_schema_ddl(number_type: str) -> str:
    envelope_ddl = ", ".join(f"{name} string" for name in _ENVELOPE_STRING_FIELDS)
    arrays_ddl = ", ".join(f"{name} array<{number_type}>" for name in _NUMBER_ARRAYS)
    return f"_ingestion struct<{envelope_ddl}>, hourly struct<time array<string>, {arrays_ddl}>"


def parse_document(body: Column) -> Column:
    """Parse a JSON body into a struct of ``_ingestion`` and ``hourly``, with null for missing or mistyped values.

    Documents that match the schema are validated and typed in one pass. Only the rest, such as those with
    quoted numbers, are reparsed as strings and cast value by value.
    """

    def cast_numeric_arrays(document: Column) -> Column:
        hourly = document["hourly"]
        numeric_arrays = (
            transform(hourly[name], parse_number).alias(name) for name in _NUMBER_ARRAYS
        )
        typed_hourly = when(
            hourly.isNotNull(), struct(hourly["time"].alias("time"), *numeric_arrays)
        )
        return struct(
            document["_ingestion"].alias("_ingestion"), typed_hourly.alias("hourly")
        )

    parsed_as_strings = when(
        is_json(body), parse_permissive_object(body, _document_schema_ddl("string"))
    )
    return coalesce(
        parse_strict_object(body, _document_schema_ddl("double")),
        evaluate_once(parsed_as_strings, cast_numeric_arrays),
    )


def missing_fields(document: Column) -> Column:
    """Return the sorted names of the required fields missing from a parsed document."""
    hourly = document["hourly"]
    is_missing = {
        "_ingestion": document["_ingestion"].isNull(),
        "hourly": hourly.isNull(),
    }
    is_missing |= {
        f"hourly.{name}": hourly.isNotNull() & hourly[name].isNull()
        for name in HOURLY_ARRAYS
    }
    return array_compact(
        array(*(when(is_missing[name], name) for name in sorted(is_missing)))
    )


def _cast_document(document: Column) -> Column:
    envelope = document["_ingestion"]
    arrays = (
        document["hourly"][source_name].alias(target_name)
        for source_name, target_name in HOURLY_ARRAYS.items()
    )
    return struct(
        *(envelope[name].alias(name) for name in ("location_id", "city", "state")),
        *(
            finite_or_null(parse_number(envelope[name])).alias(name)
            for name in ("latitude", "longitude")
        ),
        parse_instant(envelope["fetched_at"]).alias("ingested_at"),
        (size(missing_fields(document)) > 0).alias("lacks_fields"),
        arrays_zip(*arrays).alias("hours"),
    )


@cache
def _conversion_expressions() -> tuple[Column, dict[str, Column]]:
    """Build the per-document and per-hour expressions. Cached because this takes thousands of JVM calls."""
    hour = col("hour")
    measures = {
        name: (
            hour[name].try_cast("int")
            if name in _INTEGER_COLUMNS
            else finite_or_null(hour[name])
        )
        for name in MEASURES
    }
    # As separate columns, the envelope fields would be converted again for every hourly row.
    document_expr = evaluate_once(parse_document(col("body")), _cast_document)
    return document_expr, {"observed_at": parse_instant(hour["observed_at"])} | measures


def explode_hourly_rows(
    documents_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode each ``body`` into one typed reading per array index, valid or not, keeping ``passthrough_cols``.

    ``hour_index`` is the array index and ``lacks_fields`` flags documents that violate the schema.
    Short arrays are padded with null and unparseable values become null. A document missing any of the
    six arrays produces no rows; with ``keep_empty`` it produces one placeholder row with a null
    ``hour_index`` and the original ``body``, so that it can be counted or quarantined.
    """
    document_expr, hourly_exprs = _conversion_expressions()
    # A generator blocks predicate pushdown. A filter pushed below a projection would reparse each document.
    parsed_df = documents_df.select(
        *passthrough_cols, "body", inline(array(document_expr))
    )
    explode_fn = posexplode_outer if keep_empty else posexplode
    pruned_df = parsed_df.withColumn(
        "body", expr("if(array_size(hours) > 0, NULL, body)")
    )
    typed_df = pruned_df.select(
        "*", explode_fn("hours").alias("hour_index", "hour")
    ).withColumns(hourly_exprs)
    hourly_df = typed_df.select(
        *passthrough_cols, "hour_index", *READING_COLUMNS, "lacks_fields", "body"
    )
    return hourly_df if keep_empty else hourly_df.drop("body")


def is_reading() -> Column:
    """Return whether a row from :func:`explode_hourly_rows` is a reading rather than a placeholder row."""
    return expr("hour_index IS NOT NULL")


def is_first_document_row() -> Column:
    """Return whether a row from :func:`explode_hourly_rows` is its document's first. Used to count documents."""
    return expr("coalesce(hour_index, 0) = 0")


def normalize(documents_df: DataFrame) -> DataFrame:
    """Flatten documents into unfiltered hourly rows with their source object and temperature band, for inspection."""
    hourly_df = explode_hourly_rows(documents_df, OBJECT_ID)
    return hourly_df.select(
        *OBJECT_ID,
        "hour_index",
        *READING_COLUMNS,
        temperature_band().alias("temperature_band"),
    )
