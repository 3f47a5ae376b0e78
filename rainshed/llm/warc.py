"""WARC 1.1 records (ISO 28500) for web pages, using the record schema defined in ``rainshed.llm.archive``."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    get,
    length,
    lit,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha1,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from rainshed.llm.archive import content_address
from rainshed.llm.batches import text_bytes

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_URI_CHARS = r"[\x00-\x20\x7F]"


def _target_uri(url: Column) -> Column:
    """Escape spaces and control characters in a URL so that it cannot terminate its header line."""

    def escape(character: Column) -> Column:
        return when(
            character.rlike(_UNSAFE_URI_CHARS), concat(lit("%"), F.hex(character))
        ).otherwise(character)

    escaped = when(
        url.rlike(_UNSAFE_URI_CHARS), array_join(transform(split(url, ""), escape), "")
    ).otherwise(url)
    return coalesce(nullif(escaped, lit("")), lit("about:blank"))


def _record_id(name_hash: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(fields: dict[str, Column]) -> Column:
    """Format a WARC header, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def build_page_records(
    pages_df: DataFrame, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 page as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` becomes a
    response and the others become revisits of it. Smaller payloads are always responses, as are rows tied for the
    largest ID. Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and a null ID sorts lowest
    and is omitted from the header. Other columns are ignored. Only digests are shuffled to find duplicate payloads.
    """
    payload = text_bytes("html")
    captures_df = pages_df.select(
        col("page_id").cast("bigint"),
        _target_uri(col("url").cast("string")).alias("uri"),
        payload.alias("payload"),
        content_address(payload).alias("address"),
        sha1(payload).alias("sha1"),
        length(payload).alias("bytes"),
    ).withColumn(
        "capture",
        struct(
            "page_id",
            md5(concat_ws(" ", "page_id", "uri", "sha1")).alias("name"),
            "uri",
        ),
    )
    large_payload_groups = captures_df.filter(
        col("bytes") >= min_revisit_bytes
    ).groupBy("address")
    originals_df = large_payload_groups.agg(
        F.max("capture").alias("original"), count("*").alias("pages")
    ).filter("pages > 1")

    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    http_header = format_string(_HTTP_HEADER, "bytes")
    warc_date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("capture.name")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original.name"))),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID: col("page_id"),
        REFERS_TO_PAGE_ID: when(is_revisit, col("original.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes").cast("bigint")),
    }
    header = concat(_format_header(fields), http_header).cast("binary").alias("header")
    joined_df = captures_df.join(originals_df, "address", "left")
    return joined_df.select(
        header, "payload", (~is_revisit).alias("holds_payload"), "address"
    )


def header_field(name: str) -> Column:
    """Extract the first value of a WARC header field, or null if absent. The HTTP header is not searched."""
    warc_header = substring_index(col("header").cast("string"), "\r\n\r\n", 1)
    return get(
        regexp_extract_all(
            warc_header, lit(rf"(?i)\n{re.escape(name)}:[ \t]*([^\r]*)")
        ),
        0,
    )
