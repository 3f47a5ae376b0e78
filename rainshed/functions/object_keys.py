"""Helpers for building, decoding and parsing the lake's object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    url_decode,
)

from rainshed.model import FACT_TABLE

RAW_PREFIX = "raw/weather/"
DOCUMENT_NAME = "weather.json"
FACT_PREFIX = f"curated/{FACT_TABLE}/"

_DAY_PARTITION_PATTERN = (
    rf"(?s)^{FACT_PREFIX}year=([1-9]\d{{3}})/month=([1-9]\d?)/day=([1-9]\d?)/"
)
_DAILY_DOCUMENT_PATTERN = (
    rf"(?s)^{RAW_PREFIX}period=(\d{{4}}-\d\d-\d\d)_\1/.*/\Q{DOCUMENT_NAME}\E\z"
)


def document_key(location_id: Column, start_date: Column, end_date: Column) -> Column:
    """Build a deterministic object key for a location and period, so a rerun overwrites the same document."""
    period = concat(start_date.cast("string"), lit("_"), end_date.cast("string"))
    return concat(
        lit(f"{RAW_PREFIX}period="),
        period,
        lit("/location_id="),
        location_id,
        lit(f"/{DOCUMENT_NAME}"),
    )


def is_raw_json_key(key: Column) -> Column:
    """Return whether a key refers to a JSON file in the raw area."""
    return key.startswith("raw/") & key.endswith(".json")


def decode_key(key: Column) -> Column:
    """Decode a notification's form-encoded object key, leaving malformed escapes unchanged."""
    escaped_key = regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    # Unicode recommends one U+FFFD per byte of an encoded surrogate; the JVM would emit one for all three.
    return url_decode(regexp_replace(escaped_key, "(?i)%ED(?=%[AB])", "%FF"))


def one_day_document_date(key: Column) -> Column:
    """Extract the date from a single-day raw document's key; return null for any other key."""
    return regexp_extract(key, _DAILY_DOCUMENT_PATTERN, 1).try_cast("date")


def _partition_date(key: Column, name_pattern: str) -> Column:
    # The second regex alternative maps all other keys to "--", which casts to null.
    return regexp_replace(
        key, rf"{_DAY_PARTITION_PATTERN}{name_pattern}\z|.+", "$1-$2-$3"
    ).try_cast("date")


def fact_file_date(key: Column) -> Column:
    """Extract the partition date of a data file visible to a fact table scan; return null for any other key."""
    return _partition_date(key, r"[^/._][^/]*\.parquet")


def day_folder_date(key: Column) -> Column:
    """Extract the date of any Parquet file under a fact partition, even if hidden or nested; otherwise null."""
    return _partition_date(key, r".*\.parquet")
