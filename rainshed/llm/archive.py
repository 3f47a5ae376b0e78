"""A content-addressed archive of WARC records: each distinct payload is stored once, keyed by its SHA-256 digest.

A **record** is a row with these columns:

- ``header``: the exact bytes before the payload, i.e. the WARC header and any HTTP header.
- ``payload``: the content bytes that the record contains or references.
- ``holds_payload``: false for a revisit record, which references its payload without containing it.
- ``address``: the payload's digest, which lets headers be written without reading payloads.

An archive is a folder with two Parquet tables, ``headers`` and ``payloads``. Joining them reconstructs the records.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    raise_error,
    sha2,
    unhex,
    when,
)

from rainshed.llm.staging import write_table
from rainshed.operators.joins import salted_join
from rainshed.sources.storage import join

RECORD_TERMINATOR = b"\r\n\r\n"
_HEADER_SCHEMA = "header binary, holds_payload boolean, address binary"
_PAYLOAD_SCHEMA = "address binary, payload binary"


def content_address(payload: Column) -> Column:
    """Return the SHA-256 digest used as the payload's storage key."""
    return unhex(sha2(payload, 256))


def serialize_record() -> Column:
    """Serialize a record to its exact bytes in a WARC file."""
    body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    return concat("header", body, lit(RECORD_TERMINATOR))


def write_archive(records: DataFrame, folder: str) -> None:
    """Write records to a new archive.

    One header is written per row, including duplicate rows. A null header or payload defaults to empty, a null
    address to the empty payload's digest, and a null ``holds_payload`` to true. Other columns are ignored.
    Payloads are deduplicated by exact bytes, first within each task, so a widely shared payload is shuffled once
    per task. On a digest mismatch or hash collision, the job fails before writing the headers, which complete
    the archive.
    """
    defaults = {
        "header": b"",
        "holds_payload": True,
        "address": sha256().digest(),
        "payload": b"",
    }
    normalized = records.select(
        *(coalesce(name, lit(value)).alias(name) for name, value in defaults.items())
    )
    error = raise_error("A record's address is not the digest of its payload.")
    verified_address = when(
        content_address(col("payload")) == col("address"), col("address")
    ).otherwise(error)
    payloads = (
        normalized.select("address", "payload")
        .distinct()
        .withColumn("address", verified_address)
    )
    stored_payloads = write_table(payloads, join(folder, "payloads"))
    if not stored_payloads.groupBy("address").count().filter("count > 1").isEmpty():
        raise ValueError("Two different payloads have the same SHA-256 digest.")
    write_table(normalized.drop("payload"), join(folder, "headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of an archive, including each payload's ``address``.

    Each payload's digest is verified once, regardless of how many records share it. Reading a payload that is
    missing or does not match its address fails the query. The join is salted to handle skew from widely shared
    payloads.
    """
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(join(folder, "headers"))
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(join(folder, "payloads"))
    valid_payloads = payloads.filter(content_address(col("payload")) == col("address"))
    integrity_error = raise_error(
        concat(lit("The archive has no intact payload "), lower(F.hex("address")))
    )
    joined = salted_join(headers, valid_payloads, ["address"], "left")
    return joined.select(
        "header",
        coalesce("payload", integrity_error).alias("payload"),
        "holds_payload",
        "address",
    )
