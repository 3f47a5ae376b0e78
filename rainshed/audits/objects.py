"""Validation of stored objects and their event notifications."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    nullif,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from rainshed.functions.json_text import is_json
from rainshed.functions.object_keys import decode_key, is_raw_json_key
from rainshed.model import OBJECT_ID
from rainshed.operators.joins import fits_broadcast, join_lookup
from rainshed.sources.objects import find_objects, with_object_bodies
from rainshed.sources.scratch import materialize


def classify_object() -> Column:
    """Return ``bad_key`` if the key is not a raw JSON key, ``bad_json`` if the body is invalid JSON, else ``ok``."""
    return (
        when(~is_raw_json_key(col("object_key")), "bad_key")
        .when(~is_json(col("body")), "bad_json")
        .otherwise("ok")
    )


def explode_notification_records(events: DataFrame) -> DataFrame:
    """Explode notifications into one row per record, with its ``position``, bucket and decoded key.

    A notification without records produces one row with a null position.
    """
    records = events.select(
        "event_id", "sent_at", posexplode_outer("records").alias("position", "record")
    )
    return records.select(
        "event_id",
        "sent_at",
        "position",
        col("record.s3.bucket.name").alias("bucket_name"),
        decode_key(col("record.s3.object.key")).alias("object_key"),
    )


def read_notified_files(
    events: DataFrame, bucket_roots: Mapping[str, str]
) -> DataFrame:
    """Read each raw JSON file referenced by notifications once; ``bucket_roots`` maps buckets to paths or URIs."""
    notified = explode_notification_records(events).filter(
        is_raw_json_key(col("object_key"))
    )

    def read_bucket(bucket: str) -> DataFrame:
        listing = find_objects(
            notified.filter(col("bucket_name") == bucket), bucket_roots[bucket]
        )
        return with_object_bodies(listing, bucket_roots[bucket]).withColumn(
            "bucket_name", lit(bucket)
        )

    return reduce(DataFrame.union, map(read_bucket, bucket_roots))


def validate_notifications(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Validate each notification's records in order, up to the first that is not a valid raw JSON object.

    Returns each event's ``status``, ``failed_position`` and the objects ``checked`` before that position. Each object
    is validated once during the scan, however often it is referenced, and only the results are joined. Unreferenced
    objects are skipped, unless filtering them out would require shuffling the bodies.
    """
    records = explode_notification_records(events).drop("sent_at").distinct()
    if fits_broadcast(
        notified_keys := explode_notification_records(events).select(*OBJECT_ID)
    ):
        objects = objects.join(broadcast(notified_keys), list(OBJECT_ID), "left_semi")
    object_statuses = materialize(
        objects.select(*OBJECT_ID, classify_object().alias("verdict"))
    )
    failure_reason = (
        when(col("position").isNull(), None)
        .when(col("bucket_name").isNull() | col("object_key").isNull(), "bad_record")
        .when(~is_raw_json_key(col("object_key")), "bad_key")
        .otherwise(nullif(coalesce("verdict", lit("missing_object")), lit("ok")))
    )
    validated = join_lookup(records, object_statuses, OBJECT_ID, "left").withColumn(
        "failure", failure_reason
    )

    # collect_list is safe here because each event's records came from a single array in one row.
    object_uri = concat(lit("s3://"), "bucket_name", lit("/"), "object_key").alias(
        "address"
    )
    outcomes = validated.groupBy("event_id").agg(
        F.min(when(col("failure").isNotNull(), struct("position", "failure"))).alias(
            "first"
        ),
        sort_array(collect_list(struct("position", object_uri))).alias("records"),
        count("position").cast("int").alias("record_count"),
    )
    return outcomes.select(
        "event_id",
        coalesce("first.failure", lit("ok")).alias("status"),
        col("first.position").alias("failed_position"),
        F.slice("records.address", 1, coalesce("first.position", "record_count")).alias(
            "checked"
        ),
    )
