"""Streaming jobs over objects arriving in an object store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, explode, sequence
from pyspark.sql.types import DateType, LongType, TimestampType

from rainshed.audits.objects import explode_notification_records, classify_object
from rainshed.functions.utc import utc_date
from rainshed.jobs.publish import upsert_latest
from rainshed.jobs.quarantine import write_quarantine
from rainshed.jobs.upsert import get_matching_rows
from rainshed.model import DAY_PARTS, OBJECT_ID, build_schema
from rainshed.operators.documents import explode_hourly_rows
from rainshed.operators.joins import join_lookup
from rainshed.operators.latest import latest_by_key
from rainshed.operators.quality import filter_valid_rows
from rainshed.sources.lake import Lake
from rainshed.sources.snapshot import filter_weather_documents
from rainshed.streaming.runner import StreamJob, foreach_batch_writer


def validate_objects(objects: DataFrame, lake: Lake) -> StreamJob:
    """Validate incoming objects and append the verdicts to a table, exactly once via the file sink's commit log."""
    classified = objects.select(*OBJECT_ID, classify_object().alias("verdict"))
    verdicts_table = lake.table("quality/object_verdicts", classified.schema)
    writer = classified.writeStream.format("parquet").option(
        "path", verdicts_table.path
    )
    return StreamJob(lake, {"object_verdicts": writer}, verdicts_table.read)


def curate_documents(objects: DataFrame, lake: Lake) -> StreamJob:
    """Upsert valid rows from incoming documents into the fact table, and quarantine the rest per batch.

    The latest fetch takes precedence regardless of arrival order. A replayed batch overwrites its quarantine output.
    """
    fact = lake.curated.fact
    parsed = explode_hourly_rows(
        filter_weather_documents(objects), (*lake.scope, "object_key"), keep_empty=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_latest(fact, filter_valid_rows(batch_df))
        write_quarantine(batch_df, lake, f"batch-{batch_id}")

    return StreamJob(
        lake,
        {"curate": foreach_batch_writer(parsed, process_batch)},
        lambda: fact.read().drop(*DAY_PARTS),
    )


def _count_timely_notifications(log_df: DataFrame, max_delay: timedelta) -> DataFrame:
    """Count notifications sent within ``max_delay`` of each write, using a lookup join to tolerate hot keys."""
    join_keys = [*OBJECT_ID, "date"]
    writes = log_df.filter("event_id IS NULL").select(
        *join_keys, col("at").alias("written_at")
    )
    joined = join_lookup(log_df.filter("event_id IS NOT NULL"), writes, join_keys)
    timely = joined.filter(
        col("at").between(col("written_at"), col("written_at") + max_delay)
    )
    per_write = timely.unionByName(writes, allowMissingColumns=True).groupBy(join_keys)
    return per_write.agg(
        countDistinct("event_id").alias("event_count"),
        F.min("at").alias("first_sent_at"),
    )


def match_notifications(
    objects: DataFrame,
    events: DataFrame,
    lake: Lake,
    max_delay: timedelta = timedelta(minutes=5),
) -> StreamJob:
    """Track the distinct count and first send time of notifications within ``max_delay`` of each object write.

    A stream-stream outer join requires watermarks, which would drop late matches. Instead, both streams
    are logged by write date, with each notification logged under every date it could match. Each batch
    appends updated results for the objects it references, and reads keep the one with the highest count.
    """
    writes = objects.select(
        *OBJECT_ID,
        col("last_modified").alias("at"),
        utc_date("last_modified").alias("date"),
    )
    candidate_dates = sequence(
        utc_date(col("sent_at") - max_delay), utc_date("sent_at")
    )
    notifications = (
        explode_notification_records(events)
        .dropna()
        .select(
            *OBJECT_ID,
            col("sent_at").alias("at"),
            explode(candidate_dates).alias("date"),
            "event_id",
        )
    )
    combined = notifications.unionByName(writes, allowMissingColumns=True)
    keys = (*OBJECT_ID, "date")
    log_table = lake.table("control/notification_log", combined.schema, ("date",))
    matches_table = lake.table(
        "quality/notification_matches",
        build_schema(
            *OBJECT_ID,
            event_count=LongType(),
            first_sent_at=TimestampType(),
            date=DateType(),
        ),
        ("date",),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # A replayed batch is logged twice, which is equivalent to a redelivery.
        log_table.append(batch_df)
        matches_table.append(
            _count_timely_notifications(
                get_matching_rows(log_table, batch_df, keys), max_delay
            )
        )

    def read_latest_matches() -> DataFrame:
        return latest_by_key(
            matches_table.read(), keys, ("event_count", "first_sent_at")
        ).drop("date")

    return StreamJob(
        lake,
        {"notification_matches": foreach_batch_writer(combined, process_batch)},
        read_latest_matches,
    )
