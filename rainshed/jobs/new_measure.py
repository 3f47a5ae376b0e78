"""Add a measure to a published fact table and backfill it from the retained raw documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    inline,
    struct,
)
from pyspark.sql.types import DataType, IntegerType

from rainshed.functions.binding import evaluate_once
from rainshed.functions.json_text import parse_object_if_valid
from rainshed.functions.numbers import finite_or_null, parse_number
from rainshed.functions.utc import day_partition_columns, parse_instant
from rainshed.jobs.upsert import get_matching_rows
from rainshed.model import KEY
from rainshed.operators.joins import fits_broadcast
from rainshed.operators.latest import latest_by_key
from rainshed.sources.lake import CuratedArea
from rainshed.sources.scratch import staged


def extract_latest_values(
    documents: DataFrame, measure: str, data_type: DataType
) -> DataFrame:
    """Return the latest parseable ``value`` of a measure per location and hour, breaking ties by highest value."""

    def extract_fields(document: Column) -> Column:
        envelope = document["_ingestion"]
        hourly = document["hourly"]
        return struct(
            envelope["location_id"].alias("location_id"),
            parse_instant(envelope["fetched_at"]).alias("fetched_at"),
            arrays_zip(
                hourly["time"].alias("time"), hourly[measure].alias("text")
            ).alias("hours"),
        )

    envelope_schema = "_ingestion struct<location_id string, fetched_at string>"
    parsed = parse_object_if_valid(
        col("body"),
        f"{envelope_schema}, hourly struct<time array<string>, {measure} array<string>>",
    )
    hourly_rows = documents.select(
        inline(array(evaluate_once(parsed, extract_fields)))
    ).select("*", inline("hours"))
    value = finite_or_null(parse_number(col("text"))).try_cast(data_type)
    candidates = hourly_rows.withColumns(
        {"observed_at": parse_instant(col("time")), "value": value}
    )
    return latest_by_key(
        candidates.dropna(subset=[*KEY, "value"]), KEY, ("fetched_at", "value")
    ).drop("fetched_at")


def backfill_measure(
    area: CuratedArea,
    documents: DataFrame,
    measure: str,
    data_type: DataType = IntegerType(),
) -> list[str]:
    """Add a fact column for the hourly array ``measure``, backfill it, and return the rewritten day partitions.

    Only partitions with new or changed values are rewritten, so a rerun completes an interrupted backfill and is
    otherwise a no-op. Values with no matching fact row are ignored.
    """
    area.add_measure(measure, data_type)
    fact = area.fact
    with staged(
        extract_latest_values(documents, measure, data_type).withColumnRenamed(
            "value", "_offered"
        )
    ) as incoming:
        stored = get_matching_rows(
            fact, incoming.withColumns(day_partition_columns("observed_at")), KEY
        )
        changed = stored.join(incoming, list(KEY)).filter(
            ~col("_offered").eqNullSafe(col(measure))
        )
        if changed_partitions := fact.partitions_of(changed):
            can_broadcast = fits_broadcast(incoming)
            joined = fact.read_partitions(changed_partitions).join(
                broadcast(incoming) if can_broadcast else incoming, list(KEY), "left"
            )
            fact.rewrite(
                joined.withColumn(measure, coalesce("_offered", measure)).drop(
                    "_offered"
                ),
                keep_layout=can_broadcast,
            )
    return sorted(changed_partitions)
