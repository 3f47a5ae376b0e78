"""Change history derived from staged fetches: reading revisions and location versions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    lag,
    lit,
    struct,
    when,
)

from rainshed.model import ATTRIBUTES, KEY, MEASURES, OBSERVATION_COLUMNS, PRECEDENCE
from rainshed.operators.latest import latest_by_key
from rainshed.operators.quality import filter_valid_rows
from rainshed.operators.series import with_previous_row, with_running_count
from rainshed.operators.sizes import GROUP_ROWS, apply_by_group_size
from rainshed.sources.scratch import materialize


def _filter_valid_timestamped_rows(readings: DataFrame) -> DataFrame:
    return filter_valid_rows(readings).filter("ingested_at IS NOT NULL")


def get_fact_as_of(readings: DataFrame, as_of_time: datetime) -> DataFrame:
    """Reconstruct the fact table from fetches up to ``as_of_time``, flagging rows that were revised later.

    The as-of and current versions of each row come from the same aggregation, which avoids a join.
    """
    reading = struct(*PRECEDENCE)
    versions = (
        _filter_valid_timestamped_rows(readings)
        .groupBy(*KEY)
        .agg(
            F.max(when(col("ingested_at") <= as_of_time, reading)).alias("then"),
            F.max(reading).alias("now"),
        )
    )
    is_revised = col("then").dropFields("ingested_at") != col("now").dropFields(
        "ingested_at"
    )
    as_of_df = versions.filter(col("then").isNotNull()).select(
        *KEY, "then.*", is_revised.alias("revised_since")
    )
    return as_of_df.select(*OBSERVATION_COLUMNS, "revised_since")


def find_revisions(readings: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Return one row for each fetch that changed an hourly reading's measures relative to the previous fetch.

    Only locations with more than ``group_rows`` readings can have a key too large for a single task.
    """

    def deduplicate_fetches(df: DataFrame) -> DataFrame:
        return latest_by_key(df, (*KEY, "ingested_at"), MEASURES)

    def lag_small_groups(df: DataFrame) -> DataFrame:
        previous_reading = lag(struct(*PRECEDENCE)).over(
            Window.partitionBy(*KEY).orderBy("ingested_at")
        )
        return deduplicate_fetches(
            _filter_valid_timestamped_rows(df).repartition(*KEY)
        ).withColumn("previous", previous_reading)

    def lag_large_groups(df: DataFrame) -> DataFrame:
        return with_previous_row(
            deduplicate_fetches(_filter_valid_timestamped_rows(df)),
            KEY,
            "ingested_at",
            PRECEDENCE,
        )

    readings_with_location = readings.filter("location_id IS NOT NULL")
    lagged_df = apply_by_group_size(
        readings_with_location,
        "location_id",
        lag_small_groups,
        lag_large_groups,
        group_rows,
    )
    previous = col("previous")
    changed_columns = array_compact(
        array(*(when(previous[name] != col(name), name) for name in MEASURES))
    )
    return lagged_df.filter(
        previous.dropFields("ingested_at") != struct(*MEASURES)
    ).select(
        *KEY,
        "ingested_at",
        previous["ingested_at"].alias("previous_ingested_at"),
        "temperature_c",
        previous["temperature_c"].alias("previous_temperature_c"),
        changed_columns.alias("changed_columns"),
    )


def build_location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 location dimension, with one row per run of fetches with unchanged attributes."""
    timestamped_df = readings.filter(
        "location_id IS NOT NULL AND ingested_at IS NOT NULL"
    )
    # Attributes repeat on every hourly row of a fetch. A hash-based distinct deduplicates them far faster than a sort.
    distinct_attributes = timestamped_df.select(
        "location_id", "ingested_at", *ATTRIBUTES
    ).distinct()
    fetches = latest_by_key(
        distinct_attributes, ("location_id", "ingested_at"), ATTRIBUTES
    )
    lagged_df = with_previous_row(fetches, ("location_id",), "ingested_at", ATTRIBUTES)
    flagged_df = lagged_df.withColumn(
        "opens", ~col("previous").eqNullSafe(struct(*ATTRIBUTES))
    ).drop("previous")
    versioned_df = with_running_count(
        materialize(flagged_df), ("location_id",), "ingested_at", col("opens"), "opened"
    )

    # A fetch that starts a new version also emits a closing row for the previous version, to set its valid_to.
    closing_flag = explode(
        when(col("opens") & (col("opened") > 1), lit([False, True])).otherwise(
            lit([False])
        )
    )
    exploded_df = versioned_df.withColumn("closes", closing_flag)
    is_in_version = ~col("closes")
    version_no = (
        (col("opened") - col("closes").cast("int")).cast("int").alias("version_no")
    )
    versions = exploded_df.groupBy("location_id", version_no).agg(
        F.max(when(is_in_version, struct(*ATTRIBUTES))).alias("attributes"),
        F.min("ingested_at").alias("valid_from"),
        F.max(when(col("closes"), col("ingested_at"))).alias("valid_to"),
        count_if(is_in_version).alias("fetch_count"),
    )
    return versions.select(
        "location_id",
        "version_no",
        "attributes.*",
        "valid_from",
        "valid_to",
        "fetch_count",
    )
