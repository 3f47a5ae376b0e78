"""Audits of the published star schema: referential integrity, completeness and reconciliation with other layers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from rainshed.functions.hours import (
    FULL_DAY_MASK,
    day_origin,
    hour_count,
    hour_mask,
    decode_hour_mask,
)
from rainshed.functions.utc import date_sequence, epoch_day, hour_start, utc_date
from rainshed.model import KEY, MEASURES, PRECEDENCE
from rainshed.operators.days import filter_date_range
from rainshed.operators.documents import explode_hourly_rows
from rainshed.operators.quality import total, filter_valid_rows
from rainshed.operators.series import merge_consecutive_days


def find_integrity_violations(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find location IDs with duplicate dimension rows, orphaned fact rows or unused dimension rows."""
    combined = fact.selectExpr("location_id", "true AS is_fact").union(
        dimension.selectExpr("location_id", "false")
    )
    counts = combined.groupBy("location_id").agg(
        count_if(~col("is_fact")).alias("dimension_rows"),
        count_if("is_fact").alias("fact_rows"),
    )
    violations = array(
        when(col("dimension_rows") > 1, "duplicate_key"),
        when(col("dimension_rows") == 0, "orphan_fact"),
        when(col("fact_rows") == 0, "unused_dimension"),
    )
    return counts.select(explode(array_compact(violations)).alias("problem"), "*")


def reconcile(fact: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the keys per UTC day that are only published, only staged, or in both with equal or different values.

    A single aggregation over the union deduplicates and matches both sides, replacing two aggregations and a full join.
    """
    published = fact.select(*KEY, struct(*MEASURES).alias("published"))
    staged = filter_valid_rows(readings).select(
        *KEY, struct(*PRECEDENCE).alias("staged")
    )
    values_by_key = (
        published.unionByName(staged, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            F.max("published").alias("published"),
            F.max("staged").dropFields("ingested_at").alias("staged"),
        )
    )
    return values_by_key.groupBy(utc_date("observed_at").alias("observed_date")).agg(
        count_if(isnull("staged")).alias("only_published"),
        count_if(isnull("published")).alias("only_staged"),
        count_if(col("published") == col("staged")).alias("equal_count"),
        count_if(col("published") != col("staged")).alias("different_count"),
    )


def compare_with_raw(fact: DataFrame, documents: DataFrame) -> DataFrame:
    """Count valid raw location hours, and hours present in only one layer, per bucket and UTC day.

    ``unpublished_hours`` have not been loaded yet. ``hours_without_raw`` cannot be rebuilt from the bucket and would
    be lost if their day were reprocessed from it. Each bucket only has rows for days on which it has data. Rows
    with a null ``bucket_name`` aggregate all buckets and also cover days found only in the fact table.
    """
    keys = ["location_id", "day_origin"]
    valid_rows = filter_valid_rows(explode_hourly_rows(documents, ["bucket_name"]))
    masks = valid_rows.groupBy("bucket_name", "location_id", day_origin()).agg(
        hour_mask().alias("raw")
    )
    raw = masks.groupingSets([["bucket_name", *keys], keys], "bucket_name", *keys).agg(
        bit_or("raw").alias("raw")
    )
    published = fact.groupBy("location_id", day_origin()).agg(
        hour_mask().alias("published")
    )

    observed_date = utc_date("day_origin").alias("observed_date")
    raw_counts = raw.join(published, keys, "left").select(
        "bucket_name",
        observed_date,
        expr("bit_count(raw) AS raw_hours"),
        expr("bit_count(raw & published) AS shared"),
    )
    fact_counts = published.groupBy(observed_date).agg(
        expr("sum(bit_count(published)) AS published_hours")
    )
    with_fact_dates = raw_counts.unionByName(
        fact_counts.select("observed_date"), allowMissingColumns=True
    )
    daily_totals = with_fact_dates.groupBy("bucket_name", "observed_date").agg(
        total("raw_hours"), total("shared")
    )
    return daily_totals.join(fact_counts, "observed_date", "left").select(
        "bucket_name",
        "observed_date",
        "raw_hours",
        expr("raw_hours - shared AS unpublished_hours"),
        expr("coalesce(published_hours, 0) - shared AS hours_without_raw"),
    )


def find_hourly_gaps(fact: DataFrame) -> DataFrame:
    """Find ranges of missing hours within each location's time series.

    Each task aggregates a location's day into a 24-bit mask before the shuffle. The per-location window then only
    sorts islands of consecutive observed hours: one for a complete day, and at most twelve per day.
    """
    day_masks = fact.groupBy("location_id", epoch_day("observed_at").alias("day")).agg(
        hour_mask().alias("mask")
    )
    mask = col("mask")
    day_start_hour = col("day") * 24
    starts = when(mask == FULL_DAY_MASK, lit([0])).otherwise(
        decode_hour_mask(expr("mask & ~(mask << 1)"))
    )
    ends = when(mask == FULL_DAY_MASK, lit([23])).otherwise(
        decode_hour_mask(expr("mask & ~(mask >> 1)"))
    )
    islands = day_masks.select(
        "location_id",
        "day",
        inline(arrays_zip(starts.alias("first"), ends.alias("last"))),
    )

    location_window = Window.partitionBy("location_id").orderBy("day", "first")
    gaps = islands.select(
        "location_id",
        (lag(day_start_hour + col("last")).over(location_window) + 1).alias("start"),
        (day_start_hour + col("first") - 1).alias("end"),
    )
    return gaps.filter("start <= end").select(
        "location_id",
        hour_start(col("start")).alias("gap_start"),
        hour_start(col("end")).alias("gap_end"),
        (col("end") - col("start") + 1).alias("missing_hours"),
    )


def find_periods_to_refetch(
    locations: DataFrame, fact: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find the ranges of consecutive incomplete days to refetch from the source for each of ``locations``."""
    by_day = filter_date_range(fact, start_date, end_date).groupBy(
        "location_id", utc_date("observed_at").alias("date")
    )
    hour_counts = by_day.agg(hour_count().alias("hours"))
    expected_days = locations.select(
        "location_id", explode(date_sequence(start_date, end_date)).alias("date")
    )

    daily_coverage = expected_days.join(
        hour_counts, ["location_id", "date"], "left"
    ).fillna({"hours": 0})
    missing_hours = F.sum(24 - col("hours")).alias("missing_hours")
    return merge_consecutive_days(
        daily_coverage.filter("hours < 24"), ("location_id",), "date", missing_hours
    )
