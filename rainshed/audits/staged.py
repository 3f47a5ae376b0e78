"""Audits of staged readings: quality rules, column profiles, freshness and arrival delays."""

from datetime import datetime, timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    countDistinct,
    count_if,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from rainshed.functions.hours import day_origin, hour_mask
from rainshed.functions.utc import utc_date
from rainshed.model import ATTRIBUTES, KEY, MEASURES
from rainshed.operators.joins import join_lookup
from rainshed.operators.quality import QualityRule, is_invalid
from rainshed.operators.quantiles import exact_quantiles
from rainshed.sources.literals import create_local_df
from rainshed.sources.scratch import materialize

CHECKABLE_COLUMNS = ("latitude", "longitude", *MEASURES)
_RULES_PER_SCAN = 64


def _find_rule_violations(
    readings: DataFrame, rules: tuple[QualityRule, ...]
) -> DataFrame:
    """Return one row per reading and violated rule."""

    def build_violation(rule: QualityRule) -> Column:
        details = struct(
            lit(rule.name).alias("rule_name"), isnull(rule.column).alias("is_null")
        )
        return when(expr(rule.breach), details)

    violations = array_compact(array(*map(build_violation, rules)))
    return readings.filter(is_invalid(rules)).select("location_id", inline(violations))


def apply_rule_table(readings: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count violations of each rule in ``rule_table``. Rules on unknown columns are reported but not applied.

    The rules are configuration, so they are collected to the driver and compiled to column expressions.
    Readings are scanned once per batch of up to 64 rules, and only violations are shuffled.
    """
    flagged_rules = rule_table.withColumn(
        "is_known", col("column_name").isin(*CHECKABLE_COLUMNS)
    )
    known = flagged_rules.filter("is_known").select(
        "rule_name", "column_name", "is_required", "min_value", "max_value"
    )
    rules = [QualityRule(*row) for row in known.collect()]
    violation_dfs = (
        _find_rule_violations(readings, batch)
        for batch in batched(rules, _RULES_PER_SCAN)
    )
    empty_df = create_local_df(
        readings.sparkSession,
        [],
        "location_id string, rule_name string, is_null boolean",
    )

    counts = (
        reduce(DataFrame.unionByName, violation_dfs, empty_df)
        .groupBy("rule_name")
        .agg(
            count_if("is_null").alias("null_violations"),
            count_if(~col("is_null")).alias("range_violations"),
            countDistinct("location_id").alias("locations_affected"),
        )
    )
    count_cols = (
        when(col("is_known"), coalesce(name, lit(0))).alias(name)
        for name in counts.columns[1:]
    )
    return flagged_rules.join(counts, "rule_name", "left").select(
        "rule_name", "column_name", "is_known", *count_cols
    )


def profile_columns(
    readings: DataFrame, columns: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Compute counts, range, mean, standard deviation and exact median per numeric column in a single scan."""
    doubles = readings.select(*(col(name).cast("double") for name in columns))
    unpivoted = doubles.unpivot([], list(columns), "column_name", "value")
    histogram = materialize(
        unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("weight"))
    )
    medians = exact_quantiles(
        histogram.filter("value IS NOT NULL"), ["column_name"], {"median_value": 0.5}
    )

    # Center the moments on the median for numerical stability when values are far from zero.
    weight = col("weight")
    offset = col("value") - col("median_value")
    count = F.max("value_count")
    offset_sum = F.sum(weight * offset)
    squared_sum = F.sum(weight * offset * offset)
    profiles = (
        histogram.join(broadcast(medians), "column_name", "left")
        .groupBy("column_name")
        .agg(
            F.sum(when(isnull("value"), weight)).alias("null_count"),
            count.alias("value_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.max("median_value") + offset_sum / count).alias("mean_value"),
            sqrt(
                try_divide(squared_sum - offset_sum * offset_sum / count, count - 1)
            ).alias("stddev_value"),
            F.max("median_value").alias("median_value"),
        )
    )
    names = create_local_df(readings.sparkSession, zip(columns), "column_name string")
    return names.join(profiles, "column_name", "left").fillna(
        0, ["null_count", "value_count", "distinct_count"]
    )


def with_location_attributes(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Enrich readings of configured locations with current attributes and flag rows whose staged values differ."""
    projected = readings.select(
        *KEY, "temperature_c", "ingested_at", struct(*ATTRIBUTES).alias("own")
    )
    joined = join_lookup(projected, locations, ["location_id"])
    has_mismatch = col("own") != struct(*ATTRIBUTES)
    return joined.select(
        *KEY,
        "temperature_c",
        "ingested_at",
        *ATTRIBUTES,
        has_mismatch.alias("attributes_differ"),
    )


def check_freshness(
    locations: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return each location's last ingestion time up to ``as_of`` and its status: ``fresh``, ``stale`` or ``never``."""
    latest = (
        readings.filter(col("ingested_at") <= as_of)
        .groupBy("location_id")
        .agg(
            F.max("ingested_at").alias("last_ingested_at"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )
    age = call_function(
        "div", unix_micros(lit(as_of)) - unix_micros("last_ingested_at"), lit(1_000_000)
    )
    status = (
        when(age.isNull(), "never")
        .when(age > max_age.total_seconds(), "stale")
        .otherwise("fresh")
    )
    joined = locations.select("location_id").join(latest, "location_id", "left")
    return joined.withColumns({"age_seconds": age, "status": status})


def compute_arrival_delays(readings: DataFrame) -> DataFrame:
    """Count location-hours by the UTC days between observation and first arrival, with the cumulative share.

    Readings are aggregated into one hour bitmask per location, day and delay. An hour counts as a first
    arrival if its bit is not set in any mask with a smaller delay.
    """
    delay = datediff(utc_date("ingested_at"), utc_date("observed_at")).alias(
        "delay_days"
    )
    complete = readings.dropna(subset=[*KEY, "ingested_at"])
    arrivals = complete.groupBy("location_id", day_origin(), delay).agg(
        hour_mask().alias("mask")
    )
    by_delay = Window.partitionBy("location_id", "day_origin").orderBy("delay_days")
    seen_mask = coalesce(
        bit_or("mask").over(by_delay.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    first_arrivals = arrivals.withColumn(
        "new_hours", bit_count(col("mask").bitwiseAND(bitwise_not(seen_mask)))
    )
    delays = (
        first_arrivals.filter("new_hours > 0")
        .groupBy("delay_days")
        .agg(F.sum("new_hours").alias("key_count"))
    )

    # An unpartitioned window is safe here because there is only one row per day of delay.
    running = Window.orderBy("delay_days")
    overall = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return delays.withColumn(
        "cumulative_share",
        F.sum("key_count").over(running) / F.sum("key_count").over(overall),
    )
