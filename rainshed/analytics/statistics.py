"""Exact robust statistics of temperature.

Normal-sized locations are each processed in a single task after one shuffle. Oversized locations and groups
spanning many locations are aggregated into histograms that stay distributed across the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, struct

from rainshed.functions.numbers import exact_distance, exceeds_multiple
from rainshed.functions.utc import utc_hour
from rainshed.model import KEY
from rainshed.operators.clipping import clip_distributed, clip_in_memory
from rainshed.operators.joins import join_lookup
from rainshed.operators.latest import group_hours_by_day
from rainshed.operators.quantiles import exact_quantiles
from rainshed.operators.sizes import GROUP_ROWS, apply_by_group_size
from rainshed.parallel import distinct_bounded, repartition_by_columns
from rainshed.sources.scratch import materialize

_LOCATION_KEY = "location_id"


def _collect_by_location(temperatures: DataFrame) -> DataFrame:
    return repartition_by_columns(temperatures, _LOCATION_KEY).distinct()


def _build_histogram(temperatures: DataFrame) -> DataFrame:
    by_value = distinct_bounded(temperatures, *KEY).groupBy(_LOCATION_KEY, "value")
    return materialize(by_value.agg(count("*").alias("weight")))


def find_temperature_outliers(
    fact: DataFrame,
    max_deviations: int = 5,
    min_hours: int = 24,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Find readings more than ``max_deviations`` median absolute deviations (MAD) from their location's median.

    Both medians use the lower middle value. Locations with fewer than ``min_hours`` hours or a MAD of zero
    are skipped.
    """
    distance = exact_distance(col("value"), col("median_c"))
    is_eligible = (col("value_count") >= min_hours) & (col("mad_c") > 0)
    is_outlier = is_eligible & exceeds_multiple(
        col("distance"), max_deviations, col("mad_c")
    )
    output_columns = (*KEY, col("value").alias("temperature_c"), "median_c", "mad_c")

    def find_with_window(temperatures: DataFrame) -> DataFrame:
        def median(column: str):
            return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").over(
                location_window
            )

        location_window = Window.partitionBy(_LOCATION_KEY)
        with_count = _collect_by_location(temperatures).withColumn(
            "value_count", count("*").over(location_window)
        )
        with_distance = with_count.withColumn("median_c", median("value")).withColumn(
            "distance", distance
        )
        return (
            with_distance.withColumn("mad_c", median("distance"))
            .filter(is_outlier)
            .select(*output_columns)
        )

    def find_with_histogram(temperatures: DataFrame) -> DataFrame:
        histogram = _build_histogram(temperatures)
        medians = exact_quantiles(
            histogram, [_LOCATION_KEY], {"median_c": 0.5}, interpolate=False
        )
        distances = join_lookup(histogram, medians, [_LOCATION_KEY]).withColumn(
            "value", distance
        )
        mad_stats = exact_quantiles(
            distances, [_LOCATION_KEY, "median_c"], {"mad_c": 0.5}, interpolate=False
        )
        with_distance = join_lookup(
            temperatures, mad_stats, [_LOCATION_KEY]
        ).withColumn("distance", distance)
        return with_distance.filter(is_outlier).select(*output_columns).distinct()

    values = fact.select(*KEY, col("temperature_c").alias("value"))
    return apply_by_group_size(
        values, _LOCATION_KEY, find_with_window, find_with_histogram, group_rows
    )


def compute_clipped_baseline(
    fact: DataFrame, max_deviations: float = 3.0, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Return each location's temperature mean and stddev after iterative sigma clipping at ``max_deviations``."""
    clipped = apply_by_group_size(
        fact.select(*KEY, col("temperature_c").alias("value")),
        _LOCATION_KEY,
        lambda temperatures: clip_in_memory(
            _collect_by_location(temperatures), _LOCATION_KEY, max_deviations
        ),
        lambda temperatures: clip_distributed(
            _build_histogram(temperatures), _LOCATION_KEY, max_deviations
        ),
        group_rows,
    )
    return clipped.selectExpr(
        _LOCATION_KEY,
        "kept_count",
        "removed_count",
        "int(passes) AS rounds",
        "mean AS mean_c",
        "stddev AS stddev_c",
    )


def build_hourly_profile(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute exact temperature percentiles and the share of rainy hours per state and UTC hour of day."""
    group_keys = ("state", "hour_of_day")
    days = group_hours_by_day(
        fact.withColumn("is_rainy", col("precipitation_mm") > 0),
        "temperature_c",
        "is_rainy",
    )
    state_readings = days.join(locations, _LOCATION_KEY).select(
        "state", inline("hours")
    )
    values = state_readings.withColumns(
        {"hour_of_day": utc_hour("observed_at"), "value": col("temperature_c")}
    )
    histogram = materialize(
        values.groupBy(*group_keys, "value").agg(
            count("*").alias("weight"), count_if("is_rainy").alias("rainy")
        )
    )

    probabilities = {"p10_c": 0.1, "p50_c": 0.5, "p90_c": 0.9}
    percentiles = exact_quantiles(histogram, group_keys, probabilities).withColumn(
        "group", struct(*group_keys)
    )
    rain_shares = histogram.groupBy(*group_keys).agg(
        (F.sum("rainy") / F.sum("weight")).alias("rain_share")
    )
    profile = percentiles.join(
        rain_shares.select(struct(*group_keys).alias("group"), "rain_share"), "group"
    )
    return profile.select(
        *group_keys, col("value_count").alias("row_count"), *probabilities, "rain_share"
    )
