"""Key and value distributions of staged readings: skew reports and sketches for estimating load size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rainshed.functions.hours import day_origin, hour_count
from rainshed.functions.utc import utc_date
from rainshed.model import KEY
from rainshed.operators.quality import total

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# A quantile's rank error is at most the value count divided by this accuracy.
_RANK_ACCURACY = 1_000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def find_top_keys(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` values of ``key`` by row count, with their share of rows and its ratio to the mean share."""
    counts = df.groupBy(key).agg(count("*").alias("row_count"))
    totals = counts.select(
        struct(F.sum("row_count").alias("rows"), count("*").alias("keys"))
    ).scalar()
    order = (desc("row_count"), asc_nulls_last(key))
    ranked = (
        counts.orderBy(*order)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order)).alias("rank_no"), "*")
    )
    share = col("row_count") / totals["rows"]
    return ranked.withColumns({"share": share, "times_mean": share * totals["keys"]})


def compute_location_totals(readings: DataFrame) -> DataFrame:
    """Compute the row count, exact distinct hour and fetch counts, and temperature statistics per location.

    The first aggregation groups by (location, day) and (location, fetch), which distributes a skewed location
    across tasks. The second only merges the partial aggregates.
    """
    grouping_sets = [["location_id", "day_origin"], ["location_id", "ingested_at"]]
    grouped = readings.select("*", day_origin()).groupingSets(
        grouping_sets, "location_id", "day_origin", "ingested_at"
    )
    partial_aggregates = grouped.agg(
        (grouping("day_origin") == 0).alias("is_day"),
        count("*").alias("rows"),
        coalesce(hour_count(), lit(0)).alias("hours"),
        count("temperature_c").alias("values"),
        F.sum("temperature_c").alias("degrees"),
        F.min("temperature_c").alias("least"),
        F.max("temperature_c").alias("greatest"),
    )

    def sum_over_days(name: str) -> Column:
        return F.sum(when(col("is_day"), col(name)))

    return partial_aggregates.groupBy("location_id").agg(
        sum_over_days("rows").alias("row_count"),
        sum_over_days("hours").alias("hour_count"),
        count("ingested_at").alias("fetch_count"),
        F.min("least").alias("min_temperature_c"),
        F.max("greatest").alias("max_temperature_c"),
        try_divide(sum_over_days("degrees"), sum_over_days("values")).alias(
            "avg_temperature_c"
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: tuple[str, ...], min_share: float = 0.015
) -> DataFrame:
    """For each given string column, find the non-null values that occur in at least ``min_share`` of the rows.

    A single scan counts value combinations, which partial aggregation reduces to about one row per location per task.
    This is cheaper than updating a frequent-items sketch row by row, and the counts are exact.
    """
    combinations = df.groupBy(*columns).count()
    unpivoted = combinations.unpivot(
        ["count"], list(columns), "column_name", "key_value"
    ).dropna(subset="key_value")
    counts = unpivoted.groupBy("column_name", "key_value").agg(
        F.sum("count").alias("approx_rows")
    )
    return counts.filter(
        col("approx_rows") >= df.groupBy().count().scalar() * min_share
    )


def estimate_distinct_keys(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct locations and keys per UTC day; the ``all`` row merges the daily sketches."""
    sketch_keys = {"approx_locations": ["location_id"], "approx_keys": KEY}
    daily_sketches = (
        readings.dropna(subset=list(KEY))
        .groupBy(utc_date("observed_at").alias("day"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
                for name, columns in sketch_keys.items()
            ),
        )
    )
    merged_sketches = daily_sketches.agg(
        total("row_count"), *(hll_union_agg(name).alias(name) for name in sketch_keys)
    )
    return daily_sketches.unionByName(merged_sketches, allowMissingColumns=True).select(
        coalesce(col("day").cast("string"), lit("all")).alias("scope"),
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_keys),
    )


def estimate_daily_quantiles(
    readings: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Compute the non-null count and approximate 5th, 50th and 95th percentiles per UTC day and column."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), list(_QUANTILES.values()), _RANK_ACCURACY
            ).alias("found"),
        )
        for name in columns
    )
    by_day = readings.dropna(subset="observed_at").groupBy(
        utc_date("observed_at").alias("observed_date")
    )
    column_stats = by_day.agg(array(*summaries).alias("columns")).select(
        "observed_date", inline("columns")
    )
    quantiles = {name: col("found")[index] for index, name in enumerate(_QUANTILES)}
    return column_stats.filter("value_count > 0").withColumns(quantiles).drop("found")
