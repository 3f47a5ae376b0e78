"""Aggregate reports on the fact table.

Reports that need location attributes pre-aggregate the fact table to a few rows per location. This keeps
the joins small and free of skew, and lets Spark choose a broadcast join based on runtime size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    grouping,
    min_by,
    mode,
    posexplode,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rainshed.functions.hours import day_origin, hour_count
from rainshed.functions.utc import (
    HOUR_MICROS,
    day_partition_columns,
    utc_date,
    utc_hour,
)
from rainshed.functions.weather import BANDS, temperature_band
from rainshed.model import MEASURES
from rainshed.operators.days import filter_month, filter_day
from rainshed.operators.exact_sums import (
    round_exact_sum,
    compute_partial_sums,
    merge_partial_sums,
)
from rainshed.operators.latest import deduplicate_fact
from rainshed.sources.lake import Lake


def compute_mean_temperature(
    fact: DataFrame, count_col: str = "row_count"
) -> DataFrame:
    """Return a single row with the row count and exact mean temperature, rounded to two decimal places."""
    sums = merge_partial_sums(
        compute_partial_sums(fact, (), "temperature_c").coalesce(1), (), "temperature_c"
    )
    mean = round_exact_sum("temperature_c", 2, divided_by="rows")
    return sums.select(col("rows").alias(count_col), mean.alias("avg_temperature_c"))


def summarize_by_city(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return exact mean temperature and total precipitation per city, rounded to one decimal place, warmest first.

    A location is counted once per matching dimension row, as it would be when joining the hourly rows directly.
    """
    measures = ("temperature_c", "precipitation_mm")
    location_sums = compute_partial_sums(fact, ["location_id"], *measures)
    return (
        merge_partial_sums(
            location_sums.join(dimension, "location_id"), ["city"], *measures
        )
        .select(
            "city",
            round_exact_sum("temperature_c", 1, divided_by="rows").alias(
                "avg_temperature_c"
            ),
            round_exact_sum("precipitation_mm", 1).alias("precipitation_mm"),
        )
        .orderBy(desc("avg_temperature_c"), "city")
    )


def find_duplicate_keys(fact: DataFrame) -> DataFrame:
    """Return duplicate (location, hour) keys. A valid fact table has none.

    Nearly every key is unique, so grouping by key would shuffle the whole table. Grouping by location and
    day, with one counter per hour, shuffles 1/24 as many rows.
    """
    counters = array(*(expr(f"sum(int(hour = {hour}))") for hour in range(24))).alias(
        "counters"
    )
    daily_df = (
        fact.withColumn("hour", utc_hour("observed_at"))
        .groupBy("location_id", day_origin())
        .agg(counters)
    )
    hourly_counts = daily_df.filter(array_max("counters") > 1).select(
        "*", posexplode("counters").alias("hour", "occurrences")
    )
    observed_at = timestamp_micros(
        unix_micros("day_origin") + col("hour") * HOUR_MICROS
    )
    return hourly_counts.filter("occurrences > 1").select(
        "location_id", observed_at.alias("observed_at"), "occurrences"
    )


def build_standard_reports(
    fact: DataFrame, dimension: DataFrame, report_date: date
) -> dict[str, DataFrame]:
    """Return the four reports that run after every load, keyed by name."""
    return {
        "temperature_all_periods": compute_mean_temperature(fact),
        "temperature_one_day": compute_mean_temperature(filter_day(fact, report_date)),
        "city_month_summary": summarize_by_city(
            filter_month(fact, report_date), dimension
        ),
        "duplicate_key_check": find_duplicate_keys(fact),
    }


def build_daily_summary(fact: DataFrame) -> DataFrame:
    """Summarize temperature, precipitation, wind, warmest hour and prevailing weather per location and UTC day."""
    hourly_df = deduplicate_fact(fact, *MEASURES)
    return hourly_df.groupBy(
        "location_id", utc_date("observed_at").alias("observed_date")
    ).agg(
        count("*").alias("hour_count"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        avg("temperature_c").alias("avg_temperature_c"),
        avg("humidity_pct").alias("avg_humidity_pct"),
        F.sum("precipitation_mm").alias("precipitation_mm"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        min_by("observed_at", struct(-col("temperature_c"), "observed_at")).alias(
            "warmest_at"
        ),
        # `mode` breaks ties by lowest value, so negate the codes to pick the highest.
        (-mode(-col("weather_code").cast("bigint"), deterministic=True))
        .cast("int")
        .alias("prevailing_code"),
    )


def store_daily_summary(fact: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite and return the lake's daily summary table, a pre-aggregate for cheaper downstream reports."""
    summary = build_daily_summary(fact)
    table = lake.table("curated/daily_location_summary", summary.schema)
    table.overwrite(summary, keep_layout=True)
    return table.read()


def build_monthly_rollup(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up monthly temperature and precipitation to ``city``, ``state`` and ``all``, keeping unmatched locations."""
    hourly_df = deduplicate_fact(fact, "temperature_c", "precipitation_mm").withColumns(
        day_partition_columns("observed_at")
    )
    location_sums = hourly_df.groupBy("location_id", "year", "month").agg(
        count("*").alias("hours"),
        F.sum("temperature_c").alias("degrees"),
        F.sum("precipitation_mm").alias("rain"),
    )
    enriched_df = location_sums.join(locations, "location_id", "left")
    enriched_df = enriched_df.withColumn(
        "observed_month", format_string("%04d-%02d", "year", "month")
    )

    group_cols = ["observed_month", "state", "city"]
    level = (
        when(grouping("state") == 1, "all")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    totals = enriched_df.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        level.alias("level"),
        count("*").alias("location_count"),
        F.sum("hours").alias("hour_count"),
        (F.sum("degrees") / F.sum("hours")).alias("avg_temperature_c"),
        F.sum("rain").alias("precipitation_mm"),
    )
    return totals.select(
        "observed_month", "level", "state", "city", *totals.columns[4:]
    )


def count_hours_by_band(fact: DataFrame) -> DataFrame:
    """Count cold, mild and hot hours per location and UTC month, with one column per band."""
    band_counts = (hour_count(temperature_band() == band).alias(band) for band in BANDS)
    daily_df = (
        fact.groupBy("location_id", day_origin())
        .agg(*band_counts)
        .withColumns(day_partition_columns("day_origin"))
    )
    return daily_df.groupBy("location_id", "year", "month").agg(
        *(F.sum(band).alias(f"{band}_hours") for band in BANDS)
    )


def rank_wettest_per_day(
    fact: DataFrame, locations: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` locations by precipitation for each day with rain, breaking ties by location ID.

    Dry hours are filtered out at the scan, and each task keeps only its local top rows before the ranking shuffle.
    """
    group_cols = ["location_id", "observed_date"]
    wet_hours = deduplicate_fact(
        fact.filter("precipitation_mm <> 0"), "precipitation_mm"
    )
    partial_sums = compute_partial_sums(
        wet_hours.withColumn("observed_date", utc_date("observed_at")),
        group_cols,
        "precipitation_mm",
    )
    total_precipitation = explode(array(round_exact_sum("precipitation_mm", 1))).alias(
        "precipitation_mm"
    )
    # The explode blocks predicate pushdown, so the filter does not evaluate the rounding a second time.
    daily_totals = (
        merge_partial_sums(partial_sums, group_cols, "precipitation_mm")
        .select(*group_cols, total_precipitation)
        .filter("precipitation_mm > 0")
    )
    rank = row_number().over(
        Window.partitionBy("observed_date").orderBy(
            desc("precipitation_mm"), "location_id"
        )
    )
    ranked_df = daily_totals.withColumn("rank_no", rank).filter(col("rank_no") <= top_n)
    enriched_df = ranked_df.join(locations, "location_id", "left")
    return enriched_df.select(
        "observed_date", "rank_no", "location_id", "city", "precipitation_mm"
    )
