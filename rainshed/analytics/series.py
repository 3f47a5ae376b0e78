"""Per-location time series analytics: rolling windows, hot spells and gap filling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from rainshed.functions.hours import day_origin, hour_count
from rainshed.functions.utc import (
    HOUR_MICROS,
    epoch_hour,
    hour_start,
    micros_past_hour,
    utc_date,
)
from rainshed.functions.weather import HOT_THRESHOLD_C
from rainshed.model import KEY
from rainshed.operators.series import (
    LookbackWindows,
    merge_consecutive_days,
    with_previous_row,
    with_lookback_columns,
)
from rainshed.operators.sizes import apply_by_grain


def _rolling_window_terms() -> dict[str, Column]:
    return {
        "hours_in_span": lit(1),
        "degrees": col("temperature_c"),
        "rain": col("precipitation_mm"),
    }


def _aggregate_hourly_windows(fact: DataFrame) -> DataFrame:
    def build_rolling_columns(lookback: LookbackWindows) -> dict[str, Column]:
        sums = {
            name: F.sum(term).over(lookback.between(23, 0))
            for name, term in _rolling_window_terms().items()
        }
        return sums | {"day_ago_c": lookback.value("temperature_c", 24)}

    return with_lookback_columns(fact, 24, build_rolling_columns)


def _aggregate_subhourly_windows(fact: DataFrame) -> DataFrame:
    """Compute rolling 24-hour sums for sub-hourly data.

    Each window covers a partial hour on the previous day, 23 full hours, and the current hour up to the row.
    Full hours are summed from hourly totals. To compute the partial hours, each row is replicated into the
    same hour of the next day.
    """
    terms = _rolling_window_terms()
    hour_keys = ["location_id", "hour"]
    rows = fact.distinct().withColumns(
        {"hour": epoch_hour("observed_at"), "phase": micros_past_hour("observed_at")}
    )
    full_hours_window = (
        Window.partitionBy("location_id").orderBy("hour").rangeBetween(-23, -1)
    )
    hourly_totals = rows.groupBy(hour_keys).agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    full_hour_sums = hourly_totals.withColumns(
        {name: F.sum(name).over(full_hours_window) for name in terms}
    )

    is_replica = col("visits")
    expanded = rows.withColumn("visits", explode(lit([False, True])))
    expanded = expanded.withColumn(
        "hour", col("hour") + 24 * is_replica.cast("int")
    ).join(full_hour_sums, hour_keys)
    prefix_window = Window.partitionBy(hour_keys).orderBy("phase")
    suffix_window = (
        Window.partitionBy(hour_keys)
        .orderBy(desc("phase"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def rolling_sum(name: str) -> Column:
        first_hour_sum = F.sum(when(is_replica, terms[name])).over(suffix_window)
        current_hour_sum = F.sum(when(~is_replica, terms[name])).over(prefix_window)
        return zeroifnull(first_hour_sum) + zeroifnull(name) + current_hour_sum

    temperature_24h_ago = F.max(when(is_replica, col("temperature_c"))).over(
        prefix_window.rangeBetween(0, 0)
    )
    with_sums = expanded.withColumns(
        {name: rolling_sum(name) for name in terms} | {"day_ago_c": temperature_24h_ago}
    )
    return with_sums.filter(~is_replica).drop("hour", "phase", "visits")


def compute_rolling_24h_stats(fact: DataFrame) -> DataFrame:
    """Return the rolling 24-hour mean temperature, total precipitation and temperature change per location hour."""
    rolling_sums = apply_by_grain(
        fact.select(*KEY, "temperature_c", "precipitation_mm"),
        _aggregate_hourly_windows,
        _aggregate_subhourly_windows,
    )
    return rolling_sums.selectExpr(
        *KEY,
        "hours_in_span",
        "degrees / hours_in_span AS avg_temperature_c",
        "rain AS precipitation_mm",
        "temperature_c - day_ago_c AS change_24h_c",
    )


def find_hot_spells(
    fact: DataFrame, min_hot_hours: int = 6, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive UTC days, each with at least ``min_hot_hours`` hot hours."""
    hot_readings = fact.filter(col("temperature_c") >= HOT_THRESHOLD_C)
    partial_aggregates = hot_readings.groupBy("location_id", day_origin()).agg(
        hour_count().alias("hours"), F.max("temperature_c").alias("peak")
    )
    daily_stats = partial_aggregates.groupBy(
        "location_id", utc_date("day_origin").alias("day")
    ).agg(F.sum("hours").alias("hours"), F.max("peak").alias("peak"))
    spells = merge_consecutive_days(
        daily_stats.filter(col("hours") >= min_hot_hours),
        ("location_id",),
        "day",
        count("*").cast("int").alias("day_count"),
        F.sum("hours").alias("hot_hours"),
        F.max("peak").alias("max_temperature_c"),
    )
    return spells.filter(col("day_count") >= min_days)


def fill_short_gaps(fact: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Add a row for each whole hour between consecutive observations at most ``max_gap_hours`` apart.

    Temperature and wind speed are linearly interpolated and the weather code is forward-filled. Precipitation
    cannot be imputed and stays null.
    """
    linear_columns = ("temperature_c", "wind_speed_kmh")
    lag_columns = ("observed_at", *linear_columns, "weather_code")

    def get_previous_row(lookback: LookbackWindows) -> dict[str, Column]:
        return {"previous": lag(struct(*lag_columns)).over(lookback.window)}

    with_previous = apply_by_grain(
        fact.select("location_id", *lag_columns, "precipitation_mm"),
        lambda hourly: with_lookback_columns(hourly, max_gap_hours, get_previous_row),
        lambda subhourly: with_previous_row(
            subhourly.distinct(), ["location_id"], "observed_at", lag_columns
        ),
    )

    start = unix_micros("previous.observed_at")
    end = unix_micros("observed_at")
    first_hour = epoch_hour("previous.observed_at") + 1
    last_hour = epoch_hour(timestamp_micros(end - 1))
    fill_count = when(
        end - start <= max_gap_hours * HOUR_MICROS, last_hour - first_hour + 1
    ).otherwise(0)
    # Step 0 is the observed row itself, and the others are the hours of the gap before it.
    expanded = with_previous.withColumn(
        "step", explode(sequence(lit(0), fill_count.cast("int")))
    )

    is_filled = col("step") > 0
    filled_at = hour_start(first_hour + col("step") - 1)
    fraction = (unix_micros(filled_at) - start) / (end - start)
    previous = col("previous")
    fill_values = {
        "observed_at": filled_at,
        **{
            name: previous[name] + (col(name) - previous[name]) * fraction
            for name in linear_columns
        },
        "weather_code": previous["weather_code"],
        "precipitation_mm": lit(None),
    }
    return expanded.select(
        "location_id",
        *(
            when(is_filled, value).otherwise(col(name)).alias(name)
            for name, value in fill_values.items()
        ),
        is_filled.alias("is_filled"),
    )
