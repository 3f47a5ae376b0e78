"""Entry points that run the weather reports and models on the snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from rainshed.analytics import forecasts, history, models, reports, series, statistics
from rainshed.defaults import AS_OF_TIME, REPORT_DAY, TRAINING_CUTOFF
from rainshed.model import DIMENSION_TABLE, FACT_TABLE
from rainshed.operators.chains import cluster_by_distance
from rainshed.operators.days import filter_month, filter_day
from rainshed.operators.neighbours import nearest_neighbours
from rainshed.sources.lake import restore_fact, create_scratch_lake
from rainshed.sources.snapshot import read_table


def temperature_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and mean temperature."""
    return reports.compute_mean_temperature(
        read_table(spark, data_dir, FACT_TABLE), "rows_all_periods"
    )


def temperature_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report day's row count and mean temperature, scanning only its partition of the stored fact table."""
    fact = restore_fact(create_scratch_lake(spark), data_dir).read()
    return reports.compute_mean_temperature(
        filter_day(fact, REPORT_DAY), "rows_one_day"
    )


def city_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature and total precipitation per city for the report month, warmest first."""
    month_df = filter_month(read_table(spark, data_dir, FACT_TABLE), REPORT_DAY)
    return reports.summarize_by_city(
        month_df, read_table(spark, data_dir, DIMENSION_TABLE)
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (location, hour) keys in the fact table."""
    return reports.find_duplicate_keys(read_table(spark, data_dir, FACT_TABLE))


def daily_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily weather summary for each location and return the stored table."""
    return reports.store_daily_summary(
        read_table(spark, data_dir, FACT_TABLE), create_scratch_lake(spark)
    )


def state_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly temperature and precipitation by city, by state and overall."""
    return reports.build_monthly_rollup(
        read_table(spark, data_dir, FACT_TABLE),
        read_table(spark, data_dir, "locations"),
    )


def band_hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold, mild and hot hours per location and month."""
    return reports.count_hours_by_band(read_table(spark, data_dir, FACT_TABLE))


def wettest_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five wettest locations for each day."""
    return reports.rank_wettest_per_day(
        read_table(spark, data_dir, FACT_TABLE),
        read_table(spark, data_dir, "locations"),
    )


def rolling_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour weather statistics for each location and hour."""
    return series.compute_rolling_24h_stats(read_table(spark, data_dir, FACT_TABLE))


def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive hot days for each location."""
    return series.find_hot_spells(read_table(spark, data_dir, FACT_TABLE))


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in the hourly time series."""
    return series.fill_short_gaps(read_table(spark, data_dir, FACT_TABLE))


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each location's attributes, with validity intervals."""
    return history.build_location_history(
        read_table(spark, data_dir, "hourly_readings")
    )


def fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time view of the fact table, flagging rows that were revised later."""
    return history.get_fact_as_of(
        read_table(spark, data_dir, "hourly_readings"), AS_OF_TIME
    )


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetch that changed a previously ingested hourly reading."""
    return history.find_revisions(read_table(spark, data_dir, "hourly_readings"))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to each location's median."""
    return statistics.find_temperature_outliers(read_table(spark, data_dir, FACT_TABLE))


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's baseline temperature and spread after outlier clipping."""
    return statistics.compute_clipped_baseline(read_table(spark, data_dir, FACT_TABLE))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature percentiles and rain probability by state and hour of day."""
    return statistics.build_hourly_profile(
        read_table(spark, data_dir, FACT_TABLE),
        read_table(spark, data_dir, "locations"),
    )


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three nearest neighbours within 25 km of each location, as fallbacks for missing data."""
    return nearest_neighbours(read_table(spark, data_dir, "locations"))


def location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into connected components, linking any two that are at most 10 km apart."""
    return cluster_by_distance(read_table(spark, data_dir, "locations"))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's climate averages and assign it to one of four zones."""
    return models.cluster_climates(read_table(spark, data_dir, FACT_TABLE))


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's daily temperature cycle as a baseline for anomaly detection."""
    return models.fit_daily_cycles(read_table(spark, data_dir, FACT_TABLE))


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-hour-ahead temperature forecasts and actuals for the holdout period."""
    return forecasts.forecast_six_hours(
        read_table(spark, data_dir, FACT_TABLE), TRAINING_CUTOFF
    )


def predict_rain_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rain probabilities and observed outcomes for the holdout period."""
    return forecasts.rain_probabilities(
        read_table(spark, data_dir, FACT_TABLE), TRAINING_CUTOFF
    )
