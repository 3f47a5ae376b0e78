"""Short-range temperature and rain forecasts. Each fits one small model on aggregates across all locations."""

from collections.abc import Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    cos,
    count_if,
    floor,
    greatest,
    least,
    lit,
    sin,
    when,
)

from rainshed.functions.utc import hour_of_day_angle
from rainshed.model import KEY
from rainshed.operators.series import LookbackWindows, with_lookback_columns
from rainshed.sources.literals import create_local_df

FORECAST_HOURS = 6
_FORECAST_LOOKBACK_HOURS = FORECAST_HOURS + 26
_FORECAST_FEATURES = ("lead", "trend", "cos_hour", "sin_hour")
# A temperature change larger than this within a day or two is treated as a bad reading.
_MAX_CHANGE_C = 15
# Smoothing strength: at this sample count, a group's observed rain rate and its prior have equal weight.
_PRIOR_EXAMPLES = 50


def _linear_fit(train_df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Return the least-squares prediction of ``label``, or 0 with no training data. Only sums are collected."""
    terms = [lit(1.0), *map(col, features)]
    [sums] = train_df.agg(
        *(F.sum(left * right) for left in terms for right in (*terms, label))
    ).collect()
    normal_equations = np.reshape([value or 0.0 for value in sums], (len(terms), -1))
    weights, *_ = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-9
    )
    return sum(
        term * weight for term, weight in zip(terms, weights.tolist(), strict=True)
    )


def _forecast_inputs(lookback: LookbackWindows) -> dict[str, Column]:
    def median_temperature(max_lag_hours: int) -> Column:
        """Return the median temperature over a three-hour window, which is robust to a single bad reading."""
        count, total, minimum, maximum = (
            agg_func("temperature_c").over(
                lookback.between(max_lag_hours, max_lag_hours - 2)
            )
            for agg_func in (F.count, F.sum, F.min, F.max)
        )
        return when(count > 2, (total - minimum - maximum) / (count - 2)).when(
            count > 0, total / count
        )

    return {
        "has_history": lookback.value("temperature_c", FORECAST_HOURS).isNotNull()
        & lookback.value("temperature_c", 24).isNotNull(),
        "latest": median_temperature(FORECAST_HOURS + 2),
        "latest_yesterday": median_temperature(_FORECAST_LOOKBACK_HOURS),
        "yesterday": median_temperature(25),
    }


def _train_test_split(
    fact: DataFrame, training_cutoff: datetime, reach_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Split by time, including ``reach_hours`` of lookback history in the test set. Both sets are plain scans."""
    observed_at = col("observed_at")
    lookback_start = training_cutoff - timedelta(hours=reach_hours)
    return fact.filter(observed_at < training_cutoff), fact.filter(
        observed_at >= lookback_start
    )


def _build_forecast_examples(hours: DataFrame) -> DataFrame:
    def clipped_difference(later_col: str, earlier_col: str) -> Column:
        difference = coalesce(col(later_col) - col(earlier_col), lit(0.0))
        return greatest(least(difference, lit(_MAX_CHANGE_C)), lit(-_MAX_CHANGE_C))

    angle = hour_of_day_angle("observed_at")
    features = (
        clipped_difference("latest", "yesterday"),
        clipped_difference("latest", "latest_yesterday"),
        cos(angle),
        sin(angle),
    )
    lagged_df = with_lookback_columns(
        hours.select(*KEY, "temperature_c"), _FORECAST_LOOKBACK_HOURS, _forecast_inputs
    )
    return lagged_df.filter("has_history").withColumns(
        dict(zip(_FORECAST_FEATURES, features, strict=True))
    )


def forecast_six_hours(fact: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Forecast temperature six hours ahead with a single linear model trained on data before ``training_cutoff``.

    The baseline is the temperature at the same hour yesterday. The model predicts the residual from the time of
    day and from how the latest readings differ from the baseline and from their values a day earlier. Rows are
    scored if they are at least six hours past the cutoff and have readings exactly 6 and 24 hours earlier.
    """
    train_df, test_df = map(
        _build_forecast_examples,
        _train_test_split(fact, training_cutoff, _FORECAST_LOOKBACK_HOURS),
    )
    residual = col("temperature_c") - col("yesterday")
    inliers = train_df.filter(F.abs(residual) <= _MAX_CHANGE_C)
    forecast = col("yesterday") + _linear_fit(inliers, _FORECAST_FEATURES, residual)

    scoring_df = test_df.filter(
        col("observed_at") >= training_cutoff + timedelta(hours=FORECAST_HOURS)
    )
    return scoring_df.select(
        *KEY, col("temperature_c").alias("actual_c"), forecast.alias("predicted_c")
    )


def _build_rain_examples(hours: DataFrame) -> DataFrame:
    """Pair each hour's ``rained`` label with the previous hour's features, dropping rows with no previous hour."""

    def build_lag_features(lookback: LookbackWindows) -> dict[str, Column]:
        return {
            "was_rainy": lookback.value("rained", 1),
            "situation": lookback.value("conditions", 1),
        }

    code = when(col("weather_code").between(0, 99), col("weather_code")).otherwise(100)
    humidity_bucket = greatest(least(floor(col("humidity_pct") / 10), lit(10)), lit(0))
    rained = col("precipitation_mm") > 0
    conditions = code * 11 + humidity_bucket
    observations = hours.select(
        *KEY, rained.alias("rained"), conditions.alias("conditions")
    )
    return with_lookback_columns(observations, 1, build_lag_features).filter(
        "was_rainy IS NOT NULL"
    )


def rain_probabilities(fact: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Predict the probability of rain for each hour from ``training_cutoff`` onwards, given the previous hour.

    The model is the rain rate before ``training_cutoff`` for each combination of previous-hour features (rain
    flag, weather code, 10% humidity bucket). Rare combinations are smoothed towards the overall rate after a
    wet or dry hour. There are at most 2 * 101 * 11 combinations, so the model is broadcast.
    """
    train_df, test_df = map(
        _build_rain_examples, _train_test_split(fact, training_cutoff, reach_hours=1)
    )
    group_counts = (
        train_df.groupBy("was_rainy", "situation")
        .agg(count_if("rained"), F.count("*"))
        .collect()
    )

    def compute_prior(was_rainy: bool) -> float:
        counts = [
            (rain_count, count)
            for is_wet, _, rain_count, count in group_counts
            if is_wet == was_rainy
        ]
        return (sum(rain_count for rain_count, _ in counts) + 0.5) / (
            sum(count for _, count in counts) + 1
        )

    priors = {was_rainy: compute_prior(was_rainy) for was_rainy in (False, True)}
    smoothed_rates = (
        (
            is_wet,
            conditions,
            (rain_count + _PRIOR_EXAMPLES * priors[is_wet]) / (count + _PRIOR_EXAMPLES),
        )
        for is_wet, conditions, rain_count, count in group_counts
    )
    rates_df = create_local_df(
        fact.sparkSession,
        smoothed_rates,
        "was_rainy boolean, situation bigint, rate double",
    )
    scored_df = test_df.join(broadcast(rates_df), ["was_rainy", "situation"], "left")
    fallback_rate = when(col("was_rainy"), priors[True]).otherwise(priors[False])
    return scored_df.select(
        *KEY, "rained", coalesce("rate", fallback_rate).alias("rain_probability")
    )
