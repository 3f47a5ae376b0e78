"""Models, checked against NumPy reference results and evaluated on held-out days."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from rainshed.analytics import queries
from rainshed.analytics.forecasts import forecast_six_hours, rain_probabilities
from rainshed.analytics.models import cluster_climates, fit_daily_cycles
from rainshed.defaults import TRAINING_CUTOFF
from rainshed.model import KEY
from rainshed.sources.snapshot import read_table
from tests.builders import FACT, make_arrow_table, make_reading
from tests.comparing import assert_close, collect_rows
from tests.odd_rows import make_edge_case_fact

CLIMATE_COLUMNS = ["temperature_c", "humidity_pct", "wind_speed_kmh"]


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(KEY)).sort_index()


@pytest.fixture(scope="module")
def history(medium_snapshot) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{medium_snapshot}/{FACT}.parquet")
        .drop_duplicates()
        .set_index(list(KEY))
        .sort_index()
    )


def lag_by_hours(history: pd.DataFrame, column: str, hours: int) -> pd.Series:
    shifted = history[column].rename(
        lambda timestamp: timestamp + timedelta(hours=hours), level="observed_at"
    )
    return shifted.reindex(history.index)


def test_climate_zones_are_compact_and_deterministic(
    spark, medium_snapshot, history, setting
):
    zones = (
        queries.climate_zones(spark, medium_snapshot)
        .toArrow()
        .to_pandas()
        .set_index("location_id")
        .sort_index()
    )
    means = history.groupby("location_id")[CLIMATE_COLUMNS].mean()
    np.testing.assert_allclose(zones.drop(columns="zone_no"), means)

    z_scores = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    centroids = np.array(
        [z_scores[zones["zone_no"] == zone].mean(axis=0) for zone in range(4)]
    )
    squared_distances = ((z_scores[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == zones["zone_no"]).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(zones)), zones["zone_no"]].sum()
        <= 0.65 * (z_scores**2).sum()
    )

    setting("spark.sql.shuffle.partitions", "3")
    rerun_df = queries.climate_zones(spark, medium_snapshot)
    assert (
        dict(collect_rows(rerun_df, "location_id", "zone_no"))
        == zones["zone_no"].to_dict()
    )


@pytest.mark.parametrize(
    "temperatures", [[1.0] * 40 + [2.0, 3.0, 50.0], [1.0, 1.0, 2.0], []]
)
def test_up_to_four_distinct_climates_get_separate_zones(table, temperatures):
    fact_df = table(
        FACT,
        [
            make_reading(0, f"place {n}", temperature_c=value)
            for n, value in enumerate(temperatures)
        ],
    )
    zones = set(collect_rows(cluster_climates(fact_df), "zone_no", "avg_temperature_c"))
    assert zones == set(enumerate(sorted(set(temperatures))))


def test_daily_cycles_match_numpy_least_squares(table):
    rows = (
        make_edge_case_fact()
        + [make_reading(hour, "half", temperature_c=hour) for hour in range(12)]
        + [make_reading(0, "brief")]
    )
    expected = []
    for location_id, readings in (
        make_arrow_table(FACT, rows)
        .to_pandas()
        .drop_duplicates()
        .groupby("location_id")
    ):
        angle = readings["observed_at"].dt.hour * (2 * np.pi / 24)
        if angle.nunique() >= 12:
            design_matrix = np.column_stack(
                [np.ones(len(readings)), np.cos(angle), np.sin(angle)]
            )
            coefficients, [residual_sum_squares], *_ = np.linalg.lstsq(
                design_matrix, readings["temperature_c"], rcond=None
            )
            expected.append(
                (
                    location_id,
                    len(readings),
                    *coefficients,
                    np.sqrt(residual_sum_squares / len(readings)),
                )
            )
    assert_close(collect_rows(fit_daily_cycles(table(FACT, rows))), expected)


def test_temperature_forecast_beats_naive_baselines_on_held_out_days(
    spark, medium_snapshot, history
):
    forecast = to_indexed_pandas(queries.forecast_temperature(spark, medium_snapshot))
    baselines = pd.DataFrame(
        {hours: lag_by_hours(history, "temperature_c", hours) for hours in (6, 24)}
    ).dropna()
    baselines = baselines[
        baselines.index.get_level_values("observed_at")
        >= TRAINING_CUTOFF + timedelta(hours=6)
    ]

    assert list(forecast.index) == list(baselines.index)
    assert list(forecast["actual_c"]) == list(history["temperature_c"][baselines.index])
    mae = np.abs(forecast["predicted_c"] - forecast["actual_c"]).to_numpy().mean()
    assert (
        mae < baselines.sub(forecast["actual_c"].to_numpy(), axis=0).abs().mean().min()
    )


def test_rain_probabilities_beat_base_rate_on_held_out_days(
    spark, medium_snapshot, history
):
    predictions = to_indexed_pandas(
        queries.predict_rain_next_hour(spark, medium_snapshot)
    )
    rained = (history["precipitation_mm"] > 0)[
        lag_by_hours(history, "precipitation_mm", 1).notna()
    ]
    is_training = rained.index.get_level_values("observed_at") < TRAINING_CUTOFF

    assert predictions["rained"].to_dict() == rained[~is_training].to_dict()
    assert predictions["rain_probability"].between(0, 1).all()
    brier_score = (
        (predictions["rain_probability"] - predictions["rained"]) ** 2
    ).mean()
    assert (
        brier_score
        <= 0.7 * ((rained[is_training].mean() - predictions["rained"]) ** 2).mean()
    )


@pytest.mark.parametrize(
    ("model", "prediction", "lead_hours"),
    [
        (forecast_six_hours, "predicted_c", 6),
        (rain_probabilities, "rain_probability", 1),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, small_snapshot, model, prediction, lead_hours
):
    fact_df = read_table(spark, small_snapshot, FACT)
    perturbation_start = TRAINING_CUTOFF + timedelta(hours=40)
    is_perturbed = (col("observed_at") >= perturbation_start).cast("int")
    measures = ("temperature_c", "humidity_pct", "precipitation_mm", "weather_code")
    perturbed_df = fact_df.withColumns(
        {name: col(name) + 9 * is_perturbed for name in measures}
    )

    predicted_before_perturbation = col("observed_at") < perturbation_start + timedelta(
        hours=lead_hours
    )
    expected, actual = (
        collect_rows(
            model(df, TRAINING_CUTOFF).where(predicted_before_perturbation),
            *KEY,
            prediction,
        )
        for df in (fact_df, perturbed_df)
    )
    assert expected
    assert_close(actual, expected)
