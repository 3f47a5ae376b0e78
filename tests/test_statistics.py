"""Tests for exact statistics, covering the code paths for both normal-sized and oversized location groups."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from rainshed.analytics.equivalent_sql import READING_REVISIONS, TEMPERATURE_OUTLIERS
from rainshed.analytics.history import find_revisions
from rainshed.analytics.statistics import (
    compute_clipped_baseline,
    find_temperature_outliers,
)
from rainshed.operators.quantiles import exact_quantiles
from rainshed.operators.sizes import GROUP_ROWS
from rainshed.sources.literals import create_local_df
from tests.builders import FACT, READINGS, make_arrow_table, make_reading
from tests.comparing import assert_close, assert_matches_sql, collect_rows
from tests.odd_rows import make_edge_case_fact, make_edge_case_readings


def make_temperature_series(location_id: str, temperatures: list[float]) -> list[dict]:
    return [
        make_reading(hour, location_id, temperature_c=value)
        for hour, value in enumerate(temperatures)
    ]


def test_quantiles_are_exact_for_values_closer_than_initial_bin_width(spark):
    rng = random.Random(6)
    groups = {
        None: [1_000 + rng.random() / 1_000 for _ in range(200)],
        "single": [-2.5],
        "wide": [
            rng.uniform(-1, 1) * 10.0 ** rng.randrange(-20, 20) for _ in range(51)
        ],
    }
    weighted_rows = [
        (name, value, rng.randint(1, 3))
        for name, values in groups.items()
        for value in values
    ]
    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    quantiles_df = exact_quantiles(
        create_local_df(spark, weighted_rows, "name string, value double, weight long"),
        ["name"],
        probabilities,
    )

    for name, count, *quantiles in collect_rows(quantiles_df):
        values = [
            value
            for group, value, weight in weighted_rows
            if group == name
            for _ in range(weight)
        ]
        assert count == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-12, abs=0
        )
    assert quantiles_df.count() == len(groups)


def brute_force_sigma_clip(temperatures: list[float]) -> tuple:
    remaining, iterations = [Fraction(repr(value)) for value in temperatures], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(temperatures) - len(remaining),
                iterations,
                float(mean),
                math.sqrt(variance),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("group_rows", [GROUP_ROWS, 0])
def test_sigma_clipping_matches_exact_arithmetic(table, group_rows):
    rng = random.Random(7)
    temperatures = {
        "constant": [0.1] * 30,
        "constant once clipped": [0.3] * 30 + [99.9],
        "exactly on the limit": [0.1] * 9 + [0.4],
        "peeled in layers": [round(rng.gauss(20, 1), 1) for _ in range(60)]
        + [40.0, 400.0, -4_000.0],
        "single": [5.0],
    }
    fact_df = table(
        FACT,
        [
            row
            for name, values in temperatures.items()
            for row in 2 * make_temperature_series(name, values)
        ],
    )
    expected = [
        (name, *brute_force_sigma_clip(values)) for name, values in temperatures.items()
    ]
    assert_close(
        collect_rows(compute_clipped_baseline(fact_df, group_rows=group_rows)), expected
    )


def test_outliers_strictly_exceed_five_mads_in_decimal_arithmetic(table):
    baseline = [20.0, 20.1, 20.2] * 8
    rows = (
        make_temperature_series("spread", [*baseline, 20.6, 20.7])
        + make_temperature_series("flat", [20.0] * 30 + [99.0])
        + make_temperature_series("short", [1, 2, 99])
    )
    outliers_df = find_temperature_outliers(table(FACT, rows))
    assert collect_rows(
        outliers_df, "location_id", "temperature_c", "median_c", "mad_c"
    ) == [("spread", 20.7, 20.1, 0.1)]


def test_outliers_match_sql_for_oversized_groups(table):
    outliers_df = find_temperature_outliers(
        table(FACT, make_edge_case_fact()), group_rows=200
    )
    assert_matches_sql(
        outliers_df,
        TEMPERATURE_OUTLIERS,
        {FACT: make_arrow_table(FACT, make_edge_case_fact())},
    )


def test_revisions_match_sql_for_oversized_groups(table):
    revisions_df = find_revisions(
        table(READINGS, make_edge_case_readings()), group_rows=200
    )
    assert_matches_sql(
        revisions_df,
        READING_REVISIONS,
        {READINGS: make_arrow_table(READINGS, make_edge_case_readings())},
    )
