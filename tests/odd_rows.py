"""Synthetic tables covering edge cases that are rare in real data: nulls, duplicates, ties, gaps and off-hour timestamps."""

import random
from datetime import UTC, datetime

from tests.builders import at, location, make_reading

LOCATION_IDS = ("alder", "Alder", "alder ", "", "bétula")


def _random_measures(rng: random.Random) -> dict:
    return {
        "temperature_c": rng.choice(
            [-3.5, 14.9, 15.0, 24.95, 25.0, 25.0, 26.1, 27.3, 27.3, 28.125, 99.9]
        ),
        "humidity_pct": rng.choice([0, 55, 100]),
        "precipitation_mm": rng.choice([0.0, 0.0, 0.05, 0.1, 2.25]),
        "weather_code": rng.choice([0, 3, 61, 99]),
        "wind_speed_kmh": rng.choice([0.0, 7.5]),
    }


def make_edge_case_fact() -> list[dict]:
    """Build time series spanning a year boundary.

    Rows that share a key are exact duplicates, and one skewed key accounts for a third of all rows.
    """
    rng = random.Random(4)
    hours = [quarter / 4 for quarter in range(-18 * 96, -9 * 96)] + list(range(20))
    sample_rates = ((1.0, 0.3), (0.9, 0), (0.4, 0.02), (0.3, 0), (0.05, 0.02))
    rows = [
        make_reading(
            hour,
            location_id,
            ingested_at=rng.choice([None, at()]),
            **_random_measures(rng),
        )
        for location_id, (on_hour_rate, off_hour_rate) in zip(
            LOCATION_IDS, sample_rates, strict=True
        )
        for hour in hours
        if rng.random() < (off_hour_rate if hour % 1 else on_hour_rate)
    ]
    rows.append(
        make_reading(observed_at=datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC))
    )
    rows += rng.sample(rows, 50) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def make_edge_case_readings() -> list[dict]:
    """Build readings for a few repeatedly ingested keys, with occasional nulls in every column."""
    rng = random.Random(5)
    hours = [-14 * 24 - 1, -14 * 24, 0, 0.5, 1, 23, 24]
    ingestion_times = [
        at(days=days, minutes=minutes)
        for days in (0, 3, 17, 21, 22)
        for minutes in (-1, 0, 1, 20, 40)
    ]

    def make_random_row() -> dict:
        attributes = {
            "city": rng.choice(["Alder"] * 6 + ["Álder"]),
            "ingested_at": rng.choice(ingestion_times),
        }
        row = make_reading(
            rng.choice(hours),
            rng.choice(LOCATION_IDS + LOCATION_IDS[:1] * 3),
            **attributes,
        )
        if rng.random() < 0.5:
            row |= _random_measures(rng) | rng.choice(
                [{}, {}, {}, {"humidity_pct": 101}, {"wind_speed_kmh": -999.0}]
            )
        return {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }

    rows = [make_random_row() for _ in range(800)]
    return rows + rng.sample(rows, 100)


def make_edge_case_locations() -> list[dict]:
    return [
        location("alder"),
        location("Alder", city=None, state=None),
        location("", city=None),
        location("idle"),
    ]


def make_edge_case_dimension() -> list[dict]:
    return [
        *make_edge_case_locations(),
        location("alder", latitude=None),
        location("idle", city="Idle"),
    ]
