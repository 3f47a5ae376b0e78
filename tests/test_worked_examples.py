"""Test built-in queries on small synthetic inputs against hand-computed results: ties, nulls, boundary values and gaps."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from rainshed.cli import QUERIES
from tests.builders import (
    DAY,
    FACT,
    READINGS,
    add_file,
    at,
    day,
    document,
    hourly,
    location,
    make_reading,
    make_raw_object,
)
from tests.comparing import assert_close, collect_rows

# Hour offsets from the start of DAY to the start of January, the start of February and the freshness check's reference time.
JANUARY = -14 * 24
FEBRUARY = 17 * 24
CLOCK = 22 * 24
LONG_NAME = "n" * 50_001


def day_presence_check():
    def make_raw_file(
        period: str, suffix: str = "x/weather.json", bucket: str = "lake_main"
    ) -> dict:
        return make_raw_object(
            "",
            None,
            object_key=f"raw/weather/period={period}/{suffix}",
            bucket_name=bucket,
        )

    def make_curated_file(suffix: str) -> dict:
        return {
            "object_key": f"curated/fact_weather_hourly/year=2025/{suffix}",
            "size_bytes": 0,
            "last_modified": at(),
        }

    jan_1, jan_2, jan_3 = (
        f"2025-01-0{day_of_month}_2025-01-0{day_of_month}" for day_of_month in (1, 2, 3)
    )
    matching_objects = [
        make_raw_file(jan_1),
        make_raw_file(jan_1, "/weather.json"),
        make_raw_file(jan_2, "a/b/weather.json"),
    ]
    ignored_objects = [
        make_raw_file(jan_3, bucket="other"),
        make_raw_file(jan_3, "x/Weather.json"),
        make_raw_file("2025-01-03_2025-01-04"),
    ]
    curated_paths = [
        "month=1/day=1/.parquet",
        "month=1/day=3/_temporary/a.parquet",
        "month=01/day=2/a.parquet",
    ]
    expected = [
        (2, 1, "ok"),
        (1, 0, "missing_curated"),
        (0, 1, "missing_raw"),
        *[(0, 0, "missing_both")] * 32,
    ]
    tables = {
        "raw_objects": matching_objects + ignored_objects,
        "lake_files": map(make_curated_file, curated_paths),
    }
    return tables, [
        (date(2025, 1, 1) + timedelta(offset), *row)
        for offset, row in enumerate(expected)
    ]


def dimension_integrity():
    dimension_rows = [location(), location("idle"), location("idle", city="Zed")]
    return {
        FACT: [make_reading(), *[make_reading(0, "Alder")] * 2],
        "dim_location": dimension_rows,
    }, [
        ("duplicate_key", "idle", 2, 0),
        ("orphan_fact", "Alder", 0, 2),
        ("unused_dimension", "idle", 2, 0),
    ]


def reconcile_load():
    staged = [
        make_reading(0, ingested_at=at(1)),
        make_reading(0, ingested_at=None, temperature_c=1.0),
        make_reading(1),
        make_reading(1, wind_speed_kmh=5.5),
        make_reading(2, humidity_pct=101),
        make_reading(24),
    ]
    published = [make_reading(0), make_reading(0), make_reading(1), make_reading(2)]
    return {FACT: published, READINGS: staged}, [
        (DAY, 1, 0, 1, 1),
        (day(1), 0, 1, 0, 0),
    ]


def raw_fact_coverage():
    raw_objects = [
        make_raw_object(
            "a", document(hourly([0, 0, 3, 2], precipitation=[0, 0, 0, -1]))
        ),
        make_raw_object("a", document(hourly([0, 1])), bucket_name="other"),
    ]
    return {
        "raw_objects": raw_objects,
        FACT: [make_reading(hour) for hour in (0, 0, 1, 2, 3.5, 24)],
    }, [
        (None, DAY, 3, 1, 2),
        (None, day(1), 0, 0, 1),
        ("main", DAY, 2, 1, 3),
        ("other", DAY, 2, 0, 2),
    ]


def raw_schema_drift():
    raw_objects = [
        make_raw_object("dotted", '{"hourly.time": [1], "hourly": {"time": [1]}}'),
        make_raw_object(
            "long",
            f'{{"hourly": {{"{LONG_NAME}": null}}, "_name": true}}',
            last_modified=at(1),
        ),
    ]
    return {"raw_objects": raw_objects}, [
        ("main", "_name", "boolean", 1, at(1), at(1)),
        ("main", "hourly", "object", 2, at(0), at(1)),
        ("main", f"hourly.{LONG_NAME}", "null", 1, at(1), at(1)),
        ("main", "hourly.time", "array", 1, at(0), at(0)),
    ]


def _make_long_name_and_injection_objects() -> list[dict]:
    # The second object is deliberately malformed JSON: it closes an array and opens another.
    return [
        make_raw_object("long", f'{{"{LONG_NAME}": 1, {document()[1:]}'),
        make_raw_object("reopened", f'{{}}],"_enclosed":[{document()}'),
    ]


def normalize_hourly():
    expected_values = (
        "alder",
        "Alder",
        "AA",
        -10,
        20,
        at(0),
        20,
        60,
        0,
        2,
        5,
        at(24),
        "mild",
    )
    return {"raw_objects": _make_long_name_and_injection_objects()}, [
        ("main", "raw/weather/long.json", 0, *expected_values)
    ]


def raw_schema_violations():
    return {"raw_objects": _make_long_name_and_injection_objects()}, [
        ("main", "raw/weather/reopened.json", ["_ingestion", "hourly"])
    ]


def missing_hour_gaps():
    fact_rows = [make_reading(hour) for hour in (0, 0, 2.5, 3, 22, 26)]
    return {FACT: [*fact_rows, make_reading(1, "birch")]}, [
        ("alder", at(1), at(1), 1),
        ("alder", at(4), at(21), 18),
        ("alder", at(23), at(25), 3),
    ]


def refetch_plan():
    missing_hours = {JANUARY, 23, 24, 25}
    fact_rows = [
        make_reading(hour + 0.5)
        for hour in range(JANUARY - 1, FEBRUARY)
        if hour not in missing_hours
    ]
    fact_rows += [make_reading(hour, "whole") for hour in range(JANUARY, FEBRUARY)] + [
        make_reading(0),
        make_reading(0, "unlisted"),
    ]
    return {FACT: fact_rows, "locations": map(location, ["alder", "new", "whole"])}, [
        ("alder", day(-14), day(-14), 1),
        ("alder", DAY, day(1), 3),
        ("new", day(-14), day(16), 744),
    ]


def column_profile():
    null_measures = {"humidity_pct": None, "weather_code": None}
    rows = [
        make_reading(temperature_c=temperature, **null_measures)
        for temperature in (1.0, 1.0, 2.0, 8.0)
    ]
    return {
        READINGS: [
            *rows,
            make_reading(temperature_c=None, humidity_pct=None, weather_code=-9),
        ]
    }, [
        ("humidity_pct", 5, 0, 0, None, None, None, None, None),
        ("precipitation_mm", 0, 5, 1, 0, 0, 0, 0, 0),
        ("temperature_c", 1, 4, 3, 1, 8, 3, (34 / 3) ** 0.5, 1.5),
        ("weather_code", 4, 1, 1, -9, -9, -9, None, -9),
        ("wind_speed_kmh", 0, 5, 1, 5, 5, 5, 0, 5),
    ]


def readings_with_location():
    location_attrs = {"city": "é", "state": None}
    rows = [
        *[make_reading(0, **location_attrs)] * 2,
        make_reading(1, city="e\u0301", state=None),
        make_reading(2, city="é"),
    ]
    expected = [(0, False), (0, False), (1, True), (2, True)]
    tables = {
        READINGS: [*rows, make_reading(0, None), make_reading(0, "alder ")],
        "locations": [location(**location_attrs)],
    }
    return tables, [
        ("alder", at(hour), 20, at(240), "é", None, -10, 20, has_mismatch)
        for hour, has_mismatch in expected
    ]


def location_freshness():
    fresh_boundary = at(CLOCK - 24, seconds=-0.999)
    stale_boundary = at(CLOCK - 24, seconds=-1)
    rows = [
        make_reading(1, "fresh", ingested_at=fresh_boundary),
        make_reading(2, "fresh"),
        make_reading(3, "stale", ingested_at=stale_boundary, observed_at=None),
        make_reading(4, "stale", ingested_at=at(CLOCK, microseconds=1)),
        make_reading(5, "never", ingested_at=None),
    ]
    return {READINGS: rows, "locations": map(location, ["fresh", "never", "stale"])}, [
        ("fresh", fresh_boundary, at(2), 86_400, "fresh"),
        ("never", None, None, None, "never"),
        ("stale", stale_boundary, None, 86_401, "stale"),
    ]


def arrival_delay_profile():
    arrivals = [
        (0, at(23.9)),
        (0, at(99)),
        (1, at(-1)),
        (22, at(24)),
        (23, at(47)),
        (5, None),
    ]
    rows = [
        make_reading(hour, ingested_at=ingested_at) for hour, ingested_at in arrivals
    ]
    return {READINGS: rows}, [(-1, 1, 0.25), (0, 1, 0.5), (1, 2, 1)]


def skew_top_keys():
    location_ids = ["z", "z", "z", None, None, "b", "b", "c", "a", "B"]
    top_key_counts = [("z", 3), ("b", 2), (None, 2), ("B", 1), ("a", 1)]
    expected = [
        (rank, location_id, count, count / 10, count * 0.6)
        for rank, (location_id, count) in enumerate(top_key_counts, 1)
    ]
    return {
        READINGS: [make_reading(0, location_id) for location_id in location_ids]
    }, expected


def hot_key_totals():
    rows = [
        make_reading(0),
        make_reading(0),
        make_reading(0.5, temperature_c=-1.0, ingested_at=at(1)),
        make_reading(1, temperature_c=None),
    ]
    null_key_row = make_reading(
        0, None, observed_at=None, ingested_at=None, temperature_c=None
    )
    return {READINGS: [*rows, null_key_row]}, [
        (None, 1, 0, 0, None, None, None),
        ("alder", 4, 3, 2, -1, 20, 13),
    ]


def approx_hot_keys():
    rows = [make_reading(0, f"place {i}", city=None) for i in range(196)] + [
        make_reading(0, "hot", city="Hot")
    ] * 4
    return {READINGS: rows}, [
        ("city", "Hot", 4),
        ("location_id", "hot", 4),
        ("state", "AA", 200),
    ]


def daily_location_summary():
    fact_rows = [
        *[
            make_reading(
                1,
                temperature_c=10.0,
                precipitation_mm=0.5,
                humidity_pct=30,
                weather_code=1,
            )
        ]
        * 2,
        make_reading(5, weather_code=61, wind_speed_kmh=9.0),
        make_reading(23, precipitation_mm=1.0),
        make_reading(24),
    ]
    return {FACT: fact_rows}, [
        ("alder", DAY, 3, 10, 20, 50 / 3, 50, 1.5, 9, at(5), 61),
        ("alder", day(1), 1, 20, 20, 20, 60, 0, 5, at(24), 2),
    ]


def state_city_rollup():
    fact_rows = [
        make_reading(0),
        make_reading(0),
        make_reading(FEBRUARY - 1, temperature_c=14.0, precipitation_mm=2.0),
    ]
    fact_rows += [
        make_reading(0, "nameless", temperature_c=8.0),
        make_reading(0, "unlisted", temperature_c=2.0),
    ]
    return {
        FACT: fact_rows,
        "locations": [location(), location("nameless", city=None)],
    }, [
        ("2025-01", "all", None, None, 3, 4, 11, 2),
        ("2025-01", "city", None, None, 1, 1, 2, 0),
        ("2025-01", "city", "AA", None, 1, 1, 8, 0),
        ("2025-01", "city", "AA", "Alder", 1, 2, 17, 2),
        ("2025-01", "state", None, None, 1, 1, 2, 0),
        ("2025-01", "state", "AA", None, 2, 3, 14, 2),
    ]


def band_hours_by_month():
    temperatures = [
        (0, 14.99),
        (0, 14.99),
        (1, 15.0),
        (FEBRUARY - 1, 24.99),
        (FEBRUARY, 25.0),
    ]
    fact_rows = [
        make_reading(hour, temperature_c=temperature)
        for hour, temperature in temperatures
    ]
    return {FACT: fact_rows}, [("alder", 2025, 1, 1, 2, 0), ("alder", 2025, 2, 0, 0, 1)]


def wettest_locations_per_day():
    fact_rows = [
        make_reading(hour, precipitation_mm=rain_mm)
        for hour, rain_mm in [(0, 0.7), (0, 0.7), (1, 0.35), (24, 0.04)]
    ]
    fact_rows += [
        make_reading(0, location_id, precipitation_mm=1.0) for location_id in "edcbZ"
    ]
    expected_ties = [
        (DAY, rank, location_id, None, 1.0)
        for rank, location_id in enumerate("Zbcd", 2)
    ]
    return {FACT: fact_rows, "locations": [location()]}, [
        (DAY, 1, "alder", "Alder", 1.1),
        *expected_ties,
    ]


def rolling_day_weather():
    observations = [
        (0, 10.0, 0.1),
        (0, 10.0, 0.1),
        (23, 20.0, 0.2),
        (24, 30.0, 0.0),
        (47, 26.0, 0.0),
    ]
    return {
        FACT: [
            make_reading(hour, temperature_c=temperature, precipitation_mm=rain_mm)
            for hour, temperature, rain_mm in observations
        ]
    }, [
        ("alder", at(0), 1, 10, 0.1, None),
        ("alder", at(23), 2, 15, 0.3, None),
        ("alder", at(24), 2, 25, 0.2, 20),
        ("alder", at(47), 2, 28, 0, 6),
    ]


def hot_spells():
    hot_hours_by_day = {15: 6, 16: 7, 17: 6, 18: 5, 19: 6, 20: 6, 22: 6}
    fact_rows = [
        make_reading(24 * day_offset + hour, temperature_c=25.0 + hour)
        for day_offset in hot_hours_by_day
        for hour in range(hot_hours_by_day[day_offset])
    ]
    return {
        FACT: [*fact_rows, *fact_rows, make_reading(24 * 18 + 9, temperature_c=24.99)]
    }, [("alder", day(15), day(17), 3, 19, 31)]


def fill_missing_hours():
    fact_rows = [
        *[make_reading(22, temperature_c=14.0, wind_speed_kmh=11.0, weather_code=61)]
        * 2,
        make_reading(28),
        make_reading(35),
    ]
    interpolated_rows = [
        ("alder", at(22 + step), 14.0 + step, 11.0 - step, 61, None, True)
        for step in range(1, 6)
    ]
    observed_rows = [("alder", at(hour), 20, 5, 2, 0, False) for hour in (28, 35)]
    return {FACT: fact_rows}, [
        ("alder", at(22), 14, 11, 61, 0, False),
        *interpolated_rows,
        *observed_rows,
    ]


def dimension_history():
    cities = [(1, "A"), (1, None), (2, "A"), (2.5, "a"), (3, None), (4, None), (5, "A")]
    rows = [
        make_reading(0, ingested_at=at(hour), city=city) for hour, city in cities
    ] + [make_reading(0, ingested_at=None)]
    versions = [
        ("A", at(1), at(2.5), 2),
        ("a", at(2.5), at(3), 1),
        (None, at(3), at(5), 2),
        ("A", at(5), None, 1),
    ]
    return {READINGS: rows}, [
        ("alder", version, city, "AA", -10, 20, *rest)
        for version, (city, *rest) in enumerate(versions, 1)
    ]


def fact_as_of():
    cutoff = at(FEBRUARY)
    after_cutoff = at(FEBRUARY, microseconds=1)
    fetches = [
        (0, cutoff, 1.0),
        (0, cutoff, 2.0),
        (0, after_cutoff, 1.0),
        (1, at(5), 3.0),
        (1, after_cutoff, 4.0),
        (1, at(999), 3.0),
    ]
    fetches += [(2, after_cutoff, 5.0), (3, None, 6.0)]
    return {
        READINGS: [
            make_reading(hour, ingested_at=ingested_at, temperature_c=temperature)
            for hour, ingested_at, temperature in fetches
        ]
    }, [
        ("alder", at(0), 2, 60, 0, 2, 5, cutoff, True),
        ("alder", at(1), 3, 60, 0, 2, 5, at(5), False),
    ]


def hour_of_day_profile():
    fact_rows = [
        make_reading(3 + 24 * day_offset, temperature_c=temperature)
        for day_offset, temperature in enumerate([10.0, 40.0])
    ]
    fact_rows += [
        *[make_reading(51, precipitation_mm=0.1)] * 2,
        make_reading(23, "stateless"),
        make_reading(3, "unlisted"),
    ]
    return {
        FACT: fact_rows,
        "locations": [location(), location("stateless", state=None)],
    }, [
        (None, 23, 1, 20, 20, 20, 0),
        ("AA", 3, 3, 12.0, 20.0, 36.0, 1 / 3),
    ]


EXAMPLES = {name: example for name, example in globals().items() if name in QUERIES}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request) -> Iterator[dict[str, Future]]:
    """Run the queries for all selected tests concurrently, since each query uses only one core."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    snapshot_dirs = {name: tmp_path_factory.mktemp(name) for name in query_names}

    def run_query(name: str) -> list[tuple]:
        for table_name, rows in EXAMPLES[name]()[0].items():
            add_file(snapshot_dirs[name], table_name, rows)
        return collect_rows(QUERIES[name](spark, str(snapshot_dirs[name])))

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    assert_close(results[name].result(), EXAMPLES[name]()[1])
