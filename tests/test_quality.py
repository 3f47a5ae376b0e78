import random

from rainshed.audits.staged import apply_rule_table
from rainshed.jobs.quarantine import split_readings
from rainshed.operators.latest import latest_readings
from rainshed.operators.quality import (
    GATE_RULES,
    QualityRule,
    filter_invalid_rows,
    measure_quality,
    filter_valid_rows,
)
from tests.builders import READINGS, at, make_reading
from tests.comparing import collect_rows, collect_values


def test_bounds_are_inclusive_and_columns_without_rules_are_ignored(table):
    rows = [
        make_reading(humidity_pct=0, weather_code=0, wind_speed_kmh=0.0),
        make_reading(humidity_pct=100, weather_code=99, precipitation_mm=-0.0),
        make_reading(temperature_c=-999.0, ingested_at=None, city=None, latitude=400.0),
    ]
    assert len(collect_rows(filter_valid_rows(table(READINGS, rows)))) == len(rows)


def test_all_failed_rules_are_listed_and_nulls_fail_only_null_checks(table):
    rows = [
        make_reading(
            humidity_pct=101,
            weather_code=100,
            precipitation_mm=-0.1,
            wind_speed_kmh=-1.0,
        ),
        make_reading(location_id=None, humidity_pct=None),
    ]
    assert collect_values(
        filter_invalid_rows(table(READINGS, rows)), "failed_rules"
    ) == [
        ["code_range", "humidity_range", "negative_precipitation", "negative_wind"],
        ["null_humidity_pct", "null_location_id"],
    ]


def test_quality_gate_supports_custom_rules(table):
    rules = (
        *GATE_RULES,
        QualityRule("temperature_range", "temperature_c", minimum=-90, maximum=60),
    )
    df = table(READINGS, [make_reading(temperature_c=-999.0), make_reading()])
    assert collect_values(filter_invalid_rows(df, rules), "failed_rules") == [
        ["temperature_range"]
    ]


def test_duplicate_key_detection_is_exact_and_null_safe(table):
    distinct_rows = [
        make_reading(),
        make_reading(0.5),
        make_reading(24),
        make_reading(0, "Alder"),
        make_reading(observed_at=at(microseconds=1)),
    ]
    null_key_rows = [
        make_reading(0, None),
        make_reading(observed_at=None),
        make_reading(0, None, observed_at=None),
    ]
    assert collect_rows(
        measure_quality(table(READINGS, distinct_rows + 3 * null_key_rows))
    ) == [(14, 9, 6, False)]


def test_quality_gate_allows_duplicates_but_rejects_empty_batch(table):
    assert collect_rows(
        measure_quality(table(READINGS, [make_reading(), make_reading()]))
    ) == [(2, 0, 1, True)]
    assert collect_rows(measure_quality(table(READINGS, []))) == [(0, 0, 0, False)]


def test_deduplication_keeps_latest_reading_and_breaks_ties_deterministically(table):
    rows = [
        make_reading(0, ingested_at=None, temperature_c=40.0),
        make_reading(0, ingested_at=at(1), temperature_c=30.0),
        make_reading(0, ingested_at=at(2), temperature_c=None),
        make_reading(0, ingested_at=at(2), temperature_c=10.0, city="Zed"),
        make_reading(0, ingested_at=at(2), temperature_c=10.0, city="Árbol"),
        *[make_reading(0, None)] * 2,
    ]
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        latest_df = latest_readings(table(READINGS, rows))
        assert collect_rows(latest_df, "location_id", "temperature_c", "city") == [
            (None, 20.0, "Alder"),
            ("alder", 10.0, "Árbol"),
        ]


def test_split_accepts_or_quarantines_each_row_and_rerun_overwrites_both_outputs(
    table, lake
):
    accepted_df, quarantined_df = split_readings(
        table(READINGS, [make_reading(), *[make_reading(1, humidity_pct=-1)] * 2]), lake
    )
    assert (
        collect_values(accepted_df, "observed_at"),
        collect_values(quarantined_df, "observed_at"),
    ) == ([at(0)], [at(1), at(1)])

    accepted_df, quarantined_df = split_readings(
        table(READINGS, [make_reading(2)]), lake
    )
    assert (
        collect_values(accepted_df, "observed_at"),
        collect_values(quarantined_df, "observed_at"),
    ) == ([at(2)], [])


def test_rule_table_handles_unknown_columns_and_missing_bounds(table):
    readings = [
        make_reading(0, "alder", humidity_pct=None),
        make_reading(0, "birch", humidity_pct=90),
        make_reading(0, None),
    ]
    rules = [
        {
            "rule_name": "a dry",
            "column_name": "humidity_pct",
            "is_required": True,
            "max_value": 50.0,
        },
        {"rule_name": "b open", "column_name": "humidity_pct", "is_required": False},
        {
            "rule_name": "c exact",
            "column_name": "latitude",
            "is_required": True,
            "min_value": -10.0,
        },
        {"rule_name": "d unknown", "column_name": "Latitude", "is_required": True},
    ]
    assert collect_rows(
        apply_rule_table(table(READINGS, readings), table("quality_rules", rules))
    ) == [
        ("a dry", "humidity_pct", True, 1, 2, 2),
        ("b open", "humidity_pct", True, 0, 0, 0),
        ("c exact", "latitude", True, 0, 0, 0),
        ("d unknown", "Latitude", False, None, None, None),
    ]
