"""Tests for parsing and auditing raw documents. The documents are synthetic, and most are deliberately malformed."""

import json

from rainshed.audits.raw import (
    audit_extracts,
    build_field_inventory,
    find_schema_violations,
)
from rainshed.operators.documents import normalize
from tests.builders import at, document, hourly, make_raw_object
from tests.comparing import collect_rows


def collect_normalized_rows(table, body: str, *columns: str) -> list[tuple]:
    normalized_df = normalize(table("raw_objects", [make_raw_object("a", body)]))
    return [row[1:] for row in collect_rows(normalized_df, "hour_index", *columns)]


def test_hourly_arrays_explode_into_rows_with_ingestion_metadata(table):
    body = json.loads(document(hourly([0, 1], temperature_2m=[10.5, 30]))) | {
        "latitude": 55.0,
        "extra": [1],
    }
    columns = (
        "location_id",
        "latitude",
        "observed_at",
        "temperature_c",
        "ingested_at",
        "temperature_band",
    )
    assert collect_normalized_rows(table, json.dumps(body, indent=2), *columns) == [
        ("alder", -10.0, at(0), 10.5, at(24), "cold"),
        ("alder", -10.0, at(1), 30.0, at(24), "hot"),
    ]


def test_integer_cast_truncates_fractions_and_nulls_invalid_values(table):
    raw_values = [
        70.9,
        "72",
        "70.9",
        -0.5,
        1e12,
        float("nan"),
        "1e999",
        "damp",
        True,
        [1],
        {"a": 1},
        None,
        "",
    ]
    body = document(hourly(range(len(raw_values)), relative_humidity_2m=raw_values))
    assert collect_normalized_rows(table, body, "humidity_pct") == [
        (70,),
        (72,),
        (70,),
        (0,),
        *[(None,)] * 9,
    ]


def test_non_finite_and_invalid_doubles_become_null(table):
    body = document(
        hourly(range(3), temperature_2m=[float("nan"), "1e999", 1.5]),
        latitude="12.5",
        longitude="east",
    )
    assert collect_normalized_rows(
        table, body, "temperature_c", "latitude", "longitude"
    ) == [
        (None, 12.5, None),
        (None, 12.5, None),
        (1.5, 12.5, None),
    ]


def test_short_arrays_are_padded(table):
    body = document(hourly([0], precipitation=[0.5, 1.5], weather_code=[]))
    assert collect_normalized_rows(
        table, body, "observed_at", "precipitation_mm", "weather_code"
    ) == [
        (at(0), 0.5, None),
        (None, 1.5, None),
    ]


def test_rows_are_kept_when_ingestion_metadata_is_missing_or_malformed(table):
    for metadata in (
        {},
        {"_ingestion": "alder"},
        {"_ingestion": [{"location_id": "alder"}]},
    ):
        body = json.dumps(metadata | {"hourly": hourly()})
        assert collect_normalized_rows(
            table, body, "location_id", "observed_at", "ingested_at"
        ) == [(None, at(), None)]


def test_documents_with_missing_fields_yield_no_rows_and_are_reported(table):
    top_level_fields = ["_ingestion", "hourly"]
    cases = {
        "binary": (None, top_level_fields),
        "cut": (document()[:-1], top_level_fields),
        "doubled": (document() + document(), top_level_fields),
        "in_list": (f"[{document()}]", top_level_fields),
        "hourly_is_list": (document([hourly()]), ["hourly"]),
        "hourly_is_text": (document(""), ["hourly"]),
        "null_array": (document(hourly(weather_code=None)), ["hourly.weather_code"]),
        "mistyped": (
            document(hourly(time={"a": [1]}, precipitation=0)),
            ["hourly.precipitation", "hourly.time"],
        ),
        "renamed": (
            document().replace("wind_speed", "Wind_speed"),
            ["hourly.wind_speed_10m"],
        ),
    }
    valid_empty_object = make_raw_object("no_hours", document(hourly([])))
    documents_df = table(
        "raw_objects",
        [
            valid_empty_object,
            *(make_raw_object(name, body) for name, (body, _) in cases.items()),
        ],
    )
    assert normalize(documents_df).isEmpty()
    assert dict(
        collect_rows(
            find_schema_violations(documents_df), "object_key", "missing_fields"
        )
    ) == {
        f"raw/weather/{name}.json": missing_fields
        for name, (_, missing_fields) in cases.items()
    }


def test_field_inventory_distinguishes_json_types(table):
    mixed_type_body = {
        "hourly": {"time": "17", "Time": 17, 'a"b': None},
        "flag": False,
        "units": {"deep": 1},
        "": "{",
    }
    documents = [
        make_raw_object("a", json.dumps(mixed_type_body)),
        make_raw_object(
            "b", '{"hourly": [], "flag": 1, "flag": true}', last_modified=at(5)
        ),
        make_raw_object("c", '[{"ignored": 1}]'),
        make_raw_object("d", '{"ignored": 1} and more'),
    ]
    inventory_df = build_field_inventory(table("raw_objects", documents))
    assert collect_rows(
        inventory_df,
        "field_path",
        "json_type",
        "document_count",
        "first_seen",
        "last_seen",
    ) == [
        ("", "string", 1, at(), at()),
        ("flag", "boolean", 2, at(), at(5)),
        ("hourly", "array", 1, at(5), at(5)),
        ("hourly", "object", 1, at(), at()),
        ("hourly.Time", "number", 1, at(), at()),
        ('hourly.a"b', "null", 1, at(), at()),
        ("hourly.time", "string", 1, at(), at()),
        ("units", "object", 1, at(), at()),
    ]


def test_audit_checks_object_key_and_array_lengths_against_ingestion_metadata(table):
    period = {"start_date": "2025-01-15", "end_date": "2025-01-15"}
    documents = [
        make_raw_object(
            "a_copy", document(hourly(range(24), precipitation=[None]), **period)
        ),
        make_raw_object(
            "b_reversed", document(start_date="2025-01-16", end_date="2025-01-15")
        ),
        make_raw_object("c_empty", ""),
        make_raw_object(
            "period=2025-01-15_2025-01-15/location_id=alder/weather",
            document(hourly(range(24)), **period),
        ),
    ]
    assert [
        row[2:] for row in collect_rows(audit_extracts(table("raw_objects", documents)))
    ] == [
        (False, 24, 1, 24, False),
        (False, None, 1, 1, False),
        (False, None, 0, 0, False),
        (True, 24, 24, 24, True),
    ]
