"""The landing job, raw audits and file validation. Responses and files are synthetic, some deliberately invalid."""

import json
from pathlib import Path

import pytest

from rainshed.audits.raw import (
    count_outcomes_by_attempt,
    count_outcomes_by_period,
    unserved_locations,
)
from rainshed.jobs import file_validation
from rainshed.jobs.file_validation import FileValidation
from rainshed.jobs.landing import land
from tests.builders import DAY, at, day, hourly, location, response, write_file
from tests.comparing import read_data_files, collect_rows, collect_values

KEY = "raw/weather/period=2025-01-15_2025-01-15/location_id=alder/weather.json"
INVALID_RESPONSES = [
    response(11, http_status=None, body=None),
    response(12, http_status=500),
    response(13, body='{"hourly": {'),
    response(14, body='{"daily": {"hourly": 1}}'),
    response(15, body='{"hourly": {}, "_ingestion": null}'),
    response(16, location_id="Alder"),
    response(18, body='{"hourly": {}}],"_enclosed":[{"hourly": {}}'),
]


@pytest.fixture
def locations(table):
    return table("locations", [location(city="São Amieiro ", state=None)])


def test_land_adds_metadata_to_latest_response_and_preserves_payload(
    table, locations, lake
):
    payload = (
        ' {"latitude": 1.10, "big": 123456789012345678901234567890, "hourly": null}'
    )
    responses = [
        response(3, fetched_at=at(1)),
        response(1),
        *[response(2, body=payload)] * 2,
    ]
    landed_df = land(table("api_responses", responses), locations, lake.root)

    assert collect_rows(landed_df, "object_key", "latitude", "hour_count") == [
        (KEY, -10.0, None)
    ]
    text = read_data_files(lake.root)[KEY].decode("utf-8")
    assert text.endswith(payload[2:])
    assert json.loads(text)["_ingestion"] == location(
        city="São Amieiro ", state=None
    ) | {
        "source": "weather_archive",
        "start_date": "2025-01-15",
        "end_date": "2025-01-15",
        "fetched_at": "2025-01-16T00:00:00.000000+00:00",
    }


def test_rerun_overwrites_only_keys_with_valid_responses(table, locations, lake):
    land(
        table("api_responses", [response(1), response(2, offset=1)]),
        locations,
        lake.root,
    )
    before = read_data_files(lake.root)

    revised = response(3, hourly([24, 25]), offset=1)
    landed_df = land(
        table("api_responses", [*INVALID_RESPONSES, revised]), locations, lake.root
    )
    after = read_data_files(lake.root)
    assert collect_rows(landed_df, "start_date", "hour_count") == [(day(1), 2)]
    assert after.keys() == before.keys()
    assert [key for key in after if after[key] == before[key]] == [KEY]


def test_outcome_counts_deduplicate_log_rows_and_classify_each_call_once(table):
    responses_df = table(
        "api_responses",
        2 * [*INVALID_RESPONSES, response(17, location_id="birch", attempt=2, body="")],
    )
    assert collect_rows(count_outcomes_by_period(responses_df)) == [
        (DAY, DAY, 2, 1, 1, 3, 1, 3, 1)
    ]
    assert collect_rows(
        count_outcomes_by_attempt(responses_df), "attempt", "call_count", "ok_share"
    ) == [(1, 7, 2 / 7), (2, 1, 0)]


def test_document_path_matches_object_key_with_special_characters(table, lake):
    ids = ["50%", "a%2Fb", "x.json", "a+b c"]
    responses_df = table(
        "api_responses",
        [response(index, location_id=name) for index, name in enumerate(ids)],
    )
    keys = collect_values(
        land(responses_df, table("locations", map(location, ids)), lake.root),
        "object_key",
    )
    assert (
        sorted(read_data_files(lake.root))
        == keys
        == sorted(KEY.replace("alder", name) for name in ids)
    )


def test_unserved_locations_are_reported_with_reason(table):
    def make_response(
        response_id: int, location_id: str, arrays: object = None, **overrides
    ) -> dict:
        return response(response_id, arrays, location_id=location_id, **overrides)

    responses = [
        *INVALID_RESPONSES * 2,
        make_response(21, "emptied"),
        make_response(22, "emptied", hourly([])),
        make_response(23, "emptied", http_status=503, fetched_at=at(99)),
        make_response(24, "mistyped", hourly(precipitation=0)),
        make_response(25, "ragged", hourly([], weather_code=[None])),
        make_response(26, "ragged", http_status=None, body=None),
        make_response(27, "ragged", offset=1),
    ]
    names = ["alder", "emptied", "mistyped", "ragged"]
    source_dfs = table("api_responses", responses), table(
        "locations", [location(name, latitude=None) for name in names]
    )
    assert collect_rows(unserved_locations(*source_dfs)) == [
        (DAY, DAY, "alder", "failed", 6, at(24), 200),
        (DAY, DAY, "emptied", "no_rows", 3, at(99), 503),
        (DAY, DAY, "mistyped", "no_rows", 1, at(24), 200),
        *((day(1), day(1), name, "not_called", 0, None, None) for name in names[:3]),
    ]
    assert (
        collect_values(unserved_locations(*source_dfs, (day(5), day(6))), "reason")
        == ["not_called"] * 4
    )


def test_file_validation_records_each_file_version_once(
    spark, table, locations, lake, monkeypatch
):
    validation = FileValidation(spark, lake.root, lake.path("quality", "verdicts"))
    land(
        table("api_responses", [response(1), response(2, offset=1)]),
        locations,
        lake.root,
    )
    extra_files = {
        "raw/cut.json": "{",
        "raw/empty.json": "",
        "raw/.hidden%41.json": "1",
        "notes.txt": "{}",
    }
    for key, text in extra_files.items():
        write_file(Path(lake.root, key), text)
    validation.run()

    land(table("api_responses", [response(3)]), locations, lake.root)
    write_file(Path(lake.root, "raw/cut.json"), "{}")
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(file_validation, "complete_run", None)
        validation.run()
    assert set(collect_values(validation.verdicts(), "pass_no")) == {1}

    assert validation.run() == 2
    assert collect_rows(validation.verdicts()) == [
        (1, "notes.txt", "bad_key"),
        (1, "raw/.hidden%41.json", "ok"),
        (1, "raw/cut.json", "bad_json"),
        (1, "raw/empty.json", "bad_json"),
        (1, KEY, "ok"),
        (1, KEY.replace("-15", "-16"), "ok"),
        (2, "raw/cut.json", "ok"),
        (2, KEY, "ok"),
    ]
