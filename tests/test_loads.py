"""The daily job, backfills and incremental loads, including recovery from mid-run failures."""

from pathlib import Path
from unittest.mock import patch

import pytest

from rainshed.errors import CheckFailed, DaysFailed, QualityGateError
from rainshed.jobs import backfill as backfill_module
from rainshed.jobs.backfill import backfill, backfill_ledger
from rainshed.jobs.catalog import default_database_name
from rainshed.jobs.daily import load_period, run_day, run_stage, unserved_table
from rainshed.jobs.incremental import IncrementalLoad
from rainshed.sources import storage
from tests.builders import (
    DAY,
    at,
    day,
    document,
    hourly,
    location,
    response,
    make_raw_object,
    write_file,
)
from tests.comparing import read_data_files, collect_rows, collect_values


@pytest.fixture
def locations(table):
    return table("locations", [location()])


def make_flaky_stage(*errors: BaseException):
    """Return a stage that raises each error in turn and then succeeds."""
    remaining = list(errors)

    def stage(*_):
        if remaining:
            raise remaining.pop(0)
        return "done"

    return stage


def test_stage_is_retried_twice():
    assert (
        run_stage(
            "flaky",
            make_flaky_stage(OSError(), QualityGateError({})),
            retries=2,
            pause_seconds=0,
        )
        == "done"
    )
    with pytest.raises(OSError, match="third"):
        run_stage(
            "broken",
            make_flaky_stage(OSError(), OSError(), OSError("third")),
            retries=2,
            pause_seconds=0,
        )


def test_daily_job_curates_all_raw_data_and_counts_run_date_rows(
    table, locations, lake
):
    write_file(
        Path(lake.raw_path, "older/weather.json"), document(hourly([-24, 0]), "birch")
    )
    responses_df = table(
        "api_responses", [response(1, hourly([0, 1])), response(2, offset=1)]
    )
    assert (
        run_day(
            responses_df,
            locations,
            lake,
            default_database_name(lake),
            DAY,
            pause_seconds=0,
        )
        == 3
    )
    assert collect_values(lake.curated.fact.read(), "day") == [14, 15, 15, 15]


def test_daily_job_fails_when_run_date_has_no_raw_document(table, locations, lake):
    write_file(
        Path(
            lake.raw_path, "period=2025-01-15_2025-01-16/location_id=alder/weather.json"
        ),
        document(),
    )
    with pytest.raises(CheckFailed, match="no raw document"):
        run_day(
            table("api_responses", []),
            locations,
            lake,
            default_database_name(lake),
            DAY,
            pause_seconds=0,
        )
    assert not Path(lake.curated.path).exists()


def test_daily_job_fails_when_run_date_has_no_partition(spark, table, locations, lake):
    responses_df = table("api_responses", [response(1, hourly([24]))])
    with pytest.raises(CheckFailed, match="no data file"):
        run_day(
            responses_df,
            locations,
            lake,
            default_database_name(lake),
            DAY,
            pause_seconds=0,
        )
    assert not spark.catalog.databaseExists(default_database_name(lake))


def test_daily_job_is_idempotent_after_interruption_at_any_stage(
    table, locations, lake
):
    job_args = (
        table("api_responses", [response(1, hourly([0, 1]))]),
        locations,
        lake,
        default_database_name(lake),
        DAY,
    )

    def exit_after(last_stage: str):
        def run(name, *stage_args):
            run_stage(name, *stage_args)
            if name == last_stage:
                raise SystemExit

        return run

    for name in (
        "land",
        "check locations",
        "check raw",
        "curate",
        "check curated",
        "count",
    ):
        with patch("rainshed.jobs.daily.run_stage", exit_after(name)), pytest.raises(
            SystemExit
        ):
            run_day(*job_args, pause_seconds=0)
    assert run_day(*job_args, pause_seconds=0) == 2
    assert (
        len(read_data_files(lake.raw_path))
        == len(read_data_files(lake.curated.fact.path))
        == 1
    )
    assert collect_values(lake.curated.dimension.read(), "location_id") == ["alder"]


def test_unserved_location_is_reported_and_fails_run_only_if_all_locations_required(
    table, lake
):
    source_dfs = table("api_responses", [response(1)]), table(
        "locations", [location(), location("birch")]
    )
    with pytest.raises(CheckFailed, match="1 listed locations"):
        run_day(
            *source_dfs,
            lake,
            default_database_name(lake),
            DAY,
            retries=0,
            require_all_locations=True
        )
    with pytest.raises(CheckFailed, match="1 listed locations"):
        load_period(
            *source_dfs,
            lake,
            default_database_name(lake),
            DAY,
            DAY,
            require_all_locations=True
        )
    assert (
        len(read_data_files(lake.raw_path)) == 1
        and not Path(lake.curated.path).exists()
    )

    assert collect_values(
        load_period(*source_dfs, lake, default_database_name(lake), DAY, DAY), "city"
    ) == ["Alder"]
    assert collect_rows(
        unserved_table(lake, DAY, DAY).read(), "location_id", "reason"
    ) == [("birch", "not_called")]


def test_backfill_validates_days_independently_and_resumes_after_interruption(
    table, locations, lake, monkeypatch
):
    responses = [
        response(1, hourly([0, 0, 1, 24])),
        response(2, hourly([24], precipitation=[-1]), offset=1),
        response(3, hourly([]), offset=2),
        response(4, offset=4),
    ]
    job_args = (table("api_responses", responses), locations, lake, DAY, day(4))
    original_write_objects = backfill_module.write_objects

    def interrupt_second_pass(documents_df, root):
        monkeypatch.setattr(
            backfill_module, "write_objects", make_flaky_stage(SystemExit())
        )
        original_write_objects(documents_df, root)

    monkeypatch.setattr(backfill_module, "write_objects", interrupt_second_pass)
    with pytest.raises(SystemExit):
        backfill(*job_args, days_per_pass=3)
    first_pass_files = read_data_files(lake.curated.fact.path)
    monkeypatch.undo()

    assert collect_rows(backfill(*job_args)) == [
        (day(0), "published", 1, 4, 0, 2),
        (day(1), "rejected", 1, 1, 1, 0),
        (day(2), "empty", 1, 0, 0, 0),
        (day(3), "no_raw", 0, 0, 0, 0),
        (day(4), "published", 1, 1, 0, 1),
    ]
    assert (
        first_pass_files
        and first_pass_files.items() < read_data_files(lake.curated.fact.path).items()
    )
    assert collect_values(lake.curated.fact.read(), "observed_at") == [
        at(0),
        at(1),
        at(days=4),
    ]
    assert collect_values(lake.curated.dimension.read(), "location_id") == ["alder"]
    assert len(read_data_files(lake.raw_path)) == 4


def test_backfill_isolates_failing_day_and_reruns_only_that_day(table, locations, lake):
    job_args = (
        table("api_responses", [response(n, offset=n) for n in range(3)]),
        locations,
        lake,
        DAY,
        day(2),
    )
    original_load_days = backfill_module._load_days
    attempts = []

    def flaky_load_days(*args):
        attempts.append(list(args[-1]))
        if day(1) in args[-1] and len(attempts) < 5:
            raise OSError("made to fail for this test")
        return original_load_days(*args)

    with patch.object(backfill_module, "_load_days", flaky_load_days):
        with pytest.raises(DaysFailed, match="2025-01-16"):
            backfill(*job_args)
        ledger_rows = collect_rows(backfill_ledger(lake).read(), "run_date", "status")
        assert ledger_rows == [(DAY, "published"), (day(2), "published")]
        assert collect_values(lake.curated.fact.read(), "day") == [15, 17]
        assert collect_values(backfill(*job_args), "status") == ["published"] * 3
    assert attempts[4:] == [[day(1)]]


def test_backfill_retries_failed_days_only_when_requested(table, locations, lake):
    assert collect_values(
        backfill(table("api_responses", []), locations, lake, DAY, DAY), "status"
    ) == ["no_raw"]
    job_args = (table("api_responses", [response(1)]), locations, lake, DAY, DAY)
    assert collect_values(backfill(*job_args), "status") == ["no_raw"]
    assert collect_values(backfill(*job_args, retry_failed=True), "status") == [
        "published"
    ]


def test_incremental_load_is_idempotent_after_failure_at_last_step(
    table, lake, monkeypatch
):
    first_object = make_raw_object(
        "a", document(hourly([0, 1]), fetched=5), last_modified=at(0)
    )
    older_fetch = hourly([1, 2, 3], temperature_2m=[9, 9, None])
    documents_df = table(
        "raw_objects",
        [
            first_object,
            make_raw_object("b", document(older_fetch, fetched=4), last_modified=at(2)),
        ],
    )
    load = IncrementalLoad(lake)
    load.run(documents_df, modified_before=at(1))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(storage, "write_text", make_flaky_stage(InterruptedError()))
        load.run(documents_df)

    assert load.run(documents_df) == 2
    assert collect_rows(load.history()) == [(1, 1, 0, 2, 2, 2), (2, 1, 1, 2, 1, 3)]
    assert collect_rows(load.fact.read(), "observed_at", "temperature_c") == [
        (at(0), 20),
        (at(1), 20),
        (at(2), 9),
    ]


def test_incremental_load_from_folder_processes_new_and_modified_files(lake):
    load = IncrementalLoad(lake)
    write_file(Path(lake.raw_path, "kept/weather.json"), document(hourly([0])))
    write_file(Path(lake.raw_path, "replaced/weather.json"), document(hourly([24])))
    load.run_on_folder(lake.raw_path)
    write_file(
        Path(lake.raw_path, "replaced/weather.json"),
        document(hourly([24], temperature_2m=[9]), fetched=2),
    )
    load.run_on_folder(lake.raw_path)

    assert collect_rows(load.history(), "run_no", "document_count", "new_keys") == [
        (1, 2, 2),
        (2, 1, 0),
    ]
    assert collect_rows(lake.curated.fact.read(), "observed_at", "temperature_c") == [
        (at(0), 20),
        (at(24), 9),
    ]
