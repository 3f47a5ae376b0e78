"""End-to-end CLI tests that run commands in sequence against a synthetic lake, as an operator would."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rainshed.cli import build_parser, main
from rainshed.jobs.catalog import default_database_name
from tests.builders import (
    FACT,
    READINGS,
    add_file,
    at,
    document,
    hourly,
    location,
    make_notification,
    make_reading,
    response,
    write_file,
)
from tests.comparing import read_data_files, collect_rows, collect_values


@pytest.fixture
def run(lake, tmp_path, capsys):
    """Provide a CLI runner that expands uppercase placeholders, checks the exit code and returns stdout."""
    snapshot = tmp_path / "snapshot"
    add_file(snapshot, "locations", [location()])
    add_file(snapshot, "api_responses", [response(1), response(2, offset=1)])
    add_file(snapshot, READINGS, [make_reading(1, "birch")])
    add_file(snapshot, FACT, [make_reading(0), make_reading(0)])
    placeholders = {
        "SNAPSHOT": str(snapshot),
        "LAKE": lake.root,
        "RAW": lake.raw_path,
        "CURATED": lake.curated.path,
        "QUALITY": lake.curated.quality_path,
        "DATABASE": default_database_name(lake),
        "OUTPUT": str(tmp_path / "output"),
    }

    def run_command(command: str, status: int = 0) -> str:
        assert main([placeholders.get(arg, arg) for arg in command.split()]) == status
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "land --snapshot a",
        "land --snapshot a --lake b --bucket c",
        "land --snapshot a --lake b --start-date 2025-02-30",
        "backfill --snapshot a --lake b --start-date 2025-01-01 --end-date 2025-01-02 --retry",
        "query no_such_query --snapshot a",
    ],
)
def test_invalid_arguments_are_rejected(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


def test_pipeline_runs_end_to_end(run, lake):
    assert json.loads(
        run("land --snapshot SNAPSHOT --lake LAKE --start-date 2025-01-15")
    ) == {"document_count": 1}
    report = run(
        "curate --JOB_NAME nightly --RAW_PATH RAW --curated-path CURATED --quality-path QUALITY --verbose"
    )
    assert json.loads(report)["output_row_count"] == 1

    run("publish --snapshot SNAPSHOT --lake LAKE")
    run("compact --lake LAKE")
    assert collect_rows(lake.curated.fact.read(), "location_id", "observed_at") == [
        ("alder", at(0)),
        ("birch", at(1)),
    ]
    assert collect_values(lake.curated.dimension.read(), "location_id") == [
        "alder",
        "birch",
    ]
    assert "year=2025/month=1/day=15" in run("register --lake LAKE --database DATABASE")


def test_quality_gate_fails_curate_but_not_lenient_commands(run, lake, caplog):
    write_file(
        Path(lake.raw_path, "damp.json"),
        document(hourly([0, 1], relative_humidity_2m=[50, 150])),
    )
    run("curate --raw-path RAW --curated-path CURATED --quality-path QUALITY", status=1)
    assert "'invalid_count': 1" in caplog.text and not Path(lake.curated.path).exists()

    assert "damp.json" in run("curate-partially --lake LAKE")
    run("load-new --lake LAKE")
    assert collect_values(lake.curated.fact.read(), "humidity_pct") == [50]


def test_scheduled_loads_run_against_same_lake(run):
    path_args = "--snapshot SNAPSHOT --lake LAKE"
    assert "published" in run(
        f"backfill {path_args} --start-date 2025-01-15 --end-date 2025-01-15"
    )
    assert (
        json.loads(run(f"daily {path_args} --database DATABASE --day 2025-01-16"))[
            "row_count"
        ]
        == 1
    )
    assert "Alder" in run(
        f"load-period {path_args} --database DATABASE --start-date 2025-01-15 --end-date 2025-01-15"
    )


def test_sql_script_runs_on_empty_lake(run, tmp_path):
    write_file(
        tmp_path / "output",
        "SELECT count(*) FROM ${DATABASE}.fact_weather_hourly WHERE day = ${DAY}",
    )
    assert "WHERE day = 15" in run(
        "sql OUTPUT --lake LAKE --database DATABASE --day 2025-01-15"
    )


def test_sql_command_has_no_scan_budget_by_default():
    assert build_parser().parse_args(["sql", "--lake", "a"]).budget_bytes is None


def test_validate_add_measure_query_and_export_workflow(run, lake, tmp_path):
    write_file(
        Path(lake.raw_path, "sound.json"),
        document(hourly([1], dew_point=[12.5]), "birch"),
    )
    write_file(Path(lake.raw_path, "cut.json"), "{")
    assert "cut.json" in run("validate --lake LAKE")
    add_file(
        tmp_path / "snapshot",
        "storage_events",
        [make_notification(1, "raw/weather/cut.json")],
    )
    assert "bad_json" in run(
        "validate-events --snapshot SNAPSHOT --lake LAKE --bucket main"
    )
    run("publish --snapshot SNAPSHOT --lake LAKE")
    run("register --lake LAKE --database DATABASE")
    assert json.loads(run("add-measure dew_point --type double --lake LAKE")) == {
        "rewritten_days": ["2025/1/15"]
    }
    assert "12.5" in run(
        "ask SELECT(dew_point)FROM`fact_weather_hourly` --lake LAKE --database DATABASE"
    )
    run("export --lake LAKE --output OUTPUT")
    assert b"birch,Alder,AA" in b"".join(read_data_files(tmp_path / "output").values())


def test_published_version_can_be_rolled_back(run):
    assert "first" in run(
        "publish-version --snapshot SNAPSHOT --lake LAKE --note first"
    )
    assert "restores version 0" in run("restore-version 0 --lake LAKE")
    assert "2025-01-15" in run(
        "show-version 1 --lake LAKE"
    ) and "2025-01-15" not in run("show-version --lake LAKE")


def test_query_command_writes_full_result(run, tmp_path):
    run("query duplicate_key_check --snapshot SNAPSHOT --output OUTPUT")
    assert pq.read_table(tmp_path / "output")["occurrences"].to_pylist() == [2]


def test_stream_command_processes_available_data(run):
    assert "birch" in run("stream current_conditions --snapshot SNAPSHOT --lake LAKE")


def test_compare_files_rerun_overwrites_both_layouts(run, tmp_path):
    run("compare-files --snapshot SNAPSHOT --output OUTPUT")
    before = read_data_files(tmp_path / "output")
    assert "write_seconds" in run("compare-files --snapshot SNAPSHOT --output OUTPUT")
    assert not before.keys() & read_data_files(tmp_path / "output").keys()
