"""Streaming tests. Input is split across two runs, with the commit log cleared in between to replay the last batch."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from rainshed.model import KEY, OBSERVATION_COLUMNS
from rainshed.operators.quality import filter_valid_rows
from rainshed.sources.snapshot import read_table
from rainshed.streaming import equivalent_sql
from rainshed.streaming.queries import stream_dedup_keys
from rainshed.streaming.snapshot_jobs import STREAMS
from tests.builders import (
    FACT,
    READINGS,
    add_file,
    make_arrow_table,
    at,
    document,
    hourly,
    location,
    make_notification,
    make_reading,
    make_raw_object,
)
from tests.comparing import (
    assert_matches_sql,
    read_data_files,
    collect_rows,
    collect_values,
)
from tests.odd_rows import (
    make_edge_case_fact,
    make_edge_case_locations,
    make_edge_case_readings,
)

type Arrivals = dict[str, list[dict]]


@pytest.fixture
def streamed(lake, tmp_path) -> Callable[[str, Arrivals, Arrivals], DataFrame]:
    snapshot_dir = tmp_path / "snapshot"

    def process_batch(name: str, batch: Arrivals) -> DataFrame:
        for table_name, rows in batch.items():
            add_file(snapshot_dir, table_name, rows)
        return STREAMS[name](lake, str(snapshot_dir)).catch_up()

    def run_with_restart(name: str, first: Arrivals, second: Arrivals) -> DataFrame:
        process_batch(name, first)
        commits = list(Path(lake.root).glob("checkpoints/*/commits/*"))
        assert commits
        for commit in commits:
            commit.unlink()
        return process_batch(name, second)

    return run_with_restart


def test_each_object_has_exactly_one_validation_result(streamed):
    first = [make_raw_object("a", "null"), make_raw_object("b", "[1,]")]
    second = [make_raw_object("c", None, object_key="raw/weather/c.txt")]
    result_df = streamed(
        "validate_objects", {"raw_objects": first}, {"raw_objects": second}
    )
    assert [row[2] for row in collect_rows(result_df)] == ["ok", "bad_json", "bad_key"]


def test_upsert_keeps_latest_reading_regardless_of_arrival_order(spark, streamed, lake):
    first = [
        make_raw_object(
            "a", document(hourly([0, 1, 2], temperature_2m=[1, 1, None]), fetched=5)
        ),
        make_raw_object("b", "{"),
    ]
    second = [
        make_raw_object(
            "older", document(hourly([0, 24], temperature_2m=[2, 2]), fetched=4)
        ),
        make_raw_object("newer", document(hourly([1], temperature_2m=[0]), fetched=6)),
    ]
    fact_df = streamed("curate_upsert", {"raw_objects": first}, {"raw_objects": second})
    assert collect_rows(fact_df, "observed_at", "temperature_c") == [
        (at(0), 1),
        (at(1), 0),
        (at(24), 2),
    ]
    assert collect_values(
        spark.read.parquet(lake.path("quarantine/rows")), "observed_at"
    ) == [at(2)]
    assert collect_values(
        spark.read.parquet(lake.path("quarantine/documents")), "body"
    ) == ["{"]


def test_objects_and_notifications_match_in_either_order_and_across_midnight(streamed):
    def make_event(event_id: int, name: str, delay_seconds: float) -> dict:
        return make_notification(
            event_id, f"raw/weather/{name}.json", sent_at=at(seconds=delay_seconds - 10)
        )

    early, late, unmatched = (
        make_raw_object(name, "{}", last_modified=at(seconds=-10))
        for name in ("a b", "late", "silent")
    )
    first = {"raw_objects": [early], "storage_events": [make_event(1, "late", 0)]}
    events = [
        make_event(1, "late", 0),
        make_event(2, "a+b", 300),
        make_event(3, "a%20b", 20),
    ]
    out_of_window_events = [
        make_event(4, "silent", -0.001),
        make_event(5, "silent", 300.001),
    ]
    second = {
        "raw_objects": [late, unmatched],
        "storage_events": events + out_of_window_events,
    }
    matches_df = streamed("match_notifications", first, second)
    assert [row[2:] for row in collect_rows(matches_df)] == [
        (2, at(seconds=10)),
        (1, at(seconds=-10)),
        (0, None),
    ]


def test_deduplication_emits_only_first_valid_reading_per_key(streamed):
    first = [
        make_reading(0, temperature_c=1.0),
        make_reading(0, temperature_c=1.0),
        make_reading(1, humidity_pct=None),
    ]
    second = [
        make_reading(hour, temperature_c=2.0, ingested_at=at(days=99))
        for hour in (-1_000, 0, 1)
    ]
    deduplicated_df = streamed("dedup_keys", {READINGS: first}, {READINGS: second})
    assert collect_rows(deduplicated_df, "observed_at", "temperature_c") == [
        (at(-1_000), 2),
        (at(0), 1),
        (at(1), 2),
    ]


def test_deduplication_emits_one_reading_for_every_valid_snapshot_key(
    spark, small_snapshot
):
    valid_rows = set(
        collect_rows(
            filter_valid_rows(read_table(spark, small_snapshot, READINGS)),
            *OBSERVATION_COLUMNS,
        )
    )
    deduplicated_rows = collect_rows(stream_dedup_keys(spark, small_snapshot))
    assert valid_rows.issuperset(deduplicated_rows)
    assert [row[: len(KEY)] for row in deduplicated_rows] == sorted(
        {row[: len(KEY)] for row in valid_rows}
    )


@pytest.mark.parametrize("name", ["quality_history", "current_conditions"])
def test_reading_aggregates_are_independent_of_batch_boundaries(streamed, name):
    rows = make_edge_case_readings()
    result_df = streamed(name, {READINGS: rows[:-3]}, {READINGS: rows[-3:]})
    sql = getattr(equivalent_sql, f"STREAM_{name.upper()}")
    assert_matches_sql(result_df, sql, {READINGS: make_arrow_table(READINGS, rows)})


@pytest.mark.parametrize("name", ["sliding_windows", "rain_spells"])
def test_late_data_is_included_and_deduplicated_across_batches(streamed, name):
    rows = make_edge_case_fact()
    result_df = streamed(
        name,
        {FACT: rows[::2], "locations": make_edge_case_locations()},
        {FACT: rows[1::2]},
    )
    tables = {
        FACT: make_arrow_table(FACT, rows),
        "locations": make_arrow_table("locations", make_edge_case_locations()),
    }
    assert_matches_sql(
        result_df, getattr(equivalent_sql, f"STREAM_{name.upper()}"), tables
    )


def make_bulk_readings() -> list[dict]:
    return [
        make_reading(hour, f"place {i}", precipitation_mm=1.0)
        for i in range(400)
        for hour in (1, 5, 9)
    ]


@pytest.mark.parametrize(
    ("name", "first", "second", "rewritten_partitions"),
    [
        (
            "dedup_keys",
            {READINGS: make_bulk_readings()},
            {READINGS: [make_reading(2, "place 7")]},
            0,
        ),
        (
            "current_conditions",
            {READINGS: make_bulk_readings()},
            {READINGS: [make_reading(10, "place 7")]},
            1,
        ),
        (
            "rain_spells",
            {FACT: make_bulk_readings()},
            {FACT: [make_reading(3, "place 7", precipitation_mm=1.0)]},
            0,
        ),
        (
            "sliding_windows",
            {
                FACT: [*make_bulk_readings(), make_reading(240, "place 7")],
                "locations": [location("place 7")],
            },
            {FACT: [make_reading(23, "place 7")]},
            1,
        ),
        (
            "match_notifications",
            {
                "raw_objects": [make_raw_object(str(i), "{}") for i in range(400)],
                "storage_events": [],
            },
            {"storage_events": [make_notification(1, "raw/weather/7.json")]},
            0,
        ),
    ],
)
def test_single_row_batch_shuffles_and_rewrites_only_data_for_its_key(
    lake, tmp_path, shuffled_rows, name, first, second, rewritten_partitions
):
    files, shuffle_counts = [], []
    for batch in (first, second):
        for table_name, rows in batch.items():
            add_file(tmp_path / "snapshot", table_name, rows)
        STREAMS[name](lake, str(tmp_path / "snapshot")).catch_up()
        files.append(
            {path for path in read_data_files(lake.root) if path.endswith(".parquet")}
        )
        shuffle_counts.append(shuffled_rows())
    assert files[1] - files[0]
    assert (
        len({Path(path).parent for path in files[0] - files[1]}) == rewritten_partitions
    )
    assert 0 < shuffle_counts[1] - shuffle_counts[0] < 100


def test_running_stream_processes_new_files(lake, tmp_path):
    add_file(tmp_path, "raw_objects", [make_raw_object("a", "{}")])
    job = STREAMS["validate_objects"](lake, str(tmp_path))
    [query] = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(tmp_path, "raw_objects", [make_raw_object("b", "{")])
        # Call twice: the first call may return after a trigger that listed the source just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(job.result(), "verdict") == ["bad_json", "ok"]
