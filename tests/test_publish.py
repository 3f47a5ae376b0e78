"""Tests for writes to tables that already contain data."""

import csv
import io
from collections import Counter
from pathlib import Path

import pytest

from rainshed.analytics.reports import store_daily_summary
from rainshed.errors import CheckFailed
from rainshed.functions.weather import with_fact_columns
from rainshed.jobs.compaction import compact, compact_fact
from rainshed.jobs.export import export_csv, read_export
from rainshed.jobs.new_measure import backfill_measure
from rainshed.jobs.publish import (
    merge_newer,
    overwrite_days,
    publish_version,
    upsert_latest,
    upsert_locations,
)
from rainshed.model import DAY_PARTS
from rainshed.sources.stored_table import StoredTable
from rainshed.sources.versioned_table import VersionedTable
from tests.builders import (
    FACT,
    READINGS,
    at,
    day,
    document,
    hourly,
    location,
    make_reading,
    make_raw_object,
)
from tests.comparing import read_data_files, collect_rows, collect_values


def read_day_partition_files(fact: StoredTable, day_of_month: int) -> dict[str, bytes]:
    return read_data_files(f"{fact.path}/year=2025/month=1/day={day_of_month}")


@pytest.fixture
def fact(table, lake) -> StoredTable:
    """Create a fact table with four readings on the 15th and a duplicated reading on the 16th, one file per row."""
    rows = [
        make_reading(0),
        make_reading(1),
        make_reading(2, ingested_at=None),
        make_reading(0, "birch"),
        *[make_reading(24)] * 2,
    ]
    writer = with_fact_columns(table(FACT, rows)).write.option("maxRecordsPerFile", 1)
    writer.partitionBy(*DAY_PARTS).parquet(lake.curated.fact.path)
    return lake.curated.fact


def test_overwrite_fully_replaces_only_affected_partitions(table, fact):
    unaffected_files = read_day_partition_files(fact, 16)
    overwrite_days(
        fact,
        table(
            READINGS,
            [make_reading(5, ingested_at=at(6)), make_reading(25, humidity_pct=None)],
        ),
    )
    assert collect_values(fact.read(), "observed_at") == [at(5), at(24), at(24)]
    assert read_day_partition_files(fact, 16) == unaffected_files


def test_merge_applies_only_strictly_newer_readings_and_is_idempotent(table, fact):
    unaffected_files = read_day_partition_files(fact, 16)
    ingestion_times = {0: at(days=10), 1: at(days=11), 2: at(days=1), 3: None}
    batch_df = table(
        READINGS,
        [
            make_reading(hour, temperature_c=30.0, ingested_at=ts)
            for hour, ts in ingestion_times.items()
        ],
    )

    assert collect_rows(
        merge_newer(fact, batch_df),
        "location_id",
        "observed_at",
        "temperature_c",
        "action",
    ) == [
        ("alder", at(0), 20, "kept"),
        ("alder", at(1), 30, "updated"),
        ("alder", at(2), 30, "updated"),
        ("alder", at(3), 30, "inserted"),
        ("alder", at(24), 20, "kept"),
        ("birch", at(0), 20, "kept"),
    ]
    merged_rows = collect_rows(fact.read())
    assert set(collect_values(merge_newer(fact, batch_df), "action")) == {"kept"}
    assert collect_rows(fact.read()) == merged_rows
    assert read_day_partition_files(fact, 16) == unaffected_files


@pytest.mark.parametrize("upsert", [merge_newer, upsert_latest])
def test_upsert_rewrites_only_partitions_with_updates(table, fact, upsert):
    files_before = read_data_files(fact.path)
    new_and_stale_df = table(
        READINGS,
        [
            make_reading(7),
            make_reading(0, "cedar"),
            make_reading(24, ingested_at=at(25)),
            make_reading(1),
        ],
    )
    upsert(fact, new_and_stale_df)
    files_after = read_data_files(fact.path)
    assert (
        files_before.items() < files_after.items()
        and len(files_after) == len(files_before) + 1
    )

    upsert(fact, new_and_stale_df)
    assert read_data_files(fact.path) == files_after

    day_15_files = read_day_partition_files(fact, 15)
    upsert(
        fact,
        table(
            READINGS,
            [
                make_reading(8),
                make_reading(24, temperature_c=1.0, ingested_at=at(days=20)),
            ],
        ),
    )
    assert day_15_files.items() < read_day_partition_files(fact, 15).items()
    assert collect_rows(
        fact.read().filter("day = 16"), "temperature_c", "temperature_band"
    ) == [(1, "cold")]


def test_upsert_gives_same_result_when_batch_is_too_large_to_broadcast(
    table, fact, monkeypatch
):
    monkeypatch.setattr("rainshed.jobs.upsert.fits_broadcast", lambda _: False)
    upsert_latest(
        fact,
        table(
            READINGS,
            [
                make_reading(0, temperature_c=21.0),
                make_reading(1, temperature_c=19.0),
                make_reading(3),
            ],
        ),
    )
    assert collect_values(fact.read(), "temperature_c") == [20] * 6 + [21]


def test_backfill_rewrites_only_affected_partitions_and_persists_across_upserts(
    table, lake, fact
):
    documents = [
        make_raw_object(
            "old", document(hourly([0, 1, 2], cloud_cover=[1, 2, 3]), fetched=1)
        ),
        make_raw_object(
            "new",
            document(
                {
                    "time": hourly([0, 1, 2, 9])["time"],
                    "cloud_cover": ["70.9", None, 1e12, 5],
                },
                fetched=2,
            ),
        ),
        make_raw_object(
            "tied", document(hourly([0, 24], cloud_cover=[150]), fetched=2)
        ),
        make_raw_object("cut", document(hourly([24], cloud_cover=[4]))[:-1]),
    ]
    unaffected_files = read_day_partition_files(fact, 16)
    documents = table("raw_objects", documents)
    assert backfill_measure(lake.curated, documents, "cloud_cover") == ["2025/1/15"]
    assert backfill_measure(lake.curated, documents, "cloud_cover") == []
    assert read_day_partition_files(fact, 16) == unaffected_files

    upsert_latest(
        lake.curated.fact, table(READINGS, [make_reading(1, ingested_at=at(days=30))])
    )
    overwrite_days(lake.curated.fact, table(READINGS, [make_reading(48)]))
    actual = collect_rows(
        lake.curated.fact.read(), "location_id", "observed_at", "cloud_cover"
    )
    assert [value for *_, value in actual] == [150, 2, 3, None, None, None, None]
    with pytest.raises(ValueError):
        backfill_measure(lake.curated, documents, "weather_code")


def test_versions_share_unchanged_partitions_and_can_be_restored(
    table, lake, monkeypatch
):
    versions = lake.curated.fact_versions
    assert (
        publish_version(versions, table(READINGS, [make_reading(0), make_reading(24)]))
        == 1
    )
    v1_df = versions.read()
    v1_files = read_data_files(versions.layout.path)
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(VersionedTable, "_commit", None)
        publish_version(versions, table(READINGS, [make_reading(5)]))

    assert (
        publish_version(
            versions, table(READINGS, [make_reading(25), make_reading(48)]), "bad"
        )
        == 2
    )
    assert publish_version(versions, table(READINGS, [])) == 3
    assert versions.restore(1) == 4
    assert [
        collect_values(versions.read(version), "observed_at") for version in (2, 3)
    ] == [[at(0), at(25), at(48)]] * 2
    assert collect_rows(versions.read()) == collect_rows(v1_df) and collect_values(
        v1_df, "day"
    ) == [15, 16]
    files_after = read_data_files(versions.layout.path)
    assert (
        v1_files.items() < files_after.items()
        and sum("day=15" in path for path in files_after) == 2
    )
    assert collect_rows(versions.history(), "version_no", "note")[1::2] == [
        (2, "bad"),
        (4, "restores version 1"),
    ]
    with pytest.raises(ValueError, match="no version 9"):
        versions.restore(9)


def test_csv_export_round_trips_and_is_idempotent(spark, table, tmp_path):
    edge_case_strings = [
        "",
        None,
        " a ",
        'say "hi", ok',
        '"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "é",
        "e\u0301",
        "#x",
        "null",
        "\t",
    ]
    locations = [
        location(f"p{i}", city=text, state=text, latitude=0.1 + 0.2)
        for i, text in enumerate(edge_case_strings)
    ]
    overrides = {
        "temperature_c": 1.2345678901234567e-9,
        "ingested_at": at(microseconds=1),
    }
    rows = [make_reading(0, loc["location_id"], **overrides) | loc for loc in locations]
    null_fields = dict.fromkeys(
        ["city", "state", "latitude", "longitude", "ingested_at"]
    )
    rows += [
        make_reading(17 * 24 - 1, "", **null_fields),
        make_reading(17 * 24, "", **null_fields),
    ]
    for _ in range(2):
        export_csv(table(FACT, rows * 2), table("locations", locations), str(tmp_path))

    assert collect_rows(read_export(spark, str(tmp_path))) == collect_rows(
        table(READINGS, rows)
    )
    files = read_data_files(tmp_path)
    assert {str(Path(path).parent) for path in files} == {
        "year=2025/month=1",
        "year=2025/month=2",
    }
    parsed_rows = [
        row
        for content in files.values()
        for row in csv.DictReader(io.StringIO(content.decode(), newline=""))
    ]
    assert sorted(row["city"] for row in parsed_rows) == sorted(
        row["city"] or "" for row in rows
    )


def test_daily_summary_rerun_overwrites_existing_rows(table, lake):
    store_daily_summary(table(FACT, [make_reading(0), make_reading(24)]), lake)
    summary_df = store_daily_summary(
        table(FACT, [make_reading(0), make_reading(1)]), lake
    )
    assert collect_rows(summary_df, "observed_date", "hour_count") == [(day(0), 2)]


def test_dimension_upsert_keeps_one_current_row_per_location(table, lake):
    dimension = lake.curated.dimension
    existing_rows = [
        location("idle"),
        location("idle", city="Zed"),
        location("moved"),
        location("same", state=None),
    ]
    dimension.append(table("dim_location", existing_rows))
    readings = [
        make_reading(0, "moved", ingested_at=at(1), city="Zed"),
        make_reading(0, "moved", ingested_at=at(2), city=None),
        make_reading(0, "same", ingested_at=None, state=None),
        make_reading(0, "new", humidity_pct=None),
        make_reading(0, None),
    ]
    result_df = upsert_locations(dimension, table(READINGS, readings))
    assert collect_rows(result_df, "location_id", "city", "action") == [
        ("idle", "Zed", "unchanged"),
        ("moved", None, "updated"),
        ("new", "Alder", "inserted"),
        ("same", "Alder", "unchanged"),
    ]
    assert collect_rows(dimension.read()) == collect_rows(result_df.drop("action"))


def test_compaction_preserves_rows_and_skips_compacted_partitions(fact):
    rows_before = collect_rows(fact.read())
    assert collect_rows(compact_fact(fact)) == [
        (day(0), 4, 1, 4, 2, 20),
        (day(1), 2, 1, 2, 1, 20),
    ]
    assert collect_rows(fact.read()) == rows_before

    compacted_files = read_data_files(fact.path)
    compact(fact)
    assert read_data_files(fact.path) == compacted_files


def test_large_partition_is_compacted_into_multiple_files(table, lake):
    fact = lake.curated.fact
    df = with_fact_columns(
        table(
            FACT,
            [make_reading(hour, f"place {n}") for hour in range(24) for n in range(8)],
        )
    )
    df.write.option("maxRecordsPerFile", 16).partitionBy(*DAY_PARTS).parquet(fact.path)
    partition_bytes = sum(map(len, read_data_files(fact.path).values()))

    compact(fact, target_bytes=partition_bytes // 3 + 1)
    assert Counter(Path(path).parent.name for path in read_data_files(fact.path)) == {
        "day=15": 3
    }
    assert collect_rows(fact.read()) == collect_rows(df)


def test_compaction_keeps_original_files_on_row_count_mismatch(fact, monkeypatch):
    files_before = read_data_files(fact.path)
    monkeypatch.setattr(
        StoredTable, "read_partitions", lambda self, _: self.read().distinct()
    )
    with pytest.raises(CheckFailed, match="row counts"):
        compact(fact)
    assert read_data_files(fact.path) == files_before


def test_compaction_interrupted_between_passes_resumes_on_rerun(fact, monkeypatch):
    rows_before = collect_rows(fact.read())
    original_rewrite = StoredTable.rewrite

    def rewrite_then_interrupt(*args, **kwargs):
        original_rewrite(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "rewrite", rewrite_then_interrupt)
        compact(fact, files_per_pass=1)
    assert collect_values(compact(fact), "file_count") in ([1, 2], [1, 4])
    assert (
        len(read_data_files(fact.path)) == 2
        and collect_rows(fact.read()) == rows_before
    )
