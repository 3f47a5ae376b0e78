"""Tests for the core curation job. The documents are synthetic, and some are deliberately malformed."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id

from rainshed.analytics.reports import build_standard_reports
from rainshed.errors import QualityGateError
from rainshed.jobs.curate import curate, curate_folder
from rainshed.jobs.quarantine import curate_partially, quarantine_tables
from rainshed.sources.lake import BUCKET_SCOPE
from rainshed.sources.stored_table import StoredTable
from tests.builders import DAY, at, document, hourly, make_raw_object, write_file
from tests.comparing import read_data_files, collect_rows, collect_values


def make_january_hourly(city_index: int) -> dict:
    hours = range(31 * 24)
    return hourly(
        (hour - 14 * 24 for hour in hours),
        temperature_2m=[
            (100 + (city_index * 7 + hour * 3) % 200) / 10 for hour in hours
        ],
        precipitation=[(city_index + hour) % 10 / 10 for hour in hours],
    )


def test_month_ingested_twice_is_deduplicated_into_expected_star_schema(lake):
    for city_index, city in enumerate(["Alder", "Birch", "Cedar", "Damson"]):
        for fetch_day in (20, 21):
            body = json.loads(
                document(
                    make_january_hourly(city_index), city.lower(), fetch_day, city=city
                )
            )
            write_file(
                Path(lake.raw_path, f"{fetch_day}/location_id=ignored/{city}.json"),
                json.dumps(body, indent=1),
            )

    report = curate_folder(lake.raw_path, lake.curated).asDict()
    fact_df = lake.curated.fact.read()
    dimension_df = lake.curated.dimension.read()
    expected_counts = {
        "row_count": 5_952,
        "invalid_count": 0,
        "duplicate_count": 2_976,
        "output_row_count": 2_976,
    }
    assert expected_counts.items() <= report.items()
    assert set(collect_values(fact_df, "ingested_at")) == {at(days=21)}
    assert {
        name: collect_rows(df)
        for name, df in build_standard_reports(fact_df, dimension_df, DAY).items()
    } == {
        "temperature_all_periods": [(2_976, 19.85)],
        "temperature_one_day": [(96, 15.3)],
        "city_month_summary": [
            ("Alder", 19.8, 333.6),
            ("Birch", 19.8, 334.0),
            ("Cedar", 19.8, 334.4),
            ("Damson", 19.9, 334.8),
        ],
        "duplicate_key_check": [],
    }

    partition_dirs = sorted(
        str(Path(path).parent) for path in read_data_files(lake.curated.fact.path)
    )
    assert partition_dirs == sorted(
        f"year=2025/month=1/day={day}" for day in range(1, 32)
    )
    assert len(read_data_files(lake.curated.dimension.path)) == 1
    [written_report] = map(
        json.loads, read_data_files(lake.curated.quality_path).values()
    )
    assert written_report.pop("checked_at").endswith("Z")
    assert written_report == report


def test_quality_gate_applies_per_bucket_and_skips_writes_for_failed_buckets(
    table, lake
):
    curated_zone = replace(lake, scope=BUCKET_SCOPE).curated
    two_day_body = document(hourly([0, 24]))
    curate(
        table(
            "raw_objects",
            [
                make_raw_object("a", two_day_body, bucket_name=name)
                for name in ("bad", "good", "void")
            ],
        ),
        curated_zone,
    )
    before = read_data_files(lake.root)

    second_batch = [
        make_raw_object(
            "superseded",
            document(hourly(relative_humidity_2m=[150]), fetched=2),
            bucket_name="bad",
        ),
        make_raw_object("latest", document(fetched=3), bucket_name="bad"),
        make_raw_object(
            "other_place", document(location_id="birch"), bucket_name="good"
        ),
        make_raw_object("cut", two_day_body[:50], bucket_name="good"),
        make_raw_object("no_hours", document(hourly([])), bucket_name="void"),
    ]
    assert collect_rows(curate(table("raw_objects", second_batch), curated_zone)) == [
        ("bad", "rejected", 2, 0, 0, 2, 1, 1, None),
        ("good", "published", 2, 1, 1, 1, 0, 0, 1),
        ("void", "empty", 1, 1, 0, 0, 0, 0, None),
    ]

    changed_paths = {
        path for path, _ in before.items() ^ read_data_files(lake.root).items()
    }
    assert all(
        "bucket_name=good" in path and "day=16" not in path for path in changed_paths
    )
    is_good_bucket = "bucket_name = 'good'"
    assert collect_rows(
        curated_zone.fact.read().filter(is_good_bucket), "day", "location_id"
    ) == [(15, "birch"), (16, "alder")]
    assert collect_values(
        curated_zone.dimension.read().filter(is_good_bucket), "location_id"
    ) == ["birch"]


def test_failed_write_preserves_previous_dimension_and_report(spark, lake, monkeypatch):
    write_file(Path(lake.raw_path, "a.json"), document())
    curate_folder(lake.raw_path, lake.curated)
    before = read_data_files(lake.curated.dimension.path), read_data_files(
        lake.curated.quality_path
    )
    write_file(Path(lake.raw_path, "b.json"), document(location_id="birch"))

    def inject_task_failure(df: DataFrame) -> DataFrame:
        return df.filter(
            assert_true(spark_partition_id() < 0, "made to fail for this test").isNull()
        )

    original_arranged = StoredTable.arranged
    monkeypatch.setattr(
        StoredTable,
        "arranged",
        lambda table, df: inject_task_failure(original_arranged(table, df)),
    )
    with pytest.raises(Exception, match="made to fail"):
        curate_folder(lake.raw_path, lake.curated)
    with pytest.raises(Exception, match="made to fail"):
        lake.curated.write_report(inject_task_failure(spark.range(1)))
    assert (
        read_data_files(lake.curated.dimension.path),
        read_data_files(lake.curated.quality_path),
    ) == before
    assert collect_values(lake.curated.dimension.read(), "location_id") == ["alder"]


def test_empty_folder_raises_quality_gate_error_with_metrics(lake):
    with pytest.raises(QualityGateError) as exc_info:
        curate_folder(lake.raw_path, lake.curated)
    assert (
        exc_info.value.metrics["status"],
        exc_info.value.metrics["document_count"],
    ) == ("empty", 0)
    assert not Path(lake.root).exists()


def test_partial_load_reconciles_row_counts_and_is_idempotent(table, lake):
    documents = [
        make_raw_object(
            "a", document(hourly([0, 1, 1, 2], weather_code=[1, 1, 1, 100]))
        ),
        make_raw_object("b", document(hourly([0], weather_code=[1]))),
        make_raw_object("c", "<html>"),
    ]
    for _ in range(2):
        reconciliation_df = curate_partially(table("raw_objects", documents), lake)

    assert [row[1:] for row in collect_rows(reconciliation_df)] == [
        (4, 1, 2, 1),
        (1, 0, 0, 1),
        (0, 0, 0, 0),
    ]
    assert collect_values(lake.curated.fact.read(), "observed_at") == [at(0), at(1)]
    quarantined_rows_df, quarantined_documents_df = (
        quarantine.read() for quarantine in quarantine_tables(lake)
    )
    assert collect_rows(
        quarantined_rows_df, "object_key", "hour_index", "failed_rules"
    ) == [("raw/weather/a.json", 3, ["code_range"])]
    assert collect_rows(quarantined_documents_df) == [("raw/weather/c.json", "<html>")]
