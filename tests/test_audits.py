"""Tests for object, file listing and distribution audits. The notifications and their objects are synthetic."""

import pandas as pd
import pytest

from rainshed.audits import queries
from rainshed.audits.distribution import estimate_distinct_keys
from rainshed.audits.listing import (
    find_expired_files,
    report_fragmentation,
    check_scan_budget,
)
from rainshed.audits.objects import read_notified_files, validate_notifications
from rainshed.model import KEY
from rainshed.sources.objects import write_objects
from tests.builders import (
    DAY,
    READINGS,
    add_file,
    at,
    day,
    make_notification,
    make_raw_object,
)
from tests.comparing import collect_rows
from tests.odd_rows import make_edge_case_readings

MIB = 1 << 20


def test_notification_validation_stops_at_first_violation(table):
    objects = [
        make_raw_object("a b+é", "17"),
        make_raw_object("broken", "{}x"),
        make_raw_object("elsewhere", "{}", bucket_name="other"),
    ]
    valid_key = "raw%2Fweather/a+b%2B%C3%A9.json"
    uri = "s3://main/raw/weather/a b+é.json"
    events = [
        *[make_notification(1, valid_key, valid_key)] * 2,
        make_notification(2, valid_key, "raw/weather/broken.json", "curated/a.json"),
        make_notification(3, "raw/weather/elsewhere.json", valid_key),
        make_notification(4, valid_key, "raw/weather/a.JSON"),
        make_notification(5, None),
        make_notification(6, records=[None]),
        make_notification(7, records=None),
        make_notification(8),
    ]
    assert collect_rows(
        validate_notifications(
            table("storage_events", events), table("raw_objects", objects)
        )
    ) == [
        (1, "ok", None, [uri, uri]),
        (2, "bad_json", 1, [uri]),
        (3, "missing_object", 0, []),
        (4, "bad_key", 1, [uri]),
        (5, "bad_record", 0, []),
        (6, "bad_record", 0, []),
        (7, "ok", None, []),
        (8, "ok", None, []),
    ]


def test_notified_files_are_read_by_object_key(table, tmp_path):
    objects = [
        make_raw_object("a b%", "17"),
        make_raw_object("cut", "{"),
        make_raw_object("cut.json/inner", "1"),
        make_raw_object("unannounced", "{}"),
    ]
    write_objects(table("raw_objects", objects), str(tmp_path))
    names = ["a+b%25", "cut", "cut.json/inner", "gone", "../weather/a+b%25"]
    events_df = table(
        "storage_events",
        [
            make_notification(n, f"raw/weather/{name}.json")
            for n, name in enumerate(names)
        ],
    )
    files_df = read_notified_files(events_df, {"main": str(tmp_path)})
    assert files_df.count() == 3
    statuses = [
        status
        for _, status in collect_rows(
            validate_notifications(events_df, files_df), "event_id", "status"
        )
    ]
    assert statuses == ["ok", "bad_json", "ok", "missing_object", "missing_object"]


def listed(key: str, size_bytes: int = 1, hours_old: float = 0) -> dict:
    return {
        "object_key": key,
        "size_bytes": size_bytes,
        "last_modified": at(-hours_old),
    }


def test_size_limits_are_inclusive(table):
    month_prefix = "curated/fact_weather_hourly/year=2025/month=1"
    sizes = {
        "15/a": 99 * MIB,
        "15/b": MIB,
        "16/a": 128 * MIB,
        "16/b": 1,
        "16/_hidden": 5,
    }
    listing_df = table(
        "lake_files",
        [
            listed(f"{month_prefix}/day={name}.parquet", size)
            for name, size in sizes.items()
        ],
    )
    assert collect_rows(
        report_fragmentation(listing_df),
        "partition_date",
        "small_file_count",
        "needs_compaction",
    ) == [
        (DAY, 0, True),
        (day(1), 1, False),
    ]
    allowed_by_scope = {
        "2025-01-15": True,
        "2025-01-16": False,
        "2025-01": False,
        "all": False,
    }
    assert (
        dict(collect_rows(check_scan_budget(listing_df), "scope", "allowed"))
        == allowed_by_scope
    )


def test_only_temporary_files_expire(table):
    files = [
        listed("curated/a/_temporary/0/part", hours_old=9 * 24),
        listed("curated/a/part", hours_old=900 * 24),
        listed("query-results/due", hours_old=7 * 24),
        listed("query-results/recent", hours_old=7 * 24 - 0.01),
    ]
    assert collect_rows(
        find_expired_files(table("lake_files", files), at()), "kind", "age_days"
    ) == [
        ("abandoned_write", 9),
        ("query_result", 7),
    ]


@pytest.fixture(params=["given", "odd"])
def snapshot(request, spark, medium_snapshot, tmp_path) -> str:
    if request.param == "given":
        return medium_snapshot
    add_file(tmp_path, READINGS, make_edge_case_readings())
    return str(tmp_path)


def test_approx_distinct_counts_are_within_five_percent(spark, snapshot):
    keys_pdf = pd.read_parquet(
        f"{snapshot}/{READINGS}.parquet", columns=list(KEY)
    ).dropna()
    keys_by_scope = {"all": keys_pdf} | {
        str(date): pdf
        for date, pdf in keys_pdf.groupby(keys_pdf["observed_at"].dt.date)
    }

    def approx_count(count: int):
        return pytest.approx(count, rel=0.05, abs=2)

    assert collect_rows(queries.approx_distinct_keys(spark, snapshot)) == [
        (
            scope,
            len(pdf),
            approx_count(pdf["location_id"].nunique()),
            approx_count(len(pdf.drop_duplicates())),
        )
        for scope, pdf in sorted(keys_by_scope.items())
    ]


def test_empty_input_has_zero_distinct_keys(table):
    assert collect_rows(estimate_distinct_keys(table(READINGS, []))) == [
        ("all", 0, 0, 0)
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, snapshot):
    readings_pdf = pd.read_parquet(f"{snapshot}/{READINGS}.parquet")
    measures = ["temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]
    melted_pdf = readings_pdf.melt("observed_at", measures).dropna()
    groups = dict(
        list(
            melted_pdf.groupby([melted_pdf["observed_at"].dt.date, "variable"])["value"]
        )
    )

    actual = collect_rows(queries.approx_measure_quantiles(spark, snapshot))
    assert [row[:3] for row in actual] == [
        (*group_key, len(values)) for group_key, values in groups.items()
    ]
    for date, measure, count, *quantiles in actual:
        values = groups[date, measure]
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert (values == quantile).any()
            assert (values < quantile).sum() <= (probability + 0.01) * count + 1
            assert (values <= quantile).sum() >= (probability - 0.01) * count - 1
