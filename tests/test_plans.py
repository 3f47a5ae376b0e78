"""Query scan and shuffle costs, and the reports that measure them."""

import re
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rainshed.analytics.reports import compute_mean_temperature
from rainshed.cli import QUERIES
from rainshed.errors import ScanBudgetExceededError
from rainshed.functions.weather import with_fact_columns
from rainshed.model import KEY
from rainshed.operators.days import filter_date_range, filter_day
from rainshed.operators.documents import explode_hourly_rows
from rainshed.operators.quality import filter_valid_rows
from rainshed.plans import queries
from rainshed.plans.physical import formatted_plan
from rainshed.plans.scans import enforce_scan_budget, build_scan_report
from rainshed.plans.tuning import (
    compare_partition_layouts,
    count_by_named_group,
    even_ids_with_group,
    report_join_choices,
)
from rainshed.sources.snapshot import read_documents
from rainshed.sources.stored_table import StoredTable
from tests.builders import (
    DAY,
    FACT,
    READINGS,
    add_file,
    at,
    day,
    location,
    make_reading,
)
from tests.comparing import assert_close, collect_rows
from tests.odd_rows import make_edge_case_fact, make_edge_case_readings


@pytest.fixture
def fact(table, lake) -> StoredTable:
    lake.curated.fact.append(
        with_fact_columns(
            table(FACT, [make_reading(hour, temperature_c=hour) for hour in range(96)])
        )
    )
    return lake.curated.fact


def temperature_column_bytes(fact: StoredTable, partition_glob: str) -> int:
    footers = map(
        pq.read_metadata, Path(fact.path).glob(f"*/*/{partition_glob}/*.parquet")
    )
    column_index = fact.schema.names.index("temperature_c")
    return sum(
        footer.row_group(0).column(column_index).total_compressed_size
        for footer in footers
    )


def test_filter_day_prunes_other_partitions(fact):
    for file in Path(fact.path).glob("*/*/day=1[678]/*.parquet"):
        file.write_bytes(b"made unreadable for this test")
    assert collect_rows(compute_mean_temperature(filter_day(fact.read(), DAY))) == [
        (24, 11.5)
    ]


def test_scan_cost_counts_only_selected_column_chunks_and_partitions(fact):
    two_day_mean_df = compute_mean_temperature(
        filter_date_range(fact.read(), DAY, day(1))
    )
    cost = enforce_scan_budget(two_day_mean_df)
    assert (cost.file_count, cost.scanned_bytes) == (
        2,
        temperature_column_bytes(fact, "day=1[56]"),
    )
    assert (
        enforce_scan_budget(fact.read().groupBy().count(), budget_bytes=0).scanned_bytes
        == 0
    )
    with pytest.raises(ScanBudgetExceededError):
        enforce_scan_budget(two_day_mean_df, cost.scanned_bytes - 1)


def test_scan_cost_includes_subqueries(spark, fact):
    query_df = spark.range(1).select(
        fact.read().selectExpr("avg(temperature_c)").scalar()
    )
    assert enforce_scan_budget(query_df).scanned_bytes == temperature_column_bytes(
        fact, "*"
    )


def test_scan_report_runs_only_queries_within_budget(fact):
    queries_by_name = {
        "all": compute_mean_temperature(fact.read()),
        "day": compute_mean_temperature(filter_day(fact.read(), DAY)),
    }
    report_df = build_scan_report(
        queries_by_name,
        [fact.read()],
        budget_bytes=temperature_column_bytes(fact, "day=15"),
    )
    assert collect_rows(report_df, "query_name", "allowed", "result_rows") == [
        ("all", False, None),
        ("day", True, 1),
    ]


def test_partition_pruning_reduces_scanned_bytes_for_one_day_query(
    spark, small_snapshot
):
    scanned_bytes = dict(
        collect_rows(
            queries.scan_bytes_report(spark, small_snapshot),
            "query_name",
            "scanned_bytes",
        )
    )
    assert len(scanned_bytes) == 4
    assert (
        0
        < scanned_bytes["temperature_one_day"]
        < 0.05 * scanned_bytes["temperature_all_periods"]
    )


def test_plan_timing_report_describes_physical_plan_of_each_step(
    spark, small_snapshot, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    report_df = queries.plan_timing_report(spark, small_snapshot)
    assert collect_rows(
        report_df, "step_no", "join_strategy", "shuffle_count", "broadcast_count"
    ) == [
        (1, None, 0, 0),
        (2, None, 1, 0),
        (3, "SortMergeJoin", 2, 0),
        (4, "BroadcastHashJoin", 0, 1),
    ]
    filter_step, _, sort_merge_step, broadcast_step = report_df.collect()
    assert "GreaterThan(precipitation_mm,0.0)" in filter_step["pushed_filters"]
    assert sort_merge_step["result_rows"] == broadcast_step["result_rows"] > 0


@pytest.mark.parametrize(
    ("threshold", "strategy"), [("-1", "SortMergeJoin"), ("10m", "BroadcastHashJoin")]
)
def test_join_report_includes_join_strategy_and_row_counts(
    spark, tmp_path, setting, threshold, strategy
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    add_file(
        tmp_path, FACT, [make_reading(0), make_reading(0), make_reading(1, "birch")]
    )
    add_file(
        tmp_path,
        READINGS,
        [
            make_reading(0),
            make_reading(0),
            make_reading(0, "Alder"),
            make_reading(0, None),
            make_reading(observed_at=None),
        ],
    )
    add_file(
        tmp_path, "dim_location", [location(), location(city="Zed"), location("idle")]
    )
    add_file(tmp_path, "locations", [])
    report_rows = collect_rows(queries.join_choice_report(spark, str(tmp_path)))
    assert [row[:5] for row in report_rows] == [
        ("fact_dimension", 3, 3, 4, 1),
        ("readings_fact", 5, 3, 4, 3),
        ("readings_locations", 5, 0, 0, 5),
    ]
    assert report_rows[0][5] == report_rows[1][5] == strategy and all(
        row[5] and row[6] > 0 for row in report_rows
    )


def test_join_report_shuffles_hourly_rows_only_once(table, setting, shuffled_rows):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    readings = [
        make_reading(hour, f"place-{index}")
        for index in range(40)
        for hour in range(48)
    ]
    fact_rows = readings[::2]
    shuffled_before = shuffled_rows()
    report_df = report_join_choices(
        {"hours": (table(READINGS, readings), table(FACT, fact_rows), KEY)}
    )
    assert shuffled_rows() - shuffled_before < 1.1 * (len(readings) + len(fact_rows))
    assert collect_rows(report_df.drop("seconds")) == [
        ("hours", 1_920, 960, 960, 960, "SortMergeJoin")
    ]


def test_join_report_skips_hour_mask_when_rows_do_not_group_by_day(table, monkeypatch):
    monkeypatch.setattr("rainshed.plans.tuning.hour_mask", None)
    unaligned_rows = [
        make_reading(observed_at=at(hour, seconds=hour)) for hour in range(48)
    ]
    report_df = report_join_choices(
        {
            "drifting": (
                table(READINGS, unaligned_rows),
                table(FACT, unaligned_rows[:8]),
                KEY,
            )
        }
    )
    assert collect_rows(report_df.drop("strategy", "seconds")) == [
        ("drifting", 48, 8, 8, 40)
    ]


@pytest.mark.parametrize("per_day", [True, False])
def test_join_report_counts_edge_case_rows_by_exact_join_key(
    table, monkeypatch, per_day
):
    monkeypatch.setattr("rainshed.plans.tuning._has_days_together", lambda *_: per_day)

    def compute_join_counts(left: list[dict], right: list[dict]) -> tuple[int, ...]:
        right_key_counts = Counter(map(itemgetter(*KEY), right))
        match_counts = [right_key_counts[key] for key in map(itemgetter(*KEY), left)]
        return len(left), len(right), sum(match_counts), match_counts.count(0)

    near_misses = [
        make_reading(observed_at=at(microseconds=offset)) for offset in (-1, 1)
    ]
    readings = make_edge_case_readings() + near_misses
    fact_rows = make_edge_case_fact()
    join_inputs = {
        "odd": (readings, fact_rows),
        "swapped": (fact_rows, readings),
        "no left": ([], fact_rows),
        "no right": (readings, []),
    }
    joins = {
        name: (table(READINGS, left), table(READINGS, right), KEY)
        for name, (left, right) in join_inputs.items()
    }
    expected = sorted(
        (name, *compute_join_counts(*pair)) for name, pair in join_inputs.items()
    )
    assert (
        collect_rows(report_join_choices(joins).drop("strategy", "seconds")) == expected
    )


def test_partition_layouts_report_actual_partition_counts(spark):
    layouts_df = compare_partition_layouts(
        spark.range(100), initial=3, widened=5, narrowed=7
    )
    assert collect_rows(layouts_df, "layout", "partition_count") == [
        ("initial", 3),
        ("narrowed", 3),
        ("widened", 5),
    ]


@pytest.mark.parametrize("row_count", [1_000, 3, 0])
def test_partition_layouts_preserve_row_count(spark, row_count):
    layouts = collect_rows(compare_partition_layouts(spark.range(row_count)))
    assert [row[:3] for row in layouts] == [
        ("initial", 4, row_count),
        ("narrowed", 2, row_count),
        ("widened", 8, row_count),
    ]
    assert all(
        rows / partitions <= max_rows <= rows / partitions + 8
        for _, partitions, rows, max_rows in layouts
    )


def test_partition_layouts_query_uses_staged_readings(spark, small_snapshot):
    row_count = pq.read_metadata(f"{small_snapshot}/{READINGS}.parquet").num_rows
    layouts_df = queries.partition_layouts(spark, small_snapshot)
    assert collect_rows(layouts_df, "partition_count", "row_count") == [
        (2, row_count),
        (4, row_count),
        (8, row_count),
    ]


def test_compacted_and_small_file_layouts_contain_same_data(spark, small_snapshot):
    temperatures = pq.read_table(f"{small_snapshot}/{FACT}.parquet")["temperature_c"]
    expected_stats = len(temperatures), pc.mean(temperatures).as_py()
    compacted, small_files = collect_rows(
        queries.small_files_comparison(spark, small_snapshot)
    )
    assert_close(
        [compacted[:4], small_files[:4]],
        [("compact", 2, *expected_stats), ("many", 24, *expected_stats)],
    )
    assert 0 < compacted[4] < small_files[4]


def test_group_id_preserves_sign_of_event_id(table):
    events_df = table(
        "events", [{"event_id": event_id} for event_id in (-200, -102, 0, 7, 104, 104)]
    )
    assert collect_rows(even_ids_with_group(events_df)) == [
        (-200, 0),
        (-102, -2),
        (0, 0),
        (104, 4),
        (104, 4),
    ]
    assert collect_rows(count_by_named_group(events_df)) == [
        (0, "group-0", 2),
        (4, "group-4", 2),
        (7, "group-7", 1),
    ]


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("temperature_all_periods", "temperature_c", 1),
        ("duplicate_key_check", "location_id observed_at", 1),
        (
            "rolling_day_weather",
            "location_id observed_at temperature_c precipitation_mm",
            1,
        ),
        ("even_id_groups", "event_id", 0),
    ],
)
def test_queries_prune_columns_and_avoid_extra_shuffles(
    spark, small_snapshot, name, columns, shuffles
):
    plan = formatted_plan(QUERIES[name](spark, small_snapshot))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_filtering_hourly_rows_does_not_reparse_json(spark, small_snapshot):
    hourly_df = explode_hourly_rows(read_documents(spark, small_snapshot))
    operators = re.split(r"\n\(\d+\) ", formatted_plan(filter_valid_rows(hourly_df)))
    assert sum("from_json" in operator for operator in operators) == 1
