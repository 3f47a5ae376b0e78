"""Built-in queries match their equivalent DuckDB SQL on sample data, edge-case rows and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rainshed.cli import QUERIES
from rainshed.sources.snapshot import SCHEMAS
from tests.builders import FACT, READINGS, add_file
from tests.comparing import assert_matches_sql, read_snapshot_tables, load_query_sql
from tests.odd_rows import (
    make_edge_case_dimension,
    make_edge_case_fact,
    make_edge_case_locations,
    make_edge_case_readings,
)

QUERIES_WITH_SQL = [name for name in QUERIES if load_query_sql(name)]
EDGE_CASE_QUERIES = (
    "adhoc_sql_in_database",
    "arrival_delay_profile",
    "band_hours_by_month",
    "city_month_summary",
    "column_profile",
    "daily_location_summary",
    "dedup_latest",
    "dimension_history",
    "dimension_integrity",
    "duplicate_key_check",
    "export_flat_csv",
    "fact_as_of",
    "fill_missing_hours",
    "hot_key_totals",
    "hot_spells",
    "hour_of_day_profile",
    "location_freshness",
    "merge_latest",
    "missing_hour_gaps",
    "overwrite_touched_days",
    "quality_metrics",
    "quarantine_split",
    "reading_revisions",
    "readings_with_location",
    "reconcile_load",
    "refetch_plan",
    "roll_back_load",
    "rolling_day_weather",
    "skew_top_keys",
    "state_city_rollup",
    "temperature_outliers",
    "upsert_dimension",
    "wettest_locations_per_day",
)
QUERIES_WITH_ROWS_ON_EMPTY_INPUT = (
    "column_profile",
    "day_presence_check",
    "scan_budget_check",
    "temperature_one_day",
)
QUERIES_WITH_FILES_ON_EMPTY_INPUT = (
    "adhoc_sql_in_database",
    "export_flat_csv",
    "roll_back_load",
    "validate_landed_files",
)
CASES = [
    *((name, "given") for name in QUERIES_WITH_SQL),
    *((name, "odd") for name in EDGE_CASE_QUERIES),
    *(
        (name, "empty")
        for name in (
            *QUERIES_WITH_ROWS_ON_EMPTY_INPUT,
            *QUERIES_WITH_FILES_ON_EMPTY_INPUT,
        )
    ),
]


@pytest.fixture(scope="module")
def snapshots(spark, small_snapshot, tmp_path_factory) -> dict[str, str]:
    rows = {
        FACT: make_edge_case_fact(),
        READINGS: make_edge_case_readings(),
        "locations": make_edge_case_locations(),
        "dim_location": make_edge_case_dimension(),
    }
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_file(edge_case_dir, name, rows.get(name, []))
        add_file(empty_dir, name, [])
    return {"given": small_snapshot, "odd": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def comparisons(spark, snapshots, request) -> Iterator[dict[str, Future]]:
    """Run the comparisons for all selected tests in a thread pool, since each one uses only a single core."""

    def compare(name: str, snapshot: str) -> None:
        data_dir = snapshots[snapshot]
        assert_matches_sql(
            QUERIES[name](spark, data_dir),
            load_query_sql(name),
            read_snapshot_tables(data_dir),
        )

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "snapshot"), CASES)
def test_query_matches_equivalent_sql(comparisons, request, name, snapshot):
    comparisons[request.node.name].result()
