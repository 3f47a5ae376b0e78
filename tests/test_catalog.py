"""Tests for external table registration, SQL script execution and execution reports."""

import json
import re
from pathlib import Path

import pytest

from rainshed.analytics.equivalent_sql import CITY_MONTH_SUMMARY, DUPLICATE_KEY_CHECK
from rainshed.errors import StatementFailed
from rainshed.functions.weather import with_fact_columns
from rainshed.jobs.catalog import (
    default_database_name,
    build_partition_inventory,
    register_tables,
)
from rainshed.plans.adhoc import run_query
from rainshed.plans.evidence import evidence_path, run_scripts
from rainshed.plans.queries import run_sql_script
from rainshed.plans.statements import split_statements
from rainshed.sources.lake import Lake
from tests.builders import DAY, FACT, location, make_reading
from tests.comparing import collect_rows, run_in_duckdb, read_snapshot_tables


@pytest.fixture
def filled_lake(spark, table, tmp_path) -> Lake:
    lake = Lake(spark, str(tmp_path / "the lake's; root"))
    lake.curated.fact.append(
        with_fact_columns(table(FACT, [make_reading(hour) for hour in range(12)]))
    )
    lake.curated.dimension.append(table("dim_location", [location()]))
    return lake


def test_split_statements_drops_comment_lines_and_empty_statements():
    script = "-- first; of two\nSELECT '${ROOT}';\n\n  -- second\nSELECT 2;;\n"
    assert split_statements(script, {"ROOT": "a;b"}) == ["SELECT 'a;b'", "SELECT 2"]


def test_reregistering_tables_picks_up_new_data(spark, table, filled_lake):
    database = default_database_name(filled_lake)
    register_tables(filled_lake, database)
    before = collect_rows(build_partition_inventory(spark, database))
    assert before == [
        ("dim_location", "", 1, 1),
        (FACT, "year=2025/month=1/day=15", 12, 1),
    ]

    filled_lake.curated.fact.append(
        with_fact_columns(table(FACT, [make_reading(-240)] * 2))
    )
    filled_lake.curated.dimension.overwrite(
        table("dim_location", [location(), location("birch")])
    )
    register_tables(filled_lake, database)
    after = collect_rows(build_partition_inventory(spark, database))
    assert after == [
        ("dim_location", "", 2, 2),
        before[1],
        (FACT, "year=2025/month=1/day=5", 2, 1),
    ]


def test_register_tables_rejects_database_bound_to_another_lake(filled_lake, lake):
    register_tables(filled_lake, default_database_name(filled_lake))
    with pytest.raises(ValueError, match="already stands for"):
        register_tables(lake, default_database_name(filled_lake))


def test_execution_report_samples_first_rows_of_each_query(filled_lake):
    script = "SELECT hour(observed_at) AS h FROM ${DATABASE}.fact_weather_hourly ORDER BY h DESC"
    run_scripts(filled_lake, default_database_name(filled_lake), DAY, {"own": script})

    *ddl_records, query_record = json.loads(
        Path(evidence_path(filled_lake)).read_text()
    )["statements"]
    assert [(record["script"], record["result_rows"]) for record in ddl_records] == [
        ("catalog", None)
    ] * 3
    assert (query_record["result_rows"], query_record["sample_rows"]) == (
        12,
        [{"h": hour} for hour in range(16, 7, -1)],
    )
    assert (
        query_record["statement_id"]
        and query_record["scanned_bytes"] > 0
        and query_record["milliseconds"] > 0
    )


@pytest.mark.parametrize(
    "statement", ["SELECT no_such_column", "SELECT * FROM ${DATABASE}.dim_location"]
)
def test_failed_or_over_budget_statement_aborts_script(spark, filled_lake, statement):
    script = f"{statement}; CREATE TEMPORARY VIEW reached AS SELECT 1"
    with pytest.raises(
        StatementFailed, match=r"Statement 1 of script own failed:\nSELECT"
    ):
        run_scripts(
            filled_lake,
            default_database_name(filled_lake),
            DAY,
            {"own": script},
            budget_bytes=10,
        )
    assert not spark.catalog.tableExists("reached")


def test_scripts_support_unqualified_table_names_and_non_parquet_sources(
    spark, filled_lake
):
    filled_lake.curated.write_report(spark.range(1))
    report_path = Path(filled_lake.curated.quality_path, "report.json")
    script = """
        SELECT * FROM fact_weather_hourly;
        CREATE OR REPLACE TEMPORARY VIEW report USING json OPTIONS (path '${ROOT}/quality/latest');
        SELECT * FROM report;
        CREATE OR REPLACE TEMPORARY VIEW report USING json OPTIONS (path '${ROOT}/quality/latest/report.json');
        SELECT * FROM report
    """
    run_scripts(filled_lake, default_database_name(filled_lake), DAY, {"own": script})
    records = json.loads(Path(evidence_path(filled_lake)).read_text())["statements"][
        3::2
    ]
    assert [record["result_rows"] for record in records] == [12, 1, 1]
    assert (
        records[1]["scanned_bytes"]
        == records[2]["scanned_bytes"]
        == report_path.stat().st_size
    )
    assert spark.catalog.currentDatabase() == "default"


def test_ad_hoc_query_writes_full_result_and_leaves_no_output_on_failure(
    spark, filled_lake
):
    register_tables(filled_lake, database := default_database_name(filled_lake))
    result_paths = [
        run_query(
            filled_lake, database, "SELECT day, day, NULL FROM fact_weather_hourly"
        )
        for _ in range(2)
    ]
    assert [collect_rows(spark.read.parquet(path)) for path in set(result_paths)] == [
        [(15, 15, None)] * 12
    ] * 2

    for failing_sql in (
        "SELECT * FROM no_such_table",
        "SELECT 1 / precipitation_mm FROM fact_weather_hourly",
    ):
        with pytest.raises(StatementFailed, match=re.escape(failing_sql)):
            run_query(filled_lake, database, failing_sql)
    assert len(list(Path(filled_lake.path("query-results")).iterdir())) == 2
    assert spark.catalog.currentDatabase() == "default"


def test_bundled_scripts_run_standard_queries(spark, small_snapshot):
    tables = read_snapshot_tables(small_snapshot)
    row_counts = [
        1,
        1,
        *(
            len(run_in_duckdb(sql, tables))
            for sql in (CITY_MONTH_SUMMARY, DUPLICATE_KEY_CHECK)
        ),
    ]
    assert collect_rows(run_sql_script(spark, small_snapshot).drop("sql_text")) == [
        *(("catalog", number, None, None) for number in (1, 2, 3)),
        *(
            ("queries", number, row_count, min(row_count, 9))
            for number, row_count in enumerate(row_counts, start=1)
        ),
    ]
