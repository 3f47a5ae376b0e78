"""Fetching results and comparing them with DuckDB's."""

from collections.abc import Mapping
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from rainshed.cli import QUERIES
from rainshed.sources.snapshot import SCHEMAS


def _order(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _to_utc(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(
            *(map(_to_utc, column.to_pylist()) for column in table.columns), strict=True
        ),
        key=_order,
    )


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """All or some columns as sorted tuples, nulls first."""
    return _sorted_rows(result.select(*columns or "*").toArrow())


def collect_values(result: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(result, column)]


def assert_close(found: list[tuple], expected: list[tuple]) -> None:
    """Equal rows, but for rounding errors in doubles."""
    assert len(found) == len(expected)
    for row, wanted in zip(found, expected, strict=True):
        if row != wanted:
            assert row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in wanted
            )


def load_query_sql(query_name: str) -> str | None:
    """The DuckDB statement that lies beside a ready-made query, if it has one."""
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.equivalent_sql"), query_name.upper(), None)


def read_snapshot_tables(data_dir: str) -> dict[str, pa.Table]:
    return {name: pq.read_table(Path(data_dir, f"{name}.parquet")) for name in SCHEMAS}


def run_in_duckdb(sql: str, tables: Mapping[str, pa.Table]) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name, table in tables.items():
        connection.register(name, table)
    return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, sql: str, tables: Mapping[str, pa.Table]
) -> None:
    expected = run_in_duckdb(sql, tables)
    assert result.columns == expected.column_names
    assert_close(collect_rows(result), _sorted_rows(expected))


def read_data_files(folder: str) -> dict[str, bytes]:
    """The content of the visible files below a folder, by relative path."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    visible = (
        path
        for path in paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    )
    return {str(path): Path(folder, path).read_bytes() for path in visible}
