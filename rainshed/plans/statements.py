"""Split SQL scripts into statements and substitute their parameters."""

import re
from collections.abc import Mapping
from datetime import date
from importlib.resources import files

from rainshed.sources import storage
from rainshed.sources.lake import Lake

_COMMENT_LINE = re.compile(r"^[ \t]*--.*$", re.MULTILINE)
_PARAMETER = re.compile(r"\$\{(\w+)\}")


def read_bundled_script(name: str) -> str:
    """Read a SQL script bundled with the library: ``catalog``, ``queries`` or ``daily_orphans``."""
    return (
        files(__package__)
        .joinpath("scripts", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def split_statements(
    script: str, parameters: Mapping[str, object] | None = None
) -> list[str]:
    """Drop lines that begin with ``--``, split on semicolons and substitute each ``${NAME}`` placeholder.

    The SQL is not parsed, so a semicolon in a string literal also splits the script. Parameter values are not split.
    """
    statements = map(str.strip, _COMMENT_LINE.sub("", script).split(";"))
    return [
        _PARAMETER.sub(lambda match: str((parameters or {})[match[1]]), stmt)
        for stmt in statements
        if stmt
    ]


def quote_identifier(name: str) -> str:
    """Quote a database or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def escape_sql_literal(text: str) -> str:
    """Escape text for use inside a single-quoted SQL string literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def lake_parameters(
    lake: Lake, database: str, report_day: date | None = None
) -> dict[str, object]:
    """Build the script parameters for a lake: storage root, database, column DDL and optional report day."""
    parameters: dict[str, object] = {
        "ROOT": escape_sql_literal(
            storage.qualify_path(lake.spark, lake.root).rstrip("/")
        ),
        "DATABASE": quote_identifier(database),
        "FACT_COLUMNS": lake.curated.fact.schema.toDDL(),
        "DIMENSION_COLUMNS": lake.curated.dimension.schema.toDDL(),
    }
    if report_day:
        parameters |= {
            "YEAR": report_day.year,
            "MONTH": report_day.month,
            "DAY": report_day.day,
        }
    return parameters
