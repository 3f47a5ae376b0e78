"""Run SQL scripts against a lake, recording each statement's scanned bytes, duration and results."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rainshed.errors import StatementFailed
from rainshed.jobs.catalog import inside_database, prepare_database
from rainshed.plans.scans import enforce_scan_budget
from rainshed.plans.statements import (
    read_bundled_script,
    lake_parameters,
    split_statements,
)
from rainshed.plans.timing import stopwatch
from rainshed.sources import storage
from rainshed.sources.lake import Lake
from rainshed.sources.literals import create_local_df

SAMPLE_ROWS = 9


@dataclass
class StatementEvidence:
    """Audit record for one SQL statement. The row count and sample are None if it returns no columns."""

    script: str
    statement_no: int
    sql_text: str
    statement_id: str = field(default_factory=lambda: str(uuid4()))
    scanned_bytes: int = 0
    milliseconds: int = 0
    result_rows: int | None = None
    sample_rows: list[dict] | None = None

    def summary(self) -> tuple:
        """Return the script name, statement number, SQL text, result row count and sample size."""
        sample_count = None if self.sample_rows is None else len(self.sample_rows)
        return (
            self.script,
            self.statement_no,
            self.sql_text,
            self.result_rows,
            sample_count,
        )


def _execute_statement(
    spark: SparkSession, record: StatementEvidence, budget_bytes: int | None
) -> None:
    with stopwatch() as submit_timer:
        result = spark.sql(record.sql_text)
    record.milliseconds = round(1_000 * submit_timer.seconds)
    if not result.columns:
        return
    record.scanned_bytes = enforce_scan_budget(result, budget_bytes).scanned_bytes
    # Cache the result on the executors, preserving row order, so the count and the sample share one execution.
    cached = result.select("*").persist()
    try:
        with stopwatch() as execution_timer:
            record.result_rows = cached.count()
            record.sample_rows = [
                row.asDict(recursive=True) for row in cached.take(SAMPLE_ROWS)
            ]
    finally:
        cached.unpersist()
    record.milliseconds += round(1_000 * execution_timer.seconds)


def evidence_path(lake: Lake) -> str:
    """Return the path of the JSON audit log for the lake's latest script run."""
    return lake.path("evidence", "script_run.json")


def run_scripts(
    lake: Lake,
    database: str,
    report_day: date,
    scripts: Mapping[str, str] | None = None,
    budget_bytes: int | None = None,
) -> DataFrame:
    """Run named scripts in order, write the audit log and return one row per statement.

    The bundled ``catalog`` script runs first to register the tables, followed by ``scripts`` or, by default, the
    standard ``queries`` script. Unqualified table names resolve in ``database``. Raises :class:`StatementFailed`
    on the first statement that fails or would scan more than ``budget_bytes``, if a budget is given.
    """
    spark = lake.spark
    started_at = datetime.now(UTC)
    scripts = {
        "catalog": read_bundled_script("catalog"),
        **(scripts or {"queries": read_bundled_script("queries")}),
    }
    prepare_database(lake, database)
    parameters = lake_parameters(lake, database, report_day)
    records = [
        StatementEvidence(name, statement_no, statement)
        for name, script in scripts.items()
        for statement_no, statement in enumerate(
            split_statements(script, parameters), start=1
        )
    ]
    with inside_database(spark, database):
        for record in records:
            try:
                _execute_statement(spark, record, budget_bytes)
            except Exception as error:
                context = f"Statement {record.statement_no} of script {record.script}"
                raise StatementFailed(
                    f"{context} failed:\n{record.sql_text}\n{error}"
                ) from error

    audit_log = {
        "executed_at": started_at.isoformat(),
        "root": lake.root,
        "database": database,
        "statements": [asdict(record) for record in records],
    }
    storage.write_text(
        spark,
        evidence_path(lake),
        json.dumps(audit_log, ensure_ascii=False, indent=1, default=str),
    )
    return create_local_df(
        spark,
        (record.summary() for record in records),
        "script string, statement_no int, sql_text string, result_rows bigint, sample_count int",
    )
