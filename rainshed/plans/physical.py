"""Helpers for inspecting a DataFrame's query plan.

PySpark prints plans but does not return them, so this module reads them from the underlying JVM DataFrame.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FileScan:
    """The partition folders and top-level columns that a scan reads after pruning.

    ``columns`` is None for non-Parquet formats, whose files count as fully read. If the query references
    individual files, ``folders`` holds those file paths instead.
    """

    folders: tuple[str, ...]
    columns: tuple[str, ...] | None


def _iter_scala_seq(scala_sequence) -> Iterator:
    iterator = scala_sequence.iterator()
    while iterator.hasNext():
        yield iterator.next()


def formatted_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_executed_join(query: DataFrame) -> str | None:
    """Return the join operator from the final plan of a collected query, after any adaptive (AQE) changes."""
    final_plan = (
        query._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    join_match = re.search(r"\w+Join(?:\(skew=true\))?|CartesianProduct", final_plan)
    return join_match[0] if join_match else None


def _parse_file_scan(scan_node) -> FileScan:
    relation = scan_node.relation()
    root_paths = {
        path.toString() for path in _iter_scala_seq(relation.location().rootPaths())
    }
    folders = []
    for partition in _iter_scala_seq(
        relation.location().listFiles(
            scan_node.partitionFilters(), scan_node.dataFilters()
        )
    ):
        if partition.files().nonEmpty():
            first_file = partition.files().head().getPath()
            folders += (
                sorted(root_paths)
                if first_file.toString() in root_paths
                else [first_file.getParent().toString()]
            )
    is_parquet = relation.fileFormat().getClass().getSimpleName() == "ParquetFileFormat"
    return FileScan(
        tuple(dict.fromkeys(folders)),
        tuple(scan_node.requiredSchema().fieldNames()) if is_parquet else None,
    )


def find_file_scans(df: DataFrame) -> list[FileScan]:
    """Return the file scans in a query, including those in its subqueries."""
    execution = df._jdf.queryExecution()
    session_state = df.sparkSession._jsparkSession.sessionState()
    mode = execution.mode()
    subqueries = (
        session_state.executePlan(plan, mode)
        for plan in _iter_scala_seq(execution.optimizedPlan().subqueriesAll())
    )
    leaves = (
        leaf
        for query in (execution, *subqueries)
        for leaf in _iter_scala_seq(query.sparkPlan().collectLeaves())
    )
    return [
        _parse_file_scan(leaf)
        for leaf in leaves
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
    ]
