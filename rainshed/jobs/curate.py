"""The core job: transform raw documents into a deduplicated fact table, a location dimension and a quality report."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat_ws, count_if, expr, when

from rainshed.errors import QualityGateError
from rainshed.functions.weather import with_fact_columns
from rainshed.model import ATTRIBUTES, KEY, LOCATION_COLUMNS, PRECEDENCE
from rainshed.operators.documents import (
    explode_hourly_rows,
    is_reading,
    is_first_document_row,
)
from rainshed.operators.latest import latest_by_key_bounded
from rainshed.operators.quality import (
    GATE_RULES,
    QualityRule,
    gate_status,
    is_invalid,
    total,
)
from rainshed.parallel import run_concurrently
from rainshed.sources.lake import CuratedArea
from rainshed.sources.literals import materialize_locally
from rainshed.sources.objects import read_objects
from rainshed.sources.scratch import staged

log = logging.getLogger(__name__)

COUNTERS = (
    "document_count",
    "documents_without_rows",
    "documents_lacking_fields",
    "row_count",
    "invalid_count",
    "duplicate_count",
)


def publish_star_schema(latest_readings: DataFrame, area: CuratedArea) -> None:
    """Overwrite the affected fact partitions and the location dimension from staged, deduplicated readings."""
    fact = area.fact
    run_concurrently(
        area.spark,
        lambda: fact.replace_partitions(
            fact.sliced(with_fact_columns(latest_readings)), keep_layout=True
        ),
        lambda: area.dimension.replace_partitions(
            latest_readings.select(*area.scope, *LOCATION_COLUMNS).distinct()
        ),
    )


@contextmanager
def tally_keys(
    documents: DataFrame,
    run_cols: Sequence[str],
    rules: Sequence[QualityRule] = GATE_RULES,
) -> Iterator[DataFrame]:
    """Yield a DataFrame with the latest reading and the :data:`COUNTERS` values per run, location and hour.

    ``run_cols`` lists the columns that identify a document's run. Each document is parsed once, and a single
    aggregation serves both the quality gate and deduplication. The parsed rows are staged first because their
    count determines how many tasks the aggregation needs. The result stays staged until the context exits.
    """
    counter_conditions = {
        "document_count": is_first_document_row(),
        "documents_without_rows": ~is_reading(),
        "documents_lacking_fields": is_first_document_row() & col("lacks_fields"),
        "row_count": is_reading(),
        "invalid_count": is_reading() & is_invalid(rules),
    }
    count_exprs = (
        count_if(condition).alias(name)
        for name, condition in counter_conditions.items()
    )
    with staged(
        explode_hourly_rows(documents, run_cols, keep_empty=True).drop("body")
    ) as parsed:
        deduplicated = latest_by_key_bounded(
            parsed, (*KEY, *run_cols), (*PRECEDENCE, *ATTRIBUTES), *count_exprs
        )
        with staged(
            deduplicated.withColumn(
                "duplicate_count", expr("greatest(row_count - 1, 0)")
            )
        ) as key_stats:
            yield key_stats


def _build_quality_report(key_stats: DataFrame, run_cols: Sequence[str]) -> DataFrame:
    """Build one row per run with its quality gate status, counters and, if published, output row count."""
    run_counts = key_stats.groupBy(*run_cols).agg(*map(total, COUNTERS))
    output_count = when(
        gate_status() == "published", col("row_count") - col("duplicate_count")
    )
    return run_counts.select(
        *run_cols,
        gate_status().alias("status"),
        *COUNTERS,
        output_count.alias("output_row_count"),
    )


def curate(
    documents: DataFrame, area: CuratedArea, rules: Sequence[QualityRule] = GATE_RULES
) -> DataFrame:
    """Publish the documents of each lake in ``area`` that passes the strict quality gate; return a report per lake.

    The gate checks all rows, so an invalid row fails its lake's run even if a later fetch supersedes it.
    A rejected or empty lake keeps its existing tables and report. The gate status and the published rows
    come from the same staged result, so documents that land mid-run cannot bypass validation.
    """
    lake_name = concat_ws("/", *area.scope)
    with tally_keys(documents, area.scope, rules) as key_stats:
        report = materialize_locally(_build_quality_report(key_stats, area.scope))
        for failed_run in report.filter("status <> 'published'").collect():
            log.warning(
                "A run failed the gate and wrote nothing: %s", failed_run.asDict()
            )
        passed_runs = report.filter("status = 'published'")
        if passed_lakes := [
            name for (name,) in passed_runs.select(lake_name).collect()
        ]:
            publish_star_schema(
                key_stats.filter(lake_name.isin(passed_lakes) & (col("row_count") > 0)),
                area,
            )
            area.write_report(passed_runs)
    return report


def curate_folder(
    raw_path: str, area: CuratedArea, rules: Sequence[QualityRule] = GATE_RULES
) -> Row:
    """Curate all documents found recursively under ``raw_path`` into one lake and return its quality report.

    Raises :class:`QualityGateError` before writing anything if there are no rows or any row is invalid.
    """
    [report] = curate(read_objects(area.spark, raw_path), area, rules).collect()
    if report["status"] != "published":
        raise QualityGateError(report.asDict())
    return report
