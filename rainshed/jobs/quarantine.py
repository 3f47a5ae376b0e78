"""Loads for users who accept partial data: load valid rows and quarantine the rest with the rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from rainshed.jobs.curate import publish_star_schema
from rainshed.model import ATTRIBUTES, KEY, PRECEDENCE, READING_COLUMNS, build_schema
from rainshed.operators.documents import explode_hourly_rows, is_reading
from rainshed.operators.latest import latest_by_key_bounded
from rainshed.operators.quality import (
    filter_invalid_rows,
    is_invalid,
    total,
    filter_valid_rows,
)
from rainshed.parallel import run_concurrently
from rainshed.sources.lake import Lake
from rainshed.sources.scratch import materialize, staged
from rainshed.sources.stored_table import StoredTable


def split_readings(readings: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Write each staged reading to either the accepted or the quarantine table, and return both."""
    accepted = lake.table("staged/accepted", build_schema(*READING_COLUMNS))
    quarantined = lake.table(
        "quarantine/readings", build_schema(*READING_COLUMNS, "failed_rules")
    )
    run_concurrently(
        lake.spark,
        lambda: accepted.overwrite(filter_valid_rows(readings), keep_layout=True),
        lambda: quarantined.overwrite(filter_invalid_rows(readings)),
    )
    return accepted.read(), quarantined.read()


def quarantine_tables(
    lake: Lake, load_id: str = "full"
) -> tuple[StoredTable, StoredTable]:
    """Return a load's quarantine tables: one for invalid hourly rows, one for documents that produced no rows."""
    document_key = (*lake.scope, "object_key")
    row_schema = build_schema(
        *document_key, "hour_index", *READING_COLUMNS, "failed_rules"
    )
    return (
        lake.table(f"quarantine/rows/load={load_id}", row_schema),
        lake.table(
            f"quarantine/documents/load={load_id}", build_schema(*document_key, "body")
        ),
    )


def write_quarantine(parsed: DataFrame, lake: Lake, load_id: str = "full") -> None:
    """Overwrite a load's quarantine tables with the rejects in ``parsed``, which must include empty documents."""
    rows_table, documents_table = quarantine_tables(lake, load_id)
    run_concurrently(
        lake.spark,
        lambda: rows_table.overwrite(filter_invalid_rows(parsed.filter(is_reading()))),
        lambda: documents_table.overwrite(parsed.filter(~is_reading())),
    )


def _summarize_documents(
    parsed: DataFrame, latest_rows: DataFrame, document_key: tuple[str, ...]
) -> DataFrame:
    row_flags = parsed.select(
        *document_key,
        is_reading().alias("seen"),
        (is_reading() & is_invalid()).alias("quarantined"),
    )
    published_flags = latest_rows.select(*document_key, lit(True).alias("published"))
    per_document = row_flags.unionByName(
        published_flags, allowMissingColumns=True
    ).groupBy(*document_key)
    return per_document.agg(
        count_if("seen").alias("row_count"),
        count_if("quarantined").alias("quarantined_count"),
        (count_if("seen") - count_if("quarantined") - count_if("published")).alias(
            "superseded_count"
        ),
        count_if("published").alias("published_count"),
    )


def curate_partially(documents: DataFrame, lake: Lake) -> DataFrame:
    """Publish the latest valid rows, quarantine invalid rows and empty documents, and return per-document counts."""
    scope = lake.scope
    document_key = (*scope, "object_key")
    precedence = (*PRECEDENCE, "object_key", *ATTRIBUTES)
    with (
        staged(explode_hourly_rows(documents, document_key, keep_empty=True)) as parsed,
        staged(
            latest_by_key_bounded(filter_valid_rows(parsed), (*KEY, *scope), precedence)
        ) as latest_rows,
    ):
        steps = [
            lambda: materialize(
                _summarize_documents(parsed, latest_rows, document_key)
            ),
            lambda: write_quarantine(parsed, lake),
        ]
        if not latest_rows.isEmpty():
            steps.append(lambda: publish_star_schema(latest_rows, lake.curated))
        document_stats, *_ = run_concurrently(lake.spark, *steps)

    lake.curated.write_report(
        document_stats.groupBy(*scope).agg(
            count("*").alias("document_count"),
            count_if(col("row_count") == 0).alias("documents_without_rows"),
            total("row_count"),
            total("quarantined_count").alias("invalid_count"),
            total("superseded_count").alias("duplicate_count"),
            total("published_count").alias("output_row_count"),
        )
    )
    return document_stats
