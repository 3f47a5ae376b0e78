"""Backfill the daily load over a date range, applying the quality gate to each day independently."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, current_timestamp, when

from rainshed.errors import DaysFailed
from rainshed.functions.utc import utc_date
from rainshed.functions.weather import with_fact_columns
from rainshed.jobs.curate import tally_keys
from rainshed.jobs.landing import build_raw_documents
from rainshed.jobs.publish import add_locations
from rainshed.operators.latest import latest_by_key
from rainshed.operators.quality import gate_status, total
from rainshed.parallel import run_concurrently
from rainshed.sources.lake import Lake
from rainshed.sources.literals import create_local_df
from rainshed.sources.objects import write_objects
from rainshed.sources.scratch import staged
from rainshed.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

DAYS_PER_PASS = 8
_TALLIED = ("document_count", "row_count", "invalid_count")
_COUNTERS = (*_TALLIED, "output_row_count")


def backfill_ledger(lake: Lake) -> StoredTable:
    """Return the control table of per-day load attempts. Rows are appended after the day's data is written."""
    counter_ddl = ", ".join(f"{name} bigint" for name in _COUNTERS)
    return lake.table(
        "control/backfill",
        f"run_date date, status string, {counter_ddl}, finished_at timestamp",
    )


def _load_days(
    responses: DataFrame, locations: DataFrame, lake: Lake, days: Sequence[date]
) -> list[tuple]:
    """Land, validate and publish a batch of days in one pass, grouping by run date."""
    daily_responses = responses.filter(
        col("start_date").isin(*days) & (col("end_date") == col("start_date"))
    )
    raw_documents = build_raw_documents(daily_responses, locations).select(
        "object_key", col("start_date").alias("run_date"), "body"
    )
    # A document may contain readings outside its run date, but a run must not overwrite another day's partition.
    is_output = (col("row_count") > 0) & (utc_date("observed_at") == col("run_date"))

    with staged(raw_documents) as documents, tally_keys(
        documents, ["run_date"]
    ) as key_stats:
        write_objects(documents, lake.root)
        daily_counts = key_stats.groupBy("run_date").agg(
            *map(total, _TALLIED), count_if(is_output).alias("keys")
        )
        output_count = when(gate_status() == "published", col("keys")).otherwise(0)
        gate_results = daily_counts.select(
            "run_date", gate_status().alias("status"), *_TALLIED, output_count
        ).collect()

        if passed_days := [
            row["run_date"] for row in gate_results if row["status"] == "published"
        ]:
            latest_readings = key_stats.filter(
                col("run_date").isin(passed_days) & is_output
            )
            run_concurrently(
                lake.spark,
                lambda: lake.curated.fact.replace_partitions(
                    with_fact_columns(latest_readings)
                ),
                lambda: add_locations(lake.curated.dimension, latest_readings),
            )

    results_by_day = {row["run_date"]: tuple(row) for row in gate_results}
    return [results_by_day.get(day, (day, "no_raw", 0, 0, 0, 0)) for day in days]


def backfill(
    responses: DataFrame,
    locations: DataFrame,
    lake: Lake,
    start_date: date,
    end_date: date,
    days_per_pass: int = DAYS_PER_PASS,
    retry_failed: bool = False,
) -> DataFrame:
    """Load each day from ``start_date`` to ``end_date``, inclusive, and return its status and counters.

    The status is ``no_raw``, ``empty``, ``rejected`` or ``published``; only published days overwrite their
    partitions. Days already in the ledger are skipped, unless they failed and ``retry_failed`` is set.
    The ledger is written after each batch of ``days_per_pass`` days, so an interruption loses at most one batch.

    If a batch raises, its days are retried individually. Days that still raise are left out of the ledger, so a
    rerun processes only those, and are reported in a :class:`DaysFailed` once all other days have finished.
    """
    if end_date < start_date:
        raise ValueError(
            f"The last day {end_date} lies before the first day {start_date}."
        )
    ledger = backfill_ledger(lake)

    def read_latest_attempts() -> DataFrame:
        attempts = ledger.read().filter(col("run_date").between(start_date, end_date))
        return latest_by_key(
            attempts, ("run_date",), ("finished_at", "status", *_COUNTERS)
        ).drop("finished_at")

    errors_by_day = {}

    def load_batch(days: Sequence[date]) -> None:
        try:
            entries = create_local_df(
                lake.spark,
                _load_days(responses, locations, lake, days),
                ledger.schema[:-1],
            )
        except Exception as error:
            log.warning("Loading %s to %s failed: %s", days[0], days[-1], error)
            if len(days) == 1:
                errors_by_day[days[0]] = error
            else:
                for day in days:
                    load_batch([day])
        else:
            ledger.append(entries.withColumn("finished_at", current_timestamp()))

    days_to_skip = {
        row["run_date"]
        for row in read_latest_attempts().collect()
        if row["status"] == "published" or not retry_failed
    }
    requested_days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    for days in batched(
        (day for day in requested_days if day not in days_to_skip), days_per_pass
    ):
        load_batch(days)
    if errors_by_day:
        raise DaysFailed(list(errors_by_day)) from errors_by_day[min(errors_by_day)]
    return read_latest_attempts()
