"""End-to-end loads for a single day or a date range, from API responses to catalog tables."""

import logging
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, make_date

from rainshed.analytics.reports import summarize_by_city
from rainshed.audits.raw import unserved_locations
from rainshed.errors import CheckFailed
from rainshed.functions.object_keys import DOCUMENT_NAME
from rainshed.jobs.catalog import register_tables, read_catalog_table
from rainshed.jobs.curate import curate_folder
from rainshed.jobs.landing import land
from rainshed.model import DAY_PARTS, DIMENSION_TABLE, FACT_TABLE
from rainshed.operators.days import filter_date_range, filter_day
from rainshed.parallel import run_concurrently
from rainshed.sources import storage
from rainshed.sources.lake import Lake
from rainshed.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


def run_stage[Result](
    name: str, stage: Callable[[], Result], retries: int, pause_seconds: float
) -> Result:
    """Run a stage with retries, pausing between attempts so that late or corrected data can arrive."""
    for retries_left in range(retries, 0, -1):
        try:
            return stage()
        except Exception as error:
            log.warning(
                "Stage %s failed and has %d more tries: %s", name, retries_left, error
            )
            time.sleep(pause_seconds)
    return stage()


def _require_file(
    lake: Lake, folder: str, predicate: Callable[[str], bool], description: str
) -> None:
    if not any(map(predicate, storage.walk_files(lake.spark, folder))):
        raise CheckFailed(f"There is no {description} in {folder}.")


def require_raw_document(lake: Lake, day: date) -> None:
    """Raise :class:`CheckFailed` unless at least one location has a raw document for exactly this day."""
    folder = storage.join(lake.raw_path, f"period={day}_{day}")
    _require_file(
        lake, folder, lambda path: path.endswith(f"/{DOCUMENT_NAME}"), "raw document"
    )


def require_fact_file(lake: Lake, day: date) -> None:
    """Raise :class:`CheckFailed` unless the day's fact partition contains a data file."""
    folder = storage.join(
        lake.curated.fact.path, f"year={day.year}/month={day.month}/day={day.day}"
    )
    _require_file(lake, folder, lambda path: path.endswith(".parquet"), "data file")


def unserved_table(lake: Lake, start_date: date, end_date: date) -> StoredTable:
    """Return the table of locations that received no data in the period's latest run."""
    schema = "location_id string, reason string, call_count bigint, last_fetched_at timestamp, last_http_status int"
    return lake.table(
        f"quality/unserved_locations/start_date={start_date}/end_date={end_date}",
        schema,
    )


def report_unserved(
    responses: DataFrame,
    locations: DataFrame,
    lake: Lake,
    start_date: date,
    end_date: date,
    require_all: bool,
) -> None:
    """Write the locations that received no data for a period.

    If there are any, log a warning, or raise :class:`CheckFailed` when ``require_all`` is set.
    """
    table = unserved_table(lake, start_date, end_date)
    table.overwrite(
        unserved_locations(responses, locations, (start_date, end_date)),
        keep_layout=True,
    )
    if unserved_count := table.read().count():
        message = f"{unserved_count} listed locations got no data for {start_date} to {end_date}; see {table.path}."
        if require_all:
            raise CheckFailed(message)
        log.warning("%s", message)


def run_day(
    responses: DataFrame,
    locations: DataFrame,
    lake: Lake,
    database: str,
    day: date,
    retries: int = 2,
    pause_seconds: float = 120,
    require_all_locations: bool = False,
) -> int:
    """Run the scheduled daily load and return the day's row count from the catalog table.

    Lands the day's responses, checks that raw data exists, reprocesses the entire raw area through the strict
    quality gate, then checks and counts the day's partition. A stage that exhausts its retries fails the run.
    Locations without data are reported; with ``require_all_locations``, they also fail the run before any
    curated data is written.
    """

    def register_and_count_rows() -> int:
        register_tables(lake, database)
        return filter_day(
            read_catalog_table(lake.spark, database, FACT_TABLE), day
        ).count()

    stages = {
        "land": lambda: land(responses, locations, lake.root, day, day),
        "check locations": lambda: report_unserved(
            responses, locations, lake, day, day, require_all_locations
        ),
        "check raw": lambda: require_raw_document(lake, day),
        "curate": lambda: curate_folder(lake.raw_path, lake.curated),
        "check curated": lambda: require_fact_file(lake, day),
    }
    for name, stage in stages.items():
        run_stage(name, stage, retries, pause_seconds)
    return run_stage("count", register_and_count_rows, retries, pause_seconds)


def compute_daily_totals(fact: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the row count, location count, extra ``aggregates`` and latest ingestion time per day partition."""
    daily_totals = fact.groupBy(*DAY_PARTS).agg(
        count("*").alias("row_count"),
        countDistinct("location_id").alias("location_count"),
        *aggregates,
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return daily_totals.select(make_date(*DAY_PARTS).alias("observed_date"), "*").drop(
        *DAY_PARTS
    )


def load_period(
    responses: DataFrame,
    locations: DataFrame,
    lake: Lake,
    database: str,
    start_date: date,
    end_date: date,
    require_all_locations: bool = False,
) -> DataFrame:
    """Land and curate one period, register the tables, and return a weather summary per city, warmest first.

    Raises :class:`QualityGateError` if there are no rows or any row is invalid. Locations without data are
    reported; with ``require_all_locations``, they raise :class:`CheckFailed` before any curated data is written.
    """
    run_concurrently(
        lake.spark,
        lambda: land(responses, locations, lake.root, start_date, end_date),
        lambda: report_unserved(
            responses, locations, lake, start_date, end_date, require_all_locations
        ),
    )
    curate_folder(lake.raw_path, lake.curated)
    register_tables(lake, database)
    period_readings = filter_date_range(
        read_catalog_table(lake.spark, database, FACT_TABLE), start_date, end_date
    )
    return summarize_by_city(
        period_readings, read_catalog_table(lake.spark, database, DIMENSION_TABLE)
    )
