"""Batch jobs that run on a snapshot. Each reads its input from ``data_dir`` and uses a new scratch lake."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from rainshed.analytics.reports import summarize_by_city
from rainshed.defaults import (
    AS_OF_TIME,
    LOAD_CUTOFFS,
    MAIN_BUCKET,
    REPORT_DAY,
    REPORT_MONTH,
)
from rainshed.errors import CheckFailed
from rainshed.functions.object_keys import RAW_PREFIX
from rainshed.functions.weather import with_fact_columns
from rainshed.jobs.backfill import backfill
from rainshed.jobs.catalog import (
    default_database_name,
    build_partition_inventory,
    register_tables,
    read_catalog_table,
)
from rainshed.jobs.curate import curate
from rainshed.jobs.daily import compute_daily_totals, load_period, run_day
from rainshed.jobs.export import export_csv, read_export
from rainshed.jobs.file_validation import FileValidation
from rainshed.jobs.incremental import IncrementalLoad
from rainshed.jobs.landing import land
from rainshed.jobs.new_measure import backfill_measure
from rainshed.jobs.publish import (
    merge_newer,
    overwrite_days,
    publish_version,
    upsert_locations,
)
from rainshed.jobs.quarantine import curate_partially, split_readings
from rainshed.model import FACT_TABLE, OBSERVATION_COLUMNS
from rainshed.operators.documents import normalize
from rainshed.operators.latest import latest_readings
from rainshed.sources.lake import (
    BUCKET_SCOPE,
    restore_dimension,
    restore_fact,
    restore_lake,
    create_scratch_lake,
)
from rainshed.sources.objects import (
    bucket_root,
    read_buckets,
    write_buckets,
    write_objects,
)
from rainshed.sources.scratch import create_scratch_folder
from rainshed.sources.snapshot import (
    read_documents,
    read_source,
    read_table,
    repartition_for_parallelism,
)

log = logging.getLogger(__name__)


def land_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each usable response to the raw zone and return a listing of the landed documents."""
    return land(*read_source(spark, data_dir), create_scratch_lake(spark).root)


def normalize_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all raw documents into typed hourly rows, including invalid and duplicate rows."""
    return normalize(read_documents(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested staged reading for each location and hour."""
    return latest_readings(read_table(spark, data_dir, "hourly_readings"))


def curate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each bucket's raw JSON files and return the fact rows of buckets that pass the quality gate."""
    lake = create_scratch_lake(spark, BUCKET_SCOPE)
    buckets = write_buckets(read_documents(spark, data_dir), lake.path("buckets"))
    curate(read_buckets(buckets, lake.path("buckets"), RAW_PREFIX), lake.curated)
    return lake.curated.fact.read()


def curate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each bucket's documents and return the location dimensions of buckets that pass the quality gate."""
    lake = create_scratch_lake(spark, BUCKET_SCOPE)
    curate(read_documents(spark, data_dir), lake.curated)
    return lake.curated.dimension.read()


def curate_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each bucket's documents and return the metrics and quality gate result of each run."""
    report = curate(
        read_documents(spark, data_dir),
        create_scratch_lake(spark, BUCKET_SCOPE).curated,
    )
    return report.drop("documents_lacking_fields")


def curate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each bucket's valid rows, quarantine the rest, and return a report covering every document."""
    return curate_partially(
        read_documents(spark, data_dir), create_scratch_lake(spark, BUCKET_SCOPE)
    )


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged readings into accepted and quarantined rows, and return the quarantined rows."""
    _, quarantined = split_readings(
        read_table(spark, data_dir, "hourly_readings"), create_scratch_lake(spark)
    )
    return quarantined


def register_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the fact and dimension as external tables and count each partition's rows through the catalog."""
    lake = restore_lake(spark, data_dir)
    register_tables(lake, default_database_name(lake))
    return build_partition_inventory(spark, default_database_name(lake))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the main bucket and return daily fact totals, or no rows if a data check fails."""
    lake = create_scratch_lake(spark)
    documents = read_documents(spark, data_dir).filter(
        col("bucket_name") == MAIN_BUCKET
    )
    write_objects(documents.select("object_key", "body"), lake.root)
    try:
        run_day(
            *read_source(spark, data_dir),
            lake,
            default_database_name(lake),
            REPORT_DAY,
            pause_seconds=0
        )
    except CheckFailed as error:
        log.warning("The run for %s stopped: %s", REPORT_DAY, error)
        return compute_daily_totals(lake.curated.fact.read().limit(0))
    return compute_daily_totals(
        read_catalog_table(spark, default_database_name(lake), FACT_TABLE)
    )


def period_load_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report month into an empty lake and return weather by city, or no rows if the quality gate fails."""
    lake = create_scratch_lake(spark)
    try:
        return load_period(
            *read_source(spark, data_dir),
            lake,
            default_database_name(lake),
            *REPORT_MONTH
        )
    except CheckFailed as error:
        log.warning("The load stopped: %s", error)
        return summarize_by_city(
            lake.curated.fact.read(), lake.curated.dimension.read()
        )


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report month day by day and return each day's status and metrics."""
    return backfill(
        *read_source(spark, data_dir), create_scratch_lake(spark), *REPORT_MONTH
    )


def overwrite_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact table's partitions for the days in the staged batch and return the updated table."""
    fact = restore_fact(create_scratch_lake(spark), data_dir)
    overwrite_days(fact, read_table(spark, data_dir, "hourly_readings"))
    return fact.read()


def merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch into the fact table and return each key with its merge action."""
    fact = restore_fact(create_scratch_lake(spark), data_dir)
    return merge_newer(fact, read_table(spark, data_dir, "hourly_readings"))


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert locations from the staged readings into the dimension table, keeping one row per location."""
    dimension = restore_dimension(create_scratch_lake(spark), data_dir)
    return upsert_locations(dimension, read_table(spark, data_dir, "hourly_readings"))


def incremental_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw documents incrementally, one run per cutoff, and return each run's metrics."""
    load = IncrementalLoad(create_scratch_lake(spark, BUCKET_SCOPE))
    for cutoff in LOAD_CUTOFFS:
        load.run(read_documents(spark, data_dir), cutoff)
    return load.history()


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every bucket's files, land the responses in the main bucket, then validate the new files."""
    lake = create_scratch_lake(spark)
    buckets_dir = lake.path("buckets")
    write_buckets(
        repartition_for_parallelism(read_table(spark, data_dir, "raw_objects")),
        buckets_dir,
    )
    validation = FileValidation(
        spark, buckets_dir, lake.path("verdicts"), per_bucket=True
    )
    validation.run()
    land(*read_source(spark, data_dir), bucket_root(buckets_dir, MAIN_BUCKET))
    validation.run()
    return validation.verdicts()


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact and two staged loads as versions, roll back the last, and return daily totals per version."""
    fact = create_scratch_lake(spark).curated.fact_versions
    readings = read_table(spark, data_dir, "hourly_readings")
    is_earlier = (col("ingested_at") < AS_OF_TIME).eqNullSafe(True)
    fact.publish(
        with_fact_columns(read_table(spark, data_dir, FACT_TABLE)),
        "as published before",
    )
    last_good_version = publish_version(
        fact, readings.filter(is_earlier), "earlier fetches"
    )
    publish_version(fact, readings.filter(~is_earlier), "later fetches")

    def compute_version_totals(version: int) -> DataFrame:
        daily_totals = compute_daily_totals(
            fact.read(version), avg("temperature_c").alias("avg_temperature_c")
        )
        return daily_totals.select(lit(version).alias("version_no"), "*")

    return reduce(
        DataFrame.union,
        map(compute_version_totals, range(1, fact.restore(last_good_version) + 1)),
    )


def backfill_new_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill cloud cover from the raw documents into the fact table and return the updated table."""
    lake = create_scratch_lake(spark)
    restore_fact(lake, data_dir)
    backfill_measure(lake.curated, read_documents(spark, data_dir), "cloud_cover")
    return lake.curated.fact.read().select(*OBSERVATION_COLUMNS, "cloud_cover")


def export_flat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table with location attributes as monthly CSV folders and return the exported rows."""
    output_dir = create_scratch_folder(spark, "export")
    export_csv(
        read_table(spark, data_dir, FACT_TABLE),
        read_table(spark, data_dir, "locations"),
        output_dir,
    )
    return read_export(spark, output_dir)
