"""Audit queries that run against the snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainshed.audits import distribution, listing, objects, published, raw, staged
from rainshed.defaults import REFERENCE_TIME, MAIN_BUCKET, REPORT_MONTH, SCHEDULED_DAYS
from rainshed.model import DIMENSION_TABLE, FACT_TABLE
from rainshed.operators.quality import measure_quality
from rainshed.sources.snapshot import read_documents, read_source, read_table


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API call outcomes and locations with no successful call, per period."""
    return raw.count_outcomes_by_period(read_table(spark, data_dir, "api_responses"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API call outcomes per attempt number."""
    return raw.count_outcomes_by_attempt(read_table(spark, data_dir, "api_responses"))


def unserved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured locations that received no data for a period, with the reason."""
    return raw.unserved_locations(*read_source(spark, data_dir))


def validate_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each storage notification references only raw JSON files, and report the first invalid object."""
    events = read_table(spark, data_dir, "storage_events")
    return objects.validate_notifications(
        events, read_table(spark, data_dir, "raw_objects")
    )


def raw_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw documents with missing required fields, whose rows would otherwise be dropped silently."""
    return raw.find_schema_violations(read_documents(spark, data_dir))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types observed in raw documents to detect added fields, renames and type changes."""
    return raw.build_field_inventory(read_documents(spark, data_dir))


def raw_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw document has the expected object key and covers its period."""
    return raw.audit_extracts(read_documents(spark, data_dir))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged batch's rows, invalid rows and duplicate keys, and report whether it passes the quality gate."""
    return measure_quality(read_table(spark, data_dir, "hourly_readings"))


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations in the staged readings for each rule in the rule table."""
    readings = read_table(spark, data_dir, "hourly_readings")
    return staged.apply_rule_table(
        readings, read_table(spark, data_dir, "quality_rules")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged measure as a basis for defining quality rules."""
    return staged.profile_columns(read_table(spark, data_dir, "hourly_readings"))


def readings_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged readings with current location attributes and flag rows whose attributes are outdated."""
    readings = read_table(spark, data_dir, "hourly_readings")
    return staged.with_location_attributes(
        readings, read_table(spark, data_dir, "locations")
    )


def location_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each configured location was fetched within the last day."""
    readings = read_table(spark, data_dir, "hourly_readings")
    return staged.check_freshness(
        read_table(spark, data_dir, "locations"), readings, REFERENCE_TIME
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the first-arrival delay of hourly readings to size a load's lookback window."""
    return staged.compute_arrival_delays(read_table(spark, data_dir, "hourly_readings"))


def skew_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five locations with the most staged rows, with their share of the table."""
    return distribution.find_top_keys(
        read_table(spark, data_dir, "hourly_readings"), "location_id"
    )


def hot_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the staged readings per location, including exact distinct counts."""
    return distribution.compute_location_totals(
        read_table(spark, data_dir, "hourly_readings")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that would skew a join or aggregation on location, city or state."""
    return distribution.find_heavy_hitters(
        read_table(spark, data_dir, "hourly_readings"), ("location_id", "city", "state")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location and key counts in the staged readings, per day and overall."""
    return distribution.estimate_distinct_keys(
        read_table(spark, data_dir, "hourly_readings")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the staged measures to monitor drift in the source data."""
    measures = ("temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh")
    return distribution.estimate_daily_quantiles(
        read_table(spark, data_dir, "hourly_readings"), measures
    )


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys, orphaned fact rows and unreferenced dimension rows."""
    fact = read_table(spark, data_dir, FACT_TABLE)
    return published.find_integrity_violations(
        fact, read_table(spark, data_dir, DIMENSION_TABLE)
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged batch with the published fact table, per day."""
    fact = read_table(spark, data_dir, FACT_TABLE)
    return published.reconcile(fact, read_table(spark, data_dir, "hourly_readings"))


def raw_fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw hours missing from the fact table and vice versa, per bucket and day and across all buckets."""
    return published.compare_with_raw(
        read_table(spark, data_dir, FACT_TABLE), read_documents(spark, data_dir)
    )


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's hourly time series."""
    return published.find_hourly_gaps(read_table(spark, data_dir, FACT_TABLE))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods to refetch per location to complete the report month."""
    fact = read_table(spark, data_dir, FACT_TABLE)
    return published.find_periods_to_refetch(
        read_table(spark, data_dir, "locations"), fact, *REPORT_MONTH
    )


def day_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which scheduled days have raw documents in the main bucket and which have curated files."""
    main_objects = read_table(spark, data_dir, "raw_objects").filter(
        col("bucket_name") == MAIN_BUCKET
    )
    return listing.count_daily_files(
        main_objects, read_table(spark, data_dir, "lake_files"), *SCHEDULED_DAYS
    )


def small_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's daily partitions from the file listing and flag those that need compaction."""
    return listing.report_fragmentation(read_table(spark, data_dir, "lake_files"))


def scan_budget_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes scanned for each possible date filter and check them against the scan budget."""
    return listing.check_scan_budget(read_table(spark, data_dir, "lake_files"))


def expired_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query results and abandoned writes in the file listing that are past the seven-day retention period."""
    return listing.find_expired_files(
        read_table(spark, data_dir, "lake_files"), REFERENCE_TIME
    )
