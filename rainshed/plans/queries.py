"""Entry points that run the SQL scripts and tuning benchmarks on the snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rainshed.analytics.reports import build_standard_reports
from rainshed.defaults import REPORT_DAY
from rainshed.jobs.catalog import default_database_name, register_tables
from rainshed.model import DIMENSION_TABLE, FACT_TABLE, KEY
from rainshed.parallel import run_concurrently
from rainshed.plans import tuning
from rainshed.plans.adhoc import run_query
from rainshed.plans.evidence import run_scripts
from rainshed.plans.scans import build_scan_report
from rainshed.plans.statements import read_bundled_script
from rainshed.sources.lake import (
    restore_dimension,
    restore_fact,
    restore_lake,
    create_scratch_lake,
)
from rainshed.sources.scratch import create_scratch_folder
from rainshed.sources.snapshot import read_table


def run_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog script and the standard queries on the stored tables, with an audit record per statement."""
    lake = restore_lake(spark, data_dir)
    return run_scripts(lake, default_database_name(lake), REPORT_DAY)


def adhoc_sql_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same query, with unqualified table names, against the published and the staged database."""

    def run_in_environment(
        environment: str, fact_table: str, dimension_table: str
    ) -> DataFrame:
        lake = create_scratch_lake(spark)
        restore_fact(lake, data_dir, fact_table)
        restore_dimension(lake, data_dir, dimension_table)
        register_tables(lake, default_database_name(lake))
        result = spark.read.parquet(
            run_query(
                lake, default_database_name(lake), read_bundled_script("daily_orphans")
            )
        )
        return result.select(lit(environment).alias("environment"), "*")

    published, staged = run_concurrently(
        spark,
        lambda: run_in_environment("published", FACT_TABLE, DIMENSION_TABLE),
        lambda: run_in_environment("staged", "hourly_readings", "locations"),
    )
    return published.union(staged)


def scan_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standard report's scanned bytes, savings from pruning, and whether it is within the scan budget."""
    curated = restore_lake(spark, data_dir).curated
    tables = curated.fact.read(), curated.dimension.read()
    return build_scan_report(build_standard_reports(*tables, REPORT_DAY), tables)


def plan_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plan and execution time of a filter, an aggregation and two lookup joins on the staged readings."""
    readings = read_table(spark, data_dir, "hourly_readings")
    locations = read_table(spark, data_dir, "locations")
    return tuning.explain_and_time(tuning.build_benchmark_queries(readings, locations))


def join_choice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Spark's join strategy and the input, dropped and output row counts for each common join."""
    table_names = (FACT_TABLE, DIMENSION_TABLE, "hourly_readings", "locations")
    fact, dimension, readings, locations = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return tuning.report_join_choices(
        {
            "fact_dimension": (fact, dimension, ["location_id"]),
            "readings_locations": (readings, locations, ["location_id"]),
            "readings_fact": (readings, fact, KEY),
        }
    )


def even_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the even event ids with their group ids."""
    return tuning.even_ids_with_group(read_table(spark, data_dir, "events"))


def group_lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each named group."""
    return tuning.count_by_named_group(read_table(spark, data_dir, "events"))


def partition_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staged readings' partition count and skew at baseline and with more and fewer partitions."""
    return tuning.compare_partition_layouts(
        read_table(spark, data_dir, "hourly_readings")
    )


def small_files_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reading the fact table from many small files and from a few large ones. Timings are only logged."""
    layouts = tuning.compare_file_layouts(
        read_table(spark, data_dir, FACT_TABLE), create_scratch_folder(spark, "layouts")
    )
    return layouts.drop("write_seconds", "read_seconds")
