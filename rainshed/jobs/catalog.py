"""Register a lake's curated directories as external tables so they can be queried by name."""

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, countDistinct, format_string, lit

from rainshed.model import DAY_PARTS, DIMENSION_TABLE, FACT_TABLE
from rainshed.plans.statements import (
    read_bundled_script,
    escape_sql_literal,
    lake_parameters,
    quote_identifier,
    split_statements,
)
from rainshed.sources import storage
from rainshed.sources.lake import Lake

_CURRENT_DATABASE_LOCK = RLock()


def default_database_name(lake: Lake) -> str:
    """Derive a database name from a hash of the lake's root path, for runs that do not specify one."""
    return f"weather_{sha256(storage.qualify_path(lake.spark, lake.root).encode()).hexdigest()[:12]}"


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table through the catalog."""
    return spark.table(f"{quote_identifier(database)}.{table}")


@contextmanager
def inside_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Resolve unqualified table names in ``database``, restoring the previous database on exit or error.

    The current database is session-wide state, so a lock serialises these blocks across threads.
    """
    with _CURRENT_DATABASE_LOCK:
        previous_database = spark.catalog.currentDatabase()
        spark.sql(f"USE {quote_identifier(database)}")
        try:
            yield
        finally:
            spark.catalog.setCurrentDatabase(previous_database)


def _require_location(spark: SparkSession, table_name: str, expected_path: str) -> None:
    actual_path = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}")
        .filter("col_name = 'Location'")
        .first()["data_type"]
    )
    if storage.qualify_path(spark, expected_path) not in (
        storage.qualify_path(spark, path)
        for path in (actual_path, unquote(actual_path))
    ):
        raise ValueError(
            f"{table_name} already stands for {actual_path}, not for {expected_path}."
        )


def _declare_added_measures(lake: Lake, table_name: str) -> None:
    for name, data_type in lake.curated.added_measures().items():
        if name not in lake.spark.table(table_name).columns:
            lake.spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMN {quote_identifier(name)} {data_type.simpleString()}"
            )


def prepare_database(lake: Lake, database: str) -> None:
    """Create the database and table directories if missing, and add new measures to a registered fact table.

    Raises :class:`ValueError` if the database's tables point to another lake.
    """
    spark = lake.spark
    database_path = escape_sql_literal(
        storage.qualify_path(spark, lake.path("catalog"))
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION '{database_path}'"
    )
    for table in (FACT_TABLE, DIMENSION_TABLE):
        qualified_name = f"{quote_identifier(database)}.{table}"
        if spark.catalog.tableExists(qualified_name):
            _require_location(spark, qualified_name, lake.path("curated", table))
            if table == FACT_TABLE:
                _declare_added_measures(lake, qualified_name)
        storage.make_folder(spark, lake.path("curated", table))


def register_tables(lake: Lake, database: str) -> None:
    """Register the fact and dimension tables if missing, and discover new fact partitions."""
    prepare_database(lake, database)
    for statement in split_statements(
        read_bundled_script("catalog"), lake_parameters(lake, database)
    ):
        lake.spark.sql(statement)
    # The session caches file listings, and the dimension's files may have been replaced since they were cached.
    lake.spark.catalog.refreshTable(f"{quote_identifier(database)}.{DIMENSION_TABLE}")


def build_partition_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Count rows and locations per partition of both registered tables; the dimension's partition spec is ``''``."""
    count_exprs = (
        count("*").alias("row_count"),
        countDistinct("location_id").alias("location_count"),
    )
    daily_counts = (
        read_catalog_table(spark, database, FACT_TABLE)
        .groupBy(*DAY_PARTS)
        .agg(*count_exprs)
    )
    fact_counts = daily_counts.select(
        lit(FACT_TABLE).alias("table_name"),
        format_string("year=%d/month=%d/day=%d", *DAY_PARTS).alias("partition_spec"),
        "row_count",
        "location_count",
    )
    dimension_counts = read_catalog_table(spark, database, DIMENSION_TABLE).agg(
        *count_exprs
    )
    return fact_counts.union(
        dimension_counts.select(lit(DIMENSION_TABLE), lit(""), "*")
    )
