"""The storage layout of a data lake: its paths and tables."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, struct, to_json
from pyspark.sql.types import DataType, StructType

from rainshed.functions.object_keys import RAW_PREFIX
from rainshed.functions.weather import with_fact_columns
from rainshed.model import (
    DAY_PARTS,
    DIMENSION_TABLE,
    FACT_COLUMNS,
    FACT_TABLE,
    KEY,
    LOCATION_COLUMNS,
    build_schema,
)
from rainshed.parallel import run_concurrently
from rainshed.sources import storage
from rainshed.sources.scratch import create_scratch_folder
from rainshed.sources.snapshot import read_table
from rainshed.sources.storage import join
from rainshed.sources.stored_table import StoredTable
from rainshed.sources.versioned_table import VersionedTable

BUCKET_SCOPE = ("bucket_name",)


@dataclass(frozen=True)
class CuratedArea:
    """The star schema under ``path`` and the location of its latest quality report.

    ``scope`` lists the columns that identify a lake, such as :data:`BUCKET_SCOPE`. They become the top-level
    partition columns, so one Spark job can process any number of lakes, each in its own folders.
    """

    spark: SparkSession
    path: str
    quality_path: str
    scope: tuple[str, ...] = ()

    @property
    def _measures_path(self) -> str:
        return join(self.path, "_added_measures")

    def added_measures(self) -> dict[str, DataType]:
        """Return the fact columns added by schema evolution. They read as null from files that lack them."""
        names = sorted(
            name
            for name in storage.iter_child_names(self.spark, self._measures_path)
            if not name.startswith(".")
        )
        return {
            name: DataType.fromDDL(
                storage.read_text(self.spark, join(self._measures_path, name))
            )
            for name in names
        }

    def add_measure(self, name: str, data_type: DataType) -> None:
        """Add a column to the fact schema for all subsequent reads and writes, without rewriting data files."""
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name) or name in (
            *self.scope,
            *FACT_COLUMNS,
        ):
            raise ValueError(f"{name!r} cannot be the name of a new measure.")
        if self.added_measures().get(name, data_type) != data_type:
            raise ValueError(f"The measure {name} already has another type.")
        storage.write_text(
            self.spark, join(self._measures_path, name), data_type.simpleString()
        )

    def fact_with(self, **extra_columns: DataType) -> StoredTable:
        """Return the fact table with job-specific metadata columns that other readers do not see."""
        measures = self.added_measures()
        schema = build_schema(*self.scope, *FACT_COLUMNS, **measures, **extra_columns)
        return StoredTable(
            self.spark,
            join(self.path, FACT_TABLE),
            schema,
            (*self.scope, *DAY_PARTS),
            KEY,
            (*measures,),
        )

    @property
    def fact(self) -> StoredTable:
        """The fact table, with one row per location and hour, partitioned by UTC day."""
        return self.fact_with()

    @property
    def fact_versions(self) -> VersionedTable:
        """A fact table that stores each load as a numbered version."""
        return VersionedTable(
            replace(self.fact, path=join(self.path, f"{FACT_TABLE}_versions"))
        )

    @property
    def dimension(self) -> StoredTable:
        """The location dimension table."""
        schema = build_schema(*self.scope, *LOCATION_COLUMNS)
        return StoredTable(
            self.spark,
            join(self.path, DIMENSION_TABLE),
            schema,
            self.scope,
            ("location_id",),
        )

    def write_report(self, report_df: DataFrame) -> None:
        """Overwrite each lake's latest quality report with one JSON file. ``report_df`` has one row per lake."""
        timestamped_df = report_df.coalesce(1).withColumn(
            "checked_at", current_timestamp()
        )
        if self.scope:
            writer = timestamped_df.write.mode("overwrite").partitionBy(*self.scope)
            writer.options(partitionOverwriteMode="dynamic", timeZone="UTC").json(
                self.quality_path
            )
        else:
            # Spark clears an unpartitioned folder before overwriting it, so a failed write would leave no report.
            [(report_json,)] = timestamped_df.select(
                to_json(struct("*"), {"timeZone": "UTC"})
            ).collect()
            storage.write_text(
                self.spark, join(self.quality_path, "report.json"), f"{report_json}\n"
            )


@dataclass(frozen=True)
class Lake:
    """The standard layout under one storage root: ``raw``, ``curated``, ``quality`` and so on."""

    spark: SparkSession
    root: str
    scope: tuple[str, ...] = ()

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return join(self.root, *parts)

    @property
    def raw_path(self) -> str:
        """The folder containing the raw weather documents."""
        return self.path(RAW_PREFIX)

    @property
    def curated(self) -> CuratedArea:
        """The star schema and its quality report."""
        return CuratedArea(
            self.spark, self.path("curated"), self.path("quality", "latest"), self.scope
        )

    def table(
        self, folder: str, schema: StructType | str, partition_by: tuple[str, ...] = ()
    ) -> StoredTable:
        """Return an auxiliary table under the lake root, such as a quarantine table or a job ledger."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return StoredTable(self.spark, self.path(folder), schema, partition_by)


def create_scratch_lake(spark: SparkSession, scope: tuple[str, ...] = ()) -> Lake:
    """Create an empty temporary lake that is deleted when the application exits."""
    return Lake(spark, create_scratch_folder(spark, "lake"), scope)


def restore_fact(
    lake: Lake, data_dir: str, table_name: str = FACT_TABLE
) -> StoredTable:
    """Load an empty lake's fact table from a snapshot, dropping rows with null ``observed_at`` but keeping duplicates.

    A snapshot input split can hold more rows than a task can sort in memory, so the rows are repartitioned.
    """
    fact = lake.curated.fact
    snapshot_df = read_table(lake.spark, data_dir, table_name).filter(
        "observed_at IS NOT NULL"
    )
    fact.append(fact.sliced(with_fact_columns(snapshot_df)), keep_layout=True)
    return fact


def restore_dimension(
    lake: Lake, data_dir: str, table_name: str = DIMENSION_TABLE
) -> StoredTable:
    """Load an empty lake's dimension table from a snapshot."""
    lake.curated.dimension.append(
        read_table(lake.spark, data_dir, table_name), keep_layout=True
    )
    return lake.curated.dimension


def restore_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and load its fact and dimension tables from a snapshot."""
    lake = create_scratch_lake(spark)
    run_concurrently(
        spark,
        lambda: restore_fact(lake, data_dir),
        lambda: restore_dimension(lake, data_dir),
    )
    return lake
