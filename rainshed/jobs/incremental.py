"""Incremental loads: parse only the raw documents that no earlier run has loaded.

The manifest lists the documents of each run, and the ledger holds each run's counters. A run is committed only
once its ledger entry is marked complete, which happens last. An interrupted run is retried with the same run
number, and every step before the commit is idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegerType, LongType

from rainshed.jobs.publish import compared_with_fact, fact_key
from rainshed.jobs.upsert import apply_changes
from rainshed.model import OBSERVATION_COLUMNS, build_schema
from rainshed.operators.documents import (
    explode_hourly_rows,
    is_reading,
    is_first_document_row,
)
from rainshed.operators.quality import is_invalid, filter_valid_rows
from rainshed.parallel import run_concurrently
from rainshed.sources.lake import Lake
from rainshed.sources.objects import list_objects, with_object_bodies
from rainshed.sources.runs import (
    complete_run,
    get_next_run_number,
    record_run,
    read_previous_runs,
)
from rainshed.sources.scratch import materialize, staged

_COUNTERS = ("document_count", "invalid_count", "touched_keys", "new_keys")


class IncrementalLoad:
    """Incrementally load raw documents into the fact table of a single lake, or of one lake per bucket."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._scope = lake.scope
        # A document that was landed again under the same key is a new version and is reloaded.
        self._version = (*lake.scope, "object_key", "last_modified")
        run_no_type = IntegerType()
        self.fact = lake.curated.fact_with(first_run_no=run_no_type)
        self.manifest = lake.table(
            "control/manifest",
            build_schema(*self._version, run_no=run_no_type),
            ("run_no",),
        )
        counter_types = dict.fromkeys(_COUNTERS, LongType())
        self.ledger = lake.table(
            "control/load_runs",
            build_schema(*lake.scope, run_no=run_no_type, **counter_types),
            ("run_no",),
        )

    def run(self, documents: DataFrame, modified_before: datetime | None = None) -> int:
        """Upsert valid rows from unprocessed documents, keeping the latest fetch per key; return the run number."""
        run_no = get_next_run_number(self.ledger)
        if modified_before is not None:
            documents = documents.filter(col("last_modified") < modified_before)
        self._load(
            documents if run_no == 1 else self._unseen_documents(documents, run_no),
            run_no,
        )
        return run_no

    def run_on_folder(self, raw_path: str) -> int:
        """Like :meth:`run`, but for files in the nested folders under ``raw_path``. Only new files are opened."""
        run_no = get_next_run_number(self.ledger)
        self._load(
            with_object_bodies(
                self._unseen(list_objects(self._spark, raw_path), run_no), raw_path
            ),
            run_no,
        )
        return run_no

    def history(self) -> DataFrame:
        """Return the counters of each run that loaded documents, with the cumulative key count as ``fact_rows``."""
        cumulative_window = Window.partitionBy(*self._scope).orderBy("run_no")
        return self.ledger.read().withColumn(
            "fact_rows", F.sum("new_keys").over(cumulative_window)
        )

    def _load(self, documents: DataFrame, run_no: int) -> None:
        rows = explode_hourly_rows(documents, self._version, keep_empty=True)
        with (
            staged(
                rows.select(*self._version, "hour_index", *OBSERVATION_COLUMNS)
            ) as parsed,
            compared_with_fact(self.fact, filter_valid_rows(parsed)) as classified,
        ):
            # Record the run that first inserted each key, so a retry reports the same number of new keys.
            first_run_no = when(col("action") == "inserted", run_no).otherwise(
                col("first_run_no")
            )
            changes = classified.withColumn("first_run_no", first_run_no)
            run_concurrently(
                self._spark,
                lambda: apply_changes(self.fact, changes, fact_key(self.fact)),
                lambda: record_run(
                    self.manifest,
                    run_no,
                    parsed.filter(is_first_document_row()).select(*self._version),
                ),
                lambda: record_run(
                    self.ledger, run_no, self._counters(parsed, changes, run_no)
                ),
            )
        complete_run(self.ledger, run_no)

    def _unseen(self, listing: DataFrame, run_no: int) -> DataFrame:
        return listing.join(
            read_previous_runs(self.manifest, run_no), list(self._version), "left_anti"
        )

    def _unseen_documents(self, documents: DataFrame, run_no: int) -> DataFrame:
        """Return documents not in the manifest, comparing only keys to avoid shuffling or parsing older bodies."""
        new_versions = materialize(
            self._unseen(documents.select(*self._version), run_no)
        )
        [(min_modified_micros,)] = new_versions.agg(
            unix_micros(F.min("last_modified"))
        ).collect()
        recent = documents.filter(
            col("last_modified")
            >= timestamp_micros(lit(min_modified_micros).cast("bigint"))
        )
        return recent.join(new_versions, list(self._version), "left_semi")

    def _counters(
        self, parsed: DataFrame, changes: DataFrame, run_no: int
    ) -> DataFrame:
        row_flags = parsed.select(
            *self._scope,
            is_first_document_row().alias("document_count"),
            (is_reading() & is_invalid()).alias("invalid_count"),
        )
        key_flags = changes.select(
            *self._scope,
            lit(True).alias("touched_keys"),
            (col("first_run_no") == run_no).alias("new_keys"),
        )
        flags = row_flags.unionByName(key_flags, allowMissingColumns=True)
        return flags.groupBy(*self._scope).agg(
            *(count_if(name).alias(name) for name in _COUNTERS)
        )
