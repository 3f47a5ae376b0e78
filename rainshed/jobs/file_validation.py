"""Incrementally validate the files in a lake folder, from any producer. Each pass opens only new or changed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import IntegerType, LongType, StringType

from rainshed.audits.objects import classify_object
from rainshed.functions.object_keys import is_raw_json_key
from rainshed.model import build_schema
from rainshed.sources import storage
from rainshed.sources.objects import (
    list_objects,
    with_object_bodies,
    split_bucket_and_key,
)
from rainshed.sources.runs import (
    complete_run,
    get_next_run_number,
    record_run,
    read_previous_runs,
)
from rainshed.sources.scratch import staged
from rainshed.sources.stored_table import StoredTable

# Directory depth from the lake root to the location folders: raw, weather, period and location.
_FOLDER_LEVELS = 4


class FileValidation:
    """Validate the files under ``folder`` and store the results in a table at ``results_path``.

    With ``per_bucket``, the folder contains multiple lakes in the layout produced by ``write_buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        results_path: str,
        per_bucket: bool = False,
    ):
        self._folder = storage.qualify_path(spark, folder)
        self._per_bucket = per_bucket
        self._name = ("bucket_name", "object_key") if per_bucket else ("object_key",)
        extra_columns = {
            "size_bytes": LongType(),
            "verdict": StringType(),
            "pass_no": IntegerType(),
        }
        schema = build_schema(*self._name, "last_modified", **extra_columns)
        self._table = StoredTable(
            spark, storage.qualify_path(spark, results_path), schema, ("pass_no",)
        )

    def run(self) -> int:
        """Validate files created or replaced since the last pass, and return this pass's number.

        Files with invalid object keys are not opened. An interrupted pass is ignored and rerun
        with the same number.
        """
        spark = self._table.spark
        pass_no = get_next_run_number(self._table)
        listing = list_objects(
            spark, self._folder, levels=_FOLDER_LEVELS + self._per_bucket, hidden=True
        )
        listing = listing.filter(
            ~concat(lit(f"{self._folder}/"), "path").startswith(f"{self._table.path}/")
        )
        if self._per_bucket:
            listing = split_bucket_and_key(listing)
        version_columns = [*self._name, "last_modified", "size_bytes"]
        with staged(
            listing.join(
                read_previous_runs(self._table, pass_no), version_columns, "left_anti"
            )
        ) as new_files:
            has_valid_key = is_raw_json_key(col("object_key"))
            with_bodies = with_object_bodies(
                new_files.filter(has_valid_key), self._folder
            )
            files = with_bodies.unionByName(
                new_files.filter(~has_valid_key), allowMissingColumns=True
            )
            record_run(
                self._table,
                pass_no,
                files.select(*version_columns, classify_object().alias("verdict")),
            )
        complete_run(self._table, pass_no)
        return pass_no

    def verdicts(self) -> DataFrame:
        """Return one row per completed pass and file validated in that pass."""
        return read_previous_runs(self._table, get_next_run_number(self._table)).select(
            "pass_no", *self._name, "verdict"
        )
