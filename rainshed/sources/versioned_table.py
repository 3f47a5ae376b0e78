"""A versioned, partitioned Parquet table with snapshot isolation for readers and rollback of loads.

Each load writes its partitions to its own directory, and files are never modified or deleted. A version is a
small manifest that maps each partition to a load. It is committed atomically after the data is written::

    loads/load=ID/year=Y/month=M/day=D/*.parquet
    versions/00000001.json
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from rainshed.sources import storage
from rainshed.sources.literals import create_local_df
from rainshed.sources.stored_table import StoredTable


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table under ``layout.path`` with the schema, partitioning and sort order of ``layout``."""

    layout: StoredTable

    def latest(self) -> int:
        """Return the latest version number, or 0 (the empty version) before the first load."""
        names = storage.iter_child_names(self.layout.spark, self._path("versions"))
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if not name.startswith(".")
            ),
            default=0,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Concurrent loads do not affect the result."""
        spark = self.layout.spark
        schema = self.layout.schema
        loads = self._loads(self.latest() if version is None else version)
        if not loads:
            return create_local_df(spark, [], schema)
        paths = [
            self._path("loads", load_dir, partition)
            for partition, load_dir in loads.items()
        ]
        return (
            spark.read.schema(schema)
            .option("basePath", self._path("loads"))
            .parquet(*paths)
            .select(*schema.names)
        )

    def publish(self, df: DataFrame, note: str = "") -> int:
        """Commit a version that replaces the partitions present in ``df``, and return its number.

        If a concurrent writer commits first, this commit fails with :class:`FileExistsError`.
        """
        base_version = self.latest()
        load_dir = f"load={uuid4()}"
        replace(self.layout, path=self._path("loads", load_dir)).append(df)
        partitions = self._folders_below(
            self._path("loads", load_dir), len(self.layout.partition_by)
        )
        return self._commit(
            base_version + 1,
            self._loads(base_version) | dict.fromkeys(partitions, load_dir),
            note,
        )

    def restore(self, version: int) -> int:
        """Restore an earlier version as a new one without copying data, and return the new version number."""
        return self._commit(
            self.latest() + 1, self._loads(version), f"restores version {version}"
        )

    def history(self) -> DataFrame:
        """Return the number, commit time and note of each version."""
        manifests = (
            (version, self._description(version))
            for version in range(1, self.latest() + 1)
        )
        rows = [
            (version, datetime.fromisoformat(entry["made_at"]), entry["note"])
            for version, entry in manifests
        ]
        return create_local_df(
            self.layout.spark, rows, "version_no int, made_at timestamp, note string"
        )

    def _path(self, *parts: str) -> str:
        return storage.join(self.layout.path, *parts)

    def _version_path(self, version: int) -> str:
        return self._path("versions", f"{version:08d}.json")

    def _description(self, version: int) -> dict:
        if not storage.exists(self.layout.spark, self._version_path(version)):
            raise ValueError(f"{self.layout.path} has no version {version}.")
        return json.loads(
            storage.read_text(self.layout.spark, self._version_path(version))
        )

    def _loads(self, version: int) -> dict[str, str]:
        return self._description(version)["loads"] if version else {}

    def _folders_below(self, folder: str, depth: int) -> Iterator[str]:
        for name in filter(
            lambda name: "=" in name,
            storage.iter_child_names(self.layout.spark, folder),
        ):
            subpaths = (
                self._folders_below(storage.join(folder, name), depth - 1)
                if depth > 1
                else [""]
            )
            yield from (f"{name}/{subpath}".rstrip("/") for subpath in subpaths)

    def _commit(self, version: int, loads: dict[str, str], note: str) -> int:
        manifest = json.dumps(
            {"made_at": datetime.now(UTC).isoformat(), "note": note, "loads": loads},
            indent=1,
        )
        storage.write_text(
            self.layout.spark, self._version_path(version), manifest, replace=False
        )
        return version
