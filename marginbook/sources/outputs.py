"""Versioned outputs with atomic commits, so an interrupted job never exposes a partial write."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.types import StructType

from marginbook.functions.key_sets import KeySet
from marginbook.sources.folders import Folder

# Name of the single part of an unpartitioned output.
DEFAULT_PART = "all"


class NotBuiltError(LookupError):
    """Raised when an output is requested before any job has written it."""


class VersionedOutput:
    """A set of data folders, with a pointer file that lists those in the current version.

    Data is written to a new folder first and the pointer is committed last. Until then all readers,
    including the writing job, see the previous version. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._written: set[str] = set()

    def exists(self) -> bool:
        return self._pointer()["version"] > 0

    def location(self) -> str:
        """Return the current folder of an unpartitioned output."""
        return self._folder / self._current()["parts"][DEFAULT_PART]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned run folders. They are safe to delete while no job writes or reads them."""
        active_folders = {
            path.partition("/")[0] for path in self._pointer()["parts"].values()
        }
        return [
            self._folder / name
            for name in self._folder.names("run-*")
            if name not in active_folders
        ]

    def replace_files(self, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` on a new folder, commit it as the current version and return its path."""
        path = _new_run_path()
        write_fn(self._folder / path)
        self._publish({DEFAULT_PART: path})
        return self._folder / path

    def _current(self) -> dict:
        pointer = self._pointer()
        if not pointer["version"]:
            raise NotBuiltError(
                f"Nothing has been built at {self._folder.location}; run the build first."
            )
        return pointer

    def _pointer(self) -> dict:
        pointer_files = self._folder.names("_version-*.json")
        return (
            json.loads(self._folder.read_text(pointer_files[-1]))
            if pointer_files
            else {"version": 0, "parts": {}}
        )

    def _publish(
        self, new_parts: dict[str, str], outdated: Collection[str] = (), **metadata
    ) -> None:
        previous_pointer = self._pointer()
        version = previous_pointer["version"] + 1
        parts = {
            name: path
            for name, path in previous_pointer["parts"].items()
            if name not in outdated
        } | new_parts
        self._folder.create_text(
            _pointer_file_name(version),
            json.dumps({"version": version, "parts": parts, **metadata}),
        )

        # Delete this instance's own files one version after they are superseded, so long-running streams clean up.
        self._written |= {*new_parts.values(), _pointer_file_name(version)}
        retained_paths = {
            *parts.values(),
            *previous_pointer["parts"].values(),
            _pointer_file_name(version),
            _pointer_file_name(version - 1),
        }
        for path in self._written - retained_paths:
            self._folder.remove(path)
        self._written &= retained_paths


class VersionedTable(VersionedOutput):
    """A versioned Parquet table. Large tables are partitioned into named parts that are replaced independently.

    The pointer file also stores job metadata (``notes``), such as read progress, so that data and progress
    are committed atomically.
    """

    def parts(self) -> list[str]:
        return sorted(self._pointer()["parts"])

    def notes(self) -> dict:
        return self._pointer().get("notes", {})

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given parts."""
        pointer = self._current()
        paths = [
            self._folder / path
            for name, path in pointer["parts"].items()
            if parts is None or name in parts
        ]
        return self._spark.read.schema(StructType.fromJson(pointer["schema"])).parquet(
            *paths
        )

    def pattern(self) -> str:
        """Return a glob pattern matching the folders of all current parts."""
        return self._folder / f"{{{','.join(self._current()['parts'].values())}}}"

    def parts_holding(self, keys: KeySet) -> list[str]:
        """Return the names of the parts that contain any of the given keys."""
        with_folder_df = self.read().withColumn(
            "_folder", regexp_replace("_metadata.file_path", "/[^/]*$", "")
        )
        folders = [
            folder
            for (folder,) in keys.matching(with_folder_df)
            .select("_folder")
            .distinct()
            .collect()
        ]
        return [
            name
            for name, path in self._current()["parts"].items()
            if any(folder.endswith(path) for folder in folders)
        ]

    def create(self, schema: StructType) -> None:
        """Create an empty, readable table with the given schema if it does not exist."""
        if not self.exists():
            self._publish({}, schema=schema.jsonValue())

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        self.write_part(DEFAULT_PART, df, self.parts(), **notes)
        return self.read()

    def write_part(
        self, name: str, df: DataFrame, outdated: Collection[str] = (), **notes
    ) -> None:
        """Write one part, overwriting any part with the same name so that retries are idempotent."""
        path = _new_run_path()
        df.write.parquet(self._folder / path)
        self._publish({name: path}, outdated, schema=df.schema.jsonValue(), notes=notes)

    def replace_parts(
        self, outdated: Collection[str], df: DataFrame, part_column: Column, **notes
    ) -> None:
        """Drop the ``outdated`` parts and write ``df`` partitioned by ``part_column``."""
        path = _new_run_path()
        # Rebalance so small parts get one file and large parts several, regardless of the input partitioning.
        df.withColumn("part", part_column).hint("rebalance", "part").write.parquet(
            self._folder / path, partitionBy="part"
        )
        new_parts = {
            name.removeprefix("part="): f"{path}/{name}"
            for name in self._folder.names(f"{path}/part=*")
        }
        self._publish(new_parts, outdated, schema=df.schema.jsonValue(), notes=notes)

    def upsert(self, keys: KeySet, df: DataFrame, part_column: Column, **notes) -> None:
        """Replace the rows matching ``keys`` with ``df``, rewriting only the affected parts."""
        affected_parts = []
        if self.exists():
            affected_df = keys.matching(self.read()).unionByName(df)
            affected_parts = [
                name for (name,) in affected_df.select(part_column).distinct().collect()
            ]
            df = keys.others(self.read(affected_parts)).unionByName(df)
        self.replace_parts(affected_parts, df, part_column, **notes)

    def update(self, df: DataFrame, part_column: Column, **notes) -> None:
        """Sync the table to ``df``, rewriting only the parts that differ. No data is written if none differ."""
        if self.parts() in ([], [DEFAULT_PART]) and not df.isEmpty():
            self.replace_parts(self.parts(), df, part_column, **notes)
            return
        self.create(df.schema)
        signed_df = df.withColumn("_sign", lit(1)).unionByName(
            self.read().withColumn("_sign", lit(-1))
        )
        diff_df = (
            signed_df.groupBy(*df.columns)
            .agg(F.sum("_sign").alias("_surplus"))
            .filter("_surplus != 0")
        )
        if changed_parts := [
            name for (name,) in diff_df.select(part_column).distinct().collect()
        ]:
            self.replace_parts(
                [DEFAULT_PART, *changed_parts],
                df.filter(part_column.isin(changed_parts)),
                part_column,
                **notes,
            )
        elif notes != self.notes():
            self._publish({}, schema=df.schema.jsonValue(), notes=notes)

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self._publish({}, self.parts(), schema=self._current()["schema"])


def _new_run_path() -> str:
    return f"run-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid4().hex[:12]}"


def _pointer_file_name(version: int) -> str:
    return f"_version-{version:010d}.json"
