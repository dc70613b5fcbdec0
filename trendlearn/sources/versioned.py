"""Versioned Parquet tables with atomic commits."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendlearn.sources import paths


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer Parquet table with consecutive versions starting at 0.

    Each write attempt goes to its own directory and is committed once Spark writes the
    ``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted. An interrupted write therefore
    leaves the table unchanged, even on object stores, and retrying a version does not produce
    duplicates on read.

    The writer decides what a version contains, which determines how to read the table: the full
    result (:meth:`snapshot`), appended rows (:meth:`appended`) or replacements for some
    partitions (:meth:`partitions`).
    """

    spark: SparkSession
    path: str
    schema: str

    def commit(
        self, df: DataFrame, version: int, partition_by: str | None = None
    ) -> None:
        """Write ``df`` as ``version``. Only the latest version may be retried."""
        if self._complete(version + 1):
            raise FileExistsError(f"{self.path} is already past version {version}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        attempt_path = f"{self._version_folder(version)}/attempt-{uuid.uuid4().hex}"
        if partition_by:
            manifest = json.dumps(self._partition_folders(version - 1))
            paths.write_text(self.spark, f"{attempt_path}.json", manifest)
        writer.parquet(attempt_path, partitionBy=partition_by)

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        upper_bound = 0
        while self._complete(upper_bound):
            upper_bound = 2 * upper_bound + 1
        versions = range(upper_bound)
        return (
            bisect_left(
                versions, True, upper_bound // 2, key=lambda v: not self._complete(v)
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Read one version, by default the latest. Version -1 is the empty table."""
        version = self.last_version() if version is None else version
        return self.appended([version] if version >= 0 else [])

    def appended(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read all committed versions, or only the given ones, which must be committed."""
        if versions is None:
            versions = range(self.last_version() + 1)
        folders = {version: self._complete(version) for version in versions}
        if missing := [
            version for version, folder in folders.items() if folder is None
        ]:
            raise FileNotFoundError(f"{self.path} lacks the versions {missing}")
        return self._read(list(folders.values()))

    def partitions(self, values: set[str] | None = None) -> DataFrame:
        """Read the latest version of each partition, optionally filtered by partition value.

        Each version stores a manifest of earlier partitions, which avoids listing older versions.
        """
        folders = self._partition_folders(self.last_version())
        selected_values = folders.keys() if values is None else folders.keys() & values
        return self._read(
            [f"{self.path}/{folders[value]}" for value in selected_values]
        )

    def _partition_folders(self, version: int) -> dict[str, str]:
        """Map each partition value to its path as of ``version``, relative to the table root."""
        folders = {}
        for attempt_path in map(self._complete, range(version, -1, -1)):
            for name in paths.child_names(self.spark, attempt_path):
                _, is_partition, value = name.partition("=")
                if is_partition:
                    folders.setdefault(
                        value, f"{attempt_path}/{name}".removeprefix(f"{self.path}/")
                    )
            if paths.exists(self.spark, manifest_path := f"{attempt_path}.json"):
                return json.loads(paths.read_text(self.spark, manifest_path)) | folders
        return folders

    def _version_folder(self, version: int) -> str:
        return f"{self.path}/version-{version}"

    def _complete(self, version: int) -> str | None:
        folder = self._version_folder(version)
        for attempt in paths.child_names(self.spark, folder):
            if "." not in attempt and paths.exists(
                self.spark, f"{folder}/{attempt}/_SUCCESS"
            ):
                return f"{folder}/{attempt}"
        return None

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class ChangeLog:
    """A change log that uses tiered compaction to keep reads fast as small versions accumulate.

    Every ``fan_in``-th version compacts the preceding versions into itself, every ``fan_in``-th
    compacted version does the same for its tier, and so on. A read therefore opens a logarithmic
    number of directories, and a row is rewritten a logarithmic number of times. ``condense`` drops
    superseded rows.
    """

    table: VersionedTable
    condense: Callable[[DataFrame], DataFrame]
    fan_in: int = 32

    def append(self, changes: DataFrame, version: int) -> None:
        """Commit ``changes`` as ``version``, compacting earlier versions when due."""
        if versions_to_compact := self._holders(
            version + 1 - self._span(version), version
        ):
            changes = changes.unionByName(self.table.appended(versions_to_compact))
        self.table.commit(self.condense(changes), version)

    def before(self, version: int | None = None) -> DataFrame:
        """Read the changes before ``version``, or all committed changes by default."""
        end = self.table.last_version() + 1 if version is None else version
        return self.table.appended(self._holders(0, end))

    def _span(self, version: int) -> int:
        """Return the number of versions compacted into ``version``, including itself."""
        span = 1
        while self.fan_in > 1 and (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _holders(self, start: int, end: int) -> list[int]:
        covering_versions = []
        while end > start:
            covering_versions.append(end - 1)
            end -= self._span(end - 1)
        return covering_versions
