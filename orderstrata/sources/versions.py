"""Versioned storage for tables and models, with a new folder and a commit marker for each write.

Writing the marker commits a version atomically. The markers identify which folders are active and
which can be expired, without needing a catalog. A failed write has no marker and is never read as
data.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderstrata.sources import folders

_REPLACES_ALL = "_REPLACES_ALL"
_REPLACES_ITS_PARTITIONS = "_REPLACES_ITS_PARTITIONS"

# Suffix of an empty subfolder that acts as a tombstone for a dropped partition.
DROPPED_SUFFIX = ".dropped"


@dataclass(frozen=True)
class Versions:
    """Tracks the versions under ``folder``. Their timestamp-prefixed names sort chronologically."""

    spark: SparkSession
    folder: str

    def new(self, suffix: str = "") -> str:
        """Allocate the folder path for a new version."""
        return folders.allocate_owned_folder(self.folder, suffix)

    def mark(self, version: str, replaces_all: bool = True) -> None:
        """Commit ``version`` as a full overwrite, or as an overwrite of only its partitions."""
        marker = _REPLACES_ALL if replaces_all else _REPLACES_ITS_PARTITIONS
        folders.write_text(self.spark, f"{version}/{marker}", "")

    def newest(self) -> str | None:
        """Return the latest committed version, if any."""
        for name in reversed(folders.list_subfolders(self.spark, self.folder)):
            for marker in (_REPLACES_ALL, _REPLACES_ITS_PARTITIONS):
                if folders.exists(self.spark, f"{self.folder}/{name}/{marker}"):
                    return f"{self.folder}/{name}"
        return None

    def in_force(self) -> list[str]:
        """Return active versions in order: the last full overwrite, if any, and later commits."""
        return self._history()[1]

    def partitions(self) -> dict[str, str]:
        """Map each partition folder name to the latest active version that contains it."""
        latest_versions = {}
        for version, name in self._partition_folders():
            if name.endswith(DROPPED_SUFFIX):
                latest_versions.pop(name.removesuffix(DROPPED_SUFFIX), None)
            else:
                latest_versions[name] = version
        return latest_versions

    def unused(self) -> list[str]:
        """Return the folders superseded by later writes, excluding any write in progress."""
        superseded, active_versions = self._history()
        if len(active_versions) < 2:
            return superseded
        latest_versions = self.partitions()
        return superseded + [
            f"{version}/{name}"
            for version, name in self._partition_folders()
            if version != latest_versions.get(name)
            and not name.endswith(DROPPED_SUFFIX)
        ]

    def expire(self) -> list[str]:
        """Delete the unused folders owned by this run and return the rest for a retention job."""
        return [
            folder
            for folder in self.unused()
            if not folders.remove_if_owned(self.spark, folder)
        ]

    def _history(self) -> tuple[list[str], list[str]]:
        """Return a tuple of (fully superseded or abandoned versions, active versions)."""
        versions = [
            f"{self.folder}/{name}"
            for name in folders.list_subfolders(self.spark, self.folder)
        ]
        partition_commits, abandoned = [], []
        while versions:
            version = versions.pop()
            if folders.exists(self.spark, f"{version}/{_REPLACES_ITS_PARTITIONS}"):
                partition_commits.append(version)
            elif folders.exists(self.spark, f"{version}/{_REPLACES_ALL}"):
                return versions + abandoned, [version, *reversed(partition_commits)]
            elif partition_commits:
                abandoned.append(version)
        return abandoned, partition_commits[::-1]

    def _partition_folders(self) -> list[tuple[str, str]]:
        return [
            (version, name)
            for version in self.in_force()
            for name in folders.list_subfolders(self.spark, version)
        ]
