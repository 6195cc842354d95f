"""Read and write small metadata files on the cluster's configured file system."""

import json
from typing import Any

from pyspark.sql import SparkSession

from haulcast.session import unique_name


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._locate(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._files.isFile(self._locate(name))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._locate(f"draft-{unique_name()}")
        target_path = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer created {self.path}/{name} first.")

    def _locate(self, name: str) -> Any:
        return self._new_path(f"{self.path}/{name}")


class Journal:
    """A commit log of JSON records, versioned from 1. Written data is visible once committed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def last_number(self) -> int:
        """Return the latest version, or 0 if the journal is empty."""
        # Versions are contiguous, so a binary search avoids listing a long journal.
        low, high = 0, 1
        while self._has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def read(self, version: int) -> dict[str, Any]:
        """Read the record for the given version."""
        return json.loads(self._folder.read_text(_journal_file_name(version)))

    def write(self, version: int, record: dict[str, Any]) -> None:
        """Write a record, failing if the version already exists."""
        self._folder.create(_journal_file_name(version), json.dumps(record).encode())

    def _has(self, version: int) -> bool:
        return bool(self._folder.matching(_journal_file_name(version)))


def _journal_file_name(version: int) -> str:
    return f"{version:010d}.json"
