"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


class FileSystem:
    """Wrapper around the Hadoop file system for `path`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. A missing directory counts as empty."""
        statuses = (
            self._hadoop.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a directory that matches a glob pattern, or None."""
        matches = self._hadoop.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def matching(self, directory: str, pattern: str) -> list[str]:
        """List the paths under a directory that match a glob pattern."""
        matches = self._hadoop.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return [match.getPath().toString() for match in matches or []]

    def listing_digest(self, directory: str) -> str:
        """Return a SHA-256 digest of the paths, sizes and modification times of all files under a directory."""
        statuses = self._hadoop.listFiles(self._path(directory), True)
        entries = []
        while statuses.hasNext():
            status = statuses.next()
            entries.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, staging_dir: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        staging_path = f"{staging_dir}/_draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_path, path)

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def make_temporary_folder(self, directory: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        self._hadoop.deleteOnExit(self._path(directory))

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._hadoop.setTimes(self._path(path), epoch_millis, -1)

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories the caller just created under a new random name."""
        self._hadoop.delete(self._path(directory), True)
