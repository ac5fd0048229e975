"""Small-file operations on any file system Spark supports, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


def _hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _file_system(spark: SparkSession, location: str):
    return _hadoop_path(spark, location).getFileSystem(spark._jsc.hadoopConfiguration())


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder in `parent` and delete it on exit."""
    temp_dir = f"{parent}/spool-{uuid.uuid4().hex}"
    fs = _file_system(spark, temp_dir)
    path = _hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


class Folder:
    """Helper for listing a folder and reading or creating small files. Methods take relative paths."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark
        self._system = _file_system(spark, self.location)

    def _path(self, rel_path: str):
        return _hadoop_path(self._spark, f"{self.location}/{rel_path}")

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without scheme or host."""
        return self._system.makeQualified(self._path("")).toUri().getPath()

    def exists(self, rel_path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(rel_path))

    def is_folder(self, rel_path: str) -> bool:
        """Return whether the path is an existing folder."""
        return self._system.isDirectory(self._path(rel_path))

    def _glob(self, pattern: str):
        path = _hadoop_path(self._spark, f"{escape_glob(self.location)}/{pattern}")
        return self._system.globStatus(path) or []

    @staticmethod
    def _relative(status, pattern: str) -> str:
        parts = status.getPath().toString().split("/")
        return "/".join(parts[-len(pattern.split("/")) :])

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [self._relative(status, pattern) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path in name order that matches a glob pattern, or None."""
        statuses = self._glob(pattern)
        return self._relative(statuses[-1], pattern) if statuses else None

    def filled_files(self, pattern: str) -> dict[str, int]:
        """Map each non-empty file matching a glob pattern to its modification time in epoch ms."""
        statuses = (
            status
            for status in self._glob(pattern)
            if status.isFile() and status.getLen()
        )
        return {
            self._relative(status, pattern): status.getModificationTime()
            for status in statuses
        }

    def size(self, rel_path: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(rel_path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; raise OSError if the target exists or the rename fails."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target} in {self.location}")

    def remove_own(self, rel_path: str) -> None:
        """Recursively delete a randomly named subfolder that the caller created in this run."""
        self._system.delete(self._path(rel_path), True)

    def read_text(self, rel_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._system.open(self._path(rel_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, rel_path: str, text: str) -> None:
        """Atomically create a small text file; raise FileExistsError if it already exists."""
        temp_path = self._path(f"{rel_path}.{uuid.uuid4().hex}")
        target = self._path(rel_path)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{self.location}/{rel_path}")
