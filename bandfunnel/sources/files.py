"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def full_path(self) -> str:
        """The normalized, fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if the path exists, so that a job can fail fast."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others, or ``None`` if nothing matches."""
        entries = self._entries(pattern)
        return entries[-1].getPath().getName() if entries else None

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        target.require_absent()
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically by writing and renaming a temporary file. The path must not exist."""
        parent_dir = self._hadoop_path.getParent().toString()
        temp_file = Location(self.spark, f"{parent_dir}/_draft-{uuid4().hex}")
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Return a unique subdirectory path without creating it."""
        return ManagedFolder(self.spark, f"{self.path}/{prefix}{uuid4().hex}")

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory and delete it when the ``with`` block exits."""
        temp_dir = self.new_subfolder(f"{prefix}-")
        self._fs.mkdirs(temp_dir._hadoop_path)
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    def _entries(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []


class ManagedFolder(Location):
    """A directory from :meth:`Location.new_subfolder`, or a path inside one. Only these paths are ever deleted."""

    def __truediv__(self, name: str) -> ManagedFolder:
        return ManagedFolder(self.spark, f"{self.path}/{name}")

    def remove(self) -> None:
        """Delete this path recursively."""
        self._fs.delete(self._hadoop_path, True)
