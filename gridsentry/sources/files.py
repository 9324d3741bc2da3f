"""Small-file I/O on any file system that Spark supports: local, HDFS or cloud storage.

These helpers can delete only files and folders created by the current run.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from gridsentry.session import checkpoint_location


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._file_system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._created: set[tuple[str, ...]] = set()

    def path(self, *parts: str) -> str:
        """Join ``parts`` onto this folder's path."""
        return "/".join((self.location, *parts))

    def uri(self) -> str:
        """Return the fully qualified URI, for tasks that open files without a Spark reader."""
        return self._file_system.makeQualified(self._at()).toUri().toASCIIString()

    def exists(self, *parts: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._file_system.exists(self._at(*parts))

    def names(self, *parts: str) -> list[str]:
        """Return the sorted non-hidden names in a subfolder, or an empty list if it is missing."""
        if not self.exists(*parts):
            return []
        statuses = self._file_system.listStatus(self._at(*parts))
        # Join the paths in the JVM to fetch them in one Py4J call instead of three per path.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_sizes(self, *parts: str) -> tuple[int, float]:
        """Return the total and mean size in bytes of the files in a subfolder."""
        summary = self._file_system.getContentSummary(self._at(*parts))
        total_bytes = summary.getLength()
        return total_bytes, total_bytes / max(summary.getFileCount(), 1)

    def read_text(self, *parts: str) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._at(*parts))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str, *parts: str) -> bool:
        """Atomically create a small text file. Return ``False`` if it already exists."""
        temp_path = self._at(*parts[:-1], f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(*parts) and self._file_system.rename(
            temp_path, self._at(*parts)
        ):
            self._created.add(parts)
            return True
        self._file_system.delete(temp_path, False)
        if not self.exists(*parts):
            raise OSError(f"could not create {self.path(*parts)}")
        return False

    def rename(self, source: str, target: str) -> None:
        """Atomically rename a subfolder. The target must not already exist."""
        if self.exists(target) or not self._file_system.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"could not create {self.path(target)}")

    def remove_own_text(self, *parts: str) -> None:
        """Delete a file only if this instance created it with :meth:`create_text`."""
        if parts in self._created:
            self._file_system.delete(self._at(*parts), False)
            self._created.remove(parts)

    def _at(self, *parts: str) -> JavaObject:
        return self._hadoop_path(self.path(*parts))

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)


class UniqueFolder(Folder):
    """A new folder with a random name, so it contains only files written by the current run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, *parts: str) -> None:
        """Recursively delete the folder or a path inside it."""
        self._file_system.delete(self._at(*parts), True)

    def remove_on_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self._file_system.mkdirs(self._at())
        self._file_system.deleteOnExit(self._at())


def create_scratch_folder(spark: SparkSession) -> UniqueFolder:
    """Create a temporary folder that all executors can access, deleted on application exit."""
    folder = UniqueFolder(spark, checkpoint_location(spark))
    folder.remove_on_exit()
    return folder


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back.

    This gives Spark accurate size statistics for join planning. A small result is broadcast,
    avoiding a shuffle of the other side; otherwise both sides are shuffled as usual.
    """
    location = create_scratch_folder(df.sparkSession).path("rows")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
