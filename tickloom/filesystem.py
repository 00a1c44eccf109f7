"""File system operations that the DataFrame API does not provide."""

import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

FILE_DOES_NOT_EXIST = "file does not exist"


class StoragePath:
    """A path on any Hadoop-compatible file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._storage = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._storage.makeQualified(self._path).toString()

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the matching files and directories, sorted."""
        statuses = self._storage.globStatus(self._path)
        if not statuses:
            return []
        # Join the paths in the JVM, since fetching them individually takes several Py4J calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._storage.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._storage.rename(temp_path, self._path):
            raise OSError(f"could not create {self.qualified()}")

    def make_temporary_child(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        child = self._storage.makeQualified(self._path_class(self._path, name))
        if self._storage.exists(child):
            raise FileExistsError(child.toString())
        self._storage.mkdirs(child)
        self._storage.deleteOnExit(child)
        return child.toString()

    def remove(self) -> None:
        """Recursively delete the directory. Use only on uniquely named directories created by the current run."""
        self._storage.cancelDeleteOnExit(self._path)
        self._storage.delete(self._path, True)


def arrow_location(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it. For use on executors."""
    uri_match = re.fullmatch(
        r"(?:([A-Za-z][\w+.-]*):(?=/))?(?://([^/]*))?(.*)", path, re.DOTALL
    )
    scheme, authority, location = uri_match.groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(location)}"
    )


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern matches no file or directory."""
    if not StoragePath(spark, path).matches():
        raise FileNotFoundError(f"{FILE_DOES_NOT_EXIST}: {path}")
