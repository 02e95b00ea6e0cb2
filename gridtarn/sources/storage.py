"""File and folder operations on any Hadoop-supported file system: local, HDFS or S3-compatible."""

import re
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SCHEME_PATTERN = r"\A[^:/]+:(//)?"


class DirectoryEntry(NamedTuple):
    name: str
    is_folder: bool


def join(*parts: str) -> str:
    """Join the parts of a path or URI, skipping empty ones."""
    return "/".join(part.rstrip("/") for part in parts if part)


def without_globs(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one contains the other."""
    first_uri, second_uri = (
        Store(spark, path).absolute(path).rstrip("/") + "/" for path in (first, second)
    )
    return first_uri.startswith(second_uri) or second_uri.startswith(first_uri)


def without_scheme(location: str) -> str:
    return re.sub(SCHEME_PATTERN, "", location)


def input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files, including empty ones, as percent-encoded paths without a URI scheme."""
    uris = _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())
    return sorted(map(without_scheme, uris))


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether a DataFrame reads any file under the absolute path ``folder``."""
    return any(
        unquote(file).startswith(without_scheme(folder) + "/")
        for file in input_files(df)
    )


def _java_array_to_strings(spark: SparkSession, java_array: object) -> list[str]:
    """Convert a Java array's elements to strings in bulk, avoiding one JVM call per element."""
    joined = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(java_array)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


class Store:
    """A wrapper around the Hadoop ``FileSystem`` for ``location``, using the session's endpoints and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def entries(self, folder: str) -> list[DirectoryEntry]:
        """List a folder's direct children in name order, or ``[]`` if it is missing. Avoids per-file JVM calls."""
        names, statuses = self._list(folder)
        status_strings = _java_array_to_strings(self._spark, statuses) if names else []
        is_file = [
            "isDirectory=false" in status and "isDirectory=true" not in status
            for status in status_strings
        ]
        return sorted(
            DirectoryEntry(name, not is_file[i] and statuses[i].isDirectory())
            for i, name in enumerate(names)
        )

    def names(self, folder: str) -> set[str]:
        """Return the names of a folder's ``entries`` using a constant number of JVM calls."""
        return set(self._list(folder)[0])

    def is_folder(self, path: str) -> bool:
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def modified_seconds(self, path: str) -> int:
        return (
            self._files.getFileStatus(self._path(path)).getModificationTime() // 1_000
        )

    def read_bytes(self, path: str, offset: int, length: int) -> bytes:
        stream = self._files.open(self._path(path))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _list(self, folder: str) -> tuple[list[str], Any]:
        """Return a folder's entry names and their Java ``FileStatus`` array, in the same order."""
        if not self.exists(folder):
            return [], None
        statuses = self._files.listStatus(self._path(folder))
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return [
            path.rpartition("/")[2]
            for path in _java_array_to_strings(self._spark, paths)
        ], statuses


class OwnedFolder(Store):
    """A folder created by this process. These are the only paths that the package ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self.path = path

    def remove(self) -> None:
        self._files.delete(self._path(self.path), True)
        self._files.cancelDeleteOnExit(self._path(self.path))

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path(self.path))
