"""File system helpers for any Hadoop-compatible location (``file:``, ``hdfs:``, ``s3a:``)."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = (
            self._file_system.makeQualified(path).toString().rstrip("/")
        )

    def _path(self, path: str) -> JavaObject:
        return self._new_path(f"{self.location}/{path}")

    def exists(self, path: str = "") -> bool:
        return self._file_system.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._file_system.globStatus(self._path(pattern)))

    def create(self, path: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path(path))

    def names(self, path: str = "") -> list[str]:
        """Return the sorted entry names of a folder, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path(path))
        )

    def size(self, path: str = "") -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._file_system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._file_system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._file_system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source_path: str, target_path: str) -> None:
        if not self._file_system.rename(
            self._path(source_path), self._path(target_path)
        ):
            raise OSError(
                f"Could not rename {source_path} to {target_path} in {self.location}"
            )
