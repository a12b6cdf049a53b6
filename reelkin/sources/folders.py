"""File system operations missing from the DataFrame API, for any storage that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folders:
    """Manages the subdirectories of a root directory through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the root's fully qualified URI, including the file system scheme that Spark resolves for it."""
        return self._files.makeQualified(self._path(self._root)).toUri().toASCIIString()

    def names(self, pattern: str) -> list[str]:
        """List the subdirectories that match a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def complete(self, pattern: str) -> list[str]:
        """List the subdirectories that match a glob pattern and contain a ``_SUCCESS`` marker."""
        return [
            status.getPath().getParent().getName()
            for status in self._matching(f"{pattern}/_SUCCESS")
        ]

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def create(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self._root}")

    def remove(self, name: str) -> None:
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path(f"{self._root}/{name}")

    def _matching(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
