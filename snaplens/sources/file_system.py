"""File operations that Spark's readers and writers lack, for any storage backend configured on the cluster."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class ListedFile(NamedTuple):
    """A file's name, fully qualified path (see `full_path`), URI and modification time in epoch milliseconds."""

    name: str
    path: str
    address: str
    millis: int


class FileSystem:
    """Wrapper around the Hadoop `FileSystem` for a given directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._store.exists(self._path(path))

    def full_address(self, path: str) -> str:
        """Return the path as a fully qualified URI, including its scheme."""
        return self._store.makeQualified(self._path(path)).toUri().toString()

    def full_path(self, path: str) -> str | None:
        """Return the fully qualified path as Spark scans report it, or None if it does not exist."""
        return (
            self._store.makeQualified(self._path(path)).toString().rstrip("/")
            if self.exists(path)
            else None
        )

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is on other storage, such as an object store."""
        uri = self._store.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._store.getContentSummary(self._path(path)).getLength()

    def list_names(self, folder: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._store.listStatus(self._path(folder))
        ]

    def read_bytes(self, path: str) -> bytes:
        """Read a small file, or return empty bytes if it does not exist."""
        if not self.exists(path):
            return b""
        stream = self._store.open(self._path(path))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._store.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def matching_files(self, pattern: str) -> list[ListedFile]:
        """List the files that match a glob pattern."""
        files = [
            status
            for status in self._store.globStatus(self._path(pattern))
            if status.isFile()
        ]
        entries = [(file.getPath(), file.getModificationTime()) for file in files]
        return [
            ListedFile(
                path.getName(), path.toString(), path.toUri().toASCIIString(), mtime
            )
            for path, mtime in entries
        ]

    def remove_tree(self, folder: str) -> None:
        """Recursively delete a directory."""
        self._store.delete(self._path(folder), True)
