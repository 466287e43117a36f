"""Hadoop file system operations that Spark's readers and writers don't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for tools that don't use the cluster's defaults."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def full_path(self) -> str:
        """Return the fully qualified path without percent-encoding, as Spark's catalog expects."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of the folder's files and subfolders."""
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._root)]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def modified(self, name: str) -> int:
        """Return a file's modification time, or the latest among a subfolder's direct children."""
        entries = self._fs.listStatus(self._child(name))
        return max((entry.getModificationTime() for entry in entries), default=0)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class TemporaryFolder(Folder):
    """A new, randomly named folder under `parent`. Only temporary folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "temporary"):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._fs.mkdirs(self._root)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._root, True)
