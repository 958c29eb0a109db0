"""File system operations not covered by Spark's readers and writers.

These use the Hadoop FileSystem API, so they work wherever Spark can write: local disk, HDFS or an object store.
An instance can only delete files and directories that it created.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._published: set[str] = set()

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the absolute path, including its scheme and authority."""
        return self._system.makeQualified(self._at()).toString()

    def uri(self) -> str:
        """Return the full, percent-encoded URI, in the format of Spark's ``_metadata.file_path``."""
        return self._hadoop_path(self.qualified_path()).toUri().toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._at())

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called ``name``."""
        return self._system.exists(self._at(name))

    def names(self, prefix: str = "", within: str = "") -> list[str]:
        """List the sorted entry names starting with ``prefix``, in this directory or its subdirectory ``within``."""
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(within))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry name, in sort order, that matches a glob pattern, or None if nothing matches."""
        matches = self._system.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._system.globStatus(self._at(pattern)) or [])

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the files under ``name``."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the directory. Raises ``FileExistsError`` if the target exists."""
        if self.has(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot create {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a small file."""
        stream = self._system.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        self.write_text(temp_name, text)
        self.move(temp_name, name)
        self._published.add(name)

    def withdraw(self, name: str) -> None:
        """Delete a file if this instance published it."""
        if name in self._published:
            self._published.remove(name)
            self._system.delete(self._at(name), False)


class OwnedFolder(Folder):
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the directory, or only the entry ``name`` if given."""
        self._system.delete(self._at(name), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._at())
