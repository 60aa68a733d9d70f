"""Metadata operations on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """A required input table, file or directory does not exist."""


class ChangedInputError(RuntimeError):
    """A file was rewritten after a job processed it, so its new rows cannot be identified."""


class StoragePath:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def require(self) -> None:
        """Raise `MissingInputError` unless the path exists."""
        if not self.exists():
            raise MissingInputError(f"input does not exist: {self.path}")

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``; empty if not a directory."""
        if not self.is_folder():
            return []
        # Concatenate the listing in the JVM to fetch it in one Py4J call, not several per entry.
        statuses = self._files.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\n"))
        return sorted(name for name in names if name and name.startswith(prefix))

    def touch(self) -> None:
        """Create an empty file, failing if the path already exists."""
        self._files.create(self._path, False).close()

    def write(self, content: bytes) -> None:
        """Create a small file, failing if the path already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def discard(self) -> None:
        """Delete the path recursively. Use only for temp directories created by this run."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Delete the path on application exit. Use only for temp directories created by this run."""
        self._files.deleteOnExit(self._path)
