"""File system operations that Spark's readers and writers do not provide, for any Hadoop URI."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the Hadoop file system identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves the same against any base path."""
        return self._file_system.makeQualified(self._path).toString()

    def encoded_path(self) -> str:
        """Return the percent-encoded absolute path, as it appears in the URIs of files under it."""
        return self._file_system.makeQualified(self._path).toUri().getRawPath()

    def names(self, pattern: str = "*") -> list[str]:
        """List the sorted entry names matching a glob; empty if the directory does not exist."""
        statuses = self._file_system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def filled_below(self, pattern: str) -> Iterator[str]:
        """Recursively yield the directories and non-empty files whose names match a glob."""
        level_glob = self._path
        while self._file_system.globStatus(level_glob):
            for status in (
                self._file_system.globStatus(level_glob.suffix(f"/{pattern}")) or []
            ):
                if status.isDirectory() or status.getLen():
                    yield status.getPath().toString()
            level_glob = level_glob.suffix("/*")

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file."""
        self._file_system.create(self._path, True).close()


class OwnedFolder(Location):
    """A temporary directory created by this run, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(uri)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
