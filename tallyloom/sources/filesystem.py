"""Lightweight metadata operations on any file system that Spark can read."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


class SharedPath:
    """A file, directory or glob pattern, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def uri(self) -> str:
        """Return the fully qualified URI in a form that other libraries can open."""
        return (
            self._fs.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a:", "s3:", 1)
        )

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob pattern, has any match."""
        return bool(self._fs.globStatus(self._path))

    def matches(self) -> list[str]:
        """Return the full paths that match the glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the last matching path, if any, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return statuses[-1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def _write(self, path, text: str) -> None:
        stream = self._fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing file."""
        self._write(self._path, text)

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if it already exists."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        temp_path = self._path.suffix(".pending")
        self._write(temp_path, text)
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not create {self._path.toString()}")


class OwnedFolders:
    """Tracks the directories a table wrote in this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: set[str] = set()

    def add(self, path: str) -> None:
        """Register a directory written by this run."""
        self._written.add(path)

    def remove(self, stale_paths: Iterable[str]) -> list[str]:
        """Delete the given directories that this run wrote, and return the rest."""
        stale_paths = set(stale_paths)
        for path in stale_paths & self._written:
            owned_path = SharedPath(self._spark, path)
            owned_path._fs.delete(owned_path._path, True)
        unowned_paths, self._written = (
            stale_paths - self._written,
            self._written - stale_paths,
        )
        return sorted(unowned_paths)


def require_paths(spark: SparkSession, description: str, *paths: str) -> None:
    """Fail fast with ``FileNotFoundError`` if any of ``paths`` has no match."""
    missing = [path for path in paths if not SharedPath(spark, path).exists()]
    if missing:
        raise FileNotFoundError(f"No {description} at {', '.join(missing)}")
