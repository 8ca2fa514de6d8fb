"""Folder listings and marker files on any file system accessible to the Spark session."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_listings_lock = Lock()
_open_listings: Counter[SparkSession] = Counter()


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the Hadoop FileSystem API with the session's configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isFile()
        )

    def require(self, description: str) -> None:
        """Raise ``FileNotFoundError`` mentioning ``description`` if this path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"The {description} is missing: {self.path}")

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self._file_system.globStatus(self._hadoop_path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> str:
        """Create this folder if it does not exist and return its fully qualified URI."""
        self._file_system.mkdirs(self._hadoop_path)
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def absolute_path(self) -> str:
        """Return the absolute path without the URI scheme and host."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getPath()

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._file_system.createNewFile(self._hadoop_path)

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        folder, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file to ``target``."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    @contextmanager
    def working_folder(self) -> Iterator["Location"]:
        """Yield a uniquely named subfolder that is deleted if the ``with`` block succeeds.

        The folder is retained on failure so that the next run can recover from its contents.
        """
        folder = self / f"work-{uuid.uuid4().hex}"
        yield folder
        self._file_system.delete(folder._hadoop_path, True)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Make readers created in this block list files with one task per core, not one per path.

    Blocks may overlap across threads; the session configuration is restored when the last one exits.
    """
    with _listings_lock:
        manages_setting = (
            spark in _open_listings
            or spark.conf.get(_LISTING_TASKS_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(
                _LISTING_TASKS_SETTING, str(spark.sparkContext.defaultParallelism)
            )
            _open_listings[spark] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _listings_lock:
                _open_listings[spark] -= 1
                if not _open_listings[spark]:
                    del _open_listings[spark]
                    spark.conf.unset(_LISTING_TASKS_SETTING)
