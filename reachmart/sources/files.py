"""Hadoop FileSystem operations that Spark's readers and writers don't provide."""

import re
import uuid

from pyspark.sql import SparkSession

# Directories created by this run. No other directory is ever deleted.
_created_in_this_run: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([*?,\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on local disk, HDFS or an object store. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def absolute_location(self) -> str:
        """The fully qualified URI, which resolves to the same location in any session."""
        return self._files.makeQualified(self._new_path(self.location)).toString()

    def new_name(self, prefix: str = "") -> str:
        """Generate a unique subdirectory name and register it as deletable by ``remove_if_own``."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _created_in_this_run.add(f"{self.location}/{name}")
        return name

    def remove_if_own(self, path: str) -> bool:
        """Delete ``path`` if it is, or is inside, a subdirectory from ``new_name``; otherwise return False."""
        is_owned = (
            f"{self.location}/{path.partition('/')[0]}" in _created_in_this_run
            and ".." not in path.split("/")
        )
        return is_owned and self._files.delete(self._path(path), True)

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its location."""
        name = self.new_name(prefix)
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))
        return f"{self.location}/{name}"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        if self.exists(new_path) or not self._files.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(f"{self.location}/{new_path}")

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob pattern, in sorted order."""
        return [match.getPath().getName() for match in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def _path(self, path: str):
        return self._new_path(f"{self.location}/{path}")

    def _glob(self, pattern: str):
        return (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.location)}/{pattern}")
            )
            or []
        )
