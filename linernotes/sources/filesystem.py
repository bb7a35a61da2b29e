"""Basic file operations for any Hadoop-compatible file system."""

import logging
import posixpath
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def uri(self, path: str) -> str:
        """Return the path as an absolute, percent-encoded URI."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, folder: str, prefix: str) -> list[str]:
        """List the names in `folder` that start with `prefix`. Empty if `folder` does not exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        names = (entry.getPath().getName() for entry in entries)
        return [name for name in names if name.startswith(prefix)]

    def glob(self, pattern: str) -> list[str]:
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in matches]

    def rename(self, source: str, target: str) -> None:
        """Move `source` to `target`, which must not exist yet."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_folder(self, parent: str, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a unique directory under `parent` and return its path and a cleanup function."""
        location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        hadoop_path = self._path(location)
        self._fs.mkdirs(hadoop_path)
        return location, lambda: self._fs.delete(hadoop_path, True)

    def temporary_folder(
        self, parent: str, prefix: str
    ) -> tuple[str, Callable[[], None]]:
        """Like `new_folder`, but also delete the directory when the application exits."""
        location, remove = self.new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(location))

        def cleanup() -> None:
            self._fs.cancelDeleteOnExit(self._path(location))
            remove()

        return location, cleanup


def publish_atomically(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> bool:
    """Create the `target` directory atomically. Return False if it already exists.

    `write` receives a path to create under `_pending-<id>`, which Spark readers ignore, and the
    finished directory is renamed into place. An existing `target` is therefore always complete,
    so a restarted job can safely skip it.
    """
    target = target.rstrip("/")
    filesystem = FileSystem(spark, target)
    if filesystem.exists(target):
        _log.info("keeping %s, which is finished already", target)
        return False
    temp_dir, cleanup = filesystem.temporary_folder(
        posixpath.dirname(target) or ".", "_pending"
    )
    try:
        write(f"{temp_dir}/output")
        filesystem.rename(f"{temp_dir}/output", target)
    finally:
        cleanup()
    _log.info("published %s", target)
    return True


def require_absent(spark: SparkSession, target: str) -> None:
    """Fail fast with `FileExistsError` if a job's output already exists."""
    if FileSystem(spark, target).exists(target):
        raise FileExistsError(f"{target} exists already")
