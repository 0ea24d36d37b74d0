"""File and folder operations on the cluster's configured Hadoop file system."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem API for operations other than table I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(path))

    def require_new(self, path: str) -> None:
        """Raise `FileExistsError` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def has_entries(self, folder: str) -> bool:
        """Return whether a folder is non-empty."""
        return self._fs.listStatusIterator(self._path(folder)).hasNext()

    def is_smaller(self, path: str, n_bytes: int) -> bool:
        """Return whether a file or folder is smaller than `n_bytes`. Stops listing at the limit."""
        files = self._fs.listFiles(self._path(path), True)
        while n_bytes > 0 and files.hasNext():
            n_bytes -= files.next().getLen()
        return n_bytes > 0

    def matches(self, pattern: str) -> list[str]:
        """Return the fully qualified URIs matching a path or glob, or raise `FileNotFoundError`."""
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            raise FileNotFoundError(f"nothing lies at {pattern}")
        return [status.getPath().toString() for status in statuses]

    def create(self, folder: str) -> str:
        """Create a folder and return its fully qualified URI."""
        self._fs.mkdirs(self._path(folder))
        return self._fs.makeQualified(self._path(folder)).toString()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        self.require_new(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file. The path must not already exist."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Yield a hidden temp path in `parent` and delete it recursively if the block succeeds."""
        temp_path = f"{parent}/_pending-{uuid.uuid4().hex}"
        yield temp_path
        self._fs.delete(self._path(temp_path), True)

    @contextmanager
    def publishing(self, folder: str, overwrite: bool = False) -> Iterator[str]:
        """Yield a staging path and rename it to `folder` if the block succeeds.

        Raises `FileExistsError` if `folder` exists, unless `overwrite` is set. In that case, the
        existing folder is kept as a backup at `<folder>.replaced-<id>`.
        """
        if not overwrite:
            self.require_new(folder)
        export_id = uuid.uuid4().hex
        staging_path = f"{folder}.pending-{export_id}"
        backup_path = f"{folder}.replaced-{export_id}"
        yield staging_path
        if overwrite and self.exists(folder):
            self.rename(folder, backup_path)
            logger.info("The earlier export now lies in %s", backup_path)
        self.rename(staging_path, folder)
