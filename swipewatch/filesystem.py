"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``. Commits require atomic directory renames."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._discardable: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """List directory entries, excluding those hidden from Spark. A missing directory gives an empty list."""
        return self.find(directory, "[^_.]*")

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``directory``."""
        pattern = pattern.rstrip("/")
        statuses = self._hadoop.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        paths = (status.getPath().toString() for status in statuses or ())
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def read_bytes(self, path: str) -> bytes:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, path: str, content: bytes) -> None:
        with self.atomic(path) as tmp_path, closing(
            self._hadoop.create(self._path(tmp_path), False)
        ) as stream:
            stream.write(content)

    def keep_text(self, path: str, text: str) -> str:
        """Write a small text file if it does not exist, and return the file's contents."""
        if self.exists(path):
            return self.read_bytes(path).decode()
        self.write_bytes(path, text.encode())
        return text

    def set_modified(self, path: str, epoch_millis: int) -> None:
        target = self._path(path)
        self._hadoop.setTimes(target, epoch_millis, -1)
        if self._hadoop.getFileStatus(target).getModificationTime() != epoch_millis:
            raise OSError(
                f"The file system of {path} does not keep modification times."
            )

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not already exist."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"Could not rename {source} to {target}.")

    def move_out(self, directory: str, entry: str, target: str) -> None:
        """Move a directory entry to ``target``, marking it discardable if the source directory is."""
        self.rename(f"{directory}/{entry}", target)
        if directory in self._discardable:
            self._discardable.add(target)

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Yield a temporary path under ``parent`` that is hidden from readers and deleted on exit."""
        tmp_path = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
        self._discardable.add(tmp_path)
        try:
            yield tmp_path
        finally:
            self.discard_if_own(tmp_path)

    @contextmanager
    def atomic(self, target: str, discardable: bool = False) -> Iterator[str]:
        """Yield a hidden temporary path that is renamed to ``target`` on success and deleted on failure.

        Readers never see a partial write. ``target`` must not already exist.
        """
        target = target.rstrip("/")
        if self.exists(target):
            raise FileExistsError(target)
        with self.scratch(posixpath.dirname(target)) as tmp_path:
            yield tmp_path
            self.rename(tmp_path, target)
        if discardable:
            self._discardable.add(target)

    def discard_if_own(self, path: str) -> None:
        """Delete ``path`` only if this instance created it and marked it discardable."""
        if path in self._discardable:
            self._hadoop.delete(self._path(path), True)
            self._discardable.remove(path)


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)
