"""Paths on the cluster's shared file system, accessed through Hadoop's FileSystem API."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property
from pathlib import PurePath

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessible to all executors. This class does not support deletion."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for readers other than Spark."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of segments in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system rather than HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> SharedPath:
        self._system.mkdirs(self._path)
        return self

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def hide(self) -> None:
        """Prefix the name with an underscore so that readers of the parent folder skip it. No data is deleted."""
        if not self._system.rename(self._path, self.hidden()._path):
            raise OSError(f"could not rename {self} to {self.hidden()}")

    def hidden(self) -> SharedPath:
        """Return the target path of `hide`. Equals signs are replaced, or Spark would still read it as a partition."""
        return self.parent / f"_{self.name.replace('=', '-')}"

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subfolder."""
        folder = ManagedFolder(self.spark, self / f"{prefix}-{uuid.uuid4().hex}")
        folder.make_folder()
        return folder


class ManagedFolder(SharedPath):
    """A folder created by this process with `new_folder`. The library deletes only managed folders."""

    def part(self, name: str) -> ManagedFolder:
        """Return a subfolder that is also owned by this process."""
        return ManagedFolder(self.spark, self / name)

    def move_to(self, target: SharedPath) -> ManagedFolder:
        """Rename this folder to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        # If a concurrent writer created the target after the check above, Hadoop moves the source inside it.
        if (
            not self._system.rename(self._path, target._path)
            or (target / self.name).exists()
        ):
            raise OSError(
                f"could not rename {self} to {target}; is another run writing there?"
            )
        return ManagedFolder(self.spark, target)

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._path)


PathLike = str | PurePath | SharedPath
