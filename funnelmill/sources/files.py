"""Path utilities for the cluster's file system: HDFS, an object store or a shared disk."""

from collections.abc import Iterable
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import SparkSession

from funnelmill.scaling.frames import run_concurrently

_SUCCESS_MARKER = "_SUCCESS"
_MAX_CONCURRENT_MOVES = 16


@dataclass(frozen=True)
class Location:
    """A file or folder accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._system.makeQualified(self._hadoop).getParent().toString()
        )

    @property
    def absolute_path(self) -> str:
        """The path from the file system root, without scheme and host."""
        return self._system.makeQualified(self._hadoop).toUri().getPath()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, with special characters escaped."""
        return self._system.makeQualified(self._hadoop).toUri().toString()

    @property
    def is_on_disk(self) -> bool:
        """Whether the path is on a local or mounted file system, rather than HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._system.exists(self._hadoop)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._hadoop)

    def has_bytes(self) -> bool:
        """Return whether this is a non-empty file."""
        status = self._system.getFileStatus(self._hadoop)
        return status.isFile() and status.getLen() > 0

    def matches(self) -> list["Location"]:
        """Expand the path as a glob pattern and return the matching files and folders."""
        return [
            Location(self.spark, path)
            for path in self._paths(self._system.globStatus(self._hadoop))
        ]

    def versions(self) -> list[tuple[str, int, int]]:
        """Expand the path as a glob pattern and return (path, size, modification time) for each matching file."""
        files = [
            status
            for status in self._system.globStatus(self._hadoop) or []
            if status.isFile()
        ]
        return sorted(
            (file.getPath().toString(), file.getLen(), file.getModificationTime())
            for file in files
        )

    def children(self, prefix: str = "") -> list["Location"]:
        """List the entries starting with ``prefix``, sorted by name. A missing folder yields an empty list."""
        if not self.exists():
            return []
        names = sorted(
            path.rpartition("/")[2]
            for path in self._paths(self._system.listStatus(self._hadoop))
        )
        return [self / name for name in names if name.startswith(prefix)]

    def _paths(self, statuses) -> list[str]:
        """Fetch a listing's paths from the JVM in bulk, since one Py4J call per path would be slow."""
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = paths and getattr(
            self.spark._jvm, "scala.Predef"
        ).genericWrapArray(paths).mkString("\0")
        return joined_paths.split("\0") if joined_paths else []

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._hadoop.getParent())
        if not self._system.rename(self._hadoop, target._hadoop):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str = "") -> None:
        with closing(self._system.create(self._hadoop, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._hadoop)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a finished job."""
        return (self / _SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        """Write the ``_SUCCESS`` marker if it is missing. Spark also writes it, unless the cluster disables that."""
        if not self.is_complete():
            (self / _SUCCESS_MARKER).write_text()


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    """Rename (source, target) pairs concurrently, since each rename blocks on a remote file system call."""
    run_concurrently(
        (partial(source.move_to, target) for source, target in moves),
        _MAX_CONCURRENT_MOVES,
    )


class TemporaryFolder:
    """A new, uniquely named folder. It is the only thing that this library ever deletes.

    When used as a context manager, it is deleted on leaving the ``with`` block. If the prefix starts with
    an underscore, Spark ignores the folder when reading its parent.
    """

    def __init__(self, parent: Location, prefix: str = "_staging"):
        self._folder = parent / f"{prefix}-{uuid4().hex}"
        self._folder._system.mkdirs(self._folder._hadoop)

    def __enter__(self) -> Location:
        return self._folder

    def __exit__(self, *_: object) -> None:
        self._folder._system.delete(self._folder._hadoop, True)

    def until_exit(self) -> Location:
        """Return the folder and schedule it for deletion when the Spark application exits."""
        self._folder._system.deleteOnExit(self._folder._hadoop)
        return self._folder
