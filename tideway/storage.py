"""File operations not provided by Spark's readers and writers, for any Hadoop file system."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop file system for ``path``. An instance can delete only what it created."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    @property
    def is_posix(self) -> bool:
        """True for a local or mounted disk, as opposed to HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or [] if the folder is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def numbers(self, folder: str, column: str) -> list[int]:
        """Return the sorted values of a folder's ``column=<number>`` partitions."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix)) for name in self.names(folder, prefix)
        )

    def count_numbered(self, folder: str, column: str) -> int:
        """Count consecutive partitions ``column=0``, ``column=1``, ... without listing them."""

        def is_missing(index: int) -> bool:
            return not self.exists(f"{folder}/{column}={index}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._files.mkdirs(self._path(path))
            self._made.add(path)

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def has_made(self, path: str) -> bool:
        return path in self._made

    def remove(self, path: str) -> None:
        """Delete a folder that this instance created or published, or a direct child of one."""
        if self._made.isdisjoint({path, _get_parent_path(path)}):
            raise PermissionError(f"{path} was not made by this run")
        self._files.delete(self._path(path), True)
        self._made.discard(path)

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``target`` if the block succeeds.

        Readers never see a partially written ``target``, and failed attempts need no cleanup.
        This relies on atomic renames, as Spark's own checkpoints do.
        """
        staging_path = f"{_get_parent_path(target)}/_draft-{uuid.uuid4().hex}"
        yield staging_path
        self.move(staging_path, target)
        self._made.add(target)


def _get_parent_path(path: str) -> str:
    return path.rpartition("/")[0]
