"""File operations missing from the DataFrame API, using the same file systems as Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from itertools import accumulate, filterfalse
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.session import steps_in, get_work_root

BROADCAST_BYTES = 8 * 2**20


class FileStore:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(str(location)).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, which resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return ``path`` in the URI format Spark uses for ``_metadata.file_path``."""
        return self._path(self.qualified(path)).toUri().toString()

    def names(self, folder: str) -> list[str]:
        """List the sorted entry names visible to Spark, or ``[]`` if the folder is missing."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(name for name in names if not _is_hidden(name))

    def first_line(self, path: str) -> str | None:
        """Return the first non-blank line without reading the rest of the file."""
        stream_reader = getattr(self._jvm, "java.io.InputStreamReader")
        buffered_reader = getattr(self._jvm, "java.io.BufferedReader")
        with closing(
            buffered_reader(stream_reader(self._fs.open(self._path(path)), "UTF-8"))
        ) as reader:
            return next(filterfalse(_is_blank, iter(reader.readLine, None)), None)

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        with closing(self._fs.create(self._path(path))) as stream:
            stream.write(content)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def publish(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, overwriting it, so readers never see a partial file."""
        if not self.exists(target):
            self.move(source, target)
        elif not self._fs.rename(self._path(source), self._path(target)):
            # A plain rename overwrites an existing file only on local file systems.
            rename_option = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_option, 1)
            options[0] = rename_option.OVERWRITE
            file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            file_context = file_context_cls.getFileContext(
                self._fs.getUri(), self._conf
            )
            file_context.rename(self._path(source), self._path(target), options)

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Create a hidden temporary folder in ``parent`` and delete it on exit."""
        folder = f"{parent}/_scratch-{uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file scan if its input files total at most ``BROADCAST_BYTES``."""
    paths = map(unquote, df.inputFiles())
    cumulative_sizes = accumulate(
        FileStore(df.sparkSession, path).size(path) for path in paths
    )
    return (
        F.broadcast(df)
        if all(size <= BROADCAST_BYTES for size in cumulative_sizes)
        else df
    )


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a temporary folder under the shared work root and delete it on exit."""
    parent = f"{get_work_root(spark)}/{label}"
    return FileStore(spark, parent).scratch(parent)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results materialized in the block on exit, even if it fails.

    Results that are needed afterwards must be written to storage within the block.
    """
    with temporary_folder(spark, "steps") as folder, steps_in(folder):
        yield


def _is_blank(line: str) -> bool:
    """Return whether Spark's CSV reader would skip this line at the start of a file."""
    return all(char <= " " for char in line.removeprefix("\ufeff"))


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
