"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide.

Output is never deleted. When a rerun replaces it, it is archived in a sibling `_replaced` directory,
which Spark's readers ignore. Only a `TemporaryFolder` is deleted, by the object that created it.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

REPLACED_DIR = "_replaced"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and including the scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. `target` must not already exist."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def _parent_path(spark: SparkSession, path: str) -> str:
    return _resolve_path(spark, path)[1].getParent().toString() or "."


def set_aside(spark: SparkSession, path: str, beside: str | None = None) -> None:
    """Archive `path`, if it exists, in a `_replaced` directory next to `beside` (default: `path`)."""
    if exists(spark, path):
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        name = _resolve_path(spark, path)[1].getName()
        move(
            spark,
            path,
            f"{_parent_path(spark, beside or path)}/{REPLACED_DIR}/{version}-{name}",
        )


class TemporaryFolder:
    """A temporary directory at `prefix` plus a random suffix. Call `remove` to delete it."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._location, True)


class Draft:
    """A staging `path` next to `target`, for output that must not be visible until it is complete.

    Unpublished output is discarded when the `with` block exits.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark, self._target = spark, target
        self._folder = TemporaryFolder(spark, f"{_parent_path(spark, target)}/_draft")
        self.path = f"{self._folder.path}/output"

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()

    def publish(self, subpath: str = "") -> None:
        """Replace the target with the staged output, or replace only `subpath` if given."""
        set_aside(self._spark, f"{self._target}/{subpath}", beside=self._target)
        move(self._spark, f"{self.path}/{subpath}", f"{self._target}/{subpath}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a path to write to: a staging path published on success, or `path` if it does not exist.

    Unlike Spark's overwrite mode, this keeps existing output in place until the write completes.
    """
    if exists(spark, path):
        with Draft(spark, path) as draft:
            yield draft.path
            draft.publish()
    else:
        yield path
