"""Basic file operations for any file system that Spark can access."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_NOT_IN_PATHS = "\0"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark ``path`` to a fully qualified URI that ``pyarrow.fs`` can open from any task.

    A path without a scheme refers to Spark's default file system, not the task's local disk. Hadoop's ``s3a``
    scheme is rewritten to ``s3`` because Arrow does not recognize it.
    """
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    if not hadoop_path.toUri().getScheme():
        hadoop_path = _resolve(spark, path)[0].makeQualified(hadoop_path)
    return re.sub(r"^s3a:", "s3:", hadoop_path.toUri().toASCIIString())


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the paths directly under ``folder``, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString(_NOT_IN_PATHS)
    )
    return joined.split(_NOT_IN_PATHS) if joined else []


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


class TemporaryFolder:
    """A randomly named folder that is deleted on application exit, unless removed earlier.

    These folders are the only paths this library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"scratch-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._filesystem, self._location = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str):
    """Look up a JVM class by its fully qualified name, in one Py4J round trip instead of one per package."""
    return getattr(spark._jvm, name)
