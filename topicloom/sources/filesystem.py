"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with a scheme), as it appears in Spark's file listings."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def for_tasks(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` result to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", qualified_path), safe="/:@")
    )


def tasks_can_read(spark: SparkSession, path: str) -> bool:
    """Check whether a Python task can open a file. Some storage is accessible only through Spark's own readers."""
    return (
        spark.sparkContext.parallelize([qualify_path(spark, path)], 1)
        .map(_can_open)
        .collect()[0]
    )


def _can_open(qualified_path: str) -> bool:
    try:
        fs, path = for_tasks(qualified_path)
        fs.open_input_file(path).close()
    except (OSError, ArrowException):
        return False
    return True


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Format the paths in the JVM as "{parent/a,parent/b}" to fetch them all in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    parent = paths[0].toString().removesuffix(paths[0].getName())
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(joined_paths[1 + len(parent) : -1].split(f",{parent}"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails without overwriting if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file. Fails without overwriting if the file already exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


class ManagedFolder:
    """A new, randomly named directory. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self._path = f"{parent.rstrip('/')}/{self.name}"

    @property
    def path(self) -> str:
        """The output path. The directory is created on the first write."""
        return self._path

    def discard(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
