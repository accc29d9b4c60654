"""Read text files into a DataFrame with one document per file.

Spark's built-in file sources silently skip empty files and certain file names. To avoid that, tasks list the
directory tree one level at a time and read the files themselves, using ``pyarrow.fs`` for both.
"""

import logging
import posixpath
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lit, make_valid_utf8

from topicloom.session import get_shuffle_partition_count
from topicloom.sources import filesystem
from topicloom.sources.workspace import materialize

log = logging.getLogger(__name__)

# Target bytes per read task. Each file counts as its size plus a fixed open cost.
TASK_BYTES = 64 << 20
_FILE_OPEN_COST_BYTES = 16 << 10

_GLOB_CHARACTER = re.compile(r"[*?\[{]")
_LISTING_SCHEMA = "path string, n_bytes bigint, is_folder boolean"


def read_text_files(
    spark: SparkSession, location: str, skip_hidden: bool = False
) -> DataFrame:
    """Read a file, a directory (recursively) or a glob as ``(path, text, n_bytes)``, one row per file.

    ``path`` is relative to the directory, the file's parent, or the glob's directory prefix before the
    first wildcard. ``text`` preserves line endings and byte order marks; invalid UTF-8 is replaced with
    U+FFFD. ``skip_hidden`` excludes files with any path component starting with ``_`` or ``.``, and logs
    the number skipped. Filters on ``path`` are pushed down, so only matching files are opened.
    """
    location = location.rstrip("/")
    folder = _root_folder(spark, location)
    patterns = [name for name in location.removeprefix(folder).split("/") if name]
    root = filesystem.qualify_path(spark, folder or ".")
    files = _list_files(spark, root, patterns)

    is_skipped = col("path").rlike("(^|/)[_.]") & lit(skip_hidden)
    n_skipped, cost_bytes = files.agg(
        count_if(is_skipped), F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES)
    ).first()
    if patterns and cost_bytes is None:
        raise FileNotFoundError(f"There is no file at {location}.")
    if skip_hidden:
        log.warning("%d hidden files under %s are skipped.", n_skipped, location)

    @arrow_udf("binary")
    def read_bytes(paths: pa.Array) -> pa.Array:
        fs, base_path = filesystem.for_tasks(root)
        contents = []
        for path in paths.to_pylist():
            with fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                contents.append(stream.readall())
        return pa.array(contents, pa.binary())

    n_tasks = (
        max((cost_bytes or 0) // TASK_BYTES, spark.sparkContext.defaultParallelism) + 1
    )
    repartitioned = files.filter(~is_skipped).repartition(n_tasks, "path")
    return repartitioned.select(
        "path",
        make_valid_utf8(read_bytes("path").cast("string")).alias("text"),
        "n_bytes",
    )


def _root_folder(spark: SparkSession, location: str) -> str:
    literal_prefix = _GLOB_CHARACTER.split(location, maxsplit=1)[0]
    if literal_prefix == location and filesystem.is_folder(spark, location):
        return location
    return posixpath.dirname(literal_prefix)


def _list_files(spark: SparkSession, root: str, patterns: Sequence[str]) -> DataFrame:
    """Recursively list the files under ``root`` whose leading path components match ``patterns``."""
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    levels = []
    while n_folders := folders.count():
        repartitioned = folders.repartition(
            min(n_folders, get_shuffle_partition_count(spark))
        )
        levels.append(
            materialize(
                repartitioned.mapInArrow(
                    partial(_list_folders, root, patterns[len(levels) :]),
                    _LISTING_SCHEMA,
                )
            )
        )
        folders = levels[-1].filter("is_folder").select("path")
    return reduce(DataFrame.union, levels).filter("NOT is_folder")


def _list_folders(
    root: str, patterns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = filesystem.for_tasks(root)
    name_patterns = _expand_braces(patterns[0] if patterns else "*")
    allowed_types = (
        [FileType.Directory]
        if len(patterns) > 1
        else [FileType.Directory, FileType.File]
    )
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        entries = [
            (
                posixpath.join(folder, entry.base_name),
                entry.size or 0,
                not entry.is_file,
            )
            for entry in fs.get_file_info(
                FileSelector(posixpath.join(base_path, folder))
            )
            if entry.type in allowed_types
            and any(fnmatchcase(entry.base_name, pattern) for pattern in name_patterns)
        ]
        if entries:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*entries)],
                ["path", "n_bytes", "is_folder"],
            )


def _expand_braces(pattern: str) -> list[str]:
    """Expand a glob with braces, such as ``*.{txt,md}``, into one pattern per alternative."""
    match = re.fullmatch(r"(.*)\{([^{}]*)\}(.*)", pattern)
    if match is None:
        return [pattern]
    return [
        expanded
        for choice in match[2].split(",")
        for expanded in _expand_braces(match[1] + choice + match[3])
    ]
