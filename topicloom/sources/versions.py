"""Versioned tables with atomic commits.

Each write goes to a new subdirectory and becomes visible only once its commit marker exists. A job that
fails midway leaves the previous version readable, and nothing is ever overwritten in place.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources import filesystem
from topicloom.sources.contents import Contents
from topicloom.sources.filesystem import ManagedFolder

_COMMIT_MARKER = "_COMPLETE"
_CONTENTS_FILE = "_contents.json"
_FOLDER_NAME = re.compile(r"v(\d+)-[0-9a-f]+")


class Version(NamedTuple):
    """A committed table version."""

    number: int
    path: str


class VersionedTable:
    """A directory of table versions. Readers see the latest committed version. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions numbered below ``before``, newest first and deduplicated by version number."""
        for name in reversed(filesystem.list_names(self.spark, self.path)):
            match = _FOLDER_NAME.fullmatch(name)
            if match is None or (before is not None and int(match[1]) >= before):
                continue
            if filesystem.exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"):
                before = int(match[1])
                yield Version(before, f"{self.path}/{name}")

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(before), None)

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been committed."""
        latest_version = self.latest()
        return latest_version.number + 1 if latest_version else 0

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no finished version.")
        return version.path

    def begin(self, number: int | None = None) -> ManagedFolder:
        """Allocate a directory for a new version. Readers ignore it until it is committed."""
        return ManagedFolder(
            self.spark,
            self.path,
            f"v{self.next_number() if number is None else number:010d}",
        )

    def finish(self, folder: ManagedFolder, contents: Contents | None = None) -> None:
        """Commit ``folder`` as a version. ``contents`` is required for the version to be loaded by ``read``."""
        if contents is not None:
            filesystem.write_text(
                self.spark, f"{folder.path}/{_CONTENTS_FILE}", contents.to_json()
            )
        filesystem.write_text(self.spark, f"{folder.path}/{_COMMIT_MARKER}")

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[ManagedFolder]:
        """Yield a directory for arbitrary files and commit it as a version if the block exits without an error."""
        folder = self.begin(number)
        yield folder
        self.finish(folder)

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        report_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return a DataFrame that reads the written files.

        ``report_columns`` are included in the result but excluded from the schema that later readers see.
        """
        folder = self.begin()
        df.write.partitionBy(*partition_by).parquet(folder.path)
        self.finish(
            folder,
            Contents(df.drop(*report_columns).schema, parts={"0": [folder.name]}),
        )
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def contents(self, version_path: str) -> Contents:
        """Read a version's manifest."""
        return Contents.from_json(
            filesystem.read_text(self.spark, f"{version_path}/{_CONTENTS_FILE}")
        )

    def read(self) -> DataFrame:
        """Read the current snapshot, whether it was published in full or written incrementally in layers."""
        return self.contents(self.current_path()).read(self.spark, self.path)
