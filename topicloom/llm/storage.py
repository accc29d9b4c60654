"""Materialize intermediate results as compressed Parquet on shared storage, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.filesystem import ManagedFolder
from topicloom.sources.workspace import fresh_folder, get_checkpoint_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def store(df: DataFrame) -> DataFrame:
    """Materialize a result that must remain available for the caller to read later."""
    return _write_and_read(df, fresh_folder(df.sparkSession, "result"))


class ScratchStorage:
    """Context manager that stores an operator's temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), "scratch")
        self._n_tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is readable until the context exits."""
        self._n_tables += 1
        return _write_and_read(df, f"{self._folder.path}/{self._n_tables}")


class RollingCheckpoint:
    """Checkpoints a sequence of tables, each derived from the previous one, and retains only the latest."""

    def __init__(self):
        self._latest: ManagedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint."""
        folder = ManagedFolder(
            df.sparkSession, get_checkpoint_dir(df.sparkSession), "relay"
        )
        checkpointed = _write_and_read(df, folder.path)
        self.close()
        self._latest = folder
        return checkpointed

    def close(self) -> None:
        """Delete the latest checkpoint, which otherwise remains available to the caller."""
        if self._latest is not None:
            self._latest.discard()
            self._latest = None


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
