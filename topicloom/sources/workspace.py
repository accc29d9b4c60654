"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.filesystem import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="topicloom-"))
    return configured_dir or sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """Return a path under the checkpoint directory that is unique across runs."""
    temp_folder = _scoped_temp_folder.get()
    return ManagedFolder(
        spark,
        get_checkpoint_dir(spark) if temp_folder is None else temp_folder.path,
        label,
    ).path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the checkpoint directory, truncating its lineage."""
    spark = df.sparkSession
    if _scoped_temp_folder.get() is None:
        get_checkpoint_dir(spark)
        return df.checkpoint()
    path = fresh_folder(spark, "result")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the ``materialize`` and ``fresh_folder`` outputs that this thread created inside the block."""
    temp_folder = ManagedFolder(spark, get_checkpoint_dir(spark), "batch")
    token = _scoped_temp_folder.set(temp_folder)
    try:
        yield
    finally:
        _scoped_temp_folder.reset(token)
        temp_folder.discard()
