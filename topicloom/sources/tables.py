"""Read tables from a data directory, stored as ``<name>.parquet`` or as a versioned job output named ``<name>``.

This lets one job's ``output_dir`` serve as the next job's data directory. If it lacks some tables, pass several
directories: each table is read from the first one that contains it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from topicloom.sources import filesystem
from topicloom.sources.versions import VersionedTable

DataFolders = str | Sequence[str]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: DataFolders, name: str) -> bool:
    """Return whether the table exists in any of the data directories."""
    return _find_table(spark, data_dir, name) is not None


def read_table(spark: SparkSession, data_dir: DataFolders, name: str) -> DataFrame:
    """Read a table by name. A versioned table is newer than Parquet of the same name, so it takes precedence."""
    source = _find_table(spark, data_dir, name)
    if source is None:
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    return (
        source.read()
        if isinstance(source, VersionedTable)
        else spark.read.parquet(source)
    )


def _find_table(
    spark: SparkSession, data_dir: DataFolders, name: str
) -> VersionedTable | str | None:
    for folder in [data_dir] if isinstance(data_dir, str) else data_dir:
        versioned_table = VersionedTable(spark, f"{folder.rstrip('/')}/{name}")
        if versioned_table.latest() is not None:
            return versioned_table
        if filesystem.exists(spark, table_path(folder, name)):
            return table_path(folder, name)
    return None


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan across all cores before expensive per-row work, such as tokenising.

    Skips the shuffle if there is already a non-empty partition per core, as in any large scan. Otherwise
    hash-partitions by ``keys``, which should be unique, or uses round-robin partitioning if none are given.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions == n_cores:
        # Spark splits small inputs by bytes, one partition per core. Row groups can't be split, so some may be empty.
        n_partitions = df.select(spark_partition_id()).distinct().count()
    return df if n_partitions >= n_cores else df.repartition(n_cores, *keys)
