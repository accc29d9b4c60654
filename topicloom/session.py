"""Helpers for creating local Spark sessions and reading the session limits used by the operators."""

import re
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Performance tuning for local mode. These settings do not affect job results.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}

_SIZE_UNITS = ["", "k", "m", "g", "t", "p"]


def create_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, use the session configured by ``spark-submit``."""
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.appName("topicloom").master(f"local[{cores}]")
    return builder.config(
        map={**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    ).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(amount) * 1024 ** _SIZE_UNITS.index(unit)


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def copy_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy a session and override SQL settings without affecting the caller's other queries."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(name) != value:
            # Spark rejects changes to application-wide settings, which both sessions already share.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    return session
