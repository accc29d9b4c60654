"""Output locations and table publishing for jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.versions import VersionedTable
from topicloom.sources.workspace import fresh_folder

log = logging.getLogger(__name__)


class JobOutputs:
    """The output directory for a job's tables. Rerunning the job adds a new version of each table."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._spark = spark
        self.folder = (output_dir or fresh_folder(spark, "output")).rstrip("/")
        log.info("The job writes under %s.", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self.folder}/{name}"

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        report_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Atomically replace a table and read it back; see ``VersionedTable.publish``."""
        return VersionedTable(self._spark, self.path(name)).publish(
            df, partition_by, report_columns
        )
