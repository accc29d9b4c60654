"""Base class and helpers for streaming jobs: output directory, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from topicloom.sources.workspace import short_lived_results


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the schema of ``df``, which may be streaming or static."""
    return df.sparkSession.createDataFrame([], df.schema).limit(0)


class StreamJob(ABC):
    """Writes a stream to tables under ``folder``. Restarting with the same folder resumes from the checkpoint.

    Spark replays an interrupted micro-batch with the same batch ID. To stay idempotent, ``process`` reads
    only the output of earlier batches and versions its own writes by batch ID.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self.stream = stream
        self.folder = folder.rstrip("/")

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output table as of the last committed micro-batch."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process_and_tidy
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return ``result()``."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results(self.stream.sparkSession):
            self.process(batch_df, batch_id)
