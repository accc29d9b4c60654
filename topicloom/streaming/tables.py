"""Streaming jobs that append to a table or maintain running aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from topicloom.sources.contents import REPLACE, SUM
from topicloom.sources.layers import LayeredTable
from topicloom.sources.workspace import materialize
from topicloom.streaming.job import StreamJob, empty_like

Transform = Callable[[DataFrame], DataFrame]


class AppendJob(StreamJob):
    """Applies ``transform`` to each micro-batch and appends the result exactly once."""

    def __init__(self, stream: DataFrame, folder: str, transform: Transform):
        super().__init__(stream, folder)
        self._transform = transform
        self._table = LayeredTable(
            f"{self.folder}/rows", transform(empty_like(stream)).limit(0)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(self._transform(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class RunningTotals(StreamJob):
    """Applies ``count`` to each micro-batch and maintains running totals by ``keys``.

    Suited to unbounded key cardinality, such as terms: each micro-batch writes only its own counts, and
    executors hold no state.
    """

    def __init__(
        self, stream: DataFrame, folder: str, keys: Sequence[str], count: Transform
    ):
        super().__init__(stream, folder)
        self._count = count
        self._table = LayeredTable(
            f"{self.folder}/totals", count(empty_like(stream)).limit(0), SUM, keys
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(self._count(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class RunningAggregates(StreamJob):
    """Maintains arbitrary aggregates by ``keys`` in Spark's state store and upserts each batch's updated groups."""

    output_mode = "update"

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        keys: Sequence[str],
        aggregates: Sequence[Column],
    ):
        super().__init__(stream.groupBy(*keys).agg(*aggregates), folder)
        self._table = LayeredTable(
            f"{self.folder}/aggregates", empty_like(self.stream), REPLACE, keys
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even if the table already has this batch: the state store only advances when it is computed.
        self._table.add(materialize(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()
