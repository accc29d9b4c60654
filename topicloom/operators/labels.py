"""Label encoding and decoding between strings and numeric indices.

Labels are stored in a ``(label, label_index)`` table, not column metadata, so cardinality can match the row count.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from topicloom.functions.predicates import field_values
from topicloom.operators.joins import lookup_join, map_list_elements
from topicloom.operators.vocabulary import count_terms, rank_terms
from topicloom.sources.tables import read_table, table_path
from topicloom.sources.versions import VersionedTable


class Indexed(NamedTuple):
    """Label-encoded rows and the lookup table that decodes them."""

    rows: DataFrame
    labels: DataFrame

    def save(self, path: str) -> None:
        """Publish both tables together as the latest version under ``path``."""
        with VersionedTable(self.rows.sparkSession, path).new_version() as folder:
            for name, table in self._asdict().items():
                table.write.parquet(table_path(folder.path, name))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Indexed":
        """Load the latest version written by ``save``."""
        folder = VersionedTable(spark, path).current_path()
        return cls(*(read_table(spark, folder, name) for name in cls._fields))


def index_labels(rows: DataFrame, input_col: str, output_col: str) -> Indexed:
    """Label-encode a string or string array column. The most frequent label gets 0; ties are broken by code point.

    A null string gets a null index, and null array elements are dropped.
    """
    counts = count_terms(
        rows.select(field_values(rows.schema, input_col).alias("terms"))
    )
    ranked = rank_terms(counts, "label_index", start=0)
    labels = ranked.select(
        col("term").alias("label"),
        "label_index",
        col("term_count").alias("label_count"),
    )
    return Indexed(
        _map_values(rows, input_col, output_col, labels.select("label", "label_index")),
        labels,
    )


def decode_labels(indexed: Indexed, input_col: str, output_col: str) -> DataFrame:
    """Decode an index or index array column into labels in ``output_col``."""
    return _map_values(
        indexed.rows,
        input_col,
        output_col,
        indexed.labels.select("label_index", "label"),
    )


def _map_values(
    rows: DataFrame, input_col: str, output_col: str, mapping: DataFrame
) -> DataFrame:
    if not isinstance(rows.schema[input_col].dataType, ArrayType):
        return lookup_join(
            rows, mapping.toDF(input_col, output_col), [input_col], "left"
        ).select(*rows.columns, output_col)
    return map_list_elements(rows, input_col, mapping, output_col)
