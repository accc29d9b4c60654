"""The manifest of a table version. It is stored with the version, so readers need only the table path."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, regexp_extract, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from topicloom.operators.joins import materialize_distinct_keys

# Merge rules for new rows: append, upsert by key, or sum by key.
APPEND = "append"
REPLACE = "replace"
SUM = "sum"

# Tombstone column for the REPLACE rule: a row with this flag set deletes the existing row with the same key.
REMOVED = "_removed"


@dataclass(frozen=True)
class Contents:
    """Manifest of a table's data directories and the rule used to merge them.

    ``parts`` maps each bucket to its directories, oldest first and relative to the table path.
    """

    schema: StructType
    rule: str = APPEND
    keys: Sequence[str] = ()
    n_buckets: int = 1
    n_writes: int = 0
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def layer_schema(self) -> StructType:
        """The schema of a delta layer: the table schema, plus the tombstone column under ``REPLACE``."""
        return StructType(
            self.schema.fields
            + [StructField(REMOVED, BooleanType())] * (self.rule == REPLACE)
        )

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Contents":
        """Deserialize a manifest produced by ``to_json``."""
        fields = json.loads(text)
        return cls(**{**fields, "schema": StructType.fromJson(fields["schema"])})

    def read(
        self,
        spark: SparkSession,
        path: str,
        buckets: Collection[str] | None = None,
        newest: DataFrame | None = None,
    ) -> DataFrame:
        """Read and merge the layers of ``buckets`` (all by default), then apply the ``newest`` rows if given."""
        bucket_layers = [
            layers
            for bucket, layers in self.parts.items()
            if buckets is None or bucket in buckets
        ]
        base_paths = [
            f"{path}/{part}" for layers in bucket_layers for part in layers[:1]
        ]
        delta_paths = [
            f"{path}/{part}" for layers in bucket_layers for part in layers[1:]
        ]
        reader = spark.read.schema(self.layer_schema)
        df = (
            _drop_removed_rows(reader.parquet(*base_paths))
            if base_paths
            else spark.createDataFrame([], self.schema).limit(0)
        )
        if delta_paths:
            df = self.combine(df, self._as_one_layer(reader.parquet(*delta_paths)))
        return df if newest is None else self.combine(df, newest)

    def combine(
        self, base: DataFrame, delta: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``delta`` into ``base``. The delta must be materialized unless its materialized ``keys`` are given."""
        if self.rule == REPLACE:
            # A small delta only filters the base, without shuffling it. The struct makes the join key null-safe.
            join_key = struct(*self.keys).alias("_key")
            changed_keys = (
                materialize_distinct_keys(delta, [join_key]).rows
                if keys is None
                else keys.select(join_key)
            )
            base = base.join(
                changed_keys, struct(*self.keys) == col("_key"), "left_anti"
            )
        merged = base.unionByName(_drop_removed_rows(delta))
        if self.rule == SUM:
            sums = (
                F.sum(name).alias(name)
                for name in merged.columns
                if name not in self.keys
            )
            return merged.groupBy(*self.keys).agg(*sums).select(*merged.columns)
        return merged

    def _as_one_layer(self, layers: DataFrame) -> DataFrame:
        if self.rule != REPLACE:
            return layers
        version = regexp_extract("_metadata.file_path", r".*/v(\d+)-", 1).cast("long")
        values = struct(*(name for name in layers.columns if name not in self.keys))
        return (
            layers.groupBy(*self.keys)
            .agg(max_by(values, version).alias("_row"))
            .select(*self.keys, "_row.*")
        )


def _drop_removed_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter(~col(REMOVED).eqNullSafe(True)).drop(REMOVED)
        if REMOVED in df.columns
        else df
    )
