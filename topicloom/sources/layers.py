"""Merge-on-read tables that support frequent small updates without a full scan or rewrite.

Rows are hash-bucketed by key. Each write adds a delta layer to the affected buckets, and a bucket that already has
``MAX_LAYERS`` deltas is compacted into one layer. ``VersionedTable.read`` reads these tables like any other.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from topicloom.sources import filesystem
from topicloom.sources.contents import APPEND, REPLACE, Contents
from topicloom.sources.filesystem import ManagedFolder
from topicloom.sources.versions import VersionedTable
from topicloom.sources.workspace import materialize

MAX_LAYERS = 8

# Target rows per bucket for the initial data. The bucket count is capped to limit the directories to track.
BUCKET_ROWS = 250_000
MAX_BUCKETS = 16_384

_BUCKET = "key_bucket"


def choose_bucket_count(df: DataFrame) -> int:
    """Choose the number of buckets from the row count of a table's initial data."""
    return min(max(math.ceil(df.count() / BUCKET_ROWS), 1), MAX_BUCKETS)


class LayeredTable:
    """A table seeded with ``initial`` that applies later writes using a merge rule from ``contents``.

    ``prune`` may drop obsolete rows whenever a bucket is compacted. A table without ``keys`` is append-only and
    uses size-tiered compaction instead of full rewrites: ``MAX_LAYERS`` layers of similar size are merged into one.

    The writer assigns version numbers. Replaying a version, as a restarted stream does, is a no-op.
    ``n_buckets`` cannot change after the first write.
    """

    def __init__(
        self,
        path: str,
        initial: DataFrame,
        rule: str = APPEND,
        keys: Sequence[str] = (),
        n_buckets: int = 1,
        prune: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._spark = initial.sparkSession
        self._versions = VersionedTable(initial.sparkSession, path)
        self._initial, self._prune = initial, prune
        self._blank = Contents(initial.schema, rule, list(keys), n_buckets)
        self._last_needed: dict[ManagedFolder, int] = {}

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version of the table, or the latest one numbered below ``before``.

        If ``keys`` (a materialized DataFrame) is given, scan only their buckets and return only matching rows.
        """
        rows = self.read_buckets(before, keys)
        return (
            rows
            if keys is None
            else rows.join(keys, keys.columns, "left_semi").select(*rows.columns)
        )

    def read_buckets(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but return all rows in the scanned buckets, for callers that do their own join."""
        version = self._versions.latest(before)
        if version is None:
            return self._initial
        manifest = self._versions.contents(version.path)
        return manifest.read(
            self._spark,
            self._versions.path,
            None if keys is None else _collect_bucket_ids(keys, manifest),
        )

    def is_unwritten(self) -> bool:
        """Return whether the first write, which copies all ``initial`` rows, is still pending."""
        return self._versions.latest() is None

    def start_with(self, rows: DataFrame, version: int | None = None) -> None:
        """Write a full snapshot as the first version, instead of merging a delta into ``initial``."""
        if not self.is_unwritten():
            raise ValueError(f"{self._versions.path} has been written already.")
        self._publish(
            rows.to(self._blank.schema.toNullable()),
            self._versions.begin(version),
            self._blank,
            {},
        )

    def add(
        self, rows: DataFrame, version: int | None = None, keys: DataFrame | None = None
    ) -> None:
        """Write new or changed rows. Upserts (``REPLACE``) must have at most one row per key.

        Passing their materialized ``keys`` lets the first write skip materializing the rows to extract the keys.
        """
        latest = self._versions.latest()
        if latest is not None and version is not None and version <= latest.number:
            return
        manifest = (
            self._blank if latest is None else self._versions.contents(latest.path)
        )
        rows = rows.to(manifest.layer_schema.toNullable())
        folder = self._versions.begin(version)
        if latest is None:
            rows = (
                materialize(rows) if manifest.rule == REPLACE and keys is None else rows
            )
            retained = {}
            rows = manifest.combine(self._initial, rows, keys)
        else:
            retained, rows = (
                self._absorb_buckets(manifest, rows)
                if manifest.keys
                else self._absorb_layers(manifest, rows)
            )
        self._publish(rows, folder, manifest, retained)

    def _publish(
        self, rows: DataFrame, folder: ManagedFolder, manifest: Contents, kept: dict
    ) -> None:
        """Write rows as a layer on top of the ``kept`` parts and commit the new version."""
        parts = {
            bucket: [*kept.get(bucket, []), part]
            for bucket, part in self._write(rows, folder, manifest).items()
        }
        new_manifest = replace(
            manifest, parts=kept | parts, n_writes=manifest.n_writes + 1
        )
        self._versions.finish(folder, new_manifest)
        self._discard_unused(folder, new_manifest)

    def _absorb_buckets(
        self, manifest: Contents, rows: DataFrame
    ) -> tuple[dict, DataFrame]:
        """Compact the affected buckets that are at the layer limit. Return the retained parts and the rows to write."""
        full_buckets = {
            bucket
            for bucket, layers in manifest.parts.items()
            if len(layers) > MAX_LAYERS
        }
        if not full_buckets:
            return dict(manifest.parts), rows
        rows = materialize(rows)
        full_buckets &= _collect_bucket_ids(rows, manifest)
        in_full_bucket = _bucket_id(manifest).isin(
            [int(bucket) for bucket in full_buckets]
        )
        merged = self._prune(
            manifest.read(
                self._spark,
                self._versions.path,
                full_buckets,
                rows.filter(in_full_bucket),
            )
        )
        retained = {
            bucket: layers
            for bucket, layers in manifest.parts.items()
            if bucket not in full_buckets
        }
        return retained, merged.unionByName(
            rows.filter(~in_full_bucket), allowMissingColumns=True
        )

    def _absorb_layers(
        self, manifest: Contents, rows: DataFrame
    ) -> tuple[dict, DataFrame]:
        """Apply cascading size-tiered compaction. Return the retained parts and the rows to write."""
        [(bucket, layers)] = manifest.parts.items()
        n_retained = len(layers)
        write_count = manifest.n_writes + 1
        while write_count % (MAX_LAYERS + 1) == 0:
            n_retained = max(n_retained - MAX_LAYERS, 0)
            write_count = write_count // (MAX_LAYERS + 1)
        to_compact = replace(manifest, parts={bucket: layers[n_retained:]})
        return {bucket: layers[:n_retained]}, to_compact.read(
            self._spark, self._versions.path, newest=rows
        )

    def _write(
        self, rows: DataFrame, folder: ManagedFolder, manifest: Contents
    ) -> dict[str, str]:
        """Write rows to ``folder`` and return the relative path of each bucket's new part."""
        if manifest.n_buckets == 1:
            rows.write.parquet(folder.path)
            return {"0": folder.name}
        bucketed = rows.withColumn(_BUCKET, _bucket_id(manifest)).hint(
            "rebalance", _BUCKET
        )
        bucketed.write.partitionBy(_BUCKET).parquet(folder.path)
        partition_dirs = (
            name
            for name in filesystem.list_names(self._spark, folder.path)
            if name.startswith(_BUCKET)
        )
        return {
            name.partition("=")[2]: f"{folder.name}/{name}" for name in partition_dirs
        }

    def _discard_unused(self, newest: ManagedFolder, manifest: Contents) -> None:
        """Delete unreferenced directories written by this instance, after a grace period for in-flight readers."""
        referenced = {
            newest.name,
            *(
                part.partition("/")[0]
                for layers in manifest.parts.values()
                for part in layers
            ),
        }
        for folder in [newest, *self._last_needed]:
            if folder.name in referenced:
                self._last_needed[folder] = manifest.n_writes
            elif self._last_needed[folder] < manifest.n_writes - MAX_LAYERS:
                folder.discard()
                del self._last_needed[folder]


def _bucket_id(manifest: Contents) -> Column:
    key_cols = (col(key).cast(manifest.schema[key].dataType) for key in manifest.keys)
    return pmod(xxhash64(*key_cols), lit(manifest.n_buckets))


def _collect_bucket_ids(rows: DataFrame, manifest: Contents) -> set[str]:
    if manifest.n_buckets == 1:
        return {"0"}
    return {
        str(bucket)
        for [bucket] in rows.select(_bucket_id(manifest)).distinct().collect()
    }
