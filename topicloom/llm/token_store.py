"""A token id store that compresses each document as a separate zstandard frame with a shared dictionary.

Short documents compress poorly on their own, while large blocks must be fully decompressed to read one document. A
dictionary trained on id arrays gives every frame corpus-wide statistics, so a document can be read with one seek.

A store is a folder containing:

- ``dictionary.zstd``: the shared dictionary, empty if there was too little text to train one;
- ``shards/*.bin``: ``MAGIC``, the SHA-256 of the dictionary, and then the frames of little-endian ids, sorted by
  ``doc_id`` within and across shards;
- ``index/``: Parquet with each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``shard``,
  ``offset`` and ``n_bytes``;
- ``manifest.json``, written last: the id dtype, the end-of-document id, totals, and the dictionary and tokenizer
  hashes.

Each task attempt writes a uniquely named shard, and Spark commits the index rows of only one attempt, so a lost
executor leaves at most an orphaned file. Tasks access shards through ``pyarrow.fs``, so the folder may be on a
shared mount, HDFS or an object store.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    substring,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from topicloom.llm.batches import (
    limit_arrow_batch_size,
    column_to_numpy,
    split_text_batches,
)
from topicloom.llm.ragged import find_runs
from topicloom.llm.sampling import sample_by_hash
from topicloom.llm.storage import ScratchStorage
from topicloom.llm.tokenizing import TextEncoder, WordEncoder, supports_word_encoding
from topicloom.operators.arrays import (
    run_offsets,
    split_to_binary,
    split_to_lists,
    starts_of,
)
from topicloom.operators.joins import lookup_join
from topicloom.sources import filesystem

MAGIC = b"TOKZSTD1"

_SHARD_INDEX_SCHEMA = (
    "doc_id long, shard string, start long, n_tokens long, offset long, n_bytes long"
)
_PROBE_DOCUMENTS = 50
_TOKENS_PER_READ = 1 << 20
_TOKENS_PER_TASK = 1 << 25


@dataclass(frozen=True)
class StoreLayout:
    """Sharding and compression settings for a token store.

    Each shard covers about ``shard_bytes`` of input text. The dictionary is trained on the first ``sample_chars``
    characters of ``sample_documents`` hash-sampled documents; it affects only the compressed size, never the ids.
    """

    shard_bytes: int = 256 << 20
    dictionary_bytes: int = 64 << 10
    sample_documents: int = 2_000
    sample_chars: int = 2_000
    level: int = 3


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a token store."""

    id_type: str
    end_id: int
    n_documents: int
    n_tokens: int
    dictionary_sha256: str
    tokenizer_sha256: str


class TokenStore:
    """Reader for a fully written token store."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.manifest = Manifest(
            **json.loads(filesystem.read_text(spark, f"{self.folder}/manifest.json"))
        )
        dictionary = filesystem.read_bytes(spark, f"{self.folder}/dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != self.manifest.dictionary_sha256:
            raise ValueError(
                f"The dictionary in {folder} is not the one that the store was written with."
            )
        self._shards = _ShardIO(
            f"{self.folder}/shards", self.manifest.id_type, dictionary
        )

    def index(self) -> DataFrame:
        """Return the index of document locations."""
        return self._spark.read.parquet(f"{self.folder}/index")

    def fetch(self, doc_id: int) -> np.ndarray:
        """Return one document's token ids, reading only its frame. If ``doc_id`` is duplicated, use the first match."""
        entry = (
            self.index()
            .filter(col("doc_id") == doc_id)
            .orderBy("start")
            .limit(1)
            .toArrow()
        )
        if not len(entry):
            raise KeyError(doc_id)
        return self._shards.read(entry)[0]

    def read(self, *, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents.

        ``ids`` is an integer array or, if ``packed`` is set, a binary column of little-endian uint32 values.
        """
        shards = self._shards

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                read_ranges = find_runs(
                    column_to_numpy(batch, "shard"),
                    column_to_numpy(batch, "start") // _TOKENS_PER_READ,
                )
                for entries in map(batch.slice, *read_ranges):
                    ids, lengths = shards.read(entries)
                    column = (split_to_binary if packed else split_to_lists)(
                        ids.astype("<i4"), lengths
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": entries["doc_id"],
                            "start": entries["start"],
                            "n_tokens": lengths,
                            "ids": column,
                        }
                    )

        partitioned = self.index().repartitionByRange(
            self.manifest.n_tokens // _TOKENS_PER_TASK + 1, "start"
        )
        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return partitioned.sortWithinPartitions("start").mapInArrow(decode, schema)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new store sorted by ``doc_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to be accessible on the driver. Null or empty
    text is stored as just ``end_id``. Every row is stored: null ``doc_id`` values sort first, and ties are broken
    deterministically by text. Other columns are ignored. Empty input produces an empty store, and writing to a
    folder that already contains a store raises an error.
    """
    spark = docs.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )

    prefixes = texts.select(
        "doc_id", substring("text", 1, layout.sample_chars).alias("text")
    )
    sampled_prefixes = sample_by_hash(
        prefixes, xxhash64("doc_id"), layout.sample_documents
    )
    sample = sampled_prefixes.toArrow()["text"].combine_chunks()
    encoder_cls = (
        WordEncoder
        if supports_word_encoding(tokenizer_json, id_type, sample[:_PROBE_DOCUMENTS])
        else TextEncoder
    )
    dictionary = _train_dictionary(
        _serialize(encoder_cls(tokenizer_json, id_type).encode(sample), end_id), layout
    )
    filesystem.write_bytes(spark, f"{folder}/dictionary.zstd", dictionary)
    shards = _ShardIO(f"{folder}/shards", id_type, dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = split_text_batches(batches)
        if (first_batch := next(text_batches, None)) is not None:
            encoder = encoder_cls(tokenizer_json, id_type)
            text_batches = chain([first_batch], text_batches)
            documents = (
                (batch["doc_id"], _serialize(encoder.encode(batch["text"]), end_id))
                for batch in text_batches
            )
            yield from shards.write(
                TaskContext.get().partitionId(), documents, layout.level
            )

    with ScratchStorage(spark) as scratch:
        entries = scratch.store(
            _partition_into_shards(texts, layout.shard_bytes).mapInArrow(
                write_shard, _SHARD_INDEX_SCHEMA
            )
        )
        n_documents, n_tokens = _write_index(entries, f"{folder}/index", scratch)
    digests = (
        hashlib.sha256(content).hexdigest()
        for content in (dictionary, tokenizer_json.encode())
    )
    manifest = Manifest(id_type, end_id, n_documents, n_tokens, *digests)
    filesystem.write_text(
        spark, f"{folder}/manifest.json", json.dumps(asdict(manifest), indent=2)
    )
    return TokenStore(spark, folder)


def _partition_into_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition and sort the texts into shards of about ``shard_bytes``, or smaller to avoid idle cores."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_bytes // shard_bytes + 1, min(parallelism, n_bytes >> 20))
    # The last two partition keys allow a boundary between rows with the same id, or even the same text.
    keyed = texts.select(
        "doc_id",
        F.hash("text").alias("digest"),
        spark_partition_id().alias("origin"),
        "text",
    )
    partitioned = keyed.repartitionByRange(n_shards, "doc_id", "digest", "origin")
    return partitioned.sortWithinPartitions("doc_id", "digest", "text").select(
        "doc_id", "text"
    )


def _write_index(
    entries: DataFrame, path: str, scratch: ScratchStorage
) -> tuple[int, int]:
    """Convert shard-relative ``start`` offsets to global ones, write the index, and return document and token totals."""
    per_shard = entries.groupBy("shard").agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    shard_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    per_shard = scratch.store(per_shard.withColumn("before", shard_offset))
    global_entries = lookup_join(entries, per_shard, ["shard"]).withColumn(
        "start", col("start") + col("before")
    )
    global_entries.select(*entries.columns).write.parquet(path)
    return per_shard.agg(
        zeroifnull(F.sum("documents")), zeroifnull(F.sum("tokens"))
    ).first()


def _serialize(ids: pa.ListArray, end_id: int) -> list[bytes]:
    lengths = ids.value_lengths().to_numpy()
    terminated_ids = np.insert(
        ids.flatten().to_numpy(), run_offsets(lengths)[1:], end_id
    )
    return [
        terminated_ids[start:end].tobytes()
        for start, end in pairwise(run_offsets(lengths + 1).tolist())
    ]


def _train_dictionary(samples: list[bytes], layout: StoreLayout) -> bytes:
    size = min(layout.dictionary_bytes, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=layout.level
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, but a corpus that small does not need a dictionary.
        return b""


@dataclass(frozen=True)
class _ShardIO:
    """Reads and writes shard files from within Spark tasks."""

    folder: str
    id_type: str
    dictionary: bytes

    @property
    def _header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def write(
        self,
        shard_id: int,
        documents: Iterator[tuple[pa.Array, list[bytes]]],
        level: int,
    ) -> Iterator[pa.RecordBatch]:
        """Write batches of (document ids, serialized documents) to one shard and yield their index rows."""
        compressor = zstandard.ZstdCompressor(
            level,
            zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        fs, folder = filesystem.for_tasks(self.folder)
        fs.create_dir(folder)
        name = f"{shard_id:08}-{uuid.uuid4().hex}.bin"
        n_written = 0
        with fs.open_output_stream(f"{folder}/{name}") as file:
            file.write(self._header)
            for doc_ids, serialized in documents:
                frames = [compressor.compress(document) for document in serialized]
                n_bytes = np.array([len(frame) for frame in frames])
                n_tokens = (
                    np.array([len(document) for document in serialized])
                    // np.dtype(self.id_type).itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": pa.repeat(name, len(frames)),
                        "start": n_written + starts_of(n_tokens),
                        "n_tokens": n_tokens,
                        "offset": file.tell() + starts_of(n_bytes),
                        "n_bytes": n_bytes,
                    }
                )
                file.write(b"".join(frames))
                n_written += n_tokens.sum()

    def read(self, entries: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-document token counts of adjacent documents in one shard."""
        fs, folder = filesystem.for_tasks(self.folder)
        name = entries["shard"][0].as_py()
        offsets = column_to_numpy(entries, "offset")
        sizes = column_to_numpy(entries, "n_bytes")
        with fs.open_input_file(f"{folder}/{name}") as file:
            if file.read(len(self._header)) != self._header:
                raise ValueError(
                    f"The shard {name} was not written with this store's dictionary."
                )
            content = file.read_at(offsets[-1] + sizes[-1] - offsets[0], offsets[0])
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        frames = (
            content[start : start + size]
            for start, size in zip(offsets - offsets[0], sizes)
        )
        documents = [
            np.frombuffer(decompressor.decompress(frame), self.id_type)
            for frame in frames
        ]
        return np.concatenate(documents), np.array([len(ids) for ids in documents])
