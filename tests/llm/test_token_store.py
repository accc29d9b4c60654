"""Round-trip tests for the token store."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, random_text
from topicloom.llm.token_store import StoreLayout, TokenStore, write_token_store
from topicloom.llm.tokenizing import TextEncoder, WordEncoder, supports_word_encoding


def tokenizer_file(name: str = "word_bpe_49k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_file()).read_text()
    return TextEncoder(tokenizer_json, "<u2"), WordEncoder(
        tokenizer_json, "<u2", n_slots=64
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k", 2), ("byte_bpe_50k", 70_000)]
)
def test_round_trip_returns_all_rows_in_doc_id_order(spark, tmp_path, name, end_id):
    rows = [
        (seed, random_text(seed, seed % 40)) for seed in range(300)
    ] + EDGE_CASE_DOCUMENTS
    store_dir = str(tmp_path / "a store")
    layout = StoreLayout(shard_bytes=300_000)
    store = write_token_store(
        documents(spark, rows), store_dir, tokenizer_file(name), end_id, layout
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]

    actual = TokenStore(spark, store_dir).read().orderBy("start").collect()
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [len(row.ids) for row in actual[:-1]]
    ).tolist()
    assert (store.manifest.n_documents, store.manifest.n_tokens) == (
        len(rows),
        sum(row.n_tokens for row in actual),
    )
    assert store.fetch(123).tolist() == expected[123][1]
    assert len(list(Path(store_dir, "shards").iterdir())) > 1


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, tmp_path
):
    rows = [(seed, f"{random_text(seed % 20, 12)} {seed}") for seed in range(1_500)]
    store = write_token_store(
        documents(spark, rows), str(tmp_path), tokenizer_file(), 2
    )
    baseline_bytes = sum(
        len(zstandard.compress(np.array(row.ids, "<u2").tobytes()))
        for row in store.read().collect()
    )
    assert sum(row.n_bytes for row in store.index().collect()) < baseline_bytes / 2

    for shard in (tmp_path / "shards").iterdir():
        # Deliberately corrupt the shard.
        shard.write_bytes(shard.read_bytes()[:8] + bytes(32) + shard.read_bytes()[40:])
    with pytest.raises(ValueError, match="dictionary"):
        store.fetch(1)
    with pytest.raises(KeyError):
        store.fetch(-1)
    with pytest.raises(Exception, match="exists"):
        write_token_store(documents(spark, rows), str(tmp_path), tokenizer_file(), 2)


@settings(deadline=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.text("aΣ's1,.́ \u0085\x1c \t\n\x0b\x0c\r")
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    expected, actual = (
        encoder.encode(pa.array(texts, pa.string())).to_pylist() for encoder in encoders
    )
    assert expected == actual


@pytest.mark.parametrize(
    ("name", "expected"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_encoding_requires_whitespace_insensitive_tokenizer(name, expected):
    assert (
        supports_word_encoding(
            Path(tokenizer_file(name)).read_text(), "<u2", pa.array([], pa.string())
        )
        is expected
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path), tokenizer_file(), 2)
    assert (collect_tuples(store.read()), store.manifest.n_tokens) == ([], 0)
