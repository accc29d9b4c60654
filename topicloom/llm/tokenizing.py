"""Encode texts as token ids using the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from topicloom.llm.batches import extract_byte_ranges, flatten_bytes
from topicloom.llm.ragged import expand_ranges
from topicloom.llm.words import find_words
from topicloom.operators.arrays import (
    run_offsets,
    split_to_binary,
    split_to_lists,
    starts_of,
)

# Number of hash table slots in the word cache, which is reset at a load factor of 0.75.
WORD_SLOTS = 1 << 21

_WORDS_PER_CALL = 500
# Covers all ASCII whitespace, periods and commas next to characters whose tokenization may depend on context.
_PROBE_TEXT = " A b,  c.\td\ne\x0bf\x0cg\r\nh . ,\n\n12 3 e.g. x,y z... w.'s it's. v.1 ́e u.́ ΟΔΟΣ Σ s.Σ 語 語 "


class TextEncoder:
    """Encodes full texts with the tokenizer, without adding special tokens. Null text is treated as empty."""

    def __init__(self, tokenizer_json: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self._id_type)))


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids. Only valid if ``supports_word_encoding`` is true.

    The cache is a linear-probing hash table keyed by 64-bit word fingerprints, with lookups vectorized per batch.
    """

    def __init__(self, tokenizer_json: str, id_type: str, n_slots: int = WORD_SLOTS):
        super().__init__(tokenizer_json, id_type)
        self._usual_slots = n_slots
        self._start_afresh(n_slots)
        if isinstance(self._tokenizer.model, BPE):
            # Disable the BPE cache: it never gets a hit here, and it outlives the model in a reused worker.
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def _start_afresh(self, n_slots: int) -> None:
        self._keys, self._n_words = np.zeros(n_slots, np.uint64), 0
        self._places = np.zeros((n_slots, 2), np.int32)
        self._ids = bytearray()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        words = find_words(_separate_punctuation(texts), lower=False)
        if (
            4 * (self._n_words + len(words.starts)) > 3 * len(self._keys)
            or len(self._ids) > 32 * self._usual_slots
        ):
            self._start_afresh(max(self._usual_slots, 2 * len(words.starts)))
        slots, misses = self._claim_slots(np.maximum(words.fingerprints(), 1))
        self._learn(
            slots[misses],
            extract_byte_ranges(
                words.data, words.starts[misses], words.lengths[misses]
            ).view(pa.string()),
        )
        starts, lengths = self._places.take(slots, axis=0).T
        ids = np.frombuffer(self._ids, self._id_type)[expand_ranges(starts, lengths)]
        return split_to_lists(
            ids, np.diff(run_offsets(lengths)[run_offsets(words.counts)])
        )

    def _claim_slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up or insert keys, returning their slots and one input index per new key. Zero marks a free slot."""
        slots = (keys % len(self._keys)).view(np.int64)
        pending = np.arange(len(keys))
        is_new = np.zeros(len(keys), bool)
        while len(pending := pending[self._keys[slots[pending]] != keys[pending]]):
            is_free = self._keys[slots[pending]] == 0
            new_slots, insert_indices = np.unique(
                slots[pending[is_free]], return_index=True
            )
            insert_indices = pending[is_free][insert_indices]
            self._keys[new_slots], is_new[insert_indices] = keys[insert_indices], True
            slots[pending[~is_free]] = (slots[pending[~is_free]] + 1) % len(self._keys)
        return slots, np.flatnonzero(is_new)

    def _learn(self, slots: np.ndarray, words: pa.Array) -> None:
        use_fast_path = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        for mask, encode in (use_fast_path, self._encode_plain), (
            ~use_fast_path,
            self._encode_any,
        ):
            indices = np.flatnonzero(mask)
            for chunk_start in range(0, len(indices), _WORDS_PER_CALL):
                chunk = indices[chunk_start : chunk_start + _WORDS_PER_CALL]
                ids, lengths = encode(words.take(chunk))
                starts = len(self._ids) // ids.itemsize + starts_of(lengths)
                self._places[slots[chunk]] = np.column_stack([starts, lengths])
                self._ids += ids.tobytes()
        self._n_words += len(words)

    def _encode_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts."""
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        word_indices = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, self._id_type), np.bincount(
            word_indices, minlength=len(words)
        )

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one text and split after end-of-word tokens. Twice as fast as ``_encode_any``."""
        joined = pc.binary_join(split_to_lists(words, [len(words)]), " ").to_pylist()
        ids = np.array(
            self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)[0].ids,
            self._id_type,
        )
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._encode_any(words)
        )


def supports_word_encoding(
    tokenizer_json: str, id_type: str, examples: pa.Array
) -> bool:
    """Check whether the tokenizer splits on and drops ASCII whitespace, and splits before ``.`` or ``,`` after a letter.

    This is a heuristic that compares both encoders on edge cases, the tokenizer's special tokens and ``examples``.
    """
    special_tokens = [
        token.content
        for token in Tokenizer.from_str(tokenizer_json)
        .get_added_tokens_decoder()
        .values()
    ]
    texts = pa.concat_arrays(
        [pa.array([_PROBE_TEXT, *special_tokens], examples.type), examples]
    )
    return TextEncoder(tokenizer_json, id_type).encode(texts) == WordEncoder(
        tokenizer_json, id_type, 1
    ).encode(texts)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following period or comma, to avoid caching a word three times."""
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    positions = positions[(data[positions - 1] | 0x20) - np.uint8(ord("a")) < 26]
    return split_to_binary(
        np.insert(data, positions, ord(" ")),
        np.diff(offsets + np.searchsorted(positions, offsets)),
    )
