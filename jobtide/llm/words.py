"""Vectorized word tokenization, with a cache so expensive work runs once per distinct word."""

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from jobtide.llm.batches import (
    binary_array,
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
)

# These sizes cap a `WordCache` at 64 MB.
SLOT_BITS = 20
KEY_BYTES = 24
ANSWER_BYTES = 32 << 20


def byte_class(pattern: bytes) -> bytes:
    """Build the `in_byte_class` lookup table for a regex character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a `byte_class` table."""
    return np.frombuffer(data.tobytes().translate(table), bool)


class Words(NamedTuple):
    """The words in a batch of texts, each followed by one space."""

    data: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Lowercase A-Z and tokenize into maximal runs of the class `word_bytes`, which must exclude the space.

        `offsets` holds the word boundaries in `data`; `text_offsets` holds the text boundaries as word indices.
        """
        lowercased = pc.ascii_lower(texts).cast(pa.binary())
        data, offsets = flatten_text_bytes(
            pc.binary_join_element_wise(lowercased, b"", b" ")
        )
        word_mask = in_byte_class(data, word_bytes)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        output_mask = word_mask.copy()
        output_mask[ends] = True
        word_data = data[output_mask]
        word_offsets = lengths_to_offsets(ends + 1 - starts)
        word_data[word_offsets[1:] - 1] = ord(" ")
        return cls(word_data, word_offsets, np.searchsorted(starts, offsets))

    def array(self) -> pa.Array:
        """Return the words as a binary array, including their trailing spaces."""
        return binary_array(self.data, self.offsets)


class WordCache:
    """A fixed-size, direct-mapped cache from words to byte strings. Only short words are cached.

    Each word hashes to one slot. Entries are never evicted, since frequent words tend to appear early.
    `compute` returns the values for an array of distinct words.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._keys = np.zeros((1 << SLOT_BITS, KEY_BYTES // 8), np.uint64)
        self._answer_at = np.zeros((1 << SLOT_BITS, 2), np.int32)
        self._answers = np.empty(ANSWER_BYTES, np.uint8)
        self._filled = 0

    def expand(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for `words` and their offsets. Every word must be non-empty."""
        encoded = words.dictionary_encode()
        keys, is_cacheable = _pack_word_keys(encoded.dictionary)
        slots = reduce(
            lambda acc, part: mix_hash64(acc ^ part), keys.T, 0
        ) >> np.uint64(64 - SLOT_BITS)
        cached_keys = self._keys.take(slots.view(np.int64), axis=0)
        is_hit = is_cacheable & (cached_keys == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        starts, lengths = self._answer_at[slots[hits]].T
        cached = binary_array(
            self._answers[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        computed = self._compute(encoded.dictionary.take(misses).cast(pa.string()))
        to_insert = np.flatnonzero(
            is_cacheable[misses] & (cached_keys[misses, -1] == 0)
        )
        to_insert = to_insert[np.unique(slots[misses[to_insert]], return_index=True)[1]]
        self._remember(
            slots[misses[to_insert]], keys[misses[to_insert]], computed.take(to_insert)
        )

        order = np.argsort(np.concatenate([hits, misses]), kind="stable")
        return flatten_text_bytes(
            pa.concat_arrays([cached, computed]).take(order[encoded.indices.to_numpy()])
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, values: pa.Array) -> None:
        data, offsets = flatten_text_bytes(values)
        start = self._filled
        end = self._filled + len(data)
        if end <= len(self._answers):
            self._answers[start:end], self._filled = data, end
            self._answer_at[slots] = np.column_stack(
                [start + offsets[:-1], np.diff(offsets)]
            )
            self._keys[slots] = keys


def _pack_word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded, length-suffixed keys packed as 64-bit integers, and a mask of the words that fit."""
    data, offsets = flatten_text_bytes(words)
    lengths = np.minimum(np.diff(offsets), KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < KEY_BYTES
