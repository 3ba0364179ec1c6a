"""Suffix sorting for repetitive text using prefix-free parsing (Boucher et al., 2019).

A rolling hash identifies trigger strings, and each phrase spans one trigger through the next.
Repetitive text has few distinct phrases. No phrase suffix longer than a trigger is a proper prefix
of another, so text suffixes can be sorted by their phrase suffix, with ties broken by the suffix of
the parse that follows.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from jobtide.llm.batches import (
    binary_array,
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix_hash64,
)

TRIGGER_BYTES = 8
MEAN_PHRASE_STEP = 32
_COMPARISON_BATCH_BYTES = 1 << 19


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash every full window of `TRIGGER_BYTES` bytes by mixing its little-endian integer value."""
    return mix_hash64(
        np.ndarray(max(len(data) - TRIGGER_BYTES + 1, 0), "<u8", data, strides=1)
    )


def find_triggers(hashes: np.ndarray) -> np.ndarray:
    """Return the start positions of trigger strings."""
    return np.flatnonzero(hashes >= np.uint64(2**64 - 2**64 // MEAN_PHRASE_STEP))


def sort_suffixes(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return `positions` sorted by the suffix of `data` that starts at each one."""
    starts = np.union1d(0, find_triggers(rolling_hashes(data)))
    sizes = np.append(starts[1:] + TRIGGER_BYTES, len(data)) - starts
    phrases = binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    ).dictionary_encode()
    dictionary, offsets = flatten_text_bytes(phrases.dictionary)
    entry_offsets = offsets[phrases.indices.to_numpy()]

    dictionary_ranks = _dictionary_ranks(dictionary, offsets)
    parse_ranks = _suffix_ranks(
        dictionary_ranks[entry_offsets], np.arange(len(entry_offsets), 0, -1), known=1
    )

    phrase_indices = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(data))
    )[positions]
    phrase_suffix_ranks = dictionary_ranks[
        positions + (entry_offsets - starts)[phrase_indices]
    ]
    next_parse_ranks = np.append(parse_ranks[1:], 0)[phrase_indices]
    return positions[np.argsort(phrase_suffix_ranks * len(starts) + next_parse_ranks)]


def find_repeat_starts(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return, in ascending order, the `positions` whose `length`-byte substring also starts at another of them."""
    suffix_array = sort_suffixes(data, positions)
    windows = sliding_window_view(data, length)
    is_repeat = np.zeros(len(data), bool)
    batch_size = _COMPARISON_BATCH_BYTES // length + 1
    for start in range(0, len(suffix_array), batch_size):
        batch = suffix_array[start : start + batch_size + 1]
        prefixes = windows[batch]
        matches = np.flatnonzero((prefixes[1:] == prefixes[:-1]).all(axis=1))
        is_repeat[batch[matches]] = is_repeat[batch[matches + 1]] = True
    return np.flatnonzero(is_repeat)


def _dictionary_ranks(dictionary: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rank every phrase suffix, using up to seven leading bytes and their count as the initial sort key."""
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(dictionary)
    )
    key_lengths = np.minimum(suffix_lengths, 7).astype(np.uint64)
    unused_bits = np.uint64(64) - np.uint64(8) * key_lengths
    leading_bytes = np.ndarray(
        len(dictionary), ">u8", np.pad(dictionary, (0, 7)), strides=1
    ).astype(np.uint64)
    return _suffix_ranks(
        leading_bytes >> unused_bits << unused_bits | key_lengths,
        suffix_lengths,
        known=7,
    )


def _suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, known: int
) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Equal suffixes share a rank.

    `keys` must order the suffixes by their first `known` symbols.
    """
    ranks = np.empty(len(keys), np.int64)
    tied = slots = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(tied))
        ranks[tied] = np.repeat(slots[run_starts], run_lengths)

        unresolved = np.flatnonzero(
            np.repeat(
                (run_lengths > 1) & (suffix_lengths[tied[run_starts]] >= known),
                run_lengths,
            )
        )
        tied, slots = tied[unresolved], slots[unresolved]
        next_ranks = (ranks.take(tied + known, mode="clip") + 1) * (
            suffix_lengths[tied] > known
        )
        keys = ranks[tied] * (len(ranks) + 1) + next_ranks
        known = 2 * known
    return ranks
