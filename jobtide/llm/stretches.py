"""Partition the windows of a corpus into buckets so that identical windows always share a bucket.

A window is a fixed-length substring whose bucket key depends only on its own bytes. Adjacent windows
usually have the same key and are shuffled together as one contiguous run of text, called a stretch.
`BUCKETINGS` is ordered from coarse keys (long stretches) to fine keys.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from jobtide.llm.batches import concat_ranges, find_run_starts
from jobtide.llm.prefix_free import TRIGGER_BYTES, rolling_hashes, find_triggers

MAX_WINDOWS = 512
_LOW_BIT_MASK = np.uint64(1)


class Stretches(NamedTuple):
    """Runs of `windows` consecutive windows beginning at `starts`. `recurs` flags runs that may repeat a window."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    recurs: np.ndarray


Bucketing = Callable[[np.ndarray, np.ndarray, int], Stretches]


def by_phrases(
    data: np.ndarray, offsets: np.ndarray, length: int, longest_only: bool
) -> Stretches:
    """Key each window by its complete phrases (all or only the longest), or by its minimum hash if it has none."""
    hashes = rolling_hashes(data)
    triggers = find_triggers(hashes)
    starts, window_counts = _group_windows_by_triggers(triggers, offsets, length)
    first_trigger = np.searchsorted(triggers, starts)
    last_trigger = (
        np.searchsorted(triggers, starts + length - TRIGGER_BYTES, "right") - 1
    )
    has_phrase = last_trigger > first_trigger
    first_trigger = first_trigger[has_phrase]
    last_trigger = last_trigger[has_phrase]

    phrase_hashes = np.add.reduceat(hashes, triggers)[:-1]
    longest_priorities = _range_min(
        _phrase_priorities(phrase_hashes, triggers, offsets),
        first_trigger,
        last_trigger,
    )
    prefix_sums = np.cumsum(np.pad(phrase_hashes, (1, 0)))
    keys = (
        longest_priorities | _LOW_BIT_MASK
        if longest_only
        else prefix_sums[last_trigger] - prefix_sums[first_trigger]
    )
    fallback_starts = concat_ranges(starts[~has_phrase], window_counts[~has_phrase])
    min_hashes = _range_min(
        hashes, fallback_starts, fallback_starts + length - TRIGGER_BYTES + 1
    )
    return _merge_adjacent_runs(
        Stretches(
            starts[has_phrase],
            window_counts[has_phrase],
            keys,
            (longest_priorities & _LOW_BIT_MASK) > 0,
        ),
        Stretches(
            fallback_starts,
            np.ones_like(fallback_starts),
            min_hashes,
            np.ones(len(fallback_starts), bool),
        ),
    )


def by_whole_window(data: np.ndarray, offsets: np.ndarray, length: int) -> Stretches:
    """Key each window by a hash of all its bytes."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    text = data.tobytes()
    keys = np.fromiter(
        (
            xxh3_64_intdigest(text[start : start + length])
            for start in memoryview(starts)
        ),
        np.uint64,
    )
    return Stretches(starts, np.ones_like(starts), keys, np.zeros(len(starts), bool))


BUCKETINGS = (
    partial(by_phrases, longest_only=True),
    partial(by_phrases, longest_only=False),
    by_whole_window,
)


def _group_windows_by_triggers(
    triggers: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of windows that lie in one text and contain the same triggers."""
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    for positions in (
        triggers + 1,
        triggers + TRIGGER_BYTES - length,
        offsets,
        offsets - length + 1,
    ):
        is_boundary[np.maximum(positions, 0)] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    within_text = starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    return starts[within_text], np.diff(boundaries)[within_text]


def _phrase_priorities(
    phrase_hashes: np.ndarray, triggers: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return phrase hashes that sort longest phrase first. The low bit flags phrases that recur within their text."""
    length_ranks = (255 - np.minimum(np.diff(triggers), 255)).astype(np.uint64)
    priorities = (
        length_ranks << np.uint64(56) | phrase_hashes >> np.uint64(9) << _LOW_BIT_MASK
    )
    per_text_keys = priorities + np.searchsorted(
        offsets, triggers[:-1], "right"
    ).astype(np.uint64)
    _, inverse, counts = np.unique(
        per_text_keys, return_inverse=True, return_counts=True
    )
    return priorities | (counts > 1)[inverse]


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(
        np.pad(values, (0, 1)), np.column_stack([starts, ends]).ravel()
    )[::2]


def _merge_adjacent_runs(*parts: Stretches) -> Stretches:
    """Merge adjacent runs with the same key into stretches of at most `MAX_WINDOWS` windows."""
    starts, window_counts, keys, recurs = map(np.concatenate, zip(*parts))
    run_starts = find_run_starts(
        keys, starts + window_counts - np.cumsum(window_counts)
    )
    window_counts = np.add.reduceat(window_counts, run_starts)
    recurs = np.logical_or.reduceat(recurs, run_starts)
    n_chunks = -(-window_counts // MAX_WINDOWS)
    run_ids = np.repeat(np.arange(len(run_starts)), n_chunks)
    chunk_offsets = MAX_WINDOWS * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    return Stretches(
        starts[run_starts][run_ids] + chunk_offsets,
        np.minimum(window_counts[run_ids] - chunk_offsets, MAX_WINDOWS),
        keys[run_starts][run_ids],
        recurs[run_ids],
    )
