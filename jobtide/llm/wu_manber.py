"""Wu-Manber (1994) multi-pattern search for equal-length patterns in a sequence of integer symbols."""

from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from jobtide.llm.batches import (
    chunk_ranges_by_size,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
)

BLOCK_SYMBOLS = 3
# The text is split into lanes of this many symbols. All lane cursors advance in one vectorized operation.
LANE_SYMBOLS = 128
_COMPARISONS_PER_BATCH = 1 << 17


class WuManber:
    """Shift and hash tables for matching `patterns`, a matrix with one distinct pattern per row."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_SYMBOLS, self.length)
        self._slot_bits = len(patterns).bit_length() + 4

        # Each shift aligns a window's suffix block with that block's rightmost occurrence in any pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for start in range(max_shift):
            self._shifts[self._slots(patterns[:, start : start + self._block])] = (
                max_shift - 1 - start
            )

        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys)
        self._buckets = keys[self._by_bucket]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending start offsets of all matches, including overlaps, and their pattern indices."""
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        if len(text) >= self.length:
            windows = sliding_window_view(text, self.length)
            candidates = self._stops(windows[:, -self._block :])
            keys = self._bucket_keys(windows[candidates])
            bucket_starts = np.searchsorted(self._buckets, keys)
            bucket_sizes = np.searchsorted(self._buckets, keys, "right") - bucket_starts
            for first, last in chunk_ranges_by_size(
                lengths_to_offsets(bucket_sizes), _COMPARISONS_PER_BATCH
            ):
                starts = np.repeat(candidates[first:last], bucket_sizes[first:last])
                pattern_ids = self._by_bucket[
                    concat_ranges(bucket_starts[first:last], bucket_sizes[first:last])
                ]
                is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
                matches.append((starts[is_match], pattern_ids[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _stops(self, suffix_blocks: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the candidate windows that the shift table cannot skip."""
        cursors = np.arange(0, len(suffix_blocks), LANE_SYMBOLS)
        candidates = []
        lane_ends = np.minimum(cursors + LANE_SYMBOLS, len(suffix_blocks))
        while len(cursors):
            shifts = self._shifts[self._slots(suffix_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.sort(np.concatenate(candidates))

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        hashes = reduce(
            lambda acc, symbols: mix_hash64(acc ^ symbols),
            blocks.T.astype(np.uint64),
            1,
        )
        return (hashes >> np.uint64(64 - self._slot_bits)).astype(np.int64)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects a bucket, with the prefix hash, which filters its patterns."""
        return self._slots(windows[:, -self._block :]) << 32 | self._slots(
            windows[:, : self._block]
        )
