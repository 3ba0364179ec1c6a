"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999)."""

from typing import NamedTuple

import numpy as np

from jobtide.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

# A rule costs two symbols and a length to store, and each use saves one symbol.
MIN_USES = 5
# Stop after a pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.03
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A straight-line grammar that encodes a sequence of token ids.

    Symbol `s` is the terminal `alphabet[s]` if `s < len(alphabet)`. Otherwise it is a nonterminal
    whose rule, `rules[s - len(alphabet)]`, is a pair of earlier symbols. `lengths` holds each rule's
    expanded length, so any range of ids can be decoded without decoding the preceding ones.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "Grammar":
        """Compress `token_ids` by repeatedly replacing frequent pairs with new nonterminals."""
        is_used = np.bincount(token_ids) > 0
        alphabet = np.flatnonzero(is_used)
        sequence = (
            (np.cumsum(is_used) - 1)
            .astype(_symbol_dtype(len(alphabet)))
            .take(token_ids)
        )
        rules = [np.empty((0, 2), "<u4")]
        lengths = np.ones(len(alphabet), np.int64)
        while len(sequence) >= 2 * MIN_USES:
            previous_length = len(sequence)
            sequence, pairs = _replace_frequent_pairs(sequence, first_free=len(lengths))
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if len(sequence) > (1 - MIN_GAIN) * previous_length:
                break
        return cls(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in `[start, end)`, expanding only the symbols that overlap that range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        symbol_start = np.searchsorted(offsets, start, "right") - 1
        symbol_end = np.searchsorted(offsets, end)
        symbols = self.sequence[symbol_start:symbol_end].astype(np.int64)

        is_needed = np.bincount(symbols, minlength=len(lengths)) > 0
        expansion_offsets = lengths_to_offsets(lengths * is_needed)
        expansions = np.empty(expansion_offsets[-1], "<u4")
        pending = np.flatnonzero(is_needed)
        positions = expansion_offsets[:-1][is_needed]
        while len(pending):
            is_terminal = pending < n_terminals
            expansions[positions[is_terminal]] = self.alphabet[pending[is_terminal]]
            (left, right), positions = (
                self.rules[pending[~is_terminal] - n_terminals].T.astype(np.int64),
                positions[~is_terminal],
            )
            pending = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return expansions[concat_ranges(expansion_offsets[symbols], lengths[symbols])][
            start - offsets[symbol_start] : end - offsets[symbol_start]
        ]

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as little-endian uint32, using uint16 for symbols if they all fit."""
        dtypes = _field_dtypes(len(self.alphabet) + len(self.lengths))
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in dtypes.items()
        }

    @classmethod
    def from_bytes(cls, fields: dict[str, bytes]) -> "Grammar":
        """Deserialize a grammar from the output of `to_bytes`."""
        dtypes = _field_dtypes((len(fields["alphabet"]) + len(fields["lengths"])) // 4)
        alphabet, rules, lengths, sequence = (
            np.frombuffer(fields[name], dtype) for name, dtype in dtypes.items()
        )
        return cls(alphabet, rules.reshape(-1, 2), lengths, sequence)


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def _field_dtypes(n_symbols: int) -> dict[str, str]:
    return {
        "alphabet": "<u4",
        "rules": _symbol_dtype(n_symbols),
        "lengths": "<u4",
        "sequence": _symbol_dtype(n_symbols),
    }


def _replace_frequent_pairs(
    sequence: np.ndarray, first_free: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the new rules.

    When pairs overlap, the more frequent one takes precedence.
    """
    pairs = np.ndarray(
        len(sequence) - 1,
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.strides,
    ).copy()
    frequent_pairs = _find_frequent_pairs(pairs)
    padded_ranks = np.pad(
        _lookup_pair_indices(frequent_pairs, pairs), 1, constant_values=-1
    )
    ranks = padded_ranks[1:-1]
    # Pairs of equal rank overlap only in a run of one repeated symbol, so skip every second pair in the run.
    tie_positions = np.flatnonzero((ranks >= 0) & (ranks == padded_ranks[:-2]))
    run_starts = find_run_starts(tie_positions - np.arange(len(tie_positions)))
    ranks[
        tie_positions[
            concat_ranges(
                np.zeros_like(run_starts),
                np.diff(run_starts, append=len(tie_positions)),
            )
            % 2
            == 0
        ]
    ] = -1

    positions = np.flatnonzero((ranks > padded_ranks[:-2]) & (ranks > padded_ranks[2:]))
    selected_ranks = ranks.take(positions)
    meets_min_uses = (
        np.bincount(selected_ranks, minlength=len(frequent_pairs)) >= MIN_USES
    )
    replace_indices = np.flatnonzero(meets_min_uses.take(selected_ranks))
    positions = positions.take(replace_indices)
    rules = frequent_pairs[meets_min_uses].view(sequence.dtype).reshape(-1, 2)
    sequence = sequence.astype(_symbol_dtype(first_free + len(rules)))
    sequence[positions] = (first_free + np.cumsum(meets_min_uses) - 1).take(
        selected_ranks.take(replace_indices)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return np.compress(keep_mask, sequence), rules


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least `MIN_USES` times, in ascending order of frequency."""
    sorted_pairs = np.sort(pairs)
    shifted_pairs = sorted_pairs[MIN_USES - 1 :]
    repeated_pairs = shifted_pairs[shifted_pairs == sorted_pairs[: len(shifted_pairs)]]
    run_starts = find_run_starts(repeated_pairs)
    return repeated_pairs[
        run_starts[
            np.argsort(np.diff(run_starts, append=len(repeated_pairs)), kind="stable")
        ]
    ]


def _lookup_pair_indices(frequent_pairs: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in `frequent_pairs`, or -1 if it is not found.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    pair_bits = 8 * pairs.itemsize
    slot_bits = len(frequent_pairs).bit_length() + 3
    multiplier = pairs.dtype.type(_GOLDEN_RATIO >> (64 - pair_bits))
    hash_table = np.full(1 << slot_bits, -1, np.int32)
    np.maximum.at(
        hash_table,
        (frequent_pairs * multiplier) >> (pair_bits - slot_bits),
        np.arange(len(frequent_pairs), dtype=np.int32),
    )
    indices = hash_table.take(
        ((pairs * multiplier) >> (pair_bits - slot_bits)).astype(np.int64)
    )
    return (indices + 1) * (np.pad(frequent_pairs, (0, 1)).take(indices) == pairs) - 1
