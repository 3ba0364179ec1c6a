"""Count the BPE tokens in every prefix of a word using dynamic programming.

Dropping the last token from a prefix's encoding gives the encoding of a shorter prefix. Each new
byte therefore only requires finding the last token: `count[i] = count[i - len(last[i])] + 1`.
"""

import json
import unicodedata
from array import array
from functools import cache, lru_cache
from os.path import commonprefix

import pyarrow as pa
from tokenizers import Tokenizer

# The pre-tokenizer pattern that the state transitions below implement.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CACHED_MERGES = 1 << 16
SHARED_CHARS = 64

# State fields: the prefix's token count; the character class that would extend its last pre-token; a DP
# table of (last token, count) for that pre-token's most recent bytes, without the end-of-word suffix;
# and, if the prefix may end inside a contraction, the partial contraction and the count before it.
State = tuple[int, str | None, tuple[tuple[str, int], ...], tuple[str, int] | None]
# Prefix fields: the current state, then the context needed if a combining mark follows: the state
# before the base character, that character's offset, and the normalized text from that offset.
Prefix = tuple[State, State, int, str]
_EMPTY_PREFIX: Prefix = ((0, None, (), None), (0, None, (), None), 0, "")


class PrefixTokenCounter:
    """Prefix token counter for a lowercasing BPE tokenizer with an end-of-word suffix, given as `tokenizers` JSON."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._word_end = config["model"].get("end_of_word_suffix")
        if not self._word_end or json.dumps(SPLIT_PATTERN) not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError(
                "Prefix counts need a BPE vocabulary with word ends that splits by "
                + SPLIT_PATTERN
            )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self._made_by = {
            left + right: (rank, right) for (left, right), rank in self._ranks.items()
        }
        self._longest = max(map(len, self._made_by))
        self._specials = tuple(token["content"] for token in config["added_tokens"])
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._joined = lru_cache(CACHED_MERGES)(self._joined)
        self._normal_form, self._symbols = cache(self._normal_form), cache(
            self._symbols
        )

    def steps(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's per-character token count deltas, packed as 32-bit integers.

        Words are processed in sorted order to reuse the states of the prefix shared with the previous word.
        """
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        deltas_by_word = {}
        prefixes = [_EMPTY_PREFIX]
        deltas = array("i")
        previous_word = ""
        for word in sorted(words):
            shared_length = len(commonprefix((previous_word, word)))
            del prefixes[shared_length + 1 :], deltas[shared_length:]
            prefix = prefixes[-1]
            for end in range(shared_length + 1, len(word) + 1):
                previous_count = prefix[0][0]
                prefix = self._longer(prefix, word, end, deltas)
                deltas.append(prefix[0][0] - previous_count)
                if end <= SHARED_CHARS:
                    prefixes.append(prefix)
            deltas_by_word[word], previous_word = deltas.tobytes(), word[:SHARED_CHARS]
        return pa.array([deltas_by_word[word] for word in words], pa.binary())

    def _longer(self, prefix: Prefix, word: str, end: int, deltas: array) -> Prefix:
        """Extend `prefix` by one character to `word[:end]`, given the token count `deltas` so far."""
        state, base_state, start, normalized = prefix
        if word.endswith(self._specials, 0, end):
            length = max(
                len(special)
                for special in self._specials
                if word.endswith(special, 0, end)
            )
            state = (state[0] - sum(deltas[end - length :]) + 1, None, (), None)
            return state, state, end, ""
        new_chars, is_combining = self._normal_form(word[end - 1])
        if is_combining:
            previous = normalized
            normalized = self._normalize(word[start:end])
            state, new_chars = (
                (state, normalized[len(previous) :])
                if normalized.startswith(previous)
                else (base_state, normalized)
            )
        else:
            base_state = state
            start = end - 1
            normalized = new_chars
        for char in new_chars:
            state = self._append(state, char)
        return state, base_state, start, normalized

    def _append(self, state: State, char: str) -> State:
        """Return the state after consuming one normalized character."""
        count, current_class, table, contraction = state
        symbols, char_class = self._symbols(char)
        if contraction:
            text = contraction[0] + char
            base_count = contraction[1]
            if text in CONTRACTIONS:
                return self._extend((("", base_count),), text)[0], None, (), None
            contraction = (text, base_count) if len(text) < 3 else None
        if char_class is None or char_class != current_class:
            table = (("", count),)
            if char == "'":
                contraction = (char, count)
        if symbols:
            count, table = self._extend(table, symbols)
        return count, char_class, table, contraction

    def _extend(self, table: tuple, symbols: str) -> tuple[int, tuple]:
        """Append byte symbols to a pre-token; return the count if it ends here and the DP table if it continues."""
        find_merge = self._joined
        suffix_length = len(self._word_end)
        last_token = symbols[-1] + self._word_end
        for symbol in symbols:
            previous_table = table
            while merged := find_merge(previous_table[-len(symbol)][0], symbol):
                symbol = merged
            table = (
                *previous_table[-self._longest :],
                (symbol, previous_table[-len(symbol)][1] + 1),
            )
        while merged := find_merge(
            previous_table[suffix_length - len(last_token)][0], last_token
        ):
            last_token = merged
        return previous_table[suffix_length - len(last_token)][1] + 1, table

    def _joined(self, left: str, token: str) -> str | None:
        """Return the next token that `token` merges into, or None if no merge applies.

        `left` is the last token of the preceding text when encoded alone, built from its last byte by
        successive merges. `token` merges with the earliest token in that chain for which the pair
        ranks ahead of the chain's next merge.
        """
        merged, rank_limit = None, len(self._ranks)
        while left:
            if self._ranks.get((left, token), rank_limit) < rank_limit:
                merged = left + token
            rank_limit, left = self._made_by.get(left, (0, ""))
        return merged

    def _normal_form(self, char: str) -> tuple[str, bool]:
        """Return `char` normalized in isolation, and whether it can combine with the preceding character."""
        is_combining_jamo = 0x1160 <= ord(char) <= 0x11FF
        return self._normalize(char), is_combining_jamo or unicodedata.category(
            char
        ).startswith("M")

    def _symbols(self, char: str) -> tuple[str, str | None]:
        """Return a normalized character's byte symbols and a representative of its character class.

        The class is None if the character cannot extend a pre-token.
        """
        symbols = "".join(pre_token for pre_token, _ in self._split(char))
        matching_classes = (
            sample
            for sample in "a!"
            if symbols and len(self._split(sample + char)) == 1
        )
        return symbols, next(matching_classes, None)
