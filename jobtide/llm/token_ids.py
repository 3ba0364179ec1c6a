"""Encode batches of text as token ids with a `tokenizers` vocabulary."""

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from jobtide.llm.batches import binary_array, flatten_text_bytes, lengths_to_offsets
from jobtide.llm.words import WordCache, byte_class, in_byte_class

_WORDS_PER_CALL = 256
_WHITESPACE_BYTE_CLASS = byte_class(rb"[ \n]")
_LETTER_BYTE_CLASS = byte_class(rb"[A-Za-z]")


class TokenEncoder:
    """Produces exactly the same ids as `tokenizers`, without added special tokens, truncation or padding.

    Plain byte-level BPE never merges across the start of a word or the end of a run of letters. For
    such vocabularies, texts are split at those boundaries and each distinct piece is encoded only once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._words = (
            WordCache(self._encode_words) if _is_plain_byte_level(config) else None
        )

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        # Exclude the four UTF-8 lead bytes that can start a Unicode whitespace character.
        self._opens_word = byte_class(
            rb"[^\x00-\x20\xc2\xe1-\xe3%s]"
            % re.escape(bytes(t[0] for t in added_tokens))
        )
        self._ends_letters = byte_class(
            rb"[^A-Za-z\x80-\xff%s]" % re.escape(b"".join(added_tokens))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and their per-text offsets."""
        if self._words is None:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain(*encoded), np.int32), lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64)
            )
        data, offsets = flatten_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = in_byte_class(
            data[:-1], _WHITESPACE_BYTE_CLASS
        ) & in_byte_class(data[1:], self._opens_word)
        is_boundary[1:-1] |= in_byte_class(
            data[:-1], _LETTER_BYTE_CLASS
        ) & in_byte_class(data[1:], self._ends_letters)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = self._words.expand(binary_array(data, boundaries))
        return (
            ids.view(np.int32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # The tokenizer is faster on longer inputs, so keep words concatenated wherever it will split them itself.
        data, offsets = flatten_text_bytes(words)
        first_bytes = data[offsets[:-1]]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        joins_previous = (
            in_byte_class(first_bytes, _WHITESPACE_BYTE_CLASS)
            & in_byte_class(second_bytes, self._opens_word)
            & (np.diff(offsets) > 1)
        )
        joins_previous[::_WORDS_PER_CALL] = False
        chunks = (
            binary_array(data, offsets[np.append(~joins_previous, True)])
            .cast(pa.string())
            .to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch("[!-~]+", token["content"]) for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
