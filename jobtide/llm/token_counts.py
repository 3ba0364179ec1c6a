"""Exact token counts for every text prefix, used to truncate texts to a token budget without re-encoding."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, get, least, size, transform, when

from jobtide.llm.batches import (
    Batches,
    WorkerCache,
    binary_array,
    flatten_text_bytes,
    list_array,
    map_batches,
    lengths_to_offsets,
    split_text_batches,
)
from jobtide.llm.columns import valid_utf8_text
from jobtide.llm.prefix_bpe import PrefixTokenCounter
from jobtide.llm.words import WordCache, byte_class, in_byte_class
from jobtide.operators.skew import repartition_small_scan
from jobtide.sources import files

SLICE_BYTES = 2 << 20
_WHITESPACE_BYTE_CLASS = byte_class(rb"[\t-\r ]")
_LETTER_BYTE_CLASS = byte_class(rb"[A-Za-z]")
_DELIMITER_BYTE_CLASS = byte_class(rb"[\t-\r .,]")
_WORD_STEPS_CACHE = WorkerCache(
    lambda tokenizer: WordCache(PrefixTokenCounter(tokenizer).steps)
)


def count_prefix_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's `doc_id` and `counts`, where `counts[k]` is the token count of the first k characters.

    Each count matches tokenizing the prefix alone, without added special tokens, so counts can
    decrease when a word is completed. Null or empty text gives `[0]`, and long text is not truncated.
    Rows are processed independently regardless of id, and other columns are ignored. Store the
    result and query it with `token_count_at` and `max_chars_within_budget`.
    """
    build_count_tables = partial(
        _tables, files.read_text(documents.sparkSession, tokenizer_file)
    )
    return map_batches(
        _prepare_texts(documents), build_count_tables, "doc_id long, counts array<int>"
    )


def token_count_at(counts: Column, n_chars: Column) -> Column:
    """Return the token count of a text truncated to at most `n_chars` characters."""
    return get(counts, least(n_chars, size(counts) - 1).cast("int"))


def max_chars_within_budget(counts: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens."""
    return array_max(
        transform(counts, lambda count, n_chars: when(count <= budget, n_chars))
    )


def build_budget_report(
    documents: DataFrame, tokenizer_file: str, limit: int
) -> DataFrame:
    """Check each text against a token limit, in the same task that computes its prefix counts.

    Each output row has `doc_id`, `n_bytes`, `n_tokens`, `over_limit`, and the size of the longest
    prefix within `limit` as `fit_chars` and `fit_tokens`. Edge cases are handled as in
    `count_prefix_tokens`, and empty input gives empty output.
    """
    if limit < 0:
        raise ValueError("A token limit cannot be negative")
    build_report = partial(
        _build_report_batches,
        files.read_text(documents.sparkSession, tokenizer_file),
        limit,
    )
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return map_batches(_prepare_texts(documents), build_report, schema)


def _prepare_texts(documents: DataFrame) -> DataFrame:
    return repartition_small_scan(
        documents.select(col("doc_id").cast("long"), valid_utf8_text())
    )


def _iter_prefix_counts(
    tokenizer: str, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch slice with its concatenated prefix counts and their per-row offsets."""
    with _WORD_STEPS_CACHE.made_from(tokenizer) as word_cache:
        for batch in split_text_batches(batches, SLICE_BYTES):
            yield batch, *_count_prefixes(batch["text"], word_cache)


def _count_prefixes(
    texts: pa.Array, word_cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_text_bytes(texts)
    # Split where a pre-token cannot continue: before whitespace, and between a letter and a period or comma.
    is_boundary = np.append(in_byte_class(data, _WHITESPACE_BYTE_CLASS), True)
    is_boundary[1:-1] |= in_byte_class(data[:-1], _LETTER_BYTE_CLASS) & in_byte_class(
        data[1:], _DELIMITER_BYTE_CLASS
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    count_deltas, word_offsets = word_cache.expand(binary_array(data, boundaries))

    char_offsets = word_offsets[np.searchsorted(boundaries, offsets)] // 4
    count_offsets = lengths_to_offsets(np.diff(char_offsets) + 1)
    counts = np.cumsum(
        np.insert(count_deltas.view(np.int32), char_offsets[:-1], 0), dtype=np.int32
    )
    counts -= np.repeat(counts[count_offsets[:-1]], np.diff(count_offsets))
    return counts, count_offsets


def _tables(tokenizer: str, batches: Batches) -> Batches:
    for batch, counts, offsets in _iter_prefix_counts(tokenizer, batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "counts": list_array(counts, offsets)}
        )


def _build_report_batches(tokenizer: str, limit: int, batches: Batches) -> Batches:
    for batch, counts, offsets in _iter_prefix_counts(tokenizer, batches):
        within_limit = counts <= limit
        is_run_end = within_limit & ~np.append(within_limit[1:], False)
        is_run_end[offsets[1:] - 1] = within_limit[offsets[1:] - 1]
        run_ends = np.flatnonzero(is_run_end)
        longest_prefix_indices = run_ends[np.searchsorted(run_ends, offsets[1:]) - 1]
        total_tokens = counts[offsets[1:] - 1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": total_tokens.astype(np.int64),
                "over_limit": total_tokens > limit,
                "fit_chars": longest_prefix_indices - offsets[:-1],
                "fit_tokens": counts[longest_prefix_indices].astype(np.int64),
            }
        )
