"""Detect benchmark passages in training documents using word-level Wu-Manber search."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    floor,
    octet_length,
    size,
    sort_array,
    struct,
)

from jobtide.functions.json import evaluate_once
from jobtide.llm.batches import (
    flatten_text_bytes,
    chunk_ranges_by_size,
    list_array,
    lengths_to_offsets,
    prepare_session,
    concat_ranges,
)
from jobtide.llm.columns import covered_length, document_key, merge_spans, text_or_empty
from jobtide.llm.words import Words, byte_class
from jobtide.llm.wu_manber import WuManber
from jobtide.operators.ranks import with_running_total
from jobtide.operators.skew import repartition_small_scan

WINDOW_WORDS = 13
# A document is contaminated when matches cover at least one in this many of its words.
MAX_WINDOWS_PER_HIT = 20
PART_BYTES = 4 << 20
SLICE_BYTES = 4 << 20
_WORD_BYTE_CLASS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_MATCH_FIELDS = ("starts", "ends", "items")


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_words_per_hit: int = MAX_WINDOWS_PER_HIT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Search each document's full `text` for word windows (n-grams) from benchmark items (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Each output row
    has `key`, `doc_id`, `n_words`, the `spans` of matched word positions, their total length
    `n_hit`, the sorted string ids of the matched `items`, and `contaminated`.

    The benchmark is broadcast in parts of `part_bytes` plus at most one item. Each part costs one
    scan of the documents, and document text is never shuffled.

    Null and empty texts have no words in either input. Every document row produces an output row,
    including duplicates. Rows sharing an `item_id` are one item; an item with a null id counts toward
    hits but is not listed. An empty benchmark matches nothing, empty `documents` gives empty output,
    and other columns are ignored.
    """
    texts = repartition_small_scan(documents.select("doc_id", "text"))
    return _match_benchmark(
        texts, benchmark, window_words, max_words_per_hit, part_bytes
    ).drop("row")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_words_per_hit: int = MAX_WINDOWS_PER_HIT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows that `detect_contamination` flags, preserving all input columns.

    If the benchmark fits in one part, this is a single-scan filter regardless of how many rows it
    drops. Matches from additional parts are joined to the rows.
    """
    annotated = _match_benchmark(
        documents, benchmark, window_words, max_words_per_hit, part_bytes
    )
    return annotated.filter("not contaminated").select("row.*")


def _match_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    max_words_per_hit: int,
    part_bytes: int,
) -> DataFrame:
    """Return the `detect_contamination` columns plus the original `row` as a struct.

    Matches from additional benchmark parts are joined to those from the first part.
    """
    spark = documents.sparkSession
    key = document_key().alias("key")
    first_match_col, *extra_match_cols = [
        _build_match_column(spark, _WindowIndex(items, window_words))
        for items in _split_benchmark(benchmark, part_bytes)
    ]
    matches = documents.select(key, struct("*").alias("row"), first_match_col).select(
        "key", "row", "found.*"
    )
    if extra_match_cols:
        scans = [
            documents.select(key, match_col).select("key", "found.*")
            for match_col in extra_match_cols
        ]
        hits = reduce(DataFrame.union, scans).filter(size("starts") > 0)
        extra_matches = hits.groupBy("key").agg(
            collect_set(struct(*_MATCH_FIELDS)).alias("more")
        )
        merged_cols = {
            name: coalesce(concat(name, flatten(col("more")[name])), name)
            for name in _MATCH_FIELDS
        }
        matches = matches.join(extra_matches, "key", "left").withColumns(merged_cols)

    n_hit = col("n_hit")
    items = sort_array(array_distinct(array_compact("items"))).alias("items")
    return (
        matches.select(
            "row",
            "key",
            "key.doc_id",
            "n_words",
            merge_spans("starts", "ends").alias("spans"),
            items,
        )
        .withColumn("n_hit", covered_length("spans"))
        .withColumn(
            "contaminated", (n_hit > 0) & (max_words_per_hit * n_hit >= col("n_words"))
        )
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("string"), text_or_empty()).distinct()
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items.toArrow()
        return
    items_with_offsets = with_running_total(items, [], ["item_id", "text"], item_bytes)
    for part in range(math.ceil(total_bytes / part_bytes)):
        yield items_with_offsets.filter(
            floor(col("before") / part_bytes) == part
        ).toArrow()


class _WindowIndex:
    """An index of benchmark word windows, dictionary-encoded with the items' vocabulary."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Words.of(items["text"].combine_chunks(), _WORD_BYTE_CLASS)
        encoded = words.array().dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary

        # Build separate tables per pattern length so a short item does not reduce every pattern's shift distance.
        word_counts = np.diff(words.text_offsets)
        lengths = np.minimum(word_counts, window_words)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = word_counts[item_indices] - length + 1
            windows = sliding_window_view(encoded.indices.to_numpy(), length)[
                concat_ranges(words.text_offsets[item_indices], window_counts)
            ]
            patterns, pattern_indices = np.unique(windows, axis=0, return_inverse=True)
            items_by_pattern = _distinct_per_row(
                pattern_indices, np.repeat(item_indices, window_counts), len(patterns)
            )
            self.searches.append((WuManber(patterns), *items_by_pattern))

    def occurrences(self, words: Words) -> list[np.ndarray]:
        """Return five arrays: each match's text index, start and end word, then paired text and item indices."""
        symbols = pc.index_in(words.array(), self.vocabulary).fill_null(-1).to_numpy()
        matches = [[np.empty(0, np.int64)] * 5]
        for matcher, pattern_items, item_offsets in self.searches:
            starts, patterns = matcher.find(symbols)
            text_indices = np.searchsorted(words.text_offsets, starts, "right") - 1
            in_bounds = starts + matcher.length <= words.text_offsets[text_indices + 1]
            text_indices, starts = (
                text_indices[in_bounds],
                (starts - words.text_offsets[text_indices])[in_bounds],
            )

            matched_texts, matched_patterns = np.divmod(
                np.unique(text_indices << 32 | patterns[in_bounds]), 1 << 32
            )
            item_counts = (
                item_offsets[matched_patterns + 1] - item_offsets[matched_patterns]
            )
            items = pattern_items[
                concat_ranges(item_offsets[matched_patterns], item_counts)
            ]
            matches.append(
                [
                    text_indices,
                    starts,
                    starts + matcher.length,
                    np.repeat(matched_texts, item_counts),
                    items,
                ]
            )
        return list(map(np.concatenate, zip(*matches)))


def _distinct_per_row(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate values within each row and return the flattened values with their row offsets."""
    row_indices, values = np.divmod(np.unique(row_indices << 32 | values), 1 << 32)
    return values, lengths_to_offsets(np.bincount(row_indices, minlength=row_count))


def _build_match_column(spark: SparkSession, window_index: _WindowIndex) -> Column:
    """Build the `found` struct column: a text's `n_words`, match `starts` and `ends`, and matched `items`."""
    prepare_session(spark)
    broadcast_index = spark.sparkContext.broadcast(window_index)

    @arrow_udf(
        "n_words long, starts array<long>, ends array<long>, items array<string>"
    )
    def search(texts: pa.Array) -> pa.Array:
        slices = chunk_ranges_by_size(flatten_text_bytes(texts)[1], SLICE_BYTES)
        return pa.concat_arrays(
            [
                _match_windows(broadcast_index.value, texts[start:end])
                for start, end in slices
            ]
        )

    return evaluate_once(search(text_or_empty())).alias("found")


def _match_windows(window_index: _WindowIndex, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, _WORD_BYTE_CLASS)
    text_indices, starts, ends, matched_texts, items = window_index.occurrences(words)
    order = np.argsort(text_indices, kind="stable")
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    items, item_offsets = _distinct_per_row(matched_texts, items, len(texts))
    columns = {
        "n_words": np.diff(words.text_offsets),
        "starts": list_array(starts[order], offsets),
        "ends": list_array(ends[order], offsets),
        "items": list_array(window_index.item_ids.take(items), item_offsets),
    }
    return pa.record_batch(columns).to_struct_array()
