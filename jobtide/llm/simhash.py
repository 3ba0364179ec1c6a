"""Near-duplicate document detection using SimHash (Charikar, 2002) and multi-index hashing."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit
from xxhash import xxh64_intdigest

from jobtide.llm.batches import Batches, map_batches, concat_ranges, split_text_batches
from jobtide.llm.columns import document_key, text_or_empty
from jobtide.llm.hamming import hamming_components
from jobtide.llm.selection import select_one_row_per_key, exclude_keys
from jobtide.llm.words import Words, byte_class
from jobtide.operators.skew import join_skewed, repartition_small_scan
from jobtide.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SLICE_BYTES = 1 << 20
_WORD_BYTE_CLASS = byte_class(rb"[^\x20\x09-\x0D]")
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (its connected component's smallest id).

    Text is split into words on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it
    is set in more than half of the shingles' XXH64 hashes, so a tie gives 0. A short text forms a
    single shingle. Text that is null or has no words gets fingerprint 0, which is matched like any
    other. Two fingerprints are connected if their Hamming distance is at most `max_distance`.

    Every input row produces an output row, including duplicates. Rows with a null id are matched as
    usual, and `component_id` is null only if all ids in the group are null. Other columns are
    ignored, and empty input gives empty output.
    """
    fingerprints, members = _fingerprint_and_cluster(
        documents, shingle_words, max_distance
    )
    representatives = join_skewed(
        members, _select_representatives(members), ["component"], ["fingerprint"]
    ).select("fingerprint", "leader")
    labelled = join_skewed(fingerprints, representatives, ["fingerprint"], ["key"])
    return labelled.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per `find_near_duplicate_groups` group, preserving all columns."""
    fingerprints, members = _fingerprint_and_cluster(
        documents, shingle_words, max_distance
    )
    representatives = _select_representatives(members).select(
        col("leader").alias("key"), lit(True).alias("leads")
    )
    key_counts = (
        fingerprints.groupBy("key").count().join(representatives, "key", "left")
    )
    duplicate_keys = materialize(
        key_counts.filter(isnull("leads") | (col("count") > 1))
    )
    unique_rows = exclude_keys(documents, duplicate_keys)
    tied_keys = duplicate_keys.filter("leads")
    return (
        unique_rows
        if tied_keys.isEmpty()
        else unique_rows.union(select_one_row_per_key(documents, tied_keys))
    )


def _fingerprint_and_cluster(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and each distinct fingerprint's `first` key and `component`."""
    texts = repartition_small_scan(
        documents.select(document_key().alias("key"), text_or_empty())
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint long"
    fingerprints = materialize(
        map_batches(texts, partial(_compute_fingerprints, shingle_words), schema)
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    members = distinct.join(
        hamming_components(distinct.select("fingerprint"), max_distance),
        "fingerprint",
        "left",
    )
    return fingerprints, materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(F.min("first").alias("leader"))


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, SLICE_BYTES):
        words = Words.of(batch["text"], _WORD_BYTE_CLASS)
        word_counts = np.diff(words.text_offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        starts, rows = concat_ranges(
            words.text_offsets[:-1], shingle_counts
        ), np.repeat(np.arange(len(batch)), shingle_counts)
        ends = np.minimum(starts + shingle_words, words.text_offsets[1:][rows])

        spans = map(
            slice,
            memoryview(words.offsets[starts]),
            memoryview(words.offsets[ends] - 1),
        )
        shingles = map(words.data.tobytes().__getitem__, spans)
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
        )
        bit_counts = [
            np.bincount(rows * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1
        )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": majority_bits.view("<i8").ravel()}
        )
