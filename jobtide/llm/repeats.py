"""Exact substring deduplication of a corpus, using suffix arrays built by prefix-free parsing.

The suffix array is built in buckets derived from the phrases of the parse (see `stretches`). A
bucket with a single non-recurring stretch cannot contain a repeat, so it is pruned by counting keys,
without shuffling its text. For the remaining buckets, tasks sort the suffixes using the suffix arrays
of the dictionary and the parse (see `prefix_free`), then compare adjacent suffixes byte by byte.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    sha2,
    struct,
    unhex,
)

from jobtide.llm.batches import (
    Batches,
    binary_array,
    flatten_text_bytes,
    chunk_ranges_by_size,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_text_batches,
    rebatch_by_key,
)
from jobtide.llm.columns import document_key, merge_spans, text_or_empty
from jobtide.llm.prefix_free import TRIGGER_BYTES, find_repeat_starts
from jobtide.llm.stretches import BUCKETINGS, Bucketing
from jobtide.operators.skew import join_skewed, repartition_small_scan
from jobtide.workspace import JobFolder, releasing_shuffles

MIN_BYTES = 400
BUCKET_STRETCHES = 1_024
SLICE_BYTES = 1 << 19
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_stretches: int = BUCKET_STRETCHES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All of them
    are removed, so no tie-breaking is needed. Each output row has `doc_id`, `n_bytes`, the maximal
    removed `spans` (`start`, exclusive `end`) and the `kept` bytes, which may start or end mid-character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Each row is a separate
    text regardless of its id, so duplicate rows count as repeats of each other. Other columns are ignored,
    and empty input gives empty output. `bucket_stretches` bounds task memory and does not affect the result.
    """
    if min_bytes < TRIGGER_BYTES:
        raise ValueError(f"Repeats must have at least {TRIGGER_BYTES} bytes")
    spark = documents.sparkSession
    texts = repartition_small_scan(
        documents.select(
            document_key().alias("id"), text_or_empty().cast("binary").alias("text")
        )
    )
    with JobFolder(spark, "stretches") as scratch, releasing_shuffles(spark):
        repeated_spans = _find_repeated_spans(
            texts, min_bytes, bucket_stretches, BUCKETINGS, scratch
        )
        spans = JobFolder(spark, "repeats").stage("spans", repeated_spans)
    texts_with_spans = texts.join(spans, "id", "left").select(
        "id.doc_id", "text", coalesce("spans", array()).alias("spans")
    )
    return map_batches(texts_with_spans, _remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    bucket_stretches: int,
    bucketings: Sequence[Bucketing],
    scratch: JobFolder,
) -> DataFrame:
    """Return the merged `spans` of windows that occur more than once in `texts`, for each `id` that has any."""
    level = len(bucketings)
    id_type = texts.schema["id"].dataType.simpleString()
    span_schema = f"id {id_type}, start long, end long"
    bucketed = map_batches(
        texts,
        partial(_bucket_stretches, bucketings[0], length),
        f"{span_schema}, bucket long, recurs boolean",
    )
    stretches = scratch.stage(f"stretches-{level}", bucketed)

    candidate_buckets = (
        stretches.groupBy("bucket")
        .agg(count("*").alias("size"), bool_or("recurs").alias("recurs"))
        .filter("size > 1 or recurs")
        .select("bucket", (col("size") > bucket_stretches).alias("crowded"))
    )
    candidates = join_skewed(
        stretches.drop("recurs"), candidate_buckets, ["bucket"], ["id", "start"]
    )
    candidate_spans = candidates.groupBy("id").agg(
        collect_set(struct("start", "end", "bucket", "crowded")).alias("spans")
    )
    extracted = map_batches(
        texts.join(candidate_spans, "id"),
        _extract_spans,
        f"{span_schema}, bucket long, crowded boolean, text binary",
    )
    candidate_texts = scratch.stage(f"filled-{level}", extracted)

    regular = candidate_texts.filter("not crowded").select(
        "bucket", "id", "start", "text"
    )
    repeats = map_batches(
        regular.repartition("bucket").sortWithinPartitions("bucket"),
        partial(_find_repeats_in_buckets, length),
        span_schema,
    )
    oversized = candidate_texts.filter("crowded")
    if not oversized.isEmpty():
        # Duplicate stretches are repeats in full. Deduplicate them, then recurse on their text with finer buckets.
        content_hash = unhex(sha2("text", 256))
        distinct = scratch.stage(
            f"distinct-{level}",
            oversized.groupBy("text").count().withColumn("id", content_hash),
        )
        full_span = struct(
            lit(0).cast("long").alias("start"),
            F.length("text").cast("long").alias("end"),
        )
        relative_spans = distinct.filter("count > 1").select(
            "id", array(full_span).alias("spans")
        )
        if level > 1:
            finer_spans = _find_repeated_spans(
                distinct.select("id", "text"),
                length,
                bucket_stretches,
                bucketings[1:],
                scratch,
            )
            relative_spans = relative_spans.union(finer_spans)
        occurrences = oversized.select(
            col("id").alias("origin"),
            col("start").alias("base"),
            content_hash.alias("id"),
        )
        occurrence_spans = join_skewed(
            occurrences, relative_spans, ["id"], ["origin", "base"]
        ).select("origin", "base", inline("spans"))
        absolute_spans = occurrence_spans.selectExpr(
            "origin as id", "base + start as start", "base + end as end"
        )
        repeats = repeats.union(scratch.stage(f"crowded-{level}", absolute_spans))

    spans_by_id = repeats.groupBy("id").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return spans_by_id.withColumn("spans", merge_spans("spans.start", "spans.end"))


def _bucket_stretches(bucketing: Bucketing, length: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, SLICE_BYTES):
        data, offsets = flatten_text_bytes(batch["text"])
        # Process very long texts in overlapping chunks, so that each window falls in exactly one chunk.
        for chunk_start in range(0, len(data) - length + 1, SLICE_BYTES):
            chunk = data[chunk_start : chunk_start + SLICE_BYTES + length - 1]
            starts, window_counts, keys, recurs = bucketing(
                chunk, np.clip(offsets - chunk_start, 0, len(chunk)), length
            )
            rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            starts = chunk_start + starts - offsets[rows]
            columns = [
                batch["id"].take(rows),
                starts,
                starts + window_counts + length - 1,
                keys.view(np.int64),
                recurs,
            ]
            yield pa.record_batch(columns, ["id", "start", "end", "bucket", "recurs"])


def _extract_spans(batches: Batches) -> Batches:
    """Explode `spans` into one row per span, each with its slice of `text`."""
    for batch in split_text_batches(batches, SLICE_BYTES):
        data, offsets = flatten_text_bytes(batch["text"])
        rows, spans = _flatten_spans(batch)
        starts = offsets[rows] + spans["start"]
        sizes = np.subtract(spans["end"], spans["start"])
        for first, last in chunk_ranges_by_size(lengths_to_offsets(sizes), SLICE_BYTES):
            texts = binary_array(
                data[concat_ranges(starts[first:last], sizes[first:last])],
                lengths_to_offsets(sizes[first:last]),
            )
            yield spans[first:last].add_column(
                0, "id", batch["id"].take(rows[first:last])
            ).append_column("text", texts)


def _find_repeats_in_buckets(length: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(split_text_batches(batches, SLICE_BYTES), "bucket"):
        data, offsets = flatten_text_bytes(batch["text"])
        repeat_starts = find_repeat_starts(
            data, concat_ranges(offsets[:-1], np.diff(offsets) - length + 1), length
        )
        run_starts = find_run_starts(repeat_starts - np.arange(len(repeat_starts)))
        rows = np.searchsorted(offsets, repeat_starts[run_starts], "right") - 1
        starts = (
            repeat_starts[run_starts] - offsets[rows] + batch["start"].to_numpy()[rows]
        )
        ends = starts + np.diff(run_starts, append=len(repeat_starts)) + length - 1
        yield pa.record_batch(
            {"id": batch["id"].take(rows), "start": starts, "end": ends}
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, SLICE_BYTES):
        data, offsets = flatten_text_bytes(batch["text"])
        rows, spans = _flatten_spans(batch)
        boundaries = np.column_stack(
            [offsets[rows] + spans["start"], offsets[rows] + spans["end"]]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        cumulative_removed = lengths_to_offsets(run_lengths[1::2])[
            np.searchsorted(rows, np.arange(len(offsets)))
        ]
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            batch["spans"],
            binary_array(kept_bytes, offsets - cumulative_removed),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the parent row index of each span and the batch's flattened `spans`."""
    rows = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths().to_numpy())
    return rows, pa.RecordBatch.from_struct_array(batch["spans"].flatten())
