"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, for character-level processing."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Build the join key for per-document results, usable even when `doc_id` is null or not unique.

    Keys sort by `doc_id`, nulls last. Rows with the same id and text share a key.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("content"),
    )


def merge_spans(starts_col: str, ends_col: str) -> Column:
    """Merge overlapping or adjacent half-open spans into a sorted array of (`start`, `end`) structs.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    """
    min_sentinel = array(lit(-1).cast("long"))
    max_sentinel = array(lit(2**63 - 1))
    candidate_gaps = arrays_zip(
        concat(min_sentinel, sort_array(ends_col)).alias("low"),
        concat(sort_array(starts_col), max_sentinel).alias("high"),
    )

    def gaps_to_spans(gaps: Column) -> Column:
        n_spans = size(gaps) - 1
        return zip_with(
            F.slice(gaps, 1, n_spans),
            F.slice(gaps, 2, n_spans),
            lambda prev_gap, next_gap: struct(
                prev_gap["high"].alias("start"), next_gap["low"].alias("end")
            ),
        )

    # The single-element array binds the gaps to a lambda variable so they are evaluated only once.
    return transform(
        array(F.filter(candidate_gaps, lambda gap: gap["low"] < gap["high"])),
        gaps_to_spans,
    )[0]


def covered_length(spans: Column | str) -> Column:
    """Sum the lengths of the spans returned by `merge_spans`."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
