"""Deduplicate postings by keeping the first valid result per ID. Stored rows are never updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, min_by, struct, when

from jobtide.operators.bounded import make_broadcaster, filter_by_keys
from jobtide.operators.records import parse_results
from jobtide.operators.skew import join_skewed
from jobtide.workspace import materialize

RESULT_ORDER = ("pulled_at", "result_id")


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Keep one row per `posting_id`. Rows with the same ID are assumed to be identical."""
    return postings.dropDuplicates(["posting_id"])


def get_first_records(
    records: DataFrame, order_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the first record of each posting, ordered by `order_cols`.

    Uses an aggregation instead of a window, so each task shuffles only one row for a promoted
    posting, regardless of how many duplicates it reads.
    """
    value_cols = [name for name in columns if name != "posting_id"]
    return (
        records.filter(isnotnull("posting_id"))
        .groupBy("posting_id")
        .agg(min_by(struct(*value_cols), struct(*order_cols)).alias("first"))
        .select("posting_id", "first.*")
    )


def find_new_postings(
    batch_df: DataFrame,
    stored_postings: DataFrame,
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return a narrow projection (`columns`) of the first record for each ID not in `stored_postings`.

    `batch_df` is read several times, so it should be stored or materialized.
    """
    return get_first_records(batch_df, order_cols, columns).join(
        _find_existing_ids(batch_df, stored_postings), "posting_id", "left_anti"
    )


def select_first_new_rows(
    batch_df: DataFrame,
    keys_df: DataFrame,
    stored_postings: DataFrame,
    order_cols: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Return the first row of `batch_df` for each ID not in `stored_postings`.

    Deduplication runs on `keys_df`, which holds only the ID and `order_cols` of each row. For a
    small batch, neither the full rows nor the stored IDs are shuffled. `row_count` is the number
    of rows in the batch, if known.
    """
    row_count = keys_df.count() if row_count is None else row_count
    new_keys_df = get_first_records(keys_df, order_cols, order_cols).join(
        _find_existing_ids(keys_df, stored_postings, row_count),
        "posting_id",
        "left_anti",
    )
    return batch_df.join(
        make_broadcaster(row_count)(new_keys_df.select(*order_cols)),
        list(order_cols),
        "left_semi",
    )


def exclude_stored_postings(
    postings: DataFrame, stored_postings: DataFrame
) -> DataFrame:
    """Return postings whose ID is not in `stored_postings`. `postings` should be stored or materialized."""
    return postings.join(
        _find_existing_ids(postings, stored_postings), "posting_id", "left_anti"
    )


def _find_existing_ids(
    batch_df: DataFrame, stored_postings: DataFrame, row_count: int | None = None
) -> DataFrame:
    # distinct() already shuffles the IDs, so a broadcast would only add overhead.
    return (
        filter_by_keys(stored_postings.select("posting_id"), batch_df, size=row_count)
        .distinct()
        .hint("merge")
    )


def label_outcomes(results: DataFrame, stored_postings: DataFrame) -> DataFrame:
    """Label each raw result as new, duplicate or malformed, and identify the result kept for its posting ID."""
    result_keys_df = materialize(
        parse_results(results, fields=()).select(*RESULT_ORDER, "posting_id").distinct()
    )
    new_postings = find_new_postings(
        result_keys_df, stored_postings, RESULT_ORDER, ["result_id"]
    ).withColumnRenamed("result_id", "winner_result_id")
    outcome = (
        when(isnull("posting_id"), "malformed")
        .when(col("result_id") == col("winner_result_id"), "new")
        .otherwise("duplicate")
    )
    return join_skewed(
        result_keys_df, new_postings, ["posting_id"], ["result_id"], "left"
    ).select("result_id", "posting_id", outcome.alias("outcome"), "winner_result_id")
