"""Merge count tables and compute fetched, inserted and skipped counts per search and run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from jobtide.operators.dedup import find_new_postings
from jobtide.operators.pages import SEARCH_KEY
from jobtide.operators.runs import runs_to_df
from jobtide.operators.searches import (
    FETCH_ORDER,
    SearchPlan,
    classify_results,
    resolve_searches,
    explode_search_results,
)
from jobtide.operators.skew import repartition_small_scan
from jobtide.workspace import materialize

_SEARCH_COUNTER_COLUMNS = ("reported_total", "fetched", "calls", "cap_hit")


def add_counts(
    stored_counts: DataFrame, new_counts: DataFrame, *key_cols: str
) -> DataFrame:
    """Sum two count tables with the same columns, grouping by `key_cols`."""
    sums = [
        F.sum(name).alias(name)
        for name in stored_counts.columns
        if name not in key_cols
    ]
    return stored_counts.unionByName(new_counts).groupBy(*key_cols).agg(*sums)


def compute_search_counters(
    classified_results: DataFrame, new_postings: DataFrame
) -> DataFrame:
    """Compute counters per planned search from `classify_results` output and the postings inserted from it.

    A failed search has a null `reported_total` and 0 for every counter.
    """
    relevant_df = classified_results.filter(
        "position is null or position = 0 or reason is not null"
    )
    combined_df = relevant_df.select(
        *SEARCH_KEY, *_SEARCH_COUNTER_COLUMNS, "reason"
    ).unionByName(
        new_postings.select(*SEARCH_KEY, lit(True).alias("added")),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(*SEARCH_KEY).agg(
        expr("max(fetched) is null as failed"),
        expr("max(reported_total) as reported_total"),
        expr("ifnull(max(cap_hit), false) as cap_hit"),
        expr("ifnull(max(calls), 0) as calls"),
        expr("ifnull(max(fetched), 0) as fetched"),
        expr("count(added) as new_inserts"),
        expr("ifnull(max(fetched), 0) - count(added) - count(reason) as duplicates"),
        expr("count(reason) as malformed"),
    )


def preview_search_counters(
    pages: DataFrame,
    plan: SearchPlan,
    stored_postings: DataFrame,
    runs: Sequence[datetime],
) -> DataFrame:
    """Return the search counters that ingesting `runs` on top of `stored_postings` would produce."""
    searches = resolve_searches(repartition_small_scan(pages), plan, runs)
    classified_results = materialize(
        classify_results(explode_search_results(searches, runs)).drop("payload")
    )
    return compute_search_counters(
        classified_results,
        find_new_postings(classified_results, stored_postings, FETCH_ORDER, SEARCH_KEY),
    )


def compute_run_counters(
    search_counters: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Aggregate `compute_search_counters` output into one run log row per run.

    A failed search counts as one malformed record, and its API calls are not counted.
    """
    runs_df = runs_to_df(search_counters.sparkSession, runs).select("pulled_at")
    run_counters = (
        search_counters.unionByName(runs_df, allowMissingColumns=True)
        .groupBy(col("pulled_at").alias("run_timestamp"))
        .agg(
            count("failed").alias("combinations_queried"),
            F.sum("fetched").alias("postings_fetched"),
            F.sum("new_inserts").alias("new_inserts"),
            F.sum("duplicates").alias("skipped_duplicates"),
            (F.sum("malformed") + count_if("failed")).alias("malformed_skipped"),
            F.sum("calls").alias("actual_api_calls"),
            count_if("cap_hit").alias("pagination_warnings"),
        )
    )
    return run_counters.fillna(0)
