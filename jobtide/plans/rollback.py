"""Rollback job: revert a bad run after later runs have been loaded."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_extract

from jobtide.config import CURRENCY, SKILLS
from jobtide.functions.skills import SkillDictionary, validate_patterns
from jobtide.operators.bounded import broadcast_if_small
from jobtide.operators.dedup import get_first_records
from jobtide.operators.pages import SEARCH_KEY
from jobtide.operators.records import parse_results
from jobtide.operators.runs import is_in_runs, list_runs
from jobtide.operators.searches import (
    FETCH_ORDER,
    classify_results,
    explode_search_results,
)
from jobtide.operators.tagging import find_new_tags, match_tags
from jobtide.sources.store import Store
from jobtide.sources.table_set import Change

Transform = Callable[[DataFrame], DataFrame]


def roll_back_run(
    store: Store,
    run: datetime,
    dictionary: SkillDictionary = SKILLS,
    currency: str = CURRENCY,
) -> bool:
    """Roll back `run` as if it had never been ingested, and return whether it was logged.

    The run's postings, tags, rejects and log rows are deleted. Postings that also appear in another
    archived run are reinserted from the first such record and retagged, and that run's logs count an
    insert instead of a duplicate. The tables are updated atomically, then the run's archive is
    withdrawn. Only folders with affected rows are rewritten, and the landed pages are not needed.
    """
    validate_patterns(store.spark, dictionary)
    logged_runs = store.logged_runs()
    if run in logged_runs:
        if run not in store.archive.runs():
            raise ValueError(
                f"The run {run} has no archive in this store, so it cannot be withdrawn"
            )
        in_run = is_in_runs("pulled_at", [run])
        ids = broadcast_if_small(
            store.read_own("postings").filter(in_run).select("posting_id").distinct()
        )
        replacements = _find_replacement_results(
            store, ids, [other for other in logged_runs if other != run]
        )

        with store.change() as change:
            for table_name in ("postings", "quarantine", "late_pages", "seen_pages"):
                _rewrite_affected_folders(
                    store,
                    change,
                    table_name,
                    lambda df: df.filter(in_run),
                    _make_run_exclusion_filter(run, "pulled_at"),
                )
            _rewrite_affected_folders(
                store,
                change,
                "posting_skills",
                _make_id_join(ids, "left_semi"),
                _make_id_join(ids, "left_anti"),
            )

            added_postings = change.append(
                "postings", parse_results(replacements, currency=currency)
            )
            historical_tags = store.read_adopted("posting_skills").join(
                ids, "posting_id"
            )
            change.append(
                "posting_skills",
                find_new_tags(match_tags(added_postings, dictionary), historical_tags),
            )
            search_keys = added_postings.select(*SEARCH_KEY)
            run_keys = added_postings.selectExpr("pulled_at as run_timestamp")
            _correct_log(store, change, "search_log", run, search_keys, "duplicates")
            _correct_log(store, change, "run_log", run, run_keys, "skipped_duplicates")
    store.archive.withdraw(run)
    return run in logged_runs


def _find_replacement_results(
    store: Store, ids: DataFrame, runs: list[datetime]
) -> DataFrame:
    """Return the first valid result for each of `ids` from the archives of `runs`."""
    results = explode_search_results(store.archive.searches(runs), runs)
    first_occurrences = get_first_records(
        classify_results(results), FETCH_ORDER, FETCH_ORDER
    ).join(ids, "posting_id", "left_semi")
    return results.join(
        broadcast_if_small(first_occurrences.select(*FETCH_ORDER)),
        list(FETCH_ORDER),
        "left_semi",
    )


def _correct_log(
    store: Store,
    change: Change,
    table_name: str,
    run: datetime,
    added_keys: DataFrame,
    duplicates_col: str,
) -> None:
    """Remove `run` from a log table, and count reinserted postings as inserts instead of duplicates.

    `added_keys` contains the log's key columns, with one row per reinserted posting.
    """
    insert_counts = added_keys.groupBy(*added_keys.columns).count()
    exclude_run = _make_run_exclusion_filter(run, added_keys.columns[0])
    insert_delta = coalesce("count", lit(0))

    def apply_corrections(df: DataFrame) -> DataFrame:
        counters = {
            "new_inserts": col("new_inserts") + insert_delta,
            duplicates_col: col(duplicates_col) - insert_delta,
        }
        return (
            exclude_run(df)
            .join(insert_counts, added_keys.columns, "left")
            .withColumns(counters)
        )

    is_affected = is_in_runs(
        added_keys.columns[0], [run, *list_runs(added_keys, added_keys.columns[0])]
    )
    _rewrite_affected_folders(
        store, change, table_name, lambda df: df.filter(is_affected), apply_corrections
    )


def _make_run_exclusion_filter(run: datetime, column: str) -> Transform:
    return lambda df: df.filter(isnull(column) | ~is_in_runs(column, [run]))


def _make_id_join(ids: DataFrame, how: str) -> Transform:
    return lambda df: df.join(ids, "posting_id", how)


def _rewrite_affected_folders(
    store: Store,
    change: Change,
    table_name: str,
    filter_affected: Transform,
    transform: Transform,
) -> None:
    """Apply `transform` to rewrite the table's store-owned folders that have rows matching `filter_affected`."""
    if store.listing.folders.get(table_name):
        folder_col = regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)/[^/]+$", 1)
        affected_folders = (
            filter_affected(store.read_own(table_name).withColumn("folder", folder_col))
            .select("folder")
            .distinct()
        )
        if folders := [row.folder for row in affected_folders.collect()]:
            change.rewrite(
                table_name, folders, transform(store.read_folders(table_name, folders))
            )
