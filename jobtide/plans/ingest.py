"""Ingest job: load landed pages into the archive, quarantine, postings, tags and logs."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from jobtide.config import CURRENCY, SKILLS
from jobtide.functions.skills import SkillDictionary, validate_patterns
from jobtide.operators.counters import (
    preview_search_counters,
    compute_run_counters,
    compute_search_counters,
)
from jobtide.operators.dedup import select_first_new_rows
from jobtide.operators.pages import PAGE_KEY
from jobtide.operators.records import parse_results
from jobtide.operators.runs import is_in_runs, list_runs, list_unlogged_runs
from jobtide.operators.searches import (
    FETCH_ORDER,
    SearchPlan,
    classify_results,
    resolve_searches,
    explode_search_results,
)
from jobtide.operators.tagging import find_new_tags, match_tags
from jobtide.session import together
from jobtide.sources.landing import (
    list_landing_entries,
    filter_pages,
    read_lines,
    filter_rejects,
)
from jobtide.sources.store import Store
from jobtide.sources.table_set import Change
from jobtide.workspace import JobFolder

LANDED = "landed"

log = logging.getLogger(__name__)


def ingest_landing(
    store: Store, landing: str, plan: SearchPlan, dictionary: SkillDictionary = SKILLS
) -> list[datetime]:
    """Ingest the unlogged runs in the `landing` folder, oldest first, and return them.

    All runs are loaded in one pass and committed atomically, with the same result as loading
    them sequentially. Previously ingested files and subfolders are skipped unless they have
    changed.
    """
    validate_patterns(store.spark, dictionary)
    entries = list_landing_entries(store.spark, landing)
    with store.change() as change:
        runs = ingest_lines(
            store, change, _read_new_lines(store, entries), plan, dictionary
        )
        if not change.is_empty:
            change.mark(LANDED, entries)
    return runs


def preview_landing(
    store: Store, landing: str, plan: SearchPlan, dictionary: SkillDictionary = SKILLS
) -> DataFrame:
    """Return the rows that `ingest_landing` would add to the run log, without modifying the store."""
    validate_patterns(store.spark, dictionary)
    pages = filter_pages(
        _read_new_lines(store, list_landing_entries(store.spark, landing))
    )
    runs = list_unlogged_runs(pages, store.run_log())
    return compute_run_counters(
        preview_search_counters(pages, plan, store.postings(), runs), runs
    )


def _read_new_lines(store: Store, entries: dict[str, list[int]]) -> DataFrame:
    ingested_entries = store.marks.get(LANDED, {})
    return read_lines(
        store.spark,
        [
            path
            for path, state in entries.items()
            if ingested_entries.get(path) != state
        ],
    )


def ingest_lines(
    store: Store,
    change: Change,
    lines: DataFrame,
    plan: SearchPlan,
    dictionary: SkillDictionary,
    order: str | None = None,
) -> list[datetime]:
    """Ingest landed lines and return the loaded runs, sorted by their maximum value of `order`.

    Pages of unlogged runs are loaded, keeping the earliest run's record for each id. Unseen pages
    of logged runs are stored as late-arriving pages. Invalid lines are quarantined idempotently.
    """
    with JobFolder(store.spark, "landed") as scratch:
        lines, logged_runs = together(
            store.spark,
            lambda: scratch.stage("lines", lines),
            lambda: set(store.logged_runs()),
        )
        pages = filter_pages(lines)
        landed_runs = list_runs(pages, order=order)
        new_runs = [run for run in landed_runs if run not in logged_runs]

        def load_new_runs() -> None:
            if new_runs:
                load_searches(
                    store,
                    change,
                    resolve_searches(pages, plan, new_runs),
                    new_runs,
                    dictionary,
                    plan.currency,
                )

        def record_rejects_and_pages() -> None:
            store.quarantine_once(change, filter_rejects(lines))
            responses = pages.withColumn("response_hash", xxhash64("status", "body"))
            if new_runs:
                change.append(
                    "seen_pages", responses.filter(is_in_runs("pulled_at", new_runs))
                )
            if completed_runs := sorted(logged_runs.intersection(landed_runs)):
                _append_late_pages(
                    change,
                    scratch.stage(
                        "late", _find_unseen_pages(store, responses, completed_runs)
                    ),
                )

        together(store.spark, load_new_runs, record_rejects_and_pages)
    return new_runs


def _find_unseen_pages(
    store: Store, responses: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    in_runs = is_in_runs("pulled_at", runs)
    dedup_key = struct(*PAGE_KEY, "response_hash").alias("identity")
    seen_keys = store.read("seen_pages").filter(in_runs).select(dedup_key).distinct()
    unique_responses = (
        responses.filter(in_runs).select("*", dedup_key).dropDuplicates(["identity"])
    )
    return unique_responses.join(seen_keys, "identity", "left_anti")


def _append_late_pages(change: Change, late_pages: DataFrame) -> None:
    if count := late_pages.count():
        log.warning(
            "%d pages landed after their run was logged; they are kept in late_pages",
            count,
        )
        change.append("late_pages", late_pages)
        change.append("seen_pages", late_pages)


def load_searches(
    store: Store,
    change: Change,
    searches: DataFrame,
    runs: Sequence[datetime],
    dictionary: SkillDictionary,
    currency: str = CURRENCY,
) -> None:
    """Archive the searches of `runs`, load them from the archive, and log them.

    The first pass extracts only ids. Only the first result for each new id is fully parsed.
    """
    store.archive.write(searches)
    results = explode_search_results(store.archive.searches(runs), runs)
    with JobFolder(store.spark, "ingest") as scratch:
        classified_results = scratch.stage("outline", classify_results(results))
        result_count = classified_results.count()

        def append_new_postings() -> DataFrame:
            new_results = select_first_new_rows(
                results, classified_results, store.postings(), FETCH_ORDER, result_count
            )
            return change.append(
                "postings", parse_results(new_results, currency=currency)
            )

        def quarantine_rejects() -> None:
            change.append(
                "quarantine",
                classified_results.filter("reason is not null").selectExpr(
                    "*", "null file_name"
                ),
            )

        added_postings, _ = together(
            store.spark, append_new_postings, quarantine_rejects
        )
        run_counters, _ = together(
            store.spark,
            lambda: compute_run_counters(
                change.append(
                    "search_log",
                    compute_search_counters(classified_results, added_postings),
                ),
                runs,
            ),
            lambda: _add_tags(store, change, added_postings, dictionary, result_count),
        )
        change.append("run_log", run_counters)
    log.info("Loaded %d runs into %s", len(runs), store.root)


def add_postings(
    store: Store, change: Change, postings: DataFrame, dictionary: SkillDictionary
) -> DataFrame:
    """Append new `postings` and their tags, and return the postings as written."""
    added_postings = change.append("postings", postings)
    _add_tags(store, change, added_postings, dictionary)
    return added_postings


def _add_tags(
    store: Store,
    change: Change,
    added_postings: DataFrame,
    dictionary: SkillDictionary,
    size_hint: int | None = None,
) -> None:
    """Tag only the added postings, so the pattern matching cost scales with the number of new rows."""
    change.append(
        "posting_skills",
        find_new_tags(
            match_tags(added_postings, dictionary),
            store.possible_orphans(added_postings, size_hint),
        ),
    )
