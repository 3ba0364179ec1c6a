"""Store maintenance: retagging after dictionary changes, deletion requests and repair."""

from pyspark.sql import DataFrame

from jobtide.functions.skills import SkillDictionary, validate_patterns
from jobtide.operators.bounded import broadcast_if_small, filter_by_keys
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.skew import repartition_small_scan
from jobtide.operators.tagging import find_new_tags, match_tags
from jobtide.sources.store import NO_ORPHANS, Store


def retag(store: Store, dictionary: SkillDictionary) -> DataFrame:
    """Backfill missing tags for stored postings using `dictionary`, and return them. Existing tags are kept."""
    validate_patterns(store.spark, dictionary)
    missing_tags = find_new_tags(
        match_tags(repartition_small_scan(store.postings()), dictionary).distinct(),
        store.tags(),
    )
    with store.change() as change:
        return change.append("posting_skills", missing_tags)


def remove_postings(store: Store, requests: DataFrame) -> None:
    """Delete the postings listed in `requests`, along with all orphaned tags.

    Both tables are updated atomically. Files of the previous version are not deleted; see
    `Store.unused_folders`.
    """
    ids_to_delete = broadcast_if_small(requests.select("posting_id").distinct())
    _rewrite_tables(
        store,
        store.postings().join(ids_to_delete, "posting_id", "left_anti"),
        store.tags(),
    )


def deduplicate_store(store: Store) -> None:
    """Deduplicate postings and tags. This also compacts each table into a single folder."""
    with store.change() as change:
        change.replace("postings", deduplicate_postings(store.postings()))
        change.replace("posting_skills", store.tags().distinct())


def repair(store: Store) -> None:
    """Deduplicate postings and tags, and remove orphaned tags."""
    _rewrite_tables(
        store, deduplicate_postings(store.postings()), store.tags().distinct()
    )


def _rewrite_tables(store: Store, postings: DataFrame, tags: DataFrame) -> None:
    with store.change() as change:
        retained_postings = change.replace("postings", postings)
        change.replace("posting_skills", filter_by_keys(tags, retained_postings))
        change.mark(NO_ORPHANS, True)
