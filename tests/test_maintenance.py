"""Tests for the idempotent table maintenance jobs."""

import json

import pytest

from jobtide.config import SKILLS
from jobtide.plans import maintenance
from jobtide.plans.retention import RetainedArchive
from jobtide.plans.revisions import RevisionHistory
from jobtide.plans.skill_counts import SkillCountTable
from jobtide.plans.validate import validate_store
from jobtide.reports.integrity import orphan_skills
from jobtide.sources.store import Store
from tests.support import (
    SimulatedCrash,
    day,
    get_file_mtimes,
    create_df,
    posting,
    record,
    result,
    inject_crash_before_write,
    create_store,
    tags,
    collect_sorted_tuples,
)


def test_retag_adds_missing_tags_and_preserves_existing(spark, tmp_path):
    rows = [posting(1, description="SQL, Excel and Rust")] * 2
    store = create_store(
        spark, tmp_path, postings=rows, posting_skills=tags({1: ["SQL", "Retired"]})
    )
    skill_patterns = SKILLS | {"Rust": r"\brust\b"}
    assert collect_sorted_tuples(maintenance.retag(store, skill_patterns), "skill") == [
        ("Excel",),
        ("Rust",),
    ]
    assert maintenance.retag(store, skill_patterns).isEmpty()
    assert (store.postings().count(), store.tags().count()) == (2, 4)


def test_remove_postings_is_atomic_and_cascades_to_tags(spark, tmp_path):
    skills = tags({1: ["SQL"], 2: ["SQL", "SQL"]})
    store = create_store(
        spark, tmp_path, postings=[posting(1), posting(2)], posting_skills=skills
    )
    requests = create_df(
        spark,
        "posting_removals",
        [{"posting_id": value} for value in ["1", "1", None, "unknown"]],
    )
    with pytest.raises(SimulatedCrash):
        maintenance.remove_postings(
            inject_crash_before_write(store, "posting_skills"), requests
        )
    store = Store.open(spark, store.root)
    assert (store.postings().count(), store.tags().count()) == (2, 3)
    for _ in range(2):
        maintenance.remove_postings(store, requests)
        assert (
            collect_sorted_tuples(store.postings(), "posting_id"),
            collect_sorted_tuples(store.tags()),
        ) == ([("2",)], [("2", "SQL")] * 2)


def test_repaired_store_passes_validation(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        postings=[posting(1)] * 3,
        posting_skills=tags({1: ["R", "R"], 2: ["R"]}),
    )
    maintenance.repair(store)
    validate_store(store)
    assert orphan_skills(store.postings(), store.tags()).isEmpty()
    assert collect_sorted_tuples(store.tags()) == [("1", "R")]


def test_retention_removes_only_expired_runs(spark):
    texts = [
        json.dumps({"run_timestamp": day(run).isoformat(), "results": [{}, {}]})
        for run in (-1e-6, 0, 0, 90)
    ]
    rows = [
        {"file_name": str(index), "file_text": text}
        for index, text in enumerate([*texts, "not JSON"])
    ]
    archive = RetainedArchive(spark, create_df(spark, "run_archives", rows))
    mtimes_before = get_file_mtimes(archive.folder.path())
    assert archive.expire() == [day(-1e-6)]
    assert archive.expire() == []
    assert collect_sorted_tuples(archive.sizes()) == [(day(0), 2, 4), (day(90), 1, 2)]
    assert get_file_mtimes(archive.folder.path()).items() < mtimes_before.items()


def test_skill_counts_merge_each_run_once(spark, tmp_path):
    skills = create_df(
        spark, "posting_skills", tags({1: ["SQL", "R"], 2: ["SQL", "dbt"]})
    )
    first_run_df, second_run_df = (
        create_df(spark, "postings", [row]) for row in (posting(1), posting(2, run=7))
    )
    assert SkillCountTable(spark, tmp_path).merge(first_run_df, skills) == [day(0)]
    assert SkillCountTable(spark, tmp_path).merge(second_run_df, skills) == [day(7)]
    assert SkillCountTable(spark, tmp_path).merge(second_run_df, skills) == []
    counts = SkillCountTable(spark, tmp_path).rows()
    assert collect_sorted_tuples(counts, "skill", "posting_count", "added") == [
        ("R", 1, 0),
        ("SQL", 2, 1),
        ("dbt", 1, 1),
    ]


def test_incremental_revision_merge_matches_full_load(spark, tmp_path):
    snapshots = [
        record(1, title, salary_min=min_salary)
        for title, min_salary in [("A", 5), ("A", "5.0"), ("B", None), ("A", 5)]
    ]
    rows = [
        result(index, snapshot, run=7 * index)
        for index, snapshot in enumerate(snapshots)
    ]
    incremental = RevisionHistory(spark, tmp_path / "stepwise")
    full_load = RevisionHistory(spark, tmp_path / "at-once")
    for row in rows + rows[-2:]:
        incremental.merge(create_df(spark, "raw_results", [row]))
    full_load.merge(create_df(spark, "raw_results", rows))
    assert collect_sorted_tuples(incremental.rows()) == collect_sorted_tuples(
        full_load.rows()
    )
    assert collect_sorted_tuples(
        full_load.rows(), "version", "valid_from", "valid_to", "title"
    ) == [
        (1, day(0), day(14), "A"),
        (2, day(14), day(21), "B"),
        (3, day(21), None, "A"),
    ]
    with pytest.raises(ValueError, match="older"):
        full_load.merge(create_df(spark, "raw_results", [result(9, record(1), run=3)]))
