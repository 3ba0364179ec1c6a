"""Tests for streaming jobs with late, duplicate and replayed input. Jobs restart from disk for each delivery."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobtide.config import SKILLS
from jobtide.sources import files
from jobtide.sources.tables import SCHEMAS
from jobtide.streaming.alerts import RemovalAlerts, SalaryAlerts
from jobtide.streaming.health import FeedHealth
from jobtide.streaming.listings import LatestPostings, ListingSpells
from jobtide.streaming.replay import stream_folder
from jobtide.streaming.runner import STATE_SETTINGS
from jobtide.streaming.skills import LiveSkillCounts, LiveWeeklySkills
from tests.support import (
    BUSINESS,
    DATA,
    SimulatedCrash,
    create_arrow_table,
    day,
    create_df,
    page,
    posting,
    record,
    result,
    inject_crash_before_write,
    tags,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to an input table as a new file and returns the table's stream."""

    def write_input_file(table, *rows):
        input_dir = Path(tmp_path, table)
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return stream_folder(spark, str(input_dir), SCHEMAS[table])

    return write_input_file


@pytest.fixture
def job(spark, tmp_path):
    """Provide a factory that opens a job from its persisted state."""
    return lambda job_class: job_class(spark, tmp_path / "job")


def test_first_arrival_determines_role_and_skills(deliver, job):
    first_result = result(5, record(1, "SQL Analyst"), run=7, title=BUSINESS)
    job(LiveSkillCounts).follow(
        deliver("raw_results", first_result, result(4, record(2, ""), run=7)), SKILLS
    )
    late_results = [
        first_result,
        result(1, record(1, "Excel Analyst"), landed_at=day(9)),
        result(6, record(2, "SQL"), run=9),
    ]
    with pytest.raises(StreamingQueryException):
        inject_crash_before_write(job(LiveSkillCounts), "counts").follow(
            deliver("raw_results", *late_results), SKILLS
        )
    assert collect_sorted_tuples(job(LiveSkillCounts).rows()) == [("SQL", 1, 0, 1)]
    job(LiveSkillCounts).follow(deliver("raw_results"), SKILLS)
    assert collect_sorted_tuples(job(LiveSkillCounts).rows()) == [("SQL", 2, 1, 1)]


def test_tags_join_postings_across_batches_and_replay_is_idempotent(
    deliver, job, monkeypatch
):
    def publish_then_crash(*args, publish=files.publish):
        publish(*args)
        raise SimulatedCrash

    early_tags = tags({1: ["R"], 3: ["R"], 4: ["R"]})
    streams = deliver("postings", posting(1), posting(2)), deliver(
        "posting_skills", *early_tags
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish", publish_then_crash)
        job(LiveWeeklySkills).follow(*streams)
    assert collect_sorted_tuples(job(LiveWeeklySkills).rows(), "new_postings") == [(1,)]

    streams = deliver("postings", posting(1), posting(3)), deliver(
        "posting_skills", *tags({1: ["R"], 2: ["R"]})
    )
    job(LiveWeeklySkills).follow(*streams)
    assert collect_sorted_tuples(job(LiveWeeklySkills).rows()) == [
        (day(0).date(), DATA, "R", 3)
    ]


def test_late_page_updates_its_window(spark, deliver, job):
    early_page = page([record(1), None])
    job(FeedHealth).follow(deliver("search_pages", early_page, page([], run=70)))
    job(FeedHealth).follow(
        deliver("search_pages", early_page, page([record(2)], city="Pune", status=503))
    )
    window_starts = [day(run).replace(microsecond=0) for run in (0, 70)]
    assert collect_sorted_tuples(job(FeedHealth).rows()) == [
        (window_starts[0], DATA, 2, 1, 2),
        (window_starts[1], DATA, 1, 0, 0),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_older_result_updates_first_seen_without_overwriting_content(deliver, job):
    newer_results = result(2, record(1, "A", salary_min=5), run=7), result(
        3, record(1, "B"), run=7
    )
    job(LatestPostings).follow(deliver("raw_results", *newer_results))
    job(LatestPostings).follow(
        deliver("raw_results", result(9, record(1, "Old", salary_min=1)))
    )
    assert collect_sorted_tuples(job(LatestPostings).rows()) == [
        ("1", day(0), day(7), 3, "B", None, None)
    ]


def test_late_result_merges_two_listing_sessions(deliver, job):
    results = [
        result(result_id, record(1), run)
        for result_id, run in enumerate([0, 20, 30.001])
    ]
    job(ListingSpells).follow(deliver("raw_results", *results))
    assert job(ListingSpells).spells().count() == 3
    job(ListingSpells).follow(
        deliver("raw_results", results[0], result(7, record(1), 10))
    )
    assert collect_sorted_tuples(job(ListingSpells).spells()) == [
        ("1", day(0), day(20), 3),
        ("1", day(30.001), day(30.001), 1),
    ]


def test_job_raises_when_checkpoint_is_missing(deliver, job):
    with job(LatestPostings).change() as txn:
        txn.mark("batch", 3)
    with pytest.raises(FileNotFoundError, match="position"):
        job(LatestPostings).follow(deliver("raw_results", result(1, record(1))))


def test_salary_change_alerts_once_and_output_is_compacted(
    spark, deliver, job, monkeypatch
):
    monkeypatch.setattr("jobtide.streaming.runner.MAX_FOLDERS", 1)
    stored_df = create_df(spark, "postings", [posting(1, salary_min=5)] * 2)
    changed_result = result(1, record(1))
    job(SalaryAlerts).follow(
        deliver(
            "raw_results",
            changed_result,
            changed_result,
            result(2, record(1, salary_min="5")),
        ),
        stored_df,
    )
    job(SalaryAlerts).follow(
        deliver("raw_results", changed_result, result(3, record(2, salary_min=9))),
        stored_df,
    )
    assert collect_sorted_tuples(job(SalaryAlerts).rows()) == [
        (1, "1", day(0), 5.0, None, None, None)
    ]
    assert len(job(SalaryAlerts).listing.folders["alerts"]) == 1


def test_removal_alerts_are_independent_of_arrival_order(deliver, job):
    def make_request(request_id):
        return {"request_id": request_id, "posting_id": "1", "requested_at": day(0)}

    results = [
        result(result_id, record(1), run)
        for result_id, run in enumerate([0, 1, 30, 30.001])
    ]
    job(RemovalAlerts).follow(
        deliver("raw_results", *results[:2]),
        deliver("posting_removals", make_request(1)),
    )
    job(RemovalAlerts).follow(
        deliver("raw_results", *results[1:]),
        deliver("posting_removals", make_request(1)),
    )
    job(RemovalAlerts).follow(
        deliver("raw_results"), deliver("posting_removals", make_request(2))
    )
    assert collect_sorted_tuples(
        job(RemovalAlerts).rows(), "request_id", "result_id"
    ) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def count_shuffled_rows(spark, action):
    """Run `action` and return the number of shuffle records written, according to Spark's stage metrics."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        spark.sparkContext.setJobGroup(
            group_id := uuid.uuid4().hex, "marks a stage number"
        )
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(group_id)[0]).stageIds[0]

    first_stage_id = run_marker_stage()
    action()
    stages = map(
        jvm_context.statusStore().lastStageAttempt,
        range(first_stage_id, run_marker_stage()),
    )
    return sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.mark.parametrize("kind", [LiveSkillCounts, SalaryAlerts, RemovalAlerts])
def test_small_batch_does_not_shuffle_history(spark, deliver, job, many_tasks, kind):
    history_ids = range(1, 5_001)
    stored_df = create_df(
        spark, "postings", [posting(posting_id, pay=1) for posting_id in history_ids]
    )

    def process_batch(ids):
        requests = [
            {"request_id": n, "posting_id": str(n % 5_000), "requested_at": day(-1)}
            for n in ids
        ]
        side_inputs = {
            LiveSkillCounts: SKILLS,
            SalaryAlerts: stored_df,
            RemovalAlerts: deliver("posting_removals", *requests),
        }
        job(kind).follow(
            deliver("raw_results", *[result(n, record(n % 5_000, "SQL")) for n in ids]),
            side_inputs[kind],
        )

    process_batch(history_ids)
    assert (
        0
        < count_shuffled_rows(spark, lambda: process_batch(range(5_001, 5_006)))
        < len(history_ids) / 10
    )
