"""Queries that populate a streaming job's table by replaying the stored tables.

The input arrives in several batches. The job is restarted for each one, so every batch after the
first resumes from the state persisted on disk.
"""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtide.operators.runs import list_runs
from jobtide.queries.common import get_added_postings, new_output_path, create_store
from jobtide.sources.landing import write_pages
from jobtide.sources.settings import read_dictionary, read_plan
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table
from jobtide.streaming.alerts import RemovalAlerts, SalaryAlerts
from jobtide.streaming.health import FeedHealth
from jobtide.streaming.ingest import ingest_stream
from jobtide.streaming.listings import LatestPostings, ListingSpells
from jobtide.streaming.replay import Replay
from jobtide.streaming.skills import LiveSkillCounts, LiveWeeklySkills


def _stream_results(replay: Replay, data_dir: str) -> DataFrame:
    return replay.in_order(
        read_table(replay.spark, data_dir, "raw_results"), "landed_at"
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest whole runs in arrival order and return the added postings with their skills."""
    root = create_store(spark, data_dir).root
    pages = read_table(spark, data_dir, "search_pages")
    plan = read_plan(spark, data_dir)
    dictionary = read_dictionary(spark, data_dir)
    runs = list_runs(pages, order="landed_at")
    with Replay(spark) as replay:
        for run_batch in batched(runs, max(1, math.ceil(len(runs) / replay.parts))):
            write_pages(pages.filter(col("pulled_at").isin(*run_batch)), replay.path())
            ingest_stream(Store.open(spark, root), replay.path(), plan, dictionary)
    added_postings = get_added_postings(Store.open(spark, root), dictionary)
    return added_postings.select(
        "posting_id", "title", "pulled_at", "title_bucket", "city_query", "skills"
    )


def stream_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update skill counts incrementally as results arrive, counting each posting once."""
    root = new_output_path(spark, "live-skill-counts")
    dictionary = read_dictionary(spark, data_dir)
    with Replay(spark) as replay:
        results = _stream_results(replay, data_dir)
        for _ in replay.deliveries():
            LiveSkillCounts(spark, root).follow(results, dictionary)
    return LiveSkillCounts(spark, root).rows()


def stream_weekly_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly skill demand per role from independent posting and tag streams."""
    root = new_output_path(spark, "live-weekly-skills")
    with Replay(spark) as replay:
        static_postings = read_table(spark, data_dir, "postings").select(
            "posting_id", "pulled_at", "title_bucket"
        )
        postings = replay.in_order(static_postings, "pulled_at")
        tags = replay.scattered(
            read_table(spark, data_dir, "posting_skills"), "posting_id", "skill"
        )
        for _ in replay.deliveries():
            LiveWeeklySkills(spark, root).follow(postings, tags)
    return LiveWeeklySkills(spark, root).rows()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed pages, failures and results per 15-minute window and title."""
    root = new_output_path(spark, "feed-health")
    with Replay(spark) as replay:
        pages = replay.in_order(
            read_table(spark, data_dir, "search_pages"), "landed_at"
        )
        for _ in replay.deliveries():
            FeedHealth(spark, root).follow(pages)
    return FeedHealth(spark, root).rows()


def stream_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each posting with its first-seen and last-seen times."""
    root = new_output_path(spark, "latest-postings")
    with Replay(spark) as replay:
        results = _stream_results(replay, data_dir)
        for _ in replay.deliveries():
            LatestPostings(spark, root).follow(results)
    return LatestPostings(spark, root).rows()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous intervals during which each posting was listed."""
    root = new_output_path(spark, "listing-spells")
    with Replay(spark) as replay:
        results = _stream_results(replay, data_dir)
        for _ in replay.deliveries():
            ListingSpells(spark, root).follow(results)
    return ListingSpells(spark, root).spells()


def stream_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each result whose salary differs from that of the stored posting."""
    root = new_output_path(spark, "salary-alerts")
    postings = read_table(spark, data_dir, "postings")
    with Replay(spark) as replay:
        results = _stream_results(replay, data_dir)
        for _ in replay.deliveries():
            SalaryAlerts(spark, root).follow(results, postings)
    return SalaryAlerts(spark, root).rows()


def stream_removed_but_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each result that still lists a posting after its removal was requested."""
    root = new_output_path(spark, "removal-alerts")
    with Replay(spark) as replay:
        results = _stream_results(replay, data_dir)
        requests = replay.scattered(
            read_table(spark, data_dir, "posting_removals"), "request_id"
        )
        for _ in replay.deliveries():
            RemovalAlerts(spark, root).follow(results, requests)
    return RemovalAlerts(spark, root).rows()
