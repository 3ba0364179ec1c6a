"""Queries over landed search pages: the full ingest and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, map_keys, sort_array

from jobtide.functions.json import parse_json_fields
from jobtide.functions.times import HOUR_MICROS, micros_between
from jobtide.operators.counters import preview_search_counters, compute_run_counters
from jobtide.operators.pages import SEARCH_KEY, explode_page_results
from jobtide.operators.runs import is_in_runs, list_runs, list_unlogged_runs
from jobtide.operators.searches import resolve_searches
from jobtide.plans.export import read_skill_counts_export
from jobtide.plans.ingest import ingest_landing
from jobtide.plans.maintenance import deduplicate_store
from jobtide.plans.refresh import refresh
from jobtide.plans.rollback import roll_back_run
from jobtide.plans.run_log import RunLog
from jobtide.queries.common import (
    get_added_postings,
    ingest_pages,
    landed_pages,
    new_output_path,
    create_store,
    read_stored_tables,
)
from jobtide.reports import fetching
from jobtide.sources import files
from jobtide.sources.archive import RawArchive, explode_archived_results
from jobtide.sources.landing import filter_pages, read_lines, write_pages
from jobtide.sources.settings import read_dictionary, read_plan
from jobtide.sources.tables import read_table, read_tables
from jobtide.workspace import JobFolder


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages into the existing store and return the added postings and skills."""
    store = create_store(spark, data_dir)
    dictionary = ingest_pages(store, data_dir)
    return get_added_postings(store, dictionary)


def search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages and return the log of counters, cap warnings and failures per search."""
    store = create_store(spark, data_dir)
    ingest_pages(store, data_dir)
    return store.search_log()


def late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages that landed in each run's first hour, then the rest, and return the late-arriving pages."""
    store = create_store(spark, data_dir)
    pages = _read_pages(spark, data_dir)
    plan = read_plan(spark, data_dir)
    dictionary = read_dictionary(spark, data_dir)
    is_on_time = micros_between("pulled_at", "landed_at") <= HOUR_MICROS
    with JobFolder(spark, "landing") as landing:
        files.make_folder(spark, landing.path())
        for batch_filter in (is_on_time, ~is_on_time):
            write_pages(pages.filter(batch_filter), landing.path())
            ingest_landing(store, landing.path(), plan, dictionary)
    return fetching.missed_by_page(store.late_pages(), store.postings())


def run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed runs and roll back the earliest. Return the added postings with a `reassigned` flag."""
    store = create_store(spark, data_dir)
    dictionary = ingest_pages(store, data_dir)
    rollback_runs = list_runs(store.read_own("run_log"), "run_timestamp")[:1]
    affected_postings = store.read_own("postings").filter(
        is_in_runs("pulled_at", rollback_runs)
    )
    for run in rollback_runs:
        roll_back_run(store, run, dictionary)
    flags = affected_postings.select("posting_id", lit(True).alias("reassigned"))
    columns = ["posting_id", "title", "salary_min", "salary_max", *SEARCH_KEY, "skills"]
    return (
        get_added_postings(store, dictionary)
        .select(*columns)
        .join(flags, "posting_id", "left")
        .fillna(False)
    )


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed run into an empty store and return the store's growth per run."""
    store = create_store(spark)
    ingest_pages(store, data_dir)
    store.register_views("store_")
    return spark.sql("""
        WITH tag_counts AS (SELECT posting_id, count(*) AS tags FROM store_posting_skills GROUP BY ALL),
        growth AS (
            SELECT pulled_at, count(*) AS postings, sum(tags) AS tags
            FROM store_postings LEFT JOIN tag_counts USING (posting_id)
            GROUP BY ALL
        )
        SELECT run_timestamp AS pulled_at, ifnull(postings, 0) AS new_postings, ifnull(tags, 0) AS new_tags,
               sum(ifnull(postings, 0)) OVER (ORDER BY run_timestamp) AS postings_after
        FROM store_run_log LEFT JOIN growth ON run_timestamp = growth.pulled_at
    """)


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store, then ingest, validate and export. Return the exported skill counts."""
    store = create_store(spark, data_dir)
    export_dir = new_output_path(spark, "exports")
    deduplicate_store(store)
    with landed_pages(spark, data_dir) as landing_dir:
        refresh(
            store,
            landing_dir,
            export_dir,
            read_plan(spark, data_dir),
            read_dictionary(spark, data_dir),
        )
    return read_skill_counts_export(spark, export_dir)


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the counters of each unlogged run to a CSV run log and return the appended rows."""
    pages, postings, existing_log = read_tables(
        spark, data_dir, "search_pages", "postings", "run_log"
    )
    log = RunLog(spark, new_output_path(spark, "run-log"), existing_log)
    runs = log.log_new_runs(pages, read_plan(spark, data_dir), postings)
    return log.rows().filter(is_in_runs("run_timestamp", runs))


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all results of each run's successful searches and return them in fetch order."""
    archive = RawArchive(spark, new_output_path(spark, "raw-archive"))
    pages = _read_pages(spark, data_dir)
    archive.write(resolve_searches(pages, read_plan(spark, data_dir), list_runs(pages)))
    field_names = array_join(sort_array(map_keys(parse_json_fields("record"))), ",")
    return explode_archived_results(archive.searches()).withColumn(
        "field_names", field_names
    )


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per result in the readable landed pages, with its run, search and position."""
    landing_dir = new_output_path(spark, "landing")
    write_pages(_read_pages(spark, data_dir), landing_dir)
    return explode_page_results(filter_pages(read_lines(spark, [landing_dir])))


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every planned (title, city) pair with its position in a run's fetch order."""
    return read_plan(spark, data_dir).numbered_cells()


def failed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned searches that failed or never landed, so they can be retried."""
    return fetching.failed_searches(
        _read_pages(spark, data_dir), read_plan(spark, data_dir)
    )


def pagination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report results fetched, API calls and results missed due to the page cap per successful search."""
    return fetching.pagination_audit(
        _read_pages(spark, data_dir), read_plan(spark, data_dir)
    )


def page_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed page as used, or as dropped due to the page cap, a failure or the search grid."""
    return fetching.page_usage(_read_pages(spark, data_dir), read_plan(spark, data_dir))


def monthly_call_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search API calls per month to track quota usage."""
    return fetching.monthly_call_usage(*read_stored_tables(spark, data_dir, "run_log"))


def search_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, new, duplicate and malformed records for each successful search."""
    pages, postings = read_tables(spark, data_dir, "search_pages", "postings")
    counters = preview_search_counters(
        pages, read_plan(spark, data_dir), postings, list_runs(pages)
    ).filter("not failed")
    return counters.select(
        *SEARCH_KEY, "fetched", "new_inserts", "duplicates", "malformed", "cap_hit"
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log row an ingest would add for each unlogged run, as a dry run that stores nothing."""
    pages, postings, run_log = read_tables(
        spark, data_dir, "search_pages", "postings", "run_log"
    )
    runs = list_unlogged_runs(pages, run_log)
    return compute_run_counters(
        preview_search_counters(pages, read_plan(spark, data_dir), postings, runs), runs
    )
