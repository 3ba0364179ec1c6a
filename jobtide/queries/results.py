"""Queries over individual raw results: validation, parsing, tagging and listing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from jobtide.functions.text import join_with_pipes
from jobtide.operators.dedup import deduplicate_postings, label_outcomes
from jobtide.operators.records import deduplicate_results, valid_results
from jobtide.operators.runs import exclude_latest_run
from jobtide.operators.skew import repartition_small_scan
from jobtide.operators.tagging import with_matched_skills
from jobtide.plans.results import merge_results, split_results
from jobtide.plans.revisions import RevisionHistory
from jobtide.queries.common import new_output_path, create_store
from jobtide.reports import coverage, listings, profiling
from jobtide.schemas import POSTING_COLUMNS
from jobtide.sources.settings import read_dictionary
from jobtide.sources.tables import read_table


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_results")


def split_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine results missing an ID or title and return them with the rejection reason."""
    tables = split_results(
        spark, _read_results(spark, data_dir), new_output_path(spark, "screened")
    )
    return tables.read("quarantine").select(
        "result_id", "pulled_at", "reason", "payload"
    )


def parse_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid result into the typed posting columns."""
    results = deduplicate_results(
        repartition_small_scan(_read_results(spark, data_dir))
    )
    return valid_results(results).select("result_id", *POSTING_COLUMNS)


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dictionary skills mentioned in each valid result."""
    results = valid_results(
        repartition_small_scan(_read_results(spark, data_dir)), ["description"]
    )
    tagged = with_matched_skills(results, read_dictionary(spark, data_dir))
    return tagged.select(
        "result_id",
        "posting_id",
        join_with_pipes("skills").alias("skills"),
        size("skills").alias("skill_count"),
    ).distinct()


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each result as new, duplicate or malformed using keep-first deduplication."""
    return label_outcomes(
        repartition_small_scan(_read_results(spark, data_dir)),
        read_table(spark, data_dir, "postings"),
    )


def new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert results with new posting IDs and return all postings with an `inserted` flag."""
    store = create_store(spark, data_dir)
    merge_results(store, _read_results(spark, data_dir))
    existing = deduplicate_postings(store.read_adopted("postings")).withColumn(
        "inserted", lit(False)
    )
    inserted = store.read_own("postings").withColumn("inserted", lit(True))
    columns = [
        "posting_id",
        "title",
        "company",
        "salary_min",
        "salary_max",
        "pulled_at",
        "title_bucket",
        "city_query",
    ]
    return existing.unionByName(inserted).select(*columns, "inserted")


def new_posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and tag results with new posting IDs and return the added tags."""
    store = create_store(spark, data_dir)
    merge_results(
        store, _read_results(spark, data_dir), read_dictionary(spark, data_dir)
    )
    return store.read_own("posting_skills")


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each posting stayed listed."""
    return listings.posting_lifetimes(_read_results(spark, data_dir))


def posting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision history without the latest run, merge that run incrementally and return the history."""
    results = _read_results(spark, data_dir)
    history = RevisionHistory(spark, new_output_path(spark, "revisions"))
    history.merge(exclude_latest_run(results))
    history.merge(results)
    return history.rows()


def run_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open, new, retained, relisted and delisted postings in each run."""
    return listings.run_churn(_read_results(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing survival probability per role, treating open postings as right-censored."""
    return listings.listing_survival(_read_results(spark, data_dir))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure search overlap and how keep-first deduplication affects posting attribution."""
    return coverage.search_overlap(_read_results(spark, data_dir))


def market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the searched cities into job markets based on shared postings."""
    return coverage.market_areas(_read_results(spark, data_dir))


def search_plan_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten searches to maximize posting coverage within a fixed API call budget."""
    return coverage.search_plan_cover(_read_results(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each run's results to detect schema drift."""
    return profiling.schema_drift(_read_results(spark, data_dir))
