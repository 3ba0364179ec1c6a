"""Shared query helpers for running jobs on the tables in a data folder."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions.skills import SkillDictionary
from jobtide.operators.bounded import make_broadcaster
from jobtide.operators.tagging import match_tags, with_concatenated_tags
from jobtide.plans.ingest import ingest_landing
from jobtide.sources import files
from jobtide.sources.landing import write_pages
from jobtide.sources.settings import read_dictionary, read_plan
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table, read_tables
from jobtide.workspace import JobFolder


def read_stored_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables (`postings`, `posting_skills` or `run_log`) from a data folder or a store."""
    store = Store(spark, data_dir)
    return (
        [store.read(name) for name in table_names]
        if store.exists
        else read_tables(spark, data_dir, *table_names)
    )


def read_stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the postings from a data folder or a store."""
    return read_stored_tables(spark, data_dir, "postings")[0]


def read_postings_and_tags(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read `postings` and `posting_skills`, the inputs to most reports."""
    return read_stored_tables(spark, data_dir, "postings", "posting_skills")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a query's output."""
    return JobFolder(spark, purpose).path()


def create_store(spark: SparkSession, history_dir: str | None = None) -> Store:
    """Create a store in a new folder, either empty or initialized from the tables in `history_dir`."""
    return Store.create(spark, new_output_path(spark, "store"), history_dir)


@contextmanager
def landed_pages(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary landing folder containing the `search_pages` table as JSON Lines."""
    with JobFolder(spark, "landing") as landing:
        files.make_folder(spark, landing.path())
        write_pages(read_table(spark, data_dir, "search_pages"), landing.path())
        yield landing.path()


def ingest_pages(store: Store, data_dir: str) -> SkillDictionary:
    """Ingest a data folder's pages using its search plan and skill dictionary, and return the dictionary."""
    dictionary = read_dictionary(store.spark, data_dir)
    with landed_pages(store.spark, data_dir) as landing_dir:
        ingest_landing(store, landing_dir, read_plan(store.spark, data_dir), dictionary)
    return dictionary


def get_added_postings(store: Store, dictionary: SkillDictionary) -> DataFrame:
    """Return the postings added on top of the store's historical data, with their matched `skills`."""
    added_postings = store.read_own("postings")
    # A lost and reingested posting may have left orphaned tags, which were not written again.
    maybe_broadcast = make_broadcaster(added_postings.count())
    historical_tags = store.read_adopted("posting_skills").join(
        maybe_broadcast(added_postings.select("posting_id")), "posting_id"
    )
    reingested_postings = added_postings.join(
        maybe_broadcast(historical_tags.select("posting_id").distinct()), "posting_id"
    )
    return with_concatenated_tags(
        added_postings,
        store.read_own("posting_skills").unionByName(
            match_tags(reingested_postings, dictionary)
        ),
    )
