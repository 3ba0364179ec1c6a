"""Storage for postings, skill tags, logs, quarantined records and the raw archive."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, sha2, struct, to_json

from jobtide import schemas
from jobtide.functions.times import ISO_FORMAT
from jobtide.operators.bounded import create_empty_df, filter_by_keys
from jobtide.operators.runs import list_runs
from jobtide.sources import files, views
from jobtide.sources.archive import RawArchive
from jobtide.sources.table_set import Change, Table, TableSet
from jobtide.sources.tables import table_path

RUN_LOG_TABLE = Table(
    schemas.RUN_LOG,
    "csv",
    {"header": "true", "timestampFormat": ISO_FORMAT, "timeZone": "UTC"},
)
TABLES = {
    "postings": Table(schemas.POSTINGS),
    "posting_skills": Table(schemas.POSTING_SKILLS),
    "run_log": RUN_LOG_TABLE,
    "search_log": Table(schemas.SEARCH_LOG),
    "quarantine": Table(schemas.QUARANTINE),
    "late_pages": Table(schemas.SEARCH_PAGES),
    "seen_pages": Table(schemas.SEEN_PAGES),
}
DASHBOARD_TABLES = ("postings", "posting_skills")
NO_ORPHANS = "no_orphans"
VIEW_PREFIX = "view_prefix"


class MissingStoreError(FileNotFoundError):
    """Raised when a job requires a store but none exists at the given path."""


class Store(TableSet):
    """A posting store. Use `Store.create` or `Store.open` to get an instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, TABLES)
        self.archive = RawArchive(spark, f"{self.root}/raw_archive")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        """Open the store at `root`, raising `MissingStoreError` if it does not exist."""
        store = cls(spark, root)
        if not store.exists:
            raise MissingStoreError(f"No store at {root}; an ingest creates one")
        return store

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, history: str | None = None
    ) -> "Store":
        """Open the store at `root`, creating it if it does not exist.

        A new store starts empty, or references the tables in the `history` data folder as
        read-only external tables. Of those, only `postings` is required.
        """
        store = cls(spark, root)
        if store.exists:
            return store
        if history and not files.exists(spark, table_path(history, "postings")):
            raise MissingStoreError(f"No postings table in {history}")
        with store.change() as change:
            for name in ("postings", "posting_skills", "run_log") if history else ():
                if files.exists(spark, table_path(history, name)):
                    change.adopt(name, table_path(history, name))
            change.mark(NO_ORPHANS, not history)
        return store

    def postings(self) -> DataFrame:
        """Return the first-seen version of each posting."""
        return self.read("postings")

    def tags(self) -> DataFrame:
        """Return the skill tags, one row per posting and skill."""
        return self.read("posting_skills")

    def possible_orphans(
        self, new_postings: DataFrame, max_postings: int | None = None
    ) -> DataFrame:
        """Return existing tags for `new_postings`, whose row count is at most `max_postings`, if given.

        Tags are always committed with their posting, so orphans can only come from imported tags
        that were never repaired. Otherwise, a load can skip reading the tag table.
        """
        if self.marks.get(NO_ORPHANS):
            return create_empty_df(self.spark, schemas.POSTING_SKILLS)
        return filter_by_keys(self.tags(), new_postings, size=max_postings)

    def run_log(self) -> DataFrame:
        """Return the counters for completed runs."""
        return self.read("run_log")

    def logged_runs(self) -> list[datetime]:
        """Return the timestamps of completed runs, oldest first."""
        return list_runs(self.run_log(), "run_timestamp")

    def search_log(self) -> DataFrame:
        """Return each search's counters, cap warning or failure for the runs loaded into this store."""
        return self.read("search_log")

    def late_pages(self) -> DataFrame:
        """Return the pages that were not loaded because they arrived after their run was logged."""
        return self.read("late_pages")

    def quarantine(self) -> DataFrame:
        """Return the quarantined records and files with their rejection reasons."""
        return self.read("quarantine")

    def quarantine_once(self, change: Change, rejected_df: DataFrame) -> None:
        """Quarantine the file contents in `rejected_df`, skipping entries that are already quarantined."""
        row_hash = sha2(
            to_json(struct("file_name", "position", "reason", "payload")), 256
        ).alias("entry")
        df = (
            self.quarantine()
            .limit(0)
            .unionByName(rejected_df, allowMissingColumns=True)
            .select("*", row_hash)
        )
        new_df = df.join(
            self.quarantine().filter(isnotnull("file_name")).select(row_hash),
            "entry",
            "left_anti",
        )
        if not new_df.isEmpty():
            change.append("quarantine", new_df)

    def archived_searches(self) -> DataFrame:
        """Read the raw archive for completed runs."""
        return self.archive.searches(self.logged_runs())

    def register_views(self, prefix: str = "") -> None:
        """Register the current snapshot of each table as a temporary view."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(prefix + name)

    def publish_views(self, prefix: str) -> list[str]:
        """Create catalog views of the postings and tags for other sessions, and return both view names.

        The store persists `prefix`, so the views are refreshed after every later change by any writer.
        """
        with self.change() as change:
            change.mark(VIEW_PREFIX, prefix)
        return [prefix + name for name in DASHBOARD_TABLES]

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction and refresh any published catalog views after it commits."""
        with super().change() as change:
            yield change
        if VIEW_PREFIX in self.marks:
            views.publish(self, DASHBOARD_TABLES, self.marks[VIEW_PREFIX])
