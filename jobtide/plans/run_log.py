"""Compute counters for landed runs against a store and record them in a standalone CSV log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators.counters import preview_search_counters, compute_run_counters
from jobtide.operators.runs import list_unlogged_runs
from jobtide.operators.searches import SearchPlan
from jobtide.sources.store import RUN_LOG_TABLE
from jobtide.sources.table_set import TableSet


class RunLog(TableSet):
    """A standalone CSV run log for monitoring the feed without loading it into a store."""

    def __init__(
        self, spark: SparkSession, root: str, initial_rows: DataFrame | None = None
    ) -> None:
        super().__init__(spark, root, {"run_log": RUN_LOG_TABLE})
        if initial_rows is not None and not self.exists:
            with self.change() as change:
                change.append("run_log", initial_rows)

    def rows(self) -> DataFrame:
        """Return all rows of the run log."""
        return self.read("run_log")

    def log_new_runs(
        self, pages: DataFrame, plan: SearchPlan, stored_postings: DataFrame
    ) -> list[datetime]:
        """Append one row for each unlogged run in `pages`, and return those runs."""
        runs = list_unlogged_runs(pages, self.rows())
        if runs:
            with self.change() as change:
                change.append(
                    "run_log",
                    compute_run_counters(
                        preview_search_counters(pages, plan, stored_postings, runs),
                        runs,
                    ),
                )
        return runs
