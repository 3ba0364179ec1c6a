"""SCD Type 2 history of posting edits, which the store discards by keeping only the first record."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
)

from jobtide.operators.records import valid_results
from jobtide.operators.runs import list_runs
from jobtide.sources.keyed_table import KeyedTable
from jobtide.workspace import JobFolder

TRACKED_COLUMNS = ("title", "description", "salary_min", "salary_max")
SCHEMA = (
    "posting_id string, version int, valid_from timestamp, valid_to timestamp, title string, "
    "description string, salary_min double, salary_max double"
)


def get_run_snapshots(results: DataFrame) -> DataFrame:
    """Return one snapshot per posting and run, taken from the posting's first valid result in that run."""
    return (
        valid_results(results, TRACKED_COLUMNS)
        .groupBy("posting_id", col("pulled_at").alias("valid_from"))
        .agg(min_by(struct(*TRACKED_COLUMNS), "result_id").alias("state"))
        .select("posting_id", "valid_from", "state.*")
    )


def compute_changed_versions(
    open_versions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the versions closed or opened by later `snapshots`. Each window partition has one row per run."""
    posting_window = Window.partitionBy("posting_id").orderBy("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS)
    first_version = coalesce(first("version").over(posting_window), lit(1))
    return (
        open_versions.unionByName(snapshots, allowMissingColumns=True)
        .withColumn(
            "starts",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(posting_window)),
        )
        .filter("starts")
        .withColumns(
            {
                "is_new": isnull("version"),
                "version": first_version + row_number().over(posting_window) - 1,
                "valid_to": lead("valid_from").over(posting_window),
            }
        )
        .filter("is_new or valid_to is not null")
        .drop("starts", "is_new")
    )


class RevisionHistory(KeyedTable):
    """History table with one row per posting and version, valid from its first run until the next version starts."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, SCHEMA, ["posting_id", "version"])

    def merge(self, results: DataFrame) -> list[datetime]:
        """Merge the new runs in `results` into the history, and return them.

        New runs must be later than all merged runs, since an earlier run would renumber versions.
        """
        merged_runs = [
            datetime.fromisoformat(run) for run in self.marks.get("runs", [])
        ]
        runs = sorted(set(list_runs(results)) - set(merged_runs))
        if not runs:
            return runs
        if merged_runs and runs[0] < merged_runs[-1]:
            raise ValueError(
                f"Run {runs[0]} is older than the history; rebuild it in a new folder"
            )
        with JobFolder(self.spark, "revisions") as scratch, self.change() as change:
            snapshots = scratch.stage(
                "states", get_run_snapshots(results.filter(col("pulled_at") >= runs[0]))
            )
            open_versions = self.rows(touched_by=snapshots).filter(isnull("valid_to"))
            self.upsert(change, compute_changed_versions(open_versions, snapshots))
            change.mark("runs", [run.isoformat() for run in merged_runs + runs])
        return runs
