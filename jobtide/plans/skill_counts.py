"""A persisted table of skill counts, updated incrementally by run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobtide import schemas
from jobtide.operators.bounded import filter_by_keys
from jobtide.operators.counters import add_counts
from jobtide.operators.runs import list_runs, with_run_no
from jobtide.reports.demand import skill_counts
from jobtide.sources.table_set import Table, TableSet


class SkillCountTable(TableSet):
    """Skill counts and the list of merged runs. The `added` column is the increment from the last merge."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark, root, {"counts": Table(f"{schemas.SKILL_COUNTS}, added bigint")}
        )

    def rows(self) -> DataFrame:
        """Return the counts, one row per skill."""
        return self.read("counts")

    def merge(self, postings: DataFrame, tags: DataFrame) -> list[datetime]:
        """Add the counts for unmerged runs in `postings`, and return those runs."""
        merged_runs = set(self.marks.get("runs", []))
        runs = [
            run for run in list_runs(postings) if run.isoformat() not in merged_runs
        ]
        if not runs:
            return runs
        # The range predicate is pushed down to the scan, which skips the files of other runs.
        new_postings = with_run_no(
            postings.filter(col("pulled_at").between(runs[0], runs[-1])), runs
        )
        new_tags = filter_by_keys(tags, new_postings) if merged_runs else tags
        new_counts = skill_counts(new_postings, new_tags).withColumn(
            "added", col("posting_count")
        )
        with self.change() as change:
            change.replace(
                "counts",
                add_counts(
                    self.rows().withColumn("added", lit(0)), new_counts, "skill"
                ),
            )
            change.mark("runs", sorted(merged_runs | {run.isoformat() for run in runs}))
        return runs
