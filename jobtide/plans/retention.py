"""Archive retention: partition raw archive files by run and expire old runs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, isnotnull, lit

from jobtide.operators.runs import list_runs, format_run_folder, format_run_partition
from jobtide.sources.documents import parse_documents
from jobtide.workspace import JobFolder

RETENTION_DAYS = 90
SCHEMA = (
    "file_name string, file_text string, run_timestamp timestamp, result_count bigint"
)


def list_expired_runs(
    runs: Sequence[datetime], retention_days: int = RETENTION_DAYS
) -> list[datetime]:
    """Return the runs that started more than `retention_days` 24-hour days before the latest run."""
    latest_run = max(runs, default=None)
    return [run for run in runs if latest_run - run > timedelta(days=retention_days)]


class RetainedArchive:
    """Archive files stored in a new job-owned folder, partitioned by run.

    Expiring a run drops its partition without rewriting the retained runs. The job never
    deletes from a folder that it did not create.
    """

    def __init__(self, spark: SparkSession, archive_files: DataFrame) -> None:
        """Write `archive_files` partitioned by run, skipping unreadable files."""
        self.spark = spark
        self.folder = JobFolder(spark, "retained-archive")
        documents = parse_documents(archive_files).filter(isnotnull("run_timestamp"))
        result_count = (
            coalesce(array_size("results"), lit(0)).cast("bigint").alias("result_count")
        )
        archive_rows = documents.select(
            "file_name",
            "file_text",
            "run_timestamp",
            result_count,
            format_run_partition("run_timestamp"),
        )
        archive_rows.hint("rebalance", "run").write.partitionBy("run").parquet(
            self.folder.path()
        )

    def files(self) -> DataFrame:
        """Return the files currently in the archive."""
        return self.spark.read.schema(SCHEMA).parquet(
            self.folder.path(), recursiveFileLookup=True
        )

    def sizes(self) -> DataFrame:
        """Return the number of archived `files` and `results` per run."""
        count_exprs = count("*").alias("files"), F.sum("result_count").alias("results")
        return self.files().groupBy("run_timestamp").agg(*count_exprs)

    def expire(self, retention_days: int = RETENTION_DAYS) -> list[datetime]:
        """Remove the expired runs, and return them."""
        expired_runs = list_expired_runs(
            list_runs(self.files(), "run_timestamp"), retention_days
        )
        self.folder.remove({format_run_folder(run) for run in expired_runs})
        return expired_runs
