"""Raw archive of all search results, stored exactly once per run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from jobtide.operators.bounded import create_empty_df
from jobtide.operators.pages import SEARCH_KEY
from jobtide.operators.ranks import with_running_total
from jobtide.operators.runs import (
    format_run_folder,
    parse_run_folder,
    format_run_partition,
)
from jobtide.sources import files
from jobtide.sources.landing import JSON_OPTIONS
from jobtide.workspace import replacing, move_to_superseded

SCHEMA = (
    "pulled_at timestamp, title_bucket string, city_query string, title_ord int, city_ord bigint, "
    "failure struct<page:int,status:int,reason:string>, reported_total bigint, calls int, "
    "cap_hit boolean, fetched bigint, results array<string>"
)


class RawArchive:
    """JSON Lines archive partitioned by UTC run start time, with one line per planned search.

    Each line contains the run timestamp, the search's title, city and plan position, and its raw
    results, including duplicates, malformed records and unknown fields. Failed searches are also
    included, so each partition records the run's full search grid and can be used to rebuild the store.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def write(self, searches: DataFrame) -> None:
        """Archive the runs in `searches`, overwriting only the partitions of those runs."""
        with_run_df = searches.select("*", format_run_partition("pulled_at"))
        with replacing(self.spark, self.root) as staging_path:
            with_run_df.write.partitionBy("run").options(**JSON_OPTIONS).json(
                staging_path
            )

    def withdraw(self, run: datetime) -> None:
        """Remove a run from the archive, if present. Its folder is moved rather than deleted."""
        move_to_superseded(self.spark, self.root, format_run_folder(run))

    def runs(self) -> list[datetime]:
        """Return the archived run timestamps, oldest first."""
        return [
            parse_run_folder(name)
            for name in files.children(self.spark, self.root)
            if name.startswith("run=")
        ]

    def folder(self, run: datetime) -> str:
        """Return the partition path for a run."""
        return f"{self.root}/{format_run_folder(run)}"

    def searches(self, runs: Sequence[datetime] | None = None) -> DataFrame:
        """Read the archived searches for `runs` (default: all) without listing other runs' files."""
        selected_runs = (
            self.runs() if runs is None else sorted(set(self.runs()) & set(runs))
        )
        if not selected_runs:
            return create_empty_df(self.spark, SCHEMA)
        reader = self.spark.read.schema(SCHEMA).options(mode="FAILFAST", **JSON_OPTIONS)
        return reader.json([self.folder(run) for run in selected_runs])


def explode_archived_results(searches: DataFrame) -> DataFrame:
    """Return one row per archived result, with its zero-based fetch order within the run as `seq`."""
    non_empty_searches = searches.filter("fetched > 0")
    result_counts = non_empty_searches.select(
        *SEARCH_KEY, "title_ord", "city_ord", "fetched"
    )
    offsets = with_running_total(
        result_counts, ["pulled_at"], ["title_ord", "city_ord"], col("fetched")
    )
    return (
        non_empty_searches.join(offsets.select(*SEARCH_KEY, "before"), list(SEARCH_KEY))
        .select(
            *SEARCH_KEY, "before", posexplode("results").alias("position", "record")
        )
        .selectExpr(
            "pulled_at as run_timestamp",
            "before + position as seq",
            "title_bucket",
            "city_query",
            "record",
        )
    )
