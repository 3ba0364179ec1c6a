"""Helpers for listing, filtering and partitioning runs. A run is one fetch, identified by its start time.

Runs are scheduled, so their number depends on the time range covered and not on the data volume.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
    unix_micros,
)

from jobtide.functions.times import DAY_MICROS, micros_between, format_utc
from jobtide.operators.bounded import collect_bounded

MAX_RUNS = 100_000
RECENT_DAYS = 28

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_FOLDER_FORMAT = "run=%Y%m%d_%H%M%S_%f"


def list_runs(
    df: DataFrame, run_col: str = "pulled_at", order: str | None = None
) -> list[datetime]:
    """Return the distinct runs in `df`, sorted by their maximum `order` value, then by start time."""
    runs_df = (
        df.filter(isnotnull(run_col))
        .groupBy(unix_micros(run_col).alias("start"))
        .agg(unix_micros(F.max(coalesce(order or run_col, run_col))).alias("place"))
    )
    rows = sorted(collect_bounded(runs_df.select("place", "start"), MAX_RUNS, "runs"))
    return [_EPOCH + timedelta(microseconds=row.start) for row in rows]


def list_unlogged_runs(pages: DataFrame, run_log: DataFrame) -> list[datetime]:
    """Return the runs in `pages` that are missing from `run_log`, oldest first."""
    return sorted(set(list_runs(pages)) - set(list_runs(run_log, "run_timestamp")))


def runs_to_array(runs: Sequence[datetime]) -> Column:
    """Convert `runs` to an array literal."""
    return expr(
        f"cast(array({_format_timestamp_literals(runs)}) as array<timestamp_ltz>)"
    )


def is_in_runs(run_col: str, runs: Sequence[datetime]) -> Column:
    """Check whether `run_col` is in `runs`, using a predicate that can be pushed down to a Parquet scan."""
    return (
        expr(f"{run_col} in ({_format_timestamp_literals(runs)})")
        if runs
        else lit(False)
    )


def _format_timestamp_literals(runs: Sequence[datetime]) -> str:
    return ", ".join(f"timestamp_ltz'{run.isoformat()}'" for run in runs)


def runs_to_df(spark: SparkSession, runs: Sequence[datetime]) -> DataFrame:
    """Convert `runs` to a DataFrame with a zero-based `run_no` and `pulled_at`."""
    return spark.range(0, 1, 1, 1).select(
        posexplode(runs_to_array(runs)).alias("run_no", "pulled_at")
    )


def with_run_no(df: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Filter `df` to `runs` and add `run_no`, the run's zero-based index in that list."""
    run_index = array_position(runs_to_array(runs), col("pulled_at")) - 1
    return df.withColumn("run_no", run_index.cast("int")).filter("run_no >= 0")


def format_run_partition(timestamp: Column | str) -> Column:
    """Format `timestamp` as a `run` partition value, e.g. 20250407_020312_408117."""
    return format_utc(timestamp, "yyyyMMdd_HHmmss_SSSSSS").alias("run")


def format_run_folder(run: datetime) -> str:
    """Return the partition folder name for `run`, matching `format_run_partition`."""
    return run.astimezone(UTC).strftime(_FOLDER_FORMAT)


def parse_run_folder(folder_name: str) -> datetime:
    """Parse the run start time from a name produced by `format_run_folder`."""
    return datetime.strptime(folder_name, _FOLDER_FORMAT).replace(tzinfo=UTC)


def exclude_latest_run(df: DataFrame) -> DataFrame:
    """Return the rows from all runs except the latest."""
    return df.filter(col("pulled_at") < lit(max(list_runs(df), default=None)))


def is_recent(postings: DataFrame) -> Column:
    """Check whether `pulled_at` is less than four weeks before the latest `pulled_at` in `postings`."""
    latest_pulled_at = postings.select(F.max("pulled_at")).scalar()
    return micros_between("pulled_at", latest_pulled_at) < RECENT_DAYS * DAY_MICROS
