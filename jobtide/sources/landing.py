"""Landing folder I/O. Search service responses are stored as JSON Lines, one line per request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from jobtide.functions.times import ISO_FORMAT
from jobtide.operators.bounded import create_empty_df
from jobtide.operators.runs import format_run_partition
from jobtide.schemas import SEARCH_PAGES, column_names
from jobtide.sources import files

# Spark's default format would truncate the microseconds of a run's start time.
JSON_OPTIONS = {"timestampFormat": ISO_FORMAT, "timeZone": "UTC"}
# Omit `timestampFormat` on read to accept any ISO-8601 timestamp.
_READ_OPTIONS = {
    "timeZone": "UTC",
    "recursiveFileLookup": "true",
    "columnNameOfCorruptRecord": "unread",
}
_LINE_SCHEMA = f"{SEARCH_PAGES}, unread string"
_PAGE_COLUMNS = column_names(SEARCH_PAGES)


def write_pages(pages: DataFrame, landing: str) -> None:
    """Append `pages` to the landing folder, partitioned by run."""
    writer = pages.select("*", format_run_partition("pulled_at")).write.partitionBy(
        "run"
    )
    writer.options(**JSON_OPTIONS).json(landing, mode="append")


def list_landing_entries(spark: SparkSession, landing: str) -> dict[str, list[int]]:
    """Map each top-level path in `landing` to its size and modification time, for change detection."""
    files.require_exists(spark, landing, "landing folder")
    paths = [
        files.qualify_path(spark, f"{landing}/{name}")
        for name in files.list_visible_children(spark, landing)
    ]
    return {
        path: [files.size(spark, path), files.get_modification_time(spark, path)]
        for path in paths
    }


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line under `paths` as a page or a rejected record with `file_name`, `reason` and `payload`."""
    if not paths:
        return create_empty_df(
            spark, f"{SEARCH_PAGES}, file_name string, reason string, payload string"
        )
    return _classify_lines(
        spark.read.schema(_LINE_SCHEMA).options(**_READ_OPTIONS).json(list(paths))
    )


def stream_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Stream lines in the same format as `read_lines`. Each micro-batch reads all unprocessed files."""
    files.require_exists(spark, landing, "landing folder")
    return _classify_lines(
        spark.readStream.schema(_LINE_SCHEMA).options(**_READ_OPTIONS).json(landing)
    )


def filter_pages(lines: DataFrame) -> DataFrame:
    """Return the lines that were accepted as pages."""
    return lines.filter(isnull("reason")).select(*_PAGE_COLUMNS)


def filter_rejects(lines: DataFrame) -> DataFrame:
    """Return the lines that are malformed or have no run timestamp."""
    return lines.filter(isnotnull("reason")).select("file_name", "reason", "payload")


def _classify_lines(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *_PAGE_COLUMNS,
        "_metadata.file_path as file_name",
        "case when unread is not null then 'unreadable_line' when pulled_at is null then 'no_run' end as reason",
        f"coalesce(unread, if(pulled_at is null, to_json(struct({', '.join(_PAGE_COLUMNS)})), null)) as payload",
    )
