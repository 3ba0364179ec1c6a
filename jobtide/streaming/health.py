"""Monitor error counts and volume for incoming search pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window

from jobtide.operators.counters import add_counts
from jobtide.operators.pages import PAGE_KEY, with_page_status
from jobtide.sources.table_set import Change, Table, TableSet
from jobtide.streaming.arrivals import deduplicate_stream
from jobtide.streaming.runner import process_available_into


class FeedHealth(TableSet):
    """Page, failure and result counts per 15-minute window and title. Late pages update their window."""

    WINDOW = "15 minutes"
    SCHEMA = "window_start timestamp, title_bucket string, page_count bigint, failed_pages bigint, result_count bigint"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, {"windows": Table(self.SCHEMA)})

    def rows(self) -> DataFrame:
        """Return one row per window and title with at least one page."""
        return self.read("windows")

    def follow(self, pages: DataFrame) -> None:
        """Process the available pages on a stream. Response bodies are parsed before any shuffle."""
        page_summaries = with_page_status(pages).select(
            *PAGE_KEY, "landed_at", "fault", "result_count"
        )
        process_available_into(
            self, deduplicate_stream(page_summaries), self._apply, "update"
        )

    def _apply(self, change: Change, pages: DataFrame) -> None:
        counts = pages.groupBy(
            window("landed_at", self.WINDOW)["start"].alias("window_start"),
            "title_bucket",
        ).agg(
            count("*").alias("page_count"),
            count("fault").alias("failed_pages"),
            F.sum("result_count").alias("result_count"),
        )
        change.replace(
            "windows", add_counts(self.rows(), counts, "window_start", "title_bucket")
        )
