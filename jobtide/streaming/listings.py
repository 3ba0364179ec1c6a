"""Streaming tables that track each posting from results that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, max_by, struct

from jobtide.operators.dedup import RESULT_ORDER
from jobtide.operators.records import SALARY_FIELDS, get_valid_results, valid_results
from jobtide.operators.spans import merge_spans
from jobtide.sources.keyed_table import KeyedTable
from jobtide.sources.table_set import Change
from jobtide.streaming.arrivals import deduplicate_stream
from jobtide.streaming.runner import process_available_into
from jobtide.workspace import materialize


class LatestPostings(KeyedTable):
    """Latest content per posting. Late results can lower `first_seen` but never overwrite newer content."""

    SCHEMA = (
        "posting_id string, first_seen timestamp, last_seen timestamp, result_id bigint, "
        "title string, salary_min double, salary_max double"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, self.SCHEMA, ["posting_id"])

    def follow(self, results: DataFrame) -> None:
        """Process all available data from a stream of raw results."""
        content = struct("result_id", "title", "salary_min", "salary_max")
        postings = (
            valid_results(results, SALARY_FIELDS)
            .groupBy("posting_id")
            .agg(
                F.min("pulled_at").alias("first_seen"),
                F.max("pulled_at").alias("last_seen"),
                max_by(content, struct(*RESULT_ORDER)).alias("latest"),
            )
        )
        process_available_into(
            self, postings.select("*", "latest.*"), self.upsert, "update"
        )


class ListingSpells(KeyedTable):
    """Continuous listing periods (spells) per posting. A late result may merge two spells.

    All spells of a posting are stored in one row, so merging two is a plain upsert. Spells are more
    than `GAP_DAYS` apart, which keeps the array small.
    """

    GAP_DAYS = 10
    SCHEMA = "posting_id string, spells array<struct<started_at:timestamp,ended_at:timestamp,sightings:bigint>>"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, self.SCHEMA, ["posting_id"])

    def spells(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Return one row per spell, including open spells."""
        return self.rows(touched_by).select("posting_id", inline("spells"))

    def follow(self, results: DataFrame) -> None:
        """Process all available data from a stream of raw results."""
        sightings = get_valid_results(results).select(
            "result_id", "posting_id", "pulled_at"
        )
        process_available_into(
            self, deduplicate_stream(sightings), self._apply, "update"
        )

    def _apply(self, change: Change, sightings: DataFrame) -> None:
        run_spans = materialize(
            sightings.groupBy("posting_id", col("pulled_at").alias("started_at"))
            .agg(count("*").alias("sightings"))
            .withColumn("ended_at", col("started_at"))
        )
        affected_spans = self.spells(touched_by=run_spans).unionByName(run_spans)
        merged = merge_spans(
            affected_spans,
            ["posting_id"],
            self.GAP_DAYS,
            F.sum("sightings").alias("sightings"),
        )
        spells = collect_list(struct("started_at", "ended_at", "sightings")).alias(
            "spells"
        )
        self.upsert(change, merged.groupBy("posting_id").agg(spells))
