"""Streaming alerts on search results. Each alert is appended to its table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from jobtide.functions.times import DAY_MICROS, micros_between
from jobtide.operators.bounded import filter_by_keys
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.records import SALARY_FIELDS, get_valid_results, valid_results
from jobtide.operators.skew import join_skewed
from jobtide.sources.table_set import Change, Table, TableSet
from jobtide.streaming.arrivals import deduplicate_stream
from jobtide.streaming.runner import process_available_into
from jobtide.workspace import materialize


class SalaryAlerts(TableSet):
    """Alerts for results whose salary differs from that of the stored posting."""

    SCHEMA = (
        "result_id bigint, posting_id string, pulled_at timestamp, stored_min double, "
        "stored_max double, seen_min double, seen_max double"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, {"alerts": Table(self.SCHEMA)})

    def rows(self) -> DataFrame:
        """Return one row per result that triggered an alert."""
        return self.read("alerts")

    def follow(self, results: DataFrame, postings: DataFrame) -> None:
        """Process the available raw results on a stream, comparing salaries with the stored `postings`."""

        def process_batch(change: Change, batch_df: DataFrame) -> None:
            batch_df = materialize(batch_df)
            stored_salaries = deduplicate_postings(
                filter_by_keys(postings, batch_df)
            ).selectExpr(
                "posting_id", "salary_min as stored_min", "salary_max as stored_max"
            )
            joined_df = join_skewed(
                batch_df, stored_salaries, ["posting_id"], ["result_id"]
            )
            changed_df = joined_df.filter(
                "not (seen_min <=> stored_min and seen_max <=> stored_max)"
            )
            change.append("alerts", changed_df)

        observed_salaries = valid_results(results, SALARY_FIELDS).selectExpr(
            "result_id",
            "posting_id",
            "pulled_at",
            "salary_min as seen_min",
            "salary_max as seen_max",
        )
        process_available_into(
            self, deduplicate_stream(observed_salaries), process_batch, "update"
        )


class RemovalAlerts(TableSet):
    """Alerts for postings that still appear in results within `WATCH_DAYS` after a removal request.

    Either input can arrive arbitrarily late, so both are retained. They are stored in tables because
    stream-stream join state would put all sightings of a promoted posting in one task. Stateful
    deduplication emits each row once, so each match is found once, in the batch where its later side arrives.
    """

    WATCH_DAYS = 30
    TABLES = {
        "requests": Table(
            "request_id bigint, posting_id string, requested_at timestamp"
        ),
        "sightings": Table("result_id bigint, posting_id string, pulled_at timestamp"),
        "alerts": Table(
            "request_id bigint, result_id bigint, posting_id string, requested_at timestamp, pulled_at timestamp"
        ),
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, self.TABLES)

    def rows(self) -> DataFrame:
        """Return one row per matching pair of removal request and result."""
        return self.read("alerts")

    def follow(self, results: DataFrame, requests: DataFrame) -> None:
        """Process the available data on the raw result and removal request streams."""
        valid_requests = requests.filter(isnotnull("posting_id")).select(
            "request_id", "posting_id", "requested_at"
        )
        sightings = get_valid_results(results).select(
            "result_id", "posting_id", "pulled_at"
        )
        process_available_into(
            self,
            deduplicate_stream(
                sightings.unionByName(valid_requests, allowMissingColumns=True)
            ),
            self._apply,
            "update",
        )

    def _apply(self, change: Change, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        requests = change.append("requests", batch_df.filter(isnotnull("request_id")))
        sightings = change.append("sightings", batch_df.filter(isnotnull("result_id")))
        matches = self._matches(
            sightings,
            requests.unionByName(filter_by_keys(self.read("requests"), sightings)),
        )

        # Read prior sightings only for new requests, and only within the time range they monitor.
        min_ts, max_ts = requests.selectExpr(
            "unix_micros(min(requested_at))", "unix_micros(max(requested_at))"
        ).first()
        if min_ts is not None:
            bounds = (
                timestamp_micros(lit(ts))
                for ts in (min_ts, max_ts + self.WATCH_DAYS * DAY_MICROS)
            )
            prior_sightings = filter_by_keys(
                self.read("sightings").filter(col("pulled_at").between(*bounds)),
                requests,
            )
            matches = matches.unionByName(self._matches(prior_sightings, requests))
        change.append("alerts", matches)

    def _matches(self, sightings: DataFrame, requests: DataFrame) -> DataFrame:
        # Bucket by time to keep this an equi-join: a request can only match in its own period or the next.
        window_micros = self.WATCH_DAYS * DAY_MICROS
        period = floor(unix_micros("requested_at") / window_micros)
        requests = requests.withColumn("period", explode(array(period, period + 1)))
        sightings = sightings.withColumn(
            "period", floor(unix_micros("pulled_at") / window_micros)
        )
        joined_df = join_skewed(
            sightings, requests, ["posting_id", "period"], ["result_id"]
        )
        return joined_df.filter(
            micros_between("requested_at", "pulled_at").between(1, window_micros)
        )
