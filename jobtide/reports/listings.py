"""Posting lifetime, churn and survival reports. These need every observation, so they read raw results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    min_by,
    product,
    size,
    struct,
)

from jobtide.functions.windows import global_window
from jobtide.operators.dedup import RESULT_ORDER
from jobtide.operators.records import get_valid_results
from jobtide.operators.runs import list_runs, runs_to_df, with_run_no


def posting_lifetimes(results: DataFrame) -> DataFrame:
    """Report when, how often and in how many cities each posting was seen, and whether it is still listed."""
    runs = list_runs(results)
    observations = (
        get_valid_results(results)
        .select("result_id", "posting_id", "pulled_at", "city_query")
        .distinct()
    )
    runs_seen = size(collect_set("run_no")).cast("bigint")
    return (
        with_run_no(observations, runs)
        .groupBy("posting_id")
        .agg(
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
            count("*").alias("sightings"),
            runs_seen.alias("runs_seen"),
            (F.max("run_no") - F.min("run_no") + 1 - runs_seen).alias("runs_missed"),
            count_distinct("city_query").alias("cities"),
            (F.max("run_no") == len(runs) - 1).alias("still_listed"),
        )
    )


def run_churn(results: DataFrame) -> DataFrame:
    """Count the listed, new, retained, returning and dropped postings in each run."""
    runs = list_runs(results)
    listings = (
        with_run_no(get_valid_results(results), runs)
        .groupBy("posting_id")
        .agg(collect_set("run_no").alias("runs"))
        .withColumn("run_no", explode("runs"))
    )
    counts = listings.groupBy("run_no").agg(
        count("*").alias("listed"),
        count_if(col("run_no") == array_min("runs")).alias("first_time"),
        count_if(array_contains("runs", col("run_no") - 1)).alias("kept"),
    )
    return (
        runs_to_df(results.sparkSession, runs)
        .join(counts, "run_no", "left")
        .fillna(0)
        .withColumn("returned", expr("listed - first_time - kept"))
        .withColumn(
            "dropped", lag("listed", 1, 0).over(global_window("run_no")) - col("kept")
        )
        .drop("run_no")
    )


def listing_survival(results: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of postings per role, with duration measured in runs.

    Postings in the latest run are right-censored: they leave the risk set without counting as ended.
    """
    runs = list_runs(results)
    lifetimes = (
        with_run_no(get_valid_results(results), runs)
        .groupBy("posting_id")
        .agg(
            min_by("title_bucket", struct(*RESULT_ORDER)).alias("title_bucket"),
            (F.max("run_no") - F.min("run_no") + 1).alias("duration"),
            (F.max("run_no") < len(runs) - 1).alias("has_ended"),
        )
    )
    role_window = Window.partitionBy("title_bucket")
    return (
        lifetimes.groupBy("title_bucket", "duration")
        .agg(count("*").alias("postings"), count_if("has_ended").alias("ended"))
        .withColumn(
            "at_risk", F.sum("postings").over(role_window.orderBy(desc("duration")))
        )
        .withColumn(
            "survival",
            product(expr("1 - ended / at_risk")).over(role_window.orderBy("duration")),
        )
        .select("title_bucket", "duration", "at_risk", "ended", "survival")
    )
