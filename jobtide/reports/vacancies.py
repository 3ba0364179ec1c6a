"""Identify distinct vacancies by linking postings that advertise the same job under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)

from jobtide.operators.components import connected_components
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.skew import join_skewed
from jobtide.operators.spans import merge_spans
from jobtide.workspace import materialize

CONTENT_KEY = ("company", "title", "description", "city_query")


def repost_chains(postings: DataFrame, gap_days: int = 30) -> DataFrame:
    """Find chains of postings with the same company, city and title, each within `gap_days` of the previous."""
    job_key = ["company", "city_query", "title_key"]
    per_run = (
        deduplicate_postings(
            postings.filter("company != ''").withColumn("title_key", lower("title"))
        )
        .groupBy(*job_key, col("pulled_at").alias("started_at"))
        .agg(F.min("posting_id").alias("posting_id"), count("*").alias("postings"))
        .withColumn("ended_at", col("started_at"))
    )
    first_id = min_by("posting_id", "started_at").alias("first_posting_id")
    chains = merge_spans(
        per_run, job_key, gap_days, first_id, F.sum("postings").alias("posting_count")
    )
    return chains.filter("posting_count > 1").select(
        "first_posting_id", *job_key, "started_at", "ended_at", "posting_count"
    )


def vacancy_clusters(postings: DataFrame) -> DataFrame:
    """Cluster postings into vacancies: connected components linked by a shared URL or identical content.

    `vacancy_id` is the id of the earliest posting in the cluster.
    """
    content = array(*CONTENT_KEY)
    # Match on a SHA-256 hash of the content to avoid shuffling descriptions.
    content_hash = when(
        forall(content, lambda text: text != ""), sha2(to_json(content), 256)
    )
    base_url = nullif(substring_index("redirect_url", "?", 1), lit(""))
    match_keys = array_compact(
        array(concat(lit("text "), content_hash), concat(lit("url "), base_url))
    )
    vertices = materialize(
        deduplicate_postings(
            postings.select("posting_id", "pulled_at", match_keys.alias("links"))
        )
    )

    labels = connected_components(
        vertices.select(explode("links").alias("link"), col("posting_id").alias("item"))
    )
    members = materialize(
        vertices.join(
            labels.withColumnRenamed("item", "posting_id"), "posting_id", "left"
        ).select("posting_id", "pulled_at", "component")
    )
    linked = members.filter(isnotnull("component"))
    vacancies = linked.groupBy("component").agg(
        F.min(struct("pulled_at", "posting_id"))["posting_id"].alias("vacancy_id"),
        count("*").alias("vacancy_size"),
    )
    clustered = join_skewed(linked, vacancies, ["component"], ["posting_id"])
    singletons = members.filter(isnull("component")).selectExpr(
        "*", "posting_id as vacancy_id", "1 as vacancy_size"
    )
    return clustered.unionByName(singletons).select(
        "posting_id", "vacancy_id", "vacancy_size"
    )
