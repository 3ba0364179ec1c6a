"""Cluster tagged postings into job profiles by their required skills."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    when,
)

from jobtide.functions.text import join_with_pipes
from jobtide.operators.bounded import collect_bounded
from jobtide.operators.pairs import count_skill_sets
from jobtide.operators.skew import join_skewed
from jobtide.operators.tagging import get_tagged_postings
from jobtide.sources.settings import MAX_SKILLS
from jobtide.workspace import materialize, save_table


def segment_postings(
    postings: DataFrame, tags: DataFrame, folder: str, k: int = 5
) -> DataFrame:
    """Return each tagged posting's segment and its squared distance from the segment centroid.

    k-means runs on the distinct skill sets, weighted by posting count, so only the first and last steps
    process all postings. Each segment's size and centroid are written to `profiles` in a new `folder`.
    """
    tagged = materialize(get_tagged_postings(postings.select("posting_id"), tags))
    assignments = _assign_segments(materialize(count_skill_sets(tagged)), k)
    profiles = save_table(build_segment_profiles(assignments), f"{folder}/profiles")

    distance = aggregate(
        map_entries("mean"),
        lit(0.0),
        lambda acc, entry: acc
        + F.pow(array_contains("skills", entry["key"]).cast("int") - entry["value"], 2),
    )
    scored = assignments.join(broadcast(profiles), "segment").select(
        "skills", "segment", distance.alias("distance")
    )
    return join_skewed(tagged, scored, ["skills"], ["posting_id"]).select(
        "posting_id", join_with_pipes("skills").alias("skills"), "segment", "distance"
    )


def build_segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return one row per segment with its `size` and its centroid, `mean`, as a map from skill to share."""
    counts = (
        assignments.withColumn(
            "skill", explode(array_append("skills", lit(None).cast("string")))
        )
        .groupBy("segment", "skill")
        .agg(F.sum("postings").alias("postings"))
        .withColumn("size", F.max("postings").over(Window.partitionBy("segment")))
    )
    shares = sort_array(collect_list(struct("skill", col("postings") / col("size"))))
    return (
        counts.filter(isnotnull("skill"))
        .groupBy("segment", "size")
        .agg(map_from_entries(shares).alias("mean"))
    )


def _assign_segments(skill_sets: DataFrame, k: int) -> DataFrame:
    skills = collect_bounded(
        skill_sets.select(explode("skills")).distinct(), MAX_SKILLS, "skills"
    )
    if not skills:
        return skill_sets.withColumn("segment", lit(0))
    vocabulary = sorted(name for (name,) in skills)
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "skills", "features"
    ).transform(skill_sets)
    model = KMeans(k=k, weightCol="postings", predictionCol="segment", seed=1).fit(
        vectors
    )
    return _fill_empty_segments(
        materialize(model.transform(vectors).drop("features")), k
    )


def _fill_empty_segments(assignments: DataFrame, k: int) -> DataFrame:
    """Reassign the most frequent skill sets to empty segments, one each, never moving a segment's top set."""
    top_sets = assignments.groupBy("segment").agg(
        max_by("skills", struct("postings", "skills")).alias("skills")
    )
    empty_ids = sorted(set(range(k)) - {row.segment for row in top_sets.collect()})
    if not empty_ids:
        return assignments
    candidates = (
        assignments.join(top_sets, "skills", "left_anti")
        .orderBy(desc("postings"), "skills")
        .take(len(empty_ids))
    )
    segment = col("segment")
    for segment_id, row in zip(empty_ids, candidates):
        segment = when(col("skills") == lit(row.skills), segment_id).otherwise(segment)
    return assignments.withColumn("segment", segment)
