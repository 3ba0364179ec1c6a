"""Compute term co-occurrence within postings without a self-join.

Terms come from a fixed vocabulary, such as the skill dictionary, which bounds the number of pairs
per row. Postings are never paired with each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode_outer, size


def explode_pairs(
    df: DataFrame, terms_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode the sorted array `terms_col` into one row per pair with `first_col` <= `second_col`."""
    remaining_terms = F.slice(terms_col, col("_place") + 1, size(terms_col))
    exploded_df = df.select("*", posexplode_outer(terms_col).alias("_place", first_col))
    return exploded_df.withColumn(second_col, explode(remaining_terms)).drop("_place")


def count_skill_sets(tagged_postings: DataFrame) -> DataFrame:
    """Count postings per distinct `skills` array. The output has far fewer rows than the input."""
    return tagged_postings.groupBy("skills").agg(count("*").alias("postings"))


def count_co_occurrences(skill_set_counts: DataFrame) -> DataFrame:
    """Count postings with both `skill_a` and `skill_b`, for a <= b, from `count_skill_sets` output."""
    pairs = explode_pairs(skill_set_counts, "skills", "skill_a", "skill_b")
    return pairs.groupBy("skill_a", "skill_b").agg(F.sum("postings").alias("together"))
