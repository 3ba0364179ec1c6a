"""Reports for maintaining the skill dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    length,
    size,
    when,
)

from jobtide.functions.skills import (
    SkillDictionary,
    any_skill_pattern,
    validate_patterns,
)
from jobtide.functions.text import words
from jobtide.operators.bounded import create_local_df
from jobtide.operators.runs import is_recent
from jobtide.operators.skew import repartition_small_scan
from jobtide.operators.tagging import match_forms, with_matched_skills, with_tags


def skill_candidates(
    postings: DataFrame,
    tags: DataFrame,
    dictionary: SkillDictionary,
    min_postings: int = 5,
    min_length: int = 3,
) -> DataFrame:
    """Find frequent words that match no pattern, with their recency and share of tagged postings."""
    flagged = with_tags(postings, tags).withColumns(
        {"tagged": size("skills") > 0, "recent": is_recent(postings)}
    )
    word_stats = (
        flagged.withColumn("word", explode(array_distinct(words("description"))))
        .filter(length("word") >= min_length)
        .groupBy("word")
        .agg(
            count("*").alias("posting_count"),
            avg(col("tagged").cast("int")).alias("tagged_share"),
            F.min("pulled_at").alias("first_seen"),
            count_if("recent").alias("recent_count"),
        )
    )
    # A single condition prevents predicate pushdown below the aggregate, so the regex runs once per word.
    is_unmatched = ~col("word").rlike(any_skill_pattern(dictionary))
    return word_stats.filter(when(col("posting_count") >= min_postings, is_unmatched))


def skill_forms(postings: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Count the spellings matched by each pattern, to help spot false positives."""
    matches = (
        match_forms(repartition_small_scan(postings), dictionary)
        .distinct()
        .withColumn("form", explode("forms"))
    )
    return matches.groupBy("skill", "form").agg(
        count("*").alias("mentions"),
        count_distinct("posting_id").alias("posting_count"),
        F.min("posting_id").alias("example_id"),
    )


def tag_agreement(
    postings: DataFrame, tags: DataFrame, dictionary: SkillDictionary
) -> DataFrame:
    """Compare a candidate dictionary with the stored tags, returning one row per skill in either.

    `confirmed` counts postings that both match the skill and have its tag, `missing` those that only
    match, and `stale` those that only have the tag. Duplicate rows count once, and orphaned tags are
    ignored.
    """
    validate_patterns(postings.sparkSession, dictionary)
    matched = with_matched_skills(
        repartition_small_scan(postings), dictionary
    ).selectExpr("posting_id", "skills as matched")
    comparison = (
        with_tags(matched, tags)
        .withColumn("skill", explode(array_union("matched", "skills")))
        .selectExpr(
            "skill",
            "array_contains(matched, skill) as matches",
            "array_contains(skills, skill) as carries",
        )
    )
    dictionary_df = create_local_df(
        postings.sparkSession,
        [(skill, True) for skill in dictionary],
        "skill string, listed boolean",
    )
    return (
        comparison.unionByName(dictionary_df, allowMissingColumns=True)
        .groupBy("skill")
        .agg(
            expr("count(listed) > 0 as in_dictionary"),
            expr("count_if(matches and carries) as confirmed"),
            expr("count_if(matches and not carries) as missing"),
            expr("count_if(carries and not matches) as stale"),
        )
    )
