"""Suggest skills that are likely missing from a truncated snippet, based on its existing tags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_prepend,
    col,
    collect_list,
    explode,
    get,
    ifnull,
    isnotnull,
    length,
    size,
    sort_array,
    struct,
    when,
)

from jobtide.models.evaluation import Evaluation
from jobtide.operators.bounded import broadcast_if_small
from jobtide.operators.pairs import count_co_occurrences, count_skill_sets
from jobtide.operators.runs import is_recent
from jobtide.operators.skew import join_skewed
from jobtide.operators.tagging import get_tagged_postings
from jobtide.workspace import materialize, save_table

NUM_SUGGESTIONS = 3
# Smoothing pseudo-count: downweights a rare skill as if this many extra postings had only that skill.
PRIOR_POSTINGS = 5

# Sentinel skill added to every posting. Skill names are never empty, so it is unique and sorts first.
_ANY_SKILL = ""


def learn_associations(tagged: DataFrame) -> DataFrame:
    """Estimate the smoothed conditional probability P(`skill` | `given`), returned as `chance`."""
    pairs = count_co_occurrences(
        count_skill_sets(tagged).withColumn(
            "skills", array_prepend("skills", _ANY_SKILL)
        )
    )
    given_count = F.max("together").over(Window.partitionBy("given"))
    return (
        pairs.selectExpr(
            "stack(2, skill_a, skill_b, skill_b, skill_a) as (given, skill)", "together"
        )
        .select(
            "given",
            "skill",
            (col("together") / (given_count + PRIOR_POSTINGS)).alias("chance"),
        )
        .filter((col("skill") != col("given")) & (col("skill") != _ANY_SKILL))
    )


def _rank_skills(score_col: str) -> Column:
    return sort_array(collect_list(struct(-col(score_col), "skill")))["skill"]


def suggest_skills(skill_sets: DataFrame, associations: DataFrame) -> DataFrame:
    """Return the most likely additional skills for each distinct list of `known` skills.

    A candidate's score is the sum of its probabilities given each known skill. Overall frequency is added
    with a weight of 0.01, to break ties and rank skills that never co-occur with the known ones.
    """
    score = when(col("given") == _ANY_SKILL, col("chance") / 100).otherwise(
        col("chance")
    )
    return (
        skill_sets.withColumn("given", explode(array_prepend("known", _ANY_SKILL)))
        .join(broadcast_if_small(associations), "given")
        .filter(~array_contains("known", col("skill")))
        .groupBy("known", "skill")
        .agg(F.round(F.sum(score), 12).alias("votes"))
        .groupBy("known")
        .agg(F.slice(_rank_skills("votes"), 1, NUM_SUGGESTIONS).alias("suggested"))
    )


def suggest_hidden_skills(
    postings: DataFrame, tags: DataFrame, folder: str
) -> DataFrame:
    """Write the model, the suggestions for every tagged posting and the hit rate to a new `folder`.

    The model is trained on postings from before the last four weeks. Each recent posting with multiple
    tags has one of them `withheld`, to test whether the model predicts it from the rest.
    """
    is_test_case = col("recent") & (size("skills") > 1)
    inputs = materialize(
        get_tagged_postings(postings.withColumn("title_length", length("title")), tags)
        .withColumn("recent", is_recent(postings))
        .withColumn(
            "withheld",
            when(is_test_case, get("skills", col("title_length") % size("skills"))),
        )
        .select(
            "posting_id",
            "recent",
            "withheld",
            array_except("skills", array("withheld")).alias("known"),
        )
    )
    train_df = inputs.filter("not recent").withColumnRenamed("known", "skills")
    associations = save_table(learn_associations(train_df), f"{folder}/model")
    suggestions_by_set = suggest_skills(inputs.select("known").distinct(), associations)
    joined = join_skewed(inputs, suggestions_by_set, ["known"], ["posting_id"], "left")
    suggestions = save_table(
        joined.withColumn("suggested", ifnull("suggested", array())),
        f"{folder}/suggestions",
    )
    _evaluate_hit_rate(suggestions, associations).report(postings.sparkSession, folder)
    return suggestions.select(
        "posting_id", "withheld", array_join("suggested", "|").alias("suggestions")
    )


def _evaluate_hit_rate(suggestions: DataFrame, associations: DataFrame) -> Evaluation:
    """Compute the hit rate on withheld skills, against a baseline that suggests the most frequent skills."""
    top_skills = (
        associations.filter(col("given") == _ANY_SKILL)
        .select(_rank_skills("chance"))
        .scalar()
    )
    predictions = col("suggested"), F.slice(
        array_except(top_skills, "known"), 1, NUM_SUGGESTIONS
    )
    hits = [array_contains(prediction, col("withheld")) for prediction in predictions]
    return Evaluation.measure(
        suggestions.filter(isnotnull("withheld")), "hit rate", *hits
    )
