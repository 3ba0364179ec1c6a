"""Extract skills from posting text and join postings to their stored tags.

A posting has each skill at most once, so the dictionary size bounds its number of tags.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    sort_array,
)

from jobtide.functions.skills import (
    SkillDictionary,
    fold_case,
    matched_forms,
    matched_skills,
)
from jobtide.functions.text import join_with_pipes, posting_text
from jobtide.operators.dedup import deduplicate_postings


def _with_text(postings: DataFrame) -> DataFrame:
    """Add the posting text as `_text` and its case-folded form as `_folded`."""
    return postings.withColumn("_text", posting_text()).withColumn(
        "_folded", fold_case(col("_text"))
    )


def with_matched_skills(postings: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Add `skills`, the names of the skills whose patterns match the text, in dictionary order."""
    skills = matched_skills("_text", "_folded", dictionary)
    return _with_text(postings).select(*postings.columns, skills.alias("skills"))


def match_tags(postings: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Return one (`posting_id`, `skill`) row per skill matched in a posting's text."""
    skills = matched_skills("_text", "_folded", dictionary)
    return _with_text(postings).select("posting_id", explode(skills).alias("skill"))


def match_forms(postings: DataFrame, dictionary: SkillDictionary) -> DataFrame:
    """Return one row per `posting_id` and matched `skill`, with the verbatim matches in `forms`."""
    forms = matched_forms(col("_text"), col("_folded"), dictionary)
    return _with_text(postings).select("posting_id", inline(forms))


def find_new_tags(tags: DataFrame, stored_tags: DataFrame) -> DataFrame:
    """Return the tags that are not already in `stored_tags`."""
    return tags.join(
        stored_tags.distinct().hint("merge"), ["posting_id", "skill"], "left_anti"
    )


def with_tags(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Deduplicate postings and add `skills`, an array of distinct tags in byte order (empty if untagged)."""
    joined_df = deduplicate_postings(postings).join(
        _collect_tags(tags), "posting_id", "left"
    )
    return joined_df.withColumn("skills", coalesce("skills", array()))


def get_tagged_postings(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Like `with_tags`, but return only postings with at least one tag."""
    return deduplicate_postings(postings).join(_collect_tags(tags), "posting_id")


def with_concatenated_tags(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Like `with_tags`, but format `skills` as a pipe-delimited string (`a|b|c`), or null if untagged."""
    return with_tags(postings, tags).withColumn("skills", join_with_pipes("skills"))


def join_tags_to_postings(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Join each distinct tag to its posting, dropping tags with no matching posting."""
    return (
        get_tagged_postings(postings, tags)
        .withColumn("skill", explode("skills"))
        .drop("skills")
    )


def union_tags_and_postings(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the rows of `join_tags_to_postings`, plus one row with a null `skill` per posting.

    This lets a single aggregation compute both the per-skill counts and their denominators.
    """
    skill = explode(array_append("skills", lit(None).cast("string")))
    return with_tags(postings, tags).withColumn("skill", skill).drop("skills")


def _collect_tags(tags: DataFrame) -> DataFrame:
    # Both sides are already partitioned by the join key, so a broadcast would only add overhead.
    return (
        tags.groupBy("posting_id")
        .agg(sort_array(collect_set("skill")).alias("skills"))
        .hint("merge")
    )
