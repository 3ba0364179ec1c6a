"""Skill counts updated incrementally from streams of results, postings and tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count,
    exists,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from jobtide import schemas
from jobtide.functions.skills import SkillDictionary, validate_patterns
from jobtide.functions.times import week_start
from jobtide.operators.counters import add_counts
from jobtide.operators.records import valid_results
from jobtide.operators.tagging import with_matched_skills
from jobtide.reports.demand import count_by_role
from jobtide.sources.table_set import Change, Table, TableSet
from jobtide.streaming.arrivals import batch_timestamp, first_per_key
from jobtide.streaming.runner import process_available_into


class LiveSkillCounts(TableSet):
    """Posting counts per skill. The first valid result to arrive for a posting permanently sets its role and skills."""

    TABLES = {"counts": Table(schemas.SKILL_COUNTS)}

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, self.TABLES)

    def rows(self) -> DataFrame:
        """Return one row per skill."""
        return self.read("counts")

    def follow(self, results: DataFrame, dictionary: SkillDictionary) -> None:
        """Process all available data from a stream of raw results."""
        validate_patterns(self.spark, dictionary)

        def apply_batch(change: Change, batch_df: DataFrame) -> None:
            increments = count_by_role(
                batch_df.select(
                    "posting_id", explode("skills").alias("skill"), "title_bucket"
                )
            )
            change.replace("counts", add_counts(self.rows(), increments, "skill"))

        # Tag before deduplicating, so that no text is shuffled or kept in the state store.
        tagged = with_matched_skills(
            valid_results(results, ["description"]), dictionary
        )
        deduplicated = first_per_key(
            tagged, "posting_id", ["landed_at", "result_id"], ["title_bucket", "skills"]
        )
        process_available_into(self, deduplicated, apply_batch, "update")


class LiveWeeklySkills(TableSet):
    """New posting counts per week, role and skill. A tag may arrive before or after its posting."""

    KEY = ("week_start", "title_bucket", "skill")
    TABLES = {
        "counts": Table(
            "week_start date, title_bucket string, skill string, new_postings bigint"
        )
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, self.TABLES)

    def rows(self) -> DataFrame:
        """Return one row per week, role and skill."""
        return self.read("counts")

    def follow(self, postings: DataFrame, tags: DataFrame) -> None:
        """Process all available data from the posting and tag streams."""

        def apply_batch(change: Change, batch_df: DataFrame) -> None:
            increments = batch_df.groupBy(*self.KEY).agg(
                count("*").alias("new_postings")
            )
            change.replace("counts", add_counts(self.rows(), increments, *self.KEY))

        process_available_into(
            self, join_tag_stream(postings, tags), apply_batch, "update"
        )


def join_tag_stream(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Join each tag to its posting's week and role, emitting it once, in the first batch where both are known.

    A single aggregation by posting replaces two deduplications and a stream-stream join. It uses one
    state store instead of six and merges duplicates before the shuffle. A tag takes one state entry
    per batch it appears in, regardless of duplicates within that batch. Requires update output mode.
    """
    posting_attrs = postings.select(
        "posting_id", week_start("pulled_at").alias("week_start"), "title_bucket"
    )
    posting_batch_ts = when(isnull("skill"), col("stamp"))
    state_df = (
        posting_attrs.unionByName(tags, allowMissingColumns=True)
        .withColumn("stamp", batch_timestamp())
        .groupBy("posting_id")
        .agg(
            F.max("week_start").alias("week_start"),
            F.max("title_bucket").alias("title_bucket"),
            array(F.min(posting_batch_ts), F.max(posting_batch_ts)).alias(
                "posting_stamps"
            ),
            collect_set(when(isnotnull("skill"), struct("skill", "stamp"))).alias(
                "tags"
            ),
        )
    )
    posting_seen_before = exists("posting_stamps", lambda ts: ts != batch_timestamp())
    emitted_tags = F.filter(
        "tags", lambda tag: posting_seen_before & (tag["stamp"] != batch_timestamp())
    )
    skill = explode(array_except("tags.skill", emitted_tags["skill"])).alias("skill")
    return state_df.filter(isnotnull("week_start")).select(
        "week_start", "title_bucket", skill
    )
