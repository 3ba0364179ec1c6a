"""Skill and role demand reports, overall and by city."""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
)

from jobtide.config import TITLES
from jobtide.functions.text import join_with_pipes
from jobtide.functions.windows import global_window
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.pairs import count_co_occurrences, count_skill_sets
from jobtide.operators.tagging import (
    get_tagged_postings,
    union_tags_and_postings,
    join_tags_to_postings,
    with_tags,
)
from jobtide.schemas import role_column
from jobtide.workspace import materialize

ALL = "(all)"


def count_by_role(tags: DataFrame, roles: Sequence[str] = TITLES) -> DataFrame:
    """Count postings per skill, in total and by role. `tags` must be distinct and include `title_bucket`."""
    role_counts = [
        count_if(col("title_bucket") == role).alias(role_column(role)) for role in roles
    ]
    return tags.groupBy("skill").agg(count("*").alias("posting_count"), *role_counts)


def skill_counts(
    postings: DataFrame, tags: DataFrame, roles: Sequence[str] = TITLES
) -> DataFrame:
    """Count the stored postings tagged with each skill, in total and by role."""
    return count_by_role(join_tags_to_postings(postings, tags), roles)


def skill_demand(tags: DataFrame) -> DataFrame:
    """Count distinct postings per skill using only the tag table."""
    return tags.groupBy("skill").agg(
        count_distinct("posting_id").alias("posting_count")
    )


def postings_by_role(postings: DataFrame) -> DataFrame:
    """Return the posting count and share of the total for each search title."""
    counts = (
        deduplicate_postings(postings)
        .groupBy("title_bucket")
        .agg(count("*").alias("posting_count"))
    )
    return counts.withColumn(
        "share", col("posting_count") / F.sum("posting_count").over(global_window())
    )


def top_skills_by_city(postings: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` skills per city and role, with their share of that group's postings."""
    city_role_window = Window.partitionBy("city_query", "title_bucket")
    rank_window = city_role_window.orderBy(
        isnull("skill"), desc("posting_count"), "skill"
    )
    return (
        union_tags_and_postings(postings, tags)
        .groupBy("city_query", "title_bucket", "skill")
        .agg(count("*").alias("posting_count"))
        .withColumn("place", row_number().over(rank_window))
        .withColumn(
            "share",
            col("posting_count") / F.max("posting_count").over(city_role_window),
        )
        .filter(isnotnull("skill") & (col("place") <= k))
        .select(
            "city_query", "title_bucket", "skill", "place", "posting_count", "share"
        )
    )


def dashboard_cube(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Aggregate dashboard metrics by city, role and skill, including `(all)` rollups of each.

    `level` is a bitmask of the rolled-up dimensions: 4 for city, 2 for role and 1 for skill.
    """
    # Pre-aggregate by company so the distinct company count of each grouping set is a plain count.
    rollup_cols = ["city_query", "title_bucket"]
    fixed_cols = ["skill", "company"]
    grouping_sets = [
        [*cols, *fixed_cols]
        for cols in (rollup_cols, rollup_cols[:1], rollup_cols[1:], [])
    ]
    per_company = (
        union_tags_and_postings(postings, tags)
        .groupingSets(grouping_sets, *rollup_cols, *fixed_cols)
        .agg(
            count("*").alias("postings"),
            *[
                F.sum(f"salary_{bound}").alias(f"sum_{bound}")
                for bound in ("min", "max")
            ],
            *[count(f"salary_{bound}").alias(f"n_{bound}") for bound in ("min", "max")],
        )
    )
    cube = per_company.groupBy(*rollup_cols, "skill").agg(
        F.sum("postings").alias("posting_count"),
        count("company").alias("companies"),
        *[
            try_divide(F.sum(f"sum_{bound}"), F.sum(f"n_{bound}")).alias(
                f"mean_{bound}"
            )
            for bound in ("min", "max")
        ],
    )
    level = expr(
        "4 * int(city_query is null) + 2 * int(title_bucket is null) + int(skill is null)"
    )
    return cube.select(level.alias("level"), "*").fillna(ALL, [*rollup_cols, "skill"])


def skill_pairs(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return co-occurring skill pairs with their lift and Jaccard index."""
    skill_sets = materialize(
        count_skill_sets(with_tags(postings.select("posting_id"), tags))
    )
    # A skill's highest co-occurrence count is its self-pair, which equals its own posting count.
    marginal_counts = {
        f"count_{side}": F.max("together").over(Window.partitionBy(f"skill_{side}"))
        for side in "ab"
    }
    total = skill_sets.select(F.sum("postings")).scalar()
    return (
        count_co_occurrences(skill_sets)
        .withColumns(marginal_counts)
        .filter("skill_a != skill_b")
        .withColumn("lift", expr("together / count_a") * total / col("count_b"))
        .withColumn("jaccard", expr("together / (count_a + count_b - together)"))
    )


def skill_bundles(
    postings: DataFrame, tags: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Find frequent itemsets of two or more skills with FP-Growth.

    An itemset must occur in at least 1 / `support_denominator` of the tagged postings, and in no
    fewer than two.
    """
    baskets = materialize(
        get_tagged_postings(postings.select("posting_id"), tags).select("skills")
    )
    tagged_count = baskets.count()
    min_count = max(2, math.ceil(tagged_count / support_denominator))
    # Subtract 0.5 from the count so floating-point error cannot shift the threshold.
    min_support = min(1.0, (min_count - 0.5) / max(tagged_count, 1))
    itemsets = (
        FPGrowth(itemsCol="skills", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        join_with_pipes(sort_array("items")).alias("skills"),
        size("items").alias("skill_count"),
        col("freq").alias("posting_count"),
        try_divide("freq", lit(tagged_count)).alias("support"),
    )


def chart_counts(spark: SparkSession, postings_name: str, tags_name: str) -> DataFrame:
    """Count rows per skill, city, role and company, querying the published tables by name like a dashboard."""
    statement = """
        SELECT field, label, count(*) AS row_count
        FROM (
            SELECT 'skill' AS field, skill AS label FROM IDENTIFIER(:tags)
            UNION ALL
            SELECT stack(3, 'city_query', city_query, 'title_bucket', title_bucket, 'company', company)
            FROM IDENTIFIER(:postings)
        )
        WHERE label IS NOT NULL
        GROUP BY field, label
    """
    return spark.sql(statement, {"postings": postings_name, "tags": tags_name})
