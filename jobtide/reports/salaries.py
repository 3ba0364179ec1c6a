"""Advertised pay by city, role and skill. All quantiles in this module are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from jobtide.functions.numbers import pay
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.ranks import quantile, compute_value_ranks, with_running_total
from jobtide.operators.skew import join_skewed
from jobtide.operators.tagging import union_tags_and_postings
from jobtide.workspace import materialize

# Bin size for the range join that looks up values by rank.
_RANK_BLOCK_SIZE = 4096


def salary_bounds(postings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot each posting into two rows of `bound` (salary_min or salary_max) and `salary`."""
    return deduplicate_postings(postings).unpivot(
        list(group_cols), ["salary_min", "salary_max"], "bound", "salary"
    )


def get_postings_with_pay(postings: DataFrame) -> DataFrame:
    """Return postings with a valid salary range, adding its midpoint as `pay`."""
    return postings.withColumn("pay", pay()).filter(isnotnull("pay"))


def salary_ranges(postings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group and salary bound, including zeros and outliers."""
    ranks = compute_value_ranks(
        salary_bounds(postings, group_cols), [*group_cols, "bound"], col("salary")
    )
    return ranks.groupBy(*group_cols, "bound").agg(
        F.sum("copies").alias("postings"),
        F.max("total").alias("n"),
        F.min("value").alias("lowest"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
        F.max("value").alias("highest"),
        expr("try_divide(sum(value * copies), max(total))").alias("mean"),
    )


def _get_pay_by_city_and_role(postings: DataFrame) -> DataFrame:
    pay_df = get_postings_with_pay(postings).select(
        "posting_id", "city_query", "title_bucket", "pay"
    )
    return materialize(deduplicate_postings(pay_df))


def salary_outliers(postings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return postings with pay more than `iqr_multiplier` IQRs below Q1 or above Q3 for their city and role."""
    group_cols = ["city_query", "title_bucket"]
    pay_df = _get_pay_by_city_and_role(postings)
    quartiles = (
        compute_value_ranks(pay_df, group_cols, col("pay"))
        .groupBy(*group_cols)
        .agg(quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    side = when(col("pay") < col("q1") - margin, "low").when(
        col("pay") > col("q3") + margin, "high"
    )
    return (
        join_skewed(pay_df, quartiles, group_cols, ["posting_id"])
        .select("posting_id", *group_cols, "pay", "q1", "q3", side.alias("side"))
        .filter(isnotnull("side"))
    )


def pay_percentiles(postings: DataFrame) -> DataFrame:
    """Compute each posting's pay percentile within its role, both overall and in its city.

    The percentile is the share of postings with equal or lower pay. Postings without pay are excluded.
    """
    pay_df = _get_pay_by_city_and_role(postings)
    # Compute both rankings in one pass; a null city represents all cities.
    with_rollup = pay_df.withColumn(
        "city_query", explode(array("city_query", lit(None)))
    )
    ranks = compute_value_ranks(with_rollup, ["title_bucket", "city_query"], col("pay"))
    percentiles = materialize(
        ranks.selectExpr(
            "title_bucket",
            "city_query",
            "value as pay",
            "(before + copies) / total as share",
        )
    )
    by_role = percentiles.filter(isnull("city_query")).selectExpr(
        "title_bucket", "pay", "share as role_percentile"
    )
    by_city = percentiles.withColumnRenamed("share", "city_percentile")
    joined = join_skewed(pay_df, by_role, ["title_bucket", "pay"], ["posting_id"])
    joined = join_skewed(
        materialize(joined),
        by_city,
        ["title_bucket", "city_query", "pay"],
        ["posting_id"],
    )
    return joined.select(
        "posting_id",
        "title_bucket",
        "city_query",
        "pay",
        "role_percentile",
        "city_percentile",
    )


def skill_premium(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compare the median pay of postings with and without each skill, per role.

    Enumerating the postings without a skill would replicate the table once per skill, so their
    median is instead looked up by its rank among all postings of the role.
    """
    group_cols = ["title_bucket", "skill"]
    role_ranks = _role_ranks(postings, tags)
    with_skill = (
        role_ranks.select("*", inline("skills"))
        .drop("skills")
        .filter(isnotnull("skill"))
    )
    n_without = col("role_total") - col("total")
    median_ranks = [
        _role_rank_without_skill(floor(k)) for k in ((n_without - 1) / 2, n_without / 2)
    ]
    skill_stats = (
        with_running_total(with_skill, group_cols, ["value"], col("copies"))
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("n_with"),
            quantile(0.5).alias("median_with"),
            F.max(n_without).alias("n_without"),
            array(*median_ranks).alias("middle"),
        )
    )
    return (
        _with_value_at_rank(
            skill_stats.withColumn("rank", explode("middle")), role_ranks
        )
        .groupBy(*group_cols, "n_with", "median_with", "n_without")
        .agg(avg(when(col("n_without") > 0, col("value"))).alias("median_without"))
        .withColumn("pay_ratio", try_divide("median_with", "median_without"))
    )


def _role_ranks(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Rank each distinct pay `value` within its role, with its posting counts per skill in `skills`."""
    counts = (
        union_tags_and_postings(get_postings_with_pay(postings), tags)
        .groupBy("title_bucket", col("pay").alias("value"), "skill")
        .agg(count("*").alias("copies"))
        .groupBy("title_bucket", "value")
        .agg(
            F.max("copies").alias("role_copies"),
            collect_list(struct("skill", "copies")).alias("skills"),
        )
    )
    ranks = with_running_total(counts, ["title_bucket"], ["value"], col("role_copies"))
    return materialize(
        ranks.withColumnsRenamed({"before": "role_before", "total": "role_total"})
    )


def _role_rank_without_skill(k: Column) -> Column:
    """Aggregate a skill's ranked values into the role-wide rank of the k-th posting without the skill.

    The rank is k plus the number of postings with the skill that have at most k postings without it
    ranked below them.
    """
    precedes_kth = col("role_before") - col("before") <= k
    return F.max(k) + F.sum(when(precedes_kth, col("copies")).otherwise(0))


def _with_value_at_rank(target_ranks: DataFrame, role_ranks: DataFrame) -> DataFrame:
    """Add the `value` at each row's `rank` in its role; null if the role has no such rank."""
    rank_ranges = role_ranks.selectExpr(
        "title_bucket as role",
        "value",
        "role_before as low",
        "role_before + role_copies - 1 as high",
    ).selectExpr(
        "*",
        f"explode(sequence(low div {_RANK_BLOCK_SIZE}, high div {_RANK_BLOCK_SIZE})) as block",
    )
    join_condition = f"role = title_bucket and block = rank div {_RANK_BLOCK_SIZE} and rank between low and high"
    return target_ranks.join(rank_ranges, expr(join_condition), "left")
