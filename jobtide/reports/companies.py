"""Reports on hiring activity by company."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from jobtide.functions.numbers import pay
from jobtide.functions.text import company_key, join_with_pipes
from jobtide.functions.times import week_number
from jobtide.functions.windows import global_window
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.ranks import quantile, compute_value_ranks
from jobtide.operators.tagging import with_tags
from jobtide.workspace import materialize


def company_counts(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `posting_count` grouped by `group_cols` and the raw, unnormalized company name."""
    company_postings = deduplicate_postings(postings.filter(isnotnull("company")))
    return company_postings.groupBy(*group_cols, "company").agg(
        count("*").alias("posting_count")
    )


def largest_company() -> Column:
    """Aggregate `company_counts` to the name with the most postings, breaking ties by ascending byte order."""
    return min_by("company", struct(-col("posting_count"), "company"))


def top_companies(postings: DataFrame, k: int = 10) -> DataFrame:
    """The `k` companies with the most postings."""
    sort_cols = desc("posting_count"), "company"
    top_k = company_counts(postings).orderBy(*sort_cols).limit(k)
    return top_k.withColumn("place", row_number().over(global_window(*sort_cols)))


def name_variants(postings: DataFrame) -> DataFrame:
    """Count postings per company after normalizing case, spacing and legal form in names."""
    return (
        company_counts(postings)
        .groupBy(company_key("company").alias("company_key"))
        .agg(
            largest_company().alias("display_name"),
            count("*").alias("spellings"),
            F.sum("posting_count").alias("posting_count"),
        )
        .filter("company_key != ''")
    )


def hiring_concentration(postings: DataFrame) -> DataFrame:
    """Return each city's top hiring company and the Herfindahl-Hirschman index across its companies."""
    total = F.sum("posting_count")
    return (
        company_counts(postings, "city_query")
        .groupBy("city_query")
        .agg(
            total.alias("posting_count"),
            count("*").alias("companies"),
            largest_company().alias("top_company"),
            (F.max("posting_count") / total).alias("top_share"),
            (F.sum(F.pow("posting_count", 2)) / F.pow(total, 2)).alias("hhi"),
        )
    )


def company_profiles(
    postings: DataFrame, tags: DataFrame, max_skills: int = 3
) -> DataFrame:
    """Return each company's posting count, city count, activity, median pay and top skills."""
    company_postings = postings.filter(isnotnull("company")).withColumn("pay", pay())
    tagged = materialize(
        with_tags(company_postings, tags).select(
            "company", "city_query", "pulled_at", "pay", "skills"
        )
    )
    activity = tagged.groupBy("company").agg(
        count("*").alias("posting_count"),
        count_distinct("city_query").alias("cities"),
        F.min("pulled_at").alias("first_seen"),
        F.max("pulled_at").alias("last_seen"),
        size(collect_set(week_number("pulled_at")))
        .cast("bigint")
        .alias("active_weeks"),
    )
    ranks = compute_value_ranks(
        tagged.filter(isnotnull("pay")), ["company"], col("pay")
    )
    medians = ranks.groupBy("company").agg(quantile(0.5).alias("median_pay"))
    skills_by_demand = sort_array(collect_list(struct(-col("count"), "skill")))["skill"]
    top_skills = (
        tagged.select("company", explode("skills").alias("skill"))
        .groupBy("company", "skill")
        .count()
        .groupBy("company")
        .agg(
            join_with_pipes(F.slice(skills_by_demand, 1, max_skills)).alias(
                "top_skills"
            )
        )
    )
    return activity.join(medians, "company", "left").join(top_skills, "company", "left")
