"""Queries about the job market: skills, pay, companies and trends."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators.runs import exclude_latest_run
from jobtide.plans.export import export_cube
from jobtide.plans.skill_counts import SkillCountTable
from jobtide.queries.common import (
    new_output_path,
    create_store,
    read_postings_and_tags,
    read_stored_postings,
    read_stored_tables,
)
from jobtide.reports import companies, demand, dictionary, salaries, trends, vacancies
from jobtide.sources.settings import read_dictionary


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored postings per skill, in total and by role, sorted by descending total."""
    counts = demand.skill_counts(*read_postings_and_tags(spark, data_dir))
    return counts.orderBy(["posting_count", "skill"], ascending=[False, True])


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per skill using only the tag table."""
    return demand.skill_demand(*read_stored_tables(spark, data_dir, "posting_skills"))


def postings_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of postings for each searched title."""
    return demand.postings_by_role(read_stored_postings(spark, data_dir))


def top_skills_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five skills by demand for each city and role."""
    return demand.top_skills_by_city(*read_postings_and_tags(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the dashboard metrics for every combination of city, role and skill."""
    return export_cube(create_store(spark, data_dir), new_output_path(spark, "exports"))


def skill_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the skill counts without the latest run, merge that run incrementally and return the table."""
    postings, tags = read_postings_and_tags(spark, data_dir)
    counts = SkillCountTable(spark, new_output_path(spark, "skill-counts"))
    counts.merge(exclude_latest_run(postings), tags)
    counts.merge(postings, tags)
    return counts.rows()


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return demand.skill_pairs(*read_postings_and_tags(spark, data_dir))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of skills across postings."""
    return demand.skill_bundles(*read_postings_and_tags(spark, data_dir))


def skill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring words that the dictionary does not match yet."""
    return dictionary.skill_candidates(
        *read_postings_and_tags(spark, data_dir), read_dictionary(spark, data_dir)
    )


def skill_match_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spellings matched by each dictionary pattern."""
    return dictionary.skill_forms(
        read_stored_postings(spark, data_dir), read_dictionary(spark, data_dir)
    )


def weekly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly seen postings per skill and week."""
    return trends.weekly_skill_trend(
        *read_stored_tables(spark, data_dir, "postings", "posting_skills", "run_log")
    )


def weekly_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salaries of newly seen postings per city, role and week."""
    return trends.weekly_salary_trend(
        *read_stored_tables(spark, data_dir, "postings", "run_log")
    )


def rising_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify skills with a statistically significant change in share over the last four weeks."""
    return trends.rising_skills(*read_postings_and_tags(spark, data_dir))


def skill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each skill's share of new postings four weeks ahead."""
    return trends.demand_forecast(*read_postings_and_tags(spark, data_dir))


def salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary range for each searched city, for use in a box plot."""
    return salaries.salary_ranges(read_stored_postings(spark, data_dir), ["city_query"])


def salary_by_city_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary range for each searched city and role."""
    return salaries.salary_ranges(
        read_stored_postings(spark, data_dir), ["city_query", "title_bucket"]
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose pay falls outside the box plot whiskers for their city and role."""
    return salaries.salary_outliers(read_stored_postings(spark, data_dir))


def salary_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's pay percentile within its role, both overall and in its city."""
    return salaries.pay_percentiles(read_stored_postings(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median pay of postings with and without each skill, per role."""
    return salaries.skill_premium(*read_postings_and_tags(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with the most postings."""
    return companies.top_companies(read_stored_postings(spark, data_dir))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's posting count, city count, activity, median pay and top skills."""
    return companies.company_profiles(*read_postings_and_tags(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per company after normalizing case, spacing and legal form in names."""
    return companies.name_variants(read_stored_postings(spark, data_dir))


def hiring_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top hiring company and employer concentration."""
    return companies.hiring_concentration(read_stored_postings(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that a company reposts under new IDs."""
    return vacancies.repost_chains(read_stored_postings(spark, data_dir))


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings by the vacancy they advertise to count distinct openings."""
    return vacancies.vacancy_clusters(read_stored_postings(spark, data_dir))
