"""Queries that return estimates from sketches or models."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.config import SKILLS
from jobtide.models import skill_effects
from jobtide.models.employers import match_employers
from jobtide.models.hidden_skills import suggest_hidden_skills
from jobtide.models.roles import classify_roles
from jobtide.models.salary import estimate_salaries
from jobtide.models.segments import segment_postings
from jobtide.models.themes import compute_theme_shares
from jobtide.operators.records import get_valid_results
from jobtide.queries.common import (
    new_output_path,
    read_postings_and_tags,
    read_stored_postings,
)
from jobtide.reports import sketches
from jobtide.sources.tables import read_table


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary quantiles per city, within a rank error of 0.2%."""
    return sketches.approx_salary_quantiles(read_stored_postings(spark, data_dir))


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a sketch per city and run, and estimate per-run and cumulative distinct posting counts."""
    posting_sketches = sketches.PostingSketches(
        spark, new_output_path(spark, "posting-sketches")
    )
    posting_sketches.add(read_table(spark, data_dir, "raw_results"))
    return posting_sketches.estimates()


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that account for roughly 1% or more of the raw feed."""
    return sketches.approx_top_companies(read_table(spark, data_dir, "raw_results"))


def approx_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of the stored ids, and report which incoming ids may already be stored."""
    bloom_filter = sketches.KnownIdFilter(spark, new_output_path(spark, "known-ids"))
    bloom_filter.build(read_stored_postings(spark, data_dir))
    return bloom_filter.screen(
        get_valid_results(read_table(spark, data_dir, "raw_results"))
    )


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a salary model on earlier postings, and predict salaries for all postings."""
    return estimate_salaries(
        *read_postings_and_tags(spark, data_dir), new_output_path(spark, "salary-model")
    )


def role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier on earlier postings, and predict the role of every posting."""
    return classify_roles(
        read_stored_postings(spark, data_dir), new_output_path(spark, "role-model")
    )


def posting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tagged postings into five job profiles by their skills."""
    return segment_postings(
        *read_postings_and_tags(spark, data_dir), new_output_path(spark, "segments")
    )


def hidden_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three additional skills that each tagged posting is likely to require."""
    return suggest_hidden_skills(
        *read_postings_and_tags(spark, data_dir),
        new_output_path(spark, "hidden-skills")
    )


def skill_salary_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's effect on salary, controlling for role and other skills."""
    return skill_effects.estimate_skill_salary_effects(
        *read_postings_and_tags(spark, data_dir)
    )


def description_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring themes not covered by the default dictionary, with their share per role and week."""
    return compute_theme_shares(read_stored_postings(spark, data_dir), SKILLS)


def employer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company names to canonical employers, including misspelt, shortened or extended variants."""
    return match_employers(read_stored_postings(spark, data_dir))
