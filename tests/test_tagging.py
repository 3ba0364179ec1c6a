"""Tests for matching the skill dictionary against posting text."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.config import SKILLS
from jobtide.functions.skills import extract_keywords
from jobtide.operators.tagging import match_tags, with_matched_skills
from jobtide.sources.settings import read_dictionary_file
from tests.support import create_df, posting, collect_sorted_tuples

DESCRIPTIONS = {
    "Strong SQL and Python; more sql daily": ["SQL", "Python"],
    "Dashboards in PowerBI, Tableau or Looker": ["Power BI", "Tableau", "Looker"],
    "MSExcel macros with Visual Basic for Applications": ["Excel", "VBA"],
    "R programming and statistical analysis": ["R", "Statistics"],
    "R, SAS": ["R"],
    "HR and R&D reporting in R.": [],
    "MySQL, NoSQL, PySpark, GitLab, HTML": [],
    "Amazon Web Services, Azure, Google Cloud": ["AWS", "Azure", "GCP"],
    "Apache Spark, Kafka, Hadoop on Unix": ["Spark", "Hadoop", "Kafka", "Linux"],
    "dbt and Airflow; extract, transform, load": ["dbt", "Airflow", "ETL"],
    "pandas, numpy, scikit learn for ML": [
        "Pandas",
        "NumPy",
        "Scikit-learn",
        "Machine Learning",
    ],
    "Big Query, Redshift, Snowflake, PL/SQL": [
        "SQL",
        "BigQuery",
        "Redshift",
        "Snowflake",
    ],
    "GitHub reviews of tensorflow code": ["TensorFlow", "GitHub"],
    "Git and SAP": ["Git", "SAP"],
    "You will excel and spark ideas": ["Excel", "Spark"],
    "Extract, Transform and Load with RStudio": [],
    "Power\N{NO-BREAK SPACE}BI but éSQL": ["Power BI"],
    "\N{KELVIN SIGN}afka, ſql and LİNUX": ["SQL", "Kafka", "Linux"],
    "words " * 50_000 + "SQL": ["SQL"],
    None: [],
}


def test_default_dictionary_matches_expected_skills(spark):
    postings_df = create_df(
        spark,
        "postings",
        [
            posting(posting_id, description=text)
            for posting_id, text in enumerate(DESCRIPTIONS)
        ],
    )
    assert (
        dict(
            collect_sorted_tuples(
                with_matched_skills(postings_df, SKILLS), "description", "skills"
            )
        )
        == DESCRIPTIONS
    )


def test_match_can_span_title_and_description(spark):
    postings_df = create_df(
        spark, "postings", [posting(1, title="Analyst Power", description="BI reports")]
    )
    assert collect_sorted_tuples(match_tags(postings_df, SKILLS)) == [("1", "Power BI")]


@pytest.mark.parametrize("size", [0, 600])
def test_supports_empty_and_large_dictionaries(spark, size):
    dictionary = {f"Tool {i}": rf"\btool{i}\b" for i in range(size)}
    tags_df = match_tags(
        create_df(spark, "postings", [posting(1, description="tool7, TOOL599")]),
        dictionary,
    )
    assert (
        collect_sorted_tuples(tags_df, "skill") == [("Tool 599",), ("Tool 7",)][:size]
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (r"\b(?:(?:ms\s*|microsoft\s*)?excel)\b", ["EXCEL"]),
        (r"\bml\b|machine\s*learning", ["LEARNING", "ML"]),
        (r"r(?=\s+programming)", ["R"]),
        (r"colou?r", ["COLO"]),
        (r"sql|[a-z]+", []),
        (r"ab{0,2}", []),
        (r"\p{Alpha}x", []),
    ],
)
def test_extract_keywords(pattern, expected):
    assert extract_keywords(pattern) == expected


_ATOMS = st.sampled_from(
    ["a", "b", "ab", "/", r"\s", "[ab]", r"[\](]", r"\|", r"\\", "."]
)
_PATTERN_TEMPLATES = st.sampled_from(
    ["{}{}", "{}|{}", "({}){}", "(?:{})?{}", "(?!{}){}"]
)
_PATTERNS = st.recursive(
    st.builds("{}{}".format, _ATOMS, st.sampled_from(["", "", "?", "*", "+", "+?"])),
    lambda inner: st.builds(str.format, _PATTERN_TEMPLATES, inner, inner),
    max_leaves=6,
)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(_PATTERNS, st.text("ab /|\\(", max_size=8))
def test_keyword_prefilter_has_no_false_negatives(pattern, text):
    keywords = extract_keywords(pattern)
    if keywords and re.search(pattern, text):
        assert any(keyword in text.upper() for keyword in keywords)


def test_reads_json_dictionary_and_rejects_duplicate_names(spark, tmp_path):
    entries = [{"name": "Rust", "pattern": r"\brust\b"}]
    (tmp_path / "skills.json").write_text(json.dumps({"skills": entries}))
    (tmp_path / "twice.json").write_text(json.dumps({"skills": entries * 2}))
    assert read_dictionary_file(spark, f"{tmp_path}/skills.json") == {
        "Rust": r"\brust\b"
    }
    with pytest.raises(ValueError, match="unique"):
        read_dictionary_file(spark, f"{tmp_path}/twice.json")


def test_reads_yaml_dictionary(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "skills.yml").write_text(
        "skills:\n  - name: Rust\n    pattern: '\\brust\\b'\n"
    )
    assert read_dictionary_file(spark, f"{tmp_path}/skills.yml") == {
        "Rust": r"\brust\b"
    }


def test_dictionary_quotes_backslashes_and_variables_are_treated_as_literals(spark):
    dictionary = {"O'Neil\\": r"o'neil\\", "${env:HOME}": r"\$\{env"}
    tags_df = match_tags(
        create_df(spark, "postings", [posting(1, title="O'Neil\\ ${env}")]), dictionary
    )
    assert collect_sorted_tuples(tags_df, "skill") == [("${env:HOME}",), ("O'Neil\\",)]
