"""Tests that evaluate models on held-out postings or on synthetic data with known structure."""

from collections import Counter, defaultdict
from random import Random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, expr, upper, when

from jobtide.config import SKILLS
from jobtide.models.employers import match_employers
from jobtide.models.evaluation import Evaluation
from jobtide.models.hidden_skills import suggest_hidden_skills
from jobtide.models.roles import classify_roles
from jobtide.models.salary import estimate_salaries
from jobtide.models.segments import segment_postings
from jobtide.models.themes import discover_themes, compute_theme_shares
from jobtide.operators.runs import is_recent
from jobtide.queries import estimates
from jobtide.queries.common import read_postings_and_tags
from jobtide.workspace import materialize
from tests.support import (
    BUSINESS,
    DATA,
    collect_dicts,
    create_df,
    posting,
    select,
    tags,
    collect_sorted_tuples,
    write_tables,
)


def tagged(spark, skills_by_id, run=lambda posting_id: 0):
    postings = [posting(posting_id, run(posting_id)) for posting_id in skills_by_id]
    return create_df(spark, "postings", postings), create_df(
        spark, "posting_skills", tags(skills_by_id)
    )


def overwrite_recent_values(postings, column, value):
    return postings.withColumn(
        column, when(is_recent(postings), value).otherwise(col(column))
    )


def test_salary_model_beats_median_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    postings, skills = read_postings_and_tags(spark, sample_dir)
    rows = collect_dicts(
        estimate_salaries(postings, skills, f"{tmp_path}/a").orderBy("posting_id")
    )
    train_median = median(
        row["pay"] for row in rows if row["pay"] and not row["held_out"]
    )
    holdout_rows = [row for row in rows if row["pay"] and row["held_out"]]
    model_error = mean(
        abs(np.log(row["estimated_pay"] / row["pay"])) for row in holdout_rows
    )
    baseline_error = mean(
        abs(np.log(train_median / row["pay"])) for row in holdout_rows
    )
    assert model_error < 0.7 * baseline_error
    evaluation = Evaluation.load(spark, f"{tmp_path}/a")
    assert (evaluation.cases, evaluation.model, evaluation.baseline) == pytest.approx(
        (len(holdout_rows), model_error, baseline_error)
    )

    perturbed_estimates = estimate_salaries(
        overwrite_recent_values(postings, "salary_max", 9e9), skills, f"{tmp_path}/b"
    ).orderBy("posting_id")
    expected = pytest.approx([row["estimated_pay"] for row in rows], rel=1e-9)
    assert [
        row["estimated_pay"] for row in collect_dicts(perturbed_estimates)
    ] == expected


def test_estimates_salary_from_single_training_example(spark, tmp_path):
    postings = create_df(
        spark,
        "postings",
        [posting(1, pay=500), posting(2, run=60, title="Unseen", company="New")],
    )
    predictions = estimate_salaries(
        postings, create_df(spark, "posting_skills", []), str(tmp_path)
    )
    assert (
        collect_sorted_tuples(predictions, "estimated_pay")
        == [(pytest.approx(500),)] * 2
    )


@pytest.mark.parametrize(
    "query, unknown",
    [
        (estimates.salary_estimates, (5.0, None)),
        (estimates.role_classifier, (DATA, None, None)),
    ],
)
def test_predictions_are_null_without_training_data(
    spark, empty_dir, tmp_path, query, unknown
):
    assert query(spark, empty_dir).isEmpty()
    assert collect_sorted_tuples(
        query(spark, write_tables(tmp_path, postings=[posting(1, pay=5)]))
    ) == [("1", True, *unknown)]


def test_salary_estimates_are_robust_to_placeholder_salaries(spark, tmp_path):
    pay_by_title = {"Junior": 400_000, "Senior": 1_600_000}
    titles = list(pay_by_title) * 150
    rows = [
        posting(n, 40 * (n < 30), pay_by_title[title] if n % 3 else 1e5, title=title)
        for n, title in enumerate(titles)
    ]
    predictions = estimate_salaries(
        create_df(spark, "postings", rows),
        create_df(spark, "posting_skills", []),
        str(tmp_path),
    )
    for posting_id, estimate in collect_sorted_tuples(
        predictions, "posting_id", "estimated_pay"
    ):
        assert estimate == pytest.approx(pay_by_title[titles[int(posting_id)]], rel=0.1)


def test_every_edge_case_posting_gets_a_prediction(spark, awkward_dir):
    ids = sorted(
        row["posting_id"]
        for row in select("SELECT * FROM unique_postings", awkward_dir)
    )
    pay = collect_sorted_tuples(
        estimates.salary_estimates(spark, awkward_dir), "posting_id", "estimated_pay"
    )
    roles = collect_sorted_tuples(
        estimates.role_classifier(spark, awkward_dir), "posting_id", "confidence"
    )
    assert [
        posting_id for posting_id, estimate in pay if 0 < estimate < float("inf")
    ] == ids
    assert [
        posting_id for posting_id, confidence in roles if 0 <= confidence <= 1
    ] == ids


def test_role_classifier_beats_majority_baseline_and_ignores_case_and_holdout_labels(
    spark, sample_dir, tmp_path
):
    postings, _ = read_postings_and_tags(spark, sample_dir)
    predictions = classify_roles(postings, f"{tmp_path}/a")
    evaluation = Evaluation.load(spark, f"{tmp_path}/a")
    hits = [
        label == predicted
        for label, predicted in collect_sorted_tuples(
            predictions.filter("held_out"), "title_bucket", "predicted_bucket"
        )
    ]
    assert (
        evaluation.model == pytest.approx(mean(hits))
        and evaluation.model > evaluation.baseline + 0.2
    )

    perturbed_postings = overwrite_recent_values(
        postings, "title_bucket", "other"
    ).withColumn("title", upper("title"))
    columns = "posting_id", "predicted_bucket", "confidence"
    assert collect_sorted_tuples(
        classify_roles(perturbed_postings, f"{tmp_path}/b"), *columns
    ) == collect_sorted_tuples(predictions, *columns)


def test_segment_distance_is_squared_distance_to_centroid(spark, data_dir, tmp_path):
    rows = collect_dicts(
        segment_postings(*read_postings_and_tags(spark, data_dir), str(tmp_path))
    )
    skills_by_id = {
        row["posting_id"]: row["skill_list"]
        for row in select("SELECT * FROM tag_lists", data_dir)
    }
    assert {row["posting_id"]: row["skills"].split("|") for row in rows} == skills_by_id
    vocabulary = sorted({skill for skills in skills_by_id.values() for skill in skills})
    vectors = np.array(
        [
            [name in skills_by_id[row["posting_id"]] for name in vocabulary]
            for row in rows
        ],
        float,
    )
    segments, distances = (
        np.array([row[name] for row in rows]) for name in ("segment", "distance")
    )
    profiles = spark.read.parquet(f"{tmp_path}/profiles").collect()
    assert len(profiles) == len(set(segments)) == min(5, len(rows))
    for profile in profiles:
        members = vectors[segments == profile.segment]
        assert profile.size == len(members)
        assert np.allclose(
            [profile.mean.get(name, 0) for name in vocabulary], members.mean(axis=0)
        )
        assert np.allclose(
            distances[segments == profile.segment],
            ((members - members.mean(axis=0)) ** 2).sum(axis=1),
        )
    if len(rows) > 1000:
        assert distances.sum() < 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct_sets", [1, 3, 5])
def test_low_cardinality_skill_sets_get_separate_segments(
    spark, tmp_path, distinct_sets
):
    skills_by_id = {
        posting_id: ["SQL", *"ABCD"[: posting_id if posting_id < distinct_sets else 0]]
        for posting_id in range(400)
    }
    assignments = segment_postings(*tagged(spark, skills_by_id), str(tmp_path))
    assert assignments.select("segment").distinct().count() == distinct_sets
    assert assignments.filter("distance > 0").isEmpty()


def test_hidden_skill_suggestions_beat_popularity_baseline(spark, data_dir, tmp_path):
    rows = collect_dicts(
        suggest_hidden_skills(*read_postings_and_tags(spark, data_dir), str(tmp_path))
    )
    predictions_by_id = {row["posting_id"]: row for row in rows}
    cases = select(
        "SELECT * FROM unique_postings JOIN tag_lists USING (posting_id)", data_dir
    )
    train_counts = Counter(
        skill for case in cases if not case["recent"] for skill in case["skill_list"]
    )
    skills_by_popularity = sorted(
        train_counts, key=lambda skill: (-train_counts[skill], skill)
    )
    hits = []
    assert len(rows) == len(cases)
    for case in cases:
        skills, row = case["skill_list"], predictions_by_id[case["posting_id"]]
        withheld = (
            skills[len(case["title"]) % len(skills)]
            if case["recent"] and len(skills) > 1
            else None
        )
        candidates = [
            skill
            for skill in skills_by_popularity
            if skill == withheld or skill not in skills
        ]
        suggested = set(row["suggestions"].split("|")) - {""}
        assert row["withheld"] == withheld
        assert suggested <= set(candidates) and len(suggested) == min(
            3, len(candidates)
        )
        if withheld:
            hits.append((withheld in suggested, withheld in candidates[:3]))
    evaluation = Evaluation.load(spark, str(tmp_path))
    assert evaluation.cases == len(hits)
    if len(hits) >= 200:
        assert (evaluation.model, evaluation.baseline) == pytest.approx(
            np.mean(hits, axis=0)
        )
        assert evaluation.model > evaluation.baseline + 0.1


def test_discovers_synthetic_themes_and_tracks_weekly_shares(spark):
    rng = Random(5)

    def make_description(duty):
        verb = rng.choice(["build", "refine", "review"])
        tools = "We use Power BI and Visual Basic for Applications."
        return f"<p>You will {verb} {duty} for the team.</p> {tools} Shifts rotate monthly. Free lun…"

    duties = (
        [(DATA, 0, "Churn models")] * 30
        + [(DATA, 7, "churn models")] * 10
        + [(DATA, 7, "vendor invoices")] * 30
    )
    duties += [(BUSINESS, 0, "vendor invoices")] * 20
    rows = [
        posting(posting_id, run, title_bucket=role, description=make_description(duty))
        for posting_id, (role, run, duty) in enumerate(duties)
    ]
    rows += [posting(f"blank {index}", title_bucket=BUSINESS) for index in range(5)]
    theme_shares = compute_theme_shares(
        create_df(spark, "postings", rows + rows[:9]), SKILLS
    ).withColumn("day", day("week_start"))
    assert collect_sorted_tuples(
        theme_shares, "theme", "title_bucket", "day", "share"
    ) == [
        ("churn models", DATA, 6, 1.0),
        ("churn models", DATA, 13, 0.25),
        ("vendor invoices", BUSINESS, 6, 0.8),
        ("vendor invoices", DATA, 13, 0.75),
    ]
    assert set(
        theme_shares.filter("theme = 'churn models'").first().related_phrases.split("|")
    ) == {
        "build churn",
        "refine churn",
        "review churn",
    }


def test_theme_discovery_handles_over_100k_frequent_phrases(spark):
    phrases = expr(
        "transform(sequence(1, 4100), n -> format_string('w%d_%d w%d_%d', text, n, text, n + 1))"
    )
    postings = spark.range(75).selectExpr(
        "string(id) as posting_id", "id % 25 as text", "'analyst' as title_bucket"
    )
    assert (
        discover_themes(
            materialize(postings.withColumn("phrases", phrases)), min_postings=3
        ).count()
        == 102_500
    )


def test_theme_shares_have_unique_keys_and_valid_range(spark, data_dir):
    rows = collect_sorted_tuples(
        estimates.description_themes(spark, data_dir),
        "theme",
        "title_bucket",
        "week_start",
        "share",
    )
    assert len({row[:3] for row in rows}) == len(rows) and all(
        0 < row[3] <= 1 for row in rows
    )


def test_resolves_company_name_variants_to_employers(spark, many_tasks):
    # These companies are fictional. Each employer's canonical name is listed first.
    employers = [
        {
            "Quillonde Analytics": 40,
            "Quilonde Analytics": 2,
            "Qiullonde Analytics Ltd": 1,
            "Quillonde": 3,
        },
        {
            "Marrowby Freight": 30,
            "Marrowby Freight India": 4,
            "Marrowby Fr.": 1,
            "MarrowbyFreight": 20,
        },
        {"Tessaline Motors": 20, "TESSALINE MOTORS, Inc.": 2},
        {"Tessaline Steel": 18},
        {"Tessaline": 2},
        {"Union Bank": 20},
        {"Union Bank of Tessa": 10, "Union Bank of Tesa": 1},
        {"Union Bank of Marrow": 10},
        {"Harbour Trust": 20},
        {"Harbour Trust North": 30},
        {"Harbour Trust Overseas": 5},
        {"ABC Systems": 9},
        {"ABD Systems": 1},
        {"Studio 41": 9},
        {"Studio 47": 1},
        {"Norvale Labs": 12},
        {"Norvane Labs": 11},
    ]
    names = [
        name for employer in employers for name in Counter(employer).elements()
    ] + [None, "", "Pvt Ltd"]
    matches_df = match_employers(
        create_df(
            spark,
            "postings",
            [
                posting(posting_id, company=name)
                for posting_id, name in enumerate(names)
            ],
        )
    )
    counts_by_employer = defaultdict(dict)
    for employer, company, count in collect_sorted_tuples(
        matches_df, "employer", "company", "posting_count"
    ):
        counts_by_employer[employer][company] = count
    # Identical groups imply that precision and recall are both 1 on this dataset.
    assert counts_by_employer == {
        next(iter(employer)): employer for employer in employers
    }
    match_types = dict(collect_sorted_tuples(matches_df, "company", "match"))
    assert match_types["Tessaline"] == "same"
    assert match_types["TESSALINE MOTORS, Inc."] == "normalised"
    assert match_types["Quillonde"] == "similar"


def test_employer_totals_equal_sum_of_company_counts(spark, data_dir):
    matches_df = estimates.employer_matching(spark, data_dir)
    totals = matches_df.groupBy("employer", "employer_postings").agg(
        F.sum("posting_count").alias("summed")
    )
    assert all(
        reported == summed for _, reported, summed in collect_sorted_tuples(totals)
    )
