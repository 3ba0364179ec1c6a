"""Tests for the quality classifier. The toxic and corrupted texts are synthetic test data."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from jobtide.llm import queries
from jobtide.llm.batches import lengths_to_offsets
from jobtide.llm.ordinal import OrdinalModel
from jobtide.llm.quality import CLEAN, JUNK, TOXIC, QualityClassifier, labels_to_grades
from jobtide.operators.bounded import create_local_df
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def create_ratings_df(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, "doc_id long, grade int"))


def make_text_for_grade(seed: int, grade: int) -> str:
    text = generate_text(seed, 80)
    return {
        JUNK: text.replace(" ", "### "),
        TOXIC: f"{text} you grumblewart",
        CLEAN: text,
    }[grade]


@pytest.fixture(scope="module")
def classifier(spark):
    ratings = [(n, min(n % 5, CLEAN)) for n in range(100, 400)]
    docs_df = documents(
        spark,
        [(n, make_text_for_grade(n, grade)) for n, grade in ratings]
        + make_edge_case_documents(),
    )
    return QualityClassifier.fit(
        docs_df,
        create_ratings_df(
            spark, [*ratings, *ratings[:9], (None, 0), (6, None), (999, 1)]
        ),
    )


def test_fit_recovers_true_weights_and_ordered_thresholds():
    rng = np.random.default_rng(4)
    features = rng.random((6_000, 30)) < 0.3
    latent = features[:, :3] @ [2.0, -1.5, 1.0] + rng.logistic(size=len(features))
    grades = np.array([1, 2, 4, 5])[np.searchsorted([-1.0, 0.5, 2.0], latent)]
    model = OrdinalModel.fit(
        np.nonzero(features)[1].astype(np.uint32),
        lengths_to_offsets(features.sum(axis=1)),
        grades,
    )
    assert model.grades.tolist() == [1, 2, 4, 5]
    assert model.weights[:3] == pytest.approx([2.0, -1.5, 1.0], abs=0.15)
    assert model.thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.2)
    assert model.probabilities(np.array([-9.0, 0, 9])).sum(axis=1) == pytest.approx(1)


def test_maps_labels_to_grades(spark):
    rows = [
        (1, 0, 1),
        (2, 0, None),
        (3, 1, 1),
        (4, None, 1),
        (5, 1, 0),
        (6, 1, None),
        (7, None, 0),
    ]
    graded = labels_to_grades(
        create_local_df(spark, rows, "doc_id long, quality int, toxic int")
    ).collect()
    assert [row.grade for row in sorted(graded)] == [
        JUNK,
        JUNK,
        TOXIC,
        TOXIC,
        CLEAN,
        None,
        None,
    ]


def test_reloaded_model_grades_unseen_texts(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path))
    docs_df = documents(spark, [(n, make_text_for_grade(n, n % 3)) for n in range(30)])
    for row in QualityClassifier.load(spark, str(tmp_path)).grade(docs_df).collect():
        assert (round(row.expected_grade), row.keep) == (
            row.doc_id % 3,
            row.doc_id % 3 == CLEAN,
        )


def test_grades_all_edge_cases_and_select_preserves_columns(spark, classifier):
    docs_df = documents(spark, make_edge_case_documents())
    graded_df = classifier.grade(docs_df)
    selected_df = classifier.select(docs_df)
    assert to_multiset(graded_df, "doc_id") == to_multiset(docs_df, "doc_id")
    assert to_multiset(
        graded_df.filter("score is null and not keep"), "doc_id"
    ) == Counter([(1,), (2,), (3,), (None,)])
    assert selected_df.columns == docs_df.columns
    assert (
        to_multiset(selected_df, "doc_id")
        == to_multiset(graded_df.filter("keep"), "doc_id")
        >= Counter([(5,), (6,), (6,), (None,)])
    )


@pytest.mark.parametrize(
    "rated, keeps", [([], True), ([(1, CLEAN)], True), ([(1, JUNK), (1, CLEAN)], False)]
)
def test_fit_with_no_ratings_or_single_grade(spark, rated, keeps):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    graded_df = QualityClassifier.fit(docs_df, create_ratings_df(spark, rated)).grade(
        docs_df
    )
    assert to_multiset(graded_df, "doc_id", "keep") == Counter([(1, keeps), (2, False)])


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        QualityClassifier.fit(docs_df, create_ratings_df(spark, [(1, CLEAN)]))
        .grade(docs_df)
        .collect()
        == []
    )


def test_keep_rates_on_held_out_sample_data(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    ratings_df = labels_to_grades(queries.read_corpus_table(spark, data_dir, "labels"))
    graded_df = QualityClassifier.fit(
        docs_df, ratings_df.filter("doc_id % 4 > 0")
    ).grade(docs_df.filter("doc_id % 4 = 0"))
    keep_rates = dict(
        graded_df.join(ratings_df, "doc_id")
        .groupBy("grade")
        .agg(expr("avg(int(keep))"))
        .collect()
    )
    assert (
        keep_rates[CLEAN] >= 0.98
        and keep_rates[TOXIC] <= 0.1
        and keep_rates[JUNK] <= 0.02
    )
