import math

import numpy as np
import pytest

from jobtide.llm import queries
from jobtide.llm.hash_forest import HashForest
from jobtide.operators.bounded import create_local_df
from tests.llm.support import with_clashing_columns


def vectors(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_recall(neighbours: list, matrix: np.ndarray, k: int) -> float:
    """Check ranks and scores, and return the mean recall@k against brute force over every 20th row."""
    recalls = []
    for query_id in range(0, len(matrix), 20):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -math.inf
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores[[row.vec_id for row in rows]], reverse=True)
        )
        recalls.append(
            len({row.vec_id for row in rows} & set(np.argsort(-scores)[:k])) / k
        )
    return np.mean(recalls)


def test_recall_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_corpus_table(spark, sample_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    neighbours = queries.nearest_neighbours(spark, sample_dir).collect()
    assert (
        compute_recall(neighbours, np.array([row.embedding for row in rows]), k=20)
        >= 0.95
    )


@pytest.mark.parametrize("shard_rows", [700, 10_000])
def test_recall_on_clustered_vectors_with_varying_norms(spark, shard_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))[rng.integers(30, size=3_000)]
    matrix = (centres + 0.4 * rng.normal(size=centres.shape)) * rng.lognormal(
        0, 0.4, (3_000, 1)
    )
    df = vectors(spark, list(enumerate(matrix.tolist())))
    neighbours = HashForest.build(df, shard_rows=shard_rows).search(
        df.filter("vec_id % 20 = 0"), k=10
    )
    assert compute_recall(neighbours.collect(), matrix, k=10) >= 0.95


def test_measured_recall_matches_brute_force_with_early_stopping(spark):
    matrix = np.random.default_rng(2).normal(size=(2_000, 16))
    df = vectors(spark, list(enumerate(matrix.tolist())))
    forest = HashForest.build(df)
    query_df = df.filter("vec_id % 20 = 0")
    expected = compute_recall(
        forest.search(query_df, k=10, recall=0.2).collect(), matrix, k=10
    )
    assert 0.2 < expected < 0.8 and forest.measure_recall(
        query_df, k=10, recall=0.2
    ) == pytest.approx(expected)


@pytest.mark.parametrize("size", [0, 400])
def test_reloaded_index_returns_same_neighbours(spark, tmp_path, size):
    df = vectors(
        spark, list(enumerate(np.random.default_rng(3).normal(size=(size, 8)).tolist()))
    )
    forest = HashForest.build(df, trees=16, shard_rows=150, seed=7)
    query_df = df.filter("vec_id % 20 = 0")
    forest.save(f"{tmp_path}/index")
    actual = (
        HashForest.load(spark, f"{tmp_path}/index")
        .search(query_df, k=5, recall=0.5)
        .collect()
    )
    assert len(actual) == size // 4 and sorted(actual) == sorted(
        forest.search(query_df, k=5, recall=0.5).collect()
    )


def test_breaks_ties_by_smallest_id_across_shards(spark, many_tasks):
    df = vectors(spark, [(n, [1.0, 2.0]) for n in range(200)])
    neighbours = HashForest.build(df, shard_rows=50).search(
        df.filter("vec_id = 1"), k=3
    )
    assert sorted(neighbours.collect()) == [
        (1, 1, 0, 5.0),
        (1, 2, 2, 5.0),
        (1, 3, 3, 5.0),
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [2.0, 9.0]),
        (2, [3.0, 0.0]),
        (3, [1.0] * 5_000),
    ]
    invalid = [
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
        (9, [math.inf, 1.0]),
    ]
    df = vectors(spark, [*valid, *invalid, (None, [5.0, 0.0])])
    neighbours = HashForest.build(df).search(df.filter("vec_id not in (1, 2)"), k=20)
    assert sorted(neighbours.collect()) == [(0, 1, 2, 3.0), (0, 2, 1, -1.0)]


def test_empty_index_or_query_set_returns_no_rows(spark):
    df = vectors(spark, [(0, [1.0])])
    empty_df = vectors(spark, [])
    assert HashForest.build(empty_df).search(df, k=5).collect() == []
    assert HashForest.build(df).search(empty_df, k=5).collect() == []
