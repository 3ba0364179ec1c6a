import random
from collections import Counter
from fractions import Fraction

import pytest

from jobtide.llm import queries
from jobtide.llm.mixing import (
    cycling_weights,
    build_mix_plan,
    mix_sources,
    named_weights,
)
from tests.llm.support import to_multiset, documents, make_edge_case_documents


def compute_expected_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: index % 3 + 1 for index, name in enumerate(names)}, {}
    while True:
        scale = Fraction(
            sizes.total() - sum(capped.values()),
            sum(weights[n] for n in names if n not in capped),
        )
        over_cap = {
            n: 3 * sizes[n]
            for n in names
            if n not in capped and scale * weights[n] > 3 * sizes[n]
        }
        if not over_cap:
            return {
                name: float(capped.get(name, scale * weights[name])) for name in names
            }
        capped |= over_cap


def assert_near_targets(rows: list[tuple], plan: list) -> None:
    source_by_id = {row[0]: row[2] for row in rows}
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    assert {row.doc_id: row.size for row in plan} == {
        row[0]: len(row[1].encode().split()) for row in rows
    }
    for row in plan:
        source = source_by_id[row.doc_id]
        sizes[source] += row.size
        sampled_sizes[source] += row.size * row.copies
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = compute_expected_targets(sizes)
    for row in plan:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.copies <= 3
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def test_skewed_and_capped_sources_meet_targets(spark, many_tasks):
    rng = random.Random(3)
    counts = {"hot": 6_000, "Z": 3, "a": 40, "é": 900, "😀": 500, "": 700, None: 1_500}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [(n, "w " * rng.randint(1, 30), name) for n, name in enumerate(sources)] + [
        (-1, " ", "blank")
    ]
    assert_near_targets(
        rows,
        build_mix_plan(documents(spark, rows), cycling_weights([1, 2, 3])).collect(),
    )


def test_rounding_preserves_sampling_rate_across_document_sizes(spark):
    rows = [(n, "w " * (1 + 19 * (n % 2)), "ab"[n // 2 % 2]) for n in range(8_000)]
    plan_df = build_mix_plan(
        documents(spark, rows), named_weights({"a": 0.15, "b": 0.85})
    )
    rates = plan_df.groupBy("size", "target").avg("copies").orderBy("target").collect()
    assert [row[2] for row in rates] == pytest.approx([0.3, 0.3, 1.7, 1.7], abs=0.035)


def test_mixing_edge_cases_preserves_columns_and_is_deterministic(spark):
    docs_df = documents(spark, make_edge_case_documents())
    weight = cycling_weights([1, 2, 3])
    plan = build_mix_plan(docs_df.repartition(5), weight).collect()
    mixed_df = mix_sources(docs_df, weight)
    assert Counter(row.doc_id for row in plan) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )
    assert all(row.copies == 0 for row in plan if row.size == 0)


def test_excludes_sources_without_weight(spark):
    docs_df = documents(
        spark, [(1, "a b", "kept"), (2, "c d", "other"), (3, "e f g h", None)]
    )
    assert to_multiset(mix_sources(docs_df, named_weights({"kept": 1})), "doc_id") == {
        (1,): 3
    }


def test_empty_input_returns_no_rows(spark):
    assert build_mix_plan(documents(spark, []), cycling_weights([1])).collect() == []


def test_source_mix_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_near_targets(rows, queries.source_mix(spark, sample_dir).collect())
