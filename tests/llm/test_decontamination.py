import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import queries
from jobtide.llm.decontamination import detect_contamination, decontaminate
from jobtide.llm.wu_manber import WuManber
from jobtide.operators.bounded import create_local_df
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def benchmark(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_report(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - 12, bool(words))):
            index[words[i : i + 13]].add(item_id)
    report, lengths = [], set(map(len, index))
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matches = [
            (i, words[i : i + n])
            for n in lengths
            for i in range(len(words))
            if words[i : i + n] in index
        ]
        n_hit = len(
            {i + offset for i, ngram in matches for offset in range(len(ngram))}
        )
        ids = sorted(
            {
                str(item)
                for _, ngram in matches
                for item in index[ngram]
                if item is not None
            }
        )
        report.append(
            (
                doc_id,
                len(words),
                n_hit,
                tuple(ids),
                n_hit > 0 and 20 * n_hit >= len(words),
            )
        )
    return report


@settings(max_examples=150, deadline=None)
@given(
    st.integers(1, 14), st.integers(0, 700), st.integers(1, 4), st.integers(0, 10**6)
)
def test_wu_manber_finds_every_occurrence(
    pattern_length, text_length, num_symbols, seed
):
    rng = np.random.default_rng(seed)
    text = rng.integers(-1, num_symbols, text_length, np.int32)
    windows = [
        tuple(text[i : i + pattern_length])
        for i in range(text_length - pattern_length + 1)
    ]
    patterns = sorted({(0,) * pattern_length, *windows[::37], *windows[-1:]})
    starts, pattern_ids = WuManber(np.array(patterns, np.int32)).find(text)
    assert list(zip(starts, pattern_ids)) == [
        (i, patterns.index(w)) for i, w in enumerate(windows) if w in patterns
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_edge_cases_match_brute_force_with_one_or_many_benchmark_parts(
    spark, part_bytes
):
    long_item = generate_text(20, 40)
    short_item = "Alpha beta, GAMMA"
    items = [
        (9, long_item),
        (10, long_item),
        (10, long_item),
        (2, short_item),
        (2, "one"),
    ]
    items += [(3, None), (4, "?!"), (None, generate_text(6, 120))]
    rows = [
        *make_edge_case_documents(),
        (20, generate_text(21, 300) + " " + long_item.replace(" ", " -- ")),
        (21, " ".join(long_item.split()[:12])),
        (22, " ".join(long_item.split()[12:25]) + " alpha BETA gamma"),
        (23, "alpha beta"),
        (24, "gamma"),
    ]
    results = detect_contamination(
        documents(spark, rows), benchmark(spark, items), part_bytes=part_bytes
    ).collect()
    report = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in results
    ]
    assert Counter(report) == Counter(brute_force_report(rows, items))


def test_exactly_five_percent_overlap_is_contaminated(spark):
    df = documents(
        spark,
        [
            (1, "leak" + " x" * 19),
            (1, "leak" + " x" * 20),
            (None, "leak"),
            (None, None),
        ],
    )
    clean_df = decontaminate(df, benchmark(spark, [(1, "Leak")]))
    assert clean_df.columns == df.columns
    assert to_multiset(clean_df, "text") == Counter([("leak" + " x" * 20,), (None,)])


def test_combines_hits_across_benchmark_parts_before_filtering(spark):
    rows = [(1, "one two" + " x" * 38), *[(2, "one" + " x" * 39)] * 2, (None, None)]
    df = documents(spark, rows)
    clean_df = decontaminate(
        df, benchmark(spark, [(1, "one"), (2, "two")]), part_bytes=5
    )
    assert clean_df.columns == df.columns and to_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(rows[1:])


def test_decontaminate_plan_has_one_search_and_no_shuffle_or_join(spark, sample_dir):
    tables = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(decontaminate(*tables))
    assert plan.count("search(") == 1 and not re.search("Exchange|Join", plan)


def test_empty_tables(spark):
    assert (
        decontaminate(documents(spark, [(1, "a")]), benchmark(spark, [])).count() == 1
    )
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, sample_dir):
    rows, items = (
        queries.read_corpus_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in brute_force_report(rows, items)
    )
    assert to_multiset(queries.benchmark_overlap(spark, sample_dir)) == expected
