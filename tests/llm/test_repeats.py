from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import queries
from jobtide.llm.batches import lengths_to_offsets
from jobtide.llm.prefix_free import sort_suffixes
from jobtide.llm.repeats import remove_repeats
from jobtide.llm.stretches import BUCKETINGS
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

BYTE_BLOCKS = [
    b"\0",
    b"a",
    b"ab",
    b"\xff" * 9,
    *(generate_text(seed, 3 * seed).encode() for seed in range(1, 9)),
]
REPETITIVE_BYTES = st.lists(
    st.builds(bytes.__mul__, st.sampled_from(BYTE_BLOCKS), st.integers(1, 9)),
    min_size=1,
).map(b"".join)


def find_repeats_brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(text[pos : pos + window_size])
        for text in texts
        for pos in range(len(text) - window_size + 1)
    )
    report = []
    for row, text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window_size + 1):
            if window_counts[hash(text[pos : pos + window_size])] > 1:
                repeat_mask[pos : pos + window_size] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        report.append(
            (
                row[0],
                len(text),
                tuple(map(tuple, spans)),
                np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return report


def collect_repeat_report(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@settings(max_examples=150, deadline=None)
@given(REPETITIVE_BYTES)
def test_prefix_free_suffix_array_matches_naive_sort(text):
    suffix_array = sort_suffixes(np.frombuffer(text, np.uint8), np.arange(len(text)))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])


@settings(max_examples=150, deadline=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.sampled_from([8, 50, 400]),
    st.sampled_from(BUCKETINGS),
)
def test_each_window_is_bucketed_once_and_equal_windows_share_key(
    texts, window_size, bucketing
):
    texts = [*texts, b"x" * window_size]
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    keys_by_window = defaultdict(set)
    assigned_positions = []
    for start, n_windows, key, may_repeat in zip(
        *bucketing(np.frombuffer(data, np.uint8), offsets, window_size)
    ):
        windows = [
            data[pos : pos + window_size] for pos in range(start, start + n_windows)
        ]
        assert may_repeat or len(set(windows)) == n_windows
        assigned_positions += range(start, start + n_windows)
        for window in windows:
            keys_by_window[window].add(key)
    assert sorted(assigned_positions) == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window_size + 1)
    ]
    assert all(len(keys) == 1 for keys in keys_by_window.values())


@pytest.mark.parametrize("bucket_stretches", [1_024, 2])
def test_edge_cases_and_injected_repeats_in_normal_and_oversized_buckets(
    spark, many_tasks, bucket_stretches
):
    passage = generate_text(30, 90)
    ascii_text = generate_text(31, 200).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_documents(),
        *[
            (
                100 + n,
                f"{generate_text(40 + n, 30)} {passage} {generate_text(60 + n, 30)}",
            )
            for n in range(6)
        ],
        (20, f"<{ascii_text[:400]}> ({ascii_text[500:899]})"),
        (21, f"[{ascii_text[:400]}] #{ascii_text[500:899]}#"),
        (22, "ab" * 200 + "a"),
        (23, "cd" * 201),
        (24, "é" + passage + "ä"),
        (25, "ĩ" + passage + "ö"),
        (26, generate_text(32, 12) * 9),
        (27, generate_text(33, 120_000) + generate_text(33, 100)),
    ]
    actual_df = remove_repeats(
        documents(spark, rows), bucket_stretches=bucket_stretches
    )
    assert collect_repeat_report(actual_df) == Counter(
        find_repeats_brute_force(rows, 400)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "abcdefgh"), (2, "ijklmnop"), (3, "abcdefghijklmnop")]
    assert collect_repeat_report(
        remove_repeats(documents(spark, rows), min_bytes=9)
    ) == Counter(find_repeats_brute_force(rows, 9))


def test_keeps_duplicates_shorter_than_min_bytes(spark):
    rows = [(n, generate_text(1, 20)) for n in range(200)]
    assert collect_repeat_report(remove_repeats(documents(spark, rows))) == Counter(
        find_repeats_brute_force(rows, 400)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_on_sample_data(spark, sample_dir):
    rows = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in find_repeats_brute_force(rows, 400)
    )
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == expected
