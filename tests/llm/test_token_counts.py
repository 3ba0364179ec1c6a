import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from jobtide.llm import queries
from jobtide.llm.prefix_bpe import PrefixTokenCounter
from jobtide.llm.token_counts import (
    build_budget_report,
    max_chars_within_budget,
    count_prefix_tokens,
    token_count_at,
)
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], queries.COUNT_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
PREFIX_COUNTER = PrefixTokenCounter(TOKENIZER_PATH.read_text())
TEXT_FRAGMENTS = [
    *"aelrsvT19.,!'=<| \n\x1c\xa0İΣßé漢😀\0",
    "'re",
    "'LL",
    "tion",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "aaaaaaa",
]
# Combining marks and Hangul jamo that Unicode normalization composes with the preceding character.
COMBINING_CHARS = list(
    map(chr, [0x301, 0x323, 0x338, 0x1100, 0x1161, 0x11A8, 0xBC6, 0xBBE, 0x212B])
)


def count(text: str) -> int:
    return len(REFERENCE_TOKENIZER.encode(text, add_special_tokens=False))


def count_prefix_tokens_brute_force(text: str) -> list[int]:
    return [count(text[:end]) for end in range(len(text) + 1)]


@settings(max_examples=600, deadline=None)
@given(
    st.sets(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS + COMBINING_CHARS)
            | st.characters(codec="utf-8"),
            max_size=12,
        ).map("".join)
    )
)
def test_prefix_counts_match_brute_force(words):
    for word, deltas in zip(
        words, PREFIX_COUNTER.steps(pa.array(list(words), pa.string())).to_pylist()
    ):
        assert [
            0,
            *np.frombuffer(deltas, np.int32).cumsum(),
        ] == count_prefix_tokens_brute_force(word)


def test_handles_long_words_and_repeated_combining_marks():
    words = ["ab" * 30_000, "ab" * 40 + "c", "e" + COMBINING_CHARS[0] * 2_000]
    totals = [
        np.frombuffer(deltas, np.int32).sum()
        for deltas in PREFIX_COUNTER.steps(pa.array(words)).to_pylist()
    ]
    assert totals == list(map(count, words))


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        PrefixTokenCounter(TOKENIZER_PATH.with_name(queries.ID_VOCABULARY).read_text())


def test_prefix_counts_support_offset_and_budget_lookups(spark):
    texts = [
        generate_text(1, 60),
        "".join(TEXT_FRAGMENTS + COMBINING_CHARS),
        " ".join(COMBINING_CHARS + TEXT_FRAGMENTS),
        "informatio information",
        "",
    ]
    counts_df = count_prefix_tokens(
        documents(spark, list(enumerate(texts))), str(TOKENIZER_PATH)
    )
    counts_col = col("counts")
    rows = counts_df.select(
        "*",
        token_count_at(counts_col, lit(10)),
        max_chars_within_budget(counts_col, lit(3)),
    ).collect()
    assert len(rows) == len(texts)
    for doc_id, prefix_counts, count_at_ten, max_chars in rows:
        expected = count_prefix_tokens_brute_force(texts[doc_id])
        assert (prefix_counts, count_at_ten) == (expected, count(texts[doc_id][:10]))
        assert max_chars == max(
            end for end, n_tokens in enumerate(expected) if n_tokens <= 3
        )


def test_finds_longest_prefix_within_budget_when_counts_are_non_monotonic(spark):
    assert count("informatio") > count("information") == 1
    report_df = build_budget_report(
        documents(spark, [(1, "information age"), (2, "age"), (3, None)]),
        str(TOKENIZER_PATH),
        1,
    )
    assert sorted(report_df.collect()) == [
        (1, 15, 2, True, 12, 1),
        (2, 3, 1, False, 3, 1),
        (3, 0, 0, False, 0, 0),
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_budget_report_counts_full_text_of_every_row(spark, rows):
    texts = [(row[0], row[1] or "") for row in rows]
    report_df = build_budget_report(documents(spark, rows), str(TOKENIZER_PATH), 300)
    expected = Counter(
        (doc_id, len(text.encode()), count(text), count(text) > 300)
        for doc_id, text in texts
    )
    assert (
        to_multiset(report_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )


def test_token_budgets_on_sample_data(spark, sample_dir):
    rows = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    expected = Counter((row.doc_id, count(row.text)) for row in rows)
    assert (
        to_multiset(queries.token_budgets(spark, sample_dir), "doc_id", "n_tokens")
        == expected
    )
