import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobtide.llm import queries
from jobtide.llm.grammar import Grammar
from jobtide.llm.token_ids import TokenEncoder
from jobtide.llm.token_shards import read_documents, read_range, write_token_shards
from tests.llm.support import documents, make_edge_case_documents

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], queries.ID_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = TokenEncoder(TOKENIZER_PATH.read_text())
TOKEN_SEQUENCES = st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1)
TEXT_FRAGMENTS = [
    *"ab Z9.,'|<>\n\t\r\x1c\x85\xa0　é漢😀\0",
    "  ",
    "'s",
    "'re",
    " the",
    "<|endoftext|>",
    "x" * 30,
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_tokenizer_with_normalizer_falls_back_to_per_text_encoding():
    tokenizer_json = json.dumps(
        json.loads(TOKENIZER_PATH.read_text()) | {"normalizer": {"type": "Lowercase"}}
    )
    ids, offsets = TokenEncoder(tokenizer_json).encode(pa.array(["Hello World", ""]))
    assert (ids.tolist(), offsets.tolist()) == (
        REFERENCE_TOKENIZER.encode("hello world").ids,
        [0, 2, 2],
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(TOKEN_SEQUENCES, st.integers(1, 30)), min_size=1), st.data())
def test_deserialized_grammar_decodes_any_range(runs, data):
    ids = np.array(
        [symbol for phrase, n_repeats in runs for symbol in phrase * n_repeats]
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    grammar = Grammar.from_bytes(Grammar.of(ids).to_bytes())
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, end).tolist() == ids[start:end].tolist()


def test_most_frequent_overlapping_pair_is_merged_first():
    grammar = Grammar.of(
        np.array([n for filler in range(10, 20) for n in (1, 2, 3, filler)] + [2, 3])
    )
    assert grammar.alphabet[grammar.rules[0]].tolist() == [2, 3]
    assert grammar.lengths.tolist() == [2, 3]


@pytest.mark.parametrize("period", [1, 7, 60_000])
def test_repetitive_ids_compress_into_nested_rules(period):
    ids = np.arange(600_000) % period
    grammar = Grammar.from_bytes(Grammar.of(ids).to_bytes())
    assert len(grammar.sequence) + grammar.rules.size < len(ids) / 3
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


def test_edge_cases_round_trip_in_order_and_by_range(spark, many_tasks, tmp_path):
    rows = sorted(
        make_edge_case_documents(),
        key=lambda row: (row[0] is None, row[0], (row[1] or "").encode()),
    )
    write_token_shards(
        documents(spark, rows[::-1]),
        str(tmp_path),
        str(TOKENIZER_PATH),
        shard_text_bytes=1500,
    )
    expected = [
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]
        for _, text, _ in rows
    ]

    stored = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [row[0] for row in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        list(map(len, expected))
    ).tolist()

    corpus = [token for ids in expected for token in ids]
    for start, end in [
        (0, 1),
        (5_000, 5_003),
        (1_000, len(corpus) + 9),
        (len(corpus), len(corpus) + 1),
        (7, 7),
    ]:
        chunks = read_range(spark, str(tmp_path), start, end).orderBy("start").collect()
        assert (
            np.frombuffer(b"".join(row.ids for row in chunks), "<u4").tolist()
            == corpus[start:end]
        )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), str(TOKENIZER_PATH))
    assert read_documents(spark, str(tmp_path)).collect() == []


def test_token_shard_checksums_on_sample_data(spark, sample_dir):
    expected, start = [], 0
    for row in (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array(
            REFERENCE_TOKENIZER.encode(row.text, add_special_tokens=False).ids + [0],
            "<u4",
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_shards(spark, sample_dir).collect()) == expected
