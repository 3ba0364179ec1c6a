"""End-to-end tests for the corpus pipeline. The corrupted texts are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from jobtide.operators.bounded import create_local_df
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(900, 40)
CLEAN_DOCUMENTS = [(n, generate_text(n, 200), "abc"[n % 3]) for n in range(100, 160)]
JUNK_DOCS = [
    (n, generate_text(n, 200).replace(" ", "### "), "a") for n in range(200, 220)
]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (300, generate_text(100, 200), "b"),
    (301, generate_text(5, 40_000) + " more", "c"),
    (302, f"{generate_text(302, 100)} {BENCHMARK_ITEM}", "a"),
]


def write_data_dir(spark, data_dir, rows) -> str:
    labels = (
        [(row[0], 1, 0) for row in CLEAN_DOCUMENTS[:40]]
        + [(row[0], 0, 0) for row in JUNK_DOCS[:15]]
        if rows
        else []
    )
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_transforms_edge_cases_with_clashing_columns(spark, tmp_path):
    data_dir = write_data_dir(
        spark,
        tmp_path,
        make_edge_case_documents()
        + CLEAN_DOCUMENTS
        + JUNK_DOCS
        + DUPLICATE_AND_CONTAMINATED_DOCS,
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs_df.columns
    ids_by_stage = [Counter(row.doc_id for row in docs_df.collect())]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    raw, filtered, deduplicated, decontaminated, mixed, written = ids_by_stage
    assert set(raw - filtered) - {-9} == {1, 2, 3, None, *range(200, 220)}
    assert filtered - deduplicated == Counter([6, 8, 300, 301])
    assert deduplicated - decontaminated == Counter([302])
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed[row[0]] for row in CLEAN_DOCUMENTS) == 3
    )
    assert written == mixed


@pytest.mark.parametrize(
    "rows", [CLEAN_DOCUMENTS + JUNK_DOCS, []], ids=["some", "empty"]
)
def test_run_writes_contiguous_token_stream(spark, tmp_path, rows):
    written_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, rows), f"{tmp_path}/tokens"
    )
    token_spans = sorted(to_multiset(written_df, "start", "n_tokens", "doc_id"))
    assert bool(token_spans) == bool(rows) and all(
        doc_id < 200 for _, _, doc_id in token_spans
    )
    assert [start for start, _, _ in token_spans] == [
        0,
        *[start + size for start, size, _ in token_spans],
    ][:-1]
