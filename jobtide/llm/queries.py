"""Queries that run the corpus operators on the tables in a data directory, with digests for comparing results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from jobtide.llm.columns import covered_length
from jobtide.llm.decontamination import detect_contamination
from jobtide.llm.hash_forest import HashForest
from jobtide.llm.mixing import cycling_weights, build_mix_plan
from jobtide.llm.quality import QualityClassifier, labels_to_grades
from jobtide.llm.repeats import remove_repeats
from jobtide.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from jobtide.llm.simhash import find_near_duplicate_groups
from jobtide.llm.token_counts import build_budget_report
from jobtide.llm.token_shards import read_documents, write_token_shards
from jobtide.sources.tables import table_path
from jobtide.workspace import JobFolder

ID_VOCABULARY = "byte_bpe_50k.json"
COUNT_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `embeddings`, `benchmark`, `labels` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.

    The directory may be a URI or a local path on the driver.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return (
        f"{tokenizer_dir}/{name}"
        if "://" in tokenizer_dir
        else f"file://{os.path.abspath(tokenizer_dir)}/{name}"
    )


def write_and_summarize_tokens(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write token shards to a new `output_dir`, then read them back and summarize each document."""
    write_token_shards(documents, output_dir, resolve_tokenizer_path(ID_VOCABULARY))
    stored_df = read_documents(documents.sparkSession, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token shards and return each document's offset, token count and checksum."""
    return write_and_summarize_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        JobFolder(spark, "tokens").path(),
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and its truncation point for the context length."""
    return build_budget_report(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNT_VOCABULARY),
        TOKEN_LIMIT,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return HashForest.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with a count and digest of the matched items."""
    contamination_df = detect_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_columns = _count("items").alias("n_items"), sha2(
        array_join("items", ","), 256
    ).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes substring deduplication removes from each document, and a digest of the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        covered_length("spans").alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, plus the spans of all its secrets."""

    def format_spans(column_name: str) -> Column:
        return array_join(
            transform(
                column_name, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return _count(F.filter("plain", lambda secret: secret["kind"] == kind)).alias(
            f"n_{kind}"
        )

    secrets_df = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    secrets_df = secrets_df.withColumn(
        "plain", F.filter("secrets", lambda secret: size(secret["layers"]) == 0)
    )
    digest = sha2(format_spans("plain"), 256).alias("base_sha256")
    return secrets_df.select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        digest,
        format_spans("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    plan_df = build_mix_plan(
        read_corpus_table(spark, data_dir, "documents"), cycling_weights(SOURCE_WEIGHTS)
    )
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken", "copies"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `keep` flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return QualityClassifier.fit(
        documents, labels_to_grades(read_corpus_table(spark, data_dir, "labels"))
    ).grade(documents)


def _count(array: Column | str) -> Column:
    return size(array).cast("long")
