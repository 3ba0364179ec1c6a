"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input columns, regardless of their names. Empty input produces empty output,
and texts are never truncated.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from jobtide.llm.decontamination import decontaminate
from jobtide.llm.mixing import cycling_weights, mix_sources
from jobtide.llm.quality import QualityClassifier, labels_to_grades
from jobtide.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    write_and_summarize_tokens,
)
from jobtide.llm.simhash import drop_near_duplicates
from jobtide.session import build_session
from jobtide.workspace import JobFolder, releasing_shuffles


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk and toxic documents using a classifier trained on `labels`.

    Texts with no words are always dropped; if there are no labels, all other texts are kept.
    Identical texts get the same result, and ids may be null.
    """
    return QualityClassifier.fit(
        docs, labels_to_grades(read_corpus_table(spark, sf_dir, "labels"))
    ).select(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id (nulls last).

    Null and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps `benchmark`. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each row up to three times with its original id.

    Null counts as a separate source, texts with no words are dropped, and duplicate rows are
    sampled identically.
    """
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids to `folder` (default: the shared directory) and read back a per-row summary.

    Rows are ordered by id (nulls last), then by text. Null or empty text encodes to just the EOS token.
    """
    return write_and_summarize_tokens(docs, folder or JobFolder(spark, "tokens").path())


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, materializing intermediate results in the shared directory."""
    staging_dir = JobFolder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, output_stage) = PIPELINE_STAGES
    for name, stage in transform_stages:
        with releasing_shuffles(spark):
            docs = staging_dir.stage(name, stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, token_folder)


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("tokens", help="new folder for the token shards")
    args = parser.parse_args()
    summary_df = run(build_session(), args.data, args.tokens)
    summary_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
