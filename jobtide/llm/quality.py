"""Score document quality with an ordinal regression model trained on labelled examples."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    when,
)

from jobtide.functions.windows import global_window
from jobtide.llm.batches import (
    Batches,
    binary_array,
    flatten_text_bytes,
    chunk_ranges_by_size,
    map_batches,
    lengths_to_offsets,
    prepare_session,
    find_run_starts,
    mix_hash64,
    split_text_batches,
)
from jobtide.llm.columns import document_key, text_or_empty
from jobtide.llm.ordinal import OrdinalModel
from jobtide.llm.words import Words, byte_class, in_byte_class
from jobtide.operators.skew import repartition_small_scan
from jobtide.sources import files

JUNK, TOXIC, CLEAN = range(3)
# Assumes that training on a bad document costs three times as much as dropping a clean one.
MIN_PROBABILITY = 0.75
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 48 << 20
SLICE_BYTES = 1 << 20
# Word prefixes of these lengths are features alongside whole words, so inflected forms share features.
STEM_BYTES = (4, 5, 6, 7)
# Each byte or word ratio produces one binary feature for every threshold that it reaches.
SHARE_LEVELS = np.array(
    [0.01, 0.02, 0.04, 0.06, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9]
)
_WORD = byte_class(rb"[0-9a-z\x80-\xff]")
_BYTE_CLASSES = [
    byte_class(pattern)
    for pattern in (rb"[A-Z]", rb"[0-9]", rb"[.,]", rb"\n", rb"[^\w\s.,\x80-\xff]")
]
_PREDICTION_SCHEMA = "score double, expected_grade double, tail_probability double"


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the binary `quality` and `toxic` labels to a grade.

    The grade is `JUNK`, `TOXIC` (well written but toxic), `CLEAN`, or null if undetermined.
    """
    grade = (
        when(col("quality") == 0, JUNK)
        .when(col("toxic") == 1, TOXIC)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


@dataclass(frozen=True)
class QualityClassifier:
    """Cumulative-link regression on hashed word, stem and character-ratio features of the full text."""

    model: OrdinalModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ratings: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_bytes: int = MAX_EXAMPLE_BYTES,
    ) -> "QualityClassifier":
        """Train on the documents that have an integer `grade` in `ratings`, joined on `doc_id`.

        Training uses a hash-ordered sample of at most `max_examples` distinct texts and `max_bytes`
        of text. A text with multiple ratings is used once, with its lowest grade. Ratings with a null
        id or grade, or with no matching document, are dropped. Other columns are ignored.
        """
        texts_df = documents.select(document_key().alias("key"), text_or_empty())
        grades_df = (
            ratings.filter(isnotnull("grade"))
            .groupBy("doc_id")
            .agg(F.min("grade").cast("long").alias("grade"))
        )
        sizes_df = texts_df.select(
            "key", "key.doc_id", "key.content", octet_length("text").alias("bytes")
        )
        cumulative_window = (
            global_window()
            .orderBy("content")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        sample_df = (
            sizes_df.filter(col("bytes") <= max_bytes)
            .join(grades_df, "doc_id")
            .groupBy("content", "bytes")
            .agg(F.min("key").alias("key"), F.min("grade").alias("grade"))
            .orderBy("content")
            .limit(max_examples)
            .withColumn("bytes", F.sum("bytes").over(cumulative_window))
            .filter(col("bytes") <= max_bytes)
        )
        training_df = (
            texts_df.join(broadcast(sample_df), "key")
            .select("content", "grade", "text")
            .distinct()
        )
        examples = _collect_training_sample(
            map_batches(
                training_df,
                _featurize_batches,
                "content long, grade long, features binary",
            )
        )
        pa.default_memory_pool().release_unused()
        return cls(OrdinalModel.fit(*examples))

    def grade(
        self,
        documents: DataFrame,
        min_grade: int = CLEAN,
        min_probability: float = MIN_PROBABILITY,
    ) -> DataFrame:
        """Return `doc_id`, `score`, `expected_grade`, `tail_probability` and `keep` for each row.

        `tail_probability` is P(grade >= `min_grade`), and `keep` is true if it is at least
        `min_probability`. Texts that are null or contain no words get a null score and are not kept.
        A model trained on no ratings keeps all other texts, with score 0 and a null grade and
        probability. Each row is scored independently on its full text, regardless of its id. Other
        columns are ignored, and empty input gives empty output.
        """
        texts_df = repartition_small_scan(documents.select("doc_id", "text"))
        scored_df = texts_df.select(
            "doc_id",
            self._assessment(documents.sparkSession, min_grade).alias("assessment"),
        )
        return scored_df.select(
            "doc_id",
            "assessment.*",
            _passes_quality_filter(col("assessment"), min_probability).alias("keep"),
        )

    def select(
        self,
        documents: DataFrame,
        min_grade: int = CLEAN,
        min_probability: float = MIN_PROBABILITY,
    ) -> DataFrame:
        """Filter to the rows that `grade` marks as `keep`, preserving all columns. Requires no shuffle."""
        return documents.filter(
            _passes_quality_filter(
                self._assessment(documents.sparkSession, min_grade), min_probability
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to `model.json` in `model_dir`."""
        fields = {
            name: values.tolist() for name, values in self.model._asdict().items()
        }
        files.write_text_atomic(spark, model_dir, "model.json", json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "QualityClassifier":
        """Load a saved classifier from `model_dir`."""
        fields = json.loads(files.read_text(spark, f"{model_dir}/model.json"))
        dtypes = {
            "grades": np.int64,
            "thresholds": float,
            "features": np.uint32,
            "weights": float,
        }
        return cls(
            OrdinalModel(
                **{
                    name: np.array(fields[name], dtype)
                    for name, dtype in dtypes.items()
                }
            )
        )

    def _assessment(self, spark: SparkSession, min_grade: int) -> Column:
        prepare_session(spark)

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            return _score_texts(self.model, min_grade, texts)

        return predict(text_or_empty())


def _passes_quality_filter(prediction: Column, min_probability: float) -> Column:
    meets_threshold = coalesce(
        prediction["tail_probability"] >= min_probability, lit(True)
    )
    return prediction["score"].isNotNull() & meets_threshold


def _score_texts(model: OrdinalModel, min_grade: int, texts: pa.Array) -> pa.Array:
    scores = np.zeros(len(texts))
    empty_mask = np.zeros(len(texts), bool)
    for start, end in chunk_ranges_by_size(flatten_text_bytes(texts)[1], SLICE_BYTES):
        features, offsets = extract_text_features(texts[start:end])
        scores[start:end], empty_mask[start:end] = (
            model.scores(features, offsets),
            np.diff(offsets) == 0,
        )
    probabilities = model.probabilities(scores)[:, : len(model.grades)]
    null_mask = empty_mask | (len(model.grades) == 0)
    columns = {
        "score": pa.array(scores, mask=empty_mask),
        "expected_grade": pa.array(
            (probabilities * model.grades).sum(axis=1), mask=null_mask
        ),
        "tail_probability": pa.array(
            probabilities[:, model.grades >= min_grade].sum(axis=1), mask=null_mask
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _featurize_batches(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, SLICE_BYTES):
        yield batch.drop_columns("text").append_column(
            "features", binary_array(*extract_text_features(batch["text"]))
        )


def _collect_training_sample(
    examples_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the bounded sample to the driver as flattened features, offsets and grades, in hash order."""
    table = examples_df.toArrow()
    order = np.argsort(table["content"].to_numpy())
    feature_arrays = [
        np.frombuffer(table["features"][row].as_buffer(), np.uint32) for row in order
    ]
    lengths = np.fromiter(map(len, feature_arrays), np.int64)
    return (
        np.concatenate([np.empty(0, np.uint32), *feature_arrays]),
        lengths_to_offsets(lengths),
        table["grade"].to_numpy()[order],
    )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 32-bit feature hashes, and the per-text offsets into it."""
    words = Words.of(texts, _WORD)
    word_counts = np.diff(words.text_offsets)
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets)
    word_rows = np.repeat(np.arange(len(texts)), word_counts)
    byte_windows = np.ndarray(
        len(words.data), "<u8", np.pad(words.data, (0, 8)), strides=1
    )
    prefixes = byte_windows[starts] & (
        np.uint64(2**64 - 1) >> (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    )
    suffixes = byte_windows[starts + np.maximum(lengths - 8, 0)] * (lengths > 8)
    word_hashes = mix_hash64(prefixes) ^ suffixes ^ lengths.astype(np.uint64)

    entries = [_hash_feature_entries(word_rows, word_hashes, kind=0)]
    for stem_length in STEM_BYTES:
        longer_words = np.flatnonzero(lengths > stem_length)
        entries.append(
            _hash_feature_entries(
                word_rows[longer_words],
                prefixes[longer_words] << np.uint64(64 - 8 * stem_length),
                kind=stem_length,
            )
        )

    data, offsets = flatten_text_bytes(texts)
    distinct_counts = np.bincount(
        (entries[0] >> np.uint64(32)).astype(np.int64), minlength=len(texts)
    )
    consecutive_repeats = word_counts - np.bincount(
        word_rows[find_run_starts(word_hashes, word_rows)], minlength=len(texts)
    )
    ratios = [
        repeats / np.maximum(word_counts, 1)
        for repeats in (word_counts - distinct_counts, consecutive_repeats)
    ]
    for char_class in _BYTE_CLASSES:
        class_counts = np.diff(
            np.searchsorted(np.flatnonzero(in_byte_class(data, char_class)), offsets)
        )
        ratios.append(
            class_counts * (word_counts > 0) / np.maximum(np.diff(offsets), 1)
        )
    rows, threshold_indices = np.nonzero(
        np.hstack([ratio[:, None] >= SHARE_LEVELS for ratio in ratios])
    )
    entries.append(
        _hash_feature_entries(rows, threshold_indices.astype(np.uint64), kind=1)
    )

    sorted_entries = np.sort(np.concatenate(entries))
    row_starts = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32)
    return sorted_entries.astype(np.uint32), np.searchsorted(sorted_entries, row_starts)


def _hash_feature_entries(
    rows: np.ndarray, values: np.ndarray, kind: int
) -> np.ndarray:
    """Hash `values` salted with `kind` and return the distinct (row, hash) pairs, with the row in the high 32 bits."""
    hashes = mix_hash64(mix_hash64(values) + np.uint64(kind)) >> np.uint64(32)
    pairs = np.sort(rows.astype(np.uint64) << np.uint64(32) | hashes)
    return pairs[find_run_starts(pairs)]
