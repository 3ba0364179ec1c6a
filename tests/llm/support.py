"""Synthetic test corpora: generated text and edge-case rows."""

import random
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobtide.operators.bounded import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CLASHING_COLUMNS = [
    "key",
    "id",
    "row",
    "unit",
    "size",
    "count",
    "copies",
    "part",
    "spans",
    "score",
    "fingerprint",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with skewed word frequencies, as in natural language."""
    rng = random.Random(seed)
    syllables = ["ta", "ri", "on", "el", "mu", "sé", "ka", "no", "vi", "ß", "lo", "an"]
    words = [
        "".join(rng.choices(syllables, range(12, 0, -1), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".\n"], [12, 1, 1])[0] for word in words
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls in each column, empty and very long texts, and duplicate rows, ids and texts."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \n\t", None),
        (4, "One", "b"),
        (5, generate_text(5, 40_000), "b"),
        (6, generate_text(6, 120), "a"),
        (6, generate_text(6, 120), "a"),
        (7, generate_text(7, 120), "b"),
        (7, generate_text(8, 120), None),
        (8, generate_text(7, 120), "a"),
        (None, generate_text(9, 120), "a"),
        (None, generate_text(10, 120), "b"),
        (None, None, None),
        (-9, "Ünï 漢字 😀 x\0y <|endoftext|> it's " + "z" * 3000, "é"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_COLUMNS])


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text[, source]) rows, with `CLASHING_COLUMNS` added."""
    return with_clashing_columns(
        create_local_df(spark, [(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect `df` into a Counter of row tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
