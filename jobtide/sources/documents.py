"""Read whole text files and parse the single-document JSON archives of single-machine stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    replace,
    substr,
    url_decode,
    when,
)

from jobtide.functions.json import evaluate_once, parse_json
from jobtide.functions.times import parse_iso_timestamp
from jobtide.operators.records import POSTING_FIELDS, SEARCH_FIELDS, parse_results
from jobtide.sources import files

DOCUMENT_SCHEMA = "struct<run_timestamp:string,results:array<string>>"


def read_text_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each file matching `pattern` as one row of `file_name` (relative to `folder`) and `file_text`."""
    text_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(file_path, lit(len(files.qualify_path(spark, folder)) + 2))
    return text_df.select(
        relative_path.alias("file_name"), col("value").alias("file_text")
    )


def parse_documents(text_files: DataFrame) -> DataFrame:
    """Add each archive file's `run_timestamp` and `results`; both are null if it cannot be parsed."""
    documents = text_files.withColumn(
        "document", evaluate_once(parse_json("file_text", DOCUMENT_SCHEMA))
    )
    run_timestamp = parse_iso_timestamp(col("document.run_timestamp"))
    return documents.select(
        *text_files.columns, run_timestamp.alias("run_timestamp"), "document.results"
    )


def parse_document_records(documents: DataFrame) -> DataFrame:
    """Explode and parse the results in `documents`, keeping each one's run, search, file and `position`.

    A file without results produces a single row, with `reason` set to unreadable_file if it could
    not be parsed. The `payload` is retained only for rejected results.
    """
    results = documents.select(
        "file_name",
        col("run_timestamp").alias("pulled_at"),
        posexplode_outer("results").alias("position", "payload"),
    )
    reason = when(isnull("pulled_at"), "unreadable_file").when(
        isnotnull("position"), col("reason")
    )
    return parse_results(results, POSTING_FIELDS + SEARCH_FIELDS).withColumns(
        {"reason": reason, "payload": when(isnotnull("reason"), col("payload"))}
    )
