"""Parse loosely typed search result JSON into typed posting columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, schema_of_variant, when

from jobtide.config import CURRENCY
from jobtide.functions.json import evaluate_once, parse_json, parse_variant
from jobtide.functions.numbers import parse_decimal
from jobtide.operators.bounded import split_by_keys

# Maps column names to JSON paths. The last two occur only in single-document archives.
FIELD_PATHS = {
    "posting_id": "id",
    "title": "title",
    "company": "company.display_name",
    "location": "location.display_name",
    "salary_min": "salary_min",
    "salary_max": "salary_max",
    "category": "category.label",
    "contract_type": "contract_type",
    "created_date": "created",
    "description": "description",
    "redirect_url": "redirect_url",
    "title_bucket": "_title_bucket",
    "city_query": "_city_query",
}
SEARCH_FIELDS = ("title_bucket", "city_query")
POSTING_FIELDS = tuple(name for name in FIELD_PATHS if name not in SEARCH_FIELDS)
SALARY_FIELDS = ("salary_min", "salary_max")

# String forms of the JSON values treated as blank. The same text as a quoted JSON string is valid.
_BLANK_VALUES = ("0", "-0", "0.0", "-0.0", "false", "[]", "{}")


def parse_results(
    results: DataFrame, fields: Sequence[str] = POSTING_FIELDS, currency: str = CURRENCY
) -> DataFrame:
    """Parse `posting_id`, `title` and the requested `fields` from `payload`, and add a rejection `reason`.

    The rejection reasons are `not_object`, `no_id` and `no_title`. A rejected result has a null
    `posting_id`, so it cannot displace a later valid record during deduplication. Unrequested
    fields are skipped, which halves the cost when only the ID is needed.
    """
    field_names = dict.fromkeys(["posting_id", "title", *fields])
    record = parse_json(
        "payload",
        f"struct<{','.join(_field_type(FIELD_PATHS[name]) for name in field_names)}>",
    )
    reason = (
        when(isnull("_record"), "not_object")
        .when(_is_blank("id"), "no_id")
        .when(_is_blank("title"), "no_title")
    )
    output_cols = {name: col(f"_record.{FIELD_PATHS[name]}") for name in field_names}
    output_cols |= {
        name: parse_decimal(output_cols[name])
        for name in SALARY_FIELDS
        if name in field_names
    }
    output_cols |= {
        "posting_id": when(isnull("reason"), output_cols["posting_id"]),
        "currency": lit(currency),
    }
    parsed_df = results.withColumn("_record", evaluate_once(record)).withColumn(
        "reason", reason
    )
    return parsed_df.withColumns(output_cols).drop("_record")


def _field_type(path: str) -> str:
    parent, _, child = path.partition(".")
    return f"{parent}:struct<{child}:string>" if child else f"{parent}:string"


def _is_blank(field: str) -> Column:
    text = col(f"_record.{field}")
    is_non_string = schema_of_variant(parse_variant("payload", field=field)) != "STRING"
    return when(text.isin(*_BLANK_VALUES), is_non_string).otherwise(
        text.isNull() | (text == "")
    )


def valid_results(
    results: DataFrame, fields: Sequence[str] = POSTING_FIELDS
) -> DataFrame:
    """Return results that have an ID and a title, replacing `payload` with the parsed `fields`."""
    return (
        parse_results(results, fields)
        .filter(isnull("reason"))
        .drop("reason", "payload")
    )


def get_valid_results(results: DataFrame) -> DataFrame:
    """Return valid results with their `posting_id`, for callers that need no other fields."""
    return valid_results(results, fields=())


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Keep one row per `result_id`. Rows with the same ID are assumed to be identical.

    Duplicates are detected on the ID column, so full rows are shuffled only for duplicated IDs.
    `results` is read several times, so it should be stored or materialized.
    """
    duplicate_ids_df = results.groupBy("result_id").count().filter("count > 1")
    unique_df, candidates_df = split_by_keys(results, duplicate_ids_df, "result_id")
    return unique_df.union(candidates_df.dropDuplicates(["result_id"]))
