"""Filter and deduplicate rows of any schema by their `document_key`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct, to_json, xxhash64

from jobtide.llm.columns import document_key
from jobtide.operators.bounded import broadcast_if_small


def exclude_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in the `key` column of `keys`."""
    return _join_keys(documents, keys, "left_anti")


def select_one_row_per_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one deterministically chosen row for each `key` in `keys`."""
    row = struct("*")
    matched_rows = _join_keys(documents, keys, "left_semi").select(
        document_key().alias("key"), row.alias("row")
    )
    return (
        matched_rows.groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        .select("row.*")
    )


def _join_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    lookup_keys = broadcast_if_small(keys.select("key"))
    return documents.join(lookup_keys, document_key() == lookup_keys["key"], how)
