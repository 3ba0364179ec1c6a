"""Jobs for feeds that deliver individual results instead of pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, isnull

from jobtide import schemas
from jobtide.functions.skills import SkillDictionary, validate_patterns
from jobtide.operators.dedup import RESULT_ORDER, select_first_new_rows
from jobtide.operators.records import (
    deduplicate_results,
    parse_results,
    get_valid_results,
    valid_results,
)
from jobtide.operators.skew import repartition_small_scan
from jobtide.plans.ingest import add_postings
from jobtide.sources.store import Store
from jobtide.sources.table_set import Table, TableSet
from jobtide.workspace import JobFolder, materialize

SPLIT_TABLES = {
    "accepted": Table(schemas.RAW_RESULTS),
    "quarantine": Table(f"{schemas.RAW_RESULTS}, reason string"),
    "rejects_per_run": Table("pulled_at timestamp, results bigint, rejected bigint"),
}


def split_results(spark: SparkSession, results: DataFrame, root: str) -> TableSet:
    """Split `results` into the `accepted` and `quarantine` tables, and count rejects per run."""
    tables = TableSet(spark, root, SPLIT_TABLES)
    with JobFolder(spark, "screening") as scratch, tables.change() as change:
        parsed_results = parse_results(
            deduplicate_results(repartition_small_scan(results)), fields=()
        )
        classified_results = scratch.stage(
            "judged", parsed_results.select(*results.columns, "reason")
        )
        change.replace("accepted", classified_results.filter(isnull("reason")))
        change.replace("quarantine", classified_results.filter(isnotnull("reason")))
        count_exprs = count("*").alias("results"), count("reason").alias("rejected")
        change.replace(
            "rejects_per_run", classified_results.groupBy("pulled_at").agg(*count_exprs)
        )
    return tables


def merge_results(
    store: Store, results: DataFrame, dictionary: SkillDictionary | None = None
) -> DataFrame:
    """Insert the first valid result for each new posting id, and return the inserted postings.

    If `dictionary` is provided, the postings are also tagged.
    """
    validate_patterns(store.spark, dictionary or {})
    valid_keys = materialize(
        get_valid_results(repartition_small_scan(results)).select(
            "posting_id", *RESULT_ORDER
        )
    )
    new_postings = valid_results(
        select_first_new_rows(
            results, valid_keys, store.postings(), RESULT_ORDER
        ).dropDuplicates(["result_id"])
    )
    with store.change() as change:
        if dictionary is None:
            return change.append("postings", new_postings)
        return add_postings(store, change, new_postings, dictionary)
