"""Recovery jobs that rebuild a store from raw archives or CSV exports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    split,
    struct,
    when,
)

from jobtide import schemas
from jobtide.functions.numbers import parse_decimal
from jobtide.functions.skills import SkillDictionary, validate_patterns
from jobtide.functions.times import parse_iso_timestamp
from jobtide.operators.dedup import exclude_stored_postings, select_first_new_rows
from jobtide.operators.records import SALARY_FIELDS
from jobtide.operators.runs import is_in_runs
from jobtide.operators.tagging import find_new_tags
from jobtide.plans.ingest import add_postings, load_searches
from jobtide.sources.archive import RawArchive
from jobtide.sources.csv_files import has_header, parse_csv_files
from jobtide.sources.documents import parse_document_records, parse_documents
from jobtide.sources.store import Store
from jobtide.workspace import JobFolder

DOCUMENT_ORDER = ("pulled_at", "file_name", "position")


def replay_archive(
    store: Store, archive: RawArchive, dictionary: SkillDictionary
) -> list[datetime]:
    """Archive and load the unlogged runs of a raw archive, and return them."""
    validate_patterns(store.spark, dictionary)
    runs = sorted(set(archive.runs()) - set(store.logged_runs()))
    if runs:
        with store.change() as change:
            load_searches(store, change, archive.searches(runs), runs, dictionary)
    return runs


def replay_documents(
    store: Store, archive_files: DataFrame, dictionary: SkillDictionary
) -> None:
    """Load and tag missing postings from single-document JSON archives.

    Unreadable files and malformed records are quarantined with their source file name.
    """
    validate_patterns(store.spark, dictionary)
    with JobFolder(store.spark, "replay") as scratch, store.change() as change:
        records = scratch.stage(
            "records", parse_document_records(parse_documents(archive_files))
        )
        store.quarantine_once(change, records.filter(isnotnull("reason")))
        valid_records = records.filter(isnull("reason"))
        add_postings(
            store,
            change,
            select_first_new_rows(
                valid_records, valid_records, store.postings(), DOCUMENT_ORDER
            ),
            dictionary,
        )


def restore_exports(store: Store, export_files: DataFrame) -> None:
    """Restore missing postings and their exported tags from flat CSV exports.

    File names start with the export date, so each posting is read from the last file, by name,
    that contains it. Exports do not include descriptions. The names of files with malformed records
    or an unexpected header are recorded in the quarantine.
    """
    skills = array_remove(array_distinct(split("skills", r"\|")), "")
    wrong_header_files = export_files.filter(
        ~has_header(schemas.POSTINGS_EXPORT)
    ).selectExpr("file_name", "'wrong_header' reason")
    with JobFolder(store.spark, "restore") as scratch, store.change() as change:
        records = scratch.stage("records", _get_latest_records(export_files))
        malformed_files = records.filter(isnull("posting_id")).selectExpr(
            "file_name", "'damaged_records' reason"
        )
        store.quarantine_once(change, malformed_files.union(wrong_header_files))
        new_postings = scratch.stage(
            "unseen",
            exclude_stored_postings(
                records.filter(isnotnull("posting_id")), store.postings()
            ),
        )
        change.append("postings", new_postings.withColumn("description", lit(None)))
        tags = new_postings.select("posting_id", explode(skills).alias("skill"))
        change.append(
            "posting_skills", find_new_tags(tags, store.possible_orphans(new_postings))
        )


def _get_latest_records(export_files: DataFrame) -> DataFrame:
    """Return the latest parsed record per posting, plus one null-id row per file with malformed records."""
    records = parse_csv_files(export_files, schemas.POSTINGS_EXPORT).withColumns(
        {"pulled_at": parse_iso_timestamp(col("pulled_at"))}
        | {name: parse_decimal(col(name)) for name in SALARY_FIELDS}
    )
    is_valid = isnotnull("posting_id") & isnotnull("pulled_at")
    group_keys = when(is_valid, col("posting_id")).alias("posting_id"), when(
        ~is_valid, col("file_name")
    )
    latest_record = max_by(struct(*records.drop("posting_id").columns), "file_name")
    return (
        records.groupBy(*group_keys)
        .agg(latest_record.alias("latest"))
        .select("posting_id", "latest.*")
    )


def restore_run_log(store: Store, csv_path: str) -> None:
    """Restore unlogged runs from a saved CSV run log so that trends include them."""
    reader = store.spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", timeZone="UTC"
    )
    unlogged_rows = reader.csv(csv_path, schemas.RUN_LOG).filter(
        ~is_in_runs("run_timestamp", store.logged_runs())
    )
    with store.change() as change:
        change.append("run_log", unlogged_rows)
