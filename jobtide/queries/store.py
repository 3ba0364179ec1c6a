"""Queries that validate, maintain, export and recover the store."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.tagging import with_concatenated_tags
from jobtide.plans import export, maintenance, recovery
from jobtide.plans.changes import ExportChanges
from jobtide.plans.retention import RetainedArchive
from jobtide.plans.validate import record_validation
from jobtide.queries.common import (
    ingest_pages,
    new_output_path,
    create_store,
    read_postings_and_tags,
    read_stored_postings,
    read_stored_tables,
)
from jobtide.reports import integrity, profiling
from jobtide.reports.demand import chart_counts
from jobtide.reports.dictionary import tag_agreement
from jobtide.sources.settings import (
    read_dictionary,
    read_dictionary_file,
    write_dictionary_file,
)
from jobtide.sources.tables import read_table
from jobtide.workspace import materialize


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the store and append the report to its history. Return the report even if checks fail."""
    return record_validation(create_store(spark, data_dir)).drop("validated_at")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting IDs that are stored more than once."""
    return integrity.duplicate_keys(read_stored_postings(spark, data_dir))


def salary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose minimum salary exceeds their maximum."""
    return integrity.inverted_salaries(read_stored_postings(spark, data_dir)).distinct()


def orphan_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags with no matching stored posting."""
    return integrity.orphan_skills(*read_postings_and_tags(spark, data_dir))


def offender_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate IDs and inverted salary ranges, with row or salary details for the first ten."""
    return integrity.violation_details(read_stored_postings(spark, data_dir))


def latest_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the latest logged run skipped malformed records, with its API calls and cap warnings."""
    return integrity.latest_run_checks(*read_stored_tables(spark, data_dir, "run_log"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posting rows, tag rows and distinct skills."""
    return integrity.table_counts(*read_postings_and_tags(spark, data_dir))


def dedup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile store growth against the logged insert count for each run."""
    return integrity.reconcile_growth(
        *read_stored_tables(spark, data_dir, "postings", "run_log")
    )


def store_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of the optional posting columns for each run."""
    return profiling.completeness(read_stored_postings(spark, data_dir))


def discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between posting creation and first fetch, per city."""
    return profiling.discovery_lag(read_stored_postings(spark, data_dir))


def snippet_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how truncated or missing descriptions affect skill counts."""
    return profiling.snippet_truncation(*read_postings_and_tags(spark, data_dir))


def postings_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting with its skills in a single column, newest first."""
    return export.build_postings_export(*read_postings_and_tags(spark, data_dir))


def export_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV record per posting and read the export back."""
    export_dir = new_output_path(spark, "exports")
    export.export_postings(create_store(spark, data_dir), export_dir)
    return export.read_postings_export(spark, export_dir)


def export_skill_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export posting counts per skill and role to a single CSV file and read it back."""
    export_dir = new_output_path(spark, "exports")
    export.export_skill_counts(create_store(spark, data_dir), export_dir)
    return export.read_skill_counts_export(spark, export_dir)


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive saved exports and return the added, removed and changed postings."""
    changes = ExportChanges(spark, new_output_path(spark, "export-changes"))
    changes.compare(read_table(spark, data_dir, "export_files"))
    return changes.rows()


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish views, ingest pages and remove postings. Return chart counts from a new session after each stage."""
    store = create_store(spark, data_dir)
    snapshot_dir = new_output_path(spark, "dashboard")
    maintenance.deduplicate_store(store)
    view_names = store.publish_views(f"jobtide_{uuid.uuid4().hex}_")

    def snapshot_counts(stage: str) -> DataFrame:
        chart_counts(spark.newSession(), *view_names).write.parquet(
            f"{snapshot_dir}/{stage}"
        )
        return spark.read.parquet(f"{snapshot_dir}/{stage}").selectExpr(
            f"'{stage}' as stage", "*"
        )

    snapshots = [snapshot_counts("published")]
    ingest_pages(store, data_dir)
    snapshots.append(snapshot_counts("ingested"))
    maintenance.remove_postings(store, read_table(spark, data_dir, "posting_removals"))
    return reduce(DataFrame.union, [*snapshots, snapshot_counts("removed")])


def dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored tags against a YAML dictionary, reporting confirmed, missing and stale tags per skill."""
    yaml_path = write_dictionary_file(
        spark, new_output_path(spark, "dictionary"), read_dictionary(spark, data_dir)
    )
    return tag_agreement(
        *read_postings_and_tags(spark, data_dir), read_dictionary_file(spark, yaml_path)
    )


def retag_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current dictionary to all stored postings and return the added tags."""
    store = create_store(spark, data_dir)
    added_tags = maintenance.retag(store, read_dictionary(spark, data_dir))
    return added_tags.join(deduplicate_postings(store.postings()), "posting_id").select(
        "posting_id", "skill", "pulled_at"
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested postings and their tags and return the remaining row counts per posting."""
    store = create_store(spark, data_dir)
    maintenance.remove_postings(store, read_table(spark, data_dir, "posting_removals"))
    return integrity.rows_per_posting(
        posting_rows=store.postings(), tag_rows=store.tags()
    )


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate rows and orphan tags and return the affected postings per table."""
    store = create_store(spark, data_dir)
    tables_before = {name: store.read(name) for name in ("postings", "posting_skills")}
    maintenance.repair(store)
    postings, tags = (
        integrity.lost_rows(name, df, store.read(name))
        for name, df in tables_before.items()
    )
    return postings.unionByName(tags)


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a store from single-document raw archives and return its postings with their skills."""
    store = create_store(spark)
    recovery.replay_documents(
        store,
        read_table(spark, data_dir, "run_archives"),
        read_dictionary(spark, data_dir),
    )
    return with_concatenated_tags(store.postings(), store.tags())


def restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a store from flat CSV exports and return its postings with their skills."""
    store = create_store(spark)
    recovery.restore_exports(store, read_table(spark, data_dir, "export_files"))
    return with_concatenated_tags(store.postings(), store.tags()).select(
        *schemas.column_names(schemas.POSTINGS_EXPORT)
    )


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition raw archives by run, expire those over 90 days old and return each run's retention status."""
    archive = RetainedArchive(spark, read_table(spark, data_dir, "run_archives"))
    sizes_before = materialize(archive.sizes())
    archive.expire()
    sizes_after = archive.sizes().selectExpr("run_timestamp", "results as kept")
    return sizes_before.join(sizes_after, "run_timestamp", "left").selectExpr(
        "run_timestamp",
        "files",
        "results as results_before",
        "kept is null as expired",
        "ifnull(kept, 0) as results_after",
    )
