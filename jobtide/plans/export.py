"""Export the files and tables that the dashboard reads."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from jobtide import schemas
from jobtide.config import TITLES
from jobtide.functions.times import format_utc
from jobtide.operators.tagging import with_concatenated_tags
from jobtide.reports.demand import dashboard_cube, skill_counts
from jobtide.sources.csv_files import read_csv, write_csv
from jobtide.sources.store import Store
from jobtide.workspace import JobFolder, replacing

POSTINGS_EXPORT = "postings_flat"
SKILL_COUNTS_EXPORT = "skill_counts"
CUBE_EXPORT = "dashboard_cube"

log = logging.getLogger(__name__)


def build_postings_export(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per posting with its skills in one column, sorted by run (newest first), then by ID."""
    return _sort_newest_first(_flatten_postings(postings, tags))


def _flatten_postings(postings: DataFrame, tags: DataFrame) -> DataFrame:
    return with_concatenated_tags(postings, tags).select(
        *schemas.column_names(schemas.POSTINGS_EXPORT)
    )


def _sort_newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(desc("pulled_at"), "posting_id")


def export_postings(store: Store, export_dir: str) -> int:
    """Overwrite the flat postings CSV in `export_dir` and return its record count."""
    with JobFolder(store.spark, "export") as job_folder:
        # A global sort reads its input twice, first to sample the keys, so stage the join output beforehand.
        sorted_df = _sort_newest_first(
            job_folder.stage("flat", _flatten_postings(store.postings(), store.tags()))
        )
        return _replace_csv(
            sorted_df.withColumn("pulled_at", format_utc("pulled_at")),
            export_dir,
            POSTINGS_EXPORT,
        )


def export_skill_counts(
    store: Store, export_dir: str, roles: Sequence[str] = TITLES
) -> int:
    """Overwrite the skill counts CSV (a single file with one record per skill) and return its record count."""
    counts_df = skill_counts(store.postings(), store.tags(), roles)
    sorted_df = counts_df.repartition(1).sortWithinPartitions(
        desc("posting_count"), "skill"
    )
    return _replace_csv(sorted_df, export_dir, SKILL_COUNTS_EXPORT)


def _replace_csv(df: DataFrame, export_dir: str, export_name: str) -> int:
    with replacing(df.sparkSession, export_dir) as staging_dir:
        record_count = write_csv(df, f"{staging_dir}/{export_name}")
    log.info("Wrote %d records to %s/%s", record_count, export_dir, export_name)
    return record_count


def export_store(
    store: Store, export_dir: str, roles: Sequence[str] = TITLES
) -> dict[str, int]:
    """Overwrite both CSV exports, with skill counts for each of `roles`, and return their record counts."""
    return {
        POSTINGS_EXPORT: export_postings(store, export_dir),
        SKILL_COUNTS_EXPORT: export_skill_counts(store, export_dir, roles),
    }


def export_cube(store: Store, export_dir: str) -> DataFrame:
    """Overwrite the Parquet table of precomputed dashboard metrics and return the written table."""
    cube_df = dashboard_cube(store.postings(), store.tags())
    with replacing(store.spark, export_dir) as staging_dir:
        cube_df.write.parquet(f"{staging_dir}/{CUBE_EXPORT}")
    return store.spark.read.schema(cube_df.schema).parquet(
        f"{export_dir}/{CUBE_EXPORT}"
    )


def read_postings_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the flat postings CSV from `export_dir`."""
    return read_csv(spark, f"{export_dir}/{POSTINGS_EXPORT}", schemas.POSTINGS_EXPORT)


def read_skill_counts_export(
    spark: SparkSession, export_dir: str, roles: Sequence[str] = TITLES
) -> DataFrame:
    """Read the skill counts CSV from `export_dir`. It must have been exported with the same `roles`."""
    return read_csv(
        spark, f"{export_dir}/{SKILL_COUNTS_EXPORT}", schemas.skill_counts(roles)
    )
