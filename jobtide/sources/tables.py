"""Read the input tables of a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas

SCHEMAS = {
    "search_titles": schemas.SEARCH_TITLES,
    "search_cities": schemas.SEARCH_CITIES,
    "skill_dictionary": schemas.SKILL_DICTIONARY,
    "search_pages": schemas.SEARCH_PAGES,
    "raw_results": schemas.RAW_RESULTS,
    "postings": schemas.POSTINGS,
    "posting_skills": schemas.POSTING_SKILLS,
    "run_log": schemas.RUN_LOG,
    "posting_removals": schemas.POSTING_REMOVALS,
    "run_archives": schemas.TEXT_FILES,
    "export_files": schemas.TEXT_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]
