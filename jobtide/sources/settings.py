"""Load the search plan and skill dictionary from tables or a settings file."""

import json
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from jobtide.config import PaginationConfig
from jobtide.functions.skills import SkillDictionary, DictionaryError, validate_patterns
from jobtide.operators.bounded import collect_bounded
from jobtide.operators.searches import SearchPlan
from jobtide.sources import files
from jobtide.sources.tables import read_table

MAX_SKILLS = 2_000
MAX_TITLES = 10_000


def read_plan(
    spark: SparkSession,
    data_dir: str,
    pagination: PaginationConfig = PaginationConfig(),
) -> SearchPlan:
    """Read the search plan from the `search_titles` and `search_cities` tables."""
    titles_df = read_table(spark, data_dir, "search_titles").select(
        "title_ord", "title_bucket"
    )
    ordered_titles = [
        title
        for _, title in sorted(collect_bounded(titles_df, MAX_TITLES, "search titles"))
    ]
    return SearchPlan(
        ordered_titles, read_table(spark, data_dir, "search_cities"), pagination
    )


def read_dictionary(spark: SparkSession, data_dir: str) -> SkillDictionary:
    """Read the skill dictionary from the `skill_dictionary` table."""
    return dictionary_from_df(read_table(spark, data_dir, "skill_dictionary"))


def dictionary_from_df(df: DataFrame) -> SkillDictionary:
    """Build a dictionary mapping `skill` to `pattern`, ordered by `skill_ord`."""
    rows = collect_bounded(
        df.select("skill_ord", "skill", "pattern"), MAX_SKILLS, "skills"
    )
    return {skill: pattern for _, skill, pattern in sorted(rows)}


def read_dictionary_file(spark: SparkSession, path: str) -> SkillDictionary:
    """Read and validate a JSON or YAML dictionary: a `skills` list of entries with `name` and `pattern`."""
    text = files.read_text(spark, path)
    entries = (
        json.loads(text) if path.endswith(".json") else _import_yaml().safe_load(text)
    )["skills"]
    dictionary = {entry["name"]: entry["pattern"] for entry in entries}
    if len(dictionary) < len(entries) or any(
        "|" in name or not name for name in dictionary
    ):
        raise DictionaryError(
            f"{path}: skill names must be unique, not empty and free of '|'"
        )
    validate_patterns(spark, dictionary)
    return dictionary


def write_dictionary_file(
    spark: SparkSession, folder: str, dictionary: SkillDictionary
) -> str:
    """Write `dictionary` to a new YAML file in `folder` for editing and testing, and return its path."""
    entries = [
        {"name": name, "pattern": pattern} for name, pattern in dictionary.items()
    ]
    files.write_text_atomic(
        spark, folder, "skills.yml", _import_yaml().safe_dump({"skills": entries})
    )
    return f"{folder}/skills.yml"


def _import_yaml() -> ModuleType:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "A YAML dictionary needs PyYAML; install it or use a .json file"
        ) from error
    return yaml
