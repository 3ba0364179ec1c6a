"""Detect changes between consecutive saved flat exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    max_by,
    nullif,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from jobtide.functions.text import join_with_pipes
from jobtide.operators.bounded import broadcast_if_small
from jobtide.operators.ranks import with_running_total
from jobtide.schemas import POSTINGS_EXPORT, column_names
from jobtide.sources.csv_files import has_header, parse_csv_files
from jobtide.sources.table_set import Table, TableSet
from jobtide.workspace import materialize

FIELDS = [name for name in column_names(POSTINGS_EXPORT) if name != "posting_id"]


class ExportChanges(TableSet):
    """Tables tracking the postings each export added, removed or changed, and the exports already compared."""

    TABLES = {
        "changes": Table(
            "export_name string, posting_id string, change string, changed_fields string, "
            "skills_added string, skills_removed string"
        ),
        "compared": Table("export_name string, earlier_name string"),
        "foreign_files": Table("file_name string"),
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, self.TABLES)

    def rows(self) -> DataFrame:
        """Return one row per export and posting that differs from the previous export."""
        return self.read("changes")

    def compare(self, export_files: DataFrame) -> None:
        """Diff each unprocessed export against its predecessor, if any, and append the changes.

        Files are grouped into exports by the name prefix before the first `/`, and exports are
        sorted in byte order. If a posting appears in several files of an export, the file whose name
        sorts last is used. Fields are compared as strings and skills as sets. Files with an
        unexpected header are recorded in `foreign_files`.
        """
        export_name = substring_index("file_name", "/", 1)
        export_pairs = _pair_consecutive_exports(
            export_files.select(export_name.alias("export_name")).distinct()
        )
        export_pairs = materialize(
            export_pairs.join(self.read("compared"), "export_name", "left_anti")
        )
        if export_pairs.isEmpty():
            return
        sources_df = export_pairs.selectExpr(
            "export_name",
            "stack(2, export_name, true, earlier_name, false) (source, is_later)",
        )
        records = parse_csv_files(export_files, POSTINGS_EXPORT).withColumn(
            "source", export_name
        )
        unrecognized_files = export_files.filter(~has_header(POSTINGS_EXPORT)).select(
            "file_name"
        )
        with self.change() as transaction:
            transaction.append(
                "changes",
                _diff_records(records.join(broadcast_if_small(sources_df), "source")),
            )
            transaction.append(
                "foreign_files", unrecognized_files.subtract(self.read("foreign_files"))
            )
            transaction.append("compared", export_pairs)


def _pair_consecutive_exports(export_names: DataFrame) -> DataFrame:
    ranked_df = with_running_total(export_names, [], ["export_name"], lit(1))
    previous_df = ranked_df.selectExpr(
        "export_name as earlier_name", "before + 1 as before"
    )
    return ranked_df.join(previous_df, "before").select("export_name", "earlier_name")


def _diff_records(records: DataFrame) -> DataFrame:
    skills = sort_array(array_remove(array_distinct(split("skills", r"\|")), ""))
    versions_df = (
        records.filter(isnotnull("posting_id"))
        .fillna("", FIELDS)
        .withColumn("skills", skills)
        .groupBy("export_name", "posting_id")
        .agg(
            max_by(struct(*FIELDS), expr("if(is_later, null, file_name)")).alias("old"),
            max_by(struct(*FIELDS), expr("if(is_later, file_name, null)")).alias("new"),
        )
    )
    old, new = col("old"), col("new")

    def subtract_skills(left: Column, right: Column) -> Column:
        return join_with_pipes(
            array_except(left["skills"], coalesce(right["skills"], array()))
        )

    changed_fields = concat_ws(
        ",", *[when(old[name] != new[name], name) for name in FIELDS]
    )
    return versions_df.filter(~old.eqNullSafe(new)).select(
        "export_name",
        "posting_id",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        nullif(changed_fields, lit("")).alias("changed_fields"),
        subtract_skills(new, old).alias("skills_added"),
        subtract_skills(old, new).alias("skills_removed"),
    )
