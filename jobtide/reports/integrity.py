"""Integrity checks for the store's keys and counters, since Parquet does not enforce constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline_outer,
    isnull,
    lit,
    struct,
    when,
)

from jobtide.functions.windows import global_window

SAMPLE_SIZE = 10
LOGGED_CHECKS = ("malformed_skipped", "actual_api_calls", "pagination_warnings")


def duplicate_keys(postings: DataFrame) -> DataFrame:
    """Return duplicate posting ids with their row counts."""
    return postings.groupBy("posting_id").agg(count("*").alias("cnt")).filter("cnt > 1")


def inverted_salaries(postings: DataFrame) -> DataFrame:
    """Return rows whose minimum salary exceeds their maximum."""
    return postings.filter("salary_min > salary_max").select(
        "posting_id", "salary_min", "salary_max"
    )


def orphan_skills(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return tags that have no matching posting, with their row counts."""
    tag_counts = tags.groupBy("posting_id", "skill").agg(count("*").alias("cnt"))
    return tag_counts.join(
        postings.select("posting_id").distinct().hint("merge"),
        "posting_id",
        "left_anti",
    )


def violation_checks(postings: DataFrame) -> DataFrame:
    """Check for duplicate ids (FAIL) and inverted salary ranges (WARN)."""
    duplicates = _build_violation_check(
        "duplicate_ids", duplicate_keys(postings), "FAIL"
    )
    return duplicates.unionByName(
        _build_violation_check("salary_order", inverted_salaries(postings), "WARN")
    )


def violation_details(postings: DataFrame) -> DataFrame:
    """Expand `violation_checks` to one row per sampled violation, with its row count `cnt` or salary bounds."""

    def build_detailed_check(
        name: str, violations: DataFrame, status: str
    ) -> DataFrame:
        sample = (
            violations.orderBy("posting_id")
            .limit(SAMPLE_SIZE)
            .select(collect_list(struct("*")))
        )
        check = _build_violation_check(name, violations, status)
        return check.withColumn("first", sample.scalar()).select(
            *check.columns, inline_outer("first")
        )

    duplicates = build_detailed_check("duplicate_ids", duplicate_keys(postings), "FAIL")
    return duplicates.unionByName(
        build_detailed_check("salary_order", inverted_salaries(postings), "WARN"), True
    )


def _build_violation_check(name: str, violations: DataFrame, status: str) -> DataFrame:
    sample_ids = (
        violations.select("posting_id").orderBy("posting_id").limit(SAMPLE_SIZE)
    )
    sample = sample_ids.select(
        expr("listagg(posting_id, ',') within group (order by posting_id)")
    )
    observed = col("observed")
    return violations.select(count("*").alias("observed")).select(
        lit(name).alias("check_name"),
        when(observed > 0, status).otherwise("PASS").alias("status"),
        observed,
        sample.scalar().alias("sample"),
        greatest(observed - SAMPLE_SIZE, lit(0)).alias("more"),
    )


def latest_run_checks(run_log: DataFrame) -> DataFrame:
    """Check the latest run for malformed records (WARN) and report its API calls and pagination warnings."""
    latest = run_log.filter(
        col("run_timestamp") == run_log.select(F.max("run_timestamp")).scalar()
    )
    sums = latest.select(*[F.sum(name).alias(name) for name in LOGGED_CHECKS])
    is_info = (col("check_name") != "malformed_skipped") | isnull("observed")
    status = when(is_info, "INFO").when(col("observed") > 0, "WARN").otherwise("PASS")
    return sums.unpivot([], None, "check_name", "observed").select(
        "check_name", status.alias("status"), "observed"
    )


def table_counts(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return a single row with both tables' row counts and the number of distinct skills."""
    counts = tags.select(
        count("*").alias("posting_skills"),
        count_distinct("skill").alias("distinct_skills"),
    )
    return counts.select(postings.select(count("*")).scalar().alias("postings"), "*")


def validation_report(
    postings: DataFrame, tags: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Return one row per check. `passed` is the same in all rows: true unless any status is FAIL."""
    counts = table_counts(postings, tags).withColumn("status", lit("INFO"))
    count_checks = counts.unpivot("status", None, "check_name", "observed")
    checks = _union_by_name(
        [violation_checks(postings), latest_run_checks(run_log), count_checks]
    )
    return checks.withColumn(
        "passed", bool_and(col("status") != "FAIL").over(global_window())
    )


def reconcile_growth(postings: DataFrame, run_log: DataFrame) -> DataFrame:
    """Reconcile the store's row counts before and after each run with the logged inserts."""
    stored = postings.select(
        col("pulled_at").alias("run_timestamp"), lit(True).alias("stored")
    )
    runs = (
        stored.unionByName(
            run_log.select("run_timestamp", "new_inserts"), allowMissingColumns=True
        )
        .groupBy("run_timestamp")
        .agg(
            count("stored").alias("rows_added"),
            F.sum("new_inserts").alias("logged_inserts"),
        )
        .withColumn(
            "rows_after", F.sum("rows_added").over(global_window("run_timestamp"))
        )
    )
    return runs.selectExpr(
        "run_timestamp",
        "rows_after - rows_added as rows_before",
        "rows_added",
        "rows_after",
        "logged_inserts",
        "logged_inserts <=> rows_added as matches",
    )


def rows_per_posting(**tables: DataFrame) -> DataFrame:
    """Count rows per posting id across `tables`, with one count column per table."""
    labeled_dfs = [
        table.select("posting_id", lit(name).alias("table"))
        for name, table in tables.items()
    ]
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    return _union_by_name(labeled_dfs).groupBy("posting_id").agg(*counts)


def lost_rows(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return postings that have fewer rows in a table's `after` snapshot than in `before`."""
    counts = rows_per_posting(rows_before=before, rows_after=after)
    return counts.filter("rows_after < rows_before").select(
        lit(table_name).alias("table_name"), "*"
    )


def run_contents(
    postings: DataFrame, tags: DataFrame, run_log: DataFrame, archived: DataFrame
) -> DataFrame:
    """Count each run's records in each table and the archive, to audit a load after a restart."""
    tag_counts = tags.groupBy("posting_id").agg(count("*").alias("tag_rows"))
    count_dfs = [
        postings.join(tag_counts, "posting_id", "left").selectExpr(
            "pulled_at", "1 as posting_rows", "tag_rows"
        ),
        archived.selectExpr("pulled_at", "array_size(results) as archived_results"),
        run_log.selectExpr(
            "run_timestamp as pulled_at",
            "1 as log_rows",
            "new_inserts as logged_inserts",
        ),
    ]
    combined = _union_by_name(count_dfs)
    return (
        combined.groupBy("pulled_at")
        .agg(*[F.sum(name).alias(name) for name in combined.columns[1:]])
        .fillna(0)
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
