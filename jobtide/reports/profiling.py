"""Profiling reports on the completeness, freshness and schema drift of fetched data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    from_json,
    ifnull,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    size,
    to_json,
    transform_values,
    try_divide,
    when,
)

from jobtide.functions.json import parse_json_fields, json_type
from jobtide.functions.times import HOUR_MICROS, micros_between, parse_zoned_timestamp
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.ranks import quantile, compute_value_ranks
from jobtide.operators.skew import repartition_small_scan
from jobtide.operators.tagging import with_tags

OPTIONAL_TEXT_COLUMNS = (
    "company",
    "location",
    "category",
    "contract_type",
    "created_date",
    "description",
    "redirect_url",
)
OPTIONAL_NUMERIC_COLUMNS = ("salary_min", "salary_max")


def schema_drift(results: DataFrame) -> DataFrame:
    """Report each run's top-level fields by JSON type, with their share of records and whether they are new."""
    # There are few distinct record schemas, so aggregate by schema before exploding the fields.
    record_schema = to_json(
        transform_values(
            parse_json_fields("payload"), lambda _, value: json_type(value)
        )
    )
    schema_counts = (
        repartition_small_scan(results)
        .select("result_id", "pulled_at", record_schema.alias("shape"))
        .distinct()
        .groupBy("pulled_at", "shape")
        .agg(count("shape").alias("records"))
    )
    field = posexplode_outer(from_json("shape", "map<string,string>")).alias(
        "place", "field_name", "json_type"
    )
    # Each schema has exactly one row at position 0 (null if it has no fields), so `objects` counts each record once.
    field_counts = (
        schema_counts.select("pulled_at", "records", field)
        .groupBy("pulled_at", "field_name", "json_type")
        .agg(
            F.sum("records").alias("records"),
            expr("sum(if(place > 0, 0, records))").alias("objects"),
        )
    )
    first_run = F.min("pulled_at").over(Window.partitionBy("field_name", "json_type"))
    return (
        field_counts.withColumn(
            "share",
            try_divide(
                "records", F.sum("objects").over(Window.partitionBy("pulled_at"))
            ),
        )
        .withColumn("is_new", col("pulled_at") == first_run)
        .filter(isnotnull("field_name"))
        .drop("objects")
    )


def completeness(postings: DataFrame) -> DataFrame:
    """Count nulls, empty strings and distinct values for each run and optional column."""
    # Adding zero normalises -0.0 to 0.0; the two would otherwise cast to different strings.
    numeric_cols = [
        (col(name) + 0.0).cast("string").alias(name)
        for name in OPTIONAL_NUMERIC_COLUMNS
    ]
    # Long strings are only compared for equality, so hash them to reduce shuffle size.
    text_cols = [
        expr(f"if(octet_length({name}) < 64, {name}, sha2({name}, 256)) as {name}")
        for name in OPTIONAL_TEXT_COLUMNS
    ]
    value_counts = (
        deduplicate_postings(
            postings.select("posting_id", "pulled_at", *text_cols, *numeric_cols)
        )
        .drop("posting_id")
        .unpivot("pulled_at", None, "column_name", "value")
        .groupBy("pulled_at", "column_name", "value")
        .agg(count("*").alias("copies"))
    )
    return value_counts.groupBy("pulled_at", "column_name").agg(
        F.sum("copies").alias("posting_count"),
        expr("sum(if(value is null, copies, 0))").alias("null_count"),
        expr("sum(if(value = '', copies, 0))").alias("empty_count"),
        expr("sum(if(value != '', copies, 0)) / sum(copies)").alias("filled_share"),
        count("value").alias("distinct_values"),
    )


def discovery_lag(postings: DataFrame) -> DataFrame:
    """Summarise, per city, the lag in hours between a posting's creation and the run that first fetched it."""
    lag = (
        micros_between(parse_zoned_timestamp(col("created_date")), "pulled_at")
        / HOUR_MICROS
    )
    lags = deduplicate_postings(postings).select("city_query", lag.alias("lag"))
    ranks = compute_value_ranks(
        lags.withColumn("future", col("lag") < 0),
        ["city_query", "future"],
        expr("if(future, null, lag)"),
    )
    return ranks.groupBy("city_query").agg(
        F.sum("copies").alias("posting_count"),
        expr("sum(if(future is null, copies, 0))").alias("unusable"),
        expr("sum(if(future, copies, 0))").alias("future"),
        quantile(0.5).alias("median_hours"),
        quantile(0.9).alias("p90_hours"),
    )


def snippet_truncation(postings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compare tag counts per role for postings with complete, truncated and missing descriptions."""
    char_count = ifnull(length("description"), lit(0))
    snippet_status = (
        when(char_count == 0, "missing")
        .when(col("description").endswith("\N{HORIZONTAL ELLIPSIS}"), "cut")
        .otherwise("whole")
    )
    classified = postings.select(
        "posting_id",
        "title_bucket",
        snippet_status.alias("snippet"),
        char_count.alias("chars"),
    )
    return (
        with_tags(classified, tags)
        .groupBy("title_bucket", "snippet")
        .agg(
            count("*").alias("posting_count"),
            count_if(size("skills") > 0).alias("tagged_count"),
            avg(size("skills")).alias("mean_tags"),
            avg("chars").alias("mean_chars"),
        )
    )
