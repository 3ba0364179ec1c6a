"""Parse landed pages. A page is valid if its HTTP status is below 400 and its body is a JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from jobtide.functions.json import (
    array_elements_sql,
    evaluate_once,
    json_type,
    parse_json,
)
from jobtide.functions.times import run_id

SEARCH_KEY = ("pulled_at", "title_bucket", "city_query")
PAGE_KEY = (*SEARCH_KEY, "page")

_FIRST_ERROR_STATUS = 400


def with_page_status(pages: DataFrame) -> DataFrame:
    """Add page-level status columns without parsing the fields of individual results.

    `fault` is no_response, http_error or bad_body, or null for a valid page. `reported_count` and
    `result_count` default to 0 unless a valid page provides them. `only_objects` indicates whether
    all results are JSON objects.
    """
    is_http_success = col("status") < _FIRST_ERROR_STATUS
    parsed_body = when(
        is_http_success,
        parse_json("body", "struct<count:bigint,results:array<struct<>>>"),
    )
    request_error = when(isnull("status"), "no_response").when(
        ~is_http_success, "http_error"
    )
    status_cols = {
        "fault": request_error.when(isnull("_content"), "bad_body"),
        "reported_count": coalesce("_content.count", lit(0)),
        "result_count": coalesce(array_size("_content.results"), lit(0)),
        "only_objects": forall("_content.results", isnotnull),
    }
    return (
        pages.withColumn("_content", evaluate_once(parsed_body))
        .withColumns(status_cols)
        .drop("_content")
    )


def extract_payloads(
    pages_sql: str = "array(struct(body, result_count, only_objects))",
) -> Column:
    """Extract results as an array of JSON strings.

    `pages_sql` evaluates to an array of structs with `body`, `result_count` and `only_objects`
    fields. It defaults to the current row's page.
    """
    results_sql = array_elements_sql("_page.body", "results", "_page.only_objects")
    return expr(
        f"flatten(transform({pages_sql}, _page -> if(_page.result_count = 0, array(), {results_sql})))"
    )


def explode_page_results(pages: DataFrame) -> DataFrame:
    """Explode all valid pages, required or not, into one row per result with its run, search and position."""
    return (
        with_page_status(pages)
        .filter(isnull("fault"))
        .dropDuplicates(list(PAGE_KEY))
        .withColumn("run_id", run_id("pulled_at"))
        .select("*", posexplode(extract_payloads()).alias("pos", "record"))
        .withColumn("title", from_json("record", "title variant")["title"])
        .withColumn(
            "title", when(json_type("title") == "string", col("title").cast("string"))
        )
        .select(*PAGE_KEY, "pos", "run_id", "reported_count", "record", "title")
    )
