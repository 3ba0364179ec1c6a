"""Reports on search failures, pagination and API usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from jobtide.config import PaginationConfig
from jobtide.functions.times import utc_date
from jobtide.operators.dedup import exclude_stored_postings
from jobtide.operators.pages import (
    PAGE_KEY,
    SEARCH_KEY,
    with_page_status,
    extract_payloads,
)
from jobtide.operators.records import parse_results
from jobtide.operators.runs import list_runs
from jobtide.operators.searches import SearchPlan, required_page_count, resolve_searches
from jobtide.operators.skew import join_skewed
from jobtide.workspace import materialize


def _resolve_search_outcomes(pages: DataFrame, plan: SearchPlan) -> DataFrame:
    return resolve_searches(pages, plan, list_runs(pages), with_results=False)


def failed_searches(pages: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return the searches to retry, with their position in the search grid and first failed page."""
    return (
        _resolve_search_outcomes(pages, plan)
        .filter(isnotnull("failure"))
        .join(plan.numbered_cells(), ["title_bucket", "city_query"])
        .selectExpr(
            *SEARCH_KEY,
            "search_ord",
            "failure.page as failed_page",
            "failure.status",
            "failure.reason"
        )
    )


def pagination_audit(pages: DataFrame, plan: SearchPlan) -> DataFrame:
    """Report the results fetched, API calls and results cut off by the page cap for each successful search."""
    unfetched_count = greatest(col("reported_total") - col("fetched"), lit(0))
    successful = (
        _resolve_search_outcomes(pages, plan)
        .filter(isnull("failure"))
        .withColumn("left_behind", unfetched_count)
    )
    return successful.select(
        *SEARCH_KEY, "reported_total", "fetched", "calls", "cap_hit", "left_behind"
    )


def missed_by_page(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the postings missed on each page that was not loaded. `pages` must be distinct.

    Each row has the page's `good` flag, its `result_count`, and `missed_postings`: the number of
    distinct ids among its valid records that are not in `stored`.
    """
    summary_cols = isnull("fault").alias("good"), col("result_count").cast(
        "bigint"
    ).alias("result_count")
    page = struct(*PAGE_KEY, "landed_at", *summary_cols)
    results = with_page_status(pages).select(
        page.alias("late"), explode_outer(extract_payloads()).alias("payload")
    )
    ids = materialize(
        parse_results(results, fields=()).select("late", "posting_id").distinct()
    )
    missing_ids = exclude_stored_postings(
        ids.select("posting_id").distinct(), stored
    ).withColumn("lacking", lit(True))
    flagged = join_skewed(ids, missing_ids, ["posting_id"], ["late"], "left")
    return (
        flagged.groupBy("late")
        .agg(count("lacking").alias("missed_postings"))
        .select("late.*", "missed_postings")
    )


def page_usage(pages: DataFrame, plan: SearchPlan) -> DataFrame:
    """Classify each landed page as used, not_needed, search_failed or outside_grid."""
    landed = materialize(
        with_page_status(pages)
        .groupBy(*PAGE_KEY)
        .agg(
            bool_or(isnull("fault")).alias("good"),
            F.max("reported_count").alias("count"),
        )
    )
    searches = (
        landed.filter(col("page").between(1, plan.paging.max_pages) & col("good"))
        .groupBy(*SEARCH_KEY)
        .agg(
            expr("max(if(page = 1, count, null))").alias("total"),
            collect_list("page").alias("good_pages"),
        )
    )
    required_pages = sequence(lit(1), required_page_count(col("total"), plan.paging))
    usage = (
        when(isnull("city_ord"), "outside_grid")
        .when(~array_contains(required_pages, col("page")), "not_needed")
        .when(array_size(array_except(required_pages, "good_pages")) == 0, "used")
        .otherwise("search_failed")
    )
    pages_with_plan = join_skewed(
        landed, plan.cells(), ["title_bucket", "city_query"], PAGE_KEY, "left"
    )
    return join_skewed(pages_with_plan, searches, SEARCH_KEY, ["page"], "left").select(
        *PAGE_KEY, usage.alias("usage")
    )


def monthly_call_usage(
    run_log: DataFrame, paging: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Report monthly API calls, the maximum allowed by the page cap, and new postings per call."""
    searches = F.sum("combinations_queried")
    calls = F.sum("actual_api_calls")
    return run_log.groupBy(
        trunc(utc_date("run_timestamp"), "month").alias("month_start")
    ).agg(
        count_distinct("run_timestamp").alias("runs"),
        searches.alias("searches"),
        calls.alias("calls"),
        (searches * paging.max_pages).alias("max_calls"),
        try_divide(F.sum("new_inserts"), calls).alias("new_per_call"),
    )
