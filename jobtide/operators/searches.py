"""Group landed pages into searches and resolve their required pages, failures and results.

A search is one title and one city in one run. It requires page 1 plus any further pages implied by
that page's reported count, up to the page limit. The search fails if any required page is invalid.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    array_size,
    ceil,
    col,
    collect_set,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from jobtide.config import CITIES, CURRENCY, TITLES, PaginationConfig
from jobtide.operators.pages import SEARCH_KEY, with_page_status, extract_payloads
from jobtide.operators.ranks import with_running_total
from jobtide.operators.records import parse_results
from jobtide.operators.runs import is_in_runs, runs_to_array, with_run_no

FETCH_ORDER = ("run_no", "title_ord", "city_ord", "position")


@dataclass(frozen=True)
class SearchPlan:
    """The searches performed by every run: each of `titles`, in order, in each of `cities`.

    `cities` has the columns `city_query` and `city_ord`, and may be of any size.
    """

    titles: Sequence[str]
    cities: DataFrame
    paging: PaginationConfig = PaginationConfig()
    currency: str = CURRENCY

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        titles: Sequence[str] = TITLES,
        cities: Sequence[str] = CITIES,
        paging: PaginationConfig = PaginationConfig(),
    ) -> "SearchPlan":
        """Build a plan from lists of titles and cities in fetch order."""
        if len(set(titles)) < len(titles) or len(set(cities)) < len(cities):
            raise ValueError("A title or city is listed twice")
        exploded_cities = posexplode(lit(list(cities)).cast("array<string>")).alias(
            "place", "city_query"
        )
        cities_df = spark.range(0, 1, 1, 1).select(exploded_cities)
        return cls(
            titles,
            cities_df.selectExpr("city_query", "bigint(place) as city_ord"),
            paging,
        )

    def cells(self) -> DataFrame:
        """Return one row per title and city combination."""
        exploded_titles = posexplode(lit(list(self.titles)).cast("array<string>"))
        return self.cities.select(
            "*", exploded_titles.alias("title_ord", "title_bucket")
        )

    def numbered_cells(self) -> DataFrame:
        """Return each title and city combination with `search_ord`, its zero-based index in fetch order."""
        combinations_df = replace(
            self, cities=with_running_total(self.cities, [], ["city_ord"], lit(1))
        ).cells()
        search_index = col("title_ord") * col("total") + col("before")
        return combinations_df.select(
            "title_bucket", "city_query", search_index.alias("search_ord")
        )


def required_page_count(reported_total: Column, paging: PaginationConfig) -> Column:
    """Return the number of pages required for the first page's `reported_total`, or 1 if it is null."""
    return least(
        greatest(ceil(reported_total / paging.page_size), lit(1)), lit(paging.max_pages)
    ).cast("int")


def resolve_searches(
    pages: DataFrame,
    plan: SearchPlan,
    runs: Sequence[datetime],
    with_results: bool = True,
) -> DataFrame:
    """Return one row per planned search in `runs`, including searches with no landed pages.

    `failure` holds the `page`, `status` and `reason` of the first invalid or missing required page.
    A successful search instead has `reported_total`, `calls`, `cap_hit`, `results` (JSON strings in
    fetch order) and `fetched` (the number of results).

    A single shuffle collects at most `max_pages` pages per search, and all later steps operate
    within that row. If `with_results` is false, page bodies are not shuffled.
    """
    outcome_cols = {
        "reported_total": col("reported_total"),
        "calls": array_size("pages"),
        "cap_hit": col("reported_total") > plan.paging.max_results,
        "fetched": aggregate(
            "pages.result_count", lit(0).cast("bigint"), lambda acc, count: acc + count
        ),
    }
    if with_results:
        outcome_cols["results"] = extract_payloads("pages")
    first_failure = get(array_compact(transform("pages", _page_failure)), 0)
    searches = _collect_required_pages(pages, plan, runs, with_results).withColumn(
        "failure", first_failure
    )
    success_cols = [
        when(isnull("failure"), value).alias(name)
        for name, value in outcome_cols.items()
    ]
    return searches.select(
        *SEARCH_KEY, "title_ord", "city_ord", "failure", *success_cols
    )


def _collect_required_pages(
    pages: DataFrame, plan: SearchPlan, runs: Sequence[datetime], with_bodies: bool
) -> DataFrame:
    """Return each planned search with its `reported_total` and required `pages`. Missing pages are null."""
    attempt_cols = ["page", "fault", "status", "reported_count", "result_count"]
    if with_bodies:
        attempt_cols += ["only_objects", "body"]
    attempts_df = (
        with_page_status(
            pages.filter(
                col("page").between(1, plan.paging.max_pages)
                & is_in_runs("pulled_at", runs)
            )
        )
        .groupBy(*SEARCH_KEY)
        .agg(collect_set(struct(*attempt_cols)).alias("attempts"))
    )
    # A page may have been retried. A successful attempt has a null `fault`, so it sorts first.
    best_attempts = transform(
        sequence(lit(1), lit(plan.paging.max_pages)),
        lambda page_number: array_min(
            F.filter("attempts", lambda attempt: attempt["page"] == page_number)
        ),
    )
    reported_total = col("pages")[0]["reported_count"]
    return (
        plan.cells()
        .withColumn("pulled_at", explode(runs_to_array(runs)))
        # Broadcasting the pages would limit parallelism to the few tasks that read the cities.
        .join(attempts_df.hint("merge"), list(SEARCH_KEY), "left")
        .withColumn("pages", best_attempts)
        .withColumns(
            {
                "reported_total": reported_total,
                "pages": F.slice(
                    "pages", 1, required_page_count(reported_total, plan.paging)
                ),
            }
        )
    )


def _page_failure(page: Column, place: Column) -> Column:
    """Return failure details for the page at zero-based index `place`, or null if the page is valid."""
    reason = when(page.isNull(), "absent").otherwise(page["fault"])
    failure = struct(
        (place + 1).alias("page"),
        page["status"].alias("status"),
        reason.alias("reason"),
    )
    return when(reason.isNotNull(), failure)


def explode_search_results(searches: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Explode `searches` into one row per result, with its `payload` and the `FETCH_ORDER` columns.

    A search without results keeps one row with a null `position`, so that it can be counted.
    """
    results = with_run_no(searches, runs).select(
        "*", posexplode_outer("results").alias("position", "payload")
    )
    return results.drop("results", "failure")


def classify_results(results: DataFrame) -> DataFrame:
    """Add a `posting_id` or rejection `reason` to the output of `explode_search_results`.

    Only rejected results keep their `payload`.
    """
    parsed_df = parse_results(results, fields=()).drop("title", "currency")
    return parsed_df.withColumns(
        {
            "reason": when(isnotnull("position"), col("reason")),
            "payload": when(isnotnull("reason"), col("payload")),
        }
    )
