"""Tests for physical plan properties that matter at scale."""

import re

import pytest

from jobtide.config import SKILLS
from jobtide.operators.bounded import filter_by_keys
from jobtide.operators.dedup import RESULT_ORDER, select_first_new_rows
from jobtide.operators.records import deduplicate_results, get_valid_results
from jobtide.operators.runs import is_in_runs
from jobtide.operators.tagging import find_new_tags, match_tags
from jobtide.queries import ingest, market, results, store
from jobtide.reports.coverage import count_shared_postings
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table, read_tables
from jobtide.workspace import materialize
from tests.support import day, get_physical_plan, collect_sorted_tuples


def get_scanned_columns(df):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", get_physical_plan(df))
    ]


def get_plan_shuffles(node):
    """Return the schema and row count of each shuffle in an executed physical plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return get_plan_shuffles(
            node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
        )
    shuffles = [
        shuffle
        for i in range(node.children().size())
        for shuffle in get_plan_shuffles(node.children().apply(i))
    ]
    if name == "Exchange":
        shuffles.append(
            (
                node.schema().simpleString(),
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
        )
    return shuffles


def get_executed_shuffles(df):
    df.collect()
    return get_plan_shuffles(df._jdf.queryExecution().executedPlan())


def test_reports_prune_unused_columns(spark, sample_dir):
    counts_df = market.skill_counts(spark, sample_dir)
    assert get_scanned_columns(counts_df) == [
        ["posting_id", "title_bucket"],
        ["posting_id", "skill"],
    ]
    assert get_scanned_columns(market.top_companies(spark, sample_dir)) == [
        ["posting_id", "company"]
    ]
    assert (
        "description"
        not in get_scanned_columns(store.postings_flat(spark, sample_dir))[0]
    )


def test_small_batch_does_not_shuffle_history_or_text_columns(
    spark, sample_dir, many_tasks, tmp_path
):
    raw_df, stored_df = read_tables(spark, sample_dir, "raw_results", "postings")
    batch_df = materialize(raw_df.orderBy("result_id").limit(40))
    keys_df = materialize(
        get_valid_results(batch_df).select("posting_id", *RESULT_ORDER)
    )
    new_rows_df = select_first_new_rows(batch_df, keys_df, stored_df, RESULT_ORDER)
    assert get_scanned_columns(new_rows_df) == [
        ["posting_id"]
    ] and "partial_min_by" in get_physical_plan(new_rows_df)
    shuffles = get_executed_shuffles(new_rows_df)
    assert shuffles and all(
        row_count <= 40 and not re.search("payload|description", schema)
        for schema, row_count in shuffles
    )

    added_df = materialize(stored_df.orderBy("posting_id").limit(10))
    orphans_df = Store.create(spark, tmp_path, sample_dir).possible_orphans(added_df)
    assert max(
        row_count
        for _, row_count in get_executed_shuffles(
            find_new_tags(match_tags(added_df, SKILLS), orphans_df)
        )
    ) <= 10 * len(SKILLS)


def test_batch_too_large_to_broadcast_selects_same_rows(
    spark, sample_dir, many_tasks, monkeypatch
):
    raw_df, stored_df = read_tables(spark, sample_dir, "raw_results", "postings")
    keys_df = materialize(get_valid_results(raw_df).select("posting_id", *RESULT_ORDER))
    expected = collect_sorted_tuples(
        select_first_new_rows(raw_df, keys_df, stored_df, RESULT_ORDER)
    )
    monkeypatch.setattr("jobtide.operators.bounded.BROADCAST_ROWS", 5)
    new_rows_df = select_first_new_rows(raw_df, keys_df, stored_df, RESULT_ORDER)
    assert (
        "Broadcast" not in get_physical_plan(new_rows_df)
        and collect_sorted_tuples(new_rows_df) == expected
    )


def test_large_batch_prefilters_history_before_shuffle(spark, many_tasks, monkeypatch):
    monkeypatch.setattr("jobtide.operators.bounded.BROADCAST_ROWS", 5)
    history_df, batch_df = (
        spark.range(0, 200_000, step).selectExpr("string(id) as posting_id")
        for step in (1, 100)
    )
    matched_df = filter_by_keys(history_df, batch_df)
    assert (
        max(row_count for _, row_count in get_executed_shuffles(matched_df)) < 4_000
        and matched_df.count() == 2_000
    )


def test_deduplication_shuffles_only_payloads_of_duplicate_results(
    spark, sample_dir, many_tasks
):
    raw_df = read_table(spark, sample_dir, "raw_results")
    duplicate_count = raw_df.count() - raw_df.select("result_id").distinct().count()
    shuffled_counts = [
        row_count
        for schema, row_count in get_executed_shuffles(deduplicate_results(raw_df))
        if "string" in schema
    ]
    assert 0 < sum(shuffled_counts) <= 2 * duplicate_count


@pytest.mark.parametrize("filter_words", [1, 20, 2_000_000])
def test_removes_duplicates_regardless_of_filter_saturation(
    spark, many_tasks, monkeypatch, filter_words
):
    monkeypatch.setattr("jobtide.operators.bounded.FILTER_WORDS", filter_words)
    raw_df = spark.range(1_300).selectExpr(
        "nullif(id % 1000, 0) as result_id", "string(id % 1000) as payload"
    )
    assert sorted(
        int(row.payload) for row in deduplicate_results(raw_df).collect()
    ) == list(range(1_000))


def test_run_filter_is_pushed_down_to_scan(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "search_pages").filter(
        is_in_runs("pulled_at", [day(0), day(7)])
    )
    assert "PushedFilters: [In(pulled_at" in get_physical_plan(pages_df)


@pytest.mark.parametrize(
    "query",
    [ingest.pagination_audit, results.posting_lifetimes, store.snippet_truncation],
)
def test_aggregations_do_not_shuffle_text_columns(spark, sample_dir, query):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(query(spark, sample_dir))
    )
    assert shuffle_inputs and not any(
        re.search("body|payload|description", columns) for columns in shuffle_inputs
    )


def test_cities_per_posting_are_limited_before_shuffle_to_avoid_skew(spark, sample_dir):
    plan = get_physical_plan(
        count_shared_postings(read_table(spark, sample_dir, "raw_results"))
    )
    assert "row_number(), 4, Partial" in plan


def test_payload_is_parsed_once(spark, sample_dir):
    for query in (
        results.parse_postings,
        results.extract_skills,
        results.listing_survival,
    ):
        assert get_physical_plan(query(spark, sample_dir)).count("from_json(") == 1


def test_each_pattern_is_evaluated_once_without_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        match_tags(read_table(spark, sample_dir, "postings"), SKILLS)
    )
    assert (
        plan.count("RLIKE(") == len(SKILLS)
        and plan.count("upper(") == 1
        and "EvalPython" not in plan
    )
