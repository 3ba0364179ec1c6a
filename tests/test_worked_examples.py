"""Test report queries on small tables against hand-calculated results, focusing on edge cases."""

from datetime import date, timedelta

import pytest
from pytest import approx

from jobtide.queries.catalog import get_all_queries
from tests.support import (
    BUSINESS,
    DATA,
    day,
    page,
    posting,
    record,
    result,
    tags,
    collect_sorted_tuples,
    write_tables,
)

SEARCH_GRID = {
    "search_titles": [
        {"title_bucket": BUSINESS, "title_ord": 7},
        {"title_bucket": DATA, "title_ord": 3},
    ],
    "search_cities": [
        {"city_query": "Delhi", "city_ord": 50},
        {"city_query": "Pune", "city_ord": 9},
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects its sorted rows."""
    return lambda name, **tables: collect_sorted_tuples(
        get_all_queries()[name](spark, write_tables(tmp_path / name, **tables))
    )


def get_week_start(week_offset):
    return date(2025, 1, 6) + timedelta(weeks=week_offset)


def make_run_log_row(run, **counters):
    return {"run_timestamp": day(run), **counters}


def test_search_grid_orders_by_title_then_city(run):
    expected = [
        (BUSINESS, "Delhi", 3),
        (BUSINESS, "Pune", 2),
        (DATA, "Delhi", 1),
        (DATA, "Pune", 0),
    ]
    assert run("search_grid", **SEARCH_GRID) == expected


def test_page_usage_at_page_size_boundary(run):
    pages = [
        page([], count=50),
        page([], page=2),
        page([], city="Pune", count=51),
        page([], city="Goa"),
    ]
    assert [
        row[2:] for row in run("page_usage", search_pages=pages, **SEARCH_GRID)
    ] == [
        ("Delhi", 1, "used"),
        ("Delhi", 2, "not_needed"),
        ("Goa", 1, "outside_grid"),
        ("Pune", 1, "search_failed"),
    ]


def test_api_calls_are_aggregated_by_month(run):
    counters = {"combinations_queried": 10, "actual_api_calls": 19, "new_inserts": 38}
    log = [make_run_log_row(run_day, **counters) for run_day in (0, 0, 25.9)] + [
        make_run_log_row(26, **counters | {"actual_api_calls": 0})
    ]
    expected = [
        (date(2025, 1, 1), 2, 30, 57, 60, 2.0),
        (date(2025, 2, 1), 1, 10, 0, 20, None),
    ]
    assert run("monthly_call_usage", run_log=log) == expected


def test_reconciliation_handles_unlogged_load_full_overlap_and_duplicate_row(run):
    postings = [
        *map(posting, range(905)),
        posting("new", 14),
        *[posting("twice", 21)] * 2,
    ]
    log = [
        make_run_log_row(7, new_inserts=0),
        make_run_log_row(14, new_inserts=1),
        make_run_log_row(14, new_inserts=0),
        make_run_log_row(21, new_inserts=1),
    ]
    assert run("dedup_reconciliation", postings=postings, run_log=log) == [
        (day(0), 0, 905, 905, None, False),
        (day(7), 905, 0, 905, 0, True),
        (day(14), 905, 1, 906, 1, True),
        (day(21), 906, 2, 908, 1, False),
    ]


def test_offender_samples_include_duplicate_counts_and_salaries(run):
    postings = [
        *[posting(1)] * 3,
        posting(2, salary_min=9, salary_max=8),
        posting(3, pay=5),
    ]
    assert run("offender_samples", postings=postings) == [
        ("duplicate_ids", "FAIL", 1, "1", 0, "1", 3, None, None),
        ("salary_order", "WARN", 1, "2", 0, "2", None, 9.0, 8.0),
    ]


def test_dashboard_counts_deduplicate_rows(run):
    tables = {
        "postings": [
            posting(1),
            posting(1),
            posting(2),
            posting(3),
            posting(4, title_bucket=BUSINESS),
        ],
        "posting_skills": tags({1: ["SQL", "SQL"], "gone": ["SQL", "R"]}),
    }
    assert run("skill_demand", **tables) == [("R", 1), ("SQL", 2)]
    assert run("postings_by_bucket", **tables) == [(BUSINESS, 1, 0.25), (DATA, 3, 0.75)]


def test_top_companies_breaks_ties_by_byte_order_and_limits_to_ten(run):
    postings = [
        posting(posting_id, company=name)
        for posting_id, name in enumerate([*"zzabcdefghiZ", "", None, None, None])
    ]
    ranked = sorted(run("top_companies", postings=postings), key=lambda row: row[2])
    assert ranked == [("z", 2, 1), ("", 1, 2), *zip("Zabcdefg", [1] * 8, range(3, 11))]


def test_quartiles_interpolate_and_skip_nulls(run):
    postings = [
        posting(posting_id, salary_min=salary)
        for posting_id, salary in enumerate([0, 10, 10, 60, None])
    ]
    measures = [
        ("salary_max", 5, 0, *[None] * 6),
        ("salary_min", 5, 4, 0.0, 7.5, 10.0, 22.5, 60.0, 20.0),
    ]
    assert run("salary_by_city", postings=postings) == [
        ("Delhi", *row) for row in measures
    ]
    assert run("salary_by_city_role", postings=postings) == [
        ("Delhi", DATA, *row) for row in measures
    ]


def test_weekly_trends_handle_empty_week_and_are_ready_after_four_runs(run):
    tables = {
        "postings": [
            posting(1, pay=10),
            posting(2, 6.9, pay=20),
            posting(3, 14, salary_min=40),
        ],
        "posting_skills": tags({1: ["SQL"], 2: ["SQL"], 3: ["SQL"]}),
        "run_log": [
            make_run_log_row(0),
            make_run_log_row(0),
            make_run_log_row(3),
            make_run_log_row(6.9),
            make_run_log_row(14),
        ],
    }
    assert run("weekly_skill_trend", **tables) == [
        (get_week_start(0), "SQL", 2, None, False),
        (get_week_start(1), "SQL", 0, -2, False),
        (get_week_start(2), "SQL", 1, 1, True),
    ]
    assert run("weekly_salary_trend", **tables) == [
        (get_week_start(0), "Delhi", DATA, 2, 15.0, 15.0, None, None, False),
        (get_week_start(2), "Delhi", DATA, 1, 40.0, None, 25.0, None, True),
    ]


def test_recent_window_excludes_postings_exactly_28_days_old(run):
    postings = [posting(1), posting(2), posting(3, 0.001), posting(4, 28)]
    skills = tags({1: ["SAP", "R"], 2: ["SAP"], 3: ["dbt", "R"], 4: ["dbt"]})
    assert run("rising_skills", postings=postings, posting_skills=skills) == [
        ("R", 1, 1, 0.5, 0.5, 0.0, "steady"),
        ("SAP", 0, 2, 0.0, 1.0, -2.0, "falling"),
        ("dbt", 2, 0, 1.0, 0.0, 2.0, "rising"),
    ]


def test_forecast_skips_unobserved_weeks_and_caps_share_at_one(run):
    weeks = [0, 1, 2, 4]
    postings = [posting(f"{week}-{i}", 7 * week) for week in weeks for i in range(6)]
    skills = tags({f"{week}-{i}": ["R"] for week in weeks for i in range(week)})
    expected = [
        ("R", get_week_start(week), approx(share), 4)
        for week, share in [(5, 5 / 6), (6, 1), (7, 1), (8, 1)]
    ]
    assert (
        run("skill_demand_forecast", postings=postings, posting_skills=skills)
        == expected
    )


def test_churn_and_survival_handle_reappearing_posting(run):
    observations = [
        (0, "a"),
        (0, "b"),
        (0, "c"),
        (0, "d"),
        (7, "a"),
        (7, "a"),
        (7, "d"),
        (14, "a"),
        (14, "b"),
        (14, "e"),
    ]
    results = [
        result(i, record(posting_id), run_day)
        for i, (run_day, posting_id) in enumerate(observations)
    ]
    expected_churn = [
        (day(0), 4, 4, 0, 0, 0),
        (day(7), 2, 0, 2, 0, 2),
        (day(14), 3, 1, 1, 1, 1),
    ]
    assert run("run_churn", raw_results=results) == expected_churn
    assert run("listing_survival", raw_results=results) == [
        (DATA, 1, 5, 1, approx(0.8)),
        (DATA, 2, 3, 1, approx(8 / 15)),
        (DATA, 3, 2, 0, approx(8 / 15)),
    ]


def test_salary_premium_compares_medians_of_valid_salaries(run):
    postings = [
        posting(posting_id, pay=pay) for posting_id, pay in enumerate([20, 40, 10, 0])
    ]
    skills = tags({0: ["R", "SQL"], 1: ["R", "SQL"], 2: ["SQL"], 3: ["R"]})
    expected = [
        (DATA, "R", 2, 30.0, 1, 10.0, 3.0),
        (DATA, "SQL", 3, 20.0, 0, None, None),
    ]
    assert (
        run("skill_salary_premium", postings=postings, posting_skills=skills)
        == expected
    )


def test_cube_counts_posting_with_multiple_tags_once(run):
    postings = [
        posting(1, pay=10, company="A"),
        posting(2, pay=30, company="A", city_query="Pune"),
    ]
    rows = run(
        "dashboard_cube", postings=postings, posting_skills=tags({1: ["R", "SQL"]})
    )
    assert len(rows) == 14
    assert rows[-3:] == [
        (6, "(all)", "(all)", "R", 1, 1, 10.0, 10.0),
        (6, "(all)", "(all)", "SQL", 1, 1, 10.0, 10.0),
        (7, "(all)", "(all)", "(all)", 2, 1, 20.0, 20.0),
    ]


def test_repost_after_exactly_30_days_continues_chain(run):
    postings = [posting(10, company="A"), posting(9, company="A", title="ANALYST")]
    postings += [posting(3, 30, company="A"), posting(4, 60.001, company="A")]
    postings += [posting(5, company=""), posting(6, company="")]
    assert run("repost_chains", postings=postings) == [
        ("10", "A", "Delhi", "analyst", day(0), day(30), 3)
    ]


def test_dictionary_check_counts_matched_missing_and_unmatched_tags(run):
    dictionary = [
        {"skill": name, "pattern": rf"\b{name}\b", "skill_ord": n}
        for n, name in enumerate(["SQL", "no"])
    ]
    postings = [posting(1, title="sql")] * 2 + [
        posting(2, description="SQL"),
        posting(3, title="MySQL"),
    ]
    skills = tags({1: ["SQL", "Cobol"], 3: ["SQL"], "gone": ["R"]})
    rows = run(
        "dictionary_check",
        postings=postings,
        posting_skills=skills,
        skill_dictionary=dictionary,
    )
    assert rows == [
        ("Cobol", False, 0, 0, 1),
        ("SQL", True, 1, 1, 1),
        ("no", True, 0, 0, 0),
    ]
