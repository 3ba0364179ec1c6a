"""Tests for search pagination and the raw archive. The malformed response bodies are synthetic."""

import json
from decimal import Decimal
from functools import partial
from itertools import chain

import pytest

from jobtide.config import PaginationConfig
from jobtide.operators.pages import explode_page_results
from jobtide.operators.runs import list_runs
from jobtide.operators.searches import SearchPlan, resolve_searches
from jobtide.sources.archive import RawArchive, explode_archived_results
from tests.support import (
    DATA,
    day,
    get_file_mtimes,
    create_df,
    page,
    record,
    collect_sorted_tuples,
)


def resolve(spark, rows, cities, pagination=PaginationConfig()):
    pages_df = create_df(spark, "search_pages", rows)
    return resolve_searches(
        pages_df, SearchPlan.of(spark, [DATA], cities, pagination), list_runs(pages_df)
    )


def make_three_pages(count):
    return [
        page([record(page_number)], city=str(count), count=count, page=page_number)
        for page_number in (1, 2, 3)
    ]


def test_page_thresholds_are_exclusive(spark):
    counts = [0, 50, 51, 100, 101]
    searches_df = resolve(
        spark,
        [row for count in counts for row in make_three_pages(count)],
        [str(count) for count in counts],
    )
    assert collect_sorted_tuples(
        searches_df, "reported_total", "calls", "fetched", "cap_hit"
    ) == [
        (0, 1, 1, False),
        (50, 1, 1, False),
        (51, 2, 2, False),
        (100, 2, 2, False),
        (101, 2, 2, True),
    ]


def test_page_cap_is_configurable(spark):
    searches_df = resolve(
        spark,
        make_three_pages(21) + make_three_pages(31),
        ["21", "31"],
        PaginationConfig(page_size=10, max_pages=3),
    )
    assert collect_sorted_tuples(searches_df, "reported_total", "calls", "cap_hit") == [
        (21, 3, False),
        (31, 3, True),
    ]


def test_search_fails_if_any_required_page_fails(spark):
    rows = [
        page([record(1)], city="A", count=101),
        page([], city="A", page=2, status=500),
        page([], city="B", status=None),
        page([], city="C", body="<html>"),
        page([record(1)], city="E"),
        page([], city="E", page=2, status=500),
    ]
    searches_df = resolve(spark, rows, "ABCDE")
    assert collect_sorted_tuples(
        searches_df, "city_query", "failure.page", "failure.reason", "fetched"
    ) == [
        ("A", 2, "http_error", None),
        ("B", 1, "no_response", None),
        ("C", 1, "bad_body", None),
        ("D", 1, "absent", None),
        ("E", None, None, 1),
    ]


def test_rejects_body_with_trailing_json_members(spark):
    body = json.dumps({"count": 1, "results": [record(1)]}) + ',"x":1'
    assert collect_sorted_tuples(
        resolve(spark, [page([], body=body)], ["Delhi"]), "failure.reason"
    ) == [("bad_body",)]


def test_preserves_numbers_not_representable_as_doubles(spark):
    numbers = [
        "12345678901234567.89",
        "1e-400",
        "1e400",
        "-0.10000000000000000000001",
        "2e23",
        "9" * 45,
        "0.5",
    ]
    json_objects = [
        f'{{"id": 1, "n": [{number}], "text": "\\" 1e400, \\\\", "t": true}}'
        for number in numbers
    ]
    result_lists = [*([obj] for obj in json_objects), [*numbers, '"1e400"', "null"]]
    rows = [
        page([], city=str(i), body=f'{{"results": [{", ".join(payloads)}]}}')
        for i, payloads in enumerate(result_lists)
    ]
    archived = [
        results
        for _, results in collect_sorted_tuples(
            resolve(spark, rows, "01234567"), "city_query", "results"
        )
    ]
    results_df = explode_page_results(create_df(spark, "search_pages", rows))
    exploded = [
        payload
        for _, _, payload in collect_sorted_tuples(
            results_df, "city_query", "pos", "record"
        )
    ]
    parse_exact = partial(json.loads, parse_float=Decimal)
    assert (
        list(map(parse_exact, chain(*archived)))
        == list(map(parse_exact, exploded))
        == list(map(parse_exact, chain(*result_lists)))
    )


def test_search_succeeds_if_any_retry_succeeds(spark):
    attempts = [
        page([], status=None),
        page([record(1)]),
        page([], status=503),
        page([], body="<html>"),
    ]
    assert explode_page_results(create_df(spark, "search_pages", attempts)).count() == 1
    assert collect_sorted_tuples(
        resolve(spark, attempts, ["Delhi"]), "failure.reason", "fetched"
    ) == [(None, 1)]


def test_rejects_invalid_config(spark):
    with pytest.raises(ValueError):
        PaginationConfig(max_pages=0)
    with pytest.raises(ValueError):
        SearchPlan.of(spark, cities=["Pune", "Pune"])


def test_archive_preserves_all_results_in_fetch_order(spark, tmp_path):
    first_page_results = [
        record(1, unknown={"deep": [1.0, None]}),
        record(1),
        None,
        "withdrawn",
        '{"id": 2}',
        7,
    ]
    rows = [
        page([record(3)], city="Agra"),
        page([{}], city="Pune", page=2),
        page(first_page_results, city="Pune", count=60),
    ]
    archive = RawArchive(spark, str(tmp_path))
    archive.write(resolve(spark, rows, ["Pune", "Goa", "Agra"]))
    archived = collect_sorted_tuples(
        explode_archived_results(archive.searches()), "seq", "record"
    )
    assert [(seq, json.loads(payload)) for seq, payload in archived] == list(
        enumerate([*first_page_results, {}, record(3)])
    )
    assert collect_sorted_tuples(archive.searches(), "city_ord", "city_query") == [
        (0, "Pune"),
        (1, "Goa"),
        (2, "Agra"),
    ]


def test_rearchiving_run_overwrites_only_its_partition(spark, tmp_path):
    archive = RawArchive(spark, str(tmp_path))
    archive.write(
        resolve(
            spark, [page([record(1)]), page([record(2), record(3)], run=7)], ["Delhi"]
        )
    )
    first_run_mtimes = get_file_mtimes(tmp_path / "run=20250106_020000_123456")
    archive.write(resolve(spark, [page([], run=7)], ["Delhi"]))
    assert collect_sorted_tuples(archive.searches(), "pulled_at", "fetched") == [
        (day(0), 1),
        (day(7), 0),
    ]
    assert (
        first_run_mtimes
        and get_file_mtimes(tmp_path / "run=20250106_020000_123456") == first_run_mtimes
    )
