"""Tests for parsing loosely typed results. The malformed JSON here is synthetic."""

from jobtide.operators.dedup import label_outcomes
from jobtide.operators.records import parse_results
from jobtide.plans.results import merge_results, split_results
from jobtide.schemas import POSTING_COLUMNS
from jobtide.sources.store import Store
from tests.support import (
    day,
    collect_dicts,
    create_df,
    posting,
    record,
    result,
    collect_sorted_tuples,
    write_tables,
)


def create_raw_results_df(spark, payloads):
    return create_df(
        spark,
        "raw_results",
        [result(result_id, payload) for result_id, payload in enumerate(payloads)],
    )


def collect_parsed_column(spark, payloads, column):
    return [
        value
        for _, value in collect_sorted_tuples(
            parse_results(create_raw_results_df(spark, payloads)), "result_id", column
        )
    ]


def test_rejects_blank_ids_and_titles(spark):
    blanks = [None, "", 0, 0.0, -0.0, False, [], {}]
    missing_id_payloads = [record(blank) for blank in blanks] + [
        {},
        {"ID": 1, "title": "A"},
    ]
    assert set(collect_parsed_column(spark, missing_id_payloads, "reason")) == {"no_id"}
    assert set(
        collect_parsed_column(
            spark, [record(1, blank) for blank in blanks] + [{"id": 1}], "reason"
        )
    ) == {"no_title"}


def test_accepts_strings_resembling_blank_values(spark):
    values = ["0", "0.0", "false", "[]", "{}", "null", " "]
    assert (
        collect_parsed_column(
            spark, [record(value, value) for value in values], "posting_id"
        )
        == values
    )


def test_rejects_payloads_other_than_single_json_object(spark):
    valid_json = '{"id": 1, "title": "A"}'
    payloads = [
        None,
        "",
        "7",
        "null",
        '"text"',
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json * 2,
        valid_json + "}",
        valid_json + " x",
    ]
    payloads += [
        valid_json.replace('"', "'"),
        valid_json[:-1] + ', "x": NaN}',
        valid_json[:-1] + ', "created": tru}',
    ]
    payloads += [
        valid_json + suffix
        for suffix in [
            ',"x":1',
            ",1",
            "]",
            ',{"_seal":1}],"x":[1',
            "}]]",
            ',"complete":true}',
        ]
    ]
    assert set(collect_parsed_column(spark, payloads, "reason")) == {"not_object"}


def test_normalizes_numeric_and_quoted_ids_to_strings(spark):
    ids = [123, "123", "0123", 2**63 - 1]
    assert collect_parsed_column(
        spark, [record(value) for value in ids], "posting_id"
    ) == ["123", "123", "0123", str(2**63 - 1)]


def test_parses_only_finite_decimal_salaries(spark):
    cases = {7: 7.0, 2.5: 2.5, "7": 7.0, " 1e3 ": 1000.0, "-.5": -0.5, 1.2e30: 1.2e30}
    cases |= dict.fromkeys(
        ["n/a", "NaN", "Infinity", "1e999", "7d", "0x10", "1,000", "", None]
    )
    assert collect_parsed_column(
        spark, [record(1, salary_min=value) for value in cases], "salary_min"
    ) == list(cases.values())


def test_parent_type_mismatch_nulls_only_its_nested_field(spark):
    payloads = [
        record(1, company=value, description=" kept ")
        for value in ["Acme", [], None, {"display_name": ""}]
    ]
    assert collect_parsed_column(spark, payloads, "company") == [None, None, None, ""]
    assert set(collect_parsed_column(spark, payloads, "description")) == {" kept "}


def test_deduplication_keeps_first_valid_record(spark, many_tasks):
    rows = [
        result(1, record(5), run=7),
        result(2, record(5, title="")),
        result(3, record("5"), landed_at=day(30)),
        result(4, record(9)),
    ]
    outcomes_df = label_outcomes(
        create_df(spark, "raw_results", rows + rows),
        create_df(spark, "postings", [posting(9)]),
    )
    assert collect_sorted_tuples(outcomes_df) == [
        (1, "5", "duplicate", 3),
        (2, None, "malformed", None),
        (3, "5", "new", 3),
        (4, "9", "duplicate", None),
    ]


def test_split_results_quarantines_and_counts_rejects(spark, tmp_path):
    rows = [
        result(1, record(1)),
        result(2, "oops"),
        result(2, "oops"),
        result(3, record(3), run=7),
    ]
    tables = split_results(spark, create_df(spark, "raw_results", rows), tmp_path)
    assert collect_dicts(tables.read("accepted").orderBy("result_id")) == [
        rows[0],
        rows[3],
    ]
    assert collect_sorted_tuples(
        tables.read("quarantine"), "result_id", "reason", "payload"
    ) == [(2, "not_object", "oops")]
    assert collect_sorted_tuples(tables.read("rejects_per_run")) == [
        (day(0), 2, 1),
        (day(7), 1, 0),
    ]


def test_merge_results_inserts_only_new_ids(spark, tmp_path):
    store = Store.create(
        spark,
        tmp_path / "store",
        write_tables(tmp_path / "data", postings=[posting(1, title="Old")]),
    )
    results_df = create_raw_results_df(
        spark,
        [record(1, "Edited"), record(2, "New", currency="USD"), record(2, "Later")],
    )
    assert merge_results(store, results_df).columns == POSTING_COLUMNS
    assert merge_results(store, results_df).isEmpty()
    assert collect_sorted_tuples(
        store.postings(), "posting_id", "title", "currency"
    ) == [("1", "Old", "INR"), ("2", "New", "INR")]
