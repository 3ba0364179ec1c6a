"""Tests for the validation job."""

import pytest

from jobtide.plans.validate import (
    ValidationError,
    validate_store,
    read_validation_history,
)
from jobtide.sources.store import Store
from tests.support import (
    day,
    collect_dicts,
    get_file_mtimes,
    posting,
    create_store,
    collect_sorted_tuples,
)


def collect_check_results(report_df):
    return {
        row["check_name"]: (row["status"], row["observed"], row["sample"], row["more"])
        for row in collect_dicts(report_df)
    }


def make_run_log_row(run, malformed_count):
    return {
        "run_timestamp": day(run),
        "malformed_skipped": malformed_count,
        "actual_api_calls": 5,
        "pagination_warnings": 0,
    }


def test_new_store_without_run_log_passes(spark, tmp_path):
    check_results = collect_check_results(validate_store(Store.create(spark, tmp_path)))
    assert check_results["duplicate_ids"] == ("PASS", 0, None, 0)
    assert check_results["malformed_skipped"] == ("INFO", None, None, None)


def test_warnings_do_not_fail_validation(spark, tmp_path):
    salary_bounds = [(9, 5), (5, 5), (None, 5), (5, None)]
    postings = [
        posting(posting_id, salary_min=low, salary_max=high)
        for posting_id, (low, high) in enumerate(salary_bounds)
    ]
    check_results = collect_check_results(
        validate_store(
            create_store(
                spark,
                tmp_path,
                postings=postings,
                run_log=[make_run_log_row(0, 1), make_run_log_row(0, 2)],
            )
        )
    )
    assert check_results["salary_order"] == ("WARN", 1, "0", 0)
    assert check_results["malformed_skipped"][:2] == ("WARN", 3)
    assert check_results["actual_api_calls"][:2] == ("INFO", 10)


def test_checks_only_latest_run(spark, tmp_path):
    store = create_store(
        spark, tmp_path, run_log=[make_run_log_row(7, 0), make_run_log_row(0, 4)]
    )
    assert collect_check_results(validate_store(store))["malformed_skipped"][:2] == (
        "PASS",
        0,
    )


def test_duplicate_ids_fail_validation_after_report_is_saved(spark, tmp_path):
    store = create_store(
        spark, tmp_path, postings=[posting(posting_id) for posting_id in range(12)] * 3
    )
    mtimes_before = get_file_mtimes(tmp_path / "data")
    for attempt in (1, 2):
        with pytest.raises(ValidationError, match="duplicate_ids"):
            validate_store(store, validated_at=day(attempt))
    history_df = read_validation_history(store)
    assert collect_sorted_tuples(
        history_df.groupBy("validated_at", "passed").count()
    ) == [(day(1), False, 8), (day(2), False, 8)]
    assert collect_check_results(history_df)["duplicate_ids"] == (
        "FAIL",
        12,
        "0,1,10,11,2,3,4,5,6,7",
        2,
    )
    assert (
        store.postings().count() == 36
        and get_file_mtimes(tmp_path / "data") == mtimes_before
    )
