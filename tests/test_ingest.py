"""Tests for the ingest job and the scheduled refresh."""

import csv

import pytest

from jobtide import schemas
from jobtide.config import SKILLS
from jobtide.functions.skills import DictionaryError
from jobtide.operators.searches import SearchPlan
from jobtide.plans.export import read_postings_export, read_skill_counts_export
from jobtide.plans.ingest import ingest_landing, preview_landing
from jobtide.plans.maintenance import remove_postings
from jobtide.plans.recovery import replay_archive
from jobtide.plans.refresh import refresh
from jobtide.plans.rollback import roll_back_run
from jobtide.plans.run_log import RunLog
from jobtide.plans.validate import ValidationError, read_validation_history
from jobtide.queries import ingest as queries
from jobtide.reports.fetching import missed_by_page
from jobtide.sources.store import Store
from jobtide.streaming.ingest import ingest_stream
from tests.support import (
    BUSINESS,
    DATA,
    SimulatedCrash,
    day,
    get_file_mtimes,
    create_df,
    write_landing_file,
    page,
    posting,
    record,
    inject_crash_before_write,
    tags,
    collect_sorted_tuples,
    write_tables,
)

FIRST_RUN = [
    page([record(1, "Loses", description="Tableau")], city="Pune", title=BUSINESS),
    page([record(1, "Loses too"), record(2, "Second copy")], city="Delhi"),
    page(
        [record(2, ""), record(1, "Wins", description="SQL and Excel")],
        city="Pune",
        count=101,
    ),
    page([record(1, "Page two"), record(3, "Python Analyst")], city="Pune", page=2),
]
SECOND_RUN = [
    page(
        [record(1, "Edited", description="Kafka"), record(4, "SQL Analyst")],
        run=7,
        title=BUSINESS,
    )
]


@pytest.fixture(scope="module")
def plan(spark):
    return SearchPlan.of(spark, cities=["Pune", "Delhi"])


@pytest.fixture(scope="module")
def loaded(spark, plan, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loaded")
    store = Store.create(spark, base_dir / "store")
    ingest_landing(
        store, write_landing_file(base_dir / "landing", FIRST_RUN + SECOND_RUN), plan
    )
    return store


def snapshot_store(store):
    archived = store.archived_searches().drop("failure")
    return {name: collect_sorted_tuples(store.read(name)) for name in store.tables} | {
        "archive": collect_sorted_tuples(archived)
    }


def test_first_valid_record_per_id_is_stored_and_tagged(loaded):
    assert collect_sorted_tuples(
        loaded.postings(),
        "posting_id",
        "title",
        "pulled_at",
        "title_bucket",
        "city_query",
    ) == [
        ("1", "Wins", day(0), DATA, "Pune"),
        ("2", "Second copy", day(0), DATA, "Delhi"),
        ("3", "Python Analyst", day(0), DATA, "Pune"),
        ("4", "SQL Analyst", day(7), BUSINESS, "Delhi"),
    ]
    assert collect_sorted_tuples(loaded.tags()) == [
        ("1", "Excel"),
        ("1", "SQL"),
        ("3", "Python"),
        ("4", "SQL"),
    ]


def test_logs_runs_and_quarantines_invalid_records(loaded):
    assert collect_sorted_tuples(loaded.run_log()) == [
        (day(0), 4, 7, 3, 3, 2, 4, 1),
        (day(7), 4, 2, 1, 1, 3, 1, 0),
    ]
    assert collect_sorted_tuples(
        loaded.quarantine(), "city_query", "position", "reason", "payload"
    ) == [("Pune", 0, "no_title", '{"id":2,"title":""}')]


def test_each_search_is_logged(loaded):
    assert [
        row[1:]
        for row in collect_sorted_tuples(loaded.search_log())
        if row[0] == day(0)
    ] == [
        (BUSINESS, "Delhi", True, None, False, 0, 0, 0, 0, 0),
        (BUSINESS, "Pune", False, 1, False, 1, 1, 0, 1, 0),
        (DATA, "Delhi", False, 2, False, 1, 2, 1, 1, 0),
        (DATA, "Pune", False, 101, True, 2, 4, 2, 1, 1),
    ]


@pytest.mark.parametrize("ingest", [ingest_landing, ingest_stream])
def test_late_pages_and_malformed_lines_are_recorded_once(
    spark, plan, tmp_path, ingest
):
    store = Store.create(spark, tmp_path / "store")
    landing = tmp_path / "landing"
    ingest(store, write_landing_file(landing, FIRST_RUN[:2]), plan)
    initial_log = collect_sorted_tuples(store.run_log())
    # These lines are intentionally malformed.
    (landing / "damaged.jsonl").write_text('{"pulled_at": "2025-01\n{"page": 1}\n')
    for batch in (FIRST_RUN, FIRST_RUN[2:]):
        ingest(store, write_landing_file(landing, batch), plan)
        missed = missed_by_page(store.late_pages(), store.postings())
        assert collect_sorted_tuples(
            missed, "page", "good", "result_count", "missed_postings"
        ) == [(1, True, 2, 0), (2, True, 2, 1)]
        quarantined = collect_sorted_tuples(
            store.quarantine().filter("file_name like '%/damaged.jsonl'"),
            "reason",
            "payload",
        )
        assert quarantined == [
            ("no_run", '{"page":1}'),
            ("unreadable_line", '{"pulled_at": "2025-01'),
        ]
    assert collect_sorted_tuples(store.run_log()) == initial_log


@pytest.mark.parametrize("job", [ingest_landing, preview_landing, ingest_stream])
def test_invalid_regex_fails_before_any_write(spark, plan, tmp_path, job):
    store = Store.create(spark, tmp_path / "store")
    landing = write_landing_file(tmp_path / "landing", FIRST_RUN)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(DictionaryError, match="Cobol"):
        job(store, landing, plan, {"SQL": "SQL", "Cobol": "(unclosed"})
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rollback_matches_store_built_without_the_run(spark, plan, tmp_path):
    store = Store.create(spark, tmp_path / "store")
    expected_store = Store.create(spark, tmp_path / "clean")
    for batch in (FIRST_RUN, SECOND_RUN):
        ingest_landing(store, write_landing_file(tmp_path / "landing", batch), plan)
    ingest_landing(
        expected_store, write_landing_file(tmp_path / "other", SECOND_RUN), plan
    )

    assert roll_back_run(store, day(0))
    assert snapshot_store(store) == snapshot_store(
        expected_store
    ) and store.archive.runs() == [day(7)]
    mtimes_before = get_file_mtimes(store.root)
    assert (
        not roll_back_run(store, day(0))
        and get_file_mtimes(store.root) == mtimes_before
    )


def test_published_views_reflect_only_committed_changes(spark, plan, tmp_path):
    root = Store.create(spark, tmp_path / "store").root
    landing = write_landing_file(tmp_path / "landing", SECOND_RUN)
    view_names = Store.open(spark, root).publish_views("followed_")

    def read_published_ids():
        return [
            collect_sorted_tuples(spark.newSession().table(name), "posting_id")
            for name in view_names
        ]

    with pytest.raises(SimulatedCrash):
        ingest_landing(
            inject_crash_before_write(Store.open(spark, root), "run_log"), landing, plan
        )
    assert read_published_ids() == [[], []]
    ingest_landing(Store.open(spark, root), landing, plan)
    assert read_published_ids() == [[("1",), ("4",)]] * 2
    remove_postings(
        Store.open(spark, root),
        create_df(spark, "posting_removals", [{"posting_id": "1"}]),
    )
    assert read_published_ids() == [[("4",)]] * 2
    assert spark.newSession().table(view_names[0]).columns == schemas.POSTING_COLUMNS


def test_dry_run_does_not_deduplicate_removed_id_against_logged_run(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        search_pages=[page([record(1)]), page([record(1)], run=7)],
        search_titles=[{"title_bucket": DATA, "title_ord": 0}],
        search_cities=[{"city_query": "Delhi", "city_ord": 0}],
        run_log=[{"run_timestamp": day(0)}],
    )
    assert collect_sorted_tuples(queries.run_metrics(spark, input_dir)) == [
        (day(7), 1, 1, 1, 0, 0, 1, 0)
    ]
    assert collect_sorted_tuples(
        queries.search_log(spark, input_dir), "pulled_at", "new_inserts", "duplicates"
    ) == [(day(7), 1, 0)]


def test_tables_are_readable_in_sql(spark, loaded):
    loaded.register_views()
    assert (
        spark.sql(
            "SELECT count(*) FROM postings JOIN posting_skills USING (posting_id)"
        ).first()[0]
        == 4
    )


def test_repeated_ingest_writes_nothing(loaded, plan, tmp_path):
    mtimes_before = get_file_mtimes(loaded.root)
    assert (
        ingest_landing(
            loaded, write_landing_file(tmp_path, FIRST_RUN + SECOND_RUN), plan
        )
        == []
    )
    assert get_file_mtimes(loaded.root) == mtimes_before


def test_preview_returns_run_log_without_creating_store(spark, loaded, plan, tmp_path):
    landing = write_landing_file(tmp_path / "landing", FIRST_RUN + SECOND_RUN)
    preview = preview_landing(Store(spark, tmp_path / "store"), landing, plan)
    assert collect_sorted_tuples(preview) == collect_sorted_tuples(loaded.run_log())
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("table", ["posting_skills", "run_log"])
def test_restart_after_crash_matches_uninterrupted_ingest(
    spark, loaded, plan, tmp_path, table
):
    store = Store.create(spark, tmp_path / "store")
    ingest_landing(store, write_landing_file(tmp_path / "landing", FIRST_RUN), plan)
    committed_snapshot = snapshot_store(store)
    committed_mtimes = get_file_mtimes(store.root)

    landing = write_landing_file(tmp_path / "landing", SECOND_RUN)
    with pytest.raises(SimulatedCrash):
        ingest_landing(inject_crash_before_write(store, table), landing, plan)
    restarted = Store.open(spark, store.root)
    assert any("/postings/" in folder for folder in restarted.unused_folders())
    assert snapshot_store(restarted) == committed_snapshot

    assert ingest_landing(restarted, landing, plan) == [day(7)]
    assert snapshot_store(restarted) == snapshot_store(loaded)
    assert committed_mtimes.items() <= get_file_mtimes(store.root).items()


def test_overlapping_runs_insert_only_new_ids(spark, tmp_path):
    batches = [range(40), range(40), range(1, 41), range(33, 74)]
    pages = [
        page([record(f"id{number}") for number in ids], run=7 * week)
        for week, ids in enumerate(batches)
    ]
    store = Store.create(spark, tmp_path / "store")
    ingest_landing(
        store,
        write_landing_file(tmp_path / "landing", pages),
        SearchPlan.of(spark, [DATA], ["Delhi"]),
    )
    log_rows = collect_sorted_tuples(
        store.run_log(), "run_timestamp", "new_inserts", "skipped_duplicates"
    )
    assert [row[1:] for row in log_rows] == [(40, 0), (0, 40), (1, 39), (33, 8)]
    assert store.postings().count() == 74


def test_deduplicates_against_history_without_modifying_it(spark, plan, tmp_path):
    history = write_tables(
        tmp_path / "data",
        postings=[posting(1, -7, title="Old")],
        posting_skills=tags({4: ["SQL"]}),
    )
    mtimes_before = get_file_mtimes(history)
    store = Store.create(spark, tmp_path / "store", history)
    ingest_landing(store, write_landing_file(tmp_path / "landing", SECOND_RUN), plan)
    assert collect_sorted_tuples(store.postings(), "posting_id", "title") == [
        ("1", "Old"),
        ("4", "SQL Analyst"),
    ]
    assert collect_sorted_tuples(store.tags()) == [("4", "SQL")]
    assert get_file_mtimes(history) == mtimes_before


def test_rebuilds_store_from_archive(spark, loaded, tmp_path):
    rebuilt = Store.create(spark, tmp_path)
    assert replay_archive(rebuilt, loaded.archive, SKILLS) == [day(0), day(7)]
    assert replay_archive(rebuilt, loaded.archive, SKILLS) == []
    # The archive stores searches rather than individual pages, so seen_pages is not restored.
    assert snapshot_store(rebuilt) == snapshot_store(loaded) | {"seen_pages": []}


def test_late_run_is_ingested_without_overwriting_existing_rows(spark, plan, tmp_path):
    root = Store.create(spark, tmp_path / "store").root
    for batch in (SECOND_RUN, FIRST_RUN, SECOND_RUN):
        ingest_stream(
            Store.open(spark, root),
            write_landing_file(tmp_path / "landing", batch),
            plan,
        )
    store = Store.open(spark, root)
    assert collect_sorted_tuples(
        store.postings().filter("posting_id = '1'"), "title", "pulled_at"
    ) == [("Edited", day(7))]
    assert collect_sorted_tuples(store.run_log(), "run_timestamp", "new_inserts") == [
        (day(0), 2),
        (day(7), 2),
    ]


def test_null_landed_at_defaults_to_run_start(spark, loaded, plan, tmp_path):
    store = Store.create(spark, tmp_path / "store")
    pages_without_landed_at = [row | {"landed_at": None} for row in FIRST_RUN]
    ingest_stream(
        store,
        write_landing_file(tmp_path / "landing", pages_without_landed_at + SECOND_RUN),
        plan,
    )
    assert snapshot_store(store) == snapshot_store(loaded)


def test_run_log_csv_has_header_and_preserves_existing_rows(
    spark, loaded, plan, tmp_path
):
    existing_row = dict.fromkeys(schemas.column_names(schemas.RUN_LOG), 1) | {
        "run_timestamp": day(-7)
    }
    log = RunLog(spark, tmp_path, create_df(spark, "run_log", [existing_row]))
    pages = create_df(spark, "search_pages", FIRST_RUN + SECOND_RUN)
    existing_postings = create_df(spark, "postings", [])
    assert log.log_new_runs(pages, plan, existing_postings) == [day(0), day(7)]
    assert log.log_new_runs(pages, plan, existing_postings) == []
    assert collect_sorted_tuples(log.rows()) == [
        tuple(existing_row.values()),
        *collect_sorted_tuples(loaded.run_log()),
    ]
    csv_rows = [
        row
        for file in tmp_path.rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert (
        min(row["run_timestamp"] for row in csv_rows)
        == "2024-12-30T02:00:00.123456+00:00"
    )


def test_repeated_refresh_changes_only_validation_history(
    spark, loaded, plan, tmp_path
):
    store = Store.create(spark, tmp_path / "store")
    exports = str(tmp_path / "exports")
    landing = write_landing_file(tmp_path / "landing", FIRST_RUN + SECOND_RUN)
    first, second = (refresh(store, landing, exports, plan) for _ in range(2))
    assert (first.runs, second.runs) == ([day(0), day(7)], [])
    assert first.exported == second.exported == {"postings_flat": 4, "skill_counts": 3}
    assert snapshot_store(store) == snapshot_store(loaded)
    assert read_postings_export(spark, exports).count() == 4
    assert collect_sorted_tuples(read_skill_counts_export(spark, exports)) == [
        ("Excel", 1, 1, 0),
        ("Python", 1, 1, 0),
        ("SQL", 2, 1, 1),
    ]
    assert read_validation_history(store).filter("status = 'WARN'").count() == 2


def test_validation_failure_aborts_refresh_before_export(spark, plan, tmp_path):
    store = Store.create(
        spark,
        tmp_path / "store",
        write_tables(tmp_path / "data", postings=[posting(9)] * 2),
    )
    with pytest.raises(ValidationError):
        refresh(
            store,
            write_landing_file(tmp_path / "landing", []),
            str(tmp_path / "exports"),
            plan,
        )
    assert not (tmp_path / "exports").exists()
