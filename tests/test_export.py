"""Tests for CSV exports, verified with an independent CSV reader, and for recovery from saved files."""

import csv
import io
import json

import pytest

from jobtide import schemas
from jobtide.config import SKILLS
from jobtide.plans import export
from jobtide.plans.changes import ExportChanges
from jobtide.plans.recovery import replay_documents, restore_exports, restore_run_log
from jobtide.sources.documents import read_text_files
from jobtide.sources.store import Store
from tests.support import (
    BUSINESS,
    DATA,
    day,
    create_df,
    posting,
    record,
    create_store,
    tags,
    collect_sorted_tuples,
)

CSV_EDGE_CASES = [
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "line\nfeed",
    "both\r\nends\r",
    " outer ",
    "नई 📈",
    "#x",
]


def read_csv_parts(directory):
    return [file.read_bytes().decode() for file in sorted(directory.glob("part-*.csv"))]


def read_csv_records(directory):
    return [
        row
        for text in read_csv_parts(directory)
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        posting(text, title=text, company="", pay=12_000_000.25)
        for text in CSV_EDGE_CASES
    ]
    assert export.export_postings(
        create_store(spark, tmp_path, postings=rows), tmp_path
    ) == len(rows)
    csv_rows = read_csv_records(tmp_path / "postings_flat")
    assert [row["title"] for row in csv_rows] == sorted(CSV_EDGE_CASES)
    assert {(float(row["salary_min"]), row["pulled_at"]) for row in csv_rows} == {
        (12_000_000.25, day(0).isoformat())
    }
    reloaded_df = export.read_postings_export(spark, tmp_path)
    assert collect_sorted_tuples(reloaded_df, "posting_id", "title", "company") == [
        (text, text, None) for text in sorted(CSV_EDGE_CASES)
    ]


def test_salaries_are_written_without_scientific_notation(spark, tmp_path):
    salaries = [0.0, 650000.0, 12000000.0, -12000000.25, 10000000.000000002, 1e15]
    rows = [
        posting(posting_id, pay=salary) for posting_id, salary in enumerate(salaries)
    ]
    export.export_postings(create_store(spark, tmp_path, postings=rows), tmp_path)
    assert [
        row["salary_min"] for row in read_csv_records(tmp_path / "postings_flat")
    ] == list(map(repr, salaries))


def test_part_files_have_headers_and_are_globally_sorted(spark, tmp_path, many_tasks):
    rows = [posting(posting_id, run=7 * (posting_id % 2)) for posting_id in range(60)]
    export.export_postings(create_store(spark, tmp_path, postings=rows), tmp_path)
    parts = read_csv_parts(tmp_path / "postings_flat")
    header = ",".join(schemas.column_names(schemas.POSTINGS_EXPORT)) + "\r\n"
    assert len(parts) > 1 and all(
        text.startswith(header) and text.endswith("\r\n") for text in parts
    )
    expected = sorted(map(str, range(1, 60, 2))) + sorted(map(str, range(0, 60, 2)))
    assert [
        row["posting_id"] for row in read_csv_records(tmp_path / "postings_flat")
    ] == expected


def test_skill_counts_export_to_single_sorted_file(spark, tmp_path, many_tasks):
    skills = tags({1: ["dbt", "SQL", "SQL"], 2: ["SQL", "Looker"], 3: ["Orphan"]})
    store = create_store(
        spark,
        tmp_path,
        postings=[posting(1), posting(2, title_bucket=BUSINESS)],
        posting_skills=skills,
    )
    assert export.export_skill_counts(store, tmp_path) == 3
    assert read_csv_parts(tmp_path / "skill_counts") == [
        "skill,posting_count,data_analyst_count,business_analyst_count\r\nSQL,2,1,1\r\nLooker,1,0,1\r\ndbt,1,1,0\r\n"
    ]


def test_skill_counts_have_one_column_per_role(spark, tmp_path):
    rows = [posting(1, title_bucket="ml engineer")]
    store = create_store(
        spark, tmp_path, postings=rows, posting_skills=tags({1: ["SQL"]})
    )
    export.export_skill_counts(store, tmp_path, roles=["ml engineer"])
    assert read_csv_records(tmp_path / "skill_counts") == [
        {"skill": "SQL", "posting_count": "1", "ml_engineer_count": "1"}
    ]


def test_reading_skill_counts_requires_matching_roles(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        postings=[posting(1, title_bucket="nurse")],
        posting_skills=tags({1: ["SQL"]}),
    )
    export.export_skill_counts(store, tmp_path, roles=["nurse", "cook"])
    counts = export.read_skill_counts_export(spark, tmp_path, ["nurse", "cook"])
    assert collect_sorted_tuples(counts, "nurse_count", "cook_count") == [(1, 0)]
    with pytest.raises(Exception, match="header does not conform"):
        export.read_skill_counts_export(spark, tmp_path).collect()


def test_export_overwrites_only_previous_export(spark, tmp_path):
    populated_store = create_store(
        spark, tmp_path, postings=[posting(1)], posting_skills=tags({1: ["SQL"]})
    )
    (tmp_path / "notes.txt").write_text("not ours")
    for store, row_count in [
        (populated_store, 1),
        (Store.create(spark, tmp_path / "empty"), 0),
    ]:
        assert export.export_store(store, tmp_path) == {
            "postings_flat": row_count,
            "skill_counts": row_count,
        }
        assert export.export_cube(store, tmp_path).count() == 8 * row_count
    assert [
        text.count("\r\n") for text in read_csv_parts(tmp_path / "postings_flat")
    ] == [1]
    assert (tmp_path / "notes.txt").exists()


def test_restores_store_from_exports(spark, tmp_path):
    rows = [
        posting(text, title=text, location=text, pay=1.2e7) for text in CSV_EDGE_CASES
    ]
    original = create_store(
        spark, tmp_path, postings=rows, posting_skills=tags({"a,b": ["SQL", "dbt"]})
    )
    export.export_store(original, tmp_path / "saved exports")
    restored = Store.create(spark, tmp_path / "restored")
    for _ in range(2):
        restore_exports(
            restored, read_text_files(spark, str(tmp_path / "saved exports"))
        )
        assert collect_sorted_tuples(restored.postings()) == collect_sorted_tuples(
            original.postings()
        )
        assert collect_sorted_tuples(restored.tags()) == collect_sorted_tuples(
            original.tags()
        )


def test_malformed_records_and_header_mismatches_are_quarantined_once(spark, tmp_path):
    header = ",".join(schemas.column_names(schemas.POSTINGS_EXPORT))
    valid_line = (
        "1,Analyst,,,,,INR,,,,2025-01-06T02:00:00.123456,data analyst,Pune,,SQL"
    )
    # The second file is intentionally truncated.
    texts = {
        "1.csv": f"{header}\r\n{valid_line}\r\n",
        "2.csv": f"{header}\r\n,,,\r\n{valid_line[:12]}",
    }
    texts["3.csv"] = (
        f"{header.replace('posting_id,title', 'title,posting_id')}\r\n{valid_line}\r\n"
    )
    exports_df = create_df(
        spark,
        "export_files",
        [{"file_name": name, "file_text": text} for name, text in texts.items()],
    )
    store = Store.create(spark, tmp_path)
    for _ in range(2):
        restore_exports(store, exports_df)
        assert collect_sorted_tuples(store.postings(), "posting_id", "pulled_at") == [
            ("1", day(0))
        ]
        quarantined = collect_sorted_tuples(store.quarantine(), "file_name", "reason")
        assert quarantined == [("2.csv", "damaged_records"), ("3.csv", "wrong_header")]


def test_changes_between_exports_are_recorded_once(spark, tmp_path):
    def make_export_file(name, *records):
        lines = [
            '{},"{}",,,,,INR,,,,2025-01-06T02:00:00Z,role,Pune,,{}'.format(*fields)
            for fields in records
        ]
        header = ",".join(schemas.column_names(schemas.POSTINGS_EXPORT))
        return {
            "file_name": name,
            "file_text": "".join(line + "\r\n" for line in [header, *lines]),
        }

    exports = [
        make_export_file(
            "01/a.csv", (1, "Displaced", ""), (2, "A", "R|SQL"), (3, "A", "R")
        ),
        make_export_file("01/b.csv", (1, "A", "R|SQL")),
        make_export_file(
            "02/a.csv", (1, "A", "SQL||R|R"), (2, "A\nB", "dbt|Git|R"), (4, "A", "")
        ),
        make_export_file("03.csv"),
    ]
    changes = ExportChanges(spark, tmp_path)
    for batch in (exports[:3], exports, exports):
        changes.compare(create_df(spark, "export_files", batch))
    assert changes.listing.version == 2
    assert collect_sorted_tuples(changes.rows()) == [
        ("02", "2", "changed", "title,skills", "Git|dbt", "SQL"),
        ("02", "3", "removed", None, None, "R"),
        ("02", "4", "added", None, None, None),
        ("03.csv", "1", "removed", None, None, "R|SQL"),
        ("03.csv", "2", "removed", None, None, "Git|R|dbt"),
        ("03.csv", "4", "removed", None, None, None),
    ]


def test_restore_run_log_is_idempotent(spark, tmp_path):
    header = ",".join(schemas.column_names(schemas.RUN_LOG))
    runs = [day(0), day(7).replace(microsecond=0)]
    (tmp_path / "log.csv").write_text(
        "\r\n".join([header, *(f"{run.isoformat()},10,9,4,5,0,12,2" for run in runs)])
    )
    store = Store.create(spark, tmp_path / "store")
    for _ in range(2):
        restore_run_log(store, str(tmp_path / "log.csv"))
        assert collect_sorted_tuples(store.run_log()) == [
            (run, 10, 9, 4, 5, 0, 12, 2) for run in runs
        ]


def test_replays_archive_documents(spark, tmp_path):
    def make_document(run, *records):
        results = [
            raw_record | {"_title_bucket": DATA, "_city_query": "Pune"}
            for raw_record in records
        ]
        return json.dumps(
            {
                "run_timestamp": day(run).isoformat(),
                "combinations": [],
                "results": results,
            },
            indent=2,
        )

    archive = tmp_path / "raw archive"
    archive.mkdir()
    (archive / "a.json").write_text(make_document(7, record(1, "Later"), record(0)))
    (archive / "b.json").write_text(
        make_document(0, record(1, "SQL first"), record(1, "Second"))
    )
    # This file is intentionally truncated.
    (archive / "c+ d.json").write_text(make_document(-7, record(1, "Lost"))[:-5])
    store = Store.create(spark, tmp_path / "store")
    for _ in range(2):
        replay_documents(store, read_text_files(spark, str(archive)), SKILLS)
        assert collect_sorted_tuples(
            store.postings(), "title", "pulled_at", "city_query"
        ) == [("SQL first", day(0), "Pune")]
        assert collect_sorted_tuples(store.tags()) == [("1", "SQL")]
        quarantined = collect_sorted_tuples(store.quarantine(), "file_name", "reason")
        assert quarantined == [("a.json", "no_id"), ("c+ d.json", "unreadable_file")]
