"""Tests for the command-line interface."""

import pytest

from jobtide.cli import main
from jobtide.sources.store import Store
from tests.support import (
    write_landing_file,
    page,
    posting,
    record,
    create_store,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    return lambda command: main(command.replace("~", str(tmp_path)).split(), spark)


def test_end_to_end_from_landing_to_report(spark, tmp_path, run, capsys):
    write_landing_file(
        tmp_path / "landing", [page([record(1, "SQL and Rust"), record(2, "SQL")])]
    )
    (tmp_path / "skills.json").write_text(
        '{"skills": [{"name": "Rust", "pattern": "rust"}]}'
    )
    write_tables(tmp_path / "data", posting_removals=[{"posting_id": "2"}])
    assert run("refresh --store ~/store --landing ~/landing --exports ~/exports") == 0
    assert "Exported 2 records to postings_flat" in capsys.readouterr().out
    assert run("retag --store ~/store --skills ~/skills.json") == 0
    assert run("remove --store ~/store --requests ~/data/posting_removals.parquet") == 0
    assert run("query skill_counts --data ~/store --out ~/counts") == 0
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/counts")) == [
        ("Rust", 1, 1, 0),
        ("SQL", 1, 1, 0),
    ]

    assert run("restore --store ~/restored --exports ~/exports") == 0
    assert run("replay --store ~/replayed --archive ~/store/raw_archive") == 0
    for name in ("restored", "replayed"):
        assert collect_sorted_tuples(Store.open(spark, tmp_path / name).tags()) == [
            ("1", "SQL"),
            ("2", "SQL"),
        ]


def test_unused_lists_expired_archives_without_deleting(tmp_path, run, capsys):
    write_landing_file(
        tmp_path / "landing",
        [page([record(1)], city="Goa"), page([record(2)], run=91, city="Goa")],
    )
    assert run("ingest --store ~/store --landing ~/landing --cities Goa") == 0
    assert "Runs ingested: 2. Postings stored: 2." in capsys.readouterr().out
    assert run("unused --store ~/store --keep-days 90") == 0
    expired = tmp_path / "store/raw_archive/run=20250106_020000_123456"
    assert capsys.readouterr().out == f"{expired}\n" and expired.exists()


def test_inspection_publish_and_withdraw_commands(spark, tmp_path, run, capsys):
    def read_output(name, *columns):
        return collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    write_landing_file(
        tmp_path / "landing", [page([record(1, "SQL")]), page([record(2)], run=7)]
    )
    assert run("refresh --store ~/store --landing ~/landing --exports ~/saved/1") == 0
    assert run("publish --store ~/store --prefix board_") == 0
    assert run("withdraw --store ~/store --run 2025-01-06T02:00:00.123456") == 0
    write_landing_file(tmp_path / "landing", [page([record(3)], run=7, city="Pune")])
    assert run("refresh --store ~/store --landing ~/landing --exports ~/saved/2") == 0
    assert "1 late pages" in capsys.readouterr().out
    assert collect_sorted_tuples(
        spark.newSession().table("board_postings"), "posting_id"
    ) == [("2",)]

    assert (
        run("late --store ~/store --out ~/late")
        == run("searches --store ~/store --out ~/searches")
        == 0
    )
    assert run("changes --exports ~/saved --changes ~/changes --out ~/changed") == 0
    assert run("try-skills --store ~/store") == 0
    assert read_output("late", "city_query", "missed_postings") == [("Pune", 1)]
    assert read_output("searches", "failed") == [(False,)] + [(True,)] * 9
    assert read_output("changed", "export_name", "posting_id", "change") == [
        ("2", "1", "removed")
    ]


def test_preview_accepts_history_and_rejects_invalid_dictionary(tmp_path, run, capsys):
    write_landing_file(tmp_path / "landing", [page([record(1), record(2), record(3)])])
    write_tables(tmp_path / "data", postings=[posting(1)])
    (tmp_path / "skills.yml").write_text(
        "skills: [{name: Cobol, pattern: '(unclosed'}]"
    )
    assert run("preview --store ~/store --landing ~/landing --history ~/data") == 0
    assert "|10|3|2|1|" in capsys.readouterr().out.replace(" ", "")
    for command in ("preview", "ingest"):
        assert (
            run(f"{command} --store ~/store --landing ~/landing --skills ~/skills.yml")
            == 2
        )
        assert "Cobol" in capsys.readouterr().err
    assert not (tmp_path / "store").exists()


def test_exit_codes(spark, tmp_path, run):
    assert (
        run("validate --store ~/store")
        == run("export --store ~/store --exports ~/exports")
        == 2
    )
    create_store(spark, tmp_path, postings=[posting(1)] * 2)
    assert run("validate --store ~/store") == 1
    assert run("repair --store ~/store") == run("validate --store ~/store") == 0


def test_list_prints_query_descriptions(run, capsys):
    assert run("list") == 0
    assert "The ten companies with the most postings." in capsys.readouterr().out
