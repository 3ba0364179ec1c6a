"""Job-market analytics on Spark: maintain a store of job postings and report on it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.config import CITIES, SKILLS, TITLES, PaginationConfig
from jobtide.functions.skills import SkillDictionary, DictionaryError
from jobtide.operators.runs import is_in_runs
from jobtide.operators.searches import SearchPlan
from jobtide.plans import maintenance, recovery
from jobtide.plans.changes import ExportChanges
from jobtide.plans.export import export_cube, export_store
from jobtide.plans.ingest import ingest_landing, preview_landing
from jobtide.plans.refresh import refresh
from jobtide.plans.retention import list_expired_runs
from jobtide.plans.rollback import roll_back_run
from jobtide.plans.validate import ValidationError, record_validation, raise_on_failure
from jobtide.queries.catalog import get_all_queries
from jobtide.reports.dictionary import tag_agreement
from jobtide.reports.fetching import missed_by_page
from jobtide.session import build_session
from jobtide.sources import files
from jobtide.sources.archive import RawArchive
from jobtide.sources.documents import read_text_files
from jobtide.sources.settings import read_dictionary_file, read_plan
from jobtide.sources.store import Store
from jobtide.streaming.ingest import ingest_stream
from jobtide.workspace import JobFolder

Command = Callable[[SparkSession, argparse.Namespace], None]

OPTIONS = {
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "a name from `jobtide list`",
    },
    "--store": {"required": True, "help": "folder of the posting store"},
    "--history": {"help": "data folder whose tables a new store starts with"},
    "--landing": {
        "required": True,
        "help": "folder of landed search pages, as JSON Lines",
    },
    "--exports": {"required": True, "help": "folder of the CSV exports"},
    "--run-log": {"help": "saved CSV run log to restore as well"},
    "--archive": {"required": True, "help": "folder of raw archives"},
    "--keep-days": {
        "type": int,
        "help": "also list archived runs this much older than the newest",
    },
    "--documents": {
        "action": "store_true",
        "help": "the archives are one JSON document per file",
    },
    "--requests": {"required": True, "help": "Parquet table of removal requests"},
    "--run": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "start of a run, in UTC unless stated",
    },
    "--prefix": {
        "default": "jobtide_",
        "help": "what the published names start with, such as `jobs.`",
    },
    "--changes": {
        "required": True,
        "help": "folder of the table of changes between exports",
    },
    "--skills": {"help": "JSON or YAML skill dictionary (default: the built-in one)"},
    "--titles": {
        "nargs": "+",
        "default": TITLES,
        "help": "searched titles, in fetch order",
    },
    "--cities": {
        "nargs": "+",
        "default": CITIES,
        "help": "searched cities, in fetch order",
    },
    "--grid": {
        "help": "data folder with the search grid, in place of --titles and --cities"
    },
    "--page-size": {
        "type": int,
        "default": PaginationConfig.page_size,
        "help": "results on a full page",
    },
    "--max-pages": {
        "type": int,
        "default": PaginationConfig.max_pages,
        "help": "pages that a search may use",
    },
    "--cube": {"action": "store_true", "help": "also replace the dashboard cube"},
    "--data": {
        "required": True,
        "help": "data folder, or a store for reports on postings and tags",
    },
    "--out": {
        "help": "new Parquet folder for the whole result (default: show the first rows)"
    },
}
_PLAN_OPTIONS = ("--titles", "--cities", "--grid", "--page-size", "--max-pages")
_INGEST_OPTIONS = ("--store", "--landing", "--history", "--skills", *_PLAN_OPTIONS)


def _load_search_plan(spark: SparkSession, args: argparse.Namespace) -> SearchPlan:
    pagination = PaginationConfig(args.page_size, args.max_pages)
    return (
        read_plan(spark, args.grid, pagination)
        if args.grid
        else SearchPlan.of(spark, args.titles, args.cities, pagination)
    )


def _load_dictionary(spark: SparkSession, args: argparse.Namespace) -> SkillDictionary:
    return read_dictionary_file(spark, args.skills) if args.skills else SKILLS


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest runs from the landing directory that are not yet in the run log."""
    dictionary = _load_dictionary(spark, args)
    store = Store.create(spark, args.store, args.history)
    _print_ingest_summary(
        store,
        ingest_landing(store, args.landing, _load_search_plan(spark, args), dictionary),
    )


def _print_ingest_summary(store: Store, runs: Sequence[datetime]) -> None:
    store.run_log().filter(is_in_runs("run_timestamp", runs)).orderBy(
        "run_timestamp"
    ).show(len(runs), truncate=False)
    print(f"Runs ingested: {len(runs)}. Postings stored: {store.postings().count()}.")
    print(
        f"Set aside so far: {store.late_pages().count()} late pages, {store.quarantine().count()} in quarantine."
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Dry-run an ingest and show its run log entries without modifying the store."""
    dictionary = _load_dictionary(spark, args)
    store = Store(spark, args.store)
    with JobFolder(spark, "preview") as temp_dir:
        if not store.exists:
            store = Store.create(spark, temp_dir.path(), args.history)
        run_log_df = preview_landing(
            store, args.landing, _load_search_plan(spark, args), dictionary
        )
        run_log_df.orderBy("run_timestamp").show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest new landing files, processing runs in arrival order."""
    dictionary = _load_dictionary(spark, args)
    ingest_stream(
        Store.create(spark, args.store, args.history),
        args.landing,
        _load_search_plan(spark, args),
        dictionary,
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the store and save the report. Exit with code 1 if a check fails."""
    report_df = record_validation(Store.open(spark, args.store))
    report_df.drop("validated_at").show(truncate=60)
    raise_on_failure(report_df)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the CSV exports used by the dashboard."""
    store = Store.open(spark, args.store)
    _print_export_summary(export_store(store, args.exports, args.titles))
    if args.cube:
        export_cube(store, args.exports)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the scheduled job: ingest, validate and export."""
    plan = _load_search_plan(spark, args)
    dictionary = _load_dictionary(spark, args)
    store = Store.create(spark, args.store, args.history)
    result = refresh(
        store, args.landing, args.exports, plan, dictionary, roles=plan.titles
    )
    _print_ingest_summary(store, result.runs)
    result.report.drop("validated_at").show(truncate=60)
    _print_export_summary(result.exported)


def _print_export_summary(counts: dict[str, int]) -> None:
    for name, count in counts.items():
        print(f"Exported {count} records to {name}")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register postings and tags as catalog views that reflect later changes to the store."""
    print(*Store.open(spark, args.store).publish_views(args.prefix), sep="\n")


def _show_searches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the logged counters, result cap warning or failure for each search."""
    _write_or_show(Store.open(spark, args.store).search_log(), args)


def _show_late_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show pages that arrived after their run was logged, with counts of postings missing from the store."""
    store = Store.open(spark, args.store)
    _write_or_show(missed_by_page(store.late_pages(), store.postings()), args)


def _withdraw_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a bad run and rebuild its postings from the other archived runs."""
    run = args.run if args.run.tzinfo else args.run.replace(tzinfo=UTC)
    was_logged = roll_back_run(
        Store.open(spark, args.store), run, _load_dictionary(spark, args)
    )
    print(f"Withdrew the run {run}" if was_logged else f"No run {run} is logged")


def _preview_skills(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare stored tags with a skill dictionary's matches without modifying the store."""
    dictionary = _load_dictionary(spark, args)
    store = Store.open(spark, args.store)
    _write_or_show(tag_agreement(store.postings(), store.tags(), dictionary), args)


def _record_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the changes between consecutive flat export snapshots."""
    files.require_exists(spark, args.exports, "exports")
    changes = ExportChanges(spark, args.changes)
    changes.compare(read_text_files(spark, args.exports, "*.csv"))
    _write_or_show(changes.rows(), args)


def _retag(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing tags on stored postings using the skill dictionary."""
    print(
        f"Added {maintenance.retag(Store.open(spark, args.store), _load_dictionary(spark, args)).count()} tags"
    )


def _remove_postings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the requested postings and their tags from the store."""
    requests_df = spark.read.schema(schemas.POSTING_REMOVALS).parquet(args.requests)
    maintenance.remove_postings(Store.open(spark, args.store), requests_df)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove duplicate rows and orphaned tags."""
    maintenance.repair(Store.open(spark, args.store))


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List store directories that are safe to delete."""
    store = Store.open(spark, args.store)
    expired_runs = (
        list_expired_runs(store.archive.runs(), args.keep_days)
        if args.keep_days is not None
        else []
    )
    for folder in [*store.unused_folders(), *map(store.archive.folder, expired_runs)]:
        print(folder)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a store from raw archives."""
    files.require_exists(spark, args.archive, "archive")
    dictionary = _load_dictionary(spark, args)
    store = Store.create(spark, args.store)
    if args.documents:
        recovery.replay_documents(
            store, read_text_files(spark, args.archive, "*.json"), dictionary
        )
    else:
        recovery.replay_archive(store, RawArchive(spark, args.archive), dictionary)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a store from saved flat CSV exports."""
    files.require_exists(spark, args.exports, "exports")
    store = Store.create(spark, args.store)
    recovery.restore_exports(store, read_text_files(spark, args.exports, "*.csv"))
    if args.run_log:
        recovery.restore_run_log(store, args.run_log)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query by name."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=60)


COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "refresh": (_refresh, (*_INGEST_OPTIONS, "--exports")),
    "ingest": (_ingest, _INGEST_OPTIONS),
    "preview": (_preview, _INGEST_OPTIONS),
    "stream": (_stream, _INGEST_OPTIONS),
    "validate": (_validate, ["--store"]),
    "export": (_export, ["--store", "--exports", "--titles", "--cube"]),
    "publish": (_publish, ["--store", "--prefix"]),
    "searches": (_show_searches, ["--store", "--out"]),
    "late": (_show_late_pages, ["--store", "--out"]),
    "withdraw": (_withdraw_run, ["--store", "--run", "--skills"]),
    "try-skills": (_preview_skills, ["--store", "--skills", "--out"]),
    "changes": (_record_changes, ["--exports", "--changes", "--out"]),
    "retag": (_retag, ["--store", "--skills"]),
    "remove": (_remove_postings, ["--store", "--requests"]),
    "repair": (_repair, ["--store"]),
    "unused": (_list_unused_folders, ["--store", "--keep-days"]),
    "replay": (_replay, ["--store", "--archive", "--documents", "--skills"]),
    "restore": (_restore, ["--store", "--exports", "--run-log"]),
    "query": (_run_query, ["name", "--data", "--out"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list", help="List the queries and what they return.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return 0 on success, 1 on validation failure or 2 on missing or invalid input."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:27}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("jobtide").setLevel(logging.INFO)
    command, _ = COMMANDS[args.command]
    try:
        command(spark or build_session(), args)
    except ValidationError as error:
        print(f"Validation failed. {error}", file=sys.stderr)
        return 1
    except (FileNotFoundError, DictionaryError) as error:
        print(error, file=sys.stderr)
        return 2
    return 0
