"""Helpers for building test tables and comparing results. All postings and pages built here are synthetic."""

import io
import json
import math
from collections import defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.queries.catalog import with_shared_ctes
from jobtide.sources.store import Store
from jobtide.sources.table_set import TableSet
from jobtide.sources.tables import SCHEMAS

DATA = "data analyst"
BUSINESS = "business analyst"
BASE_TIMESTAMP = datetime(2025, 1, 6, 2, 0, 0, 123456, tzinfo=UTC)


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after `BASE_TIMESTAMP`."""
    return BASE_TIMESTAMP + timedelta(days=offset)


def record(posting_id: object, title: object = "Analyst", **fields: object) -> dict:
    return {"id": posting_id, "title": title, **fields}


def page(
    results: list,
    run: float = 0,
    city: str = "Delhi",
    title: str = DATA,
    count: int | None = None,
    **row,
) -> dict:
    body = json.dumps(
        {"count": len(results) if count is None else count, "results": results}
    )
    metadata = {
        "pulled_at": day(run),
        "title_bucket": title,
        "city_query": city,
        "landed_at": day(run),
    }
    return {**metadata, "page": 1, "status": 200, "body": body, **row}


def result(
    result_id: int,
    payload: object,
    run: float = 0,
    city: str = "Delhi",
    title: str = DATA,
    **row,
) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    metadata = {
        "pulled_at": day(run),
        "title_bucket": title,
        "city_query": city,
        "landed_at": day(run),
    }
    return {"result_id": result_id, "payload": text, **metadata, **row}


def posting(
    posting_id: object, run: float = 0, pay: float | None = None, **row
) -> dict:
    required = {
        "title": "Analyst",
        "currency": "INR",
        "title_bucket": DATA,
        "city_query": "Delhi",
    }
    salaries = {"salary_min": pay, "salary_max": pay}
    return {
        "posting_id": str(posting_id),
        "pulled_at": day(run),
        **salaries,
        **required,
        **row,
    }


def tags(skills_by_id: dict) -> list[dict]:
    return [
        {"posting_id": str(key), "skill": skill}
        for key, skills in skills_by_id.items()
        for skill in skills
    ]


def create_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_store(
    spark: SparkSession, base_dir: Path, **tables: Iterable[dict]
) -> Store:
    """Write `tables` to `base_dir/data` and use them to seed a store in `base_dir/store`."""
    return Store.create(
        spark, base_dir / "store", write_tables(base_dir / "data", **tables)
    )


def write_landing_file(landing_dir: Path, pages: Iterable[dict]) -> str:
    """Write `pages` to a new JSON Lines file in `landing_dir` and return the directory path."""
    landing_dir.mkdir(exist_ok=True)
    lines = "".join(json.dumps(row, default=datetime.isoformat) + "\n" for row in pages)
    (landing_dir / f"pages-{len(list(landing_dir.iterdir()))}.jsonl").write_text(lines)
    return str(landing_dir)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def inject_crash_before_write(tables: TableSet, table_name: str) -> TableSet:
    """Patch `tables` to raise `SimulatedCrash` just before a job writes `table_name`."""
    original_write_folder = tables.write_folder

    def write_or_crash(name: str, df: DataFrame) -> str:
        if name == table_name:
            raise SimulatedCrash
        return original_write_folder(name, df)

    tables.write_folder = write_or_crash
    return tables


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_connected_components(memberships: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of items from (key, item) pairs, linking items that share a key."""
    items_by_key = defaultdict(list)
    keys_by_item = defaultdict(list)
    for key, item in memberships:
        items_by_key[key].append(item)
        keys_by_item[item].append(key)
    components = set()
    for start in list(keys_by_item):
        component, stack = set(), [start]
        while stack:
            if (item := stack.pop()) in keys_by_item:
                component.add(item)
                stack += [
                    neighbor
                    for key in keys_by_item.pop(item)
                    for neighbor in items_by_key.pop(key, [])
                ]
        components.add(frozenset(component))
    return components - {frozenset()}


def select(statement: str, data_dir: str) -> list[dict]:
    """Run a DuckDB statement, which may reference the library's shared CTEs, and return its rows as dicts."""
    return run_sql(with_shared_ctes(statement), data_dir).to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(type(value).__name__, value) for value in floats_last]


def _normalize_rows(table: pa.Table) -> list[dict]:
    """Sort rows by the non-float columns except `record`, which is parsed so JSON formatting is ignored."""
    sort_columns = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and field.name != "record"
    ]
    rows = sorted(
        table.to_pylist(),
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_columns],
    )
    decode_json = json.JSONDecoder(parse_float=Decimal).decode
    return [
        {**row, "record": decode_json(row["record"])} if "record" in row else row
        for row in rows
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-7
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)
