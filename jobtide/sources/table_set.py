"""Atomic multi-table commits over plain Parquet or CSV folders.

Spark writes every change to new folders. A small versioned manifest then lists each table's
folders, and readers see only those in the latest manifest. As a result, partial writes are never
visible, files are immutable, and external tables can be read in place.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtide.operators.bounded import create_empty_df
from jobtide.sources import files


@dataclass(frozen=True)
class Table:
    """The fixed schema and file format of a stored table."""

    schema: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass
class Manifest:
    """The data locations and metadata for one version of a table set.

    `folders` lists the managed folders, relative to the root. `adopted` holds the paths of read-only
    external Parquet tables. `marks` holds metadata that jobs use to track what they have applied.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    adopted: dict[str, str] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)


class TableSet:
    """A snapshot of the tables under `root`, taken on open and advanced by this instance's commits."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, Table]
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.tables = tables
        self._versions = f"{self.root}/_versions"
        manifest_files = [
            name
            for name in files.children(spark, self._versions)
            if name.endswith(".json")
        ]
        manifest_json = (
            files.read_text(spark, f"{self._versions}/{manifest_files[-1]}")
            if manifest_files
            else "{}"
        )
        self.listing = Manifest(**json.loads(manifest_json))

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.listing.version > 0

    @property
    def marks(self) -> Mapping[str, object]:
        """The metadata that jobs committed with their changes."""
        return self.listing.marks

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows, both managed and external."""
        if name not in self.listing.adopted:
            return self.read_own(name)
        external_df = self.read_adopted(name)
        return (
            external_df.unionByName(self.read_own(name))
            if name in self.listing.folders
            else external_df
        )

    def read_own(self, name: str) -> DataFrame:
        """Read the committed rows in a table's managed folders."""
        return self.read_folders(name, self.listing.folders.get(name, []))

    def read_adopted(self, name: str) -> DataFrame:
        """Read the rows at a table's external location, if it has one."""
        schema = self.tables[name].schema
        path = self.listing.adopted.get(name)
        return (
            self.spark.read.schema(schema).parquet(path)
            if path
            else create_empty_df(self.spark, schema)
        )

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits when the block exits without an error.

        No version is created if nothing changed. The commit raises `FileExistsError` if another
        writer has committed since this snapshot.
        """
        manifest = deepcopy(self.listing)
        yield Change(self, manifest)
        if manifest != self.listing:
            manifest.version += 1
            files.write_text_atomic(
                self.spark,
                self._versions,
                f"{manifest.version:010}.json",
                json.dumps(asdict(manifest)),
            )
            self.listing = manifest

    def compact(self, name: str) -> None:
        """Compact the `small_folders` created by repeated appends into a single folder."""
        small_folders = self.small_folders(name)
        with self.change() as change:
            change.rewrite(name, small_folders, self.read_folders(name, small_folders))

    def small_folders(self, name: str) -> list[str]:
        """Select folders to compact, skipping those over twice the combined size of all smaller ones.

        This limits write amplification: each row is rewritten a logarithmic number of times as the table grows.
        """
        by_size = sorted(
            (files.size(self.spark, f"{self.root}/{path}"), path)
            for path in self.listing.folders[name]
        )
        while len(by_size) > 2 and by_size[-1][0] > 2 * sum(
            size for size, _ in by_size[:-1]
        ):
            by_size.pop()
        return [folder for _, folder in by_size]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by superseded versions and interrupted jobs, for cleanup."""
        return [
            f"{self.root}/{name}/{folder}"
            for name in self.tables
            for folder in files.children(self.spark, f"{self.root}/{name}")
            if f"{name}/{folder}" not in self.listing.folders.get(name, [])
        ]

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Read the given managed folders of a table."""
        table = self.tables[name]
        if not folders:
            return create_empty_df(self.spark, table.schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.load(paths, table.format, table.schema, **table.options)

    def write_folder(self, name: str, df: DataFrame) -> str:
        """Write `df` to a new, uncommitted table folder and return its relative path."""
        table = self.tables[name]
        folder = f"{name}/{self.listing.version + 1:06}-{uuid.uuid4().hex[:12]}"
        schema = StructType.fromDDL(table.schema)
        typed_df = df.selectExpr(
            *[f"cast(`{f.name}` as {f.dataType.simpleString()})" for f in schema]
        )
        typed_df.write.save(f"{self.root}/{folder}", table.format, **table.options)
        return folder


class Change:
    """A transaction whose writes are committed atomically. Created by `TableSet.change`."""

    def __init__(self, table_set: TableSet, manifest: Manifest) -> None:
        self._tables = table_set
        self._listing = manifest

    @property
    def is_empty(self) -> bool:
        """Whether the transaction has no pending changes."""
        return self._listing == self._tables.listing

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the written rows, read back for downstream use."""
        folder = self._tables.write_folder(name, df)
        self._listing.folders.setdefault(name, []).append(folder)
        return self._tables.read_folders(name, [folder])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the written rows."""
        self._listing.folders.pop(name, None)
        self._listing.adopted.pop(name, None)
        return self.append(name, df)

    def rewrite(self, name: str, folders: list[str], df: DataFrame) -> None:
        """Replace the given managed `folders` of a table with `df`."""
        self._listing.folders[name] = [
            folder for folder in self._listing.folders[name] if folder not in folders
        ]
        self.append(name, df)

    def adopt(self, name: str, parquet_path: str) -> None:
        """Register external Parquet data as part of a table without copying it."""
        self._listing.adopted[name] = files.qualify_path(
            self._tables.spark, parquet_path
        )

    def mark(self, key: str, value: object) -> None:
        """Set a JSON-serializable metadata value to commit with the writes."""
        self._listing.marks[key] = value
