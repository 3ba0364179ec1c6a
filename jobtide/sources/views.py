"""Views over a table set that persist for the lifetime of the catalog and require no server."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from jobtide.sources import files
from jobtide.sources.table_set import TableSet


def publish(table_set: TableSet, names: Sequence[str], prefix: str) -> None:
    """Create or refresh a `<prefix><name>` view of the current rows of each Parquet table in `names`.

    Each view is a fixed filter on a shared view, `<prefix>current`, which unions the folders of all
    the tables. Replacing it switches every view to the new version atomically, and the optimizer
    prunes the folders of tables that a query does not read.
    """
    schemas = {
        name: StructType.fromDDL(table_set.tables[name].schema) for name in names
    }
    dtypes = {
        field.name: field.dataType.simpleString()
        for schema in schemas.values()
        for field in schema
    }

    def build_select(name: str, columns: Sequence[str], source_clause: str) -> str:
        exprs = [
            f"CAST({field if field in columns else 'NULL'} AS {dtype}) {field}"
            for field, dtype in dtypes.items()
        ]
        return f"SELECT '{name}' AS table_name, {', '.join(exprs)} {source_clause}"

    selects = [build_select("", (), "WHERE false")]
    for name, schema in schemas.items():
        for path in _get_table_paths(table_set, name):
            selects.append(
                build_select(
                    name, schema.names, f"FROM parquet.`{path.replace('`', '``')}`"
                )
            )
    # Unlike CREATE OR REPLACE, ALTER does not briefly drop the view.
    ddl_command = (
        "ALTER" if table_set.spark.catalog.tableExists(f"{prefix}current") else "CREATE"
    )
    table_set.spark.sql(
        f"{ddl_command} VIEW {prefix}current AS {' UNION ALL '.join(selects)}"
    )
    for name, schema in schemas.items():
        view_query = f"SELECT {', '.join(schema.names)} FROM {prefix}current WHERE table_name = '{name}'"
        table_set.spark.sql(f"CREATE VIEW IF NOT EXISTS {prefix}{name} AS {view_query}")


def _get_table_paths(table_set: TableSet, name: str) -> list[str]:
    folders = ",".join(
        folder.removeprefix(f"{name}/")
        for folder in table_set.listing.folders.get(name, [])
    )
    paths = [
        table_set.listing.adopted.get(name),
        folders
        and f"{files.qualify_path(table_set.spark, table_set.root)}/{name}/{{{folders}}}",
    ]
    return [path for path in paths if path]
