"""Register published tables in the catalog for SQL users and tools.

Each table is exposed as a view, which the store points at the new files whenever it publishes. Views own
no files, so replacing or dropping them never deletes data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chargemart.sources.manifest import Manifest, StoredTable
from chargemart.sources.spec import TableSpec


def describe_view(
    table: TableSpec, prefix: str, location: str | None
) -> tuple[str, dict]:
    """Return the quoted name and definition of a table's view in the ``<prefix>_<layer>`` database."""
    database = f"{prefix}_{table.layer}"
    return f"{_quote_identifier(database)}.{_quote_identifier(table.name)}", {
        "database": database,
        "location": location and f"{location}/{database}.db",
        "table": table.name,
        "columns": {column.name: column.dtype for column in table.columns},
    }


def create_databases_and_views(spark: SparkSession, manifest: Manifest) -> None:
    """Create any missing databases, then create or replace the manifest's views in registration order."""
    for database, location in {
        view["database"]: view["location"] for view in manifest.views.values()
    }.items():
        location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
        )
    for name, view in manifest.views.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {_build_select(view['columns'], manifest.visible[view['table']])}"
        )


def _build_select(dtypes: dict[str, str], table: StoredTable) -> str:
    """Build a SELECT of the table's columns, plus its partition columns to allow partition pruning."""
    if not table.folders:
        null_select_list = ", ".join(
            f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
            for name, dtype in dtypes.items()
        )
        partition_exprs = [
            f"{expression} AS {_quote_identifier(name)}"
            for name, expression in table.partition_by.items()
        ]
        return f"SELECT {', '.join(['*', *partition_exprs])} FROM (SELECT {null_select_list}) LIMIT 0"
    cast_exprs = [
        f"CAST({_quote_identifier(name)} AS {dtype}) AS {_quote_identifier(name)}"
        for name, dtype in dtypes.items()
    ]
    select_list = ", ".join([*cast_exprs, *map(_quote_identifier, table.partition_by)])
    active_files_filter = (
        f" WHERE _metadata.file_path NOT IN ({', '.join(map(_quote_literal, table.retired))})"
        if table.retired
        else ""
    )
    return " UNION ALL ".join(
        f"SELECT {select_list} FROM parquet.{_quote_identifier(folder)}{active_files_filter}"
        for folder in table.folders
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
