"""Helpers for building small tables and comparing results with DuckDB."""

from __future__ import annotations

import inspect
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargemart.definitions import read_sql_definition
from chargemart.jobs import JOBS
from chargemart.schema import (
    CORE_TABLES,
    INSURANCE_LINES,
    INSURANCE_RAW,
    WAREHOUSE_TABLES,
)
from chargemart.sources.spec import TableSpec

INPUT_TABLES = (INSURANCE_LINES, INSURANCE_RAW, *CORE_TABLES, *WAREHOUSE_TABLES)

# The run timestamp used by the SQL definitions that include one in their output.
REFERENCE_RUN_TIME = datetime(2026, 1, 1, 2, tzinfo=timezone.utc)


def write_rows(path: Path, table: TableSpec, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(
    data_dir: Path, rows_by_table: Mapping[TableSpec, Iterable[Sequence]]
) -> str:
    """Write all input tables to ``data_dir``. Tables missing from ``rows_by_table`` are written empty."""
    for table in INPUT_TABLES:
        write_rows(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that types and rows match in the expected columns, with a 1e-9 tolerance for floats."""
    # Sort by float columns last so that rounding errors do not affect the row order.
    columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    assert {name: actual[name].type for name in columns} == {
        name: expected[name].type for name in columns
    }
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        to_sorted_tuples(actual.select(columns)),
        to_sorted_tuples(expected.select(columns)),
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{columns}: {got} is not {wanted}"


def assert_matches_reference_sql(
    spark: SparkSession, job_name: str, data_dir: str
) -> int:
    """Assert that a job's output matches its reference SQL, and return the row count."""
    expected = run_sql(data_dir, read_sql_definition(job_name))
    job_kwargs = (
        {"run_time": REFERENCE_RUN_TIME}
        if "run_time" in inspect.signature(JOBS[job_name]).parameters
        else {}
    )
    assert_same_rows(JOBS[job_name](spark, data_dir, **job_kwargs).toArrow(), expected)
    return expected.num_rows


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def get_scanned_files(df: DataFrame) -> set[str]:
    return {path for [path] in df.select(F.input_file_name()).distinct().collect()}


def read_file_contents(directory: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }
