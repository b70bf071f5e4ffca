"""Shared test helpers for running reference SQL, comparing rows and writing test tables."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from importlib import resources
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import CHUNK_LINES, RETAIL, Table
from tillhouse.session import overridden

if "TEST_DATA_DIR" not in os.environ:
    raise pytest.UsageError(
        "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
    )
DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TABLES = {table.name: table for table in (*RETAIL.tables, CHUNK_LINES)}
# Maps each scenario to the names of its Spark session and table fixtures.
SCENARIOS = {
    "sample": ("spark", "sample_tables"),
    "dirty-unbroadcast": ("shuffling_spark", "dirty_tables"),
    "empty": ("spark", "empty_tables"),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def get_selected_param_values(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's distinct values across selected tests using this fixture instance."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    values = (
        params[param_name]
        for params in test_params
        if params.get(request.fixturename) == request.param
    )
    return list(dict.fromkeys(values))


def reference_sql(package: str, name: str) -> str:
    return (resources.files(f"tillhouse.{package}") / "sql" / f"{name}.sql").read_text()


def run_sql(sql: str, tables_dir: Path) -> tuple[list[str], list[tuple]]:
    """Query a directory's Parquet tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in tables_dir.glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                files = path if path.is_file() else path / "**" / "*.parquet"
                conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: Path) -> list[tuple]:
    columns, expected = run_sql(sql, tables_dir)
    assert actual.columns == columns
    assert_same_rows(actual.collect(), expected)
    return expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, allowing rounding error for doubles only."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_equal(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def write_rows(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file with the table's schema, filling missing columns with null."""
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no columns {unknown_columns}"
    columns = {
        name: _arrow_column([row.get(name) for row in rows], sql_type)
        for name, sql_type in table.columns.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(tables_dir: Path, **rows: Iterable[Mapping]) -> Path:
    """Write every table to a directory. Tables not listed in ``rows`` are written empty."""
    for name, table in TABLES.items():
        write_rows(tables_dir / f"{name}.parquet", table, rows.get(name, ()))
    return tables_dir


def make_landing_rows(files: Mapping[tuple[int, str], Sequence[str]]) -> list[dict]:
    """Build landing table rows from file lines keyed by batch ID and path."""
    return [
        {"batch_id": batch_id, "file_path": path, "line_no": line_no, "line": line}
        for (batch_id, path), lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_delimited_line(table_name: str, **values: object) -> str:
    """Build a pipe-delimited line for a table, leaving unspecified columns empty."""
    assert set(values) <= set(TABLES[table_name].columns)
    return "|".join(
        str(values.get(column, "")) for column in TABLES[table_name].columns
    )


def make_sale_line(
    item_sk: object, ticket_number: object, net_paid: object = ""
) -> str:
    return make_delimited_line(
        "store_sales",
        ss_item_sk=item_sk,
        ss_ticket_number=ticket_number,
        ss_net_paid=net_paid,
    )


def read_parts(parts_dir: Path) -> list[str]:
    """Read the lines of a directory's text part files in filename order."""
    text = "".join(part.read_text() for part in sorted(parts_dir.glob("part-*")))
    return text.split("\n")[:-1]


def shuffle_files(spark: SparkSession) -> set[str]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file.name
        for local_dir in local_dirs
        for file in Path(str(local_dir)).glob("*/shuffle_*.data")
    }


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_table_scan(rows: DataFrame, table_name: str) -> str:
    """Return the table's only scan in the physical plan, with untruncated filters and columns."""
    with overridden(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        lines = physical_plan(rows).splitlines()
    (scan,) = (line for line in lines if "Scan " in line and table_name in line)
    return scan


def _arrow_column(values: list, sql_type: str) -> pa.Array:
    if sql_type in _ARROW_TYPES:
        return pa.array(values, _ARROW_TYPES[sql_type])
    decimals = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(decimals, pa.decimal128(*map(int, re.findall(r"\d+", sql_type))))


def _sort_key(row: tuple) -> list[tuple]:
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected
