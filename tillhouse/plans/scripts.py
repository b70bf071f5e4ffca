"""Run user-supplied SQL files against the same sources as the built-in reports."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import RETAIL, Schema
from tillhouse.plans.placement import Placement
from tillhouse.plans.suite import run_reports
from tillhouse.session import overridden
from tillhouse.sources import Source, Tables, open_tables
from tillhouse.sources.tables import list_existing_tables
from tillhouse.storage import Location, output_folder

# Matches quoted text, a comment, or a semicolon outside both.
_SQL_SPLIT_PATTERN = re.compile(
    r"""('(?:\\.|[^'\\])*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/|;)""", re.DOTALL
)
_DAY_INTERVAL_PATTERN = re.compile(r"([+-])\s*(\d+)\s+days\b", re.IGNORECASE)
_RESOLVE_LOCK = threading.Lock()
_ANSI_QUOTING_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def run_sql_files(
    spark: SparkSession,
    source: Source,
    files: Iterable[Location],
    target: Location | None = None,
    *,
    schema: Schema = RETAIL,
    workers: int = 4,
) -> DataFrame:
    """Run the queries in local SQL files and write each result under its file's name.

    Double-quoted identifiers and intervals such as `+ 14 days` are supported. Unqualified tables
    in the schema are read from `source`. With a placement, each table in a query is read from a
    random source, while `catalog.schema.table` is read from the source it names.
    """
    tables = open_tables(spark, source, schema)
    names = list_existing_tables(tables, schema)
    queries = {}
    for file in map(Path, files):
        statements = split_statements(file.read_text(encoding="utf-8"))
        for number, statement in enumerate(statements, 1):
            name = f"{file.stem}_{number}" if len(statements) > 1 else file.stem
            if name in queries:
                raise ValueError(f"two queries would be delivered as {name}")
            queries[name] = partial(_resolve_query, statement=statement, names=names)
    with overridden(spark, _ANSI_QUOTING_CONF):
        return run_reports(
            spark, tables, names, queries, output_folder(spark, target, "sql"), workers
        )


def split_statements(script: str) -> list[str]:
    """Split a SQL script on semicolons, dropping line comments and empty statements."""
    statements = [""]
    for token in _SQL_SPLIT_PATTERN.split(script):
        if token == ";":
            statements.append("")
        elif not token.startswith("--"):
            statements[-1] += token
    return [statement.strip() for statement in statements if statement.strip()]


def to_spark_dialect(statement: str, namespaces: Mapping[tuple[str, str], str]) -> str:
    """Rewrite day intervals to Spark SQL and map `catalog.schema` prefixes to `namespaces`."""

    def rewrite_fragment(sql: str) -> str:
        for (catalog, schema), namespace in namespaces.items():
            sql = re.sub(
                rf"\b{re.escape(f'{catalog}.{schema}.')}", f"{namespace}.", sql
            )
        return _DAY_INTERVAL_PATTERN.sub(r"\1 INTERVAL '\2' DAY", sql)

    # SQL code alternates with quoted text and comments, which must not be rewritten.
    tokens = _SQL_SPLIT_PATTERN.split(statement)
    tokens[::2] = map(rewrite_fragment, tokens[::2])
    return "".join(tokens)


def _resolve_query(
    spark: SparkSession, tables: Tables, statement: str, names: Iterable[str]
) -> DataFrame:
    """Resolve a query against temporary views of the tables it references."""
    query = to_spark_dialect(
        statement, tables.namespaces if isinstance(tables, Placement) else {}
    )
    referenced = [
        name for name in names if re.search(rf"(?<![\w.]){name}(?![\w.])", query, re.I)
    ]
    # Temporary views are session-scoped, so resolve one query at a time.
    with _RESOLVE_LOCK, ExitStack() as cleanup:
        for name in referenced:
            tables.table(name).createTempView(name)
            cleanup.callback(spark.catalog.dropTempView, name)
        return _rename_duplicate_columns(spark.sql(query))


def _rename_duplicate_columns(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names with their position, since tables require unique names."""
    counts = Counter(name.lower() for name in df.columns)
    indexed_cols = enumerate(df.columns, 1)
    return df.toDF(
        *(
            f"{name}_{i}" if counts[name.lower()] > 1 else name
            for i, name in indexed_cols
        )
    )
