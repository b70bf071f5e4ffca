"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse import audits, loading, plans, streaming
from tillhouse.configuration import is_configuration, read_configuration
from tillhouse.model import RETAIL, Schema, schema_from_ddl
from tillhouse.operators import stack
from tillhouse.reports import REPORTS
from tillhouse.session import build_session
from tillhouse.sources.registry import read_sources

# Each argument is named after its job parameter; if it is omitted, the job's default applies.
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "source": {"help": "folder of tables or of delivered files"},
    "sources": {
        "help": "JSON or YAML list of sources, or a folder to stand in for three"
    },
    "target": {"help": "folder to write to"},
    "files": {"nargs": "+", "help": "SQL files"},
    "--chunks": {"type": int, "help": "number of chunk files per table"},
    "--combined": {
        "dest": "chunks",
        "action": "store_const",
        "const": None,
        "help": "read one combined file per table instead of chunks",
    },
    "--lenient": {
        "action": "store_true",
        "help": "repair bad lines instead of failing their file",
    },
    "--escaped": {
        "action": "store_true",
        "help": "the files spell text with backslash escapes",
    },
    "--other": {
        "help": "folder of the tables to compare with (default: <table>_copy beside each)"
    },
    "--name": {"help": "name to register the tables under (default: mart)"},
    "--max-loads": {
        "type": int,
        "help": "load folders to leave per table at most (default: 32)",
    },
    "--deliveries": {"help": "folder of delivered files, if not the source"},
    "--max-lines": {"type": int, "help": "lines per file (default: 1000)"},
    "--tables": {
        "nargs": "+",
        "default": None,
        "help": "tables to work on (default: all)",
    },
    "--schema": {
        "nargs": "+",
        "metavar": "DDL",
        "help": "DDL files that define the tables",
    },
    "--replace": {
        "action": "store_true",
        "help": "empty existing database tables first",
    },
    "--reports": {
        "nargs": "+",
        "help": "report codes, numbers or names (default: all)",
    },
    "--parameters": {"help": "JSON or YAML file with parameters per report"},
    "--mapping": {
        "help": "JSON or YAML file of catalogs and schemas to spread the tables over"
    },
    "--seed": {"type": int, "help": "seed of the placement (default: 0)"},
    "--every": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "--workers": {"type": int, "help": "tables or queries to work on side by side"},
}
_TABLE_OPTIONS = ("--tables", "--schema")
_FILE_OPTIONS = ("--escaped", *_TABLE_OPTIONS)
# Commands that support both chunked and combined files require exactly one of these options.
_LAYOUT_OPTIONS = ("--chunks", "--combined")
_PLACEMENT_OPTIONS = ("--mapping", "--seed", "--schema", "--workers")


class Command(NamedTuple):
    """A job and its arguments. Fails if any row matches `fails_if` or none match `succeeds_if`."""

    job: Callable[..., DataFrame]
    arguments: Sequence[str]
    fails_if: str | None = None
    succeeds_if: str | None = None

    def has_failed(self, result_df: DataFrame) -> bool:
        if self.succeeds_if and result_df.where(self.succeeds_if).isEmpty():
            return True
        return bool(self.fails_if) and not result_df.where(self.fails_if).isEmpty()


def create_tables(spark: SparkSession, target: str, **selection: Any) -> DataFrame:
    """Create any missing tables and return the row counts of all selected tables."""
    loading.create_tables(spark, target, **selection)
    return audits.audit_table_counts(spark, target, **selection)


def compact_tables(
    spark: SparkSession,
    target: str,
    tables: Sequence[str] | None = None,
    schema: Schema = RETAIL,
    **bound: int,
) -> DataFrame:
    """Compact each table's small loads and return the tables' row counts."""
    for table in schema.select(tables):
        loading.TargetTable(spark, target, table).compact(**bound)
    return audits.audit_table_counts(spark, target, tables=tables, schema=schema)


def fill_databases(
    spark: SparkSession, source: str, sources: str, **options: Any
) -> DataFrame:
    """Copy tables into each of the listed databases and verify their row counts."""
    databases = read_sources(sources)
    return stack(
        loading.export_to_database(spark, source, database, **options)
        for database in databases
    )


COMMANDS = {
    "create": Command(create_tables, ("target", *_TABLE_OPTIONS)),
    "load": Command(
        loading.load_tables,
        (
            "source",
            "target",
            *_LAYOUT_OPTIONS,
            "--lenient",
            "--workers",
            *_FILE_OPTIONS,
        ),
        fails_if="status = 'failed'",
        succeeds_if="status = 'loaded'",
    ),
    "quarantine": Command(
        loading.quarantine_bad_lines, ("source", "target", "--chunks", *_FILE_OPTIONS)
    ),
    "append": Command(
        loading.append_new_sales, ("source", "target", "--chunks", "--deliveries")
    ),
    "import": Command(
        loading.import_verify_report, ("source", "target", "--chunks", "--deliveries")
    ),
    "combine": Command(loading.combine_chunk_files, ("source", "target", "--chunks")),
    "split": Command(
        loading.split_table_files, ("source", "target", "--chunks", "--max-lines")
    ),
    "export": Command(
        loading.export_chunk_files, ("source", "target", "--chunks", *_FILE_OPTIONS)
    ),
    "import-layout": Command(
        plans.import_full_layout,
        ("source", "target", "--chunks", "--name", "--workers"),
    ),
    "partition": Command(
        loading.partition_facts_by_month, ("source", "target", *_TABLE_OPTIONS)
    ),
    "compact": Command(compact_tables, ("target", "--max-loads", *_TABLE_OPTIONS)),
    "fill-databases": Command(
        fill_databases, ("source", "sources", "--replace", "--schema")
    ),
    "audit": Command(audits.audit_table_counts, ("source", *_TABLE_OPTIONS)),
    "statistics": Command(
        audits.collect_column_statistics, ("source", "target", *_TABLE_OPTIONS)
    ),
    "diff": Command(
        audits.diff_table_copies,
        ("source", "target", "--other", *_TABLE_OPTIONS),
        fails_if="TRUE",
    ),
    "cardinality": Command(audits.approx_sales_key_cardinality, ("source",)),
    "check-primary-keys": Command(
        audits.check_primary_keys,
        ("source", "target", *_TABLE_OPTIONS),
        fails_if="null_key_rows + surplus_rows > 0",
    ),
    "check-foreign-keys": Command(
        audits.check_foreign_keys,
        ("source", "target", *_TABLE_OPTIONS),
        fails_if="orphan_rows > 0",
    ),
    "register": Command(plans.register_sources, ("sources", "--schema")),
    "reconcile": Command(
        plans.reconcile_sources, ("sources", "--schema"), fails_if="NOT agrees"
    ),
    "report": Command(
        plans.run_report_suite,
        ("source", "target", "--reports", "--parameters", *_PLACEMENT_OPTIONS),
        fails_if="status = 'failed'",
    ),
    "sql": Command(
        plans.run_sql_files,
        ("source", "target", "files", *_PLACEMENT_OPTIONS),
        fails_if="status = 'failed'",
    ),
    "ingest": Command(
        streaming.stream_sales_chunk_ingest, ("source", "target", "--chunks", "--every")
    ),
    "daily-totals": Command(
        streaming.stream_daily_channel_sales, ("source", "target", "--every")
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its first result rows; return 1 if the result indicates failure."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name, master, max_rows = (options.pop(key) for key in ("command", "master", "show"))
    if name == "list":
        for code, report in REPORTS.items():
            print(f"{code:5} {report.__name__}: {_get_docstring_summary(report)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(master)
    command = COMMANDS[name]
    try:
        result_df = command.job(spark, **_resolve_job_parameters(spark, options))
    except (FileExistsError, FileNotFoundError, LookupError, ValueError) as error:
        parser.exit(2, f"{parser.prog} {name}: {type(error).__name__}: {error}\n")
    result_df.show(max_rows, truncate=False)
    return int(command.has_failed(result_df))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    parser.add_argument(
        "--master", help="Spark master URL (default: spark-submit's choice)"
    )
    parser.add_argument("--show", type=int, default=120, help="result rows to print")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the reports.")
    for name, command in COMMANDS.items():
        summary = _get_docstring_summary(command.job)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        requires_layout = set(_LAYOUT_OPTIONS) <= set(command.arguments)
        layout_group = (
            subparser.add_mutually_exclusive_group(required=True)
            if requires_layout
            else subparser
        )
        for argument in command.arguments:
            container = layout_group if argument in _LAYOUT_OPTIONS else subparser
            container.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _resolve_job_parameters(
    spark: SparkSession, options: dict[str, Any]
) -> dict[str, Any]:
    """Load files referenced by `options` and federate if given a source list, mapping or seed."""
    if "schema" in options:
        options["schema"] = _read_schema(options["schema"])
    if "parameters" in options:
        options["parameters"] = read_configuration(options["parameters"], dict)
    placement_options = {
        key: options.pop(key) for key in ("mapping", "seed") if key in options
    }
    if placement_options or is_configuration(options.get("source", "")):
        schema = options.get("schema", RETAIL)
        options["source"] = plans.federate(
            spark, options["source"], schema=schema, **placement_options
        )
    return options


def _read_schema(files: Sequence[str]) -> Schema:
    return schema_from_ddl(
        "\n".join(Path(file).read_text(errors="replace") for file in files)
    )


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
