"""Load delivered files into typed tables, tracking status per file so that loads can resume.

`source` is a folder of `.dat` files or a location containing the landing table. `target` is the
output folder for the tables; if omitted, a job writes to a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import count, literal, matching
from tillhouse.loading.parsing import (
    fatal_fault,
    fault,
    repaired_rows,
    get_valid_lines,
    typed_rows,
)
from tillhouse.loading.target import FILES, REJECTED, TargetTable
from tillhouse.model import RETAIL, Schema, Table
from tillhouse.operators import extend, project, stack, summarize
from tillhouse.session import run_concurrently
from tillhouse.sources import Source
from tillhouse.sources.deliveries import (
    CHUNK_EXPR,
    FILE_KEY,
    LINE_KEY,
    Deliveries,
    deduplicate_lines,
    open_deliveries,
    table_paths,
)
from tillhouse.storage import Location, checkpoint, output_folder

log = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"
CHUNKED_TABLES = ("store_sales", "inventory", "item")

_COUNT_COLUMNS = ("line_count", "bad_lines", "rows_loaded")


def create_tables(
    spark: SparkSession,
    target: Location,
    *,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
) -> list[TargetTable]:
    """Create the given tables (by default, all tables in the schema) if they do not exist."""
    targets = [TargetTable(spark, target, table) for table in schema.select(tables)]
    run_concurrently(spark, TargetTable.create_if_absent, targets)
    return targets


def load_tables(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int | None,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
    escaped: bool = False,
    lenient: bool = False,
    workers: int = 4,
) -> DataFrame:
    """Load tables from all their files and report the status of each expected file per delivery.

    A file is `loaded`, `failed` if it has an invalid line, or `skipped` if it was not delivered. A
    failed file does not block the others, and a rerun only attempts files not yet loaded. With
    `chunks=None` the combined files are read. Raises an error if a folder contains a table only
    with a different chunk count, or if a loaded file is redelivered with different content.
    """
    start_time = time.monotonic()
    folder = output_folder(spark, target, "load")
    targets = [
        TargetTable(spark, folder, table) for table in schema.select(tables, escaped)
    ]
    with open_deliveries(spark, source) as deliveries:
        load_table = partial(load_files, deliveries, chunks=chunks, lenient=lenient)
        run_concurrently(spark, load_table, targets, workers)
        report = checkpoint(_build_file_report(deliveries.batches(), targets, chunks))
    successful, total = report.selectExpr(
        f"count_if(status <> '{FAILED}')", "count(*)"
    ).first()
    log.info(
        "%d of %d files succeeded in %.1f s",
        successful,
        total,
        time.monotonic() - start_time,
    )
    return report


def load_chunked_tables(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
) -> DataFrame:
    """Load store sales, inventory and items, which arrive in chunks; see `load_tables`."""
    return load_tables(spark, source, target, chunks=chunks, tables=CHUNKED_TABLES)


def load_sales_chunks(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
) -> DataFrame:
    """Load each store sales chunk atomically and return the loaded rows.

    Use `failed_files` to list the files that need a retry.
    """
    return _load_and_select_rows(spark, source, target, RETAIL["store_sales"], chunks)


def load_combined_addresses(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Load each combined address file atomically and return the loaded rows."""
    return _load_and_select_rows(
        spark, source, target, RETAIL["customer_address"], chunks=None
    )


def load_items_lenient(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
) -> DataFrame:
    """Load the item chunks, repairing invalid lines where possible, and return the loaded rows."""
    return _load_and_select_rows(
        spark, source, target, RETAIL["item"], chunks, lenient=True
    )


def load_files(
    deliveries: Deliveries,
    target: TargetTable,
    chunks: int | None,
    lenient: bool = False,
) -> None:
    """Load a table's files that are not loaded yet, creating the table if it does not exist.

    Strict mode accepts a file only if all its lines are valid. Lenient mode nulls invalid values
    and rejects only lines missing a required value. Both modes record rejected lines.
    File status is derived from counts alone, so no task has to hold an entire file.
    """
    table = target.table
    deliveries.expect(table.name, chunks)
    is_new = target.create_if_absent()
    validate, parse = (fatal_fault, repaired_rows) if lenient else (fault, typed_rows)
    path_filter = matching(file_path=table_paths(table.name, chunks))
    with target.loading() as load:
        loaded_files = (
            None if is_new else target.records(FILES).where(matching(status=LOADED))
        )
        files, invalid_lines, lines = deliveries.read(
            path_filter, validate(table), loaded_files
        )
        if not is_new:
            files = _filter_new_files(files, loaded_files)
            if files.isEmpty():
                return
            invalid_lines = invalid_lines.join(files, FILE_KEY, "left_semi")
        rejected = load.record(REJECTED, invalid_lines)
        files = load.record(FILES, _with_load_status(files, rejected, lenient))
        candidate_lines = (
            get_valid_lines(lines, validate(table), rejected) if lenient else lines
        )
        accepted = deduplicate_lines(
            candidate_lines, files.where(matching(status=LOADED))
        )
        load.write_rows(parse(accepted, table, LINE_KEY))


def file_outcomes(target: TargetTable) -> DataFrame:
    """Return the outcome of the latest load attempt for each of a table's files."""
    return _get_latest_records(target.records(FILES), FILE_KEY)


def failed_files(target: TargetTable) -> DataFrame:
    """Return the files not yet loaded because of invalid lines; the next load retries them."""
    return file_outcomes(target).where(matching(status=FAILED))


def rejected_lines(target: TargetTable) -> DataFrame:
    """Return a table's rejected lines from all jobs, excluding files that have since been fixed."""
    attempts = file_outcomes(target).selectExpr(*FILE_KEY, "load_id AS last_attempt")
    lines = _get_latest_records(target.records(REJECTED), LINE_KEY).join(
        attempts, FILE_KEY, "left"
    )
    return lines.where("load_id >= coalesce(last_attempt, load_id)").drop(
        "last_attempt"
    )


def _get_latest_records(df: DataFrame, key: list[str]) -> DataFrame:
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY load_id DESC)"
    )
    return extend(df, age=row_number).where("age = 1").drop("age")


def _filter_new_files(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the files not yet loaded. Raise if an already loaded file's content has changed."""
    previous = project(
        loaded_files, *FILE_KEY, was="struct(line_count, checksum, stamp)"
    )
    joined = checkpoint(files.join(previous, FILE_KEY, "left"))
    conflict = joined.where(
        "line_count <> was.line_count OR checksum <> was.checksum"
    ).first()
    if conflict:
        raise ValueError(
            f"{conflict.file_path} of batch {conflict.batch_id} was loaded with other content"
            f" ({conflict.was.stamp or 'from a landing table'}); deliver it under a new batch_id"
        )
    return joined.where("was IS NULL").drop("was")


def _with_load_status(
    files: DataFrame, rejected: DataFrame, lenient: bool
) -> DataFrame:
    rejected_counts = summarize(rejected, by=FILE_KEY, bad_lines=count())
    files = files.join(rejected_counts, FILE_KEY, "left").fillna({"bad_lines": 0})
    is_accepted = "TRUE" if lenient else "bad_lines = 0"
    return extend(
        files,
        status=f"if({is_accepted}, {literal(LOADED)}, {literal(FAILED)})",
        rows_loaded=f"if({is_accepted}, line_count - bad_lines, 0)",
    )


def _build_file_report(
    batches: DataFrame, targets: list[TargetTable], chunks: int | None
) -> DataFrame:
    files = ", ".join(
        f"({literal(target.table.name)}, {literal(path)})"
        for target in targets
        for path in table_paths(target.table.name, chunks)
    )
    expected = batches.selectExpr(
        "batch_id", f"inline(array({files})) AS (table_name, file_path)"
    )
    return project(
        expected.join(stack(map(file_outcomes, targets)), FILE_KEY, "left"),
        "batch_id",
        "table_name",
        chunk=CHUNK_EXPR,
        status=f"coalesce(status, {literal(SKIPPED)})",
        **{name: f"coalesce({name}, 0)" for name in _COUNT_COLUMNS},
    )


def _load_and_select_rows(
    spark: SparkSession,
    source: Source,
    target: Location | None,
    table: Table,
    chunks: int | None,
    lenient: bool = False,
) -> DataFrame:
    target_table = TargetTable(
        spark, output_folder(spark, target, f"load-{table.name}"), table
    )
    with open_deliveries(spark, source) as deliveries:
        load_files(deliveries, target_table, chunks, lenient)
    chunk = [f"{CHUNK_EXPR} AS chunk"] if chunks else []
    repaired = ["repaired"] if lenient else []
    return target_table.rows().selectExpr(
        "batch_id", *chunk, "line_no", *table.columns, *repaired
    )
