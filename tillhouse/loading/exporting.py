"""Export tables to chunk files or to a database."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import count, literal, total
from tillhouse.loading.merging import verify_row_count
from tillhouse.loading.parsing import format_line_expr
from tillhouse.model import RETAIL, Schema, Table
from tillhouse.operators import extend, literal_rows, project, summarize
from tillhouse.session import run_concurrently
from tillhouse.sources import Source, open_tables
from tillhouse.sources.databases import build_read_options, read_table, write_table
from tillhouse.sources.deliveries import CHUNK_TABLE_EXPR, chunk_path
from tillhouse.sources.manifests import MANIFEST, write_manifest
from tillhouse.sources.registry import SourceConfig
from tillhouse.sources.tables import get_declared_tables
from tillhouse.storage import Location, Storage, escape_glob, output_folder


def export_chunk_files(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
    escaped: bool = False,
) -> DataFrame:
    """Write tables as a delivery of delimited chunk files, for a database's bulk loader or ours.

    Returns line and character counts per file, read back from the output. See `write_delivery`.
    """
    folder = output_folder(spark, target, "export")
    files = write_delivery(
        spark,
        source,
        folder,
        chunks=chunks,
        tables=tables,
        schema=schema,
        escaped=escaped,
    )
    lines = spark.read.text([escape_glob(path) for path in files])
    part_stats = summarize(
        project(lines, "value", part="_metadata.file_path"),
        by=["part"],
        lines=count(),
        chars=total("length(value)"),
    )
    stats = extend(
        part_stats, file_path="substring_index(substring_index(part, '/', -3), '/', 2)"
    )
    return summarize(
        extend(stats, table_name=CHUNK_TABLE_EXPR),
        by=["table_name", "file_path"],
        line_count=total("lines"),
        char_count=total("chars"),
    )


def export_escaped_files(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
) -> DataFrame:
    """Export all tables with backslash escaping, so special characters cannot fail the job."""
    return export_chunk_files(spark, source, target, chunks=chunks, escaped=True)


def write_delivery(
    spark: SparkSession,
    source: Source,
    folder: str,
    *,
    chunks: int,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
    escaped: bool = False,
    workers: int = 8,
) -> list[str]:
    """Write the tables' chunk files, then their manifest, and return the chunk file paths.

    Rows are assigned to chunks by hash without a shuffle, so each chunk is a folder of part files.
    """
    source_tables = open_tables(spark, source, schema)
    storage = Storage(spark)
    with storage.own_folder(folder, "_unpublished") as staging:
        delivery = f"{staging}/delivery"

        def export(table: Table) -> list[str]:
            chunk = f"pmod(xxhash64(*), {literal(chunks)}) + 1"
            lines = project(
                source_tables.table(table.name),
                chunk=chunk,
                line=format_line_expr(table),
            )
            lines.write.partitionBy("chunk").text(f"{staging}/{table.name}.text")
            names = []
            for partition_dir in storage.glob(
                f"{staging}/{table.name}.text", "chunk=*"
            ):
                names.append(
                    chunk_path(
                        table.name, int(partition_dir.rpartition("=")[2]), chunks
                    )
                )
                storage.rename(partition_dir, f"{delivery}/{names[-1]}")
            return names

        selected = schema.select(tables, escaped)
        exported = dict(
            zip(
                (t.name for t in selected),
                run_concurrently(spark, export, selected, workers),
            )
        )
        files = [name for names in exported.values() for name in names]
        if files:
            write_manifest(spark, delivery)
        manifests = (
            f"{MANIFEST}/table_name={table}"
            for table, names in exported.items()
            if names
        )
        for name in (*files, *manifests):
            storage.rename(f"{delivery}/{name}", f"{folder}/{name}")
    return [f"{folder}/{name}" for name in files]


def export_to_database(
    spark: SparkSession,
    source: Source,
    database: SourceConfig,
    *,
    replace: bool = False,
    schema: Schema = RETAIL,
) -> DataFrame:
    """Copy the tables listed in `database.tables` into the database and verify their row counts.

    Each task commits its own rows. A task that is lost just after committing is retried and writes
    duplicates; verification then fails, and the table can be re-exported with `replace`.
    """
    source_tables = open_tables(spark, source, schema)
    declared = get_declared_tables(schema)
    report_rows = []
    for name in database.tables:
        df = source_tables.table(name)
        row_count = df.count()
        write_table(df, database.location, name, database.options, replace)
        options = build_read_options(
            spark, database.location, name, declared.get(name), database.options
        )
        verify_row_count(read_table(spark, options), row_count)
        report_rows.append((database.name, name, row_count))
    columns = {"source_name": "string", "table_name": "string", "row_count": "bigint"}
    return literal_rows(spark, columns, report_rows)
