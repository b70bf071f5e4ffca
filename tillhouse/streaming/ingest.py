"""Ingest chunk files incrementally as their lines arrive in the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import count, matching, money
from tillhouse.loading.parsing import fault, get_valid_lines, typed_rows
from tillhouse.loading.target import MAX_LOADS, REJECTED, TargetTable
from tillhouse.model import CHUNK_LINES, RETAIL
from tillhouse.operators import stack, summarize
from tillhouse.sources import Folder
from tillhouse.sources.deliveries import (
    CHUNK_EXPR,
    FILE_KEY,
    LINE_KEY,
    get_invalid_lines,
    table_paths,
)
from tillhouse.storage import Location, output_folder
from tillhouse.streaming.exactly_once import (
    FILES_PER_BATCH,
    get_seen_keys,
    start_loading,
    get_new_records,
)


def stream_sales_chunk_ingest(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    chunks: int = 4,
    every: str | None = None,
) -> DataFrame:
    """Ingest store sales lines from the landing table and return totals per chunk file.

    If the trigger interval `every` is set, keep ingesting until the query is stopped.
    """
    sales_table = TargetTable(
        spark, output_folder(spark, target, "ingest"), RETAIL["store_sales"]
    )
    start_chunk_ingest(
        spark, source, sales_table, chunks=chunks, every=every
    ).awaitTermination()
    measures = {
        "loaded_lines": count().where("reason IS NULL"),
        "rejected_lines": count("reason"),
        "net_paid": money("ss_net_paid").or_zero(),
    }
    file_totals_df = summarize(
        _get_processed_lines(sales_table), by=FILE_KEY, **measures
    )
    return file_totals_df.selectExpr("batch_id", f"{CHUNK_EXPR} AS chunk", *measures)


def start_chunk_ingest(
    spark: SparkSession,
    source: Location,
    target: TargetTable,
    *,
    chunks: int | None = 4,
    files_per_batch: int = FILES_PER_BATCH,
    max_loads: int = MAX_LOADS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends valid lines to `target` exactly once and records rejected lines.

    A file can span several batches, so each line is validated independently. If the trigger
    interval `every` is set (e.g. "1 minute"), the query keeps running; otherwise it stops after
    processing all available data.
    """
    table = target.table

    def load_batch(batch_df: DataFrame) -> None:
        target.compact(max_loads)
        with target.loading() as pending_load:
            processed_df = _get_processed_lines(target).where("batch_id IS NOT NULL")
            seen_keys_df = get_seen_keys(
                processed_df, batch_df, LINE_KEY, blocks=FILE_KEY
            )
            rejected_df = pending_load.record(
                REJECTED,
                get_new_records(
                    get_invalid_lines(batch_df, fault(table)), seen_keys_df
                ),
            )
            valid_df = get_new_records(
                get_valid_lines(batch_df, fault(table), rejected_df), seen_keys_df
            )
            pending_load.write_rows(typed_rows(valid_df, table, LINE_KEY))

    landing_df = Folder(spark, source).stream(CHUNK_LINES.name, files_per_batch)
    table_lines_df = landing_df.where(
        matching(file_path=table_paths(table.name, chunks))
    )
    return start_loading(
        table_lines_df.select(*LINE_KEY, "line"), target, load_batch, every
    )


def _get_processed_lines(target: TargetTable) -> DataFrame:
    return stack([target.rows(), target.records(REJECTED)])
