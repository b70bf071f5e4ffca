"""Insert-only merge of delivered lines into an existing table, keeping its primary key unique."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import Measure, count, matching, money
from tillhouse.loading.parsing import fault, get_valid_lines, typed_rows
from tillhouse.loading.target import REJECTED, TargetTable
from tillhouse.model import RETAIL
from tillhouse.operators import (
    broadcast_if_small,
    extend,
    project,
    stack,
    summarize,
    thin,
)
from tillhouse.sources import Mart, Source, Tables, open_tables
from tillhouse.sources.deliveries import (
    CHUNK_EXPR,
    LINE_KEY,
    Deliveries,
    get_invalid_lines,
    open_deliveries,
    table_paths,
)
from tillhouse.sources.mart import normalize_fact_columns
from tillhouse.storage import Location, checkpoint, output_folder, workspace

_SALES = RETAIL["store_sales"]


class VerificationError(RuntimeError):
    """Raised when a written table does not contain the expected rows."""


def append_new_sales(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
    deliveries: Source | None = None,
) -> DataFrame:
    """Insert delivered store sales with new keys and return merge outcome counts per delivery.

    If the table does not exist in `target`, it is initialized as a copy of the source table. Lines
    are read from `deliveries`, which defaults to the source. Existing rows are left unchanged, and
    a rerun inserts nothing.
    """
    tables = open_tables(spark, source)
    sales = TargetTable(spark, output_folder(spark, target, "append"), _SALES)
    sales.create_if_absent(tables.table(_SALES.name))
    with open_deliveries(spark, deliveries or tables) as incoming:
        net_paid = money("ss_net_paid").or_zero()
        return merge_new_keys(incoming, sales, chunks, inserted_net_paid=net_paid)


def import_verify_report(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
    deliveries: Source | None = None,
) -> DataFrame:
    """Append new store sales, verify the table's row count, and report revenue from that table.

    The report has a row per year and category; `added_count` counts rows loaded from deliveries.
    """
    tables = open_tables(spark, source)
    folder = output_folder(spark, target, "import")
    sales = TargetTable(spark, folder, _SALES)
    initial_count = (
        sales.rows() if sales.loads() else tables.table(_SALES.name)
    ).count()
    outcomes = append_new_sales(
        spark, tables, folder, chunks=chunks, deliveries=deliveries
    )
    inserted_count = outcomes.selectExpr("coalesce(sum(inserted), 0)").first()[0]
    merged_sales = sales.rows()
    verify_row_count(merged_sales, initial_count + inserted_count)
    return _category_revenue(spark, tables, merged_sales)


def verify_row_count(df: DataFrame, expected: int) -> None:
    if (actual := df.count()) != expected:
        raise VerificationError(f"the table has {actual} rows instead of {expected}")


def merge_new_keys(
    deliveries: Deliveries,
    target: TargetTable,
    chunks: int | None,
    **insert_measures: Measure,
) -> DataFrame:
    """Insert the first valid line for each key not already in the table, in a single load.

    Returns counts per `batch_id` of lines that were `rejected` as invalid, had a key already
    `present`, were `duplicates` of an earlier line, or were `inserted`, plus `insert_measures`
    aggregated over the inserted rows.
    """
    table = target.table
    key = list(table.primary_key)
    if not key:
        raise ValueError(f"{table.name} has no primary key to merge on")
    deliveries.expect(table.name, chunks)
    lines = deliveries.lines(matching(file_path=table_paths(table.name, chunks)))
    with workspace(target.spark) as staging, target.loading() as load:
        rejected = load.record(REJECTED, get_invalid_lines(lines, fault(table)))
        valid = staging.stage(
            typed_rows(get_valid_lines(lines, fault(table), rejected), table, LINE_KEY)
        )
        existing_keys = thin(target.rows().select(*key), valid, key).distinct()
        inserted = load.write_rows(
            _deduplicate_by_key(valid, key).join(existing_keys, key, "left_anti")
        )
        return checkpoint(
            _count_merge_outcomes(rejected, valid, inserted, key, insert_measures)
        )


def _count_merge_outcomes(
    rejected: DataFrame,
    valid: DataFrame,
    inserted: DataFrame,
    key: list[str],
    insert_measures: Mapping[str, Measure],
) -> DataFrame:
    new_keys = broadcast_if_small(project(inserted, *key, is_new="TRUE"))
    flagged_lines = valid.select(*LINE_KEY, *key).distinct().join(new_keys, key, "left")
    outcomes = [
        project(rejected, "batch_id", fate="'rejected'"),
        project(flagged_lines, "batch_id", fate="if(is_new, 'new', 'present')"),
        extend(inserted, fate="'inserted'"),
    ]
    counts = {
        outcome: count().where(matching(fate=outcome))
        for outcome in ("rejected", "present", "new", "inserted")
    }
    return summarize(
        stack(outcomes), by=["batch_id"], **counts, **insert_measures
    ).selectExpr(
        "batch_id",
        "rejected",
        "present",
        "new - inserted AS duplicates",
        "inserted",
        *insert_measures,
    )


def _deduplicate_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the first row per key. Spark applies this per task before the shuffle, limiting skew."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY batch_id, chunk, line_no)"
    return extend(extend(df, chunk=CHUNK_EXPR), turn=row_number).where("turn = 1")


def _category_revenue(
    spark: SparkSession, tables: Tables, sales: DataFrame
) -> DataFrame:
    mart = Mart(spark, tables)
    return summarize(
        normalize_fact_columns(sales),
        mart.calendar("d_year"),
        mart.items("i_category"),
        by=["d_year", "i_category"],
        line_count=count(),
        added_count=count("batch_id"),
        revenue=money("ext_sales_price"),
    )
