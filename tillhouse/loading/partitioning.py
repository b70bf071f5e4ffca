"""Partition fact tables by month so that date-filtered reports can use partition pruning."""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import count, filled, highest, literal, lowest, total
from tillhouse.loading.merging import verify_row_count
from tillhouse.model import RETAIL, Schema, Table
from tillhouse.operators import extend, lookup, stack, summarize
from tillhouse.session import run_concurrently
from tillhouse.sources import Mart, Source, open_tables
from tillhouse.sources.tables import MONTH_COLUMNS
from tillhouse.storage import (
    Location,
    Storage,
    escape_glob,
    output_folder,
    write_and_read_back,
)


def partition_facts_by_month(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
) -> DataFrame:
    """Write each fact table partitioned by year and month, and return partition statistics.

    Rows without a known year and month share a partition in which both are null. A table is
    published only after its row count is verified. An existing table, as when `target` is the
    source itself, is moved to `<name>.retired`. Rerun this after the date dimension changes.
    """
    source_tables = open_tables(spark, source, schema)
    storage = Storage(spark)
    folder = output_folder(spark, target, "by-month")
    month_dim = Mart(spark, source_tables).calendar(
        *MONTH_COLUMNS, where=filled(*MONTH_COLUMNS)
    )
    fact_tables = [table for table in schema.select(tables) if _is_fact(table)]
    if not fact_tables:
        raise ValueError("none of the tables is a fact table")

    def partition_table(table: Table) -> DataFrame:
        source_df = source_tables.table(table.name)
        path = f"{folder}/{table.name}.parquet"
        # Rebalancing writes a small month as one file and splits a large one across many tasks.
        partitioned_df = (
            lookup(source_df, month_dim.via(table.date_key).optional())
            .select(*table.columns, *MONTH_COLUMNS)
            .hint("rebalance", *MONTH_COLUMNS)
            .sortWithinPartitions(*MONTH_COLUMNS, table.date_key)
        )
        with storage.publishing(path) as staging_path:
            verify_row_count(
                write_and_read_back(partitioned_df, staging_path, MONTH_COLUMNS),
                source_df.count(),
            )
            if storage.exists(path):
                storage.rename(path, f"{folder}/{table.name}.retired/{time.time_ns()}")
        return _summarize_partitions(
            spark.read.schema(partitioned_df.schema).parquet(escape_glob(path)), table
        )

    return stack(
        run_concurrently(spark, partition_table, fact_tables, workers=len(fact_tables))
    )


def _is_fact(table: Table) -> bool:
    return table.date_key is not None and table.primary_key != (table.date_key,)


def _summarize_partitions(df: DataFrame, table: Table) -> DataFrame:
    quantity_expr = next(
        (name for name in table.columns if "quantity" in name), "bigint(NULL)"
    )
    file_stats = summarize(
        extend(df, table_name=literal(table.name), file="_metadata.file_path"),
        by=["table_name", *MONTH_COLUMNS, "file"],
        row_count=count(),
        first_date_sk=lowest(table.date_key),
        last_date_sk=highest(table.date_key),
        quantity=total(quantity_expr),
    )
    return summarize(
        file_stats,
        by=["table_name", *MONTH_COLUMNS],
        row_count=total("row_count"),
        first_date_sk=lowest("first_date_sk"),
        last_date_sk=highest("last_date_sk"),
        quantity=total("quantity"),
        file_count=count(),
    )
