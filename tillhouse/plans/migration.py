"""Migrate a data mart from the compact layout to the 25 separate tables via delimited files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import check_primary_keys, count_orphan_rows
from tillhouse.audits.counts import count_rows
from tillhouse.functions import literal, money, total
from tillhouse.loading import VerificationError, load_tables
from tillhouse.loading.exporting import write_delivery
from tillhouse.model import CHANNELS, SEPARATE, ZIP_LIST, ddl_of
from tillhouse.model.separate import get_returns_column_mapping
from tillhouse.operators import project, stack, summarize
from tillhouse.sources import Folder, Source, Tables
from tillhouse.sources.layouts import SeparateTables
from tillhouse.sources.registry import SourceConfig, register
from tillhouse.storage import Location, Storage, checkpoint, output_folder


def import_full_layout(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
    name: str = "mart",
    workers: int = 8,
) -> DataFrame:
    """Export a data mart as the 25 separate tables, then load, validate and register them.

    The new directory `target` holds the exported `delivery` and its manifest, the loaded `tables`
    (a valid source for any report) and the key `violations`. A later process can use `sources.json`
    and `schema.sql` to re-register the tables under `name` without a metastore.

    Returns per-table counts of all rows, primary key duplicates (excluding the first row per key)
    and rows with orphaned foreign keys, plus the returned and credited amounts for returns tables.
    """
    output_dir = output_folder(spark, target, "full-layout")
    storage = Storage(spark)
    delivery_dir, tables_dir, violations_dir = (
        f"{output_dir}/{x}" for x in ("delivery", "tables", "violations")
    )
    source_tables = SeparateTables(spark, source)
    options = {
        "chunks": chunks,
        "schema": SEPARATE,
        "escaped": True,
        "workers": workers,
    }
    write_delivery(spark, source_tables, delivery_dir, **options)
    load_tables(spark, delivery_dir, tables_dir, **options)
    loaded_tables = Folder(spark, tables_dir, SEPARATE)
    source_tables.table(ZIP_LIST.name).write.parquet(loaded_tables.path(ZIP_LIST.name))

    pk_audit_df = check_primary_keys(
        spark, loaded_tables, f"{violations_dir}/primary_keys", schema=SEPARATE
    )
    audit_dfs = [
        _verify_row_counts(spark, source_tables, loaded_tables),
        pk_audit_df.select("table_name", "surplus_rows"),
        count_orphan_rows(
            spark, loaded_tables, f"{violations_dir}/foreign_keys", schema=SEPARATE
        ),
        *(_select_refunds(loaded_tables, channel) for channel in CHANNELS),
    ]

    config = {
        "name": name,
        "location": storage.absolute(tables_dir),
        "tables": SEPARATE.names,
    }
    config["tables"] += (ZIP_LIST.name,)
    storage.write_bytes(f"{output_dir}/schema.sql", ddl_of(SEPARATE).encode())
    storage.write_bytes(
        f"{output_dir}/sources.json", json.dumps([config], indent=2).encode()
    )
    register(spark, SourceConfig(**config, home=f"{output_dir}/namespace"), SEPARATE)
    return summarize(
        stack(audit_dfs),
        by=["table_name"],
        row_count=total("row_count"),
        surplus_rows=total("surplus_rows").or_zero(),
        orphan_rows=total("orphan_rows").or_zero(),
        returned=money("returned"),
        credited=money("credited"),
    )


def _verify_row_counts(
    spark: SparkSession, source_tables: Tables, loaded_tables: Tables
) -> DataFrame:
    """Return each loaded table's `row_count`, raising if it differs from the source table's."""
    labeled_tables = {
        (name, tables is loaded_tables): tables.table(name)
        for name in SEPARATE.names
        for tables in (source_tables, loaded_tables)
    }
    counts_df = summarize(
        count_rows(
            spark, {"table_name": "string", "loaded": "boolean"}, labeled_tables
        ),
        by=["table_name"],
        row_count=total("row_count").where("loaded"),
        sent=total("row_count").where("NOT loaded"),
    )
    counts_df = checkpoint(counts_df)
    if mismatch := counts_df.where("row_count <> sent").first():
        table, actual, expected = mismatch
        raise VerificationError(f"{table} has {actual} rows instead of {expected}")
    return counts_df.drop("sent")


def _select_refunds(tables: Tables, channel: str) -> DataFrame:
    name = f"{channel}_returns"
    columns = get_returns_column_mapping(channel)
    amount_cols = {
        "returned": columns["rt_return_amt"],
        "credited": columns["rt_store_credit"],
    }
    return project(tables.table(name), table_name=literal(name), **amount_cols)
