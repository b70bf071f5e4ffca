"""Data volume audits: row counts, table sizes and key cardinality."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, hll_sketch_agg, hll_sketch_estimate

from tillhouse.functions import count, literal
from tillhouse.model import CHANNELS, RETAIL, Schema
from tillhouse.operators import (
    literal_rows,
    lookup,
    measured_bytes,
    project,
    scanned_bytes,
    stack,
    summarize,
)
from tillhouse.sources import Mart, Source, open_tables
from tillhouse.sources.tables import list_existing_tables

TOTAL = "TOTAL"

# 2**15 registers give a standard error of about 0.5%.
_SKETCH_BITS = 15


def audit_table_counts(
    spark: SparkSession,
    source: Source,
    *,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
) -> DataFrame:
    """Return the row count and size in bytes of each table (all by default), plus a total row.

    File-backed tables report their file size. Others, such as database tables, are measured.
    """
    source_tables = open_tables(spark, source, schema)
    dfs = {
        name: source_tables.table(name)
        for name in tables or list_existing_tables(source_tables, schema)
    }
    counts_df = count_rows(
        spark,
        {"table_name": "string", "size_bytes": "bigint"},
        {(name, _get_size_bytes(df)): df for name, df in dfs.items()},
    )
    sums = (F.sum(column).alias(column) for column in ("row_count", "size_bytes"))
    rollup_df = (
        counts_df.rollup("table_name").agg(*sums).orderBy(asc_nulls_last("table_name"))
    )
    return rollup_df.fillna({"table_name": TOTAL})


def approx_sales_key_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales lines and estimate distinct customers, items and orders per channel and year.

    Each task reduces its rows to fixed-size HyperLogLog sketches, so no key values are shuffled.
    """
    mart = Mart(spark, source)
    key_columns = {
        "customers": "customer_sk",
        "items": "item_sk",
        "orders": "order_number",
    }
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(key, _SKETCH_BITS)).alias(f"approx_{name}")
        for name, key in key_columns.items()
    )
    sales_df = lookup(mart.sales(*CHANNELS), mart.calendar("d_year"))
    return sales_df.groupBy("channel", "d_year").agg(
        F.count("*").alias("line_count"), *estimates
    )


def count_rows(
    spark: SparkSession,
    label_schema: Mapping[str, str],
    dfs_by_label: Mapping[Sequence, DataFrame],
) -> DataFrame:
    """Count all DataFrames in one stage, returning the label columns and `row_count` for each."""
    indexed_labels = [(index, *values) for index, values in enumerate(dfs_by_label)]
    labels_df = literal_rows(spark, {"number": "int", **label_schema}, indexed_labels)
    # Union in a placeholder row per table so that empty tables still appear in the result.
    tagged_dfs = [project(labels_df, "number", is_row="FALSE")]
    for index, df in enumerate(dfs_by_label.values()):
        tagged_dfs.append(project(df, number=literal(index), is_row="TRUE"))
    counts_df = summarize(
        stack(tagged_dfs), by=["number"], row_count=count().where("is_row")
    )
    return counts_df.join(labels_df, "number").select(*label_schema, "row_count")


def _get_size_bytes(df: DataFrame) -> int:
    return scanned_bytes(df) if df.inputFiles() else measured_bytes(df)
