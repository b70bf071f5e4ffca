"""Test row count audits, cardinality estimates and key constraint violation output."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support import TABLES, assert_same_rows, write_tables
from tillhouse import audits


def test_audit_reports_row_counts_and_file_sizes(
    spark: SparkSession, dirty_tables: Path
) -> None:
    files = {name: dirty_tables / f"{name}.parquet" for name in sorted(TABLES)}
    table_stats = [
        (name, pq.read_metadata(f).num_rows, f.stat().st_size)
        for name, f in files.items()
    ]
    total = (
        "TOTAL",
        sum(stats[1] for stats in table_stats),
        sum(stats[2] for stats in table_stats),
    )
    assert audits.audit_table_counts(spark, dirty_tables).collect() == [
        *table_stats,
        total,
    ]


def test_audit_lists_empty_tables(spark: SparkSession, empty_tables: Path) -> None:
    counts = [
        row.row_count
        for row in audits.audit_table_counts(spark, empty_tables).collect()
    ]
    assert counts == [0] * (len(TABLES) + 1)


def test_cardinality_estimates_are_within_tolerance(
    spark: SparkSession, tmp_path: Path
) -> None:
    num_rows = 90_000
    tables_dir = write_tables(
        tmp_path,
        date_dim=[{"d_date_sk": 1, "d_year": 2000}, {"d_date_sk": 2}],
        store_sales=[
            {"ss_sold_date_sk": 1, "ss_item_sk": n % 5000, "ss_ticket_number": n}
            | {"ss_customer_sk": 1 if n % 3 == 0 else n // 3}
            for n in range(num_rows)
        ],
        web_sales=[
            {"ws_sold_date_sk": date_sk, "ws_item_sk": 1, "ws_order_number": 1}
            for date_sk in (2, 2, 3)
        ],
    )
    store, web = sorted(
        audits.approx_sales_key_cardinality(spark, tables_dir).collect()
    )
    assert web == ("web", None, 2, 0, 1, 1)
    assert store[:3] == ("store", 2000, num_rows)
    for estimate, exact in zip(store[3:], (num_rows // 3, 5000, num_rows), strict=True):
        assert abs(estimate - exact) <= 0.02 * exact


def test_primary_key_violations_are_written(
    spark: SparkSession, tmp_path: Path
) -> None:
    keys = [("web", 1, 1)] * 3 + [("Web", 1, 1), ("web", 2, 1)] + [("web", None, 1)] * 2
    key_columns = TABLES["channel_returns"].primary_key
    rows = [dict(zip(key_columns, key, strict=True)) for key in keys]
    tables_dir = write_tables(tmp_path / "tables", channel_returns=rows)
    violations_dir = tmp_path / "found"
    summary = audits.check_primary_keys(
        spark, tables_dir, violations_dir, tables=["channel_returns", "item"]
    )
    assert_same_rows(
        summary.collect(), [("channel_returns", 7, 2, 1, 2), ("item", 0, 0, 0, 0)]
    )
    violations = spark.read.parquet(str(violations_dir)).collect()
    assert_same_rows(
        [(*json.loads(row.key).values(), row.occurrences) for row in violations],
        [("web", 1, 1, 3), ("web", None, 1, 2)],
    )


def test_foreign_key_violations_are_written(
    spark: SparkSession, tmp_path: Path
) -> None:
    tables_dir = write_tables(
        tmp_path / "tables",
        date_dim=[{"d_date_sk": 7}],
        item=[{"i_item_sk": 1}],
        inventory=[
            {"inv_date_sk": 7, "inv_item_sk": item_sk} for item_sk in (1, 7, 7, 8)
        ],
    )
    summary = audits.check_foreign_keys(
        spark, tables_dir, tmp_path / "found", tables=["inventory"]
    )
    assert_same_rows(
        summary.collect(),
        [
            ("inventory", "inv_date_sk", "date_dim", 0, 0, 0),
            ("inventory", "inv_item_sk", "item", 0, 3, 2),
            ("inventory", "inv_warehouse_sk", "small_dims", 4, 0, 0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "found")).collect(),
        [
            ("inventory", "inv_item_sk", "item", 7, 2),
            ("inventory", "inv_item_sk", "item", 8, 1),
        ],
    )
