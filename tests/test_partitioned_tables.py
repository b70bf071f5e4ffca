"""Test that tables partitioned by day, month or load behave like unpartitioned tables."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support import (
    TABLES,
    assert_matches_sql,
    assert_same_rows,
    reference_sql,
    get_table_scan,
    write_rows,
)
from tillhouse.loading import partition_facts_by_month
from tillhouse.reports import REPORTS
from tillhouse.reports.brands import manufacturer_brand_revenue
from tillhouse.sources import Folder
from tillhouse.sources.registry import SourceConfig, register
from tillhouse.streaming import stream_daily_channel_sales

DAYS = {1: date(2001, 12, 1), 2: date(2002, 1, 1)}


def add_sale(folder: Path, partition_column: str, day: int) -> None:
    file = (
        folder / "store_sales.parquet" / f"{partition_column}={day}" / "part-0.parquet"
    )
    sale = {"ss_sold_date_sk": day, "ss_item_sk": 1, "ss_ticket_number": day}
    write_rows(file, TABLES["store_sales"], [sale])
    data_columns = [
        column for column in TABLES["store_sales"].columns if column != partition_column
    ]
    pq.write_table(pq.ParquetFile(file).read(data_columns), file)


@pytest.fixture
def folder(tmp_path: Path) -> Path:
    date_rows = [
        {"d_date_sk": key, "d_date": day, "d_moy": day.month}
        for key, day in DAYS.items()
    ]
    for name in ("date_dim", "item", "catalog_sales", "web_sales"):
        rows = date_rows if name == "date_dim" else []
        write_rows(tmp_path / "my tables" / f"{name}.parquet", TABLES[name], rows)
    return tmp_path / "my tables"


@pytest.mark.parametrize("partitioned_by", ["ss_sold_date_sk", "load_id"])
def test_registered_table_includes_all_partitions(
    spark: SparkSession, folder: Path, partitioned_by: str
) -> None:
    source = SourceConfig(f"by_{partitioned_by}", str(folder), ["store_sales"])
    for day in DAYS:
        add_sale(folder, partitioned_by, day)
        actual = register(spark, source).table("store_sales").collect()
        assert sorted(row.ss_sold_date_sk for row in actual) == list(range(1, day + 1))
        assert_same_rows(actual, Folder(spark, folder).table("store_sales").collect())


@pytest.mark.parametrize("partitioned_by", ["ss_sold_date_sk", "load_id"])
def test_stream_reads_all_partitions(
    spark: SparkSession, folder: Path, partitioned_by: str
) -> None:
    for day in DAYS:
        add_sale(folder, partitioned_by, day)
    totals_df = stream_daily_channel_sales(spark, folder).select("d_date", "line_count")
    assert_same_rows(totals_df.collect(), [(day, 1) for day in DAYS.values()])


def test_period_filter_prunes_partitions(spark: SparkSession, folder: Path) -> None:
    for day in DAYS:
        add_sale(folder, "ss_sold_date_sk", day)
    scan = get_table_scan(manufacturer_brand_revenue(spark, folder), "store_sales")
    partition_filters = scan.partition("PartitionFilters")[2].partition(
        "PushedFilters"
    )[0]
    assert "= 1)" in partition_filters


@pytest.mark.parametrize("tables", ["dirty_tables", "empty_tables"])
def test_monthly_partitions_match_reference_sql(
    spark: SparkSession, request: pytest.FixtureRequest, tables: str
) -> None:
    source = request.getfixturevalue(tables)
    sql = reference_sql("loading", "monthly_fact_totals")
    assert_matches_sql(
        partition_facts_by_month(spark, source).drop("file_count"), sql, source
    )


def test_monthly_partitioning_is_idempotent_and_enables_pruning(
    spark: SparkSession, sample_tables: Path, tmp_path: Path
) -> None:
    for name in TABLES:
        shutil.copyfile(sample_tables / f"{name}.parquet", tmp_path / f"{name}.parquet")
    for _ in range(2):
        partition_facts_by_month(spark, tmp_path, tmp_path, tables=["store_sales"])
    partitioned_df, original_df = (
        Folder(spark, path).table("store_sales") for path in (tmp_path, sample_tables)
    )
    assert_same_rows(partitioned_df.collect(), original_df.collect())

    # Corrupt every partition except August 1998 so the report fails if it reads any other month.
    for file in tmp_path.glob("store_sales.parquet/*/*/*.parquet"):
        if not file.match("d_year=1998/d_moy=8/*"):
            file.write_text("not Parquet")
    sql = reference_sql("reports", REPORTS["q05"].__name__)
    assert assert_matches_sql(REPORTS["q05"](spark, tmp_path), sql, sample_tables)
