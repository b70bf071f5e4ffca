"""Tests for streaming with late data, duplicate rows and restarts after failure."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.support import TABLES, make_landing_rows, make_sale_line, write_rows
from tillhouse import streaming
from tillhouse.loading import TargetTable, rejected_lines
from tillhouse.storage import Storage
from tillhouse.streaming.daily import COUNTED_SALES
from tillhouse.streaming.exactly_once import prune_to_batch_blocks

FILE = 1, "chunk_3/store_sales_3_4.dat"
MONDAY = date(2001, 1, 1)
TUESDAY = date(2001, 1, 2)


def append_source_file(source: Path, table: str, rows: list[dict]) -> None:
    folder = source / f"{table}.parquet"
    write_rows(
        folder / f"arrival-{len(list(folder.glob('*')))}.parquet", TABLES[table], rows
    )


@contextmanager
def stopped(when: str) -> Iterator[None]:
    """Inject an error just `before` or `after` a batch commits and expect the query to fail."""
    original_rename = Storage.rename

    def failing_rename(storage: Storage, path: str, new_path: str) -> None:
        if when == "after":
            original_rename(storage, path, new_path)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Storage, "rename", failing_rename)
        yield


@pytest.mark.parametrize("when", ["before", "after"])
def test_ingests_each_line_exactly_once(
    spark: SparkSession, tmp_path: Path, when: str
) -> None:
    source = tmp_path / "source"
    target = tmp_path / "target"
    # The malformed line is synthetic test data.
    raw_lines = [
        make_sale_line(1, 1, 1),
        "cut|short",
        make_sale_line(1, 1, 2),
        make_sale_line(2, 1, 4),
    ]
    landing_rows = make_landing_rows({FILE: raw_lines})
    append_source_file(source, "chunk_lines", landing_rows[:2] * 2)
    assert streaming.stream_sales_chunk_ingest(spark, source, target).collect() == [
        (1, 3, 1, 1, 1)
    ]

    append_source_file(source, "chunk_lines", landing_rows[:3])
    with stopped(when):
        streaming.stream_sales_chunk_ingest(spark, source, target)
    append_source_file(source, "chunk_lines", landing_rows[2:])
    assert streaming.stream_sales_chunk_ingest(spark, source, target).collect() == [
        (1, 3, 3, 1, 7)
    ]
    rejected_df = rejected_lines(TargetTable(spark, target, TABLES["store_sales"]))
    assert rejected_df.select("line_no", "line").collect() == [(2, "cut|short")]


def make_sale(prefix: str, order: int, day: int | None, quantity: int | None) -> dict:
    order_column = "ticket_number" if prefix == "ss" else "order_number"
    values = {
        "item_sk": 1,
        order_column: order,
        "sold_date_sk": day,
        "quantity": quantity,
    }
    return {f"{prefix}_{name}": value for name, value in values.items()}


@pytest.fixture
def first_sales(tmp_path: Path) -> Path:
    source = tmp_path / "source"
    date_rows = [
        {"d_date_sk": 1, "d_date": MONDAY},
        {"d_date_sk": 2, "d_date": TUESDAY},
    ]
    append_source_file(source, "date_dim", date_rows)
    append_source_file(source, "store_sales", [make_sale("ss", 5, 2, 1)] * 2)
    append_source_file(source, "catalog_sales", [])
    append_source_file(source, "web_sales", [make_sale("ws", 5, 99, None)])
    return source


def read_daily_quantities(spark: SparkSession, target: Path) -> dict[tuple, tuple]:
    return {
        row[:2]: row[2:4]
        for row in streaming.current_daily_totals(spark, target).collect()
    }


@pytest.mark.parametrize("when", ["before", "after"])
def test_daily_totals_count_each_line_exactly_once(
    spark: SparkSession, first_sales: Path, tmp_path: Path, when: str
) -> None:
    source, target = first_sales, tmp_path / "target"
    streaming.stream_daily_channel_sales(spark, source, target)
    assert read_daily_quantities(spark, target) == {
        ("store", TUESDAY): (1, 1),
        ("web", None): (1, None),
    }

    append_source_file(
        source,
        "store_sales",
        [make_sale("ss", 5, 2, 1), make_sale("ss", 6, 2, 2), make_sale("ss", 1, 1, 4)],
    )
    with stopped(when):
        streaming.stream_daily_channel_sales(spark, source, target)
    append_source_file(source, "web_sales", [make_sale("ws", 6, None, 8)])
    streaming.stream_daily_channel_sales(spark, source, target)
    assert read_daily_quantities(spark, target) == {
        ("store", MONDAY): (1, 4),
        ("store", TUESDAY): (2, 3),
        ("web", None): (2, 8),
    }


def test_backlog_is_processed_in_multiple_batches(
    spark: SparkSession, first_sales: Path, tmp_path: Path
) -> None:
    append_source_file(
        first_sales, "store_sales", [make_sale("ss", 6, 2, 2), make_sale("ss", 5, 2, 1)]
    )
    append_source_file(first_sales, "store_sales", [make_sale("ss", 6, 2, 2)])
    query = streaming.start_daily_totals(
        spark, first_sales, tmp_path / "target", files_per_batch=1
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert read_daily_quantities(spark, tmp_path / "target")["store", TUESDAY] == (2, 3)


def test_file_with_old_modification_time_is_processed(
    spark: SparkSession, first_sales: Path, tmp_path: Path
) -> None:
    streaming.stream_daily_channel_sales(spark, first_sales, tmp_path / "target")
    restored_file = first_sales / "catalog_sales.parquet" / "restored.parquet"
    write_rows(restored_file, TABLES["catalog_sales"], [make_sale("cs", 1, 1, 3)])
    os.utime(restored_file, (86400, 86400))
    streaming.stream_daily_channel_sales(spark, first_sales, tmp_path / "target")
    assert read_daily_quantities(spark, tmp_path / "target")["catalog", MONDAY] == (
        1,
        3,
    )


def test_running_stream_picks_up_new_files(
    spark: SparkSession, first_sales: Path, tmp_path: Path
) -> None:
    target = tmp_path / "target"
    query = streaming.start_daily_totals(
        spark, first_sales, target, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_rows(
            tmp_path / "new.parquet",
            TABLES["catalog_sales"],
            [make_sale("cs", 1, 1, 3)],
        )
        (tmp_path / "new.parquet").rename(
            first_sales / "catalog_sales.parquet" / "new.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_daily_quantities(spark, target)["catalog", MONDAY] == (1, 3)


def test_late_row_reads_only_matching_block_of_compacted_history(
    spark: SparkSession, first_sales: Path, tmp_path: Path
) -> None:
    for week in range(1, 6):
        append_source_file(
            first_sales,
            "store_sales",
            [make_sale("ss", week * 10**5 + n, 1, 1) for n in range(500)],
        )
    late_and_new_rows = [
        make_sale("ss", 10**5, 1, 1),
        make_sale("ss", 5 * 10**5 + 500, 1, 1),
    ]
    append_source_file(first_sales, "store_sales", late_and_new_rows)
    target = tmp_path / "target"
    stream_options = {"files_per_batch": 1, "max_loads": 4}
    streaming.start_daily_totals(
        spark, first_sales, target, **stream_options
    ).awaitTermination()
    assert read_daily_quantities(spark, target)["store", MONDAY] == (2501, 2501)
    counted_sales = TargetTable(spark, target, COUNTED_SALES, provenance={})
    assert len(counted_sales.loads()) <= 5
    assert len(list(target.glob("*.daily_totals/*"))) <= 5
    batch_df = counted_sales.rows().where("order_number IN (100000, 500500)")
    assert (
        prune_to_batch_blocks(counted_sales.rows(), batch_df, ["block"]).count()
        == 500 + 501
    )


def test_scan_skips_blocks_not_in_batch(spark: SparkSession, tmp_path: Path) -> None:
    history_df = spark.range(40_000, numPartitions=40).selectExpr(
        "id DIV 1000 AS block"
    )
    history_df.write.save(f"{tmp_path}/t")
    batch_df = spark.range(40).where("id = 0 OR id > 25").toDF("block")
    pruned_df = prune_to_batch_blocks(
        spark.read.parquet(f"{tmp_path}/t"), batch_df, ["block"]
    )
    assert len(pruned_df.collect()) == 15_000
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 15_000
