"""Test load output and behavior on interruption or rerun.

All input lines, including the deliberately corrupted ones, are synthetic.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    assert_same_rows,
    make_landing_rows,
    make_delimited_line,
    make_sale_line,
    write_tables,
)
from tillhouse import loading
from tillhouse.audits import audit_table_counts
from tillhouse.loading import TargetTable, merging
from tillhouse.loading.target import FILES, REJECTED
from tillhouse.model import RETAIL
from tillhouse.operators import literal_rows
from tillhouse.sources import Folder
from tillhouse.storage import Storage

SALES = RETAIL["store_sales"]
FIRST = "chunk_1/store_sales_1_4.dat"
SECOND = "chunk_2/store_sales_2_4.dat"
DELIVERY = {
    (1, FIRST): [make_sale_line(1, 1), make_sale_line(2, 1)],
    (1, SECOND): [make_sale_line(3, 1), make_sale_line(4, "oops")],
    (1, f"{FIRST}.tmp"): [make_sale_line(9, 9)],
    (1, "chunk_3/store_sales_4_4.dat"): [make_sale_line(9, 9)],
}


def loaded_items(spark: SparkSession, target: Path) -> list[int]:
    return sorted(
        row.ss_item_sk for row in Folder(spark, target).table(SALES.name).collect()
    )


def test_failed_file_is_reported_then_loaded_once_fixed(
    spark: SparkSession, tmp_path: Path
) -> None:
    target = tmp_path / "target"
    sales = TargetTable(spark, tmp_path / "target", SALES)
    corrupt_source = write_tables(
        tmp_path / "broken", chunk_lines=make_landing_rows(DELIVERY) * 2
    )
    for _ in range(2):
        loading.load_sales_chunks(spark, corrupt_source, target)
        assert loaded_items(spark, target) == [1, 2]
    assert [file[:6] for file in loading.failed_files(sales).collect()] == [
        (1, SECOND, "failed", 2, 1, 0)
    ]
    rejected_df = loading.rejected_lines(sales).select(
        "file_path", "line_no", "reason", "column_name"
    )
    assert rejected_df.collect() == [(SECOND, 2, "bad_value", "ss_ticket_number")]

    files = DELIVERY | {(1, SECOND): [make_sale_line(3, 1), make_sale_line(4, 1)]}
    fixed_source = write_tables(
        tmp_path / "mended", chunk_lines=make_landing_rows(files)
    )
    loading.load_sales_chunks(spark, fixed_source, target)
    assert loaded_items(spark, target) == [1, 2, 3, 4]
    assert loading.failed_files(sales).isEmpty()
    assert loading.rejected_lines(sales).isEmpty()

    loads_before = sales.loads()
    loading.load_sales_chunks(spark, fixed_source, target)
    assert sales.loads() == loads_before


def test_rerun_skips_loaded_files_with_broadcast_disabled(
    shuffling_spark: SparkSession, tmp_path: Path
) -> None:
    for run, files in enumerate(
        [DELIVERY, DELIVERY | {(2, FIRST): [make_sale_line(5, 1)]}]
    ):
        source = write_tables(
            tmp_path / f"source{run}", chunk_lines=make_landing_rows(files) * 2
        )
        loading.load_sales_chunks(shuffling_spark, source, tmp_path / "target")
    assert loaded_items(shuffling_spark, tmp_path / "target") == [1, 2, 5]


def test_load_interrupted_before_commit_leaves_table_unchanged(
    spark: SparkSession, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> None:
    source = write_tables(tmp_path / "source", chunk_lines=make_landing_rows(DELIVERY))
    (sales,) = loading.create_tables(spark, tmp_path / "target", tables=[SALES.name])

    def raise_interrupted(*_: object) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "rename", raise_interrupted)
        loading.load_sales_chunks(spark, source, tmp_path / "target")
    assert sales.rows().isEmpty()
    assert sales.records(FILES).isEmpty()

    loading.load_sales_chunks(spark, source, tmp_path / "target")
    assert loaded_items(spark, tmp_path / "target") == [1, 2]
    assert sales.records(REJECTED).count() == 1


def test_concurrent_load_fails_on_commit_conflict(
    spark: SparkSession, tmp_path: Path
) -> None:
    sales = TargetTable(spark, tmp_path, SALES)
    df = literal_rows(spark, {"ss_item_sk": "bigint"}, [(1,)])
    with pytest.raises(RuntimeError, match="another job"), sales.loading() as slow_load:
        slow_load.write_rows(df)
        with sales.loading() as fast_load:
            fast_load.write_rows(df)
    assert sales.rows().count() == 1


def test_loaded_facts_are_stored_in_date_order(
    spark: SparkSession, tmp_path: Path
) -> None:
    files = {(1, "inventory.dat"): [f"{day}|1|1|" for day in (5, 1, 4, 2, 3)]}
    source = write_tables(tmp_path / "source", chunk_lines=make_landing_rows(files))
    target = tmp_path / "out"
    loading.load_tables(spark, source, target, chunks=None, tables=["inventory"])
    stored_rows = Folder(spark, target).table("inventory").collect()
    assert [row.inv_date_sk for row in stored_rows] == [1, 2, 3, 4, 5]


def test_load_refuses_to_overwrite_unmanaged_data(
    spark: SparkSession, tmp_path: Path
) -> None:
    source = write_tables(tmp_path, chunk_lines=make_landing_rows(DELIVERY))
    with pytest.raises(FileExistsError):
        loading.load_sales_chunks(spark, source, source)


def test_all_tables_are_created_and_every_expected_file_is_reported(
    spark: SparkSession, tmp_path: Path, caplog: pytest.LogCaptureFixture
) -> None:
    files = {
        (1, "chunk_1/inventory_1_2.dat"): ["1|1|1|5", "1|1|1|5"],
        (1, "chunk_2/inventory_2_2.dat"): ["1|2|1|5", ""],
        (2, "notes.txt"): ["unrelated"],
    }
    source = write_tables(tmp_path / "source", chunk_lines=make_landing_rows(files))
    target = tmp_path / "out"
    with caplog.at_level("INFO", logger="tillhouse"):
        report_df = loading.load_tables(
            spark, source, target, chunks=2, tables=["inventory", "item"]
        )
    assert_same_rows(
        report_df.where("status <> 'skipped'").collect(),
        [
            (1, "inventory", 1, "loaded", 2, 0, 2),
            (1, "inventory", 2, "failed", 2, 1, 0),
        ],
    )
    assert "7 of 8 files succeeded in" in caplog.text
    counts_df = audit_table_counts(spark, target).select("table_name", "row_count")
    assert counts_df.collect() == [("inventory", 2), ("item", 0), ("TOTAL", 2)]


def test_lenient_load_repairs_rows_and_records_rejects(
    spark: SparkSession, tmp_path: Path
) -> None:
    lines = [
        make_delimited_line(
            "item", i_item_sk=1, i_item_id="A", i_rec_start_date="0001-01-01"
        ),
        make_delimited_line(
            "item", i_item_sk=2, i_item_id="B", i_rec_start_date="2001-02-30"
        ),
        "3|C",
        "x|D",
    ]
    source = write_tables(
        tmp_path / "in",
        chunk_lines=make_landing_rows({(1, "chunk_4/item_4_4.dat"): lines}),
    )
    items_df = loading.load_items_lenient(spark, source, tmp_path / "out")
    assert_same_rows(
        items_df.select("i_item_sk", "i_rec_start_date", "repaired").collect(),
        [(1, date(1, 1, 1), False), (2, None, True), (3, None, True)],
    )
    rejected_df = loading.rejected_lines(
        TargetTable(spark, tmp_path / "out", RETAIL["item"])
    )
    assert rejected_df.select("line_no", "column_name", "line").collect() == [
        (4, "i_item_sk", "x|D")
    ]


@pytest.fixture
def sales_and_deliveries(tmp_path: Path) -> Path:
    files = {
        (2, FIRST): [
            make_sale_line(2, 1, "9.00"),
            make_sale_line(3, 1),
            make_sale_line("", 1),
        ],
        (1, SECOND): [
            make_sale_line(1, 1, "8.00"),
            make_sale_line(2, 1, "2.50"),
            make_sale_line(2, 1, "7.00"),
        ],
    }
    existing_rows = [{"ss_item_sk": 1, "ss_ticket_number": 1, "ss_net_paid": 1}] * 2
    return write_tables(
        tmp_path / "source",
        store_sales=existing_rows,
        chunk_lines=make_landing_rows(files) * 2,
    )


def test_append_inserts_first_line_per_new_key_idempotently(
    spark: SparkSession, sales_and_deliveries: Path, tmp_path: Path
) -> None:
    target = tmp_path / "target"
    first_run = loading.append_new_sales(spark, sales_and_deliveries, target).collect()
    assert sorted(first_run) == [(1, 0, 1, 1, 1, Decimal("2.50")), (2, 1, 0, 1, 1, 0)]
    second_run = loading.append_new_sales(spark, sales_and_deliveries, target).collect()
    assert sorted(second_run) == [(1, 0, 3, 0, 0, 0), (2, 1, 2, 0, 0, 0)]
    merged_df = (
        Folder(spark, target).table(SALES.name).select("ss_item_sk", "ss_net_paid")
    )
    assert sorted(merged_df.collect()) == [
        (1, 1),
        (1, 1),
        (2, Decimal("2.50")),
        (3, None),
    ]
    rejected_df = loading.rejected_lines(TargetTable(spark, target, SALES))
    assert rejected_df.select("batch_id", "file_path", "line_no").collect() == [
        (2, FIRST, 3)
    ]


def test_import_fails_on_row_count_mismatch(
    spark: SparkSession, sales_and_deliveries: Path, monkeypatch: pytest.MonkeyPatch
) -> None:
    original_create = TargetTable.create_if_absent
    monkeypatch.setattr(
        TargetTable,
        "create_if_absent",
        lambda table, df: original_create(table, df.limit(1)),
    )
    with pytest.raises(merging.VerificationError, match="3 rows instead of 4"):
        loading.import_verify_report(spark, sales_and_deliveries)


def test_quarantine_writes_invalid_lines_unchanged(
    spark: SparkSession, tmp_path: Path
) -> None:
    files = {
        (1, "inventory.dat"): ["1|1|1|", "1||x|  ", "1|1"],
        (1, "reason.dat"): ["?"],
    }
    source = write_tables(tmp_path / "source", chunk_lines=make_landing_rows(files))
    loading.quarantine_bad_lines(spark, source, tmp_path / "bad")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).collect(),
        [
            (
                1,
                "inventory.dat",
                2,
                "inventory",
                "missing_required",
                "inv_item_sk",
                "1||x|  ",
            ),
            (1, "inventory.dat", 3, "inventory", "field_count", None, "1|1"),
        ],
    )


@pytest.mark.parametrize("renames_before_stop", [0, 2, 7, 99])
def test_interrupted_compaction_preserves_rows_and_load_records(
    spark: SparkSession, tmp_path: Path, renames_before_stop: int
) -> None:
    sales = TargetTable(spark, tmp_path, SALES)
    for i in range(4):
        with sales.loading() as load:
            load.record(REJECTED, literal_rows(spark, {"line_no": "bigint"}, [(i,)]))
            load.write_rows(literal_rows(spark, {"ss_item_sk": "bigint"}, [(i,)]))
    records = sales.records(REJECTED).collect()
    call_counter = count()
    original_rename = Storage.rename

    def rename_or_interrupt(storage: Storage, path: str, new_path: str) -> None:
        if next(call_counter) == renames_before_stop:
            raise InterruptedError
        original_rename(storage, path, new_path)

    with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
        patch.setattr(Storage, "rename", rename_or_interrupt)
        sales.compact(max_loads=2)
    sales.compact(max_loads=2)
    assert len(sales.loads()) == 2
    assert loaded_items(spark, tmp_path) == [0, 1, 2, 3]
    assert_same_rows(sales.records(REJECTED).collect(), records)
