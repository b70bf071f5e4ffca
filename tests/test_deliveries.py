"""Test that input files load or fail explicitly, with no silent data loss. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, make_landing_rows, write_tables
from tests.test_cli import run
from tests.test_text_files import write_text
from tillhouse import loading
from tillhouse.model import RETAIL
from tillhouse.session import overridden
from tillhouse.sources import Folder
from tillhouse.storage import Workspace

FILE_NAME = "inventory.dat"


def load(
    spark: SparkSession, source_dir: Path, target_dir: Path, chunks: int | None = None
) -> list[tuple]:
    report = loading.load_tables(
        spark, source_dir, target_dir, chunks=chunks, tables=["inventory"]
    )
    return sorted(report.select("batch_id", "status", "rows_loaded").collect())


def read_manifest_paths(base_dir: Path, table_name: str) -> list[Path]:
    parts = sorted((base_dir / "_manifest" / f"table_name={table_name}").glob("part-*"))
    entries = [
        line.split("|") for part in parts for line in part.read_text().splitlines()
    ]
    assert all((base_dir / path).stat().st_size == int(size) for path, size in entries)
    return [base_dir / path for path, _ in entries]


def test_reload_rejects_file_with_changed_content(
    spark: SparkSession, tmp_path: Path
) -> None:
    for dir_name, line in {"a": "1|1|1|1", "copy": "1|1|1|1", "b": "2|1|1|1"}.items():
        write_text(tmp_path / dir_name / FILE_NAME, [line])
    for dir_name in ("a", "copy"):
        assert load(spark, tmp_path / dir_name, tmp_path / "out") == [(1, "loaded", 1)]
    with pytest.raises(
        ValueError, match="loaded with other content .*/a/inventory.dat, 8 bytes"
    ):
        load(spark, tmp_path / "b", tmp_path / "out")
    write_text(tmp_path / "a" / "batch_id=2" / FILE_NAME, ["2|1|1|1"])
    assert load(spark, tmp_path / "a", tmp_path / "out") == [
        (1, "loaded", 1),
        (2, "loaded", 1),
    ]
    assert Folder(spark, tmp_path / "out").table("inventory").count() == 2


def test_reload_rejects_changed_file_in_landing_table(
    spark: SparkSession, tmp_path: Path
) -> None:
    lines = [f"{n}|1|1|1" for n in range(100)]
    original_dir = write_tables(
        tmp_path / "a", chunk_lines=make_landing_rows({(1, FILE_NAME): lines})
    )
    modified_dir = write_tables(
        tmp_path / "b",
        chunk_lines=make_landing_rows({(1, FILE_NAME): ["0|1|1|2", *lines[1:]]}),
    )
    load(spark, original_dir, tmp_path / "out")
    with pytest.raises(ValueError, match="loaded with other content"):
        load(spark, modified_dir, tmp_path / "out")


def test_rejects_duplicate_file_in_root_and_first_batch(
    spark: SparkSession, tmp_path: Path
) -> None:
    for batch_dir in (tmp_path, tmp_path / "batch_id=1"):
        write_text(batch_dir / FILE_NAME, ["1|1|1|1"])
    with pytest.raises(
        ValueError, match="inventory.dat of batch 1 was delivered in more than one"
    ):
        load(spark, tmp_path, tmp_path / "out")


def test_rejects_chunk_count_mismatch(spark: SparkSession, tmp_path: Path) -> None:
    chunk_path = "chunk_1/inventory_1_8.dat"
    write_text(tmp_path / "files" / chunk_path, ["1|1|1|1"])
    with pytest.raises(ValueError, match=f"came as {chunk_path}"):
        load(spark, tmp_path / "files", tmp_path / "out", chunks=4)
    with pytest.raises(SystemExit, match="2"):
        run("load", tmp_path / "files", tmp_path / "out")
    landing_dir = write_tables(
        tmp_path / "landing",
        chunk_lines=make_landing_rows({(1, chunk_path): ["1|1|1|1"]}),
    )
    assert (
        run(
            "load",
            landing_dir,
            tmp_path / "out",
            "--chunks",
            4,
            "--tables",
            "inventory",
        )
        == 1
    )


def test_empty_file_loads_zero_rows(spark: SparkSession, tmp_path: Path) -> None:
    write_text(tmp_path / "files" / "chunk_1" / "inventory_1_2.dat", [])
    results = load(spark, tmp_path / "files", tmp_path / "out", chunks=2)
    assert results == [(1, "loaded", 0), (1, "skipped", 0)]


def test_reports_rejected_line_numbers_without_staging_full_input(
    spark: SparkSession, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> None:
    staged_counts = []
    original_stage = Workspace.stage

    def stage_and_count(workspace: Workspace, rows: DataFrame) -> DataFrame:
        staged_counts.append((staged_df := original_stage(workspace, rows)).count())
        return staged_df

    monkeypatch.setattr(Workspace, "stage", stage_and_count)
    lines = [f"{n}|1|1|1" if n % 700 else "cut" for n in range(1, 2001)]
    write_text(tmp_path / "files" / FILE_NAME, lines)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert load(spark, tmp_path / "files", tmp_path / "out") == [(1, "failed", 0)]
    table = loading.TargetTable(spark, tmp_path / "out", RETAIL["inventory"])
    assert sorted(row.line_no for row in loading.rejected_lines(table).collect()) == [
        700,
        1400,
    ]
    assert max(staged_counts) < 20


def test_escaped_text_round_trips_and_manifest_is_enforced(
    spark: SparkSession, tmp_path: Path
) -> None:
    texts = [
        "a|b",
        "one\ntwo\r\n",
        "\\174 \\",
        "padded  ",
        " ",
        "",
        '"軽"\0',
        "\\N",
        None,
    ]
    items = [
        {
            "i_item_sk": n,
            "i_item_id": text or "",
            "i_item_desc": text,
            "i_product_name": text,
        }
        for n, text in enumerate(texts * 9)
    ]
    source_dir = write_tables(tmp_path / "source", item=items)
    export_dir = tmp_path / "files"
    options = {"chunks": 11, "tables": ["item"], "escaped": True}
    loading.export_chunk_files(spark, source_dir, export_dir, **options)
    parts = read_manifest_paths(export_dir, "item")
    assert [part.parents[1].name for part in parts] == [
        f"chunk_{n}" for n in range(1, 12)
    ]
    loading.load_tables(spark, export_dir, tmp_path / "out", **options)
    loaded, original = (
        Folder(spark, path).table("item") for path in (tmp_path / "out", source_dir)
    )
    assert_same_rows(loaded.collect(), original.collect())

    parts[3].write_text("")
    with pytest.raises(ValueError, match="chunk_4.*is missing, changed"):
        loading.load_tables(spark, export_dir, tmp_path / "again", **options)


def test_manifest_lists_split_files_in_order(
    any_spark: SparkSession, tmp_path: Path
) -> None:
    lines = [f"line {n}" for n in range(60)]
    write_text(tmp_path / "files" / "chunk_3" / "notes_3_4.dat", lines[7:])
    write_text(tmp_path / "files" / "chunk_1" / "notes_1_4.dat", lines[:7])
    loading.split_table_files(
        any_spark, tmp_path / "files", tmp_path / "pieces", max_lines=5
    )
    contents = [
        part.read_text() for part in read_manifest_paths(tmp_path / "pieces", "notes")
    ]
    assert contents == ["\n".join([*lines[n : n + 5], ""]) for n in range(0, 60, 5)]
