"""Tests for reading, combining, splitting and exporting deliveries as text files."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    assert_same_rows,
    make_landing_rows,
    make_delimited_line,
    read_parts,
    write_tables,
)
from tillhouse import loading
from tillhouse.operators import literal_rows
from tillhouse.session import overridden
from tillhouse.sources import Folder
from tillhouse.sources.deliveries import count_lines, deduplicate_lines, open_deliveries

# Synthetic lines, including blanks and duplicates, that do not belong to any real table.
FILES = {
    (1, "chunk_4/notes_4_4.dat"): [f"d{n}" for n in range(40)],
    (1, "chunk_2/notes_2_4.dat"): [
        "same",
        "",
        "same",
        ' "quoted" \\ 軽 ',
        *map(str, range(60)),
    ],
    (2, "chunk_1/notes_1_4.dat"): ["later"],
    (1, "chunk_1/other_notes_1_4.dat"): ["other"],
    (1, "chunk_5/notes_5_4.dat"): ["beyond the last chunk"],
    (1, "chunk_1/notes_2_4.dat"): ["in the wrong folder"],
    (1, "chunk_1/notes_1_4.dat\n"): ["misnamed"],
}
NOTES = FILES[1, "chunk_2/notes_2_4.dat"] + FILES[1, "chunk_4/notes_4_4.dat"]


def write_text(path: Path, lines: list[str], ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + ending for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    rows = [row | {"line_no": row["line_no"] ** 3} for row in make_landing_rows(FILES)]
    return write_tables(tmp_path / "landing", chunk_lines=rows[::-1] + rows[:9])


def test_lines_are_numbered_across_file_splits(
    any_spark: SparkSession, tmp_path: Path
) -> None:
    folder = tmp_path / "in [box] 100%"
    large_file_lines = [f"line {n}" for n in range(400)]
    write_text(folder / "chunk_2" / "item_2_4.dat", large_file_lines)
    write_text(folder / "batch_id=7" / "item.dat", ["a", "", "b"], ending="\r\n")
    write_text(folder / "batch_id=8" / "item.dat.gz", ["zipped"])
    write_text(folder / "chunk_2" / "item_2_4.dat.tmp", ["unfinished"])
    small_splits = overridden(any_spark, {"spark.sql.files.maxPartitionBytes": "500"})
    with small_splits, open_deliveries(any_spark, folder) as deliveries:
        lines = deliveries.lines("TRUE").collect()
    expected_files = {
        (1, "chunk_2/item_2_4.dat"): large_file_lines,
        (7, "item.dat"): ["a", "", "b"],
        (8, "item.dat"): ["zipped"],
    }
    assert_same_rows(lines, [row.values() for row in make_landing_rows(expected_files)])


def test_detects_duplicates_with_boundary_line_numbers(any_spark: SparkSession) -> None:
    line_numbers = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 65, 2**40, 2**63 - 1]
    files = {"plain": line_numbers, "repeating": [*line_numbers, 63, -1, -1]}
    rows = [
        (1, path, line_no) for path, numbers in files.items() for line_no in numbers
    ]
    columns = {"batch_id": "bigint", "file_path": "string", "line_no": "bigint"}
    lines_df = literal_rows(any_spark, columns, rows)
    counts_df = count_lines(lines_df)
    assert_same_rows(
        counts_df.collect(), [(1, "plain", 11, False), (1, "repeating", 11, True)]
    )
    assert_same_rows(deduplicate_lines(lines_df, counts_df).collect(), set(rows))


def test_non_utf8_lines_are_quarantined(spark: SparkSession, tmp_path: Path) -> None:
    line = (
        make_delimited_line(
            "customer_address", ca_address_sk=1, ca_address_id="A", ca_city="Köln"
        )
        + "\n"
    )
    (tmp_path / "customer_address.dat").write_bytes(
        line.encode() + line.encode("latin-1")
    )
    quarantined_df = loading.quarantine_bad_lines(spark, tmp_path).select(
        "line_no", "reason"
    )
    assert quarantined_df.collect() == [(2, "bad_encoding")]


def test_file_with_compressed_duplicate_raises(
    spark: SparkSession, tmp_path: Path
) -> None:
    for name in ("inventory.dat", "inventory.dat.gz"):
        write_text(tmp_path / name, ["1|1|1|1"])
    with pytest.raises(ValueError, match="more than one compression"):
        loading.load_tables(spark, tmp_path, chunks=None)


def test_folder_without_deliveries_raises(spark: SparkSession, tmp_path: Path) -> None:
    with pytest.raises(FileNotFoundError):
        loading.load_tables(spark, tmp_path, chunks=4)


def test_combined_files_preserve_order_and_can_be_read_back(
    shuffling_spark: SparkSession, landing: Path, tmp_path: Path
) -> None:
    target = tmp_path / "combined"
    loading.combine_chunk_files(shuffling_spark, landing, target)
    notes_folder = target / "batch_id=1" / "file_name=notes.dat"
    assert len(list(notes_folder.glob("part-*"))) > 1
    assert read_parts(notes_folder) == NOTES
    expected_files = {
        (1, "notes.dat"): NOTES,
        (2, "notes.dat"): ["later"],
        (1, "other_notes.dat"): ["other"],
    }
    with open_deliveries(shuffling_spark, target) as deliveries:
        lines = deliveries.lines("TRUE").collect()
    assert_same_rows(lines, [row.values() for row in make_landing_rows(expected_files)])


def test_split_parts_concatenate_to_combined_lines(
    any_spark: SparkSession, landing: Path, tmp_path: Path
) -> None:
    manifest_df = loading.split_table_files(
        any_spark, landing, tmp_path / "split", max_lines=25
    )
    entries = manifest_df.where("table_name = 'notes'").orderBy("part_no").collect()
    assert [entry.file_name for entry in entries] == [
        f"notes_part00{n}.dat" for n in range(1, 6)
    ]
    parts = [
        read_parts(tmp_path / "split" / f"file_name={entry.file_name}")
        for entry in entries
    ]
    assert [len(part) for part in parts] == [25, 25, 25, 25, 5]
    assert [line for part in parts for line in part] == [*NOTES, "later"]
    assert [entry.char_count for entry in entries] == [
        len("".join(part)) for part in parts
    ]


def test_empty_tables_export_no_files(spark: SparkSession, empty_tables: Path) -> None:
    assert loading.export_chunk_files(spark, empty_tables).isEmpty()


def test_export_and_load_round_trip(
    spark: SparkSession, tiny_tables: Path, tmp_path: Path
) -> None:
    names = ["store_sales", "inventory"]
    export_folder = tmp_path / "files"
    target = tmp_path / "tables"
    manifest_df = loading.export_chunk_files(
        spark, tiny_tables, export_folder, chunks=3, tables=names
    )
    for _ in range(2):
        report_df = loading.load_tables(
            spark, export_folder, target, chunks=3, tables=[*names, "item"]
        )
    assert_same_rows(
        report_df.where("status = 'loaded'")
        .select("table_name", "rows_loaded")
        .collect(),
        manifest_df.select("table_name", "line_count").collect(),
    )
    for name in names:
        loaded_df, original_df = (
            Folder(spark, folder).table(name) for folder in (target, tiny_tables)
        )
        assert_same_rows(loaded_df.collect(), original_df.collect())
