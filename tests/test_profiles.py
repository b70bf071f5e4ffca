"""Test column statistics and diffs between copies of a table."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support import TABLES, assert_same_rows, write_rows, write_tables
from tillhouse import audits
from tillhouse.model import RETAIL


@pytest.mark.parametrize("tables", ["dirty_tables", "empty_tables"])
def test_statistics_are_computed_for_every_column(
    spark: SparkSession, request: pytest.FixtureRequest, tmp_path: Path, tables: str
) -> None:
    folder = request.getfixturevalue(tables)
    audits.collect_column_statistics(spark, folder, tmp_path / "statistics")
    profiles = spark.read.parquet(str(tmp_path / "statistics")).collect()
    assert len(profiles) == sum(len(table.columns) for table in RETAIL.tables)
    for table, column, row_count, null_count, distinct_count, *bounds in profiles:
        values = pq.read_table(folder / f"{table}.parquet", columns=[column])[
            0
        ].to_pylist()
        distinct_values = set(values) - {None}
        expected = [None] * 3
        if distinct_values and RETAIL[table].columns[column] == "string":
            expected[2] = max(map(len, distinct_values))
        elif distinct_values:
            expected[:2] = str(min(distinct_values)), str(max(distinct_values))
        assert (row_count, null_count, bounds) == (
            len(values),
            values.count(None),
            expected,
        ), column
        assert distinct_count == pytest.approx(
            len(distinct_values), rel=0.03, abs=1
        ), column


def test_diff_reports_change_type_and_columns(
    any_spark: SparkSession, tmp_path: Path
) -> None:
    def make_items(*rows: tuple) -> list[dict]:
        return [dict(zip(("i_item_sk", "i_brand", "i_class"), row)) for row in rows]

    write_tables(
        tmp_path,
        item=make_items((1, "a"), (2, "b"), (3, "c"), (4, None, "x"), (5, "e")),
    )
    copy_rows = make_items(
        (5, "e"), (1, "a"), (1, "a"), (3, "c "), (4, "x", None), (None,)
    )
    write_rows(tmp_path / "item_copy.parquet", TABLES["item"], copy_rows)
    diff_rows = audits.diff_table_copies(any_spark, tmp_path).collect()
    assert_same_rows(
        [(json.loads(row.key)["i_item_sk"], *row[2:]) for row in diff_rows],
        [
            (None, "added", 0, 1, ""),
            (1, "added", 0, 1, ""),
            (2, "lost", 1, 0, ""),
            (3, "changed", 1, 1, "i_brand"),
            (4, "changed", 1, 1, "i_brand,i_class"),
        ],
    )


def test_diff_counts_all_mismatched_sample_rows(
    spark: SparkSession, tiny_tables: Path
) -> None:
    def count_occurrences(name: str) -> Counter:
        return Counter(
            zip(*pq.read_table(tiny_tables / f"{name}.parquet").to_pydict().values())
        )

    pairs = {
        n: (count_occurrences(n), count_occurrences(f"{n}_copy"))
        for n in ("web_sales", "inventory", "item")
    }
    diffs_by_table = audits.diff_table_copies(spark, tiny_tables).groupBy("table_name")
    assert_same_rows(
        diffs_by_table.sum("lost_rows", "added_rows").collect(),
        [(name, (a - b).total(), (b - a).total()) for name, (a, b) in pairs.items()],
    )
